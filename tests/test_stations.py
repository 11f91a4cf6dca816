import math
from datetime import date

from feedlake.functions.geo import EARTH_RADIUS_M
from feedlake.plans.stations import availability, proximity, status, timeline
from tests.builders import START_TIME, assert_rows, time_at, make_reading, readings

DAY_ONE = date(2024, 5, 8)
DAY_TWO = date(2024, 5, 9)


def latitude_north_of_default(metres):
    """Return the latitude `metres` north of the default station location."""
    return 48 + math.degrees(metres / EARTH_RADIUS_M)


def test_deduplicates_reports_across_non_consecutive_polls(spark):
    counts = [(0, None), (0, None), (1, 4), (2, None)]
    rows = [
        make_reading("A", time_at(hours=hour), bikes, duedate="?")
        for hour, bikes in counts
    ]
    assert_rows(
        status.deduplicate_reports(
            readings(spark, *rows, make_reading(duedate=None), make_reading(None))
        ),
        [
            ("A", "?", None, 5, START_TIME, time_at(hours=2), 2),
            ("A", "?", 4, 5, time_at(hours=1), time_at(hours=1), 1),
        ],
    )


def test_latest_status_takes_all_fields_from_one_reading(spark):
    readings_df = readings(
        spark,
        make_reading("A", START_TIME, 9),
        make_reading("A", time_at(hours=1), None, 9),
        make_reading("A", time_at(hours=1), -1, None, name=None),
        make_reading(None),
    )
    assert_rows(
        status.get_latest_status(readings_df),
        [("A", None, 20, -1, None, "OUI", "OUI", time_at(hours=1))],
    )


def test_freshness_is_relative_to_global_max_timestamp(spark):
    readings_df = readings(
        spark,
        make_reading(None, time_at(hours=12)),
        make_reading(
            "on the limit", time_at(hours=6), duedate="2024-05-08T02:00:00+02:00"
        ),
        make_reading("left", time_at(hours=6, seconds=-0.5)),
        make_reading("frozen", time_at(hours=7), duedate="2024-05-07T21:00:00-03:30"),
        make_reading("unreadable", time_at(hours=7), duedate="2024-13-01T00:00:00Z"),
    )
    assert_rows(
        status.classify_freshness(readings_df).drop("last_seen"),
        [
            ("on the limit", START_TIME, "live"),
            ("left", START_TIME, "gone"),
            ("frozen", time_at(minutes=30), "stale"),
            ("unreadable", None, "stale"),
        ],
    )


def test_reverting_to_earlier_name_creates_new_version(spark):
    states = [(0, "a", 20), (9, "a", 20), (10, "z", 20), (10, "b", 21), (30, "a", 20)]
    rows = [
        make_reading("A", time_at(hours=h), name=name, capacity=capacity)
        for h, name, capacity in states
    ]
    assert_rows(
        timeline.build_attribute_history(
            readings(spark, *rows, make_reading("A", time_at(hours=11), name=None))
        ),
        [
            ("A", 1, "a", 20, START_TIME, time_at(hours=10), False),
            ("A", 2, "b", 21, time_at(hours=10), time_at(hours=30), False),
            ("A", 3, "a", 20, time_at(hours=30), None, True),
        ],
    )


def test_relocation_detection_ignores_jitter_and_invalid_coordinates(spark):
    latitudes = [
        latitude_north_of_default(0),
        999.0,
        latitude_north_of_default(10),
        latitude_north_of_default(10),
        latitude_north_of_default(35),
    ]
    rows = [
        make_reading("A", time_at(hours=2 * n), latitude=value)
        for n, value in enumerate(latitudes)
    ]
    assert_rows(
        timeline.detect_relocations(readings(spark, *rows)),
        [
            (
                "A",
                time_at(hours=8),
                2.0,
                latitude_north_of_default(10),
                2.0,
                latitude_north_of_default(35),
                25,
            )
        ],
    )


def test_availability_probability_weights_days_equally(spark):
    frequent_readings = [
        make_reading("A", time_at(minutes=n), bikes=n, docks=0) for n in range(4)
    ]
    readings_df = readings(
        spark, *frequent_readings, make_reading("A", time_at(days=1), is_renting="NON")
    )
    assert_rows(
        availability.compute_availability_probability(readings_df),
        [("A", False, 0, 2, 0.375, 0.5)],
    )


def test_stockout_periods_span_gaps_and_end_at_next_state(spark):
    counts = [
        (0, 0, 5),
        (20, 0, 4),
        (21, 0, 9),
        (21, 1, 0),
        (22, 3, 3),
        (22.5, 0, -1),
        (23, 0, 0),
    ]
    readings_df = readings(
        spark,
        *(make_reading("A", time_at(hours=hour), *rest) for hour, *rest in counts),
    )
    assert_rows(
        timeline.find_stockout_periods(readings_df),
        [
            ("A", START_TIME, "empty", time_at(hours=21), 2, 21 * 3600.0),
            ("A", time_at(hours=21), "full", time_at(hours=22), 1, 3600.0),
            ("A", time_at(hours=23), "dead", None, 1, None),
        ],
    )


def test_uptime_intervals_are_split_at_midnight_and_capped_at_one_hour(spark):
    readings_df = readings(
        spark,
        make_reading("A", time_at(hours=10), is_renting="Oui"),
        make_reading("A", time_at(hours=23.5)),
        make_reading("A", time_at(hours=23.75)),
        make_reading("A", time_at(hours=23.75), is_returning="OUI "),
        make_reading("A", time_at(hours=24.1), is_installed=None),
        make_reading("B", time_at(hours=23)),
    )
    assert_rows(
        timeline.compute_daily_uptime(readings_df),
        [
            ("A", DAY_ONE, 5400.0, 4500.0, 4500 / 5400),
            ("A", DAY_TWO, 2700.0, 0.0, 0.0),
            ("B", DAY_ONE, 3600.0, 3600.0, 1.0),
        ],
    )


def test_bike_count_delta_is_attributed_to_date_of_later_reading(spark):
    counts = [(0, 5), (1, 8), (1, 2), (2, 8), (3, -1), (23, 1), (24, 4)]
    rows = [make_reading("A", time_at(hours=hour), bikes) for hour, bikes in counts]
    assert_rows(
        timeline.infer_bike_flows(readings(spark, *rows, make_reading("seen once"))),
        [("A", DAY_ONE, 3, 3, 7, -4), ("A", DAY_TWO, 1, 3, 0, 3)],
    )


def test_hourly_fill_ratio_excludes_zero_or_null_capacity(spark):
    readings_df = readings(
        spark,
        make_reading("A", time_at(minutes=59.9), 30),
        make_reading("A", START_TIME, 0, capacity=0),
        make_reading("A", time_at(hours=1), 2, capacity=None),
    )
    assert_rows(
        availability.aggregate_hourly_availability(readings_df),
        [
            ("A", START_TIME, 2, 15.0, 0, 30, 1.5),
            ("A", time_at(hours=1), 1, 2.0, 2, 2, None),
        ],
    )


def test_anomaly_baseline_uses_same_hour_and_day_type(spark):
    weekday_rows = [
        make_reading("A", time_at(minutes=n), b)
        for n, b in enumerate([10, 10, 10, 11, 15, 16])
    ]
    at_threshold_rows = [
        make_reading("B", time_at(minutes=n), b) for n, b in enumerate([0, 0, 5])
    ]
    readings_df = readings(
        spark,
        *weekday_rows,
        *weekday_rows[-1:] * 9,
        *at_threshold_rows,
        make_reading("A", time_at(days=3), 40),
    )
    assert_rows(
        availability.detect_anomalies(readings_df),
        [("A", time_at(minutes=5), 16, 10.5, 1.0)],
    )


def test_rollup_distinguishes_null_commune_from_total(spark):
    readings_df = readings(
        spark,
        make_reading("A", START_TIME, 4, ebike=1, mechanical=3),
        make_reading("A", time_at(hours=23), 2, ebike=2, code_insee_commune=None),
        make_reading("B", time_at(days=1), 0, ebike=0, mechanical=0),
    )
    assert_rows(
        availability.build_commune_rollup(readings_df),
        [
            ("commune_day", "1", DAY_ONE, 1, 1, 4.0, 0.25),
            ("commune_day", None, DAY_ONE, 1, 1, 2.0, None),
            ("commune_day", "1", DAY_TWO, 1, 1, 0.0, None),
            ("day", None, DAY_ONE, 1, 2, 3.0, 0.25),
            ("day", None, DAY_TWO, 1, 1, 0.0, None),
            ("total", None, None, 2, 3, 2.0, 0.25),
        ],
    )


def test_hourly_fleet_forward_fills_readings_until_three_hours_old(spark):
    readings_df = readings(
        spark,
        make_reading("A", START_TIME, 1),
        make_reading("B", time_at(microseconds=1), 10),
        make_reading("B", time_at(hours=2.5), 20, code_insee_commune=None),
    )
    expected = [(0, "1", 1, 1), (1, "1", 2, 11), (2, "1", 2, 11)]
    expected += [(hour, None, 1, 20) for hour in (3, 4, 5)]
    assert_rows(
        availability.compute_hourly_fleet(readings_df),
        [(time_at(hours=h), *rest) for h, *rest in expected],
    )


def test_emptiest_station_ranking_excludes_non_renting_readings(spark):
    counts = [("D", 0), ("D", 1), ("C", 1), ("B", 1), ("a", 1)]
    rows = [make_reading(code, bikes=bikes, is_renting="oUi") for code, bikes in counts]
    readings_df = readings(
        spark, *rows, make_reading("closed", bikes=0, is_renting="NON")
    )
    assert_rows(
        availability.rank_emptiest_stations(readings_df),
        [("1", 1, "D", 2, 0.5), ("1", 2, "B", 1, 0.0), ("1", 3, "C", 1, 0.0)],
    )


def test_grid_cells_round_down_for_negative_longitudes(spark):
    readings_df = readings(
        spark,
        make_reading("A", bikes=5, longitude=-0.001, capacity=10),
        make_reading("A", time_at(days=1), 5, longitude=-0.009, capacity=30),
        make_reading("lost", longitude=999.0),
    )
    assert_rows(
        availability.build_occupancy_grid(readings_df), [(-1, 4800, 0, 1, 2, 0.25)]
    )


def test_nearest_neighbours_break_ties_by_station_code(spark):
    colocated_rows = [make_reading(code) for code in "ABCDE"]
    relocated_rows = [
        make_reading("F"),
        make_reading("F", time_at(hours=1), latitude=latitude_north_of_default(1000.4)),
    ]
    null_latitude_row = make_reading("F", time_at(hours=2), latitude=None)
    readings_df = readings(
        spark,
        *colocated_rows,
        *relocated_rows,
        null_latitude_row,
        make_reading("far", latitude=latitude_north_of_default(-1000.6)),
    )
    expected_neighbours = {
        "A": "BCD",
        "B": "ACD",
        "C": "ABD",
        "D": "ABC",
        "E": "ABC",
        "F": "ABC",
    }
    assert_rows(
        proximity.find_nearest_neighbours(readings_df),
        [
            (code, rank, neighbour, 1000 if code == "F" else 0)
            for code, neighbours in expected_neighbours.items()
            for rank, neighbour in enumerate(neighbours, start=1)
        ],
    )


def test_alternative_station_must_have_a_bike_at_end_of_same_hour(spark):
    readings_df = readings(
        spark,
        make_reading("A", START_TIME, 0),
        make_reading("A", time_at(hours=1), 0),
        make_reading("B", START_TIME, 3, latitude=latitude_north_of_default(-400)),
        make_reading(
            "B", time_at(minutes=30), 0, latitude=latitude_north_of_default(-400)
        ),
        make_reading("closed", START_TIME, 9, is_renting="NON"),
        make_reading(
            "C", time_at(minutes=59), 7, latitude=latitude_north_of_default(500)
        ),
    )
    assert_rows(
        proximity.find_alternatives_when_empty(readings_df),
        [
            ("A", START_TIME, "C", 500, 7),
            ("A", time_at(hours=1), None, None, None),
            ("B", START_TIME, None, None, None),
        ],
    )


def test_walk_clusters_handle_long_chains_and_dense_groups(spark):
    chain = [
        make_reading(f"c{99 - n}", latitude=latitude_north_of_default(300.2 * n))
        for n in range(40)
    ]
    dense_cluster = [
        make_reading(f"x{n:03}", latitude=latitude_north_of_default(-301 - n / 10))
        for n in range(600)
    ]
    assert_rows(
        proximity.find_walk_clusters(
            readings(spark, *chain, *dense_cluster, make_reading("lone", longitude=9.0))
        ),
        [
            *((row["stationcode"], "c60", 40) for row in chain),
            *((row["stationcode"], "x000", 600) for row in dense_cluster),
            ("lone", "lone", 1),
        ],
    )


def test_rebalancing_matches_closest_pair_first(spark):
    stations = [
        ("D1", 15, 0),
        ("R1", 5, 100),
        ("D2", 20, 150),
        ("R2", 0, 900),
        ("fine", 14, 100),
    ]
    rows = [
        make_reading(code, bikes=bikes, latitude=latitude_north_of_default(m))
        for code, bikes, m in stations
    ]
    rows[3]["capacity"] = 7
    assert_rows(
        proximity.plan_rebalancing_moves(readings(spark, *rows)),
        [("D2", "R1", 50, 5), ("D1", "R2", 900, 3)],
    )
