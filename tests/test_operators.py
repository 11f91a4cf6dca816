"""Test shared operators against brute force on random data with hot keys, ties and duplicates."""

import math
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lag,
    lead,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from feedlake.functions import geo
from feedlake.operators import joins, matching
from feedlake.operators.components import connected_components
from feedlake.operators.matching import match_closest_first
from feedlake.operators.profiling import frequent_value_shares
from feedlake.operators.ranking import top_n_per_group
from feedlake.operators.series import Series, add_row_numbers, range_partition_series
from feedlake.operators.similarity import find_similar_vectors
from feedlake.operators.spatial import NearestSearch
from feedlake.sources.datasets import create_inline_table
from tests.builders import assert_rows, get_physical_plan, collect_rows, uncoalesced

SLICE_WIDTHS = [1, 7, 1000]


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(2)
    rows = [
        (key, time, rng.choice([None, 1, 1, 2, time]))
        for key, size in (("hot", 200), ("sparse", 12), ("single", 1))
        for time in rng.sample(range(-150, 150), size)
    ]
    return create_inline_table(
        spark, rows, {"key": "STRING", "time": "INT", "value": "INT"}
    )


def make_series(width):
    return Series(["key"], "time", floor(col("time") / width))


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_sliced_windows_match_native_window_functions(events, width):
    window = Window.partitionBy("key").orderBy("time")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    series = make_series(width)
    for result_df, expected_col in [
        (series.with_previous(events, "value"), lag(struct("value")).over(window)),
        (series.with_next(events, "value"), lead(struct("value")).over(window)),
        (series.with_row_number(events, "number"), row_number().over(window)),
        (
            series.with_earlier_max(events, "value", "highest"),
            F.max("value").over(preceding_window),
        ),
    ]:
        assert set(result_df.collect()) == set(
            events.select("*", expected_col).collect()
        )
        assert result_df.count() == events.count()


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_runs_are_merged_across_slices(events, width):
    sorted_rows = sorted(collect_rows(events), key=lambda row: row[:2])
    runs = [
        list(run) for _, run in groupby(sorted_rows, key=lambda row: (row[0], row[2]))
    ]
    expected = []
    for run, next_run in zip(runs, [*runs[1:], [(None, None)]]):
        key, start, value = run[0]
        next_start = next_run[0][1] if next_run[0][0] == key else None
        expected.append((key, value, start, len(run), next_start))
    assert_rows(make_series(width).runs(events, "value"), expected)


def test_slices_and_boundary_rows_reuse_one_shuffle(events):
    lagged_df = make_series(7).with_previous(events, "value")
    lagged_df.collect()
    assert "ReusedExchange" in get_physical_plan(lagged_df)


def test_range_partitioned_row_numbers_match_native_row_number(events):
    expected_col = row_number().over(Window.partitionBy("key").orderBy("time"))
    assert_rows(
        add_row_numbers(events, ["key"], "time", "n"),
        collect_rows(events.select("*", expected_col)),
    )


def test_range_partitioning_splits_bursty_hot_key_across_slices(spark):
    skewed_df = spark.range(9000).selectExpr(
        "if(id < 3000, 0, id % 500) AS key", "id AS time"
    )
    with uncoalesced(spark, 30):
        series, partitioned_df = range_partition_series(skewed_df, ["key"], "time")
    assert (
        partitioned_df.where("key = 0").select(series.slice_number).distinct().count()
        >= 9
    )
    previous_time = lag("time").over(Window.partitionBy("key").orderBy("time"))
    result_df = series.with_previous(partitioned_df, "time").select(
        "time", "previous.time"
    )
    assert_rows(result_df, collect_rows(skewed_df.select("time", previous_time)))


def test_top_n_applies_partial_limit_before_shuffle(events):
    plan = get_physical_plan(top_n_per_group(events, ["key"], ["time"], 3))
    assert "row_number(), 3, Partial" in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, how):
    fact_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id % 700, 1)) AS key"
    )
    dimension_df = spark.range(600).selectExpr("id % 500 AS key", "id AS label")
    assert frequent_value_shares(fact_df, "key", 0.01) == {
        7: pytest.approx(1 / 3, abs=0.01)
    }
    joined_df = joins.salted_join(
        fact_df, dimension_df.hint("merge"), ["key"], ["id"], how
    )
    assert_rows(joined_df, collect_rows(fact_df.join(dimension_df, "key", how)))
    with uncoalesced(spark, 8):
        key_partitions = collect_rows(joined_df.select("key", spark_partition_id()))
    assert len({partition_id for key, partition_id in key_partitions if key == 7}) > 3


def test_null_is_detected_and_salted_when_it_is_the_only_hot_key(spark):
    null_keys_df = spark.range(9).selectExpr("string(NULL) AS key")
    assert frequent_value_shares(null_keys_df, "key", 0.01) == {None: 1}
    fact_df = spark.range(1500, numPartitions=2).selectExpr(
        "id", "if(id < 500, NULL, id) AS key"
    )
    assert frequent_value_shares(fact_df, "key", 0.01) == {None: pytest.approx(1 / 3)}
    joined_df = joins.salted_join(
        fact_df, fact_df.select("key").hint("merge"), ["key"], ["id"], "left"
    )
    with uncoalesced(spark, 8):
        key_partitions = collect_rows(joined_df.select("key", spark_partition_id()))
    assert (
        len({partition_id for key, partition_id in key_partitions if key is None}) > 3
    )


def test_lookup_join_broadcasts_only_within_row_limit(spark, monkeypatch):
    fact_df = spark.range(10)
    schema = {"id": "BIGINT", "label": "STRING"}
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    for size, strategy in ((2, "BroadcastHashJoin"), (3, "SortMergeJoin")):
        rows = [(i, str(i)) for i in range(size)]
        joined_df = joins.lookup_join(fact_df, rows, schema, "id")
        assert strategy in get_physical_plan(joined_df)
        assert_rows(joined_df, rows)


def haversine_distance_m(point_a, point_b):
    lon_a, lat_a, lon_b, lat_b = map(math.radians, (*point_a, *point_b))
    half_chord = math.hypot(
        math.sin((lat_b - lat_a) / 2),
        math.sqrt(math.cos(lat_a) * math.cos(lat_b)) * math.sin((lon_b - lon_a) / 2),
    )
    return math.floor(2 * geo.EARTH_RADIUS_M * math.asin(min(half_chord, 1)) + 0.5)


def generate_edge_case_locations(seed):
    """Return coordinates by code: sparse and dense clusters, duplicates, antimeridian and pole."""
    rng = random.Random(seed)
    points = [(2 + rng.gauss(0, 0.01), 48 + rng.gauss(0, 0.01)) for _ in range(120)]
    points += [(2.004 + rng.gauss(0, 2e-5), 48 + rng.gauss(0, 2e-5)) for _ in range(60)]
    points += [(2.0, 48.001)] * 40
    points += [
        (rng.choice([-1, 1]) * (180 - rng.random() / 200), 0.0) for _ in range(10)
    ]
    points += [(rng.uniform(-180, 180), 90 - rng.random() / 200) for _ in range(10)]
    rng.shuffle(points)
    return {f"s{i}": point for i, point in enumerate(points)}


def create_locations_df(spark, locations, is_left):
    schema = {
        "code": "STRING",
        "is_left": "BOOLEAN",
        "longitude": "DOUBLE",
        "latitude": "DOUBLE",
    }
    rows = [(code, is_left(code), *point) for code, point in locations.items()]
    return create_inline_table(spark, rows, schema).select(
        "code", "is_left", geo.point().alias("point")
    )


def is_even(code):
    return int(code[1:]) % 2 == 0


@pytest.mark.parametrize(("count", "cell_limit"), [(3, 1000), (3, 8), (1, 4)])
def test_nearest_search_matches_brute_force(spark, count, cell_limit):
    locations = generate_edge_case_locations(3)
    locations_df = create_locations_df(spark, locations, is_even)
    search = NearestSearch(700, count, within=["is_left"], cell_limit=cell_limit)
    expected = []
    for code, point in locations.items():
        candidates = [other for other in locations if is_even(other) == is_even(code)]
        nearest = sorted(
            (haversine_distance_m(point, locations[other]), other)
            for other in candidates
        )[:count]
        expected += [
            (code, rank, *neighbour)
            for rank, neighbour in enumerate(nearest, start=1)
            if neighbour[0] <= 700
        ]
    result_df = search.join(locations_df, ["code"], locations_df)
    assert_rows(
        result_df.select("code", "place", "distance_m", "target.code"), expected
    )


def expected_greedy_pairs(locations, radius_m):
    candidates = sorted(
        (haversine_distance_m(locations[left], locations[right]), left, right)
        for left in locations
        for right in locations
        if is_even(left) and not is_even(right)
    )
    matched_codes, pairs = set(), []
    for distance, left, right in candidates:
        if distance <= radius_m and not {left, right} & matched_codes:
            matched_codes |= {left, right}
            pairs.append((left, right, distance))
    return pairs


@pytest.fixture
def largest_tiles(monkeypatch):
    """Record the number of locations in the largest tile of each matching pass."""
    max_tile_sizes = []
    original_settle = matching._settle_within_tiles

    def settle_spy(tiles, radius_m):
        max_tile_sizes.append(
            tiles.groupBy("tile").count().agg(F.max("count")).first()[0] or 0
        )
        return original_settle(tiles, radius_m)

    monkeypatch.setattr(matching, "_settle_within_tiles", settle_spy)
    return max_tile_sizes


@pytest.mark.parametrize("tile_places", [20, 1000])
def test_matching_agrees_with_sequential_greedy_algorithm(spark, tile_places):
    locations = generate_edge_case_locations(4)
    matched_df = match_closest_first(
        create_locations_df(spark, locations, is_even), 700, tile_places
    )
    assert_rows(matched_df, expected_greedy_pairs(locations, 700))


def test_matching_resolves_distance_ties_with_bounded_tile_size(spark, largest_tiles):
    rng = random.Random(5)
    locations = {
        f"s{n}": (10 + rng.randrange(n % 2, 6, 2) / 1000, 0.0) for n in range(16)
    }
    locations |= {f"s{n}": (20.0, 20.0) for n in range(100, 400)}
    matched_df = match_closest_first(
        create_locations_df(spark, locations, is_even), 400, tile_places=4
    )
    assert_rows(matched_df, expected_greedy_pairs(locations, 400))
    assert max(largest_tiles) <= 8 and len(largest_tiles) <= 10


def test_matching_resolves_long_dependency_chain_in_few_passes(spark, largest_tiles):
    step = math.degrees(100 / geo.EARTH_RADIUS_M)
    locations = {f"s{n:04}": (1 + n * step, 0.0) for n in range(5000)}
    matched_df = match_closest_first(
        create_locations_df(spark, locations, is_even), 1000
    )
    assert_rows(
        matched_df, [(f"s{n:04}", f"s{n + 1:04}", 100) for n in range(0, 5000, 2)]
    )
    assert max(largest_tiles) <= matching.TILE_PLACES and len(largest_tiles) <= 15


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(6).sample(range(1000), 300)
    star = [(2000, leaf) for leaf in range(2001, 2100)]
    edges = [*zip(chain, chain[1:]), *star, (3000, 3001), (3001, 3000), (4000, 4000)]
    labels_df = connected_components(
        create_inline_table(spark, edges, {"one": "INT", "other": "INT"})
    )
    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert sorted(nodes for (nodes,) in collect_rows(components_df, "nodes")) == [
        sorted(chain),
        list(range(2000, 2100)),
        [3000, 3001],
    ]


def create_vectors_df(spark, points):
    rows = [(str(i), point) for i, point in enumerate(points.tolist())]
    return create_inline_table(spark, rows, {"id": "STRING", "vector": "ARRAY<DOUBLE>"})


def test_similarity_search_has_high_recall_with_duplicate_vectors(spark):
    rng = np.random.default_rng(7)
    dense_cluster = 0.3 + rng.random((3000, 7)) * 1e-4
    points = np.concatenate(
        [rng.random((17_000, 7)), dense_cluster, np.full((10_000, 7), 1.0)]
    )
    result_pdf = find_similar_vectors(create_vectors_df(spark, points), 5).toPandas()
    ids = result_pdf["id"].astype(int)
    neighbours = result_pdf["neighbour"].astype(int)
    assert (
        len(result_pdf)
        == len(result_pdf.drop_duplicates(["id", "neighbour"]))
        == 5 * len(points)
    )
    assert (ids != neighbours).all()
    assert np.allclose(
        result_pdf["distance"], np.linalg.norm(points[ids] - points[neighbours], axis=1)
    )
    for sample_ids in (
        range(0, 17_000, 50),
        range(17_000, 20_000, 20),
        range(20_000, 30_000, 500),
    ):
        kth_distances = {
            n: np.sort(np.linalg.norm(points - points[n], axis=1))[5]
            for n in sample_ids
        }
        thresholds = ids.map(kth_distances).dropna()
        assert (
            result_pdf["distance"][thresholds.index] <= thresholds + 1e-12
        ).mean() >= 0.95


@pytest.mark.parametrize("size", [0, 1, 2, 4])
def test_similarity_search_returns_all_other_vectors_for_small_inputs(spark, size):
    result_df = find_similar_vectors(
        create_vectors_df(spark, np.linspace([0, 0], [1, 0.5], size)), 5
    )
    ids = [str(i) for i in range(size)]
    assert_rows(
        result_df.select("id", "neighbour"),
        [(a, b) for a in ids for b in ids if a != b],
    )
