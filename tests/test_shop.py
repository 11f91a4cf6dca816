import pytest

from feedlake.plans.shop import orders
from feedlake.schemas import SHOP_ORDER_SCHEMA, SHOP_USER_SCHEMA
from feedlake.sources.datasets import create_inline_table
from tests.builders import assert_rows, get_physical_plan


@pytest.fixture
def placed(spark):
    rows = [
        (1, 2, 7, 0.1, "QA", "tyre"),
        (2, -1, 7, -0.3, "qa", "tyre"),
        (3, None, 8, None, None, "tyre"),
        (4, 1, None, 5.0, "QA", "bell"),
        (5, 1, 99, 5.0, "QB ", "bell"),
    ]
    return create_inline_table(spark, rows, SHOP_ORDER_SCHEMA)


@pytest.fixture
def users(spark):
    return create_inline_table(
        spark, [(uid, None, None, None) for uid in (7, 8, 9)], SHOP_USER_SCHEMA
    )


def test_orders_are_joined_to_buyers_or_reported_as_unmatched(placed, users):
    joined_df = orders.join_buyers(placed, users.hint("merge"))
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_rows(joined_df.select("transaction_id", "uid"), [(1, 7), (2, 7), (3, 8)])
    unmatched_df = orders.find_orders_without_buyers(placed, users).select(
        "transaction_id", "reason"
    )
    assert_rows(unmatched_df, [(4, "no_buyer"), (5, "unknown_buyer")])


def test_zone_join_requires_exact_state_match(placed):
    joined_df = orders.join_zones(placed, [("QA", "north"), ("QB", "south")])
    assert_rows(
        joined_df.select("transaction_id", "zone"), [(1, "north"), (4, "north")]
    )


def test_totals_count_refunds_as_negative_and_null_as_zero(placed, users):
    assert_rows(
        orders.aggregate_by_home_state(placed, users), [(None, "tyre", 3, 2, 1, -0.2)]
    )
