"""Shop jobs that run on the ``shop_orders`` and ``shop_users`` datasets in a data folder."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from feedlake.plans.shop import orders
from feedlake.sources.datasets import read_dataset

# The delivery zone of each state that the shop serves.
STATE_ZONES = (
    ("QA", "north"),
    ("QB", "north"),
    ("QD", "east"),
    ("QE", "south"),
    ("QF", "west"),
    ("QG", "west"),
    ("QZ", "islands"),
)


def orders_users_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the user who placed it."""
    return orders.join_buyers(*_read_orders_and_users(spark, data_dir))


def orders_without_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that have no matching user and are therefore excluded from the totals."""
    return orders.find_orders_without_buyers(*_read_orders_and_users(spark, data_dir))


def orders_state_lookup(
    spark: SparkSession, data_dir: str, zones: Collection[tuple[str, str]] = STATE_ZONES
) -> DataFrame:
    """Look up each order's delivery zone by state."""
    return orders.join_zones(read_dataset(spark, data_dir, "shop_orders"), zones)


def orders_by_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by the buyer's home state and item."""
    return orders.aggregate_by_home_state(*_read_orders_and_users(spark, data_dir))


def _read_orders_and_users(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "shop_orders"), read_dataset(
        spark, data_dir, "shop_users"
    )
