"""Joins of orders to buyers and zones. Neither orders nor users are assumed to be small tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from feedlake.operators.joins import lookup_join, salted_join


def join_buyers(orders_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Inner join each order to the user who placed it."""
    return _join_users(orders_df, users_df, "inner").select(
        *orders_df.columns, *users_df.columns
    )


def find_orders_without_buyers(orders_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Return orders ``join_buyers`` drops, with ``reason`` ``no_buyer`` or ``unknown_buyer``."""
    unmatched_df = _join_users(orders_df, users_df.select("uid"), "left").filter(
        "uid IS NULL"
    )
    reason = when(col("users_id").isNull(), "no_buyer").otherwise("unknown_buyer")
    return unmatched_df.select(*orders_df.columns, reason.alias("reason"))


def join_zones(orders_df: DataFrame, zones: Collection[tuple[str, str]]) -> DataFrame:
    """Add each order's ``zone`` from the ``(state, zone)`` lookup, dropping unmatched orders."""
    return lookup_join(orders_df, zones, {"state": "STRING", "zone": "STRING"}, "state")


def aggregate_by_home_state(orders_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Aggregate orders, buyers, quantity and amount by the buyer's home state and item.

    Orders are pre-aggregated per buyer and item before the join. This reduces a high-volume buyer
    to a few rows, and turns the distinct count of buyers into a plain count.
    """
    buyer_item_totals_df = orders_df.groupBy(col("users_id").alias("uid"), "items").agg(
        count("*").alias("orders"),
        F.sum(zeroifnull("quantity")).alias("quantity"),
        F.sum(zeroifnull("amount")).alias("amount"),
    )
    return (
        buyer_item_totals_df.join(users_df, "uid")
        .groupBy("user_state", "items")
        .agg(
            F.sum("orders").alias("order_count"),
            count("*").alias("buyers"),
            F.sum("quantity").alias("total_quantity"),
            F.round(F.sum("amount"), 2).alias("total_amount"),
        )
    )


def _join_users(orders_df: DataFrame, users_df: DataFrame, how: str) -> DataFrame:
    """Join orders to users, salting the join key to mitigate skew from high-volume buyers."""
    keyed_users_df = users_df.withColumn("users_id", col("uid"))
    return salted_join(
        orders_df, keyed_users_df, ["users_id"], spread_by=["transaction_id"], how=how
    )
