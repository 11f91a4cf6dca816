"""Typed column statistics for any DataFrame, with one row per column.

Spark's ``describe`` and ``summary`` return strings, and a single NaN makes a column's mean NaN.
This module treats NaN as missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType

from feedlake.sources.datasets import create_inline_table

QUANTILE_ACCURACY = 2_500


def describe(df: DataFrame, fill_value: float = 0) -> DataFrame:
    """Profile numeric and string columns, both ``raw`` and with missing numbers ``filled``."""
    value = col("value")
    numeric_df = (
        _unpivot_numeric_columns(df)
        .groupBy("column_name")
        .agg(
            struct(lit("raw").alias("stage"), *_moments(value)).alias("raw"),
            struct(
                lit("filled").alias("stage"),
                *_moments(when(col("is_cell"), coalesce(value, lit(fill_value)))),
            ).alias("filled"),
        )
        .select("column_name", inline(array("raw", "filled")))
    )
    string_columns = _columns_of_type(df, StringType)
    if not string_columns:
        return numeric_df.withColumns(
            dict.fromkeys(["min_text", "max_text"], expr("string(NULL)"))
        )
    string_stats = [
        struct(
            lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.min(name).alias("min_text"),
            F.max(name).alias("max_text"),
        )
        for name in string_columns
    ]
    string_df = (
        df.agg(array(*string_stats).alias("ranges"))
        .select(inline("ranges"))
        .withColumn("stage", explode(lit(["raw", "filled"])))
    )
    profile_df = numeric_df.unionByName(string_df, allowMissingColumns=True)
    return profile_df.select(
        "stage", *(name for name in profile_df.columns if name != "stage")
    )


def summarize(df: DataFrame) -> DataFrame:
    """Compute exact moments and approximate quartiles for each numeric column.

    Each quartile is a column value with a relative rank error of at most ``1 / QUANTILE_ACCURACY``.
    """
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    summary_df = (
        _unpivot_numeric_columns(df)
        .groupBy("column_name")
        .agg(*_moments(col("value")), quartiles.alias("quartiles"))
    )
    return summary_df.select(
        "column_name",
        "value_count",
        "mean",
        "stddev",
        "min_number",
        *(
            col("quartiles")[idx].alias(name)
            for idx, name in enumerate(["q25", "q50", "q75"])
        ),
        "max_number",
    )


def frequent_value_shares(df: DataFrame, column: str, support: float) -> dict:
    """Return the exact relative frequency of each value above ``support``, including null.

    The first scan finds at most ``1 / support`` candidates in bounded memory, and the second counts
    only those. The long tail of rare values is never shuffled.
    """
    candidates = df.stat.freqItems([column], support).first()[0] or []
    is_candidate = col(column).isin(
        [value for value in candidates if value is not None]
    )
    is_rare = col(column).isNotNull() & ~is_candidate
    counts = df.groupBy(is_rare, when(is_candidate, col(column))).count().collect()
    total = sum(count for *_, count in counts)
    shares = {value: count / total for rare, value, count in counts if not rare}
    return {value: share for value, share in shares.items() if share > support}


def frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return the values found by ``frequent_value_shares`` as a DataFrame, most frequent first."""
    shares = frequent_value_shares(df, column, support)
    values = sorted(shares, key=shares.get, reverse=True)
    return create_inline_table(
        df.sparkSession, zip(values), dict(df.select(column).dtypes)
    )


def _columns_of_type(df: DataFrame, data_type: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def _unpivot_numeric_columns(df: DataFrame) -> DataFrame:
    """Unpivot numeric columns, with a placeholder row each so they appear even for empty input."""
    names = _columns_of_type(df, NumericType)
    placeholders_df = df.sparkSession.sql("SELECT false AS is_cell").withColumns(
        {
            "column_name": explode(lit(names).cast("array<string>")),
            "value": expr("double(NULL)"),
        }
    )
    if not names:
        return placeholders_df
    wide_df = df.selectExpr(
        *(f"nanvl(double(`{name}`), NULL) AS `{name}`" for name in names)
    )
    long_df = wide_df.unpivot([], names, "column_name", "value").withColumn(
        "is_cell", lit(True)
    )
    return long_df.unionByName(placeholders_df)


def _moments(value: Column) -> list[Column]:
    return [
        F.count(value).alias("value_count"),
        avg(value).alias("mean"),
        stddev_samp(value).alias("stddev"),
        F.min(value).alias("min_number"),
        F.max(value).alias("max_number"),
    ]
