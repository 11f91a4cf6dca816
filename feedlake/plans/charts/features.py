"""Row-level transformations of chart entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, lower, when

THRESHOLD = 0.5


def energy_class() -> Column:
    """Classify a row as ``High Energy``, ``Loud`` or ``Classical``, in that order of precedence.

    Null never exceeds the threshold, while NaN always does.
    """
    return (
        when(col("af_energy") > THRESHOLD, "High Energy")
        .when(col("af_loudness") > THRESHOLD, "Loud")
        .otherwise("Classical")
    )


def enrich(lines_df: DataFrame) -> DataFrame:
    """Rename ``_c0`` to ``index``, lowercase titles, add ``Class`` and ``Weight``, and fill nulls.

    Missing numeric values are filled with 0 last, so the derived columns never treat them as real
    measurements.
    """
    derived_columns = {
        "title": lower("title"),
        "Class": energy_class(),
        "Weight": col("af_energy") + col("af_loudness"),
    }
    return (
        lines_df.withColumnRenamed("_c0", "index")
        .withColumns(derived_columns)
        .fillna(0)
    )


def filter_high_energy(
    entries_df: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the entries whose energy is strictly above the threshold or is NaN."""
    energy = col("af_energy")
    # Parquet statistics exclude NaN, so the comparison alone could skip row groups that contain it.
    return entries_df.filter(
        energy.isNotNull() & ((energy > threshold) | isnan(energy))
    )
