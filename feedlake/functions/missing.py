"""Helpers for null and non-finite values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def finite_or_null(column: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return expr(
        f"if(abs(double(`{column}`)) < double('inf'), double(`{column}`), NULL)"
    )
