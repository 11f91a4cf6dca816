"""Shared predicates for station readings."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# The feed's boolean literals, and the fields that use them.
YES, NO = "OUI", "NON"
SERVICE_FLAGS = ("is_installed", "is_renting", "is_returning")

# Comparing against the eight case variants is cheaper than upper-casing every value.
_YES_CASE_VARIANTS = ["".join(letters) for letters in product(*zip(YES, YES.lower()))]

# Deduplication key for a station report, which polling may deliver more than once.
REPORT_COLUMNS = ("stationcode", "duedate", "numbikesavailable", "numdocksavailable")


def has_valid_bike_count() -> Column:
    """Check that the reading has a station code and a non-negative bike count."""
    return expr("stationcode IS NOT NULL AND numbikesavailable >= 0")


def is_set(flag: str) -> Column:
    """Check whether a service flag equals ``YES``, ignoring case."""
    return col(flag).isin(_YES_CASE_VARIANTS)
