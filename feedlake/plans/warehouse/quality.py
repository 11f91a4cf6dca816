"""Data quality rules for readings, and quarantining of invalid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    expr,
    when,
)

from feedlake.functions.geo import has_valid_coordinates
from feedlake.functions.readings import NO, SERVICE_FLAGS, YES
from feedlake.functions.times import parse_iso_timestamp
from feedlake.sources.catalog import replace_table


def get_violation_conditions() -> dict[str, Column]:
    """Return the violation condition for each rule. A null result is not a violation."""
    valid_flags_sql = " AND ".join(
        f"{flag} IN ('{YES}', '{NO}')" for flag in SERVICE_FLAGS
    )
    return {
        "missing_station": expr("stationcode IS NULL"),
        "missing_counts": expr(
            "numdocksavailable IS NULL OR numbikesavailable IS NULL"
        ),
        "negative_counts": expr("numdocksavailable < 0 OR numbikesavailable < 0"),
        "over_capacity": expr(
            "bigint(numdocksavailable) + numbikesavailable > capacity"
        ),
        "bike_split": expr("bigint(mechanical) + ebike != numbikesavailable"),
        "bad_flag": expr(f"({valid_flags_sql}) IS NOT TRUE"),
        "bad_coordinates": ~has_valid_coordinates(),
        "bad_duedate": parse_iso_timestamp(col("duedate")).isNull(),
    }


def find_invalid_readings(readings: DataFrame) -> DataFrame:
    """Return readings that violate any rule, with the rule names listed in ``broken_rules``."""
    conditions = get_violation_conditions()
    violations = [when(condition, name) for name, condition in conditions.items()]
    invalid_readings = readings.filter(coalesce(*violations).isNotNull())
    return invalid_readings.withColumn(
        "broken_rules", array_compact(array(*violations))
    )


def validate_readings(readings: DataFrame, quarantine_table: str) -> DataFrame:
    """Overwrite the quarantine table with invalid readings, and return failure counts per rule."""
    description = "Readings that break a quality rule"
    quarantined = replace_table(
        find_invalid_readings(readings), quarantine_table, description
    )
    failure_counts = quarantined.agg(
        *(
            count_if(array_contains("broken_rules", name)).alias(name)
            for name in get_violation_conditions()
        )
    )
    checked_count = readings.agg(count("*")).scalar()
    return failure_counts.unpivot([], None, "rule", "failed").select(
        "rule", checked_count.alias("checked"), "failed"
    )
