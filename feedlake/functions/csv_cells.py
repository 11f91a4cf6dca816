"""Strict type casting for CSV cells that were read as strings.

The CSV reader's built-in conversions accept ``1.5f``, padded numbers and dates with trailing text,
and do not distinguish empty cells from invalid ones. These helpers check each cell against a
strict format for its type before casting it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace, size, split

from feedlake.schemas import Columns

# Accepted format for each type. Range and calendar checks are left to the cast.
_TYPE_PATTERNS = {
    "INT": r"[+-]?\d+",
    "BIGINT": r"[+-]?\d+",
    "FLOAT": r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN",
    "BOOLEAN": r"(?i)true|false",
    "DATE": r"(?!0000)\d{4}(-\d\d){0,2}",
}


def cast_cells(columns: Columns) -> dict[str, Column]:
    """Return ``withColumns`` casts for the non-string columns. Invalid values become null."""
    return {
        name: expr(_try_cast_sql(name, dtype))
        for name, dtype in columns.items()
        if dtype != "STRING"
    }


def first_invalid_cell_position(columns: Columns, raw_col: str) -> Column:
    """Return the 1-based position of the first non-null cell that failed to cast, or null.

    ``raw_col`` names a struct column holding the cell values before casting.
    """
    when_clauses = " ".join(
        f"WHEN `{name}` IS NULL AND {raw_col}.`{name}` IS NOT NULL THEN {position}"
        for position, (name, dtype) in enumerate(columns.items(), start=1)
        if dtype != "STRING"
    )
    return expr(f"CASE {when_clauses} END")


def cell_count(line: Column) -> Column:
    """Count the cells in a line, including empty ones. Quoted commas are not delimiters."""
    unquoted = regexp_replace(line, r'(?<![^,])"(?:[^"]++|"")*+"?', "")
    return size(split(unquoted, ","))


def _try_cast_sql(name: str, dtype: str) -> str:
    matches_format = rf"`{name}` RLIKE r'\A(?:{_TYPE_PATTERNS[dtype]})\z'"
    return f"try_cast(if({matches_format}, `{name}`, NULL) AS {dtype})"
