"""Strict JSON parsing and validation.

``from_json`` alone is too lenient to validate payloads: it accepts single quotes and stops reading
after the first value. These helpers disable the non-standard extensions and parse the text inside
a wrapper, so that any trailing content is a syntax error.
"""

import secrets
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    substring,
    transform,
    try_validate_utf8,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Marks content inserted by this module. It is random so that payloads cannot spoof it.
_SENTINEL = f"mark_{secrets.token_hex(12)}"
_WHITE_SPACE = " \t\r\n"
_EMPTY_VALUE_PATTERN = (
    r'\A\s*(\{\s*\}|\[\s*\]|null|""|false|-?0(\.0+)?([eE][+-]?\d+)?)\s*\z'
)

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_INTEGER_PATTERN = r"(?:0|-?[1-9]\d*+)(?![.eE\d])"
# Numeric literals that the parser would reformat when reading them as strings.
_LOSSY_NUMBER_PATTERN = rf"(?!{_INTEGER_PATTERN})-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}}])"


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return try_validate_utf8(value.cast("string"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def parse_json_lenient(text: Column, schema: str) -> Column:
    """Parse text known to be valid JSON. A type mismatch nulls only the affected field."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_json_if_valid(text: Column, fields: str) -> Column:
    """Leniently parse an object's fields, or return null if the text is not one JSON value.

    Text that matches the schema is parsed once. The parser flags both syntax errors and type
    mismatches as corrupt records, so only those records are parsed again to distinguish the two.
    """
    wrapped = from_json(
        concat(
            lit(f'{{"items_{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
        ),
        f"items_{_SENTINEL} ARRAY<STRUCT<{fields}, {_SENTINEL} BOOLEAN>>, {_SENTINEL} STRING",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _SENTINEL},
    )

    def unwrap(parsed: Column) -> Column:
        items = parsed[f"items_{_SENTINEL}"]
        parsed_cleanly = parsed[_SENTINEL].isNull() & get(items, 1)[_SENTINEL]
        return when(parsed_cleanly | is_json(text), get(items, 0).dropFields(_SENTINEL))

    return let(wrapped, unwrap)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value. Return false for null."""
    values = parse_json_lenient(
        concat(lit("["), text, lit(f',"{_SENTINEL}"]')), "ARRAY<STRING>"
    )
    return F.slice(values, 2, 2).eqNullSafe(array(lit(_SENTINEL)))


def json_skeleton(text: Column) -> Column:
    """Reduce valid JSON to its keys and types, with empty strings and single-digit numbers.

    When read as text, a string is indistinguishable from any JSON it contains, and a number's type
    depends on its magnitude. In the skeleton, each value's text identifies its original type.
    """
    key_re = f'("{_STRING_CONTENT_PATTERN}"\\s*+:)'
    string_re = f'(")({_STRING_CONTENT_PATTERN})"'
    number_re = r"-?(\d)\d*+(?:(\.\d)\d*+)?(?:([eE])[+-]?(\d)\d*+)?"
    return regexp_replace(text, f"{key_re}|{string_re}|{number_re}", "$1$2$2$4$5$6$7")


def skeleton_value_type(value: Column) -> Column:
    """Return the type of a ``json_skeleton`` value read as text. Numbers are integer or decimal."""
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(length(value) == 1, "integer")
        .otherwise(replace(json_type(value), lit("number"), lit("decimal")))
    )


def quote_numbers(text: Column, keys: Collection[str]) -> Column:
    """Quote numbers under the given keys so that parsing preserves their original formatting."""
    if not keys:
        return text
    key_lookbehind = rf'(?<="(?:{"|".join(keys)})"\s{{0,32}}:)'
    pattern = rf":(?=[ \t\r\n]*+{_LOSSY_NUMBER_PATTERN}){key_lookbehind}\s*+({_LOSSY_NUMBER_PATTERN})"
    return regexp_replace(text, pattern, ':"$1"')


def escape_numbers(text: Column) -> Column:
    """Escape numbers as tagged strings for ``unescape_numbers`` to restore after parsing."""
    skip_re = rf'(?:[^"\d-]++|"{_STRING_CONTENT_PATTERN}"|{_INTEGER_PATTERN})*+'
    return regexp_replace(
        text, rf"\G({skip_re})({_LOSSY_NUMBER_PATTERN})", f'$1"{_SENTINEL}$2"'
    )


def unescape_numbers(value: Column) -> Column:
    """Restore the original numeric literals in a value read as text from escaped JSON."""
    return regexp_replace(value, rf'"{_SENTINEL}([^"]*+)"|\A{_SENTINEL}', "$1")


def json_type(text: Column) -> Column:
    """Infer the type of valid JSON text from its first non-whitespace character."""
    first_char = substring(btrim(text, lit(_WHITE_SPACE)), 1, 1)
    return (
        when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .when(first_char.isNotNull(), "number")
    )


def is_empty_json(text: Column) -> Column:
    """Check whether valid JSON text is ``{}``, ``[]``, ``null``, ``""``, ``false`` or zero."""
    return text.rlike(_EMPTY_VALUE_PATTERN)


def variant_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
