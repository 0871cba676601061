"""Shared helpers for raw feed payloads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
    _parse_datatype_string,
)

STRICT = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
MARK = "_hash_of_text"


def json_record(text: Column, schema: DataType | str) -> Column:
    """The text parsed as one JSON object, or NULL when it is anything else.

    The parser stops at the end of the first value, so an object followed by
    other text would pass. The text is therefore read as the first of two
    elements of an array, and the second holds a hash of the text. Whatever
    follows the object breaks the array, changes its length, or closes it
    before the hash is read. A field of the wrong type is NULL and leaves the
    others alone. The result has one more field, which belongs to this check.
    """
    wanted = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    checked = StructType([*wanted.fields, StructField(MARK, LongType())])
    return _first_of_two(text, checked, lambda element: element[MARK])


def json_members(text: Column) -> Column:
    """The members of the text parsed as one JSON object, a map of names to VARIANT, or NULL when it is anything else.

    A repeated name appears as often as in the text. The check is that of :func:`json_record`.
    """
    return _first_of_two(
        text, MapType(StringType(), VariantType()), lambda element: F.try_variant_get(element[MARK], "$", "long")
    )


def _first_of_two(text: Column, element: DataType, read_mark: Callable[[Column], Column]) -> Column:
    mark = F.xxhash64(text)
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{MARK}":'), mark.cast("string"), F.lit("}]")), ArrayType(element), STRICT)
    # Inside the lambda the parsed array is a variable, so the text is parsed once.
    return F.transform(F.array(both), lambda x: F.when((F.size(x) == 2) & (read_mark(x[1]) == mark), x[0]))[0]


def sql_json_object(expr: str) -> str:
    """Reference SQL: the text when it is a well-formed JSON object, else NULL."""
    return f"CASE WHEN {expr} IS NOT NULL AND json_valid({expr}) AND json_type({expr}) = 'OBJECT' THEN {expr} END"


def sql_utc_iso_text(ts_expr: str) -> str:
    """Reference SQL: UTC text 'YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00' of a TIMESTAMPTZ."""
    frac = f"(epoch_us({ts_expr}) % 1000000)"
    return (
        f"(strftime(({ts_expr}) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || "
        f"CASE WHEN {frac} <> 0 THEN '.' || lpad(CAST({frac} AS VARCHAR), 6, '0') ELSE '' END || '+00:00')"
    )
