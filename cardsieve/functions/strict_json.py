"""Strict parsing of JSON objects and their scalar values, built on `from_json`.

`from_json` alone is too permissive for a feed that must account for every record: it ignores
trailing content after the first object, reformats numbers read as strings, and returns nested
values as strings. These expressions handle those cases without leaving the JVM.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    timestamp_millis,
    translate,
    unix_millis,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from cardsieve.functions.predicates import first_match

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Random sentinel that, like a MIME boundary, is very unlikely to appear in a payload.
_END_MARKER = "b" + secrets.token_hex(8)

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_UP_TO_SCALAR = rf'(?:[^":]++|"{_STRING_BODY}"|:(?!\s*+["\d-]))*+:\s*+'
_NEXT_SCALAR = rf'\G({_UP_TO_SCALAR})(?:"({_STRING_BODY})"|({_NUMBER}))'

_INTEGER = r"\A[+-]?\d+\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_ISO_INSTANT = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?(?:Z|[+-]\d\d:?\d\d)\z"
)

# Epoch milliseconds of 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z.
_FIRST_MILLI = -62_135_596_800_000
_LAST_MILLI = 253_402_300_799_999


def parse_with_end_marker(text: Column, schema: StructType | MapType) -> Column:
    """Parse `text` as the first element of an array whose second element is an end marker.

    The marker is parsed as the second element only if the text is exactly one JSON value.
    Select the result as a separate column, then pass that column to `extract_single_object`.
    """
    marker = f'{{"{_marker_field(schema)}":"{_END_MARKER}"}}'
    wrapped_json = concat(lit(f'{{"{_END_MARKER}":['), text, lit(f",{marker}]}}"))
    wrapper_schema = (
        StructType().add(_END_MARKER, ArrayType(schema)).add("broken", StringType())
    )
    return from_json(wrapped_json, wrapper_schema, _OPTIONS)


def extract_single_object(parsed: Column, schema: StructType | MapType) -> Column:
    """Return the object parsed by `parse_with_end_marker`, or null if the input was not exactly one valid object."""
    elements = parsed[_END_MARKER]
    has_end_marker = get(elements, 1)[_marker_field(schema)] == _END_MARKER
    return when(parsed["broken"].isNull() & has_end_marker, get(elements, 0))


def _marker_field(schema: StructType | MapType) -> str:
    return schema.names[0] if isinstance(schema, StructType) else "end"


def tag_scalars(text: Column) -> Column:
    """Tag field values to preserve their JSON type and formatting when they are parsed as strings.

    The string `"abc"` becomes `"=abc"`, and the number `1.50` becomes `"1.50="`.
    """
    return regexp_replace(text, _NEXT_SCALAR, '$1"$3=$2"')


def untag_scalar(value: Column) -> Column:
    """Remove the tag added by `tag_scalars`, restoring the scalar's original text."""
    return regexp_replace(value, r"\A([^=]*+)=", "$1")


def json_type(value: Column) -> Column:
    """Return the JSON type of a field value parsed from `tag_scalars` output."""
    return first_match(
        {
            "null": value.isNull(),
            "string": value.startswith("="),
            "object": value.startswith("{"),
            "array": value.startswith("["),
            "boolean": value.isin("true", "false"),
        },
        otherwise="number",
    )


def needs_tagging(value: Column) -> Column:
    """Check whether a field parsed as a string could be a nested value or a number reformatted by the parser."""
    return value.rlike(r'\A(?:[\[{]|0\z|-?\d++\.\d++(?:E-?\d++)?\z|"?-?Infinity)')


def as_finite_number(value: Column) -> Column:
    """Parse a decimal string as a finite double, or return null if invalid."""
    number = value.try_cast("double")
    return when(value.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def as_integer(value: Column) -> Column:
    """Parse a string as a 32-bit integer, or return null if invalid."""
    return when(value.rlike(_INTEGER), value.try_cast("int"))


def as_instant(value: Column) -> Column:
    """Parse epoch milliseconds or an ISO 8601 timestamp with an offset. Return null if invalid or outside years 1-9999."""
    with_seconds = regexp_replace(
        translate(value, ",", "."), r"(T\d\d:\d\d)(?!:)", "$1:00"
    )
    epoch_millis = when(value.rlike(_INTEGER), value.try_cast("long")).when(
        value.rlike(_ISO_INSTANT), unix_millis(with_seconds.try_cast("timestamp"))
    )
    return timestamp_millis(
        when(epoch_millis.between(_FIRST_MILLI, _LAST_MILLI), epoch_millis)
    )
