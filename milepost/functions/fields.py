"""Parse and validate the fields of a comma-separated report line.

A valid integer field is an optional sign followed by ASCII digits and fits in 32 bits. Spark's CSV
reader and casts are more permissive (they trim, unquote and skip blank lines), so the format is
validated here first.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, get, split, substring_index, when

from milepost.reports import FIELDS

FIELD_SEPARATOR = ","
INTEGER_PATTERN = "[+-]?[0-9]++"
# Nine digits always fit in 32 bits.
SHORT_INTEGER_PATTERN = "[+-]?[0-9]{1,9}+"
ANY_FIELD_PATTERN = "[^,]*+"


def extract_field(line: Column, field: str) -> Column:
    """Return the untrimmed text of a field, or null if the line has too few fields."""
    return get(split(line, FIELD_SEPARATOR, len(FIELDS) + 1), FIELDS.index(field))


def is_integer(text: Column) -> Column:
    return text.rlike(rf"\A{INTEGER_PATTERN}\z")


def parse_int(text: Column) -> Column:
    """Parse a field as a 32-bit integer, returning null if it is invalid."""
    return when(is_integer(text), text.try_cast("int"))


def int_parse_error(text: Column) -> Column:
    """Return the reason a field is not a valid 32-bit integer, or null if it is valid."""
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(~is_integer(text), "not_integer")
        .when(text.try_cast("int").isNull(), "overflow")
    )


def fields_match(line: Column, fields: Sequence[str], field_regex: str) -> Column:
    """Check in a single pass that all ``fields`` are present and match ``field_regex``."""
    num_fields = max(map(FIELDS.index, fields)) + 1
    pattern = FIELD_SEPARATOR.join(
        field_regex if field in fields else ANY_FIELD_PATTERN
        for field in FIELDS[:num_fields]
    )
    return line.rlike(rf"\A{pattern}(?:{FIELD_SEPARATOR}|\z)")


def parse_int_unchecked(line: Column, field: str) -> Column:
    """Parse a field already known to be present and numeric, returning null on 32-bit overflow.

    Extracts the field as a substring, which is cheaper than splitting the whole line.
    """
    prefix = substring_index(line, FIELD_SEPARATOR, FIELDS.index(field) + 1)
    return substring_index(prefix, FIELD_SEPARATOR, -1).try_cast("int")


def is_parseable(line: Column, fields: Sequence[str]) -> Column:
    """Check that all ``fields`` are valid 32-bit integers. Other fields are ignored."""
    all_in_range = fields_match(line, fields, INTEGER_PATTERN)
    for field in fields:
        all_in_range &= parse_int_unchecked(line, field).isNotNull()
    return fields_match(line, fields, SHORT_INTEGER_PATTERN) | all_in_range


def format_line() -> Column:
    """Serialize a typed report to a line. A null ``pos`` is omitted along with its comma."""
    return concat_ws(FIELD_SEPARATOR, *(col(field).cast("string") for field in FIELDS))
