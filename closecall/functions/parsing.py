"""Parse raw fields into typed values. Invalid input becomes null."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    date_add,
    inline,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    trim,
    try_to_date,
    when,
)

_ISO_DAY = r"^ *+((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]|\z)"
_DECIMAL = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_CSV_FIELD = r'\G( *+"(?:[^"]++|"")*+" *+|[^,]*+),'
_QUOTED = r'(?s)^"(.*)"\z'

# Spreadsheet serial dates count days from this epoch and cover the years 1900 to 9999.
_SERIAL_EPOCH = dt.date(1899, 12, 30)
_FIRST_SERIAL = (dt.date(1900, 1, 1) - _SERIAL_EPOCH).days
_LAST_SERIAL = (dt.date(9999, 12, 31) - _SERIAL_EPOCH).days


def is_finite(number: Column) -> Column:
    """Check that a number is finite; null stays null. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal. Stricter than a cast, which also accepts ``1d`` and ``0x1p3``."""
    return when(text.rlike(_DECIMAL), finite(text.try_cast("double")))


def parse_date(text: Column, date_format: str | None = None) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date, ignoring any suffix that starts with a space or ``T``.

    ``date_format`` is an optional fallback Spark datetime pattern, such as ``dd/MM/yyyy``.
    """
    iso_date = regexp_extract(text, _ISO_DAY, 1).try_cast("date")
    return (
        iso_date
        if date_format is None
        else coalesce(iso_date, try_to_date(trim(text), date_format))
    )


def serial_date(serial: Column) -> Column:
    """Convert a spreadsheet serial number to a date, dropping the fractional time of day."""
    in_range = (serial >= _FIRST_SERIAL) & (serial < _LAST_SERIAL + 1)
    return when(in_range, date_add(lit(_SERIAL_EPOCH), serial.try_cast("int")))


def csv_fields(line: Column) -> Column:
    """Split a CSV line on commas outside double quotes. Use ``unquote`` to get a field's value.

    Spark's CSV reader requires one schema for all files, but here the schema varies by file.
    """
    quoted_split = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD))
    return when(line.contains('"'), quoted_split).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the surrounding quotes and spaces from a CSV field."""
    unquoted = regexp_replace(trim(field), _QUOTED, "$1")
    return trim(when(field.contains('"'), unquoted).otherwise(field))


def array_index_of(names: Column, name: str) -> Column:
    """Return the zero-based index of the first ``name`` in an array, or null if not found."""
    return nullif(array_position(names, name), lit(0)).cast("int") - 1


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap the named columns in a single-row generator to block predicate pushdown.

    Spark pushes a filter on a plain column down to the raw text and re-parses it for each
    reference. It cannot push a filter through a generator.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )
