"""Parsing and strict type casting of CSV text stored in a column.

Spark's CSV reader applies one column order to all files and parses values leniently. External
files each have their own header, and their values must strictly match the declared types.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# All quantifiers are possessive, so long fields match in linear time without growing the stack.
_FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"(?:\A\uFEFF)?+(?!\r?\n|\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Upper bound on records per file: a string is under 2 GB and a record is at least two bytes.
_MAX_RECORDS = 1 << 30


def records(content: Column) -> Column:
    """Split a file into records, header first, dropping the BOM, line endings and empty lines."""
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 1)


def extract_data_records(content: Column) -> Column:
    """Return a file's records, excluding the header."""
    return F.slice(records(content), 2, _MAX_RECORDS)


def has_header(content: Column) -> Column:
    """Check whether a file contains at least one record."""
    return content.rlike(_RECORD_PATTERN)


def extract_header(content: Column) -> Column:
    """Return the raw text of a file's first record."""
    return F.regexp_extract(content, _RECORD_PATTERN, 1)


def header(content: Column) -> Column:
    """Return a file's column names, or null if it has no header. Only the header is parsed."""
    return F.when(has_header(content), fields(extract_header(content)))


def ends_in_quotes(line: Column, begins_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field."""
    text = F.concat(F.lit('"'), line) if begins_in_quotes else line
    return text.rlike(r'\A(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"')


def fields(record: Column) -> Column:
    """Split a record into unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def value(field: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`, returning null if it is empty or malformed."""
    if isinstance(data_type, StringType):
        return F.when(field != "", field)
    text = (
        F.substring_index(field, ".", 1)
        if isinstance(data_type, IntegralType)
        else field
    )
    return F.when(
        field.rlike(rf"\A(?:{_get_type_pattern(data_type)})\z"),
        text.try_cast(data_type),
    )


def is_valid_field(field: Column, parsed: Column, data_type: DataType) -> Column:
    """Check whether a field is null, empty or in range, given its `parsed` result from `value`."""
    if isinstance(data_type, StringType):
        return F.lit(True)
    in_range = parsed.isNotNull()
    if isinstance(data_type, DoubleType | FloatType):
        in_range &= F.abs(parsed) < float("inf")
    return in_range | (F.coalesce(field, F.lit("")) == "")


def _get_type_pattern(data_type: DataType) -> str:
    match data_type:
        case IntegralType():
            # Exporters write integer columns as floats when they contain nulls.
            return r"-?[0-9]+(\.0)?"
        case DecimalType(scale=0):
            return "-?[0-9]+"
        case DecimalType(scale=scale):
            return rf"-?[0-9]+(\.[0-9]{{1,{scale}}})?"
        case DoubleType() | FloatType():
            return r"-?[0-9]+(\.[0-9]+)?"
        case DateType():
            return _DATE_PATTERN
        case TimestampNTZType():
            return _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?"
        case BooleanType():
            return "True|False"
    raise TypeError(f"A CSV column cannot be declared as {data_type.simpleString()}")
