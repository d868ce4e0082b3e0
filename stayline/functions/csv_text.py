"""Expressions for parsing CSV content stored in a string column.

``from_csv`` parses a single record with a known schema. An uploaded file has many records and its
own schema, so it is split with regular expressions instead. The quantifiers are possessive:
matching never backtracks, and neither time per character nor stack depth grows with file size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that source files use for missing values.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_BYTE_ORDER_MARK = "\ufeff"
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
# Quoting can only begin at the start of a field. An unclosed quote runs to the end of the file.
_QUOTED = rf'(?:"{_INSIDE_QUOTES}"?+)?+'
_FIELD_IN_FILE = rf"{_QUOTED}[^,\r\n]*+"
_FIELD = rf"{_QUOTED}[^,]*+"
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+'
_WELL_FORMED_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+|(?!")[^,]*+)'
_QUOTED_PARTS = rf'\A"({_INSIDE_QUOTES})"?+([^,]*+)'
_NUMBER = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def split_records(content: Column) -> Column:
    """Split CSV content into records, header first, dropping BOM, line endings and empty lines."""
    start = F.when(content.startswith(_BYTE_ORDER_MARK), 2).otherwise(1)
    record_pattern = rf"(?=[^\r\n]){_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+"
    return F.regexp_extract_all(F.substr(content, start), F.lit(record_pattern), 0)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted field values."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    unquoted = F.transform(raw_fields, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def has_unclosed_quote(record: Column) -> Column:
    """Check whether the record ends inside a quoted field."""
    return ~record.rlike(rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z")


def has_text_after_quote(record: Column) -> Column:
    """Check whether any field has trailing characters after its closing quote."""
    return ~record.rlike(rf"\A{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+\z")


def null_if_missing(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(*markers), text)


def parse_number(text: Column) -> Column:
    """Parse a double with optional sign, decimal point and exponent. Return null if invalid."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_PARTS, 1), F.lit('""'), F.lit('"')
    )
    trailing = F.regexp_extract(field, _QUOTED_PARTS, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, trailing)).otherwise(field)
