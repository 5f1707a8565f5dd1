"""Strict validation and parsing of uploaded CSV lines.

Spark's CSV reader tolerates malformed quoting and cannot report one file's invalid header without
failing the whole job. Uploads are untrusted, so each line is validated before it is split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    substr,
    substring,
    transform,
    when,
)

from cardsift.functions.validity import ascii_lower
from cardsift.schema import FIELDS, UNLABELED_FIELDS

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def strip_byte_order_mark(line: Column) -> Column:
    """Remove the leading byte order mark (BOM) that spreadsheet exports add."""
    return when(line.startswith(_BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)


def classify_header(header: Column) -> Column:
    """Classify a header as ``full``, ``unlabeled``, ``reordered`` or ``unknown``.

    Case, padding and quotes are ignored.
    """
    names = transform(
        split(ascii_lower(header), ","), lambda name: btrim(name, lit(' "'))
    )
    has_expected_names = sort_array(names).isin(
        lit(sorted(FIELDS)), lit(sorted(UNLABELED_FIELDS))
    )
    return (
        when(names == lit(list(FIELDS)), "full")
        .when(names == lit(list(UNLABELED_FIELDS)), "unlabeled")
        .when(has_expected_names, "reordered")
        .otherwise("unknown")
    )


def has_valid_quoting(line: Column) -> Column:
    """Check that quotes enclose only whole fields and embedded quotes are escaped by doubling."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def split_fields(line: Column) -> Column:
    """Split a line with valid quoting into an array of fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape embedded ones. Empty fields become null."""
    stripped = substring(field, lit(2), length(field) - 2)
    unescaped = when(field.startswith('"'), replace(stripped, lit('""'), lit('"')))
    return when(~field.isin("", '""'), unescaped.otherwise(field))
