"""Parse and serialize individual RFC 4180 CSV records.

``from_csv`` requires a fixed schema and parses malformed quoting permissively. These expressions
accept any number of fields and detect malformed records. All regex quantifiers are possessive, so
matching time is linear in the record length.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatekit.functions.text import matches

QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_TEXT}"|[^",]*+)'
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Null representation used by database bulk loaders.
NULL_MARKER = r"\N"


def is_record(text: Column) -> Column:
    """Return whether the text is one complete CSV record with valid quoting."""
    return ~text.contains('"') | matches(text, f"{FIELD}(?:,{FIELD})*+")


def raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({FIELD})")
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        is_record(record), quoted_fields
    )


def field_text(raw: Column) -> Column:
    """Unquote a raw field. An empty field becomes null unless it is quoted."""
    unquoted = F.replace(
        raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(raw.startswith('"'), unquoted).when(raw != "", raw)


def field_value(raw: Column) -> Column:
    """Unquote a raw field. An empty field becomes null even if it is quoted."""
    return F.when(raw != '""', field_text(raw))


def drop_byte_order_mark(text: Column) -> Column:
    """Strip a leading byte-order mark (BOM)."""
    return F.regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")


def parse_header_names(header: Column) -> Column:
    """Parse a header into an array of column names, with null for empty names.

    A missing or malformed header yields an empty array.
    """
    names = F.transform(raw_fields(drop_byte_order_mark(header)), field_value)
    return F.coalesce(names, F.array().cast("array<string>"))


def _wrap_in_quotes(text: Column) -> Column:
    return F.concat(F.lit('"'), text, F.lit('"'))


def bulk_field(text: Column) -> Column:
    """Serialize a value as a bulk-load field, quoting only when needed to avoid ambiguity."""
    needs_quotes = reduce(or_, map(text.contains, ',"\r\n'), text == NULL_MARKER)
    quoted = _wrap_in_quotes(F.replace(text, F.lit('"'), F.lit('""')))
    return F.when(text.isNull(), NULL_MARKER).when(needs_quotes, quoted).otherwise(text)


def bulk_value(raw: Column) -> Column:
    """Deserialize a raw field written by :func:`bulk_field`."""
    return F.when(raw != NULL_MARKER, F.coalesce(field_text(raw), F.lit("")))


def escaped_field(text: Column) -> Column:
    """Quote a value, backslash-escaping quotes and backslashes. Nulls use the unquoted marker."""
    escaped = F.regexp_replace(text, r'["\\]', r"\\$0")
    return F.coalesce(_wrap_in_quotes(escaped), F.lit(NULL_MARKER))
