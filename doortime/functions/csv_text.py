"""Parsing of RFC 4180 CSV text stored in a column.

Spark's CSV reader applies one header to all files and silently repairs broken quoting. These
expressions cover the two cases where that is undesirable: delivered files that each have their own
header, and warehouse loads that must reject malformed records.

All repeated groups are possessive, so matching uses constant stack space for any field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'(?>"[^"]*")++'
_STRICT_FIELD = rf'(?>{_QUOTED}|[^",\r\n]*)'
_LENIENT_FIELD = rf"(?:{_QUOTED})?+(?>[^,\r\n]+|\r(?!\n))*+"

# A record cannot start at a leading byte-order mark, a line terminator or the end of the input.
_RECORD_START = r"(?!\A\x{FEFF}|\r?\n|\z)"
_RECORD = rf"{_RECORD_START}{_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+"


def split_records(content: Column) -> Column:
    """Split file content into records, dropping LF or CRLF terminators and empty lines."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 0)


def first_record(content: Column) -> Column:
    """Return a file's first record, or null if it has none."""
    return F.regexp_substr(content, F.lit(_RECORD))


def split_fields(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_QUOTED}|[^,]*+),"), 1
    )
    return F.transform(fields, _unquote)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    content = '(?>[^"]+|"")*+'
    return line.rlike(rf'\A(?>(?:"{content}"|(?!"))[^,]*+,)*+"{content}\z')


def is_valid_record(text: Column, field_count: int) -> Column:
    """Check whether the text is exactly one well-formed record with ``field_count`` fields."""
    return text.rlike(rf"\A{_STRICT_FIELD}(?:,{_STRICT_FIELD}){{{field_count - 1}}}\z")


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
