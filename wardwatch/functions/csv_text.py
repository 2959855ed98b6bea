"""Parse CSV text stored in a column.

Spark's CSV reader needs one schema for all files and `from_csv` parses a single record, whereas
each source file has its own header. The dialect is RFC 4180 with LF or CRLF line endings, and a
quote inside an unquoted cell is literal. All quantifiers are possessive, so matching takes linear
time and constant stack space regardless of cell length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Cell values treated as missing.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CELL = rf'(?:"{_QUOTED_TEXT}"|(?!")){_PLAIN_TEXT}'
_RECORD = rf"{_CELL}(?:,{_CELL})*+"
_LINE_END = r"(?:\r?\n)"
_BYTE_ORDER_MARK = r"(?:\A\uFEFF)?+"


def has_balanced_quotes(content_col: str) -> Column:
    """Return whether every quoted cell in the CSV text is closed."""
    return col(content_col).rlike(
        rf"\A{_BYTE_ORDER_MARK}(?:{_RECORD}{_LINE_END})*+{_RECORD}\z"
    )


def split_records(content_col: str) -> Column:
    """Split CSV text into records, header included, dropping any BOM and empty lines."""
    pattern = rf"\G{_BYTE_ORDER_MARK}{_LINE_END}*+(?!\z)({_RECORD})(?:{_LINE_END}|\z)"
    return regexp_extract_all(content_col, lit(pattern), 1)


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = replace(regexp_extract(cell, pattern, 1), lit('""'), lit('"'))
    suffix = regexp_extract(cell, pattern, 2)
    return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)


def split_cells(record: Column) -> Column:
    """Split a record into cells and unquote them."""
    raw_cells = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_CELL}),"), 1)
    unquoted_cells = transform(raw_cells, _unquote)
    return when(record.contains('"'), unquoted_cells).otherwise(split(record, ","))


def is_missing(cell: Column) -> Column:
    """Return whether a cell is null or one of `NULL_MARKERS`."""
    return cell.isNull() | cell.isin(*NULL_MARKERS)
