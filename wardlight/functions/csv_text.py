"""Parsing of CSV text stored in a column, where Spark's CSV file reader can't be used.

Commas separate cells and LF or CRLF ends a record. A cell that starts with a double quote may hold
commas, line breaks and doubled quotes. All quantifiers are possessive, so that very large cells and
malformed quoting can't cause regex backtracking or a stack overflow.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

_CELL = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_RECORD = rf"(?!{_BYTE_ORDER_MARK}|\r?\n|\z){_CELL}(?:,{_CELL})*+"
_FULLY_QUOTED = r'\A(?:"[^"]*+")++\z'
_NOT_ALPHANUMERIC = "[^a-z0-9]+"


def records(text: Column | str) -> Column:
    """Extract all records, including the header, skipping any byte-order mark and empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def extract_header(text: Column | str) -> Column:
    """Return the header record, or null if the text has no records."""
    return regexp_substr(text, lit(_RECORD))


def split_raw_cells(record: Column) -> Column:
    """Split a record into cells, keeping quotes so that callers `unquote` only those they use."""
    regex_cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)
    return when(record.contains('"'), regex_cells).otherwise(split(record, ","))


def unquote(cell: Column) -> Column:
    """Unquote and unescape a cell from `split_raw_cells`. Only fully quoted cells are changed."""
    inner = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"') & cell.rlike(_FULLY_QUOTED), inner).otherwise(cell)


def select_cells(cells: Column, positions: Column) -> Column:
    """Select and unquote raw cells by 1-based position. Empty or missing cells become null."""
    selected = transform(positions, lambda position: try_element_at(cells, position))
    return transform(selected, lambda cell: when(~cell.isin("", '""'), unquote(cell)))


def column_name(header: Column) -> Column:
    """Normalize a header cell to snake_case: 'City/Town' to 'city_town', 'Score (%)' to 'score'."""
    return btrim(regexp_replace(lower(header), _NOT_ALPHANUMERIC, "_"), lit("_"))


def normalize_name(header: str) -> str:
    """Normalize a schema field name. Python equivalent of `column_name`."""
    return re.sub(_NOT_ALPHANUMERIC, "_", header.lower()).strip("_")


def split_header(header: str) -> list[str]:
    """Split a header into raw cells to build a schema. Python equivalent of `split_raw_cells`."""
    return re.findall(f",({_CELL})", f",{header}")
