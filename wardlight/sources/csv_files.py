"""Read and write CSV files with headers, preserving every field as a raw string."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, split, transform, when

from wardlight.functions import csv_text
from wardlight.model.layouts import LINE_NO
from wardlight.sources.csv_records import MalformedCsvError, read_records
from wardlight.sources.files import exists

# Holds the raw text of a record with more fields than the header; null for all other records.
OVERLONG_RECORD_COLUMN = "_overlong_record"
LIST_SEPARATOR = ";"

# Escape quotes by doubling them. By default, Spark also treats backslashes and NULs as special.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


class AmbiguousHeaderError(ValueError):
    """Raised when multiple header fields normalize to the same column name."""


def normalize_header(cells: Sequence[str | None]) -> list[str]:
    """Return normalized column names, using `_c<index>` for fields with no letters or digits."""
    names = [
        csv_text.normalize_name(cell or "") or f"_c{i}" for i, cell in enumerate(cells)
    ]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise AmbiguousHeaderError(
            f"Several header cells are named {duplicates}: {list(cells)}"
        )
    return names


def read_csv(
    spark: SparkSession,
    path: str,
    position: str = LINE_NO,
    keep_empty_text: bool = False,
    max_record_bytes: int = 16 << 20,
) -> DataFrame:
    """Read a CSV file, or a directory of files sharing a header, with normalized column names.

    The `position` column orders the records. It comes from the file if present; otherwise it is a
    1-based record number. Short records are padded with nulls, and records with extra fields are
    captured in `OVERLONG_RECORD_COLUMN`. Empty fields are null unless they are quoted and
    `keep_empty_text` is set. Files of any size are split across tasks without affecting the
    result. See `read_records` for which files are rejected.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no CSV file or folder {path}")
    headers, records = read_records(spark, path, max_record_bytes, split_regular=True)
    names, *other_headers = {
        tuple(normalize_header(csv_text.split_header(h))) for h in headers
    } or [()]
    if other_headers:
        raise MalformedCsvError(
            f"The files under {path} don't all have the same header"
        )

    def parse_cell(cell: Column) -> Column:
        null_values = [""] if keep_empty_text else ["", '""']
        return when(~cell.isin(null_values), csv_text.unquote(cell))

    def build_column_expr(index: int) -> str:
        regular_expr = (
            f"cell_{index}" if keep_empty_text else f"nullif(cell_{index}, '')"
        )
        irregular_expr = (
            f"if(has_quotes OR get(cells, {index}) <> '', get(cells, {index}), NULL)"
        )
        return f"if(record IS NULL, {regular_expr}, {irregular_expr})"

    # Only irregular records still need splitting. Those without quotes skip the quote-aware regex.
    has_quotes = col("record").contains('"')
    parsed_cells = transform(csv_text.split_raw_cells(col("record")), parse_cell)
    cells = when(has_quotes, parsed_cells).otherwise(split("record", ","))
    column_exprs = {
        **{name: build_column_expr(index) for index, name in enumerate(names)},
        OVERLONG_RECORD_COLUMN: f"if(size(cells) > {len(names)}, record, NULL)",
    }
    return records.withColumns({"cells": cells, "has_quotes": has_quotes}).selectExpr(
        f"bigint({column_exprs.pop(position, 'position')}) AS {position}",
        *(f"{expr} AS `{name}`" for name, expr in column_exprs.items()),
    )


def read_written_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read `write_csv` output cast to the given types, keeping empty strings distinct from null."""
    raw_df = read_csv(spark, path, keep_empty_text=True)
    return raw_df.select(
        *(col(name).cast(dtype) for name, dtype in column_types.items())
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. An empty DataFrame writes only the header.

    Nulls become empty fields, empty strings are quoted, and string arrays are joined into one field.
    """
    array_columns = [name for name, dtype in rows.dtypes if dtype == "array<string>"]
    flattened_df = rows.withColumns(
        {name: array_join(name, LIST_SEPARATOR) for name in array_columns}
    )
    flattened_df.write.csv(
        path,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_QUOTE_OPTIONS,
    )
