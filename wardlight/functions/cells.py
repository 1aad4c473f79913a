"""Parsers for raw cell text. Invalid input returns null and never raises, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    substring,
    substring_index,
    transform,
    upper,
    when,
)

from wardlight.model.layouts import CellType
from wardlight.model.tables import SCORE_TYPE

# Null placeholders written by publishers, spreadsheets and export tools, matched as whole cells.
MISSING_TOKENS = (
    "",
    " ",
    "Not Available",
    "Not Available ",
    "Not Applicable",
    "Not Applicable ",
    "N/A",
    "NA",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(ord("\N{EN QUAD}"), ord("\N{HAIR SPACE}") + 1)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

_FIRST_NUMBER = r"[-+]?[0-9]*\.?[0-9]+"
_NUMBER = r"[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?"
_NONZERO_DIGIT = r"\A[^eE1-9]*+[1-9]"
_TOO_MANY_DIGITS = _NONZERO_DIGIT + r"[0-9.]{11}[0.]*+[1-9]"

# Matches years 1678 to 2261. Dates outside that range are placeholders or typos, e.g. 12/31/9999.
_YEAR = "(167[89]|16[89][0-9]|1[7-9][0-9]{2}|2[01][0-9]{2}|22[0-5][0-9]|226[01])"
_DATE = f"([0-9][0-9]?)/([0-9][0-9]?)/{_YEAR}|{_YEAR}-([0-9][0-9])-([0-9][0-9])"

# Nearly all scores, counts and dates use these formats, which are several times faster to parse.
_FAST_PATH_SCORE = r"\A[0-9]{1,7}+(?:\.[0-9]{1,4}+)?+\z"
_FAST_PATH_COUNT = r"\A[0-9]{1,9}\z"
_FAST_PATH_DATE = r"\A[0-9]{2}/[0-9]{2}/20[0-9]{2}\z"


def _full_match_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire cell, allowing surrounding whitespace."""
    return rf"(?U)\A\s*+(?:{pattern})\s*+\z"


def is_present(column: str) -> Column:
    """Return whether the column's untrimmed value is neither null nor a missing-value token."""
    return expr(f"`{column}` IS NOT NULL AND `{column}` NOT IN {MISSING_TOKENS}")


def null_if_missing(column: str) -> Column:
    """Replace missing-value tokens in the column with null."""
    return parse_cell(column, CellType.TEXT)


def strip(cell: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    # Trimming by a character set is slow, so skip it when both ends are visible ASCII.
    utf8 = cell.cast("binary")
    first = substring(utf8, 1, 1)
    last = substring(utf8, -1, 1)
    is_trimmed = (least(first, last) >= b"!") & (greatest(first, last) <= b"~")
    return when(is_trimmed, cell).otherwise(btrim(cell, lit(WHITE_SPACE)))


def read_code(cell: Column) -> Column:
    """Trim and uppercase a case-insensitive code, such as a state abbreviation."""
    return upper(strip(cell))


def remove_percent_signs(cell: Column) -> Column:
    """Remove all percent signs from the text."""
    return replace(cell, lit("%"))


def extract_first_number(cell: Column) -> Column:
    """Extract the first signed decimal number as text, ignoring percent signs; null if absent."""
    return regexp_substr(remove_percent_signs(cell), lit(_FIRST_NUMBER))


def read_score(cell: Column) -> Column:
    """Parse the first number to four decimal places: '168 minutes' is 168 and '1,234' is 1."""
    return (
        when(cell.rlike(_FAST_PATH_SCORE), cell)
        .otherwise(extract_first_number(cell))
        .try_cast(SCORE_TYPE)
    )


def count_integer_digits(number: Column) -> Column:
    """Count the integer digits of any `extract_first_number` result, rounded to four decimals."""
    digits = regexp_replace(number, r"\A[-+]?0*+", "")
    has_rounding_carry = digits.rlike(r"\A9*+\.9999[5-9]")
    return F.length(substring_index(digits, ".", 1)) + has_rounding_carry.cast("int")


def read_count(cell: Column) -> Column:
    """Parse the cell as a 32-bit integer. Accepts '12', '12.0' and '1e3', not '12.5' or '1,234'."""

    def cast_if_integer(value: Column) -> Column:
        # Check the text too: a double can drop a fraction through precision loss or underflow.
        is_integer = (value % 1 == 0) & (value != 0) & ~cell.rlike(_TOO_MANY_DIGITS)
        return when(is_integer | ~cell.rlike(_NONZERO_DIGIT), value.try_cast("int"))

    number = nullif(
        regexp_extract(cell, _full_match_pattern(f"({_NUMBER})"), 1), lit("")
    )
    # Using `transform` parses the number once. It also stops codegen from fusing all of a row's
    # parsers into one method, which would be too large to JIT-compile and twice as slow.
    fallback = get(transform(array(number.try_cast("double")), cast_if_integer), 0)
    return when(cell.rlike(_FAST_PATH_COUNT), cell.try_cast("int")).otherwise(fallback)


def read_date(cell: Column) -> Column:
    """Parse the entire cell as a valid date in M/d/yyyy or yyyy-MM-dd format."""
    parts = (
        substring(cell, start, length) for start, length in ((7, 4), (1, 2), (4, 2))
    )
    # Non-date text matches the last regex alternative and becomes "--", which casts to null.
    fallback = regexp_replace(
        cell, _full_match_pattern(_DATE) + r"|(?s)\A.*", "$3$4-$1$5-$2$6"
    )
    normalized = when(cell.rlike(_FAST_PATH_DATE), concat_ws("-", *parts)).otherwise(
        fallback
    )
    return normalized.try_cast("date")


def read_flag(cell: Column) -> Column:
    """Parse 'yes'/'true' and 'no'/'false' as booleans, ignoring case and surrounding whitespace."""
    token = lower(strip(cell))
    return when(token.isin("yes", "true"), True).when(token.isin("no", "false"), False)


_PARSERS = {
    CellType.TEXT: lambda cell: cell,
    CellType.STRIPPED: strip,
    CellType.CODE: read_code,
    CellType.SCORE: read_score,
    CellType.COUNT: read_count,
    CellType.DATE: read_date,
    CellType.FLAG: read_flag,
}


def parse_cell(column: str, cell_type: CellType) -> Column:
    """Parse a raw column as the given type, returning null for missing-value tokens."""
    value = _PARSERS[cell_type](col(column))
    # Tokens also parse to null as counts, but that is slow and common, so counts keep the check.
    tokens_parse_to_null = cell_type in (CellType.DATE, CellType.FLAG)
    return value if tokens_parse_to_null else when(is_present(column), value)
