"""Test raw cell parsing. The malformed values are synthetic and exercise each parsing rule."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, format_string

from tests.factories import make_df
from tests.support import utc
from wardlight.functions import cells, dates
from wardlight.model.layouts import CellType
from wardlight.session import temporary_settings

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

PARSE_CASES = {
    CellType.TEXT: {
        "not available": "not available",
        " N/A": " N/A",
        "  ": "  ",
        "Not Available  ": "Not Available  ",
        "010001": "010001",
    },
    CellType.STRIPPED: {
        "\t a b\r\n": "a b",
        f"{NO_BREAK}é{WIDE_SPACE}": "é",
        "à": "à",
        " N/A": "N/A",
        "  ": "",
        "\N{ZERO WIDTH SPACE}x": "\N{ZERO WIDTH SPACE}x",
    },
    CellType.CODE: {" tx\t": "TX", "ß": "SS"},
    CellType.SCORE: {
        "91": 91,
        "91%": 91,
        "168 minutes": 168,
        "1,234": 1,
        "-.5": Decimal("-0.5"),
        "+7.": 7,
        "1e3": 1,
        "10-20": 10,
        "OP-18": -18,
        "1%2": 12,
        "high": None,
        "%": None,
        "0.00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        "0.00004" + "9" * 60: 0,
        "0" * 60 + "3": 3,
        "99999999.99994": Decimal("99999999.9999"),
        "99999999.99995": None,
        "9" * 5000: None,
        " -1.#IND": -1,
        "\N{ARABIC-INDIC DIGIT THREE}": None,
    },
    CellType.COUNT: {
        "12": 12,
        f" 12{NO_BREAK}": 12,
        "12.0": 12,
        "12.": 12,
        "1e3": 1000,
        "1200E-2": 12,
        ".5e1": 5,
        "-0": 0,
        "0e99": 0,
        "+007": 7,
        "2147483647": 2147483647,
        "-2147483648.000000000000": -2147483648,
        "2147483648": None,
        "1e400": None,
        "1e-400": None,
        "12.5": None,
        "12.000000000000000000001": None,
        "1,234": None,
        "12d": None,
        "0x10": None,
        "Infinity": None,
        "1 2": None,
        ".": None,
    },
    CellType.DATE: {
        "07/01/2021": date(2021, 7, 1),
        "7/1/2021": date(2021, 7, 1),
        f"\t2021-07-01{NO_BREAK}": date(2021, 7, 1),
        "02/29/2024": date(2024, 2, 29),
        "02/29/2023": None,
        "13/01/2023": None,
        "00/10/2023": None,
        "2021-7-1": None,
        "7/1/24": None,
        "2021": None,
        "2021-07-01 10:00": None,
        "x\n07/01/2021": None,
        "12/31/9999": None,
    },
    CellType.FLAG: {
        "Yes": True,
        " TRUE ": True,
        "no": False,
        "False": False,
        "Y": None,
        "1": None,
    },
}


def _parse_texts(spark, texts, parse_expr) -> dict:
    # The shuffle prevents constant folding of the local rows, so the generated code is exercised.
    df = make_df(spark, [(text,) for text in texts], "cell string").repartition(2)
    return dict(df.select("cell", parse_expr).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", CellType, ids=lambda kind: kind.name)
def test_parses_each_cell_type(spark, kind, ansi):
    expected = {**dict.fromkeys([None, *cells.MISSING_TOKENS]), **PARSE_CASES[kind]}
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert _parse_texts(spark, expected, cells.parse_cell("cell", kind)) == expected


def test_date_parser_accepts_only_years_1678_to_2261(spark):
    years_df = spark.range(10000).select(
        "id", format_string("1/1/%04d", "id").alias("cell")
    )
    valid_df = years_df.filter(cells.parse_cell("cell", CellType.DATE).isNotNull())
    assert sorted(row.id for row in valid_df.collect()) == list(range(1678, 2262))


def test_parsers_trim_whitespace_consistently(spark):
    padded = [f"{space}5{space}" for space in cells.WHITE_SPACE]
    assert len(padded) == 25
    assert set(
        _parse_texts(spark, padded, cells.parse_cell("cell", CellType.COUNT)).values()
    ) == {5}
    assert set(
        _parse_texts(
            spark, padded, cells.parse_cell("cell", CellType.STRIPPED)
        ).values()
    ) == {"5"}


def test_counts_integer_digits_after_rounding(spark):
    expected = {
        "-000123.9": 3,
        "99999999.99995": 9,
        "99999999.99994": 8,
        "8" * 70: 70,
        "x": None,
    }
    assert (
        _parse_texts(
            spark,
            expected,
            cells.count_integer_digits(cells.extract_first_number(col("cell"))),
        )
        == expected
    )


def test_calendar_expressions(spark):
    df = make_df(
        spark, [(date(2021, 7, 1), utc(1969, 12, 31, 23, 30))], "day date, at timestamp"
    )
    parts = dates.calendar_parts("day").values()
    actual = df.select(dates.date_key("day"), *parts, dates.utc_date("at")).first()
    assert tuple(actual) == (20210701, 2021, 3, 7, "July", date(1969, 12, 31))
