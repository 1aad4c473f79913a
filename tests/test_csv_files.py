"""Tests for reading and writing CSV files. The malformed files are synthetic."""

import csv
import io
import random
from functools import partial

import pytest

from tests.factories import make_df
from tests.support import sorted_rows
from wardlight.session import temporary_settings
from wardlight.sources.csv_files import (
    OVERLONG_RECORD_COLUMN,
    AmbiguousHeaderError,
    read_csv,
    read_written_csv,
    write_csv,
)
from wardlight.sources.outputs import publish_outputs, replacing_outputs

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
TEXT_FIELDS = ("first", "unfinished")


@pytest.fixture(params=["1g", "100"], ids=["whole", "split"])
def read(spark, request):
    """Yield the CSV reader, configured for one task per file or one per 100-byte split."""
    with temporary_settings(spark, {SPLIT_BYTES: request.param}):
        yield partial(read_csv, spark)


def _write_file(tmp_path, text: str, name: str = "extract.csv") -> str:
    (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path / name)


def test_normalises_headers_and_preserves_raw_values(read, tmp_path):
    text = '\N{BYTE ORDER MARK}Facility ID,City/Town,__ZIP  Code_\n010001,"A ""B"", C"," x\ny\\"\n'
    df = read(_write_file(tmp_path, text))
    assert sorted_rows(df, "facility_id", "city_town", "zip_code") == [
        ("010001", 'A "B", C', " x\ny\\")
    ]


def test_pads_short_records_and_flags_overlong_records(read, tmp_path):
    df = read(_write_file(tmp_path, "a,b\r\n1\r\n\r\n2,3,\r\n4,5\r\n"))
    assert sorted_rows(df, "line_no", "a", "b", OVERLONG_RECORD_COLUMN) == [
        (1, "1", None, None),
        (2, "2", "3", "2,3,"),
        (3, "4", "5", None),
    ]


def test_folder_records_are_numbered_in_file_order(read, tmp_path):
    _write_file(tmp_path, "n\n1\n2\n", "a.csv")
    _write_file(tmp_path, "n\n" + "".join(f"{n}\n" for n in range(3, 500)), "b.csv")
    _write_file(tmp_path, "n\n500\n", "c.csv")
    expected = [(n, str(n)) for n in range(1, 501)]
    assert sorted_rows(read(str(tmp_path)), "line_no", "n") == expected


def test_missing_file_raises(read, tmp_path):
    with pytest.raises(FileNotFoundError):
        read(str(tmp_path / "absent.csv"))


def test_ambiguous_header_raises(read, tmp_path):
    with pytest.raises(AmbiguousHeaderError, match="state"):
        read(_write_file(tmp_path, "State,State #\nTX,1\n"))


def test_round_trip_preserves_values(spark, read, tmp_path):
    cells = [
        " padded\t",
        'say "hi"',
        '"',
        "a,b",
        "two\nlines",
        "cr\r\nlf",
        "\\",
        '\\"',
        "#é",
        None,
    ]
    rng = random.Random(2)
    alphabet = 'a ,"\\\n\r\t#\0\N{BYTE ORDER MARK}\N{HOSPITAL}\N{LINE SEPARATOR}'
    cells += ["".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(400)]
    rows = [(10 * n, cell, cell) for n, cell in enumerate(cells)]
    write_csv(
        make_df(spark, rows, "line_no bigint, a string, b string"),
        str(tmp_path / "out"),
    )
    assert sorted_rows(read(str(tmp_path / "out")), "line_no", "a", "b") == rows


def test_rejects_are_overwritten_only_on_success_even_with_empty_output(
    spark, tmp_path
):
    def read_output() -> list[dict]:
        return [
            row.asDict()
            for row in spark.read.csv(f"{tmp_path}/out", header=True).collect()
        ]

    df = make_df(spark, [("x", ["a", "b"])], "id string, rules array<string>")
    publish_outputs(spark, str(tmp_path), {"out": df})
    with pytest.raises(InterruptedError), replacing_outputs(
        spark, str(tmp_path)
    ) as staging_dir:
        write_csv(df.union(df), f"{staging_dir}/out")
        raise InterruptedError
    assert read_output() == [{"id": "x", "rules": "a;b"}]
    publish_outputs(spark, str(tmp_path), {"out": df.limit(0)})
    assert read_output() == []


@pytest.mark.parametrize("read", ["1g", "16", "5"], indirect=True)
def test_edge_cases_parse_identically_across_split_sizes(read, tmp_path):
    text = (
        '\n"a\n",b\r\n1,lf\n"a\n",b\n"St. Mary" Hospital,5" pipe\r2,cr\r3,crlf\r\n,\n'
    )
    df = read(_write_file(tmp_path, text + '"x\r\n\n\n\n\n\n\n\n\n\ny\r","""\n"'))
    assert sorted_rows(df) == [
        (1, "1", "lf", None),
        (2, "a\n", "b", None),
        (3, '"St. Mary" Hospital', '5" pipe', None),
        (4, "2", "cr", None),
        (5, "3", "crlf", None),
        (6, None, None, None),
        (7, "x\r" + 10 * "\n" + "y\r", '"\n', None),
    ]


def test_file_with_cr_line_endings_is_splittable(read, tmp_path):
    df = read(
        _write_file(
            tmp_path, "n,text\r" + "".join(f'{n},"a\rb"\r' for n in range(1, 60))
        )
    )
    assert sorted_rows(df, "line_no", "n", "text") == [
        (n, str(n), "a\rb") for n in range(1, 60)
    ]
    num_partitions = df.selectExpr("spark_partition_id()").distinct().count()
    assert num_partitions == (
        6 if df.sparkSession.conf.get(SPLIT_BYTES) == "100" else 1
    )


def test_collects_only_text_spanning_split_boundaries(spark, tmp_path, monkeypatch):
    long_cell = "line\n" * 20_000
    path = _write_file(tmp_path, "a\n" + "plain\n" * 100_000 + f'"{long_cell}"\n')
    df_class, collected = type(spark.range(0)), []
    original_collect = df_class.collect

    def collect_spy(df) -> list:
        collected.append(original_collect(df))
        return collected[-1]

    with monkeypatch.context() as patch, temporary_settings(
        spark, {SPLIT_BYTES: "40000"}
    ):
        patch.setattr(df_class, "collect", collect_spy)
        df = read_csv(spark, path)
    fragments = [
        row[name] or b"" for rows in collected for row in rows for name in TEXT_FIELDS
    ]
    assert sum(map(len, fragments)) < 2 * len(long_cell)
    assert sorted_rows(df.filter("a <> 'plain'"), "line_no", "a") == [
        (100_001, long_cell)
    ]


def test_typed_round_trip_distinguishes_empty_string_from_null(spark, tmp_path):
    rows = [("", 1), (None, None), ("x", -2)]
    write_csv(make_df(spark, rows, "id string, n int"), str(tmp_path / "out"))
    result_df = read_written_csv(
        spark, str(tmp_path / "out"), {"id": "string", "n": "int"}
    )
    assert sorted_rows(result_df) == [(None, None), ("", 1), ("x", -2)]


def test_invalid_utf8_does_not_drop_records(read, tmp_path):
    (tmp_path / "latin.csv").write_bytes(b"n,name\n1,Cl\xednica\n2,Clinic\n")
    df = read(str(tmp_path / "latin.csv")).selectExpr(
        "n", "make_valid_utf8(name) AS name"
    )
    assert sorted_rows(df) == [
        ("1", "Cl\N{REPLACEMENT CHARACTER}nica"),
        ("2", "Clinic"),
    ]
