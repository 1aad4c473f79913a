"""Test the CLI end to end, from CSV ingestion to reports."""

from pathlib import Path

import pytest

from tests.factories import make_raw_hospital, make_raw_measure, write_extracts
from tests.support import sorted_rows
from wardlight.cli import JOBS, main
from wardlight.session import temporary_settings
from wardlight.sources.database import SETTINGS_PREFIX, Database, read_database
from wardlight.sources.snapshots import Snapshot
from wardlight.sources.warehouse_store import open_warehouse


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Return a folder containing a data release and the warehouse built from it by the CLI."""
    folder = tmp_path_factory.mktemp("cli")
    write_extracts(
        folder / "input",
        hospital_general=[make_raw_hospital(), make_raw_hospital("H2", state="CA")],
        timely_care=[
            make_raw_measure(score="10", measure_name="Emergency wait"),
            make_raw_measure("H2", "30"),
            make_raw_measure(end_date="1/1/2020"),
        ],
    )
    assert (
        main(["refresh", *_folder_args(folder, "input", "rejects", "warehouse")])
        is None
    )
    return folder


def _folder_args(base_dir, *names: str) -> list[str]:
    return [f"--{name}={base_dir / name}" for name in names]


def test_strict_refresh_fails_on_invalid_row(home):
    assert "violations" in main(
        ["refresh", "--strict", *_folder_args(home, "input", "rejects", "warehouse")]
    )


def test_missing_input_returns_error_message(spark, tmp_path):
    assert main(["profile", f"--input={tmp_path}"]).startswith("There is no CSV file")


def test_check_passes_on_built_warehouse(home):
    assert main(["check", *_folder_args(home, "warehouse")]) is None


def test_profile_prints_to_stdout(home, capsys):
    main(["profile", *_folder_args(home, "input")])
    assert "facility_name" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("report", "column", "value"),
    [
        ("state_summary", "avg_measure_score", 30.0),
        ("state_benchmark", "national_avg_score", 20.0),
    ],
)
def test_report_applies_filters(spark, home, tmp_path, report, column, value):
    options = ["--state=CA", "--year=2023", f"--save={tmp_path / 'out'}"]
    main(["report", report, *_folder_args(home, "warehouse"), *options])
    assert sorted_rows(spark.read.parquet(str(tmp_path / "out")), "state", column) == [
        ("CA", value)
    ]


@pytest.mark.parametrize(
    ("report", "columns", "row"),
    [
        (
            "er_wait_by_region",
            "avg_er_wait_score national_avg_er_wait_score",
            (10.0, 20.0),
        ),
        ("performance_ranking", "facility_id national_rank", ("H1", 2)),
        ("rank_by_ownership", "facility_id ownership_rank", ("H1", 2)),
        (
            "direction_adjusted_index",
            "facility_id quality_index",
            ("H1", pytest.approx(0.5**0.5)),
        ),
    ],
)
def test_state_filter_does_not_affect_national_metrics(
    spark, home, tmp_path, report, columns, row
):
    main(
        [
            "report",
            report,
            *_folder_args(home, "warehouse"),
            "--state=TX",
            f"--save={tmp_path}/out",
        ]
    )
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/out"), *columns.split()) == [row]


def test_lands_and_merges_release_then_replays_rejects(spark, home):
    assert main(["land", *_folder_args(home, "input", "landing")]) is None
    assert main(["merge", *_folder_args(home, "input", "rejects", "warehouse")]) is None
    assert main(["replay-rejects", *_folder_args(home, "rejects", "warehouse")]) is None
    assert (
        Snapshot.latest(spark, str(home / "landing")).read("timely_care").count() == 3
    )
    assert sorted_rows(
        open_warehouse(spark, str(home / "warehouse")).facts, "score"
    ) == [(10,), (30,)]


def test_reports_are_published(spark, home):
    main(["publish-reports", *_folder_args(home, "warehouse", "reports")])
    assert (
        Snapshot.latest(spark, str(home / "reports")).read("state_summary").count() == 2
    )


def test_load_database_requires_connection_settings(spark, home, tmp_path):
    command = ["load-database", *_folder_args(home, "warehouse")]
    assert SETTINGS_PREFIX in main(command)
    database = Database.embedded(spark, str(tmp_path))
    with temporary_settings(spark, {f"{SETTINGS_PREFIX}url": database.url}):
        assert main(command) is None
    assert read_database(spark, database).facts.count() == 2


def test_job_writes_to_output_dir_when_supported(spark, small_folder, tmp_path):
    options = [f"--data={small_folder}", f"--output-dir={tmp_path}"]
    assert main(["job", "hospital_rejects", *options]) is None
    assert (tmp_path / "rejected_dim_hospital").is_dir()
    assert "--save" in main(["job", "national_kpis", *options])


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"| `{name}`" not in job_docs] == []
