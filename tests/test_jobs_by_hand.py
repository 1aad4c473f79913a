"""Tests that run jobs on a small dataset and compare them with hand-calculated results.

The jobs and their reference SQL could share a logic error, so the expected values are
independent of both.
"""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.factories import (
    make_delivery,
    make_extracts,
    make_fact,
    feed,
    make_hospital,
    make_raw_hospital,
    make_raw_measure,
    warehouse,
)
from tests.support import read_csv_folder, sorted_rows
from wardlight.jobs import analytics, build, files, merges, quality, reports
from wardlight.model.layouts import (
    COMPLICATIONS,
    PATIENT_EXPERIENCE,
    READMISSIONS,
    TIMELY_CARE,
)
from wardlight.plans.recovery import replay_rejects
from wardlight.reports.slicers import Slicers
from wardlight.sources.data_folder import STORED_NAMES
from wardlight.sources.snapshots import Snapshot
from wardlight.sources.warehouse_store import open_warehouse

JAN_22 = date(2022, 1, 1)
JAN = date(2023, 1, 1)
MARCH = date(2023, 3, 31)
APRIL = date(2023, 4, 1)

HOSPITALS = [
    make_hospital("A", type="Acute", ownership="Public", overall_rating=2),
    make_hospital("B", type="Acute", overall_rating=4),
    make_hospital("C", state="CA", ownership="Public"),
    make_hospital("D", state="PR", ownership="public", overall_rating=4),
    make_hospital("E", state="OK", ownership="Public", overall_rating=9),
]
# The composite scores are 25 for A, 35 for B and 60 for C.
FACTS_STORED = [
    make_fact("A", "WAIT", 10, "2022-01-01"),
    make_fact("A", "WAIT", 20),
    make_fact("A", "WAIT", 30, end_date=MARCH),
    make_fact("A", "WAIT", None, "2023-04-01"),
    make_fact("A", "LIKE", 50),
    make_fact("A", "BACK", 15),
    make_fact("B", "WAIT", 30),
    make_fact("B", "LIKE", 70),
    make_fact("B", "BACK", 5),
    make_fact("C", "WAIT", 70),
    make_fact("C", "odd", 50),
    make_fact("ghost", "WAIT", 20),
]
RELEASE = {
    "hospital_general": [
        make_raw_hospital("A", state="CA", overall_rating="3"),
        make_raw_hospital(" A", state="CA", overall_rating="5"),
        make_raw_hospital("N", overall_rating="N/A"),
        make_raw_hospital("  ", facility_name=None, overall_rating="2.5"),
    ],
    "timely_care": [
        make_raw_measure("A", "31 minutes", measure_id="WAIT"),
        make_raw_measure("A", "7%", measure_id="WAIT"),
        make_raw_measure("N", "7%", measure_id="WAIT", end_date="02/30/2023"),
        make_raw_measure("late", "high", measure_id="WAIT"),
        make_raw_measure("late", "8", measure_id="WAIT"),
    ],
    "readmissions": [
        make_raw_measure("late", "9", measure_id="WAIT", measure_name="Other"),
        make_raw_measure("N", "6", measure_id="WAIT", measure_name="Other"),
    ],
}
MEASURE_HEADER = "Provider ID,Measure ID,Measure,Score,Sample,Start Date,End Date\n"
FIRST_FILE = make_delivery(
    1, MEASURE_HEADER + "late,M,m,1,5,1/1/2023,\nlate,M,m,2,5,1/1/2023,\nX,M,m,3,,,\n"
)
DELIVERIES = [
    FIRST_FILE,
    FIRST_FILE,
    make_delivery(
        0,
        MEASURE_HEADER + "late,M,n,4,,1/1/2023,\nlate,R,r,5,,4/1/2023,\n",
        "readmissions",
    ),
    make_delivery(
        2, "State,Facility ID,Hospital Name\nOH,late,Late\nPR,X,X\n", "hospital_general"
    ),
    make_delivery(3, "Score\n1\n"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("by_hand")
    stored = warehouse(spark, FACTS_STORED, HOSPITALS)
    tables = {name: stored[table] for table, name in STORED_NAMES.items()}
    tables |= {
        f"raw_{source}": df for source, df in make_extracts(spark, **RELEASE).items()
    }
    for name, df in (tables | {"csv_deliveries": feed(spark, *DELIVERIES)}).items():
        pq.write_table(df.toArrow(), path / f"{name}.parquet")
    return str(path)


def test_cube_counts_distinct_hospitals_and_grouping_set_totals_match(spark, folder):
    grouping_sets = {}
    for grouping_set, *row in sorted_rows(reports.slicer_cube(spark, folder)):
        grouping_sets.setdefault(grouping_set, []).append(tuple(row))
    assert [sum(row[4] for row in rows) for rows in grouping_sets.values()] == [10] * 16
    assert grouping_sets[""] == [
        (None, None, None, None, 10, pytest.approx(300 / 9), 3, 3.0)
    ]
    assert grouping_sets["type"] == [
        (None, None, None, None, 1, 70.0, 1, None),
        (None, "Acute", None, None, 9, 28.75, 2, 3.0),
    ]
    assert grouping_sets["state,category"] == [
        ("CA", None, None, TIMELY_CARE, 1, 70.0, 1, None),
        ("TX", None, None, PATIENT_EXPERIENCE, 2, 60.0, 2, 3.0),
        ("TX", None, None, READMISSIONS, 2, 10.0, 2, 3.0),
        ("TX", None, None, TIMELY_CARE, 5, 22.5, 2, 3.0),
    ]


def test_coverage_includes_every_state_and_measure(spark, folder):
    rows = sorted_rows(analytics.reporting_coverage(spark, folder))
    assert len(rows) == 16 and ("PR", "HARM", COMPLICATIONS, 1, 0, 0) in rows
    assert [
        (state, measure, *metrics) for state, measure, _, *metrics in rows if metrics[1]
    ] == [
        ("CA", "WAIT", 1, 1, 1),
        ("TX", "BACK", 2, 2, 1),
        ("TX", "LIKE", 2, 2, 1),
        ("TX", "WAIT", 2, 2, 1),
    ]


def test_source_profile_reports_raw_values(spark, folder):
    profile = {
        row[:2]: row[2:] for row in sorted_rows(quality.source_profile(spark, folder))
    }
    ids, ratings = (
        profile["hospital_general", name] for name in ("facility_id", "overall_rating")
    )
    assert ids == (1, 4, 4, 4, "  ", "N", 2, ["A", " A", "N", "  "])
    assert ratings == (4, 4, 3, 3, "2.5", "5", 3, ["3", "5", "N/A", "2.5"])
    assert profile["complications", "score"] == (4, 0, 0, 0, None, None, None, [])


def test_required_values_check_distinguishes_nulls_from_blanks(spark, folder):
    rows = sorted_rows(quality.check_required_values(spark, folder))
    assert len(rows) == 19 and ("timely_care", "date_key", 5, 0, 0, True) in rows
    assert [row[1:] for row in rows if row[3] or row[4]] == [
        ("facility_id", 4, 0, 1, True),
        ("name", 4, 1, 0, False),
    ]


def test_aliases_are_resolved_once_per_file(spark, folder):
    rows = sorted_rows(files.resolve_aliases(spark, folder))
    assert len(rows) == 3 * 9 + 12
    assert [row[1:] for row in rows if row[0] == 1] == [
        ("compared_to_national", False, None, None),
        ("denominator", False, None, None),
        ("end_date", True, "end_date", 7),
        ("facility_id", True, "provider_id", 1),
        ("measure_id", True, "measure_id", 2),
        ("measure_name", True, "measure", 3),
        ("sample_size", False, None, None),
        ("score", True, "score", 4),
        ("start_date", True, "start_date", 6),
    ]


def test_replay_loads_rejects_once_for_late_arriving_hospital(spark, folder, tmp_path):
    outcomes_df = merges.reject_replay(spark, folder, str(tmp_path))
    assert sorted_rows(
        outcomes_df, "source_file", "line_no", "score", "failed_rules", "outcome"
    ) == [
        ("readmissions", 1, 9, [], "duplicate"),
        ("timely_care", 4, None, ["missing_score"], "rejected"),
        ("timely_care", 5, 8, [], "loaded"),
    ]
    assert "timely_care loaded 1" in _read_csv_rows(
        tmp_path / "warehouse/reports/replay_counts"
    )

    rerun_df = replay_rejects(spark, f"{tmp_path}/rejects", f"{tmp_path}/warehouse")
    assert sorted_rows(rerun_df, "line_no", "outcome") == [(4, "rejected")]
    scores = sorted_rows(open_warehouse(spark, f"{tmp_path}/warehouse").facts, "score")
    assert scores == [(Decimal(score),) for score in (6, 7, 8, 31)]


def test_comparison_page_compares_selection_with_national_benchmarks(
    spark, folder, tmp_path
):
    slicers = Slicers(state=["TX"], overall_rating=[2])
    page_df = reports.comparison_page_export(spark, folder, str(tmp_path), slicers)
    # The composite scores have a mean of 40 and a sample variance of 325.
    z_score = pytest.approx(-15 / 325**0.5)
    assert sorted_rows(page_df) == [
        ("A", "Hospital A", "TX", 25, 3, 0, z_score, 20, 30, 10, 60, True)
    ]
    snapshot = Snapshot.latest(spark, str(tmp_path))
    assert sorted_rows(snapshot.read("er_wait_by_region")) == [
        ("South", 1, 3, 20, 30, -10)
    ]
    assert sorted_rows(snapshot.read("readmission_vs_experience"), "facility_id") == [
        ("A",)
    ]
    assert sorted_rows(snapshot.read("comparison_matrix"), "facility_id") == [("A",)]


def _read_csv_rows(folder: Path) -> list[str]:
    return [" ".join(record.values()) for record in read_csv_folder(folder)]
