"""Tests for quality checks that have no reference SQL or that the provided data never triggers."""

from collections import Counter
from dataclasses import replace
from datetime import date

from pyspark.sql.functions import lit

from tests.factories import (
    make_extracts,
    make_fact,
    make_df,
    make_hospital,
    make_raw_hospital,
    make_raw_measure,
    warehouse,
)
from tests.support import sorted_rows, run_sql
from wardlight.jobs import build_sql, quality
from wardlight.model.tables import GEOGRAPHY
from wardlight.quality import profiling, release_checks


def _make_invalid_warehouse(spark):
    """Build a synthetic warehouse that violates every declared constraint."""
    base_warehouse = warehouse(
        spark,
        [
            make_fact("A", "M", 1, fact_id=1, sample_size=-1, denominator=-2),
            make_fact("A", "M", 2, fact_id=2, sample_size=0),
            make_fact(
                "ghost", "m", 3, "2023-07-01", fact_id=2, end_date=date(2023, 6, 28)
            ),
        ],
        [
            make_hospital("A", name=None, overall_rating=7),
            make_hospital("B" * 21, state="PR"),
        ],
        {"M": ("Scans", "Imaging")},
    )
    periods_df = base_warehouse.periods.filter("month = 1").withColumns(
        {"quarter": lit(0), "month": lit(13)}
    )
    return replace(
        base_warehouse,
        periods=periods_df,
        geography=make_df(spark, [("TX", "south")], GEOGRAPHY.schema),
    )


def test_widths_are_measured_after_stripping_and_rounding(spark):
    extracts = make_extracts(
        spark,
        hospital_general=[
            make_raw_hospital(state=" TX ", zip_code=" " * 11),
            make_raw_hospital(state="ßß"),
        ],
        timely_care=[
            make_raw_measure("x" * 21, "-0099999999.99995%"),
            make_raw_measure(score="99999999.9999"),
        ],
    )
    assert sorted_rows(release_checks.find_oversized_values(extracts)) == [
        ("hospital_general", 1, "zip", 11, 10),
        ("timely_care", 1, "facility_id", 21, 20),
        ("timely_care", 1, "score", 9, 8),
    ]


def test_finds_frequent_facilities_when_cardinality_exceeds_sketch_capacity(spark):
    row_counts = {"flood": 20000, "  ": 1200, "just-frequent": 600, "just-rare": 299}
    ids = [key for key, count in row_counts.items() for _ in range(count)]
    ids += [f"H{number}" for number in range(60000 - len(ids))] + ["N/A"] * 5000
    extracts = make_extracts(spark, timely_care=[make_raw_measure(key) for key in ids])
    rows = sorted_rows(
        profiling.find_frequent_facilities(extracts),
        "facility_id",
        "source_rows",
        "approx_rows",
    )
    assert [row[:2] for row in rows] == [
        ("", 60000),
        ("flood", 60000),
        ("just-frequent", 60000),
    ]
    assert all(
        abs(row[2] - count) <= 300 for row, count in zip(rows, (1200, 20000, 600))
    )


def test_review_sample_has_up_to_25_actual_rejects_per_stratum(spark, rough_folder):
    rejects = {
        (
            r["source_file"],
            r["failed_rules"][0],
            r["line_no"],
            r["facility_id"],
            r["measure_id"],
        )
        for r in run_sql(rough_folder, build_sql.FACT_REJECTS).to_pylist()
    }
    sample = quality.reject_review_sample(spark, rough_folder).collect()
    sampled_keys = {
        (r.source_file, r.first_rule, r.line_no, r.facility_id, r.measure_id)
        for r in sample
    }
    assert len(sampled_keys) == len(sample) and sampled_keys <= rejects
    assert Counter((r.source_file, r.first_rule, r.stratum_rows) for r in sample) == {
        (*stratum, size): min(size, 25)
        for stratum, size in Counter(r[:2] for r in rejects).items()
    }
