"""Tests for building dimensions, facts and rejects from hand-written records."""

import logging
from datetime import date

import pytest

from tests.factories import (
    make_extracts,
    make_raw_hospital,
    make_raw_measure,
    make_release,
)
from tests.support import sorted_rows
from wardlight.model.geography import build_census_geography
from wardlight.model.tables import GEOGRAPHY
from wardlight.plans import conform
from wardlight.sources.data_folder import read_stored


def _drop_column(record: dict, column: str) -> dict:
    return {name: value for name, value in record.items() if name != column}


def test_built_in_geography_matches_stored_table(spark, small_folder):
    assert sorted_rows(build_census_geography(spark)) == sorted_rows(
        read_stored(spark, small_folder, GEOGRAPHY)
    )


def test_hospital_deduplication_keeps_first_valid_row(spark):
    records = [
        make_raw_hospital(state="PR"),
        make_raw_hospital(" H1", state="al ", facility_name="Z"),
        make_raw_hospital(state="AL", facility_name="A"),
    ]
    release = make_release(spark, hospital_general=records)
    assert sorted_rows(
        release.hospitals.dimension(), "facility_id", "name", "state"
    ) == [("H1", "Z", "AL")]
    assert ("hospital_general", 3, 1, 1, 1) in sorted_rows(release.audit())


def test_hospital_rejects_list_every_failed_rule(spark):
    records = [
        make_raw_hospital("N/A", facility_name=None, state="GU"),
        make_raw_hospital(state=None),
    ]
    rejects_df = make_release(
        spark, hospital_general=[*records, make_raw_hospital("  ")]
    ).hospitals.rejects()
    assert sorted_rows(rejects_df, "line_no", "failed_rules") == [
        (1, ["missing_facility_id", "missing_name", "unknown_state"]),
        (2, ["missing_state"]),
    ]


def test_fact_deduplication_keeps_first_valid_row_across_sources_and_key_formats(spark):
    release = make_release(
        spark,
        timely_care=[make_raw_measure(score="high", end_date=None)],
        complications=[
            make_raw_measure(),
            make_raw_measure(" H1", "9", start_date="2023-01-01", end_date="?"),
        ],
        readmissions=[make_raw_measure(score="5", end_date="N/A")],
    )
    assert sorted_rows(release.facts(), "end_date", "score") == [
        (None, 9),
        (date(2023, 3, 31), 1),
    ]
    assert sorted_rows(release.audit()) == [
        ("complications", 2, 0, 0, 2),
        ("hospital_general", 1, 0, 0, 1),
        ("patient_experience", 0, 0, 0, 0),
        ("readmissions", 1, 0, 1, 0),
        ("timely_care", 1, 1, 0, 0),
    ]


def test_rejects_facts_referencing_rejected_hospital_or_unnamed_measure(spark):
    release = make_release(
        spark,
        hospital_general=[make_raw_hospital(), make_raw_hospital("H2", state="PR")],
        timely_care=[
            make_raw_measure("H2"),
            make_raw_measure(measure_id="M2", measure_name="NULL"),
            make_raw_measure(None, None, measure_id="NA", start_date="02/30/2023"),
        ],
    )
    assert sorted_rows(release.fact_rejects(), "line_no", "failed_rules") == [
        (1, ["unknown_facility"]),
        (2, ["unknown_measure"]),
        (
            3,
            [
                "missing_facility_id",
                "missing_measure_id",
                "missing_start_date",
                "missing_score",
            ],
        ),
    ]


def test_dimensions_include_members_found_only_in_rejected_rows(spark):
    measures = make_release(
        spark,
        complications=[make_raw_measure("unknown", start_date="7/1/2021")],
        readmissions=[
            make_raw_measure(measure_name="Renamed", start_date="2021-07-01")
        ],
    ).measures
    assert sorted_rows(measures.dimension(), "measure_name", "category") == [
        ("First measure", "Complications and Deaths")
    ]
    assert sorted_rows(measures.periods()) == [
        (20210701, date(2021, 7, 1), 2021, 3, 7, "July")
    ]


def test_columns_are_resolved_per_file_not_per_row(spark):
    record = make_raw_measure(
        hcahps_answer_percent="Not Applicable",
        patient_survey_star_rating="4",
        sample="250",
        footnote="5",
    )
    extracts = make_extracts(spark, patient_experience=[_drop_column(record, "score")])
    assert sorted_rows(conform.conform_measures(extracts), "score", "sample_size") == [
        (None, 5)
    ]
    unpivoted_df = conform.unpivot_experience_scores(extracts["patient_experience"])
    assert sorted_rows(unpivoted_df, "score_kind", "score") == [("star", 4)]


def test_measure_extract_missing_required_column_is_skipped(spark, caplog):
    extracts = make_extracts(
        spark,
        timely_care=[_drop_column(make_raw_measure(), "end_date")],
        readmissions=[make_raw_measure()],
    )
    with caplog.at_level(logging.WARNING):
        assert sorted_rows(conform.conform_measures(extracts), "source_file") == [
            ("readmissions",)
        ]
    assert "timely_care" in caplog.text and "end_date" in caplog.text
    with pytest.raises(conform.MissingColumnsError):
        conform.conform_measures({"timely_care": extracts["timely_care"]})


def test_hospital_extract_missing_required_column_raises(spark):
    with pytest.raises(conform.MissingColumnsError, match="state"):
        make_release(
            spark, hospital_general=[_drop_column(make_raw_hospital(), "state")]
        )
