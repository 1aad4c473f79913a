"""Report tests on small hand-built warehouses, covering weighting, tie and rounding edge cases."""

from decimal import Decimal

import pytest

from tests.factories import make_fact, make_hospital, warehouse
from tests.support import sorted_rows
from wardlight.model.layouts import PATIENT_EXPERIENCE, TIMELY_CARE
from wardlight.reports import analysis, comparison, drillthrough, overview, trends
from wardlight.reports.publishing import publish_reports
from wardlight.reports.slicers import Slicers


def _make_score_facts(measure_id: str, **scores_by_hospital) -> list[dict]:
    return [
        make_fact(facility_id, measure_id, score, f"{2000 + year_offset}-01-01")
        for facility_id, scores in scores_by_hospital.items()
        for year_offset, score in enumerate(scores)
    ]


def test_hospital_in_both_top_and_bottom_is_labelled_top(spark):
    ratings = {"AK": [1, 2, 3, None], "CA": [5, 5, 4, 3, 2, 1, 1], "NY": [3] * 12}
    hospitals = [
        make_hospital(f"{state}{n:02}", state=state, overall_rating=rating)
        for state in ratings
        for n, rating in enumerate(ratings[state])
    ]
    ranked_df = analysis.top_bottom_by_state(warehouse(spark, hospitals=hospitals))
    assert sorted_rows(ranked_df.groupBy("state", "ranking_group").count()) == [
        ("AK", "Top 5", 3),
        ("CA", "Bottom 5", 2),
        ("CA", "Top 5", 5),
        ("NY", "Top 5", 5),
    ]


def test_rating_ties_are_broken_by_case_insensitive_name(spark):
    names = {"1": "Beta", "2": "alpha"}
    hospitals = [
        make_hospital(key, name=name, overall_rating=3) for key, name in names.items()
    ]
    ranked_df = analysis.top_bottom_by_state(
        warehouse(spark, hospitals=hospitals), count=1
    )
    assert sorted_rows(ranked_df, "hospital_name", "ranking_group") == [
        ("alpha", "Top 1")
    ]


def test_national_er_wait_is_fact_weighted_and_includes_facts_without_region(spark):
    facts = _make_score_facts(
        "WAIT", south=[10, 20, 30, None], west=[100], island=[30], unknown=[50]
    )
    hospitals = [
        make_hospital("south"),
        make_hospital("west", state="CA"),
        make_hospital("island", state="PR"),
    ]
    report_df = analysis.er_wait_by_region(warehouse(spark, facts, hospitals))
    assert list(map(tuple, report_df.collect())) == [
        ("West", 1, 1, 100.0, 40.0, 60.0),
        ("South", 1, 3, 20.0, 40.0, -20.0),
    ]


def test_emergency_keywords_match_substrings(spark):
    names = {"A": "ED volume", "B": "Staff who received a vaccine", "C": "Sepsis care"}
    measures = {key: (name, TIMELY_CARE) for key, name in names.items()}
    measures["D"] = ("Short wait", PATIENT_EXPERIENCE)
    facts = [make_fact("H", key, 10**power) for power, key in enumerate(measures)]
    kpis = overview.headline_figures(warehouse(spark, facts, measures=measures)).first()
    assert (kpis.avg_er_wait_score, kpis.avg_measure_score) == (5.5, 277.75)


def test_benchmarks_weight_hospitals_equally_and_include_single_category_hospitals(
    spark,
):
    facts = _make_score_facts("BACK", A=[20, 20], B=[10], C=[3]) + _make_score_facts(
        "LIKE", A=[60], B=[80]
    )
    (row,) = analysis.readmission_vs_experience(warehouse(spark, facts)).collect()
    assert (row[0], *row[4:]) == ("A", 20.0, 60.0, 11.0, 70.0)


def test_mean_equal_to_benchmark_is_not_flagged_as_above(spark):
    readmissions = _make_score_facts(
        "BACK", A=[1, 0, 0], B=[1, 0, 0], C=[4, 0, 0], D=[2, 0, 0]
    )
    experience = _make_score_facts("LIKE", A=[9], B=[9], C=[1], D=[1])
    report_df = analysis.readmission_vs_experience(
        warehouse(spark, readmissions + experience)
    )
    assert sorted_rows(report_df, "facility_id") == [("C",)]


def test_yoy_change_skips_missing_years_and_rounds_half_away_from_zero(spark):
    scores = {"2018": "1.005", "2020": "0.285", "2021": "-2.67", "2022": "-0.001"}
    facts = [
        make_fact("H", "WAIT", score, f"{year}-01-01") for year, score in scores.items()
    ]
    assert [
        row[3:] for row in analysis.yoy_by_state(warehouse(spark, facts)).collect()
    ] == [
        (1.01, None, None),
        (0.29, 1.01, -0.72),
        (-2.67, 0.29, -2.96),
        (0.0, -2.67, 2.67),
    ]


def test_only_state_summary_weights_ratings_by_fact_count(spark):
    hospitals = [
        make_hospital("A", overall_rating=5),
        make_hospital("B", overall_rating=1),
    ]
    sample = warehouse(spark, _make_score_facts("WAIT", A=[168, 92, None]), hospitals)
    assert sorted_rows(analysis.state_summary(sample)) == [
        ("TX", "South", 2, 4.0, 3, 130.0, Decimal(92), Decimal(168))
    ]
    assert sorted_rows(overview.state_quality_map(sample)) == [("TX", 2, 3.0, 130.0)]
    mismatched_df = overview.kpi_reconciliation(sample).filter("NOT agrees")
    assert sorted_rows(mismatched_df) == [("avg_overall_rating", 3.0, 4.0, False)]


def test_mathematically_equal_composite_scores_tie(spark):
    facts = _make_score_facts(
        "WAIT", A=[0.1, 0.2], B=[0.15], C=[0.3, 0, 0.15], D=[1], E=[0]
    )
    hospitals = [
        make_hospital(key, ownership="Public" if key == "D" else None)
        for key in "ABCDE"
    ]
    sample = warehouse(spark, facts, hospitals)
    ranked_df = comparison.performance_ranking(sample)
    assert [
        row[1:]
        for row in sorted_rows(ranked_df, "facility_id", "national_rank", "percentile")
    ] == [
        *[(2, 0.25)] * 3,
        (1, 1.0),
        (5, 0.0),
    ]
    ranks = sorted_rows(
        analysis.rank_by_ownership(sample), "facility_id", "ownership_rank"
    )
    assert [rank for _, rank in ranks] == [1, 1, 1, 1, 4]


@pytest.mark.parametrize(
    ("composites", "outliers"),
    [
        ([0.1] * 30, 0),
        ([5], 0),
        ([0.1] * 7 + [0.4, -0.2], 0),
        ([0.1] * 8 + [0.4, -0.2], 2),
    ],
)
def test_outliers_are_strictly_beyond_two_standard_deviations(
    spark, composites, outliers
):
    facts = [make_fact(f"H{n}", "WAIT", score) for n, score in enumerate(composites)]
    assert comparison.quality_outliers(warehouse(spark, facts)).count() == outliers


def test_category_slicer_filters_facts_but_not_hospitals(spark):
    hospitals = [
        make_hospital("A"),
        make_hospital("B"),
        make_hospital("C", state="CA"),
        make_hospital("D", state="OH"),
    ]
    facts = _make_score_facts("WAIT", A=[10], C=[30], D=[99]) + _make_score_facts(
        "LIKE", B=[80]
    )
    slicers = Slicers(state=["TX", "CA"], category=[TIMELY_CARE])
    sample = warehouse(spark, facts, hospitals)
    kpis = overview.headline_figures(slicers.apply(sample)).first()
    assert kpis[:4] == (3, None, 2, 20.0)
    assert overview.headline_figures(sample, slicers).first() == kpis


@pytest.mark.parametrize(
    "report",
    [
        overview.state_benchmark,
        drillthrough.hospital_by_category,
        drillthrough.hospital_measure_detail,
    ],
)
def test_benchmarks_apply_time_slicers_but_ignore_hospital_slicers(spark, report):
    sample = warehouse(spark, _make_score_facts("WAIT", A=[10, 500], B=[30, 900]))
    report_df = report(sample, Slicers(facility_id=["A"], year=[2000]))
    actual = sorted_rows(
        report_df, "national_avg_score", "diff_from_national", "benchmark_flag"
    )
    assert actual == [(20.0, -10.0, "Below")]


def test_constant_measure_scores_are_flagged_at_benchmark(spark):
    sample = warehouse(spark, _make_score_facts("WAIT", A=[0.1] * 7, B=[0.1, None]))
    detail_df = drillthrough.hospital_measure_detail(sample)
    assert set(sorted_rows(detail_df, "diff_from_national", "benchmark_flag")) == {
        (0.0, "At"),
        (None, None),
    }


@pytest.mark.parametrize(
    ("experience", "readmission", "line"),
    [
        ([1, 2, 3], [5, 3, 1], (-2.0, 7.0, 1.0)),
        ([1, 2, 3], [4, 4, 4], (0.0, 4.0, None)),
        ([0.1, 0.1, 0.1], [1, 2, 3], (None, None, None)),
    ],
)
def test_regression_statistics_are_null_when_undefined(
    spark, experience, readmission, line
):
    facts = [make_fact(f"H{n}", "LIKE", score) for n, score in enumerate(experience)]
    facts += [make_fact(f"H{n}", "BACK", score) for n, score in enumerate(readmission)]
    national, south = sorted_rows(
        trends.readmission_experience_fit(warehouse(spark, facts))
    )
    assert national[1:] == south[1:] == pytest.approx((3, *line))


def test_republishing_replaces_all_reports(spark, tmp_path):
    for score in (1, 2):
        snapshot = publish_reports(
            warehouse(spark, [make_fact("H", "WAIT", score)]), str(tmp_path)
        )
    assert len(snapshot.tables) == 6
    assert sorted_rows(snapshot.read("er_wait_by_region"), "avg_er_wait_score") == [
        (2.0,)
    ]
    assert sorted_rows(snapshot.read("state_summary"), "avg_measure_score") == [(2.0,)]
