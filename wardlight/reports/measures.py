"""Shared report metrics and the per-hospital aggregates that most reports build on.

Facts are pre-aggregated per facility before joining the hospital table. The join therefore handles
one row per hospital and avoids skew, even when one facility has a third of all facts.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, when

from wardlight.functions.means import Mean, sum_or_zero
from wardlight.model.layouts import PATIENT_EXPERIENCE, READMISSIONS, TIMELY_CARE
from wardlight.model.warehouse import Warehouse

# A timely-care measure counts as an ER wait measure if its name contains any of these substrings.
EMERGENCY_KEYWORDS = ("emergency", "ed", "wait")

RECORD_COUNT_COLUMN = "measure_record_count"
RATING = Mean("avg_overall_rating")
SCORE = Mean("avg_measure_score")
ER_WAIT = Mean("avg_er_wait_score")
EXPERIENCE = Mean("avg_patient_experience_score")
READMISSION = Mean("avg_readmission_score")

# Maps each mean to the predicate on the measure table that selects its facts.
Scopes = Mapping[Mean, Column]


def in_category(category: str) -> Column:
    """Return a predicate matching measures in `category`."""
    return col("category") == category


def name_contains_any(keywords: Sequence[str]) -> Column:
    """Return a predicate matching any keyword as a substring of the lowercased measure name."""
    return reduce(
        operator.or_, map(lower("measure_name").contains, keywords), lit(False)
    )


def is_emergency_measure(keywords: Sequence[str] = EMERGENCY_KEYWORDS) -> Column:
    """Return a predicate matching ER wait measures. 'ed' also matches 'median' and 'received'."""
    return in_category(TIMELY_CARE) & name_contains_any(keywords)


def experience_readmission_scopes() -> Scopes:
    """Return the scopes for the patient experience and readmission means."""
    return {
        EXPERIENCE: in_category(PATIENT_EXPERIENCE),
        READMISSION: in_category(READMISSIONS),
    }


def headline_scopes() -> Scopes:
    """Return the scopes for the ER wait, patient experience and readmission means."""
    return {ER_WAIT: is_emergency_measure(), **experience_readmission_scopes()}


def filter_scored_facts(facts: DataFrame) -> DataFrame:
    """Return the facts with a non-null score."""
    return facts.filter("score IS NOT NULL")


def with_category(warehouse: Warehouse) -> DataFrame:
    """Add the measure category to each fact, dropping facts with no matching measure."""
    return warehouse.facts.join(
        warehouse.measures.select("measure_id", "category"), "measure_id"
    )


def aggregate_score_totals(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the record count and `SCORE` totals for each group of facts."""
    return facts.groupBy(*group_cols).agg(
        count("*").alias(RECORD_COUNT_COLUMN), *SCORE.of("score")
    )


def aggregate_scoped_totals(
    warehouse: Warehouse, scopes: Scopes, *group_cols: str
) -> DataFrame:
    """Compute `aggregate_score_totals` over all facts and each scoped mean's totals in one pass."""
    facts = warehouse.facts.join(
        _flag_measures_by_scope(warehouse.measures, scopes), "measure_id", "left"
    )
    return facts.groupBy(*group_cols).agg(
        count("*").alias(RECORD_COUNT_COLUMN), *SCORE.of("score"), *_parts(scopes)
    )


def _flag_measures_by_scope(measures: DataFrame, scopes: Scopes) -> DataFrame:
    flags = [condition.alias(f"in_{mean.name}") for mean, condition in scopes.items()]
    return measures.select("measure_id", *flags)


def _parts(scopes: Scopes) -> list[Column]:
    return [
        expr
        for mean in scopes
        for expr in mean.of("score", weight=f"int(in_{mean.name})")
    ]


def rollup_aggregates(*scoped_means: Mean) -> list[Column]:
    """Return aggregate expressions that roll up score totals or scoped totals to a coarser grain."""
    agg_exprs = [expr for mean in (SCORE, *scoped_means) for expr in mean.rolled_up()]
    return [sum_or_zero(RECORD_COUNT_COLUMN).alias(RECORD_COUNT_COLUMN), *agg_exprs]


def aggregate_hospital_totals(warehouse: Warehouse) -> DataFrame:
    """Return every hospital with its score totals, which are null if it has no facts."""
    totals = aggregate_score_totals(warehouse.facts, "facility_id")
    return warehouse.hospitals.join(totals, "facility_id", "left")


def compute_hospital_composites(warehouse: Warehouse) -> DataFrame:
    """Compute each scored hospital's composite as the unweighted mean of all its scores.

    `composite` is the exact value used for ranking; `composite_score` is the same mean as a double.
    """
    return compute_composites_from_totals(
        aggregate_score_totals(filter_scored_facts(warehouse.facts), "facility_id"),
        warehouse.hospitals,
    )


def compute_composites_from_totals(
    totals: DataFrame, hospitals: DataFrame
) -> DataFrame:
    """Compute hospital composites from the score totals of facilities with at least one score."""
    return totals.join(hospitals, "facility_id").select(
        "facility_id",
        F.expr("name AS hospital_name"),
        "state",
        "ownership",
        SCORE.exact().alias("composite"),
        SCORE.value().alias("composite_score"),
    )


def compute_experience_readmission_means(warehouse: Warehouse) -> DataFrame:
    """Compute exact `experience` and `readmission` means per hospital. Either may be null."""
    scopes = experience_readmission_scopes()
    scoped_measures = _flag_measures_by_scope(
        warehouse.measures.filter(reduce(operator.or_, scopes.values())), scopes
    )
    facts = filter_scored_facts(warehouse.facts).join(scoped_measures, "measure_id")
    return compute_experience_readmission_from_totals(
        facts.groupBy("facility_id").agg(*_parts(scopes)), warehouse.hospitals
    )


def compute_experience_readmission_from_totals(
    totals: DataFrame, hospitals: DataFrame
) -> DataFrame:
    """Compute hospital means from per-facility totals that cover `experience_readmission_scopes`."""
    means = totals.select(
        "facility_id",
        EXPERIENCE.exact().alias("experience"),
        READMISSION.exact().alias("readmission"),
    )
    return means.join(hospitals, "facility_id")


def as_benchmark(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Convert national score totals to the columns required by `compare_to_benchmark`."""
    return totals.select(
        *group_cols,
        SCORE.exact().alias("national"),
        SCORE.value().alias("national_avg_score"),
    )


def compare_to_benchmark(exact_value: Column, double_value: Column) -> list[Column]:
    """Return columns for the national mean, the difference from it and an Above/Below/At flag."""
    national = col("national")
    national_double = col("national_avg_score")
    difference = when(exact_value == national, 0.0).otherwise(
        double_value - national_double
    )
    flag = when(exact_value > national, "Above").when(exact_value < national, "Below")
    return [
        national_double,
        difference.alias("diff_from_national"),
        flag.when(exact_value == national, "At").alias("benchmark_flag"),
    ]


def compare_mean_to_benchmark() -> list[Column]:
    """Return a group's mean `SCORE` and its `compare_to_benchmark` columns."""
    return [SCORE.value(), *compare_to_benchmark(SCORE.exact(), SCORE.value())]
