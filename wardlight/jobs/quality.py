"""Profiling and data quality jobs for a data folder's new release and stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.jobs.inputs import read_measure_rows, read_release
from wardlight.model.layouts import MEASURE_SOURCES
from wardlight.quality import constraints, profiling, release_checks
from wardlight.sources.data_folder import read_extracts, read_warehouse


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, range and first values of every raw column."""
    return profiling.profile_columns(read_extracts(spark, data_dir))


def missing_token_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each missing-value token per raw column."""
    return profiling.count_missing_tokens(read_extracts(spark, data_dir))


def score_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parsed value of each distinct score string and whether parsing drops text."""
    return profiling.audit_scores(read_extracts(spark, data_dir, MEASURE_SOURCES))


def value_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parsed value, if any, of each distinct count, date and yes/no string."""
    return profiling.audit_values(read_extracts(spark, data_dir))


def approx_frequent_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facility IDs that account for roughly 1% or more of a measure extract."""
    return profiling.find_frequent_facilities(
        read_extracts(spark, data_dir, MEASURE_SOURCES)
    )


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the release and report whether their rows conflict."""
    return release_checks.find_duplicate_keys(read_extracts(spark, data_dir))


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the release's missing values for each required warehouse column."""
    return release_checks.count_missing_required_values(read_extracts(spark, data_dir))


def check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that exceed the width of their warehouse column."""
    return release_checks.find_oversized_values(read_extracts(spark, data_dir))


def measure_definition_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting measure definitions in the release and flag the one selected."""
    return release_checks.find_conflicting_definitions(
        read_measure_rows(spark, data_dir)
    )


def reject_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample 25 rejected measure rows per source and reject reason for manual review."""
    return release_checks.sample_rejects(
        read_release(spark, data_dir).fact_rejects(), seed=seed
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign key values in the stored warehouse."""
    return constraints.broken_links(read_warehouse(spark, data_dir))


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that violate a domain, range or date order constraint."""
    return constraints.broken_values(read_warehouse(spark, data_dir))


def warehouse_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all key, not-null, length and value rule violations in the stored warehouse."""
    return constraints.violations(read_warehouse(spark, data_dir))
