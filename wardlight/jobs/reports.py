"""Report jobs that run against a data folder's stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.reports import analysis, comparison, drillthrough, overview, trends
from wardlight.reports.measures import EXPERIENCE, READMISSION
from wardlight.reports.publishing import publish_comparison
from wardlight.reports.slicers import Slicers
from wardlight.sources.data_folder import read_warehouse
from wardlight.sources.scratch import create_scratch_folder

# Default slicer selections for the filtered reports.
WELL_RATED_IN_LARGE_STATES = Slicers(
    state=("TX", "CA", "OH", "NY"),
    type=("Acute Care", "Critical Access"),
    ownership=("Nonprofit - Independent", "Investor Owned"),
    overall_rating=(3, 4, 5),
    category=("Timely Care", "Patient Experience"),
)
RECENT_ACUTE_CARE = Slicers(type=("Acute Care",), year=(2022, 2023))
ACUTE_CARE_BELOW_FIVE_STARS = Slicers(
    state=("TX", "CA"),
    type=("Acute Care",),
    overall_rating=(1, 2, 3, 4),
    category=("Timely Care", "Patient Experience", "Readmissions and Deaths"),
)


def top_bottom_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-rated and five lowest-rated hospitals in each state."""
    return analysis.top_bottom_by_state(read_warehouse(spark, data_dir))


def er_wait_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's mean ER wait score with the national mean."""
    return analysis.er_wait_by_region(read_warehouse(spark, data_dir))


def readmission_vs_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 100 hospitals with high readmission and low patient experience scores."""
    return analysis.readmission_vs_experience(read_warehouse(spark, data_dir))


def yoy_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each state's mean score."""
    return analysis.yoy_by_state(read_warehouse(spark, data_dir))


def rank_by_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hospitals by composite score within each ownership type."""
    return analysis.rank_by_ownership(read_warehouse(spark, data_dir))


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hospital counts, ratings and scores by state."""
    return analysis.state_summary(read_warehouse(spark, data_dir))


def national_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for the entire warehouse."""
    return overview.headline_figures(read_warehouse(spark, data_dir))


def sliced_kpis(
    spark: SparkSession, data_dir: str, slicers: Slicers = WELL_RATED_IN_LARGE_STATES
) -> DataFrame:
    """Compute the overview page KPIs for the selected hospitals and measures."""
    kpis_df = overview.headline_figures(read_warehouse(spark, data_dir), slicers)
    return kpis_df.drop(EXPERIENCE.name, READMISSION.name)


def sliced_state_benchmark(
    spark: SparkSession, data_dir: str, slicers: Slicers = RECENT_ACUTE_CARE
) -> DataFrame:
    """Compare the filtered mean score per state and category with the national mean."""
    return overview.state_benchmark(read_warehouse(spark, data_dir), slicers)


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overview metrics for every combination of state, type, ownership and category."""
    return overview.slicer_cube(read_warehouse(spark, data_dir))


def state_quality_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hospital count, mean rating and mean score per state or territory."""
    return overview.state_quality_map(read_warehouse(spark, data_dir))


def regional_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean hospital rating per region."""
    return overview.regional_ratings(read_warehouse(spark, data_dir))


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the national KPIs against the state summary."""
    return overview.kpi_reconciliation(read_warehouse(spark, data_dir))


def comparison_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's mean score in each of the four categories."""
    return comparison.comparison_matrix(read_warehouse(spark, data_dir))


def performance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's national rank and percentile by composite score."""
    return comparison.performance_ranking(read_warehouse(spark, data_dir))


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospitals whose composite score is more than two standard deviations from the mean."""
    return comparison.quality_outliers(read_warehouse(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of hospitals per rating."""
    return trends.rating_distribution(read_warehouse(spark, data_dir))


def experience_readmission_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scatter plot points for readmission versus patient experience."""
    return trends.experience_readmission_pairs(read_warehouse(spark, data_dir))


def readmission_experience_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of readmission on patient experience, nationally and per region."""
    return trends.readmission_experience_fit(read_warehouse(spark, data_dir))


def score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score by year, quarter and month."""
    return trends.score_trend(read_warehouse(spark, data_dir))


def composite_by_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean composite score per ownership type."""
    return trends.composite_by_ownership(read_warehouse(spark, data_dir))


def hospital_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary card attributes and metrics for each hospital."""
    return drillthrough.hospital_summary(read_warehouse(spark, data_dir))


def hospital_measure_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each result with the national mean for its measure."""
    return drillthrough.hospital_measure_detail(read_warehouse(spark, data_dir))


def hospital_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's mean score per category with the national mean."""
    return drillthrough.hospital_by_category(read_warehouse(spark, data_dir))


def comparison_page_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str = "",
    slicers: Slicers = ACUTE_CARE_BELOW_FIVE_STARS,
) -> DataFrame:
    """Publish the filtered comparison page and return its hospitals with national benchmarks."""
    output_dir = output_dir or create_scratch_folder(spark, "comparison")
    page = publish_comparison(read_warehouse(spark, data_dir), output_dir, slicers)
    return page.read("hospital_comparison")
