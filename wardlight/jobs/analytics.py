"""Statistics and modelling jobs that run on the warehouse stored in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.analytics import (
    distributions,
    estimates,
    identity,
    index,
    peers,
    reporting,
)
from wardlight.analytics.variation import geographic_variation
from wardlight.jobs.build import build_dim_hospital
from wardlight.model.tables import HOSPITALS
from wardlight.reports.publishing import publish_reports
from wardlight.sources.data_folder import read_stored, read_warehouse
from wardlight.sources.scratch import create_scratch_folder


def direction_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quality index from standardized measures, where higher is always better."""
    return index.direction_adjusted_index(read_warehouse(spark, data_dir))


def mix_adjusted_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's composite score, adjusted for the mix of measures it reports."""
    return index.mix_adjusted_composite(read_warehouse(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measures across hospitals."""
    return index.measure_correlations(read_warehouse(spark, data_dir))


def measure_geographic_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's geographic variation and between-state share of variance."""
    return geographic_variation(read_warehouse(spark, data_dir))


def measure_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's exact percentile rank within its measure, overall and per period."""
    return distributions.measure_percentile_ranks(read_warehouse(spark, data_dir))


def measure_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, dispersion and quartiles of each measure."""
    return distributions.measure_benchmarks(read_warehouse(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles per measure, for binning and colour scales."""
    return distributions.approx_score_quantiles(read_warehouse(spark, data_dir))


def approx_hospital_counts(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write hospital sketches per state and category, and estimate counts for every roll-up."""
    output_dir = output_dir or create_scratch_folder(spark, "sketches")
    report = distributions.hospital_sketches
    published = publish_reports(read_warehouse(spark, data_dir), output_dir, [report])
    return distributions.roll_up_sketches(published.read(report.__name__))


def reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each state's hospitals that report each measure."""
    return reporting.reporting_coverage(read_warehouse(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing periods between two reported periods, per hospital and measure."""
    return reporting.reporting_gaps(read_warehouse(spark, data_dir))


def latest_score_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score per hospital and measure, and its change from the previous score."""
    return reporting.latest_score_change(read_warehouse(spark, data_dir))


def hospital_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group facility IDs into sites linked by shared phone numbers or addresses."""
    return identity.hospital_site_groups(read_warehouse(spark, data_dir))


def renumbered_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the release's new hospitals to removed ones to detect likely facility ID changes."""
    stored = read_stored(spark, data_dir, HOSPITALS)
    return identity.match_renumbered_hospitals(
        stored, build_dim_hospital(spark, data_dir)
    )


def similar_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hospital's five nearest neighbours by quality profile."""
    return peers.similar_hospitals(read_warehouse(spark, data_dir))


def hospital_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hospitals into five peer groups by quality profile."""
    return peers.hospital_peer_groups(read_warehouse(spark, data_dir))


def rating_prediction(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Predict each hospital's rating from its scores and write the holdout error."""
    predicted = estimates.predict_ratings(read_warehouse(spark, data_dir))
    predicted.publish_errors(output_dir or create_scratch_folder(spark, "ratings"))
    return predicted.rows


def missing_score_estimates(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Estimate a score for every hospital and measure and write the holdout error."""
    estimated = estimates.estimate_scores(read_warehouse(spark, data_dir))
    estimated.publish_errors(output_dir or create_scratch_folder(spark, "estimates"))
    return estimated.rows
