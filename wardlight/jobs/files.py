"""Jobs that parse, validate and conform delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.model.tables import FACT_COLUMNS, GEOGRAPHY
from wardlight.plans import deliveries
from wardlight.sources.data_folder import read_deliveries, read_stored
from wardlight.sources.outputs import publish_outputs
from wardlight.sources.scratch import create_scratch_folder


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.inspect_files(read_deliveries(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header cell with its normalized column name and a name collision flag."""
    return deliveries.explode_header_cells(_files(spark, data_dir))


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source-to-warehouse column mapping for each file."""
    return deliveries.get_column_mappings(_files(spark, data_dir))


def required_columns_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation status and missing required columns."""
    return deliveries.get_file_statuses(_files(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added or removed between consecutive files from each source."""
    return deliveries.detect_schema_drift(_files(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str, output_dir: str = "") -> DataFrame:
    """Parse all CSV records into string fields and quarantine those with too many fields."""
    files = _files(spark, data_dir)
    output_dir = output_dir or create_scratch_folder(spark, "scan")
    publish_outputs(
        spark, output_dir, {"overlong_records": deliveries.overlong_records(files)}
    )
    return deliveries.scan_records(files)


def conform_measure_files(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Conform accepted measure files into one typed table and write a rejected-files report."""
    files = _files(spark, data_dir).filter(deliveries.IS_MEASURE_FILE)
    output_dir = output_dir or create_scratch_folder(spark, "conform")
    publish_outputs(
        spark, output_dir, {"refused_files": deliveries.get_rejected_files(files)}
    )
    return deliveries.parse_measure_rows(files).rows.selectExpr(
        *deliveries.POSITION_COLUMNS,
        "source_file AS source_key",
        "category",
        "measure_name",
        *FACT_COLUMNS
    )


def conform_hospital_files(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Conform accepted hospital files into one typed table and write a rejected-files report."""
    files = _files(spark, data_dir).filter(deliveries.IS_HOSPITAL_FILE)
    output_dir = output_dir or create_scratch_folder(spark, "conform")
    publish_outputs(
        spark, output_dir, {"refused_files": deliveries.get_rejected_files(files)}
    )
    return deliveries.parse_hospital_rows(
        files, read_stored(spark, data_dir, GEOGRAPHY)
    ).flagged()


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parseable records per source that a load would keep, reject or deduplicate."""
    geography = read_stored(spark, data_dir, GEOGRAPHY)
    return deliveries.build_release(_files(spark, data_dir), geography).audit()
