"""Readers that load the new release from a data directory as typed rows."""

from pyspark.sql import SparkSession

from wardlight.model.layouts import HOSPITAL_SOURCE, MEASURE_SOURCES
from wardlight.model.tables import GEOGRAPHY
from wardlight.plans import conform
from wardlight.plans.release import HospitalRows, MeasureRows, Release
from wardlight.sources.data_folder import read_extract, read_extracts, read_stored


def read_hospital_rows(spark: SparkSession, data_dir: str) -> HospitalRows:
    """Read and conform the hospital extract, with the stored geography for validation."""
    hospitals = conform.conform_hospitals(
        read_extract(spark, data_dir, HOSPITAL_SOURCE.key)
    )
    return HospitalRows(hospitals, read_stored(spark, data_dir, GEOGRAPHY))


def read_measure_rows(spark: SparkSession, data_dir: str) -> MeasureRows:
    """Read and conform the four measure extracts."""
    return MeasureRows(
        conform.conform_measures(read_extracts(spark, data_dir, MEASURE_SOURCES))
    )


def read_release(spark: SparkSession, data_dir: str) -> Release:
    """Read all five extracts into a `Release`."""
    geography = read_stored(spark, data_dir, GEOGRAPHY)
    return Release.of_extracts(read_extracts(spark, data_dir), geography)
