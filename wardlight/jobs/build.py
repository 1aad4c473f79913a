"""Standalone jobs for each refresh step: dimensions, facts, rejects, quarantine and audit."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlight.jobs.inputs import read_hospital_rows, read_measure_rows, read_release
from wardlight.model.tables import FACTS, HOSPITALS
from wardlight.operators.ordering import with_row_number
from wardlight.plans import conform
from wardlight.plans.quarantine import held_listing, quarantine_release
from wardlight.session import run_concurrently
from wardlight.sources.data_folder import read_extract
from wardlight.sources.outputs import publish_outputs
from wardlight.sources.scratch import checkpoint, create_scratch_folder, stage


def build_dim_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned hospital dimension from the first valid row per facility."""
    return read_hospital_rows(spark, data_dir).dimension()


def build_dim_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the measure dimension from each measure's first name and category in the release."""
    return read_measure_rows(spark, data_dir).dimension()


def build_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from the release's distinct, parseable start dates."""
    return read_measure_rows(spark, data_dir).periods()


def fact_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the four measure extracts, conformed to a common typed schema."""
    return read_measure_rows(spark, data_dir).candidates()


def fact_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first candidate per natural key that has a score and valid foreign keys."""
    return read_release(spark, data_dir).facts()


def fact_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic surrogate keys from 1, ordered by natural key."""
    facts = fact_validated(spark, data_dir).select(*FACTS.natural_key, "score")
    return with_row_number(facts, FACTS.natural_key, FACTS.key)


def experience_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all three patient-experience score types. The warehouse loads only one of them."""
    return conform.unpivot_experience_scores(
        read_extract(spark, data_dir, "patient_experience")
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the kept, rejected and duplicate rows per source."""
    return read_release(spark, data_dir).audit()


def hospital_rejects(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write hospital rows missing an ID, name or valid state, with the rejection reason."""
    rejects = checkpoint(read_hospital_rows(spark, data_dir).rejects())
    output_dir = output_dir or create_scratch_folder(spark, "rejects")
    publish_outputs(spark, output_dir, {f"rejected_{HOSPITALS.name}": rejects})
    return rejects


def fact_rejects(spark: SparkSession, data_dir: str, output_dir: str = "") -> DataFrame:
    """Write measure rows missing a key, dimension match, date or score, with the reason."""
    rejects = stage(read_release(spark, data_dir).fact_rejects())
    output_dir = output_dir or create_scratch_folder(spark, "rejects")
    publish_outputs(spark, output_dir, {f"rejected_{FACTS.name}": rejects})
    return rejects


def constraint_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Quarantine built rows that violate a constraint; return their keys and failed rules."""
    invalid = quarantine_release(read_release(spark, data_dir)).held
    invalid = dict(
        zip(
            invalid,
            run_concurrently(
                spark, *(partial(checkpoint, invalid[t]) for t in invalid)
            ),
        )
    )
    outputs = {f"quarantined_{table.name}": df for table, df in invalid.items()}
    publish_outputs(
        spark, output_dir or create_scratch_folder(spark, "quarantine"), outputs
    )
    return held_listing(invalid)
