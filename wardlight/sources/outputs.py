"""Publish user-facing run outputs, such as rejects and row counts, as CSV at fixed paths.

    <folder>/<output>/part-*.csv
    <folder>/_earlier/<run that replaced it>/<output>/part-*.csv

Outputs, including empty ones, are moved into place once all of them are written. Outputs of
previous runs are archived in a directory that Spark readers ignore.
"""

import csv
import io
import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardlight.session import run_concurrently
from wardlight.sources.csv_files import write_csv
from wardlight.sources.files import create_text_file, exists, list_names, rename

log = logging.getLogger(__name__)


@contextmanager
def replacing_outputs(
    spark: SparkSession, folder: str, outdated: Collection[str] = ()
) -> Iterator[str]:
    """Yield a staging directory for a run's outputs, and publish them if the block succeeds.

    Previous outputs listed in `outdated` are archived even if this run doesn't replace them.
    """
    archive_dir = (
        f"{folder}/_earlier/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    )
    staging_dir = f"{archive_dir}/_draft"
    yield staging_dir
    staged_names = list_names(spark, staging_dir)
    for name in {*staged_names, *outdated}:
        if exists(spark, f"{folder}/{name}"):
            rename(spark, f"{folder}/{name}", f"{archive_dir}/{name}")
        if name in staged_names:
            rename(spark, f"{staging_dir}/{name}", f"{folder}/{name}")
    log.info("Wrote %s under %s", ", ".join(staged_names), folder)


def publish_outputs(
    spark: SparkSession, folder: str, outputs: Mapping[str, DataFrame]
) -> None:
    """Write each named DataFrame as CSV, replacing the previous output of that name."""
    with replacing_outputs(spark, folder) as staging_dir:
        writes = [
            partial(write_csv, rows, f"{staging_dir}/{name}")
            for name, rows in outputs.items()
        ]
        run_concurrently(spark, *writes)


def publish_figures(
    spark: SparkSession, folder: str, **tables: Sequence[Mapping[str, object]]
) -> None:
    """Like `publish_outputs`, but for small metric tables on the driver. Runs no Spark job."""
    with replacing_outputs(spark, folder) as staging_dir:
        for name, rows in tables.items():
            buffer = io.StringIO()
            writer = csv.DictWriter(buffer, list(rows[0]), lineterminator="\n")
            writer.writeheader()
            writer.writerows(rows)
            create_text_file(
                spark, f"{staging_dir}/{name}/part-00000.csv", buffer.getvalue()
            )
