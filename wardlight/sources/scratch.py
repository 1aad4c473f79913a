"""Materialize intermediate results in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wardlight.sources.files import resolve_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Metrics = dict[str, Any]

_setup_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`.

    The setting is required on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_SETTING, None) or _get_fallback_folder(spark)
            )
        return sc.getCheckpointDir()


def _get_fallback_folder(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="wardlight-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a directory in shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/{label}-{uuid4().hex}"
    fs, hadoop_path = resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def work_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary directory in shared storage and delete it when the block exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        fs, hadoop_path = resolve_path(spark, folder)
        fs.delete(hadoop_path, True)


def stage(
    rows: DataFrame, path: str | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet. Suits large results, as it is compact and prunable."""
    spark = rows.sparkSession
    path = path or f"{create_scratch_folder(spark, 'staged')}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint. Suits aggregates, as overhead is lower."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_with_metrics(
    rows: DataFrame, path: str, /, **metrics: Column
) -> tuple[DataFrame, Metrics]:
    """`stage` a DataFrame and compute the named aggregate metrics in the same pass."""
    observed_df, observation = _observe(rows, metrics)
    return stage(observed_df, path), observation.get


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Metrics]:
    """`checkpoint` a DataFrame and compute the named aggregate metrics in the same pass."""
    observed_df, observation = _observe(rows, metrics)
    return checkpoint(observed_df), observation.get


def _observe(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )
