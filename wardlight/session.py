"""Spark session configuration, task sizing and concurrent execution of independent actions."""

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance and housekeeping, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

ROWS_PER_TASK_SETTING = "spark.wardlight.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 1_000_000
_TASK_COUNT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.files.minPartitionNum",
)

# Maps each session to its original settings and the task counts of its active `sized_for` blocks.
_sizing_state_by_session: dict[
    SparkSession, tuple[dict[str, str | None], list[int]]
] = {}
_sizing_lock = threading.Lock()


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("wardlight").config(map=options).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, changed: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in changed}
    _apply_settings(spark, changed)
    try:
        yield
    finally:
        _apply_settings(spark, original_settings)


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@contextmanager
def sized_for(spark: SparkSession, rows: int) -> Iterator[int]:
    """Temporarily scale up scan and shuffle partitions for `rows` rows, and yield the task count.

    Spark sizes tasks by compressed bytes or by a fixed count. A fact takes a few bytes on disk but
    over a hundred in a sort, so tasks would grow with the table until they spill. Blocks may
    overlap, even across threads: the largest count applies, and the last block to exit restores
    the original settings.
    """
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    if rows <= rows_per_task:
        yield 1
        return
    num_tasks = max(
        math.ceil(rows / rows_per_task), spark.sparkContext.defaultParallelism
    )

    def get_scaled_settings() -> dict[str, str]:
        return {
            key: str(max(int(value or 1), *task_counts))
            for key, value in original_settings.items()
        }

    with _sizing_lock:
        current_settings = {key: spark.conf.get(key) for key in _TASK_COUNT_SETTINGS}
        original_settings, task_counts = _sizing_state_by_session.setdefault(
            spark, (current_settings, [])
        )
        task_counts.append(num_tasks)
        _apply_settings(spark, get_scaled_settings())
    try:
        yield num_tasks
    finally:
        with _sizing_lock:
            task_counts.remove(num_tasks)
            _apply_settings(
                spark,
                (
                    get_scaled_settings()
                    if task_counts
                    else _sizing_state_by_session.pop(spark)[0]
                ),
            )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small jobs use executors that a large job leaves idle. The actions inherit the
    caller's job group. If one fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
