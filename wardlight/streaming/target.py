"""Output locations and startup configuration for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardlight.session import temporary_settings
from wardlight.sources.csv_files import write_csv
from wardlight.sources.files import exists, rename
from wardlight.sources.snapshots import Snapshot

# RocksDB keeps state on the executors' disks, so it can grow far beyond executor memory.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories in size-limited micro-batches."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(folder, recursiveFileLookup=True)


@dataclass(frozen=True)
class StreamTarget:
    """A stream's shared directory, holding its `tables`, `rejects` and checkpoint (`progress`).

    A query started on a previously used directory resumes from its checkpoint. With a trigger
    `interval`, such as '5 minutes', it runs until stopped; otherwise it processes the available
    data and exits. `partitions` overrides the number of state and shuffle partitions, for sessions
    tuned for much larger jobs.
    """

    folder: str
    interval: str | None = None
    partitions: int | None = None

    def snapshot(self, spark: SparkSession) -> Snapshot:
        """Return a snapshot of the stream's tables as of the last completed micro-batch."""
        return Snapshot.latest(spark, f"{self.folder}/tables")

    def write_rejects(self, rows: DataFrame, name: str, batch_id: int) -> None:
        """Atomically write a micro-batch's rejects. Replays skip the write if the output exists."""
        spark = rows.sparkSession
        rejects_dir = f"{self.folder}/rejects/{name}"
        staging_dir = f"{rejects_dir}/_draft-{uuid4().hex}"
        batch_dir = f"{rejects_dir}/batch={batch_id}"
        if not exists(spark, batch_dir):
            write_csv(rows, staging_dir)
            rename(spark, staging_dir, batch_dir)

    def start(
        self,
        stream_df: DataFrame,
        on_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `on_batch` per micro-batch. A restart may replay the last one."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(on_batch)
            .trigger(**trigger)
        )
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        with temporary_settings(
            stream_df.sparkSession, _ROCKSDB_STATE_SETTINGS | shuffle_settings
        ):
            return writer.start(checkpointLocation=f"{self.folder}/progress")
