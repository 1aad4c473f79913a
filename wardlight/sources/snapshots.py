"""Publish multiple Parquet tables atomically as versioned snapshots.

Data is always written to new directories and becomes visible once a versioned manifest listing
them is committed. Readers use the highest version and never see uncommitted data, so a job can
safely fail at any point and be restarted. Nothing is deleted, which keeps active readers safe;
`unused_folders` lists cleanup candidates for a retention job.

    <root>/_snapshots/0000000002.json
    <root>/<table>/load=<id>/[<partition column>=<value>/]part-*.parquet
"""

import json
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, substring_index
from pyspark.sql.types import StructType

from wardlight.sources.files import create_text_file, list_names, read_text

_MANIFEST_DIR = "_snapshots"


@dataclass(frozen=True)
class TableFiles:
    """A table's manifest entry: its schema and data directories, relative to the table directory.

    A partially superseded directory is listed as its remaining files. For tables with generated
    IDs, `next_id` is greater than every ID assigned so far.
    """

    schema: dict
    folders: list[str]
    next_id: int | None = None

    @property
    def partitions(self) -> Counter[int]:
        """The number of paths listed for each partition of a partitioned table."""
        return Counter(_parse_partition_value(folder) for folder in self.folders)

    def only(self, partitions: Collection[int]) -> Self:
        """Return a copy filtered to the given partitions."""
        return replace(
            self,
            folders=[
                f for f in self.folders if _parse_partition_value(f) in partitions
            ],
        )

    def amended(
        self, new_files: Self, replaced_partitions: Collection[int] = ()
    ) -> Self:
        """Return a copy with `replaced_partitions` dropped and `new_files` appended."""
        retained_paths = [
            f
            for f in self.folders
            if not replaced_partitions
            or _parse_partition_value(f) not in replaced_partitions
        ]
        return replace(
            self, folders=retained_paths + new_files.folders, next_id=new_files.next_id
        )


def relative_file_path() -> Column:
    """Return the table-relative file path of each row read directly from a partitioned table."""
    return substring_index(input_file_name(), "/", -3)


def _parse_partition_value(folder: str) -> int:
    return int(folder.split("/")[1].partition("=")[2])


@dataclass(frozen=True)
class Snapshot:
    """The tables under `root` at a specific version. Version 0 means nothing is published yet."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: Mapping[str, TableFiles] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> Self:
        """Load the latest published snapshot, or version 0 if there is none."""
        manifest_names = [
            n
            for n in list_names(spark, f"{root}/{_MANIFEST_DIR}")
            if n.endswith(".json")
        ]
        if not manifest_names:
            return cls(spark, root)
        manifest = json.loads(
            read_text(spark, f"{root}/{_MANIFEST_DIR}/{manifest_names[-1]}")
        )
        tables = {
            name: TableFiles(**files) for name, files in manifest["tables"].items()
        }
        return cls(spark, root, manifest["version"], tables)

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a published table, optionally limited to the given partitions."""
        if name not in self.tables:
            raise FileNotFoundError(f"No table {name} is published under {self.root}")
        files = (
            self.tables[name]
            if partitions is None
            else self.tables[name].only(partitions)
        )
        return self.read_files(name, files)

    def read_files(self, name: str, files: TableFiles) -> DataFrame:
        """Read the given directories or files of a table."""
        schema = StructType.fromJson(files.schema)
        if not files.folders:
            return self.spark.createDataFrame([], schema).limit(0)
        base_path = f"{self.root}/{name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{f}" for f in files.folders)).select(
            *schema.names
        )

    def without_files(self, name: str, files: Collection[str]) -> TableFiles:
        """Return a partitioned table's entry excluding `files` (in `relative_file_path` format)."""
        table = self.tables[name]
        affected_dirs = {file.rpartition("/")[0] for file in files}
        paths = [entry for entry in table.folders if entry not in affected_dirs]
        for folder in sorted(affected_dirs.intersection(table.folders)):
            file_names = list_names(self.spark, f"{self.root}/{name}/{folder}")
            paths += [
                f"{folder}/{file_name}"
                for file_name in file_names
                if file_name.endswith(".parquet")
            ]
        return replace(table, folders=[entry for entry in paths if entry not in files])

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        rows_per_file: int = 0,
    ) -> TableFiles:
        """Write rows without publishing them. `partition_by` must be a non-null integer column."""
        load_dir = f"load={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
        path = f"{self.root}/{name}/{load_dir}"
        writer = rows.write.options(maxRecordsPerFile=rows_per_file)
        writer.parquet(path, partitionBy=partition_by, compression="zstd")
        if partition_by is None:
            return TableFiles(rows.schema.jsonValue(), [load_dir])
        partition_dirs = [
            n for n in list_names(self.spark, path) if n.startswith(f"{partition_by}=")
        ]
        return TableFiles(
            rows.schema.jsonValue(), [f"{load_dir}/{d}" for d in partition_dirs]
        )

    def publish(self, tables: Mapping[str, TableFiles]) -> Self:
        """Commit the next version, replacing the given tables and leaving the others unchanged.

        Raises FileExistsError if another writer has published since this snapshot was opened.
        """
        next_snapshot = replace(
            self, version=self.version + 1, tables={**self.tables, **tables}
        )
        manifest = {
            "version": next_snapshot.version,
            "tables": {
                name: asdict(files) for name, files in next_snapshot.tables.items()
            },
        }
        path = f"{self.root}/{_MANIFEST_DIR}/{next_snapshot.version:010d}.json"
        create_text_file(self.spark, path, json.dumps(manifest))
        return next_snapshot

    def replace_table(self, name: str, rows: DataFrame) -> Self:
        """Write and publish a full replacement of one table."""
        return self.publish({name: self.write(name, rows)})

    def unused_folders(self) -> list[str]:
        """List load directories unreferenced by this version: superseded, orphaned or in progress."""
        unused_dirs = []
        for name, files in self.tables.items():
            referenced_dirs = {folder.partition("/")[0] for folder in files.folders}
            load_dirs = list_names(self.spark, f"{self.root}/{name}")
            unused_dirs += [
                f"{self.root}/{name}/{d}" for d in load_dirs if d not in referenced_dirs
            ]
        return unused_dirs
