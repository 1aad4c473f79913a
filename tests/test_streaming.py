"""Streaming tests that add input in batches and restart from the checkpoint after each batch."""

from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.factories import (
    make_arrow_table,
    make_delivery,
    make_fact,
    make_hospital,
    make_raw_measure,
    text_schema,
    warehouse,
)
from tests.support import read_csv_folder, sorted_rows, utc
from wardlight.model.tables import FACT_COLUMNS, FACTS
from wardlight.sources.data_folder import DELIVERY_SCHEMA
from wardlight.sources.snapshots import Snapshot
from wardlight.streaming import ingest, monitors, upsert
from wardlight.streaming.target import StreamTarget, read_inbox

HEADER = "Facility ID,Measure ID,Measure Name,Score,Start Date,End Date\n"


class Inbox:
    """A landing directory for test Parquet files and the streaming DataFrame that reads it."""

    def __init__(self, spark, folder: Path, schema: str):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.names = count()
        self.stream = read_inbox(spark, str(folder), schema)

    def drop(self, *rows: dict) -> None:
        pq.write_table(
            make_arrow_table(rows, self.schema),
            self.folder / f"{next(self.names)}.parquet",
        )


@pytest.fixture
def target(tmp_path) -> StreamTarget:
    return StreamTarget(str(tmp_path / "target"))


@pytest.fixture
def dimensions(spark):
    hospitals = [make_hospital(key) for key in ("H0", "H1", "H2")]
    return warehouse(
        spark, hospitals=hospitals, measures={"M1": ("First measure", "Timely Care")}
    )


@pytest.fixture
def crash_and_resume(monkeypatch):
    """Fail a query between publishing a batch and committing its checkpoint, then restart it."""

    def run(start_query):
        original_publish = Snapshot.publish

        def publish_then_fail(snapshot, tables):
            original_publish(snapshot, tables)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Snapshot, "publish", publish_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_deduplication_keeps_first_row_in_source_order_regardless_of_arrival(
    spark, tmp_path, dimensions, target, crash_and_resume
):
    schema = text_schema(make_raw_measure())
    timely_care = Inbox(spark, tmp_path / "a", schema)
    readmissions = Inbox(spark, tmp_path / "b", schema)

    def start_query():
        streams = {
            "timely_care": timely_care.stream,
            "readmissions": readmissions.stream,
        }
        return ingest.ingest_measure_rows(streams, dimensions, target)

    def read_scores() -> list[tuple]:
        return sorted_rows(
            ingest.read_ingested_facts(spark, target), "score", "source_file", "line_no"
        )

    readmissions.drop(
        make_raw_measure(score="1", end_date=None, line_no=1),
        make_raw_measure("H2", "2", line_no=2),
    )
    start_query().awaitTermination()
    assert read_scores() == [(1, "readmissions", 1), (2, "readmissions", 2)]

    timely_care.drop(
        make_raw_measure(score="3", end_date="?", line_no=9),
        make_raw_measure("ghost", line_no=1),
    )
    readmissions.drop(make_raw_measure("H2", "4", line_no=3))
    crash_and_resume(start_query)
    assert read_scores() == [(2, "readmissions", 2), (3, "timely_care", 9)]
    (reject,) = read_csv_folder(tmp_path / "target" / "rejects")
    assert reject["failed_rules"] == "unknown_facility"


def test_upserts_append_until_monthly_load_limit_triggers_compaction(
    spark, tmp_path, dimensions, target, monkeypatch
):
    monkeypatch.setattr(upsert, "_MAX_LOADS_PER_MONTH", 2)
    inbox = Inbox(spark, tmp_path / "inbox", text_schema(make_raw_measure()))
    loads = []
    for batch_id in range(3):
        correction = make_raw_measure("H0", str(batch_id), line_no=-1 - batch_id)
        inbox.drop(make_raw_measure(f"H{batch_id}", line_no=batch_id), correction)
        streams = {"timely_care": inbox.stream}
        ingest.ingest_measure_rows(streams, dimensions, target).awaitTermination()
        loads.append(target.snapshot(spark).tables[FACTS.name].folders)
    assert [len(folders) for folders in loads] == [1, 2, 1] and loads[0][0] in loads[1]
    facts_df = ingest.read_ingested_facts(spark, target)
    assert (facts_df.count(), facts_df.columns) == (
        3,
        [*FACT_COLUMNS, "source_file", "line_no"],
    )
    assert sorted_rows(facts_df, "facility_id", "score") == [
        ("H0", 2),
        ("H1", 1),
        ("H2", 1),
    ]


def test_latest_published_file_takes_precedence(
    spark, tmp_path, target, crash_and_resume
):
    def make_measure_file(
        delivery_id: int, published_at, *scores: tuple[str, object]
    ) -> dict:
        records = "".join(f"{key},M,Name,{score},1/1/2023,\n" for key, score in scores)
        return make_delivery(delivery_id, HEADER + records, published_at=published_at)

    inbox = Inbox(spark, tmp_path / "inbox", DELIVERY_SCHEMA)
    latest_file = make_measure_file(5, utc(2025, 6, 1), ("A", 1), ("A", 2), ("B", 3))
    inbox.drop(
        latest_file,
        make_measure_file(9, None, ("C", 4)),
        make_delivery(1, "Score\n1"),
        make_delivery(2, "", "hospital_general"),
    )
    ingest.ingest_measure_files(inbox.stream, target).awaitTermination()

    older_file = make_measure_file(
        7, utc(1960, 1, 1), ("A", 5), ("C", 6), ("D", "high")
    )
    inbox.drop(
        latest_file,
        older_file,
        make_measure_file(6, utc(2025, 6, 1), ("B", 7), ("E", "1,2")),
    )
    crash_and_resume(lambda: ingest.ingest_measure_files(inbox.stream, target))

    facts_df = ingest.read_ingested_facts(spark, target)
    assert sorted_rows(facts_df, "facility_id", "score") == [
        ("A", 1),
        ("B", 7),
        ("C", 6),
    ]
    for name, delivery_id in (
        ("refused_files", "1"),
        ("rejected_rows", "7"),
        ("overlong_records", "6"),
    ):
        (reject,) = read_csv_folder(tmp_path / "target" / "rejects" / name)
        assert reject["delivery_id"] == delivery_id


def test_er_wait_metrics_count_each_fact_exactly_once(
    spark, tmp_path, target, crash_and_resume
):
    inbox = Inbox(spark, tmp_path / "inbox", FACTS.schema)
    streaming_warehouse = replace(
        warehouse(spark, hospitals=[make_hospital("A")]), facts=inbox.stream
    )

    def read_metrics() -> list[tuple]:
        return sorted_rows(monitors.read_er_wait_figures(spark, target))

    inbox.drop(
        make_fact("A", "WAIT", 10),
        make_fact("A", "LIKE", 99),
        make_fact("ghost", "WAIT", 99),
    )
    monitors.monitor_er_wait(streaming_warehouse, target).awaitTermination()
    assert read_metrics() == [("South", 20230101, 1, 10.0, 10)]

    inbox.drop(
        make_fact("A", "WAIT", 30),
        make_fact("A", "WAIT", None),
        make_fact("A", "WAIT", 5, "2001-01-01"),
    )
    crash_and_resume(lambda: monitors.monitor_er_wait(streaming_warehouse, target))
    assert read_metrics() == [
        ("South", 20010101, 1, 5.0, 5),
        ("South", 20230101, 2, 20.0, 30),
    ]


def test_duplicate_delivery_is_detected_after_restart(
    spark, tmp_path, target, crash_and_resume
):
    inbox = Inbox(spark, tmp_path / "inbox", DELIVERY_SCHEMA)
    published_at = utc(2025, 1, 1, 23)
    on_time_delivery = make_delivery(
        1, "", published_at=published_at, received_at=utc(2025, 1, 8, 23)
    )
    late_delivery = make_delivery(
        2, " ", published_at=published_at, received_at=utc(2025, 1, 8, 23, 0, 0, 1)
    )
    inbox.drop(on_time_delivery, late_delivery, late_delivery)
    query = monitors.monitor_deliveries(inbox.stream, target)
    query.awaitTermination()
    state_operators = query.recentProgress[0].stateOperators
    assert state_operators and all(
        "rocksdbPutCount" in op.customMetrics for op in state_operators
    )

    inbox.drop(on_time_delivery, make_delivery(3, None, published_at=None))
    crash_and_resume(lambda: monitors.monitor_deliveries(inbox.stream, target))
    metrics_df = monitors.read_delivery_figures(spark, target)
    assert [row[1:6] for row in sorted_rows(metrics_df)] == [
        (None, 1, 1, 1, 0),
        (date(2025, 1, 1), 4, 2, 1, 1),
    ]
