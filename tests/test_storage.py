"""Tests for snapshots, file layout, scratch storage, catalog tables and JDBC loads."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.factories import make_fact, make_fact_df, make_hospital, warehouse
from tests.support import sorted_rows, table_rows
from wardlight.model.tables import FACTS, HOSPITALS, TABLES
from wardlight.session import temporary_settings
from wardlight.sources import catalog, database, scratch
from wardlight.sources.data_folder import read_warehouse
from wardlight.sources.database import Database, load_database, read_database
from wardlight.sources.snapshots import Snapshot
from wardlight.sources.warehouse_store import open_warehouse, publish_tables


@pytest.fixture
def sample(spark):
    hospitals = [
        make_hospital(
            "007", name="Clínica " + "\N{HOSPITAL}" * 247, emergency_services=True
        ),
        make_hospital("008", zip="01234", overall_rating=4),
    ]
    facts = [
        make_fact("007", "WAIT", "1.2345", compared_to_national="Ahead"),
        make_fact("008", "LIKE", None),
    ]
    return warehouse(spark, facts, hospitals)


def _collect_tables(tables) -> list[list[tuple]]:
    return [sorted_rows(tables[table]) for table in TABLES]


def test_snapshot_reads_are_isolated_from_later_publishes(spark, tmp_path):
    empty = Snapshot.latest(spark, str(tmp_path))
    first = empty.publish({name: empty.write(name, spark.range(1)) for name in "ab"})
    files = first.write("a", spark.range(3))
    assert Snapshot.latest(spark, str(tmp_path)).read("a").count() == 1

    first.publish({"a": files})
    latest = Snapshot.latest(spark, str(tmp_path))
    assert [
        first.read("a").count(),
        latest.read("a").count(),
        latest.read("b").count(),
    ] == [1, 3, 1]


def test_second_concurrent_writer_fails_on_conflict(spark, tmp_path):
    base = Snapshot.latest(spark, str(tmp_path))
    base.publish({"a": base.write("a", spark.range(1))})
    with pytest.raises(FileExistsError):
        base.publish({"a": base.write("a", spark.range(2))})
    assert Snapshot.latest(spark, str(tmp_path)).read("a").count() == 1


def test_opening_unpublished_warehouse_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_warehouse(spark, str(tmp_path))


def test_layout_preserves_rows_sorts_files_and_allows_partition_pruning(
    spark, small_folder, tmp_path
):
    original = read_warehouse(spark, small_folder)
    tables = {table: original[table].repartition(4) for table in (FACTS, HOSPITALS)}
    snapshot = publish_tables(spark, str(tmp_path), tables)

    for table, sort_cols in (
        (FACTS, ["facility_id", "measure_id"]),
        (HOSPITALS, ["state"]),
    ):
        assert sorted_rows(snapshot.read(table.name)) == sorted_rows(original[table])
        for path in (tmp_path / table.name).rglob("*.parquet"):
            keys = table_rows(pq.ParquetFile(path).read(sort_cols))
            assert keys == sorted(keys)
    period_df = snapshot.read(FACTS.name).filter("date_key = 20220101")
    plan = period_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "20220101"
        in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )


def test_published_facts_are_compressed_with_zstd(spark, sample, tmp_path):
    publish_tables(spark, str(tmp_path), {FACTS: sample.facts})
    row_groups = [
        pq.read_metadata(path).row_group(0) for path in tmp_path.rglob("*.parquet")
    ]
    assert {row_group.column(0).compression for row_group in row_groups} == {"ZSTD"}


def test_work_folder_uses_shared_storage_and_is_cleaned_up(spark):
    with scratch.work_folder(spark, "test") as folder:
        assert folder.startswith(spark.sparkContext.getCheckpointDir())
        assert scratch.stage(spark.range(3), f"{folder}/rows").count() == 3
    assert not Path(urlparse(folder).path).exists()


def test_cluster_requires_configured_checkpoint_dir():
    mock_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_recreating_catalog_tables_does_not_duplicate_rows(spark, sample, tmp_path):
    for _ in range(2):
        catalog.create_tables(spark, "storage_test", str(tmp_path))
        catalog.append_tables(sample, "storage_test")
    assert _collect_tables(
        catalog.read_tables(spark, "storage_test")
    ) == _collect_tables(sample)


def test_database_load_overwrites_previous_load_and_round_trips_values(
    spark, sample, tmp_path
):
    target = Database.embedded(spark, str(tmp_path))
    load_database(warehouse(spark, [make_fact("old", "BACK", 9, "2019-01-01")]), target)
    assert load_database(sample, target)[FACTS.name] == 2
    assert _collect_tables(read_database(spark, target)) == _collect_tables(sample)


def test_created_schema_allows_reloads_and_enforces_constraints(
    spark, sample, tmp_path
):
    target = Database.embedded(spark, str(tmp_path))
    database.create_schema(spark, target)
    for _ in range(2):
        load_database(sample, target)
    assert _collect_tables(read_database(spark, target)) == _collect_tables(sample)

    violations = {
        "NEGATIVE_DENOMINATOR": {"denominator": -1},
        "foreign key": {"date_key": 1},
    }
    for expected_error, overrides in violations.items():
        invalid_df = make_fact_df(spark, [make_fact("007", "WAIT", 1, **overrides)])
        with pytest.raises(Exception, match=expected_error):
            load_database(replace(sample, facts=invalid_df), target)


def test_value_exceeding_column_length_leaves_database_unchanged(
    spark, sample, tmp_path
):
    target = Database.embedded(spark, str(tmp_path))
    load_database(sample, target)
    invalid_warehouse = warehouse(
        spark, [make_fact("7" * 21, "WAIT", 1)], [make_hospital("7" * 21)]
    )
    with pytest.raises(ValueError, match=r"dim_hospital .* 1 in facility_id\(20\)"):
        load_database(invalid_warehouse, target)
    assert _collect_tables(read_database(spark, target)) == _collect_tables(sample)


@pytest.mark.parametrize(
    ("kind", "length"), [("postgresql", 20), ("mysql", 20), ("derby", 40)]
)
def test_varchar_uses_declared_length_when_dialect_counts_code_points(kind, length):
    (facility_id,) = (
        field for field in HOSPITALS.fields if field.name == "facility_id"
    )
    assert (
        database._varchar_type(facility_id, Database(f"jdbc:{kind}:quality"))
        == f"VARCHAR({length})"
    )


def test_database_load_supports_identity_column_for_fact_id(spark, sample, tmp_path):
    target = Database.embedded(spark, str(tmp_path))
    database.create_schema(spark, target)
    with database._connect(spark, target) as connection:
        for clause in (
            'DROP "fact_id"',
            'ADD "fact_id" BIGINT GENERATED ALWAYS AS IDENTITY',
        ):
            connection.createStatement().execute(f"ALTER TABLE {FACTS.name} {clause}")

    for _ in range(2):
        load_database(sample, target, send_fact_ids=False)
    loaded_df = read_database(spark, target).facts
    assert sorted_rows(loaded_df.drop("fact_id")) == sorted_rows(
        sample.facts.drop("fact_id")
    )
    assert sorted_rows(loaded_df, "fact_id") == [(3,), (4,)]


def test_database_load_recovers_from_duplicate_inserts(
    spark, sample, tmp_path, monkeypatch
):
    original_insert = database._insert
    tables_to_duplicate = [FACTS]

    def insert_with_simulated_task_retry(df, table, target):
        original_insert(df, table, target)
        if table in tables_to_duplicate and not df.isEmpty():
            original_insert(df, tables_to_duplicate.pop(), target)

    monkeypatch.setattr(database, "_insert", insert_with_simulated_task_retry)
    target = Database.embedded(spark, str(tmp_path))
    load_database(sample, target)
    assert not tables_to_duplicate
    assert sorted_rows(read_database(spark, target).facts) == sorted_rows(sample.facts)


def test_database_settings_are_read_from_session_and_repr_hides_password(spark):
    assert Database.configured(spark) is None
    # The URL and password are dummy test values.
    settings = {"url": "jdbc:postgresql://db.example/quality", "password": "made-up"}
    with temporary_settings(
        spark,
        {database.SETTINGS_PREFIX + key: value for key, value in settings.items()},
    ):
        target = Database.configured(spark)
    assert target.jdbc_options == {**settings, "batchsize": "500", "numPartitions": "8"}
    assert "made-up" not in repr(target)
