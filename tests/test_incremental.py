"""Tests for appends, upserts, backfills and the SCD Type 2 hospital history."""

from datetime import date

import pytest

from tests.factories import make_fact, make_fact_df, make_df, make_hospital
from tests.support import final_plan, sorted_rows
from wardlight.model.tables import FACTS, HOSPITALS
from wardlight.plans import history, incremental
from wardlight.session import ROWS_PER_TASK_SETTING, sized_for, temporary_settings
from wardlight.sources.snapshots import Snapshot
from wardlight.sources.warehouse_store import FACTS_PER_FILE_SETTING, publish_tables

STORED_FACTS = [
    make_fact("A", "M", 1, "2022-01-01"),
    make_fact("A", "M", 2, "2023-01-01", sample_size=10),
    make_fact("B", "M", 3, "2023-01-01"),
    make_fact("C", "M", None, "2023-01-01"),
    make_fact("B", "M", 5, "2023-07-01"),
]
RELEASE_FACTS = [
    make_fact("A", "M", 1, "2022-01-01"),
    make_fact("A", "M", 2, "2023-01-01"),
    make_fact("C", "M", 4, "2023-01-01"),
    make_fact("B", "M", 6, "2023-01-01", end_date=date(2023, 3, 31)),
    make_fact("A", "M", 7, "2024-01-01"),
]


@pytest.fixture
def root(spark, tmp_path) -> str:
    publish_tables(spark, str(tmp_path), {FACTS: make_fact_df(spark, STORED_FACTS)})
    return str(tmp_path)


@pytest.fixture
def released(spark):
    return make_fact_df(spark, RELEASE_FACTS).drop("fact_id")


def _partition_folders(spark, root: str, *periods: int) -> list[str]:
    return Snapshot.latest(spark, root).tables[FACTS.name].only(periods).folders


def test_append_inserts_only_new_keys_and_is_idempotent(spark, root, released):
    load = incremental.append_facts(released, root)
    assert sorted_rows(load.facts().filter(~load.is_new())) == sorted_rows(
        make_fact_df(spark, STORED_FACTS)
    )
    first, second = sorted_rows(load.facts().filter(load.is_new()), "fact_id", "score")
    assert len(STORED_FACTS) < first[0] < second[0] and {first[1], second[1]} == {6, 7}

    rerun = incremental.append_facts(released, root)
    assert (rerun.rows_written, rerun.snapshot.version) == (0, load.snapshot.version)


def test_upsert_preserves_ids_and_rewrites_only_changed_partitions(
    spark, root, released
):
    folders_before = _partition_folders(spark, root, 20220101, 20230701)
    merged_df = incremental.upsert_facts(released, root)
    columns = ("score", "action", "stored_fact_id", "previous_score", "sample_size")
    assert sorted_rows(merged_df, *columns) == [
        (1, "unchanged", 1, 1, None),
        (2, "updated", 2, 2, None),
        (3, "kept", 3, 3, None),
        (4, "updated", 4, None, None),
        (5, "kept", 5, 5, None),
        (6, "inserted", None, None, None),
        (7, "inserted", None, None, None),
    ]
    assert _partition_folders(spark, root, 20220101, 20230701) == folders_before

    rerun_df = incremental.upsert_facts(released, root)
    assert sorted_rows(rerun_df, *FACTS.columns) == sorted_rows(
        merged_df, *FACTS.columns
    )
    assert set(sorted_rows(rerun_df, "action")) == {("kept",), ("unchanged",)}


def test_single_row_update_rewrites_one_file_in_its_partition(spark, tmp_path):
    def list_files() -> set[str]:
        return set(Snapshot.latest(spark, root).read(FACTS.name).inputFiles())

    root = str(tmp_path)
    stored_facts = [make_fact(f"H{n:03}", "M", 1) for n in range(400)]
    with temporary_settings(spark, {FACTS_PER_FILE_SETTING: "20"}):
        publish_tables(spark, root, {FACTS: make_fact_df(spark, stored_facts)})
    for num_updates, facility_id in enumerate(["H123", "H300"], start=1):
        before = list_files()
        update_df = make_fact_df(spark, [make_fact(facility_id, "M", 2)]).drop(
            "fact_id"
        )
        merged_df = incremental.upsert_facts(update_df, root)
        assert (
            len(before - list_files()) == 1
            and spark.read.parquet(*list_files() - before).count() == 20
        )
        totals_df = merged_df.selectExpr(
            "count(*)", "count(DISTINCT fact_id)", "sum(score)"
        )
        assert sorted_rows(totals_df) == [(400, 400, 400 + num_updates)]


def test_upsert_result_needs_no_extra_join_or_shuffle(spark, root, released):
    plan = final_plan(
        incremental.upsert_facts(released.filter("date_key > 20220101"), root)
    )
    assert "Join" not in plan and "Exchange" not in plan


def test_multi_task_upsert_updates_all_stored_duplicates_of_a_key(spark, tmp_path):
    stored_facts = [make_fact(f"H{n % 100:03}", "M", 1) for n in range(200)]
    stored_facts += [
        make_fact("H100", "M", 1, date_key=19990101),
        make_fact("H101", "M", 1, start_date=None),
    ]
    release_df = make_fact_df(
        spark, [make_fact(f"H{n:03}", "M", 1 + n % 2) for n in range(50, 150)]
    )
    with temporary_settings(spark, {ROWS_PER_TASK_SETTING: "25"}):
        publish_tables(spark, str(tmp_path), {FACTS: make_fact_df(spark, stored_facts)})
        merged_df = incremental.upsert_facts(release_df.drop("fact_id"), str(tmp_path))
    assert sorted_rows(merged_df.groupBy("action").count()) == [
        ("inserted", 49),
        ("kept", 101),
        ("unchanged", 50),
        ("updated", 51),
    ]
    published_rows = sorted_rows(Snapshot.latest(spark, str(tmp_path)).read(FACTS.name))
    assert sorted_rows(merged_df, *FACTS.columns) == published_rows
    assert len({row[0] for row in published_rows}) == 251


def test_overlapping_sized_for_contexts_restore_session_config(spark):
    original_conf = spark.conf.getAll
    first = sized_for(spark, 900_000_000)
    second = sized_for(spark, 500_000_000)
    assert (first.__enter__(), second.__enter__()) == (900, 500)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "900"
    first.__exit__(None, None, None)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    second.__exit__(None, None, None)
    assert spark.conf.getAll == original_conf


def test_candidate_read_pushes_down_release_start_dates(spark, root, released):
    single_period_df = released.filter("date_key = 20220101")
    candidates_df = incremental.read_candidate_facts(
        Snapshot.latest(spark, root), single_period_df
    )
    assert sorted_rows(candidates_df, "fact_id") == [(1,)]
    assert "EqualTo(start_date,2022-01-01)" in final_plan(candidates_df)


def test_manifest_tracks_next_fact_id(spark, root, released):
    assert (
        Snapshot.latest(spark, root).tables[FACTS.name].next_id == len(STORED_FACTS) + 1
    )
    load = incremental.append_facts(released, root)
    assert (
        load.snapshot.tables[FACTS.name].next_id
        > max(sorted_rows(load.facts(), "fact_id"))[0]
    )


def test_backfill_clears_periods_missing_from_release(spark, root, released):
    folders_before = _partition_folders(spark, root, 20220101)
    for _ in range(2):
        facts_df = incremental.backfill_periods(
            released, root, 20230101, 20231231
        ).facts()
        assert sorted_rows(facts_df, "score") == [(1,), (2,), (4,), (6,)]
        assert len(set(sorted_rows(facts_df, "fact_id"))) == 4
    assert _partition_folders(spark, root, 20220101, 20230701) == folders_before


def test_diff_compares_scores_only(spark, released):
    stored_df = make_fact_df(
        spark, [*STORED_FACTS, make_fact("A", "M", "7.5", "2024-01-01")]
    )
    assert sorted_rows(incremental.diff_by_measure(stored_df, released)) == [
        ("M", 1, 2, 2, 2, 0.5)
    ]


def test_history_keeps_a_version_for_every_change(spark, tmp_path):
    def load_release(release: int, **ratings):
        rows = [
            make_hospital(key, overall_rating=rating) for key, rating in ratings.items()
        ]
        write_history = (
            history.start_history if release == 1 else history.record_release
        )
        history_df = write_history(
            make_df(spark, rows, HOSPITALS.schema), release, str(tmp_path)
        )
        assert history_df.filter("is_current <> (to_release IS NULL)").isEmpty()
        return sorted_rows(
            history_df, "facility_id", "from_release", "to_release", "overall_rating"
        )

    load_release(1, changes=3, closes=2, stays=None)
    after_second_release = load_release(2, changes=None, opens=5, stays=None)
    assert after_second_release == [
        ("changes", 1, 2, 3),
        ("changes", 2, None, None),
        ("closes", 1, 2, 2),
        ("opens", 2, None, 5),
        ("stays", 1, None, None),
    ]
    assert load_release(2, changes=None, opens=5, stays=None) == after_second_release
    corrected = load_release(2, changes=None, opens=4, stays=None)
    assert [row for row in corrected if row[0] == "opens"] == [("opens", 2, None, 4)]
    reopened = load_release(3, closes=2)
    assert [row[1:3] for row in reopened if row[0] == "closes"] == [(1, 2), (3, None)]
