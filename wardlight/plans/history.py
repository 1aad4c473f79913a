"""Hospital history (SCD Type 2) and rating transitions across releases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, isnull

from wardlight.model.tables import HOSPITALS
from wardlight.sources.snapshots import Snapshot

HISTORY_TABLE = "dim_hospital_history"
_TRACKED_ATTRIBUTES_SQL = f"struct({', '.join(HOSPITALS.columns[1:])})"


def initialise_history(hospitals: DataFrame, release: int) -> DataFrame:
    """Create a history with one current version per hospital, effective from `release`."""
    return hospitals.selectExpr(
        *HOSPITALS.columns,
        f"{release:d} AS from_release",
        "CAST(NULL AS int) AS to_release",
        "true AS is_current",
    )


def merge_versions(history: DataFrame, hospitals: DataFrame, release: int) -> DataFrame:
    """Merge a release's full snapshot of `hospitals` into the history.

    Changed or deleted hospitals have their current version closed at `release`, and changed or new
    hospitals get a new current version. If a corrected release is merged under the same number,
    the versions it supersedes were never effective and are dropped.
    """
    current_df = history.filter("is_current")
    old_df = current_df.selectExpr(
        "facility_id", f"{_TRACKED_ATTRIBUTES_SQL} AS old", "from_release AS since"
    )
    new_df = hospitals.selectExpr("facility_id", f"{_TRACKED_ATTRIBUTES_SQL} AS new")
    versions_sql = f"""stack(2,
        old, since, if(old <=> new, NULL, {release:d}),
        if(old <=> new, NULL, new), {release:d}, NULL) AS (version, from_release, to_release)"""
    return (
        old_df.join(new_df, "facility_id", "full")
        .selectExpr("facility_id", versions_sql)
        .filter("version IS NOT NULL AND NOT from_release <=> to_release")
        .selectExpr("facility_id", "version.*", "from_release", "to_release")
        .withColumn("is_current", isnull("to_release"))
        .unionByName(history.filter("NOT is_current"))
    )


def start_history(hospitals: DataFrame, release: int, warehouse_dir: str) -> DataFrame:
    """Publish a new history that begins with the given release, and return it."""
    snapshot = Snapshot.latest(hospitals.sparkSession, warehouse_dir)
    history = initialise_history(hospitals, release)
    return snapshot.replace_table(HISTORY_TABLE, history).read(HISTORY_TABLE)


def record_release(hospitals: DataFrame, release: int, warehouse_dir: str) -> DataFrame:
    """Merge a release into the published history, and return it. The merge is idempotent."""
    snapshot = Snapshot.latest(hospitals.sparkSession, warehouse_dir)
    history = merge_versions(snapshot.read(HISTORY_TABLE), hospitals, release)
    return snapshot.replace_table(HISTORY_TABLE, history).read(HISTORY_TABLE)


def count_rating_transitions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count 'continuing', 'closed' and 'opened' hospitals by state, old rating and new rating."""
    old_df = before_df.selectExpr(
        "facility_id", "state AS old_state", "overall_rating AS old_rating"
    )
    new_df = after_df.selectExpr(
        "facility_id", "state AS new_state", "overall_rating AS new_rating"
    )
    status_sql = """CASE WHEN old_state IS NULL THEN 'opened'
                     WHEN new_state IS NULL THEN 'closed' ELSE 'continuing' END"""
    return (
        old_df.join(new_df, "facility_id", "full")
        .withColumns(
            {"state": coalesce("new_state", "old_state"), "status": expr(status_sql)}
        )
        .groupBy("state", "status", "old_rating", "new_rating")
        .agg(count("*").alias("hospital_count"))
    )
