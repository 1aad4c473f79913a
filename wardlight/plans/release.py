"""Build dimensions, facts and rejects from the typed rows of a release.

Deduplication keeps the first valid row per key, in source order. An invalid row never takes
precedence over a later valid one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, isnull, lit

from wardlight.functions.dates import calendar_parts, date_key
from wardlight.model.layouts import HOSPITAL_SOURCE, LINE_NO, MEASURE_SOURCES
from wardlight.model.tables import FACT_COLUMNS, FACTS, HOSPITALS, PERIODS
from wardlight.operators.dedup import deduplicate_by_key
from wardlight.operators.joins import lookup_table
from wardlight.operators.rules import (
    Rules,
    any_rule_failed,
    failed_rule_names,
    filter_invalid_rows,
    filter_valid_rows,
)
from wardlight.plans import conform
from wardlight.session import run_concurrently
from wardlight.sources.csv_files import OVERLONG_RECORD_COLUMN

# Each reject output has a single fixed reason; `failed_rules` has the details.
HOSPITAL_REJECT_REASON = "Missing facility_id/name/state or invalid state"
FACT_REJECT_REASON = (
    "Missing key fields, invalid foreign key, invalid date, or non-numeric score"
)
OVERLONG_REJECT_REASON = "More cells than the header"


def _hospital_rules() -> Rules:
    return {
        "missing_facility_id": isnull("facility_id"),
        "missing_name": isnull("name"),
        "missing_state": isnull("state"),
        "unknown_state": expr("state IS NOT NULL AND state_known IS NULL"),
    }


def _fact_rules() -> Rules:
    return {
        "missing_facility_id": isnull("facility_id"),
        "missing_measure_id": isnull("measure_id"),
        "missing_start_date": isnull("start_date"),
        "missing_score": isnull("score"),
        "unknown_facility": expr(
            "facility_id IS NOT NULL AND facility_id_known IS NULL"
        ),
        "unknown_measure": expr("measure_id IS NOT NULL AND measure_id_known IS NULL"),
    }


def _join_parent(df: DataFrame, parent: DataFrame | None, key: str) -> DataFrame:
    """Left join `parent`, which must be unique by `key`, and add `<key>_known` (null if unmatched)."""
    if parent is None:
        return df.withColumn(f"{key}_known", lit(True))
    return df.join(parent.selectExpr("*", f"true AS {key}_known"), key, "left")


def explain_rejects(joined_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` and rejection details for invalid rows. Requires the `<key>_known` flags."""
    return (
        filter_invalid_rows(joined_df, _fact_rules(), "failed_rules")
        .select(*columns, "failed_rules")
        .withColumn("rejection_reason", lit(FACT_REJECT_REASON))
    )


@dataclass(frozen=True)
class TypedRecords:
    """Typed records from a set of files. The `position` columns order them within a source."""

    records: DataFrame
    position: tuple[str, ...] = field(default=(LINE_NO,), kw_only=True)

    @property
    def rows(self) -> DataFrame:
        """The well-formed records, excluding those with more cells than their header."""
        if OVERLONG_RECORD_COLUMN not in self.records.columns:
            return self.records
        return self.records.filter(isnull(OVERLONG_RECORD_COLUMN)).drop(
            OVERLONG_RECORD_COLUMN
        )

    def overlong(self) -> DataFrame:
        """Return the position and raw text of each record with more cells than its header."""
        record_sql = (
            OVERLONG_RECORD_COLUMN
            if OVERLONG_RECORD_COLUMN in self.records.columns
            else "CAST(NULL AS string)"
        )
        raw_records = self.records.selectExpr(
            "source_file", *self.position, f"{record_sql} AS record"
        )
        reason = lit(OVERLONG_REJECT_REASON)
        return raw_records.filter("record IS NOT NULL").withColumn(
            "rejection_reason", reason
        )


@dataclass(frozen=True)
class HospitalRows(TypedRecords):
    """Records from hospital files, with the geography lookup used to validate their states."""

    geography: DataFrame

    def flagged(self) -> DataFrame:
        """Return all rows with a `valid` flag, which requires an id, a name and a known state."""
        is_valid = ~any_rule_failed(_hospital_rules())
        return self._marked().select(
            *self.position, *HOSPITALS.columns, is_valid.alias("valid")
        )

    def dimension(self) -> DataFrame:
        """Build the hospital dimension from the first valid row for each facility."""
        deduplicated = deduplicate_by_key(
            self.flagged().filter("valid"), ["facility_id"], self.position
        )
        return deduplicated.select(*HOSPITALS.columns)

    def ids(self) -> DataFrame:
        """Return the `dimension` keys without the cost of deduplicating full rows."""
        return self.flagged().filter("valid").select("facility_id").distinct()

    def rejects(self) -> DataFrame:
        """Return the invalid rows with `failed_rules` and `rejection_reason`."""
        return (
            filter_invalid_rows(self._marked(), _hospital_rules(), "failed_rules")
            .select(*self.position, *HOSPITALS.columns, "failed_rules")
            .withColumn("rejection_reason", lit(HOSPITAL_REJECT_REASON))
        )

    def _marked(self) -> DataFrame:
        return _join_parent(self.rows, self.geography, "state")


@dataclass(frozen=True)
class MeasureRows(TypedRecords):
    """Records from measure files."""

    @property
    def order(self) -> tuple[str, ...]:
        return ("source_rank", *self.position)

    def candidates(self) -> DataFrame:
        """Return every row as a candidate fact, with its lineage columns."""
        return self.rows.select("source_file", *self.position, *FACT_COLUMNS)

    def winners(self, validator: "FactScreen") -> DataFrame:
        """Return the first valid row for each natural key, with its lineage columns."""
        return validator.winners(self.rows, self.order)

    def definitions(self) -> DataFrame:
        """Return each measure's names and categories per file, with `row_count` and first position."""
        *file_columns, record_column = self.position
        definition_columns = ("measure_id", "measure_name", "category", "source_rank")
        return (
            self._named()
            .groupBy(*definition_columns, *file_columns)
            .agg(
                count("*").alias("row_count"), F.min(record_column).alias(record_column)
            )
        )

    def dimension(self) -> DataFrame:
        """Return the first definition of each measure, even if its row is rejected as a fact."""
        return deduplicate_by_key(
            self.definitions(), ["measure_id"], self.order
        ).selectExpr(
            "measure_id",
            "measure_name",
            "measure_name AS measure_description",
            "category",
        )

    def ids(self) -> DataFrame:
        """Return the `dimension` keys without the cost of deduplicating full rows."""
        return self._named().select("measure_id").distinct()

    def periods(self) -> DataFrame:
        """Build the time dimension: one row per start date, including those of rejected rows."""
        # A null filter on the grouping key would be pushed down to the scan and reparse each cell.
        dates = self.rows.groupBy("start_date").agg(
            F.min("start_date").alias("full_date")
        )
        date_columns = {
            "date_key": date_key("full_date"),
            **calendar_parts("full_date"),
        }
        return (
            dates.filter("full_date IS NOT NULL")
            .withColumns(date_columns)
            .select(*PERIODS.columns)
        )

    def _named(self) -> DataFrame:
        return self.rows.dropna(subset=["measure_id", "measure_name"])


@dataclass(frozen=True)
class FactScreen:
    """Validates that facts have a start date, a score, and known hospital and measure ids.

    Pass only the dimension keys and any columns to include in the output of `winners`. If a
    dimension is omitted, any non-null id counts as known.
    """

    hospitals: DataFrame | None = None
    measures: DataFrame | None = None

    def winners(
        self, candidates: DataFrame, order_by: Sequence[Column | str]
    ) -> DataFrame:
        """Return the first valid row for each natural key, according to `order_by`.

        Only the score can make rows with the same key differ in validity. Deduplication therefore
        runs right after the score filter, which keeps heavily duplicated keys from skewing the joins.
        """
        deduplicated = deduplicate_by_key(
            candidates.filter("score IS NOT NULL"), FACTS.natural_key, order_by
        )
        valid_rows = filter_valid_rows(self._marked(deduplicated), _fact_rules())
        dimension_columns = valid_rows.drop(
            *candidates.columns, "facility_id_known", "measure_id_known"
        ).columns
        return valid_rows.select(*candidates.columns, *dimension_columns)

    def flagged(self, candidates: DataFrame) -> DataFrame:
        """Return all rows with a `valid` flag."""
        is_valid = ~any_rule_failed(_fact_rules())
        return self._marked(candidates).select(
            *candidates.columns, is_valid.alias("valid")
        )

    def judged(self, candidates: DataFrame) -> DataFrame:
        """Return all rows with a `failed_rules` array, which is empty for valid rows."""
        failed_rules = failed_rule_names(_fact_rules()).alias("failed_rules")
        return self._marked(candidates).select(*candidates.columns, failed_rules)

    def rejects(self, candidates: DataFrame) -> DataFrame:
        """Return the invalid rows with `failed_rules` and `rejection_reason`."""
        return explain_rejects(self._marked(candidates), candidates.columns)

    def _marked(self, candidates: DataFrame) -> DataFrame:
        with_hospitals = _join_parent(candidates, self.hospitals, "facility_id")
        return _join_parent(with_hospitals, self.measures, "measure_id")


@dataclass(frozen=True)
class Release:
    """A single data release: its hospitals and the measure results that reference them.

    For a release built from delivered files, `refused_files` lists the files that were excluded.
    """

    hospitals: HospitalRows
    measures: MeasureRows
    refused_files: DataFrame | None = None

    @classmethod
    def of_extracts(
        cls, extracts: Mapping[str, DataFrame], geography: DataFrame
    ) -> Self:
        """Build a release from raw extracts keyed by source, each with normalised column names."""
        return cls(
            HospitalRows(
                conform.conform_hospitals(extracts[HOSPITAL_SOURCE.key]), geography
            ),
            MeasureRows(conform.conform_measures(extracts)),
        )

    @property
    def spark(self) -> SparkSession:
        return self.measures.records.sparkSession

    @cached_property
    def screen(self) -> FactScreen:
        """The fact validator for this release's hospital and measure ids, computed on first access."""
        dimension_keys = (self.hospitals.ids(), self.measures.ids())
        return FactScreen(
            *run_concurrently(
                self.spark, *(partial(lookup_table, keys) for keys in dimension_keys)
            )
        )

    def facts(self) -> DataFrame:
        """Return the validated facts, without ids."""
        return self.measures.winners(self.screen).select(*FACT_COLUMNS)

    def facts_between(self, first_key: int, last_key: int) -> DataFrame:
        """Return the `facts` in an inclusive `date_key` range, without shuffling other periods.

        Rows outside the range still contribute to the set of known measures.
        """
        in_range = self.measures.rows.filter(
            col("date_key").between(first_key, last_key)
        )
        return self.screen.winners(in_range, self.measures.order).select(*FACT_COLUMNS)

    def fact_rejects(self) -> DataFrame:
        """Return the measure rows that fail fact validation, including duplicates."""
        return self.screen.rejects(self.measures.candidates())

    def audit(self) -> DataFrame:
        """Count the extracted, rejected, duplicate and kept rows for each source."""
        counts = self._hospital_audit().unionByName(self._measure_audit())
        return counts.selectExpr(
            "source",
            "extracted AS extracted_rows",
            "extracted - valid AS rejected_rows",
            "valid - kept AS duplicate_rows",
            "kept AS kept_rows",
        )

    def _hospital_audit(self) -> DataFrame:
        return self.hospitals.flagged().selectExpr(
            f"'{HOSPITAL_SOURCE.key}' AS source",
            "count(*) AS extracted",
            "count_if(valid) AS valid",
            "count(DISTINCT if(valid, facility_id, NULL)) AS kept",
        )

    def _measure_audit(self) -> DataFrame:
        """Audit all four measure sources in one pass and one shuffle by pre-aggregating per key."""
        ranks = range(len(MEASURE_SOURCES))
        counts_by_key = self.measures.rows.groupBy(*FACTS.natural_key).agg(
            F.max("score").alias("score"),
            expr("min(nvl2(score, source_rank, NULL)) AS winner"),
            *(expr(f"count_if(source_rank = {r}) AS rows_{r}") for r in ranks),
            *(
                expr(f"count(if(source_rank = {r}, score, NULL)) AS scored_{r}")
                for r in ranks
            ),
        )
        source_structs = [
            f"""struct(
                '{source.key}' AS source,
                nvl(sum(rows_{rank}), 0) AS extracted,
                nvl(sum(if(valid, scored_{rank}, 0)), 0) AS valid,
                count_if(valid AND winner = {rank}) AS kept)"""
            for rank, source in enumerate(MEASURE_SOURCES)
        ]
        totals = self.screen.flagged(counts_by_key).selectExpr(
            f"array({', '.join(source_structs)}) AS sources"
        )
        return totals.select(inline("sources"))
