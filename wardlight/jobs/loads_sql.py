"""DuckDB reference queries for the warehouse load jobs."""

from wardlight.jobs.build_sql import WITH_RELEASE
from wardlight.jobs.files_sql import WITH_DELIVERED_RELEASE
from wardlight.jobs.fragments_sql import FACT_COLUMNS, SCORE_SUM
from wardlight.jobs.reports_sql import state_summary_sql


def table_stats_sql(hospitals: str, measures: str, periods: str, facts: str) -> str:
    return f"""
    SELECT 'fact_hospital_measures' AS table_name, 5 AS load_order, count(*) AS row_count,
           {SCORE_SUM} FROM {facts}
    UNION ALL SELECT 'dim_geography', 1, count(*), NULL FROM state_regions
    UNION ALL SELECT 'dim_hospital', 2, count(*), NULL FROM {hospitals}
    UNION ALL SELECT 'dim_measure', 3, count(*), NULL FROM {measures}
    UNION ALL SELECT 'dim_time', 4, count(*), NULL FROM {periods}"""


STORED_TABLE_STATS = table_stats_sql(
    "stored_hospitals", "stored_measures", "stored_periods", "stored_facts"
)

LOADED_TABLE_STATS = WITH_RELEASE + table_stats_sql(
    "loaded_hospitals", "loaded_measures", "built_periods", "loaded_facts"
)

# Omit fact_id from the loaded facts because its values are arbitrary.
_ENRICHED_FACTS = f"""
SELECT {FACT_COLUMNS}, name AS hospital_name, state, region, category, year
FROM loaded_facts JOIN loaded_hospitals USING (facility_id) JOIN state_regions USING (state)
     JOIN loaded_measures USING (measure_id) JOIN built_periods USING (date_key)"""

FACTS_FROM_EXTRACTS = WITH_RELEASE + _ENRICHED_FACTS

FACTS_FROM_DELIVERIES = WITH_DELIVERED_RELEASE + _ENRICHED_FACTS

RELEASE_STATE_SUMMARY = WITH_RELEASE + state_summary_sql(
    "loaded_hospitals", "loaded_facts"
)

STRICT_REFRESH_OUTCOME = f"""{WITH_RELEASE},
old AS ({STORED_TABLE_STATS}),
staged AS ({table_stats_sql("built_hospitals", "built_measures", "built_periods", "built_facts")}),
violating (table_name, row_count) AS (
    SELECT 'dim_hospital', count(*) FROM checked_hospitals WHERE broken_rules <> []
    UNION ALL SELECT 'dim_measure', count(*) FROM checked_measures WHERE broken_rules <> []
    UNION ALL SELECT 'fact_hospital_measures', count(*) FROM checked_facts
    WHERE broken_rules NOT IN ([], ['parent_quarantined']))
SELECT table_name, staged.row_count AS staged_rows,
       coalesce(violating.row_count, 0) AS violating_rows,
       sum(violating.row_count) OVER () = 0 AS published,
       if(published, staged.row_count, old.row_count) AS visible_rows
FROM staged JOIN old USING (table_name) LEFT JOIN violating USING (table_name)"""

FACTS_BY_STATE_AND_PERIOD = f"""
SELECT state, date_key, count(*) AS fact_count, count(DISTINCT facility_id) AS facility_count,
       count(DISTINCT measure_id) AS measure_count, min(facility_id) AS first_facility_id,
       max(facility_id) AS last_facility_id, {SCORE_SUM}
FROM stored_facts LEFT JOIN stored_hospitals USING (facility_id) GROUP BY ALL"""

REPORTING_TABLE = """
SELECT fact_id, facility_id, measure_id, date_key, score, name AS hospital_name, state,
       type AS hospital_type, ownership, overall_rating, region, measure_name, category, year,
       quarter, month_name
FROM stored_facts LEFT JOIN stored_hospitals USING (facility_id)
     LEFT JOIN state_regions USING (state) LEFT JOIN stored_measures USING (measure_id)
     LEFT JOIN stored_periods USING (date_key)"""


def _catalog_columns_sql(table_name: str, relation: str, required_columns: str) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, column_name, (cid + 1)::INTEGER AS position,
           replace(replace(lower(type), 'varchar', 'string'), 'integer', 'int') AS data_type,
           column_name IN {required_columns.split()} AS required,
           (SELECT count(*) FROM {relation}) AS row_count,
           (SELECT [*COLUMNS(*)] FROM (SELECT count(COLUMNS(*)) FROM {relation}))[cid + 1]
               AS filled_count
    FROM pragma_table_info('{relation}') AS declared (cid, column_name, type)"""


CATALOG_COLUMNS = " UNION ALL ".join(
    [
        _catalog_columns_sql("dim_geography", "state_regions", "state region"),
        _catalog_columns_sql(
            "dim_hospital", "stored_hospitals", "facility_id name state"
        ),
        _catalog_columns_sql(
            "dim_measure", "stored_measures", "measure_id measure_name category"
        ),
        _catalog_columns_sql(
            "dim_time",
            "stored_periods",
            "date_key full_date year quarter month month_name",
        ),
        _catalog_columns_sql(
            "fact_hospital_measures",
            "stored_facts",
            "fact_id facility_id measure_id date_key",
        ),
    ]
)
