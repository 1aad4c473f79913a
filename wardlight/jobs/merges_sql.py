"""DuckDB reference queries for the jobs that merge a release with the stored warehouse."""

from wardlight.jobs.build_sql import WITH_RELEASE
from wardlight.jobs.files_sql import CONFORMED_HOSPITALS
from wardlight.jobs.fragments_sql import (
    FACT_COLUMNS,
    NATURAL_KEY,
    SCORE_SUM,
    null_safe_key_match,
)

APPENDED_FACTS = f"""{WITH_RELEASE},
appended AS (
    SELECT measure_id, date_key, score, false AS is_new FROM stored_facts
    UNION ALL
    SELECT measure_id, date_key, score, true
    FROM built_facts r ANTI JOIN stored_facts s ON {null_safe_key_match("r", "s")})
SELECT measure_id, date_key, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_appended, count(*) AS rows_after, {SCORE_SUM}
FROM appended GROUP BY ALL"""

# Omits fact_id because its values are arbitrary for inserted rows.
UPSERTED_FACTS = f"""{WITH_RELEASE}
SELECT r.*,
       CASE WHEN s.fact_id IS NULL THEN 'inserted'
            WHEN (r.date_key, r.score, r.sample_size, r.denominator, r.compared_to_national)
                 IS DISTINCT FROM
                 (s.date_key, s.score, s.sample_size, s.denominator, s.compared_to_national)
            THEN 'updated' ELSE 'unchanged' END AS action,
       s.fact_id AS stored_fact_id, s.score AS previous_score
FROM built_facts r LEFT JOIN stored_facts s ON {null_safe_key_match("r", "s")}
UNION ALL
SELECT {FACT_COLUMNS}, 'kept', fact_id, score
FROM stored_facts s ANTI JOIN built_facts r ON {null_safe_key_match("r", "s")}"""

BACKFILLED_FACTS = f"""{WITH_RELEASE}
SELECT date_key, measure_id, date_key BETWEEN 20230101 AND 20231231 AS reloaded,
       count(*) AS fact_count, count(DISTINCT facility_id) AS facility_count, {SCORE_SUM}
FROM (SELECT {FACT_COLUMNS} FROM stored_facts WHERE date_key NOT BETWEEN 20230101 AND 20231231
      UNION ALL
      SELECT {FACT_COLUMNS} FROM built_facts WHERE date_key BETWEEN 20230101 AND 20231231)
GROUP BY ALL"""

RELEASE_DIFF = f"""{WITH_RELEASE},
compared AS (
    SELECT coalesce(r.measure_id, s.measure_id) AS measure_id, abs(r.score - s.score) AS revision,
           CASE WHEN s.fact_id IS NULL THEN 'added' WHEN r.score IS NULL THEN 'removed'
                WHEN r.score = s.score THEN 'unchanged' ELSE 'revised' END AS fate
    FROM built_facts r FULL JOIN stored_facts s ON {null_safe_key_match("r", "s")})
SELECT measure_id, count(*) FILTER (fate = 'added') AS added,
       count(*) FILTER (fate = 'removed') AS removed,
       count(*) FILTER (fate = 'unchanged') AS unchanged,
       count(*) FILTER (fate = 'revised') AS revised,
       (max(revision) FILTER (fate = 'revised'))::DECIMAL(13,4) AS max_abs_revision
FROM compared GROUP BY ALL"""

HOSPITAL_HISTORY = f"""{WITH_RELEASE}
SELECT *, 1 AS from_release, NULL::INTEGER AS to_release, true AS is_current
FROM (FROM stored_hospitals INTERSECT FROM built_hospitals)
UNION ALL SELECT *, 1, 2, false FROM (FROM stored_hospitals EXCEPT FROM built_hospitals)
UNION ALL SELECT *, 2, NULL, true FROM (FROM built_hospitals EXCEPT FROM stored_hospitals)"""

RATING_TRANSITIONS = f"""{WITH_RELEASE}
SELECT coalesce(r.state, s.state) AS state,
       CASE WHEN s.facility_id IS NULL THEN 'opened'
            WHEN r.facility_id IS NULL THEN 'closed' ELSE 'continuing' END AS status,
       s.overall_rating AS old_rating, r.overall_rating AS new_rating, count(*) AS hospital_count
FROM stored_hospitals s FULL JOIN built_hospitals r ON s.facility_id = r.facility_id
GROUP BY ALL"""

MERGED_WAREHOUSE = f"""{WITH_RELEASE},
hospitals AS (
    FROM loaded_hospitals
    UNION ALL FROM stored_hospitals ANTI JOIN loaded_hospitals USING (facility_id)),
measures AS (
    FROM loaded_measures
    UNION ALL FROM stored_measures ANTI JOIN loaded_measures USING (measure_id)),
periods AS (
    FROM built_periods UNION ALL FROM stored_periods ANTI JOIN built_periods USING (date_key)),
facts AS (
    SELECT r.*, s.fact_id IS NULL AS inserted,
           (r.date_key, r.score, r.sample_size, r.denominator, r.compared_to_national)
           IS DISTINCT FROM
           (s.date_key, s.score, s.sample_size, s.denominator, s.compared_to_national) AS differs
    FROM loaded_facts r LEFT JOIN stored_facts s ON {null_safe_key_match("r", "s")}
    UNION ALL
    SELECT {FACT_COLUMNS}, false, false
    FROM stored_facts s ANTI JOIN loaded_facts r ON {null_safe_key_match("r", "s")})
SELECT state, ownership, category, year, count(*) AS fact_count,
       count(DISTINCT facility_id) AS facility_count, count(*) FILTER (inserted) AS inserted_count,
       count(*) FILTER (differs AND NOT inserted) AS updated_count, {SCORE_SUM}
FROM facts LEFT JOIN hospitals USING (facility_id) LEFT JOIN measures USING (measure_id)
     LEFT JOIN periods USING (date_key)
GROUP BY ALL"""

REPLAYED_REJECTS = f"""{WITH_RELEASE},
arrived AS (SELECT DISTINCT facility_id, true AS arrived FROM ({CONFORMED_HOSPITALS}) WHERE valid),
rejudged AS (
    SELECT * REPLACE (list_filter(
        failed_rules, lambda rule: rule <> 'unknown_facility' OR arrived IS NULL) AS failed_rules)
    FROM screened_rows LEFT JOIN arrived USING (facility_id) WHERE screened_rows.failed_rules <> [])
SELECT source_file, line_no, {NATURAL_KEY}, score, failed_rules,
       CASE WHEN failed_rules <> [] THEN 'rejected'
            WHEN row_number() OVER (
                PARTITION BY {NATURAL_KEY}, failed_rules ORDER BY source_rank, line_no) = 1
            THEN 'loaded' ELSE 'duplicate' END AS outcome
FROM rejudged"""
