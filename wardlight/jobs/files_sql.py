"""DuckDB reference queries for the delivered-file jobs. Assumes well-formed CSV quoting."""

from wardlight.jobs import fragments_sql as sql
from wardlight.jobs.build_sql import ROW_COUNT_AUDIT, MODELLED_TABLES_CTES
from wardlight.jobs.fragments_sql import FACT_COLUMNS, HOSPITAL_COLUMNS

# Each row: hospital-file flag, target column, required flag, header aliases in priority order.
_ALIASES = """VALUES
    (true, 'facility_id', true, ['facility_id', 'provider_id']),
    (true, 'name', true, ['facility_name', 'hospital_name']),
    (true, 'address', false, ['address']),
    (true, 'city', false, ['city_town', 'city']),
    (true, 'state', true, ['state']),
    (true, 'zip', false, ['zip_code', 'zip']),
    (true, 'county', false, ['county_parish', 'county']),
    (true, 'phone', false, ['telephone_number', 'phone_number', 'phone']),
    (true, 'type', false, ['hospital_type', 'type']),
    (true, 'ownership', false, ['hospital_ownership', 'ownership']),
    (true, 'emergency_services', false, ['emergency_services']),
    (true, 'overall_rating', false, ['hospital_overall_rating', 'overall_rating']),
    (false, 'facility_id', true, ['facility_id', 'provider_id']),
    (false, 'measure_id', true, ['measure_id', 'hcahps_measure_id']),
    (false, 'measure_name', true, ['measure_name', 'hcahps_question', 'measure']),
    (false, 'score', true,
        ['score', 'hcahps_answer_percent', 'patient_survey_star_rating', 'linear_mean_value']),
    (false, 'sample_size', false,
        ['sample_size', 'number_of_completed_surveys', 'number_of_patients', 'footnote']),
    (false, 'denominator', false, ['denominator']),
    (false, 'start_date', true, ['start_date', 'measure_start_date']),
    (false, 'end_date', true, ['end_date', 'measure_end_date']),
    (false, 'compared_to_national', false, ['compared_to_national', 'comparison_to_national'])"""


def _select_cells(targets: str, is_hospital_file: bool) -> str:
    columns = [
        f"max(cell) FILTER (target = '{name}') AS {name}"
        for name in targets.split(", ")
    ]
    return f"""(
    SELECT delivery_id, record_no, [delivery_id, record_no] AS place, published_at,
           source_key AS source_file, {", ".join(columns)}
    FROM picked WHERE of_hospitals = {is_hospital_file} GROUP BY ALL)"""


# Defines files, records, choices, gate, and the typed delivered_hospitals and delivered_measures.
DELIVERED_ROWS_CTES = rf"""
files AS (SELECT DISTINCT *, source_key = 'hospital_general' AS of_hospitals FROM csv_deliveries),
lines AS (
    SELECT delivery_id, unnest(found) AS line, generate_subscripts(found, 1) - 1 AS record_no
    FROM (SELECT delivery_id, regexp_extract_all(
              regexp_replace(content, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\r\n])+') AS found
          FROM files)),
records AS (
    SELECT delivery_id, record_no, list_transform(
        regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1),
        lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM lines),
headers AS (
    SELECT delivery_id, cells AS header, list_transform(
        cells, lambda cell: trim(regexp_replace(lower(cell), '[^a-z0-9]+', '_', 'g'), '_')) AS names
    FROM records WHERE record_no = 0),
aliases (of_hospitals, target, required, spellings) AS ({_ALIASES}),
choices AS (
    SELECT delivery_id, target, required,
           list_filter(spellings, lambda name: list_contains(names, name))[1] AS chosen_column,
           list_position(names, chosen_column) AS position
    FROM files JOIN aliases USING (of_hospitals) LEFT JOIN headers USING (delivery_id)),
lacking AS (
    SELECT delivery_id,
           coalesce(list(target ORDER BY target) FILTER (required AND chosen_column IS NULL), [])
               AS missing_targets
    FROM choices GROUP BY ALL),
gate AS (
    SELECT delivery_id,
           CASE WHEN names IS NULL THEN 'empty'
                WHEN list_unique(names) < len(names) THEN 'ambiguous'
                WHEN missing_targets <> [] THEN if(of_hospitals, 'failed', 'skipped')
                ELSE 'accepted' END AS status,
           missing_targets
    FROM files JOIN lacking USING (delivery_id) LEFT JOIN headers USING (delivery_id)),
picked AS (
    SELECT delivery_id, record_no, source_key, of_hospitals, published_at, target,
           {sql.null_if_missing("cells[position]")} AS cell
    FROM files JOIN gate USING (delivery_id) JOIN headers USING (delivery_id)
         JOIN records USING (delivery_id) JOIN choices USING (delivery_id)
    WHERE status = 'accepted' AND record_no > 0 AND len(cells) <= len(names)),
delivered_hospitals AS ({sql.typed_hospitals(_select_cells(HOSPITAL_COLUMNS, True))}),
delivered_measures AS (
    {sql.typed_measures(_select_cells(FACT_COLUMNS.replace("date_key", "measure_name"), False))})"""

WITH_DELIVERED_RELEASE = f"""WITH {DELIVERED_ROWS_CTES},
hospital_rows AS (FROM delivered_hospitals),
measure_rows AS (FROM delivered_measures WHERE category IS NOT NULL),
{MODELLED_TABLES_CTES}"""

DELIVERY_AUDIT = f"{WITH_DELIVERED_RELEASE}, {ROW_COUNT_AUDIT}"

SCANNED_RECORDS = f"""WITH {DELIVERED_ROWS_CTES}
SELECT delivery_id, record_no,
       CASE WHEN len(cells) = len(names) THEN 'ok'
            WHEN len(cells) < len(names) THEN 'short' ELSE 'long' END AS status,
       CASE WHEN status <> 'long'
            THEN list_resize(list_transform(cells, lambda cell: nullif(cell, '')), len(names))
       END AS cells
FROM records JOIN headers USING (delivery_id) WHERE record_no > 0"""

HEADER_CELLS = f"""WITH {DELIVERED_ROWS_CTES}
SELECT *, count(*) OVER (PARTITION BY delivery_id, column_name) > 1 AS collides
FROM (SELECT delivery_id, generate_subscripts(names, 1)::INTEGER AS position,
             unnest(header) AS header, unnest(names) AS column_name
      FROM headers)"""

RESOLVED_ALIASES = f"WITH {DELIVERED_ROWS_CTES} SELECT * FROM choices"

FILE_VALIDATION_RESULTS = f"""WITH {DELIVERED_ROWS_CTES}
SELECT delivery_id, source_key, status, missing_targets,
       count(*) FILTER (record_no > 0) AS record_count
FROM files JOIN gate USING (delivery_id) LEFT JOIN lines USING (delivery_id) GROUP BY ALL"""

CONFORMED_MEASURES = f"""WITH {DELIVERED_ROWS_CTES}
SELECT delivery_id, record_no, source_file AS source_key, category, measure_name, {FACT_COLUMNS}
FROM delivered_measures"""

CONFORMED_HOSPITALS = f"""WITH {DELIVERED_ROWS_CTES}
SELECT delivery_id, record_no, {HOSPITAL_COLUMNS}, valid FROM delivered_hospitals"""

HEADER_DRIFT = f"""WITH {DELIVERED_ROWS_CTES},
successive AS (
    SELECT delivery_id, source_key, list_sort(list_distinct(names)) AS now,
           lag(delivery_id) OVER feed AS previous_delivery_id,
           lag(list_sort(list_distinct(names))) OVER feed AS earlier
    FROM files JOIN headers USING (delivery_id)
    WINDOW feed AS (PARTITION BY source_key ORDER BY received_at, delivery_id))
SELECT delivery_id, source_key, previous_delivery_id,
       list_filter(now, lambda name: NOT list_contains(earlier, name)) AS added,
       list_filter(earlier, lambda name: NOT list_contains(now, name)) AS removed
FROM successive WHERE now <> earlier"""
