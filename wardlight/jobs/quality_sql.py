"""DuckDB reference queries for the profiling and data quality jobs."""

from wardlight.jobs import fragments_sql as sql
from wardlight.jobs.build_sql import WITH_RELEASE
from wardlight.jobs.fragments_sql import HOSPITAL_COLUMNS, MEASURE_SOURCES, NATURAL_KEY

# One row per raw cell. The outer join adds a null row to an empty table so its columns still appear.
_ALL_CELLS = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, line_no, unnest(cells) AS cell, unnest(names) AS column_name,
           generate_subscripts(names, 1)::INTEGER AS position
    FROM (SELECT line_no, [*COLUMNS(* EXCLUDE line_no)] AS cells,
                 struct_keys(struct_pack(*COLUMNS(* EXCLUDE line_no))) AS names
          FROM (SELECT raw.* FROM (SELECT 1) LEFT JOIN raw_{source} raw ON true))"""
    for source in ("hospital_general", *MEASURE_SOURCES)
)

SOURCE_PROFILE = f"""
SELECT source, column_name, position, count(line_no) AS row_count, count(value) AS present_count,
       count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value,
       max(length(value))::INTEGER AS max_length,
       coalesce(list(cell ORDER BY line_no) FILTER (line_no IS NOT NULL), [])[:5] AS first_values
FROM (SELECT *, {sql.null_if_missing("cell")} AS value FROM ({_ALL_CELLS})) GROUP BY ALL"""

MISSING_TOKEN_CENSUS = f"""
SELECT source, column_name, cell AS token, count(*) AS cell_count
FROM ({_ALL_CELLS}) WHERE line_no IS NOT NULL AND {sql.null_if_missing("cell")} IS NULL GROUP BY ALL"""

SCORE_PARSE_AUDIT = f"""{WITH_RELEASE}
SELECT *, {sql.score("score_text")} AS score,
       CASE WHEN {sql.extract_number("score_text")} IS NULL THEN 'no_number'
            WHEN score IS NULL THEN 'overflow'
            WHEN {sql.extract_number("score_text")} = {sql.strip("replace(score_text, '%', '')")}
                THEN 'plain'
            ELSE 'extracted' END AS outcome
FROM (SELECT source_file AS source, score AS score_text, count(*) AS row_count
      FROM measure_cells WHERE score IS NOT NULL GROUP BY ALL)"""

VALUE_PARSE_AUDIT = f"""{WITH_RELEASE},
cells AS (
    SELECT unnest(['overall_rating', 'emergency_services']) AS target,
           unnest([overall_rating, emergency_services]) AS raw_text
    FROM hospital_cells
    UNION ALL
    SELECT unnest(['sample_size', 'denominator', 'start_date', 'end_date']),
           unnest([sample_size, denominator, start_date, end_date])
    FROM measure_cells)
SELECT *,
       if(target IN ('sample_size', 'denominator', 'overall_rating'), {sql.count("raw_text")}, NULL)
           AS count_value,
       if(target IN ('start_date', 'end_date'), {sql.parse_date("raw_text")}, NULL) AS date_value,
       if(target = 'emergency_services', {sql.parse_flag("raw_text")}, NULL) AS flag_value,
       count_value IS NOT NULL OR date_value IS NOT NULL OR flag_value IS NOT NULL AS readable
FROM (SELECT *, count(*) AS cell_count FROM cells WHERE raw_text IS NOT NULL GROUP BY ALL)"""

DUPLICATE_KEYS = f"""{WITH_RELEASE}
SELECT 'fact_hospital_measures' AS table_name, {NATURAL_KEY}, count(*) AS row_count,
       count(DISTINCT (score, sample_size, denominator, compared_to_national)) AS variant_count
FROM measure_rows GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'dim_hospital', facility_id, NULL, NULL, NULL, count(*), count(DISTINCT ({HOSPITAL_COLUMNS}))
FROM hospital_rows GROUP BY facility_id HAVING count(*) > 1"""

REQUIRED_VALUES = f"""{WITH_RELEASE},
demanded AS (
    SELECT 'hospital_general' AS source, unnest(['facility_id', 'name', 'state']) AS column_name
    UNION ALL
    SELECT source, unnest(['facility_id', 'measure_id', 'measure_name', 'date_key'])
    FROM unnest({list(MEASURE_SOURCES)}) AS sources (source)),
cells (source, line_no, column_name, value) AS (
    SELECT source_file, line_no, unnest(['facility_id', 'name', 'state']),
           unnest([facility_id, name, state])
    FROM hospital_rows
    UNION ALL
    SELECT source_file, line_no, unnest(['facility_id', 'measure_id', 'measure_name', 'date_key']),
           unnest([facility_id, measure_id, measure_name, date_key::VARCHAR])
    FROM measure_rows)
SELECT source, column_name, count(line_no) AS row_count, row_count - count(value) AS null_count,
       count(*) FILTER (value = '') AS blank_count, null_count = 0 AS passed
FROM demanded LEFT JOIN cells USING (source, column_name) GROUP BY source, column_name"""

OVERSIZED_VALUES = f"""{WITH_RELEASE},
scores AS (
    SELECT source_file, line_no, string_split(ltrim({sql.extract_number("score")}, '+-'), '.') AS parts
    FROM measure_cells),
widths (source, line_no, column_name, actual_width, allowed_width) AS (
    SELECT source_file, line_no,
           unnest(['facility_id', 'name', 'address', 'city', 'state', 'zip', 'county', 'phone',
                   'type', 'ownership']),
           length(unnest([facility_id, name, address, city, state, zip, county, phone,
                          type, ownership])),
           unnest([20, 255, 255, 100, 2, 10, 100, 20, 100, 150])
    FROM hospital_rows
    UNION ALL
    SELECT source_file, line_no,
           unnest(['facility_id', 'measure_id', 'measure_name', 'compared_to_national']),
           length(unnest([facility_id, measure_id, measure_name, compared_to_national])),
           unnest([20, 50, 500, 255])
    FROM measure_rows
    UNION ALL
    SELECT source_file, line_no, 'score',
           length(((parts[1] || rpad(coalesce(parts[2], ''), 5, '0'))::BIGNUM + 5)::VARCHAR) - 5, 8
    FROM scores)
SELECT * REPLACE (actual_width::INTEGER AS actual_width)
FROM widths WHERE actual_width > allowed_width"""

DEFINITION_CONFLICTS = f"""{WITH_RELEASE}
SELECT measure_id, r.measure_name, r.category, count(*) AS row_count, min(line_no) AS first_line_no,
       bool_or(r.measure_name = m.measure_name AND r.category = m.category) AS chosen
FROM measure_rows r JOIN built_measures m USING (measure_id)
WHERE r.measure_name IS NOT NULL GROUP BY measure_id, r.measure_name, r.category
QUALIFY count(*) OVER (PARTITION BY measure_id) > 1"""

FOREIGN_KEY_VIOLATIONS = """
SELECT *, count(*) AS row_count FROM (
    SELECT 'hospital_state' AS constraint_name, state AS missing_key
    FROM stored_hospitals ANTI JOIN state_regions USING (state)
    UNION ALL SELECT 'fact_hospital', facility_id
    FROM stored_facts ANTI JOIN stored_hospitals USING (facility_id)
    UNION ALL SELECT 'fact_measure', measure_id
    FROM stored_facts ANTI JOIN stored_measures USING (measure_id)
    UNION ALL SELECT 'fact_period', date_key::VARCHAR
    FROM stored_facts ANTI JOIN stored_periods USING (date_key))
GROUP BY ALL"""

VALUE_RULE_VIOLATIONS = """
SELECT 'region_domain' AS rule, state AS row_key, region AS bad_value
FROM state_regions WHERE region NOT IN ('Northeast', 'Midwest', 'South', 'West')
UNION ALL SELECT 'category_domain', measure_id, category
FROM stored_measures WHERE category NOT IN (
    'Timely Care', 'Complications and Deaths', 'Patient Experience', 'Readmissions and Deaths')
UNION ALL SELECT 'rating_range', facility_id, overall_rating::VARCHAR
FROM stored_hospitals WHERE overall_rating < 1 OR overall_rating > 5
UNION ALL SELECT 'quarter_range', date_key::VARCHAR, quarter::VARCHAR
FROM stored_periods WHERE quarter < 1 OR quarter > 4
UNION ALL SELECT 'month_range', date_key::VARCHAR, month::VARCHAR
FROM stored_periods WHERE month < 1 OR month > 12
UNION ALL SELECT 'negative_sample_size', fact_id::VARCHAR, sample_size::VARCHAR
FROM stored_facts WHERE sample_size < 0
UNION ALL SELECT 'negative_denominator', fact_id::VARCHAR, denominator::VARCHAR
FROM stored_facts WHERE denominator < 0
UNION ALL SELECT 'date_order', fact_id::VARCHAR, (start_date - end_date)::VARCHAR
FROM stored_facts WHERE start_date > end_date"""
