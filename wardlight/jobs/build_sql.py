"""DuckDB reference queries for the build jobs."""

from wardlight.jobs import fragments_sql as sql
from wardlight.jobs.fragments_sql import FACT_COLUMNS, HOSPITAL_COLUMNS, NATURAL_KEY

_CELLS = "COLUMNS(* EXCLUDE (source_file, line_no))"

# Defines hospital_cells and measure_cells (text), and hospital_rows and measure_rows (typed).
EXTRACT_ROWS_CTES = f"""
hospital_text (source_file, line_no, {HOSPITAL_COLUMNS}) AS (
    SELECT 'hospital_general', line_no, facility_id, facility_name, address, city_town, state,
           zip_code, county_parish, telephone_number, hospital_type, hospital_ownership,
           emergency_services, hospital_overall_rating
    FROM raw_hospital_general),
measure_text (source_file, line_no, facility_id, measure_id, measure_name, score, sample_size,
              denominator, start_date, end_date, compared_to_national) AS (
    SELECT 'timely_care', line_no, facility_id, measure_id, measure_name, score, footnote,
           NULL, start_date, end_date, NULL
    FROM raw_timely_care
    UNION ALL
    SELECT 'complications', line_no, facility_id, measure_id, measure_name, score, footnote,
           denominator, start_date, end_date, compared_to_national
    FROM raw_complications
    UNION ALL
    SELECT 'patient_experience', line_no, facility_id, hcahps_measure_id, hcahps_question,
           hcahps_answer_percent, number_of_completed_surveys, NULL, start_date, end_date, NULL
    FROM raw_patient_experience
    UNION ALL
    SELECT 'readmissions', line_no, provider_id, measure_id, measure_name, score,
           number_of_patients, denominator, measure_start_date, measure_end_date,
           comparison_to_national
    FROM raw_readmissions),
hospital_cells AS (
    SELECT source_file, line_no, line_no AS place, {sql.null_if_missing(_CELLS)} FROM hospital_text),
measure_cells AS (
    SELECT source_file, line_no, line_no AS place, {sql.null_if_missing(_CELLS)} FROM measure_text),
hospital_rows AS ({sql.typed_hospitals("hospital_cells")}),
measure_rows AS ({sql.typed_measures("measure_cells")})"""

# Derives the built_*, checked_* and loaded_* tables from hospital_rows and measure_rows.
MODELLED_TABLES_CTES = f"""
built_hospitals AS (
    SELECT {HOSPITAL_COLUMNS} FROM hospital_rows WHERE valid
    QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY place) = 1),
built_measures AS (
    SELECT measure_id, measure_name, measure_name AS measure_description, category
    FROM measure_rows WHERE measure_id IS NOT NULL AND measure_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY measure_id ORDER BY source_rank, place) = 1),
built_periods AS (
    SELECT DISTINCT date_key, start_date AS full_date, year(start_date)::INTEGER AS year,
           quarter(start_date)::INTEGER AS quarter, month(start_date)::INTEGER AS month,
           monthname(start_date) AS month_name
    FROM measure_rows WHERE start_date IS NOT NULL),
screened_rows AS (
    SELECT *, list_filter([
        if(facility_id IS NULL, 'missing_facility_id', NULL),
        if(measure_id IS NULL, 'missing_measure_id', NULL),
        if(start_date IS NULL, 'missing_start_date', NULL),
        if(score IS NULL, 'missing_score', NULL),
        if(facility_id IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM built_hospitals),
           'unknown_facility', NULL),
        if(measure_id IS NOT NULL AND measure_id NOT IN (SELECT measure_id FROM built_measures),
           'unknown_measure', NULL)], lambda rule: rule IS NOT NULL) AS failed_rules
    FROM measure_rows),
winning_rows AS (
    SELECT * FROM screened_rows WHERE failed_rules = []
    QUALIFY row_number() OVER (PARTITION BY {NATURAL_KEY} ORDER BY source_rank, place) = 1),
built_facts AS (SELECT {FACT_COLUMNS} FROM winning_rows),
checked_hospitals AS (
    SELECT *, list_filter([
        if(length(facility_id) > 20 OR length(name) > 255 OR length(address) > 255
           OR length(city) > 100 OR length(state) > 2 OR length(zip) > 10 OR length(county) > 100
           OR length(phone) > 20 OR length(type) > 100 OR length(ownership) > 150,
           'too_long', NULL),
        if(overall_rating < 1 OR overall_rating > 5, 'rating_range', NULL)
        ], lambda rule: rule IS NOT NULL) AS broken_rules
    FROM built_hospitals),
checked_measures AS (
    SELECT *, if(length(measure_id) > 50 OR length(measure_name) > 500, ['too_long'], [])
              AS broken_rules
    FROM built_measures),
loaded_hospitals AS (SELECT * EXCLUDE broken_rules FROM checked_hospitals WHERE broken_rules = []),
loaded_measures AS (SELECT * EXCLUDE broken_rules FROM checked_measures WHERE broken_rules = []),
checked_facts AS (
    SELECT *, list_filter([
        if(length(facility_id) > 20 OR length(measure_id) > 50
           OR length(compared_to_national) > 255, 'too_long', NULL),
        if(sample_size < 0, 'negative_sample_size', NULL),
        if(denominator < 0, 'negative_denominator', NULL),
        if(start_date > end_date, 'date_order', NULL),
        if(facility_id NOT IN (SELECT facility_id FROM loaded_hospitals)
           OR measure_id NOT IN (SELECT measure_id FROM loaded_measures),
           'parent_quarantined', NULL)], lambda rule: rule IS NOT NULL) AS broken_rules
    FROM built_facts),
loaded_facts AS (SELECT * EXCLUDE broken_rules FROM checked_facts WHERE broken_rules = [])"""

WITH_RELEASE = f"WITH {EXTRACT_ROWS_CTES}, {MODELLED_TABLES_CTES}"

HOSPITAL_DIMENSION = f"{WITH_RELEASE} SELECT * FROM built_hospitals"

MEASURE_DIMENSION = f"{WITH_RELEASE} SELECT * FROM built_measures"

TIME_DIMENSION = f"{WITH_RELEASE} SELECT * FROM built_periods"

FACT_CANDIDATES = (
    f"{WITH_RELEASE} SELECT source_file, line_no, {FACT_COLUMNS} FROM measure_rows"
)

VALIDATED_FACTS = f"{WITH_RELEASE} SELECT * FROM built_facts"

NUMBERED_FACTS = f"""{WITH_RELEASE}
SELECT row_number() OVER (ORDER BY {NATURAL_KEY} NULLS FIRST) AS fact_id, {NATURAL_KEY}, score
FROM built_facts"""

HOSPITAL_REJECTS = f"""{WITH_RELEASE}
SELECT line_no, {HOSPITAL_COLUMNS},
       list_filter([
           if(facility_id IS NULL, 'missing_facility_id', NULL),
           if(name IS NULL, 'missing_name', NULL),
           if(state IS NULL, 'missing_state', NULL),
           if(state IS NOT NULL AND state NOT IN (SELECT state FROM state_regions),
              'unknown_state', NULL)], lambda rule: rule IS NOT NULL) AS failed_rules,
       'Missing facility_id/name/state or invalid state' AS rejection_reason
FROM hospital_rows WHERE NOT valid"""

FACT_REJECTS = f"""{WITH_RELEASE}
SELECT source_file, line_no, {FACT_COLUMNS}, failed_rules,
       'Missing key fields, invalid foreign key, invalid date, or non-numeric score'
           AS rejection_reason
FROM screened_rows WHERE failed_rules <> []"""

QUARANTINED_KEYS = f"""{WITH_RELEASE}
SELECT table_name, {NATURAL_KEY}, broken_rules
FROM (SELECT 'dim_hospital' AS table_name, * FROM checked_hospitals
      UNION ALL BY NAME SELECT 'dim_measure' AS table_name, * FROM checked_measures
      UNION ALL BY NAME SELECT 'fact_hospital_measures' AS table_name, * FROM checked_facts)
WHERE broken_rules <> []"""

ROW_COUNT_AUDIT = f"""
counts (source, extracted, rejected, kept) AS (
    SELECT 'hospital_general', count(*), count(*) FILTER (NOT valid),
           (SELECT count(*) FROM built_hospitals)
    FROM hospital_rows
    UNION ALL
    SELECT source,
           (SELECT count(*) FROM measure_rows WHERE source_file = source),
           (SELECT count(*) FROM screened_rows WHERE source_file = source AND failed_rules <> []),
           (SELECT count(*) FROM winning_rows WHERE source_file = source)
    FROM unnest({list(sql.MEASURE_SOURCES)}) AS sources (source))
SELECT source, extracted AS extracted_rows, rejected AS rejected_rows,
       extracted - rejected - kept AS duplicate_rows, kept AS kept_rows
FROM counts"""

LOAD_AUDIT = f"{WITH_RELEASE}, {ROW_COUNT_AUDIT}"

EXPERIENCE_SCORES = f"""
SELECT line_no, score_kind,
       {sql.strip(sql.null_if_missing("facility_id"))} AS facility_id,
       {sql.strip(sql.null_if_missing("hcahps_measure_id"))} AS measure_id,
       {sql.parse_date("start_date")} AS start_date,
       {sql.score(sql.null_if_missing("cell"))} AS score
FROM (SELECT *, unnest(['percent', 'star', 'linear']) AS score_kind,
             unnest([hcahps_answer_percent, patient_survey_star_rating, linear_mean_value]) AS cell
      FROM raw_patient_experience)
WHERE score IS NOT NULL"""
