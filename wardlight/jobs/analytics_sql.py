"""DuckDB reference queries for the exact analytics jobs. All-pairs queries need small inputs."""

from wardlight.jobs.build_sql import WITH_RELEASE
from wardlight.jobs.fragments_sql import mean, strip

_KNOWN_SCORES = """known_scores AS (
    SELECT facility_id, state, measure_id, measure_name, category, score
    FROM stored_facts JOIN stored_hospitals USING (facility_id)
         JOIN stored_measures USING (measure_id)
    WHERE score IS NOT NULL)"""

_MEASURE_VALUES = f"""{_KNOWN_SCORES},
measure_values AS (
    SELECT facility_id, measure_id, measure_name, category, {mean()} AS value
    FROM known_scores GROUP BY ALL)"""

DIRECTION_ADJUSTED_INDEX = f"""WITH {_MEASURE_VALUES},
turned AS (
    SELECT facility_id, category,
           (value - avg(value) OVER measure) / stddev_samp(value) OVER measure
               * if(category IN ('Complications and Deaths', 'Readmissions and Deaths')
                    OR regexp_matches(lower(measure_name), 'minutes|wait|seldom'), -1, 1) AS z
    FROM measure_values
    WINDOW measure AS (PARTITION BY measure_id)
    QUALIFY count(DISTINCT value) OVER measure > 1)
SELECT facility_id, avg(z) FILTER (category = 'Timely Care') AS timely_index,
       avg(z) FILTER (category = 'Complications and Deaths') AS complications_index,
       avg(z) FILTER (category = 'Patient Experience') AS experience_index,
       avg(z) FILTER (category = 'Readmissions and Deaths') AS readmissions_index,
       list_avg([timely_index, complications_index, experience_index, readmissions_index])
           AS quality_index
FROM turned GROUP BY facility_id HAVING quality_index IS NOT NULL"""

SIMILAR_HOSPITALS = f"""
WITH profiles AS (
    SELECT facility_id,
           [timely_index, complications_index, experience_index, readmissions_index] AS profile
    FROM ({DIRECTION_ADJUSTED_INDEX}) WHERE list_count(profile) = 4),
pairs AS (
    SELECT a.facility_id, b.facility_id AS neighbour_id,
           list_distance(a.profile, b.profile) AS distance
    FROM profiles a JOIN profiles b ON a.facility_id <> b.facility_id)
SELECT facility_id,
       (row_number() OVER (PARTITION BY facility_id ORDER BY distance, neighbour_id))::INTEGER
           AS neighbour_rank,
       neighbour_id, distance
FROM pairs QUALIFY neighbour_rank <= 5"""

MEASURE_CORRELATIONS = f"""WITH {_MEASURE_VALUES}
SELECT a.measure_id AS measure_a, b.measure_id AS measure_b, count(*) AS hospital_count,
       if(count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1, corr(a.value, b.value), NULL)
           AS correlation
FROM measure_values a JOIN measure_values b USING (facility_id)
WHERE a.measure_id < b.measure_id GROUP BY ALL HAVING count(*) >= 30"""

_ITERATIONS = ",".join(
    f"""
levels_{step} AS (
    SELECT measure_id, avg(score - effect) AS level
    FROM known_scores JOIN effects_{step - 1} USING (facility_id) GROUP BY ALL),
effects_{step} AS (
    SELECT facility_id, avg(score - level) AS effect
    FROM known_scores JOIN levels_{step} USING (measure_id) GROUP BY ALL)"""
    for step in range(1, 11)
)

MIX_ADJUSTED_COMPOSITE = f"""WITH {_KNOWN_SCORES},
effects_0 AS (SELECT DISTINCT facility_id, 0::DOUBLE AS effect FROM known_scores), {_ITERATIONS}
SELECT facility_id, count(*) AS fact_count, {mean()} AS composite_score,
       (SELECT {mean()} FROM known_scores) + effect AS adjusted_composite
FROM known_scores JOIN effects_10 USING (facility_id) GROUP BY facility_id, effect"""

MEASURE_PERCENTILE_RANKS = """
SELECT fact_id, facility_id, measure_id, date_key, score,
       percent_rank() OVER (PARTITION BY measure_id ORDER BY score) AS overall_percentile,
       percent_rank() OVER (PARTITION BY measure_id, date_key ORDER BY score) AS period_percentile
FROM stored_facts WHERE score IS NOT NULL"""

MEASURE_BENCHMARKS = f"""
SELECT measure_id, count(*) AS score_count, {mean()} AS mean_score,
       stddev_samp(score) AS stddev_score, quantile_cont(score::DOUBLE, 0.25) AS q1_score,
       quantile_cont(score::DOUBLE, 0.5) AS median_score,
       quantile_cont(score::DOUBLE, 0.75) AS q3_score,
       sum(score::DOUBLE * denominator) FILTER (denominator > 0)
           / sum(denominator) FILTER (denominator > 0) AS weighted_mean_score
FROM stored_facts WHERE score IS NOT NULL GROUP BY ALL"""

REPORTING_COVERAGE = f"""WITH {_KNOWN_SCORES},
states AS (SELECT state, count(*) AS total_hospitals FROM stored_hospitals GROUP BY ALL),
grid AS (SELECT *, unnest((SELECT list(measure_id) FROM stored_measures)) AS measure_id FROM states)
SELECT state, measure_id, m.category, total_hospitals,
       count(DISTINCT facility_id) AS reporting_hospitals,
       reporting_hospitals / total_hospitals AS coverage
FROM grid JOIN stored_measures m USING (measure_id) LEFT JOIN known_scores USING (state, measure_id)
GROUP BY state, measure_id, m.category, total_hospitals"""

REPORTING_GAPS = """
WITH reports AS (
    SELECT DISTINCT facility_id, measure_id, full_date
    FROM stored_facts JOIN stored_periods USING (date_key) WHERE score IS NOT NULL),
calendar AS (SELECT DISTINCT measure_id, full_date AS day FROM reports),
spans AS (
    SELECT *, lead(full_date) OVER (PARTITION BY facility_id, measure_id ORDER BY full_date) AS next
    FROM reports)
SELECT facility_id, measure_id, min(day) AS first_missed, max(day) AS last_missed,
       count(*)::INTEGER AS missed_periods
FROM spans JOIN calendar USING (measure_id) WHERE day > full_date AND day < next
GROUP BY facility_id, measure_id, full_date"""

LATEST_SCORE_CHANGE = """
SELECT facility_id, measure_id, len(scores) AS period_count,
       days[-1] AS latest_start_date, scores[-1] AS latest_score,
       days[-2] AS previous_start_date, scores[-2] AS previous_score,
       (latest_score - previous_score)::DECIMAL(13,4) AS score_change
FROM (SELECT facility_id, measure_id, list(start_date ORDER BY start_date) AS days,
             list(score ORDER BY start_date, end_date NULLS FIRST, score) AS scores
      FROM stored_facts WHERE score IS NOT NULL AND start_date IS NOT NULL GROUP BY ALL)"""

HOSPITAL_SITE_GROUPS = f"""
WITH RECURSIVE contacts AS (
    SELECT facility_id, zip, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
           lower({strip("address")}) AS street
    FROM stored_hospitals),
links AS (
    SELECT a.facility_id, b.facility_id AS other
    FROM contacts a JOIN contacts b USING (digits) WHERE trim(digits, '0') <> ''
    UNION
    SELECT a.facility_id, b.facility_id
    FROM contacts a JOIN contacts b USING (zip, street) WHERE street <> ''),
reached (start, facility_id) AS (
    SELECT facility_id, facility_id FROM stored_hospitals
    UNION SELECT start, other FROM reached JOIN links USING (facility_id))
SELECT start AS facility_id, min(reached.facility_id) AS site_id, count(*) AS site_size
FROM reached GROUP BY start"""

RENUMBERED_HOSPITALS = f"""{WITH_RELEASE},
candidates AS (
    SELECT new.facility_id AS new_facility_id, old.facility_id AS old_id,
           string_split(lower({strip("new.name")}), '') AS a,
           string_split(lower({strip("old.name")}), '') AS b
    FROM (FROM built_hospitals ANTI JOIN stored_hospitals USING (facility_id)) new
    JOIN (FROM stored_hospitals ANTI JOIN built_hospitals USING (facility_id)) old
         USING (state, zip)),
-- DuckDB counts edits in bytes, so each pair's letters are first mapped to one byte each.
distances AS (
    SELECT *, levenshtein(
        array_to_string([chr(list_position(letters, c)) FOR c IN a IF c <> ''], ''),
        array_to_string([chr(list_position(letters, c)) FOR c IN b IF c <> ''], '')) AS distance
    FROM (SELECT *, list_distinct(a || b) AS letters FROM candidates))
SELECT new_facility_id, first(old_id ORDER BY distance, old_id) AS old_facility_id,
       min(distance)::INTEGER AS name_distance, count(*) AS candidate_count
FROM distances WHERE distance <= 3 GROUP BY ALL"""

GEOGRAPHIC_VARIATION = f"""WITH {_MEASURE_VALUES},
located AS (
    SELECT measure_id, category, state, value,
           avg(value) OVER (PARTITION BY measure_id) AS mean_value,
           avg(value) OVER (PARTITION BY measure_id, state) AS of_state,
           avg(value) OVER (PARTITION BY measure_id, region) AS of_region
    FROM measure_values JOIN stored_hospitals USING (facility_id) JOIN state_regions USING (state))
SELECT measure_id, category, count(*) AS hospital_count, count(DISTINCT state) AS state_count,
       mean_value,
       first(state ORDER BY round(of_state, 6), state) AS lowest_state,
       first(of_state ORDER BY round(of_state, 6), state) AS lowest_state_mean,
       first(state ORDER BY round(of_state, 6) DESC, state) AS highest_state,
       first(of_state ORDER BY round(of_state, 6) DESC, state) AS highest_state_mean,
       if(min(value) < max(value), var_pop(of_state) / var_pop(value), NULL)
           AS between_state_share,
       if(min(value) < max(value), var_pop(of_region) / var_pop(value), NULL)
           AS between_region_share
FROM located GROUP BY measure_id, category, mean_value"""
