"""DuckDB reference queries for the report jobs."""

from wardlight.jobs.fragments_sql import (
    IS_EMERGENCY,
    mean,
    mean_where,
    round_two_places,
    scaled_sum,
)

_ER_WAIT = mean_where(IS_EMERGENCY)
_EXPERIENCE = mean_where("category = 'Patient Experience'")
_READMISSION = mean_where("category = 'Readmissions and Deaths'")
_KNOWN_FACTS = "stored_facts JOIN stored_hospitals USING (facility_id) JOIN stored_measures USING (measure_id)"
_COMPOSITES = f"""composites AS (
    SELECT facility_id, name AS hospital_name, state, ownership, {mean()} AS composite_score
    FROM stored_facts JOIN stored_hospitals USING (facility_id)
    WHERE score IS NOT NULL GROUP BY ALL)"""


def _national_comparison_sql(score_expr: str) -> str:
    return f"""national_avg_score, {score_expr} - national_avg_score AS diff_from_national,
    CASE sign(diff_from_national) WHEN 1 THEN 'Above' WHEN -1 THEN 'Below' WHEN 0 THEN 'At' END
        AS benchmark_flag"""


def state_summary_sql(hospitals_table: str, facts_table: str) -> str:
    return f"""
SELECT state, region, count(DISTINCT h.facility_id) AS hospital_count,
       {round_two_places("sum(overall_rating)", "count(overall_rating)")} AS avg_overall_rating,
       count(f.facility_id) AS measure_record_count,
       {round_two_places(scaled_sum(), "10000 * count(score)")} AS avg_measure_score,
       min(score) AS min_measure_score, max(score) AS max_measure_score
FROM {hospitals_table} h JOIN state_regions USING (state)
     LEFT JOIN {facts_table} f ON f.facility_id = h.facility_id
GROUP BY state, region ORDER BY avg_overall_rating DESC NULLS LAST, hospital_count DESC, state"""


STATE_SUMMARY = state_summary_sql("stored_hospitals", "stored_facts")

TOP_BOTTOM_BY_STATE = """
SELECT facility_id, state, name AS hospital_name, city, type AS hospital_type, ownership,
       overall_rating, if(best <= 5, 'Top 5', 'Bottom 5') AS ranking_group
FROM (SELECT *,
          row_number() OVER (PARTITION BY state
                             ORDER BY overall_rating DESC, lower(name), facility_id) AS best,
          row_number() OVER (PARTITION BY state
                             ORDER BY overall_rating, lower(name), facility_id) AS worst
      FROM stored_hospitals WHERE overall_rating IS NOT NULL)
WHERE least(best, worst) <= 5
ORDER BY state, ranking_group DESC, overall_rating DESC, lower(name), facility_id"""

ER_WAIT_BY_REGION = f"""
WITH waits AS (
    SELECT facility_id, score FROM stored_facts JOIN stored_measures USING (measure_id)
    WHERE score IS NOT NULL AND {IS_EMERGENCY}),
totals AS (
    SELECT region, count(DISTINCT facility_id) AS hospital_count, count(*) AS n, {scaled_sum()} AS s,
           (SELECT count(*) FROM waits)::HUGEINT AS all_n, (SELECT {scaled_sum()} FROM waits) AS all_s
    FROM waits JOIN stored_hospitals USING (facility_id) JOIN state_regions USING (state)
    GROUP BY region)
SELECT region, hospital_count, n AS measure_record_count,
       {round_two_places("s", "10000 * n")} AS avg_er_wait_score,
       {round_two_places("all_s", "10000 * all_n")} AS national_avg_er_wait_score,
       {round_two_places("s * all_n - all_s * n", "10000 * all_n * n")} AS difference_from_national
FROM totals ORDER BY s / n DESC, region"""

READMISSION_VS_EXPERIENCE = f"""
WITH totals AS (
    SELECT facility_id, name, city, state, category, {scaled_sum()} AS s, 10000 * count(*) AS n
    FROM {_KNOWN_FACTS} WHERE score IS NOT NULL GROUP BY ALL),
means AS (SELECT *, s / n AS mean, avg(s / n) OVER (PARTITION BY category) AS national FROM totals)
SELECT facility_id, r.name AS hospital_name, r.city, r.state,
       {round_two_places("r.s", "r.n")} AS avg_readmission_score,
       {round_two_places("e.s", "e.n")} AS avg_patient_experience_score,
       round(r.national::DECIMAL(20,10), 2)::DOUBLE AS national_avg_readmission,
       round(e.national::DECIMAL(20,10), 2)::DOUBLE AS national_avg_patient_experience
FROM means r JOIN means e USING (facility_id)
WHERE r.category = 'Readmissions and Deaths' AND r.mean > r.national
  AND e.category = 'Patient Experience' AND e.mean < e.national
ORDER BY r.mean DESC, e.mean, facility_id LIMIT 100"""

YOY_BY_STATE = f"""
WITH totals AS (
    SELECT state, year, count(*) AS n, {scaled_sum()} AS s
    FROM stored_facts JOIN stored_hospitals USING (facility_id) JOIN stored_periods USING (date_key)
    WHERE score IS NOT NULL GROUP BY ALL)
SELECT t.state, t.year, t.n AS measure_record_count,
       {round_two_places("t.s", "10000 * t.n")} AS avg_quality_score,
       {round_two_places("p.s", "10000 * p.n")} AS prior_year_avg_quality_score,
       {round_two_places("t.s * p.n - p.s * t.n", "10000::HUGEINT * t.n * p.n")} AS yoy_change
FROM totals t ASOF LEFT JOIN totals p ON t.state = p.state AND t.year > p.year
ORDER BY t.state, t.year"""

RANK_BY_OWNERSHIP = f"""WITH {_COMPOSITES}
SELECT ownership, facility_id, hospital_name, state, composite_score,
       rank() OVER (PARTITION BY ownership ORDER BY composite_score DESC) AS ownership_rank
FROM composites"""

PERFORMANCE_RANKING = f"""WITH {_COMPOSITES}
SELECT facility_id, hospital_name, state, composite_score,
       rank() OVER (ORDER BY composite_score DESC) AS national_rank,
       percent_rank() OVER (ORDER BY composite_score) AS percentile
FROM composites"""

QUALITY_OUTLIERS = f"""WITH {_COMPOSITES}
SELECT *, if(z_score > 0, 'High', 'Low') AS direction
FROM (SELECT facility_id, hospital_name, state, composite_score,
             (composite_score - avg(composite_score) OVER ())
                 / nullif(stddev_samp(composite_score) OVER (), 0) AS z_score
      FROM composites)
WHERE abs(z_score) > 2"""

KPI_RECONCILIATION = f"""
WITH national AS (
    SELECT [(SELECT count(*) FROM stored_hospitals), count(*),
            (SELECT avg(overall_rating) FROM stored_hospitals), {mean()}]
    FROM stored_facts),
states AS (
    SELECT [count(DISTINCT facility_id), count(fact_id), avg(overall_rating), {mean()}]
    FROM stored_hospitals JOIN state_regions USING (state)
         LEFT JOIN stored_facts USING (facility_id))
SELECT *, coalesce(abs(national_value - state_value) < 0.005,
                   national_value IS NULL AND state_value IS NULL) AS agrees
FROM (SELECT unnest(['hospital_count', 'measure_record_count', 'avg_overall_rating',
                     'avg_measure_score']) AS metric,
             unnest((FROM national)) AS national_value, unnest((FROM states)) AS state_value)"""

NATIONAL_KPIS = f"""
SELECT (SELECT count(*) FROM stored_hospitals) AS total_hospitals,
       (SELECT avg(overall_rating) FROM stored_hospitals) AS avg_overall_rating,
       count(*) AS total_measure_records, {mean()} AS avg_measure_score,
       {_ER_WAIT} AS avg_er_wait_score, {_EXPERIENCE} AS avg_patient_experience_score,
       {_READMISSION} AS avg_readmission_score
FROM stored_facts LEFT JOIN stored_measures USING (measure_id)"""

SLICED_KPIS = f"""
WITH chosen AS (
    SELECT * FROM stored_hospitals
    WHERE state IN ('TX', 'CA', 'OH', 'NY') AND type IN ('Acute Care', 'Critical Access')
      AND ownership IN ('Nonprofit - Independent', 'Investor Owned')
      AND overall_rating IN (3, 4, 5))
SELECT (SELECT count(*) FROM chosen) AS total_hospitals,
       (SELECT avg(overall_rating) FROM chosen) AS avg_overall_rating,
       count(*) AS total_measure_records, {mean()} AS avg_measure_score,
       {_ER_WAIT} AS avg_er_wait_score
FROM stored_facts JOIN chosen USING (facility_id) JOIN stored_measures USING (measure_id)
WHERE category IN ('Timely Care', 'Patient Experience')"""

SLICED_STATE_BENCHMARK = f"""
WITH used AS (
    SELECT facility_id, category, score
    FROM stored_facts JOIN stored_measures USING (measure_id) JOIN stored_periods USING (date_key)
    WHERE score IS NOT NULL AND year IN (2022, 2023)),
national AS (SELECT category, {mean()} AS national_avg_score FROM used GROUP BY ALL),
states AS (
    SELECT state, category, count(*) AS measure_record_count, {mean()} AS avg_measure_score
    FROM used JOIN stored_hospitals USING (facility_id) WHERE type = 'Acute Care' GROUP BY ALL)
SELECT states.*, {_national_comparison_sql("avg_measure_score")}
FROM states JOIN national USING (category)"""

SLICER_CUBE = f"""
WITH per_hospital AS (
    SELECT concat_ws(',', if(grouping(state) = 0, 'state', NULL),
                     if(grouping(type) = 0, 'type', NULL),
                     if(grouping(ownership) = 0, 'ownership', NULL),
                     if(grouping(category) = 0, 'category', NULL)) AS grouped_by,
           state, type, ownership, category, overall_rating,
           count(*) AS facts, sum(score) AS total, count(score) AS scores
    FROM {_KNOWN_FACTS}
    GROUP BY facility_id, overall_rating, CUBE (state, type, ownership, category))
SELECT grouped_by, state, type, ownership, category, sum(facts)::BIGINT AS measure_record_count,
       sum(total)::DOUBLE / sum(scores) AS avg_measure_score, count(*) AS reporting_hospitals,
       avg(overall_rating) AS avg_overall_rating
FROM per_hospital GROUP BY ALL"""

STATE_QUALITY_MAP = f"""
SELECT * FROM (
    SELECT state, count(*) AS total_hospitals, avg(overall_rating) AS avg_overall_rating
    FROM stored_hospitals GROUP BY ALL)
LEFT JOIN (
    SELECT state, {mean()} AS avg_measure_score
    FROM stored_facts JOIN stored_hospitals USING (facility_id) GROUP BY ALL) USING (state)"""

REGIONAL_RATINGS = """
SELECT region, count(*) AS total_hospitals, count(overall_rating) AS rated_hospitals,
       avg(overall_rating) AS avg_overall_rating
FROM stored_hospitals JOIN state_regions USING (state) GROUP BY ALL"""

COMPARISON_MATRIX = f"""
SELECT facility_id, name AS hospital_name, state,
       {mean_where("category = 'Timely Care'")} AS timely_care,
       {mean_where("category = 'Complications and Deaths'")} AS complications_and_deaths,
       {_EXPERIENCE} AS patient_experience, {_READMISSION} AS readmissions_and_deaths
FROM {_KNOWN_FACTS}
WHERE score IS NOT NULL AND category IN (
    'Timely Care', 'Complications and Deaths', 'Patient Experience', 'Readmissions and Deaths')
GROUP BY ALL"""

RATING_DISTRIBUTION = """
SELECT overall_rating, count(*) AS hospital_count, count(*) / sum(count(*)) OVER () AS share
FROM stored_hospitals GROUP BY overall_rating"""

EXPERIENCE_READMISSION_PAIRS = f"""
SELECT facility_id, name AS hospital_name, state, overall_rating,
       {_EXPERIENCE} AS avg_patient_experience_score, {_READMISSION} AS avg_readmission_score
FROM {_KNOWN_FACTS} GROUP BY ALL
HAVING avg_patient_experience_score IS NOT NULL AND avg_readmission_score IS NOT NULL"""

READMISSION_EXPERIENCE_FIT = f"""
WITH points AS (
    SELECT state, avg_patient_experience_score AS x, avg_readmission_score AS y
    FROM ({EXPERIENCE_READMISSION_PAIRS}))
SELECT scope, count(*) AS hospital_count,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM (SELECT 'National' AS scope, x, y FROM points
      UNION ALL SELECT region, x, y FROM points JOIN state_regions USING (state))
GROUP BY scope"""

SCORE_TREND = f"""
SELECT CASE WHEN grouping(quarter) = 1 THEN 'year'
            WHEN grouping(month) = 1 THEN 'quarter' ELSE 'month' END AS grain,
       year, quarter, month, count(*) AS measure_record_count, {mean()} AS avg_measure_score
FROM stored_facts JOIN stored_periods USING (date_key) GROUP BY year, ROLLUP (quarter, month)"""

COMPOSITE_BY_OWNERSHIP = f"""WITH {_COMPOSITES}
SELECT h.ownership, count(*) AS total_hospitals, count(composite_score) AS scored_hospitals,
       avg(composite_score) AS avg_composite_score
FROM stored_hospitals h LEFT JOIN composites USING (facility_id) GROUP BY ALL"""

HOSPITAL_SUMMARY = f"""
SELECT facility_id, name AS hospital_name, city, state, type AS hospital_type, ownership,
       emergency_services, overall_rating, count(fact_id) AS measure_record_count,
       {mean()} AS composite_score, {_ER_WAIT} AS avg_er_wait_score,
       {_EXPERIENCE} AS avg_patient_experience_score, {_READMISSION} AS avg_readmission_score
FROM stored_hospitals LEFT JOIN stored_facts USING (facility_id)
     LEFT JOIN stored_measures USING (measure_id)
GROUP BY ALL"""

HOSPITAL_MEASURE_DETAIL = f"""
WITH national AS (SELECT measure_id, {mean()} AS national_avg_score FROM stored_facts GROUP BY ALL)
SELECT fact_id, facility_id, name AS hospital_name, measure_id, measure_name, category, start_date,
       end_date, score, {_national_comparison_sql("(score * 10000)::BIGINT / 10000")}
FROM {_KNOWN_FACTS} JOIN national USING (measure_id)"""

HOSPITAL_BY_CATEGORY = f"""
WITH national AS (
    SELECT category, {mean()} AS national_avg_score
    FROM stored_facts JOIN stored_measures USING (measure_id) GROUP BY ALL),
own AS (
    SELECT facility_id, category, count(*) AS measure_record_count, {mean()} AS avg_measure_score
    FROM {_KNOWN_FACTS} GROUP BY ALL)
SELECT own.*, {_national_comparison_sql("avg_measure_score")} FROM own JOIN national USING (category)"""

HOSPITAL_COMPARISON = f"""
WITH counted AS (
    SELECT * FROM stored_facts JOIN stored_measures USING (measure_id)
    WHERE score IS NOT NULL
      AND category IN ('Timely Care', 'Patient Experience', 'Readmissions and Deaths')),
means AS (
    SELECT facility_id, name AS hospital_name, state, type, overall_rating,
           {mean()} AS composite_score, {_ER_WAIT} AS wait, {_READMISSION} AS readmission,
           {_EXPERIENCE} AS experience
    FROM counted JOIN stored_hospitals USING (facility_id) GROUP BY ALL)
SELECT facility_id, hospital_name, state, composite_score,
       rank() OVER (ORDER BY composite_score DESC) AS national_rank,
       percent_rank() OVER (ORDER BY composite_score) AS percentile,
       (composite_score - avg(composite_score) OVER ())
           / nullif(stddev_samp(composite_score) OVER (), 0) AS z_score,
       wait AS avg_er_wait_score, (SELECT {_ER_WAIT} FROM counted) AS national_avg_er_wait_score,
       avg(readmission) OVER () AS national_avg_readmission,
       avg(experience) OVER () AS national_avg_patient_experience,
       coalesce(readmission > avg(readmission) OVER () AND experience < avg(experience) OVER (),
                false) AS high_readmission_low_experience
FROM means
QUALIFY state IN ('TX', 'CA') AND type = 'Acute Care' AND overall_rating BETWEEN 1 AND 4"""
