"""DuckDB expressions shared by the jobs' reference queries.

The rules are reimplemented without importing the Spark code, so they don't inherit its bugs.
"""

MEASURE_SOURCES = ("timely_care", "complications", "patient_experience", "readmissions")
NATURAL_KEY = "facility_id, measure_id, start_date, end_date"
FACT_COLUMNS = (
    "facility_id, measure_id, date_key, score, sample_size, denominator, start_date, end_date, "
    "compared_to_national"
)
HOSPITAL_COLUMNS = (
    "facility_id, name, address, city, state, zip, county, phone, type, ownership, "
    "emergency_services, overall_rating"
)
IS_EMERGENCY = "category = 'Timely Care' AND regexp_matches(lower(measure_name), 'emergency|ed|wait')"
DATE_KEY = "strftime(start_date, '%Y%m%d')::BIGINT"
SCORE_SUM = "sum(score)::DECIMAL(38,4) AS score_sum"

# Tokens treated as null when they match the entire cell.
_MISSING_TOKENS = """'', ' ', 'Not Available', 'Not Available ', 'Not Applicable', 'Not Applicable ',
    'N/A', 'NA', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
    '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"""


def null_if_missing(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN ({_MISSING_TOKENS}) THEN {expr} END"


def strip(expr: str) -> str:
    whitespace = r"[\t-\r\x85\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def extract_number(expr: str) -> str:
    return (
        rf"nullif(regexp_extract(replace({expr}, '%', ''), '[-+]?[0-9]*\.?[0-9]+'), '')"
    )


def score(expr: str) -> str:
    return f"TRY_CAST({extract_number(expr)} AS DECIMAL(12,4))"


def count(expr: str) -> str:
    value = f"TRY_CAST({strip(expr)} AS DOUBLE)"
    is_numeric = (
        rf"regexp_full_match({strip(expr)}, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')"
    )
    return f"CASE WHEN {is_numeric} AND {value} = floor({value}) THEN TRY_CAST({value} AS INTEGER) END"


def parse_date(expr: str) -> str:
    text = strip(expr)
    parsed_date = rf"""CASE
        WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({text}, '%m/%d/%Y')
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({text}, '%Y-%m-%d')
        END::DATE"""
    return f"CASE WHEN year({parsed_date}) BETWEEN 1678 AND 2261 THEN {parsed_date} END"


def parse_flag(expr: str) -> str:
    normalized = f"lower({strip(expr)})"
    return f"""CASE WHEN {normalized} IN ('yes', 'true') THEN true
                    WHEN {normalized} IN ('no', 'false') THEN false END"""


def typed_hospitals(relation: str) -> str:
    """Build SQL to parse raw hospital columns. Missing-value tokens must already be null."""
    return f"""
    SELECT *, coalesce(facility_id IS NOT NULL AND name IS NOT NULL
                       AND state IN (SELECT state FROM state_regions), false) AS valid
    FROM (SELECT * REPLACE (
              {strip("facility_id")} AS facility_id,
              {strip("name")} AS name,
              upper({strip("state")}) AS state,
              {parse_flag("emergency_services")} AS emergency_services,
              {count("overall_rating")} AS overall_rating)
          FROM {relation})"""


def typed_measures(relation: str) -> str:
    """Build SQL to parse raw measure columns. Missing-value tokens must already be null."""
    return f"""
    SELECT *, {DATE_KEY} AS date_key,
           list_position({list(MEASURE_SOURCES)}, source_file) AS source_rank,
           ['Timely Care', 'Complications and Deaths', 'Patient Experience',
            'Readmissions and Deaths'][source_rank] AS category
    FROM (SELECT * REPLACE (
              {strip("facility_id")} AS facility_id,
              {strip("measure_id")} AS measure_id,
              {strip("measure_name")} AS measure_name,
              {score("score")} AS score,
              {count("sample_size")} AS sample_size,
              {count("denominator")} AS denominator,
              {parse_date("start_date")} AS start_date,
              {parse_date("end_date")} AS end_date)
          FROM {relation})"""


def null_safe_key_match(left: str, right: str) -> str:
    keys = NATURAL_KEY.split(", ")
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in keys
    )


def scaled_sum(expr: str = "score") -> str:
    """Build an aggregate that sums scores exactly as integers scaled by 10,000."""
    return f"sum(({expr} * 10000)::HUGEINT)"


def mean(expr: str = "score") -> str:
    """Build a mean score aggregate that yields identical doubles for mathematically equal means."""
    return f"({scaled_sum(expr)}::DOUBLE / nullif(10000 * count({expr}), 0))"


def mean_where(condition: str) -> str:
    return mean(f"CASE WHEN {condition} THEN score END")


def round_two_places(numerator: str, denominator: str) -> str:
    """Build SQL to round an integer ratio exactly to two decimal places, ties away from zero."""
    hundredths = (
        f"(200 * abs({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0)"
    )
    return f"(sign({numerator}) * ({hundredths}))::DOUBLE / 100"
