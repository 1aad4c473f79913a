"""Schemas, keys and validation rules for the five warehouse tables.

Parquet does not enforce these constraints. They are declared once here, and the quarantine rules,
constraint checks, and catalog and database definitions are all derived from them.
"""

from dataclasses import dataclass

from wardlight.model.geography import REGIONS
from wardlight.model.layouts import CATEGORIES

SCORE_TYPE = "decimal(12,4)"
SCORE_INTEGER_DIGITS = 8
SCORE_SUM_TYPE = "decimal(38,4)"


@dataclass(frozen=True)
class Field:
    """A column definition. `width` is the maximum string length in code points."""

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class ValueRule:
    """A row-level check: a SQL predicate that matches violations, and SQL for the invalid value."""

    name: str
    broken_when: str
    evidence: str


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the parent table's key of the same name."""

    name: str
    column: str
    parent: "Table"


@dataclass(frozen=True)
class Table:
    """A table whose first field is its primary key. `natural_key` is a second unique key.

    `lookups` lists the columns to index in a database, because reports filter or join on them.
    """

    name: str
    fields: tuple[Field, ...]
    natural_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    rules: tuple[ValueRule, ...] = ()
    lookups: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def widths(self) -> dict[str, int]:
        return {field.name: field.width for field in self.fields if field.width}

    @property
    def schema(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)


GEOGRAPHY = Table(
    "dim_geography",
    (Field("state", width=2, required=True), Field("region", width=20, required=True)),
    rules=(ValueRule("region_domain", f"region NOT IN {REGIONS}", "region"),),
    lookups=("region",),
)

HOSPITALS = Table(
    "dim_hospital",
    (
        Field("facility_id", width=20, required=True),
        Field("name", width=255, required=True),
        Field("address", width=255),
        Field("city", width=100),
        Field("state", width=2, required=True),
        Field("zip", width=10),
        Field("county", width=100),
        Field("phone", width=20),
        Field("type", width=100),
        Field("ownership", width=150),
        Field("emergency_services", "boolean"),
        Field("overall_rating", "int"),
    ),
    foreign_keys=(ForeignKey("hospital_state", "state", GEOGRAPHY),),
    rules=(
        ValueRule(
            "rating_range", "overall_rating NOT BETWEEN 1 AND 5", "overall_rating"
        ),
    ),
    lookups=("state", "overall_rating", "type", "ownership"),
)

MEASURES = Table(
    "dim_measure",
    (
        Field("measure_id", width=50, required=True),
        Field("measure_name", width=500, required=True),
        Field("measure_description"),
        Field("category", width=100, required=True),
    ),
    rules=(ValueRule("category_domain", f"category NOT IN {CATEGORIES}", "category"),),
    lookups=("category",),
)

PERIODS = Table(
    "dim_time",
    (
        Field("date_key", "bigint", required=True),
        Field("full_date", "date", required=True),
        Field("year", "int", required=True),
        Field("quarter", "int", required=True),
        Field("month", "int", required=True),
        Field("month_name", width=20, required=True),
    ),
    natural_key=("full_date",),
    rules=(
        ValueRule("quarter_range", "quarter NOT BETWEEN 1 AND 4", "quarter"),
        ValueRule("month_range", "month NOT BETWEEN 1 AND 12", "month"),
    ),
)

FACTS = Table(
    "fact_hospital_measures",
    (
        Field("fact_id", "bigint", required=True),
        Field("facility_id", width=20, required=True),
        Field("measure_id", width=50, required=True),
        Field("date_key", "bigint", required=True),
        Field("score", SCORE_TYPE),
        Field("sample_size", "int"),
        Field("denominator", "int"),
        Field("start_date", "date"),
        Field("end_date", "date"),
        Field("compared_to_national", width=255),
    ),
    natural_key=("facility_id", "measure_id", "start_date", "end_date"),
    foreign_keys=(
        ForeignKey("fact_hospital", "facility_id", HOSPITALS),
        ForeignKey("fact_measure", "measure_id", MEASURES),
        ForeignKey("fact_period", "date_key", PERIODS),
    ),
    rules=(
        ValueRule("negative_sample_size", "sample_size < 0", "sample_size"),
        ValueRule("negative_denominator", "denominator < 0", "denominator"),
        ValueRule(
            "date_order", "start_date > end_date", "datediff(start_date, end_date)"
        ),
    ),
    lookups=("facility_id", "measure_id", "date_key"),
)

# Load order: parent tables come before the tables that reference them.
DIMENSIONS = (GEOGRAPHY, HOSPITALS, MEASURES, PERIODS)
TABLES = (*DIMENSIONS, FACTS)

# Fact columns without the surrogate key, and the subset that a later release may update.
FACT_COLUMNS = FACTS.columns[1:]
FACT_VALUE_COLUMNS = [
    column for column in FACT_COLUMNS if column not in FACTS.natural_key
]
