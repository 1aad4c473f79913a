"""The five source extracts in a release and their source-to-target column mappings."""

from dataclasses import dataclass
from enum import Enum, auto


class CellType(Enum):
    """How a raw cell value is parsed."""

    TEXT = auto()
    STRIPPED = auto()
    CODE = auto()
    SCORE = auto()
    COUNT = auto()
    DATE = auto()
    FLAG = auto()


@dataclass(frozen=True)
class TargetColumn:
    """A warehouse column and the normalised source headers that map to it, in priority order."""

    name: str
    aliases: tuple[str, ...]
    kind: CellType = CellType.TEXT
    required: bool = False


# Header aliases that publishers use in hospital files.
HOSPITAL_TARGETS = (
    TargetColumn(
        "facility_id", ("facility_id", "provider_id"), CellType.STRIPPED, required=True
    ),
    TargetColumn(
        "name", ("facility_name", "hospital_name"), CellType.STRIPPED, required=True
    ),
    TargetColumn("address", ("address",)),
    TargetColumn("city", ("city_town", "city")),
    TargetColumn("state", ("state",), CellType.CODE, required=True),
    TargetColumn("zip", ("zip_code", "zip")),
    TargetColumn("county", ("county_parish", "county")),
    TargetColumn("phone", ("telephone_number", "phone_number", "phone")),
    TargetColumn("type", ("hospital_type", "type")),
    TargetColumn("ownership", ("hospital_ownership", "ownership")),
    TargetColumn("emergency_services", ("emergency_services",), CellType.FLAG),
    TargetColumn(
        "overall_rating", ("hospital_overall_rating", "overall_rating"), CellType.COUNT
    ),
)

# Header aliases that publishers use in measure files.
MEASURE_TARGETS = (
    TargetColumn(
        "facility_id", ("facility_id", "provider_id"), CellType.STRIPPED, required=True
    ),
    TargetColumn(
        "measure_id",
        ("measure_id", "hcahps_measure_id"),
        CellType.STRIPPED,
        required=True,
    ),
    TargetColumn(
        "measure_name",
        ("measure_name", "hcahps_question", "measure"),
        CellType.STRIPPED,
        required=True,
    ),
    TargetColumn(
        "score",
        (
            "score",
            "hcahps_answer_percent",
            "patient_survey_star_rating",
            "linear_mean_value",
        ),
        CellType.SCORE,
        required=True,
    ),
    TargetColumn(
        "sample_size",
        (
            "sample_size",
            "number_of_completed_surveys",
            "number_of_patients",
            "footnote",
        ),
        CellType.COUNT,
    ),
    TargetColumn("denominator", ("denominator",), CellType.COUNT),
    TargetColumn(
        "start_date", ("start_date", "measure_start_date"), CellType.DATE, required=True
    ),
    TargetColumn(
        "end_date", ("end_date", "measure_end_date"), CellType.DATE, required=True
    ),
    TargetColumn(
        "compared_to_national", ("compared_to_national", "comparison_to_national")
    ),
)

TIMELY_CARE = "Timely Care"
COMPLICATIONS = "Complications and Deaths"
PATIENT_EXPERIENCE = "Patient Experience"
READMISSIONS = "Readmissions and Deaths"
CATEGORIES = (TIMELY_CARE, COMPLICATIONS, PATIENT_EXPERIENCE, READMISSIONS)


@dataclass(frozen=True)
class Source:
    """A source extract in a release. Measures inherit the `category` of their extract."""

    key: str
    file_name: str
    category: str | None = None


# The extracts and their file names. If measure extracts overlap, the first listed takes precedence.
HOSPITAL_SOURCE = Source("hospital_general", "hospital_general_information.csv")
MEASURE_SOURCES = (
    Source("timely_care", "timely_and_effective_care.csv", TIMELY_CARE),
    Source("complications", "complications_and_deaths.csv", COMPLICATIONS),
    Source("patient_experience", "patient_experience_hcahps.csv", PATIENT_EXPERIENCE),
    Source("readmissions", "unplanned_hospital_visits.csv", READMISSIONS),
)
SOURCES = (HOSPITAL_SOURCE, *MEASURE_SOURCES)

# The column that holds a record's position in its extract.
LINE_NO = "line_no"
