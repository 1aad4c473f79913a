"""Land a release's five CSV extracts as string-typed tables, preserving each record's position."""

from functools import partial

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from wardlight.functions.cells import null_if_missing
from wardlight.plans.refresh import REPORTS_FOLDER, read_csv_extracts
from wardlight.session import run_concurrently
from wardlight.sources.csv_files import OVERLONG_RECORD_COLUMN
from wardlight.sources.csv_records import MalformedCsvError
from wardlight.sources.outputs import publish_figures
from wardlight.sources.snapshots import Snapshot, TableFiles

RECORD_NO = "record_no"


def land_extracts(spark: SparkSession, input_dir: str, landing_dir: str) -> Snapshot:
    """Overwrite each source's landing table with `record_no` and the raw cell values.

    Only missing-value tokens become null. A missing file, an unclosed quote or a record with more
    cells than its header aborts the load, and nothing is published. Row and column counts for each
    source are written to `reports/source_shapes`.
    """
    extracts = read_csv_extracts(spark, input_dir, RECORD_NO)
    snapshot = Snapshot.latest(spark, landing_dir)

    def land_source(source: str) -> tuple[TableFiles, dict[str, object]]:
        extract = extracts[source]
        observation = Observation()
        columns = extract.drop(RECORD_NO, OVERLONG_RECORD_COLUMN).columns
        first_overlong = F.min(when(isnotnull(OVERLONG_RECORD_COLUMN), col(RECORD_NO)))
        observed = extract.observe(
            observation, count("*").alias("rows"), first_overlong.alias("misfit")
        )
        cleaned_columns = [null_if_missing(column).alias(column) for column in columns]
        files = snapshot.write(source, observed.select(RECORD_NO, *cleaned_columns))
        if record_no := observation.get["misfit"]:
            raise MalformedCsvError(
                f"Record {record_no} of {source} has more cells than the header"
            )
        return files, {
            "source": source,
            "rows": observation.get["rows"],
            "columns": len(columns),
        }

    files, shapes = zip(
        *run_concurrently(spark, *(partial(land_source, source) for source in extracts))
    )
    new_snapshot = snapshot.publish(dict(zip(extracts, files)))
    publish_figures(spark, f"{landing_dir}/{REPORTS_FOLDER}", source_shapes=shapes)
    return new_snapshot
