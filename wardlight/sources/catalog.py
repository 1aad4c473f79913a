"""Expose the warehouse as Spark catalog tables for SQL queries."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from wardlight.model.tables import DIMENSIONS, FACTS, TABLES, Table
from wardlight.model.warehouse import Warehouse
from wardlight.operators.joins import union_all
from wardlight.session import run_concurrently
from wardlight.sources.files import make_folder

# Parquet tables don't preserve NOT NULL, so required columns are marked with a column comment.
REQUIRED_COMMENT = "required"


def create_tables(spark: SparkSession, database: str, location: str) -> None:
    """Drop the five warehouse tables, fact table first, and recreate them empty with their schemas.

    The tables are external, each in a new directory under `location`, so dropping deletes no files.
    """
    sql_args = {"database": database, "location": location}
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :location",
        sql_args,
    )
    for table in reversed(TABLES):
        spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:name)",
            {"name": _qualified_name(database, table)},
        )
    for table in TABLES:
        path = make_folder(spark, f"{location}/{table.name}-{uuid4().hex[:12]}")
        spark.catalog.createTable(
            _qualified_name(database, table), path, "parquet", _build_schema(table)
        )


def append_tables(warehouse: Warehouse, database: str) -> None:
    """Append all warehouse rows to the tables in `database`, loading dimensions before facts."""

    def append(table: Table) -> None:
        warehouse[table].select(*table.columns).write.insertInto(
            _qualified_name(database, table)
        )

    run_concurrently(warehouse.spark, *(partial(append, table) for table in DIMENSIONS))
    append(FACTS)


def read_tables(spark: SparkSession, database: str) -> Warehouse:
    """Read the five catalog tables in `database` into a `Warehouse`."""
    return Warehouse.of(lambda table: spark.table(_qualified_name(database, table)))


def describe_columns(warehouse: Warehouse) -> DataFrame:
    """Return one row per catalog table column with its definition, row count and non-null count."""

    def describe(table: Table) -> DataFrame:
        column_exprs = [
            f"""struct(
                '{table.name}' AS table_name,
                '{field.name}' AS column_name,
                {position} AS position,
                '{field.dataType.simpleString()}' AS data_type,
                {field.metadata.get("comment") == REQUIRED_COMMENT} AS required,
                count(*) AS row_count,
                count(`{field.name}`) AS filled_count)"""
            for position, field in enumerate(warehouse[table].schema, start=1)
        ]
        column_stats = warehouse[table].selectExpr(
            f"array({', '.join(column_exprs)}) AS columns"
        )
        return column_stats.selectExpr("inline(columns)")

    return union_all(describe(table) for table in TABLES)


def _qualified_name(database: str, table: Table) -> str:
    return f"{database}.{table.name}"


def _build_schema(table: Table) -> StructType:
    return StructType(
        [
            StructField(
                field.name,
                DataType.fromDDL(field.type),
                metadata={"comment": REQUIRED_COMMENT} if field.required else None,
            )
            for field in table.fields
        ]
    )
