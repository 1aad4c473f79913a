"""Load the warehouse into a relational database and read it back over JDBC."""

import logging
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from wardlight.model.tables import FACTS, TABLES, Field, Table
from wardlight.model.warehouse import Warehouse
from wardlight.sources.scratch import is_local

log = logging.getLogger(__name__)

# Config keys with this prefix are passed to Spark's JDBC source as options (url, user, password...).
SETTINGS_PREFIX = "spark.wardlight.jdbc."
_DEFAULT_OPTIONS = {"batchsize": "500", "numPartitions": "8"}
_MAX_LOAD_ATTEMPTS = 3
# Databases that measure VARCHAR length in code points, matching the declared column lengths.
_CODE_POINT_URL_PREFIXES = ("jdbc:postgresql:", "jdbc:mysql:", "jdbc:mariadb:")


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. They may contain a password, so they are excluded from the repr."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def configured(cls, spark: SparkSession) -> Self | None:
        """Return the database from the session config, or None if no URL is set."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(options.pop("url"), options) if "url" in options else None

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> Self:
        """Return an embedded Derby database for trial runs, accessible only to this process."""
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that executors can reach"
            )
        path = urlparse(folder).path
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{path}/derby.log"
        )
        return cls(f"jdbc:derby:{path}/database;create=true")

    @property
    def jdbc_options(self) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS, **self.options, "url": self.url}


def create_schema(spark: SparkSession, database: Database) -> None:
    """Create the five tables in an empty database, with all declared constraints and indexes.

    This is optional: `load_database` creates any missing tables as plain tables, which load faster.
    """
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(database.url)
    with _connect(spark, database) as connection:
        statement = connection.createStatement()
        for table in TABLES:
            column_types = {
                f.name: _column_type(spark, dialect, f, database) for f in table.fields
            }
            column_pattern = re.compile(rf"\b({'|'.join(table.columns)})\b")
            for sql in _build_table_ddl(table, column_types):
                statement.execute(
                    column_pattern.sub(lambda m: dialect.quoteIdentifier(m[0]), sql)
                )


def _column_type(
    spark: SparkSession, dialect: JavaObject, column: Field, target: Database
) -> str:
    if _is_varchar(column, target):
        return _varchar_type(column, target)
    jvm_sql = spark._jvm.org.apache.spark.sql
    data_type = jvm_sql.types.DataType.fromDDL(column.type)
    jdbc_type = jvm_sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
        data_type, dialect
    )
    return jdbc_type.databaseTypeDefinition()


def _build_table_ddl(table: Table, column_types: Mapping[str, str]) -> list[str]:
    """Build the DDL statements for a table and its indexes, leaving column names unquoted."""
    clauses = [
        f"{f.name} {column_types[f.name]}{' NOT NULL' if f.required else ''}"
        for f in table.fields
    ]
    clauses.append(f"PRIMARY KEY ({table.key})")
    if table.natural_key:
        clauses.append(f"UNIQUE ({', '.join(table.natural_key)})")
    clauses += [
        f"FOREIGN KEY ({fk.column}) REFERENCES {fk.parent.name}"
        for fk in table.foreign_keys
    ]
    clauses += [
        f"CONSTRAINT {rule.name} CHECK (NOT ({rule.broken_when}))"
        for rule in table.rules
    ]
    indexes = [
        f"CREATE INDEX {table.name}_by_{column} ON {table.name} ({column})"
        for column in table.lookups
        if column_types[column] != "CLOB"
    ]
    return [f"CREATE TABLE {table.name} ({', '.join(clauses)})", *indexes]


def load_database(
    warehouse: Warehouse, database: Database, *, send_fact_ids: bool = True
) -> dict[str, int]:
    """Overwrite the five tables, creating any that are missing, and return their row counts.

    Set `send_fact_ids` to False if the database generates fact IDs with an identity column.

    Raises `ValueError` before modifying the database if a value exceeds its declared length.

    Each task inserts its rows in one transaction. If an executor is lost just after committing,
    Spark inserts duplicates, so row counts are verified and the load is retried on a mismatch.
    """
    expected_counts = {
        table.name: _validate_lengths_and_count(warehouse[table], table)
        for table in TABLES
    }
    table_dfs = {table: warehouse[table].select(*table.columns) for table in TABLES}
    if not send_fact_ids:
        table_dfs[FACTS] = table_dfs[FACTS].drop(FACTS.key)
    with _connect(warehouse.spark, database) as connection:
        for table in TABLES:
            _insert(table_dfs[table].limit(0), table, database)
        for _ in range(_MAX_LOAD_ATTEMPTS):
            _delete_all_rows(connection)
            for table in TABLES:
                _insert(table_dfs[table], table, database)
            actual_counts = {
                table.name: _query_long(
                    connection, f"SELECT COUNT(*) FROM {table.name}"
                )
                for table in TABLES
            }
            if actual_counts == expected_counts:
                log.info("Loaded the database: %s", actual_counts)
                return actual_counts
            log.warning(
                "The database holds %s instead of %s", actual_counts, expected_counts
            )
    raise RuntimeError(
        f"The database has the wrong row counts after {_MAX_LOAD_ATTEMPTS} loads"
    )


def read_database(spark: SparkSession, database: Database) -> Warehouse:
    """Read the five warehouse tables. The fact table is read in parallel, partitioned by ID range."""

    def read_table(table: Table, **options: str | int) -> DataFrame:
        reader = spark.read.format("jdbc").options(**database.jdbc_options, **options)
        rows = reader.load(dbtable=table.name)
        return rows.selectExpr(
            *(f"CAST(`{f.name}` AS {f.type}) `{f.name}`" for f in table.fields)
        )

    min_id, max_id = (
        read_table(FACTS)
        .selectExpr("nvl(min(fact_id), 0)", "nvl(max(fact_id), 0)")
        .first()
    )
    partition_options = {
        "partitionColumn": FACTS.key,
        "lowerBound": min_id,
        "upperBound": max_id,
    }
    return Warehouse.of(
        lambda table: read_table(table, **(partition_options if table is FACTS else {}))
    )


def _validate_lengths_and_count(rows: DataFrame, table: Table) -> int:
    """Validate strings against their declared lengths and return the row count, in a single scan."""
    bounded_fields = [f for f in table.fields if f.width]
    violation_exprs = [
        f"count_if(length(`{f.name}`) > {f.width})" for f in bounded_fields
    ]
    row_count, *violation_counts = rows.selectExpr("count(*)", *violation_exprs).first()
    if any(violation_counts):
        details = ", ".join(
            f"{n} in {f.name}({f.width})"
            for f, n in zip(bounded_fields, violation_counts)
            if n
        )
        raise ValueError(
            f"{table.name} has values beyond their declared length: {details}"
        )
    return row_count


def _insert(rows: DataFrame, table: Table, database: Database) -> None:
    """Append rows to a table. Spark creates the table if it doesn't exist."""
    varchar_defs = [
        f"`{f.name}` {_varchar_type(f, database)}"
        for f in table.fields
        if _is_varchar(f, database)
    ]
    writer = rows.write.format("jdbc").options(**database.jdbc_options)
    writer.save(
        mode="append",
        dbtable=table.name,
        createTableColumnTypes=", ".join(varchar_defs),
    )


def _varchar_type(column: Field, database: Database) -> str:
    """Return the VARCHAR type, doubling the length if the database may count UTF-16 code units."""
    units_per_char = 1 if database.url.startswith(_CODE_POINT_URL_PREFIXES) else 2
    return f"VARCHAR({units_per_char * column.width})"


def _is_varchar(column: Field, database: Database) -> bool:
    """Return whether the column should be declared as VARCHAR in a new table."""
    # Spark binds null strings as CLOB on Derby, which VARCHAR columns reject.
    return bool(column.width) and (
        column.required or not database.url.startswith("jdbc:derby")
    )


@contextmanager
def _connect(spark: SparkSession, database: Database) -> Iterator[JavaObject]:
    """Yield a connection from Spark's JDBC connection factory and close it on exit."""
    jvm_sql = spark._jvm.org.apache.spark.sql
    settings = spark._jvm.PythonUtils.toScalaMap(
        {**database.jdbc_options, "dbtable": FACTS.name}
    )
    options = jvm_sql.execution.datasources.jdbc.JDBCOptions(settings)
    connection = (
        jvm_sql.jdbc.JdbcDialects.get(database.url)
        .createConnectionFactory(options)
        .apply(-1)
    )
    try:
        yield connection
    finally:
        connection.close()


def _delete_all_rows(connection: JavaObject) -> None:
    """Delete all rows in one transaction, child tables first to avoid foreign key violations."""
    connection.setAutoCommit(False)
    try:
        statement = connection.createStatement()
        for table in reversed(TABLES):
            statement.executeUpdate(f"DELETE FROM {table.name}")
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.setAutoCommit(True)


def _query_long(connection: JavaObject, query: str) -> int:
    statement = connection.createStatement()
    try:
        result = statement.executeQuery(query)
        result.next()
        return result.getLong(1)
    finally:
        statement.close()
