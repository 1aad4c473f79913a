"""The five warehouse tables from a single load, as DataFrames."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wardlight.model.tables import TABLES, Table


@dataclass(frozen=True)
class Warehouse:
    """The warehouse tables, arranged in a snowflake schema.

    Facts reference hospitals, measures and periods; hospitals reference geography.
    """

    geography: DataFrame
    hospitals: DataFrame
    measures: DataFrame
    periods: DataFrame
    facts: DataFrame

    @classmethod
    def of(cls, load_table: Callable[[Table], DataFrame]) -> Self:
        """Build a warehouse by calling `load_table` for each table definition."""
        return cls(*(load_table(table) for table in TABLES))

    @property
    def spark(self) -> SparkSession:
        return self.facts.sparkSession

    def __getitem__(self, table: Table) -> DataFrame:
        dataframes = (
            self.geography,
            self.hospitals,
            self.measures,
            self.periods,
            self.facts,
        )
        return dataframes[TABLES.index(table)]
