"""Dashboard slicers.

Measure and time slicers filter the facts. Hospital slicers are best applied late: after aggregating
per facility, which is far cheaper, and after computing national metrics, which must ignore them.
Reports that support this accept `slicers`; run any other on the warehouse returned by `apply`.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardlight.model.warehouse import Warehouse


@dataclass(frozen=True)
class Slicers:
    """Filter values, ORed within a column and ANDed across columns. Empty filters are ignored."""

    facility_id: Sequence[str] = ()
    state: Sequence[str] = ()
    type: Sequence[str] = ()
    ownership: Sequence[str] = ()
    overall_rating: Sequence[int] = ()
    category: Sequence[str] = ()
    year: Sequence[int] = ()

    def hospitals(self, warehouse: Warehouse) -> DataFrame:
        """Return selected hospitals, or `warehouse.hospitals` itself if no hospital slicer is set."""
        return self._chosen(warehouse.hospitals)

    def apply(self, warehouse: Warehouse) -> Warehouse:
        """Filter hospitals, measures and periods, keeping only the facts that match all three."""
        national = self.apply_nationally(warehouse)
        facts = self.of_chosen_hospitals(national.facts, warehouse)
        return replace(national, hospitals=self.hospitals(warehouse), facts=facts)

    def of_chosen_hospitals(self, df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Filter `df` to the selected `facility_id` values. No-op if no hospital slicer is set."""
        selected_hospitals = self.hospitals(warehouse)
        if selected_hospitals is warehouse.hospitals:
            return df
        # Spark won't split a skewed join key if a later aggregate could reuse the partitioning.
        # Casting the join key to binary prevents that reuse.
        selected_ids = selected_hospitals.selectExpr("binary(facility_id) AS chosen_id")
        return df.join(selected_ids, expr("binary(facility_id) = chosen_id"), "semi")

    def apply_nationally(self, warehouse: Warehouse) -> Warehouse:
        """Apply only measure and time slicers, since national benchmarks ignore hospital slicers."""
        filtered_warehouse = self._narrow(warehouse, "measures", "measure_id")
        return self._narrow(filtered_warehouse, "periods", "date_key")

    def _narrow(self, warehouse: Warehouse, dimension: str, join_key: str) -> Warehouse:
        dimension_df = getattr(warehouse, dimension)
        filtered_df = self._chosen(dimension_df)
        if filtered_df is dimension_df:
            return warehouse
        facts = warehouse.facts.join(filtered_df, join_key, "semi")
        return replace(warehouse, facts=facts, **{dimension: filtered_df})

    def _chosen(self, dimension_df: DataFrame) -> DataFrame:
        columns = dimension_df.columns
        predicates = [
            col(c).isin(*values)
            for c, values in vars(self).items()
            if values and c in columns
        ]
        return (
            dimension_df.filter(reduce(operator.and_, predicates))
            if predicates
            else dimension_df
        )
