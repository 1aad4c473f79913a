"""Entity resolution for facility IDs: group units of one site and match renumbered hospitals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    to_json,
    when,
)

from wardlight.functions.cells import strip
from wardlight.model.warehouse import Warehouse
from wardlight.operators.components import connected_components
from wardlight.operators.edit_distance import find_fuzzy_matches
from wardlight.operators.joins import lookup_table
from wardlight.sources.scratch import checkpoint


def hospital_site_groups(warehouse: Warehouse) -> DataFrame:
    """Group hospitals into sites using connected components over shared phones or addresses.

    The site ID is the smallest facility ID in the component. Phone numbers with no nonzero digit
    are treated as placeholders and ignored.
    """
    digits = regexp_replace("phone", "[^0-9]+", "")
    street = lower(strip(col("address")))
    phone = when(digits.rlike("[1-9]"), digits)
    address = when(isnotnull("zip") & (street != ""), to_json(array("zip", street)))
    contacts_df = warehouse.hospitals.select(
        "facility_id", explode(array(phone, address)).alias("contact")
    ).dropna()

    # Link each facility to the smallest ID sharing its contact to avoid a quadratic edge count.
    contact_stats_df = contacts_df.groupBy("contact").agg(
        F.min("facility_id").alias("first"), count("*").alias("holders")
    )
    shared_contacts_df = lookup_table(
        contact_stats_df.filter("holders > 1").drop("holders")
    )
    components_df = connected_components(
        contacts_df.join(shared_contacts_df, "contact").select("facility_id", "first")
    )
    site_sizes_df = components_df.groupBy(expr("root AS site_id")).agg(
        expr("count(*) + 1 AS site_size")
    )
    return (
        warehouse.hospitals.join(
            components_df.toDF("facility_id", "root"), "facility_id", "left"
        )
        .selectExpr("facility_id", "nvl(root, facility_id) AS site_id")
        .join(lookup_table(site_sizes_df), "site_id", "left")
        .selectExpr("facility_id", "site_id", "nvl(site_size, 1) AS site_size")
    )


def match_renumbered_hospitals(
    before_df: DataFrame, after_df: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Fuzzy-match each added hospital to a removed one by name, blocking on state and zip.

    Select the match with the smallest edit distance, breaking ties by smallest ID. Names are
    deduplicated before matching, so duplicate names within a zip add no comparisons.
    """
    blocking_keys = ["state", "zip"]

    def find_unmatched(
        hospitals_df: DataFrame, other_df: DataFrame, is_new: bool
    ) -> DataFrame:
        left_only_df = hospitals_df.join(
            other_df.select("facility_id"), "facility_id", "anti"
        )
        normalized_name = lower(strip(col("name"))).alias("text")
        return left_only_df.dropna(subset=blocking_keys).select(
            "facility_id", *blocking_keys, normalized_name, lit(is_new).alias("is_new")
        )

    unmatched_df = checkpoint(
        find_unmatched(after_df, before_df, True).union(
            find_unmatched(before_df, after_df, False)
        )
    )
    added_df = unmatched_df.filter("is_new")
    removed_df = (
        unmatched_df.filter("NOT is_new")
        .groupBy(*blocking_keys, "text")
        .agg(F.min("facility_id").alias("old_id"), count("*").alias("namesakes"))
    )
    matches_df = (
        find_fuzzy_matches(added_df, removed_df, blocking_keys, max_edits)
        .join(
            removed_df.withColumnRenamed("text", "right_text"),
            [*blocking_keys, "right_text"],
        )
        .groupBy(*blocking_keys, expr("left_text AS text"))
        .agg(
            expr("min(struct(distance, old_id)).old_id AS old_facility_id"),
            expr("min(distance) AS name_distance"),
            expr("sum(namesakes) AS candidate_count"),
        )
    )
    return added_df.join(lookup_table(matches_df), [*blocking_keys, "text"]).selectExpr(
        "facility_id AS new_facility_id",
        "old_facility_id",
        "name_distance",
        "candidate_count",
    )
