"""The states covered by the warehouse and their US Census regions."""

from pyspark.sql import DataFrame, SparkSession

# The four US Census regions cover the fifty states and DC. Territories have no region.
STATES_BY_REGION = {
    "Northeast": "CT MA ME NH NJ NY PA RI VT".split(),
    "Midwest": "IA IL IN KS MI MN MO ND NE OH SD WI".split(),
    "South": "AL AR DC DE FL GA KY LA MD MS NC OK SC TN TX VA WV".split(),
    "West": "AK AZ CA CO HI ID MT NM NV OR UT WA WY".split(),
}
REGIONS = tuple(STATES_BY_REGION)


def build_census_geography(spark: SparkSession) -> DataFrame:
    """Build the default geography dimension for releases that do not include a state table."""
    rows = ", ".join(
        f"('{state}', '{region}')"
        for region, states in STATES_BY_REGION.items()
        for state in states
    )
    return spark.sql(f"SELECT * FROM VALUES {rows} AS geography(state, region)")
