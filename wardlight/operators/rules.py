"""Row validation with named rules.

A rule is a condition that is true when a row fails it. A null condition counts as a pass, so every
row is returned by exactly one of `filter_valid_rows` and `filter_invalid_rows`.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, lit, when

Rules = Mapping[str, Column]


def any_rule_failed(rules: Rules) -> Column:
    """Return whether a row fails at least one rule; never null."""
    return coalesce(reduce(operator.or_, rules.values()), lit(False))


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(~any_rule_failed(rules))


def failed_rule_names(rules: Rules) -> Column:
    """Return the names of all the rules that a row fails, in rule order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )


def filter_invalid_rows(df: DataFrame, rules: Rules, output_col: str) -> DataFrame:
    """Return the rows that fail any rule, with their `failed_rule_names` in `output_col`."""
    return df.filter(any_rule_failed(rules)).withColumn(
        output_col, failed_rule_names(rules)
    )
