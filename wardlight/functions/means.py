"""Mean aggregates that support roll-ups and are deterministic regardless of partitioning.

Floating-point sums depend on summation order, which can break a ranking tie or change a rounded
result. Each mean is therefore stored as an exact sum and a count, and divided only at the end.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, signum, stddev_samp, try_divide

# Values are scaled to fixed-point integers whose high and low bits are summed separately. This is
# as exact as a decimal sum, and Spark aggregates it about a third faster.
_SCALE_FACTOR = 10_000
_LOW_BITS = 14

_QUOTIENT_TYPE = "decimal(30,20)"
# A quotient's last decimal places contain rounding error, so comparisons and rounding ignore them.
_RELIABLE_DECIMALS = 18


@dataclass(frozen=True)
class Mean:
    """A mean of scores or integers, stored in `<name>_high`, `<name>_low` and `<name>_count`."""

    name: str

    @property
    def count(self) -> str:
        return f"{self.name}_count"

    def of(self, column: str, weight: str = "1") -> list[Column]:
        """Return the partial sum and count aggregates for a column's non-null values.

        `weight` is a SQL expression for each row's frequency weight; null excludes the row.
        """
        scaled = f"bigint(rint(double({column}) * {_SCALE_FACTOR}))"
        return [
            expr(f"sum(({scaled} >> {_LOW_BITS}) * {weight}) AS {self.name}_high"),
            expr(
                f"sum(({scaled} & {(1 << _LOW_BITS) - 1}) * {weight}) AS {self.name}_low"
            ),
            expr(f"nvl(sum(nvl2({column}, {weight}, NULL)), 0) AS {self.count}"),
        ]

    def rolled_up(self) -> list[Column]:
        """Return aggregates that merge sums and counts across groups, counting each value once."""
        columns = (f"{self.name}_high", f"{self.name}_low", self.count)
        return [expr(f"sum({column}) AS {column}") for column in columns]

    def exact(self) -> Column:
        """Return the mean to 20 decimals for ranking, comparing and rounding; null if empty."""
        # Limit the dividend's precision: its integer digits reduce the quotient's scale in Spark.
        dividend = f"CAST({self._units('BD')} * {1 / _SCALE_FACTOR} AS decimal(22,4))"
        return expr(f"CAST(try_divide({dividend}, {self.count}) AS {_QUOTIENT_TYPE})")

    def value(self) -> Column:
        """Return the mean as a double aliased to `name`. Equal fractions give the same double."""
        return expr(
            f"try_divide({self._units('D')}, {self.count} * {_SCALE_FACTOR}D) AS {self.name}"
        )

    def _units(self, literal_suffix: str) -> str:
        return (
            f"({self.name}_high * {1 << _LOW_BITS}{literal_suffix} + {self.name}_low)"
        )


def exact_mean(value: Column | str) -> Column:
    """Aggregate a decimal column to its decimal mean. Use when no roll-up is needed."""
    return try_divide(F.sum(value), F.count(value)).cast(_QUOTIENT_TYPE)


def round_two_places(value: Column | str) -> Column:
    """Round an exact mean or a difference of means to two decimals (HALF_UP), as a double."""
    return F.round(F.round(value, _RELIABLE_DECIMALS), 2).cast("double")


def compare_means(left: Column, right: Column) -> Column:
    """Return the sign (1, 0 or -1) of `left - right` for exact means; null if either is null."""
    return signum(F.round(left - right, _RELIABLE_DECIMALS))


def stable_stddev(value: Column | str) -> Column:
    """Return a sample standard deviation aggregate that is exactly 0 for constant values."""
    return stddev_samp(value) * (F.min(value) < F.max(value)).cast("int")


def sum_or_zero(count: Column | str) -> Column:
    """Sum counts, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(count), lit(0))
