"""Aggregates for weighted survey data. All support map-side partial aggregation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `agg` or `select`."""
    return [column.alias(name) for name, column in columns.items()]


def stable_sum(value: str) -> Column:
    """Sum a monetary SQL expression independently of row order.

    Each value is split into a multiple of 2^-20 and a remainder. At household scale, both parts
    sum without rounding error. Identical households therefore get bit-identical totals regardless
    of partitioning or batching, which preserves ties at quintile boundaries.
    """
    quantized = f"rint(({value}) * {2**20}D) * {2**-20!r}D"
    return F.expr(f"sum({quantized}) + sum(({value}) - {quantized})")


def sum_or_zero(value: str) -> Column:
    """Sum a SQL expression, returning 0 if there are no non-null values."""
    return F.expr(f"coalesce(sum({value}), 0)")


def weighted_mean(value: str = "mpce", weight: str = "final_weight") -> Column:
    """Compute the mean of one SQL expression weighted by another.

    Rows with a null value or weight are ignored. The result is null if the weights sum to 0.
    """
    return F.expr(
        f"try_divide(sum(({value}) * ({weight})), sum(IF(({value}) IS NULL, NULL, {weight})))"
    )


def weighted_pct(condition: str, weight: str = "final_weight") -> Column:
    """Compute the weighted percentage of rows that satisfy a SQL condition."""
    return weighted_mean(f"IF({condition}, 100, 0)", weight)


def single_distinct_value(column: str) -> Column:
    """Return a group's only distinct non-null value, or null if it has none or several."""
    return F.expr(f"IF(min({column}) = max({column}), min({column}), NULL)")


def stabilize_mean(mean: Column, column: str = "mpce") -> Column:
    """Replace a non-null mean with the exact value of `column` when all its values are equal.

    Capping produces many equal values, and floating-point error must not break ties in rankings.
    """
    return F.when(F.isnotnull(mean), F.coalesce(single_distinct_value(column), mean))
