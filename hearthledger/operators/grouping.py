"""Helpers for rollup groups, grand totals and unions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import sum_or_zero


def also_pooled(rows: DataFrame, column: str) -> DataFrame:
    """Duplicate each row with `column` set to null, so grouping also yields a rollup group."""
    return rows.withColumn(column, F.expr(f"explode(array({column}, NULL))"))


def union_waves(earlier: DataFrame, later: DataFrame, *exprs: str) -> DataFrame:
    """Select SQL expressions from two survey waves and union them with an `is_later` flag."""
    earlier_flagged = earlier.selectExpr(*exprs, "false AS is_later")
    return earlier_flagged.union(later.selectExpr(*exprs, "true AS is_later"))


def with_grand_total(subtotals: DataFrame, *label_cols: str) -> DataFrame:
    """Append a row with null `label_cols` that sums every other column, even for empty input."""
    value_cols = [name for name in subtotals.columns if name not in label_cols]
    grand_total = subtotals.agg(*(sum_or_zero(name).alias(name) for name in value_cols))
    return subtotals.unionByName(grand_total, allowMissingColumns=True)


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
