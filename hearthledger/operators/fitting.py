"""Fixed-point iterations over a table of cell totals, as in raking and price indices.

The cells are materialized once and never change. Each step is a single aggregation that returns a
factor for each value of one margin, such as each state. The next step takes those as literals.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.sql_text import literal
from hearthledger.operators.joins import null_safe_join
from hearthledger.sources.scratch import collect_small, create_local_df, materialize


class Factor(NamedTuple):
    """A column initialized to 1 and updated to sum(`numerator`) / sum(`denominator`) within `by`.

    Both terms are SQL expressions over the cells and the other factors. Sums skip nulls. A factor
    is null where either sum has no non-null inputs or the denominator is 0.
    """

    name: str
    by: Sequence[str]
    numerator: str
    denominator: str


def fit_factors(
    cells: DataFrame, factors: Sequence[Factor], max_iterations: int
) -> DataFrame:
    """Add a fitted column per factor, iterating until convergence or `max_iterations` passes."""
    cells = _index_margins(materialize(cells), factors)
    factor_values = {}
    factor_exprs = {factor.name: F.lit(1.0) for factor in factors}
    for _ in range(max_iterations):
        previous_values = dict(factor_values)
        for name, _, numerator, denominator in factors:
            ratio = F.expr(f"try_divide(sum({numerator}), sum({denominator}))")
            margin_ratios = (
                cells.withColumns(factor_exprs).groupBy(f"{name}_no").agg(ratio)
            )
            factor_values[name] = [
                value for _, value in sorted(margin_ratios.collect())
            ]
            factor_exprs[name] = _lookup_by_index(factor_values[name], f"{name}_no")
        if factor_values == previous_values:
            break
    return cells.withColumns(factor_exprs).drop(
        *(f"{name}_no" for name in factor_exprs)
    )


def _index_margins(cells: DataFrame, factors: Sequence[Factor]) -> DataFrame:
    """Index each margin's distinct values from 0, checking that they are few enough to collect."""
    indexed = cells
    for name, group_cols, *_ in factors:
        margin = cells.select(*group_cols).distinct()
        index_lookup = [
            (*codes, idx) for idx, codes in enumerate(collect_small(margin))
        ]
        schema = margin.withColumn(f"{name}_no", F.lit(0)).schema
        index_lookup = F.broadcast(
            create_local_df(cells.sparkSession, index_lookup, schema)
        )
        indexed = null_safe_join(indexed, index_lookup, group_cols)
    return materialize(indexed)


def _lookup_by_index(values: Sequence[float | None], index_col: str) -> Column:
    values_sql = ", ".join(
        "NULL" if value is None else literal(value) for value in values
    )
    return F.expr(f"CAST(array({values_sql}) AS ARRAY<DOUBLE>)[{index_col}]")
