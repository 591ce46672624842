"""Exact quantiles for groups of any size.

Spark's `percentile` holds a whole group in one task, and the data is skewed: two sectors contain
nearly every row. This module refines a histogram instead, without sorting or shuffling raw values.
Each pass counts a group's rows per bucket and keeps only the buckets that contain a target rank,
called brackets. The next pass subdivides those, until every target rank falls on a bracket boundary
or among equal values, and so is known exactly. Two passes handle groups of up to about 20 million
rows, and each further pass about 16,000 times as many. Buckets also store their sums, so the mean
of values capped at a quantile needs no extra pass.
"""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.operators.joins import null_safe_join
from hearthledger.sources.scratch import prepare_lookup_with_flag

# Initial buckets have equal width on a log scale, which bounds their count for any doubles.
BUCKETS_PER_LOG_UNIT = 1024
BUCKETS_PER_BRACKET = 16384


def compute_exact_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with `group_cols`, `row_count` and a column per named fraction.

    Quantiles of the SQL expression `value` are unweighted and linearly interpolated at position
    (n - 1) * p. Missing values are ignored. The result is prepared for joining back to `rows`.
    """
    located_df = locate_quantiles(rows, group_cols, value, fractions.values())
    quantile_cols = (
        quantile(fraction).alias(name) for name, fraction in fractions.items()
    )
    return located_df.select(*group_cols, "row_count", *quantile_cols)


def locate_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    fractions: Iterable[float],
    copies: str = "1",
) -> DataFrame:
    """Return one row per group, from which `quantile` can evaluate any of the given fractions.

    The SQL expression `copies` gives each row's frequency weight, which must be at least 1.
    """
    if not group_cols:
        rows = rows.withColumn("_everyone", F.lit(0))
        group_cols = ["_everyone"]
    ranks = sorted(
        {rank for fraction in fractions for rank in _interpolation_sql(fraction)[:2]}
    )
    ranks_sql = f"array({', '.join(ranks)})"
    values_df = rows.selectExpr(
        *group_cols, f"CAST({value} AS DOUBLE) AS _value", f"{copies} AS _copies"
    )
    values_df = values_df.dropna(subset="_value")
    located_df, has_unresolved = _select_brackets(
        _build_initial_buckets(values_df, group_cols), group_cols, ranks_sql
    )
    while has_unresolved:
        located_df, has_unresolved = _select_brackets(
            _split_brackets(values_df, located_df, group_cols), group_cols, ranks_sql
        )
    return located_df


def quantile(fraction: float, ceiling: str | None = None) -> Column:
    """Return a quantile expression over the output of `locate_quantiles`.

    If a `ceiling` column is given, values are capped at it first. Capping preserves their order,
    so the same ranks apply to capped and uncapped values.
    """
    lower_rank, upper_rank, weight = _interpolation_sql(fraction)
    low = f"value_at[{lower_rank}]"
    high = f"value_at[{upper_rank}]"
    if ceiling:
        low = f"least({low}, {ceiling})"
        high = f"least({high}, {ceiling})"
    return F.expr(f"{low} + ({high} - {low}) * {weight}")


def capped_total(fraction: float) -> Column:
    """Return the sum of values capped at a quantile, using the output of `locate_quantiles`."""
    rank = _interpolation_sql(fraction)[0]
    bracket_sum_sql = (
        f"IF({rank} = b.last_rank, b.total, ({rank} - b.first_rank + 1) * b.low)"
    )
    uncapped_sum = F.expr(
        _bracket_lookup_sql(rank, f"b.total_below + {bracket_sum_sql}")
    )
    return uncapped_sum + F.expr(f"row_count - 1 - {rank}") * quantile(fraction)


def _bracket_lookup_sql(rank: str, expression: str) -> str:
    """Build SQL that evaluates `expression` on `b`, the bracket containing `rank`."""
    matching_brackets = (
        f"filter(brackets, b -> b.first_rank <= {rank} AND {rank} <= b.last_rank)"
    )
    return f"transform({matching_brackets}, b -> {expression})[0]"


def _interpolation_sql(fraction: float) -> tuple[str, str, str]:
    """Build SQL for the ranks around position (n - 1) * p and the weight of the upper rank.

    Integer arithmetic avoids floating-point error in positions such as 5 * 0.6. The fraction is
    exact to five decimal places.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A quantile must lie between 0 and 1, not {fraction}")
    numerator, denominator = (
        Fraction(fraction).limit_denominator(100_000).as_integer_ratio()
    )
    scaled_position = f"(row_count - 1) * {numerator}"
    return (
        f"({scaled_position} DIV {denominator})",
        f"(({scaled_position} + {denominator - 1}) DIV {denominator})",
        f"({scaled_position} % {denominator} / {denominator})",
    )


def _count_buckets(
    values_df: DataFrame, group_cols: Sequence[str], bucket: str
) -> DataFrame:
    sums = ("sum(_copies) AS size", "sum(_value * _copies) AS total")
    bounds = ("min(_value) AS low", "max(_value) AS high")
    return values_df.groupBy(*group_cols, F.expr(f"{bucket} AS _bucket")).agg(
        *map(F.expr, (*sums, *bounds))
    )


def _sum_lower_buckets_sql(column: str, partition_cols: Sequence[str]) -> str:
    window_frame = "ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"ifnull(sum({column}) OVER (PARTITION BY {', '.join(partition_cols)} {window_frame}), 0)"


def _build_initial_buckets(
    values_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    bucket = f"rint(sign(_value) * log1p(abs(_value)) * {BUCKETS_PER_LOG_UNIT})"
    return _count_buckets(values_df, group_cols, bucket).selectExpr(
        "*",
        f"{_sum_lower_buckets_sql('size', group_cols)} AS first_rank",
        f"{_sum_lower_buckets_sql('total', group_cols)} AS total_below",
        f"sum(size) OVER (PARTITION BY {', '.join(group_cols)}) AS row_count",
    )


def _split_brackets(
    values_df: DataFrame, located_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    fields = "start_rank, end_rank, low, high, total, start_total"
    brackets_df = located_df.selectExpr(
        *group_cols, "row_count", f"inline(brackets) AS ({fields})"
    )
    in_range_df = null_safe_join(values_df, brackets_df, group_cols).filter(
        "low <= _value AND _value <= high"
    )
    bucket = f"""IF(end_rank - start_rank < {BUCKETS_PER_BRACKET} OR low = high,
                    _value, rint((_value - low) / (high - low) * {BUCKETS_PER_BRACKET}))"""
    bracket_key = [*group_cols, "start_rank"]
    return (
        _count_buckets(in_range_df, [*bracket_key, "start_total", "row_count"], bucket)
        # Repartition so that the window and the later bracket aggregation share one shuffle.
        .repartition(*group_cols).selectExpr(
            "*",
            f"start_rank + {_sum_lower_buckets_sql('size', bracket_key)} AS first_rank",
            f"start_total + {_sum_lower_buckets_sql('total', bracket_key)} AS total_below",
        )
    )


def _select_brackets(
    buckets: DataFrame, group_cols: Sequence[str], ranks_sql: str
) -> tuple[DataFrame, bool]:
    """Return each group's `brackets` and `value_at` map, and whether any rank is unresolved."""
    bracket_sql = "struct(first_rank, first_rank + size - 1 last_rank, low, high, total, total_below)"
    value_sql = _bracket_lookup_sql("rank", "IF(rank = b.first_rank, b.low, b.high)")
    has_interior_rank = (
        "exists(ranks, rank -> b.first_rank < rank AND rank < b.last_rank)"
    )
    located_df = (
        buckets.filter(
            f"exists({ranks_sql}, rank -> first_rank <= rank AND rank < first_rank + size)"
        )
        .groupBy(*group_cols, "row_count")
        .agg(
            F.expr(f"collect_list({bracket_sql}) AS brackets"),
            F.expr(f"array_distinct({ranks_sql}) AS ranks"),
        )
        .selectExpr(
            "*",
            f"map_from_arrays(ranks, transform(ranks, rank -> {value_sql})) AS value_at",
            f"exists(brackets, b -> b.low < b.high AND {has_interior_rank}) AS unsettled",
        )
    )
    return prepare_lookup_with_flag(located_df, "unsettled")
