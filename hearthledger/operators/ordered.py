"""Ordered window functions over groups too large for one task.

A window partitioned by sector would send half the survey through one task. Instead, rows are
split into range partitions of roughly equal size and the window runs within each one. A small
lookup table with one row per group and partition carries values across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import alias_columns
from hearthledger.operators.joins import null_safe_join
from hearthledger.sources.scratch import prepare_lookup, materialize


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `<name>_before` (sum of the group's preceding rows) and `<name>_total` per value column.

    `order_cols` must be unique within a group. Aggregate ties first, which also prevents a very
    common value from skewing a partition.
    """
    partitioned = _materialize_range_partitions(df, group_cols, order_cols)
    group_window = Window.partitionBy(*group_cols)
    prior_partitions = _preceding_rows_window(group_cols, ["_slice"])
    prior_rows = _preceding_rows_window([*group_cols, "_slice"], order_cols)
    zero = F.lit(0)
    partition_offsets = prepare_lookup(
        partitioned.groupBy(*group_cols, "_slice")
        .agg(*alias_columns({name: F.sum(name) for name in value_cols}))
        .select(
            *group_cols,
            "_slice",
            *(
                F.ifnull(F.sum(name).over(prior_partitions), zero).alias(
                    f"{name}_before"
                )
                for name in value_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in value_cols
            ),
        )
    )
    running_totals = {
        f"{name}_before": F.col(f"{name}_before")
        + F.ifnull(F.sum(name).over(prior_rows), zero)
        for name in value_cols
    }
    return (
        null_safe_join(partitioned, partition_offsets, [*group_cols, "_slice"])
        .withColumns(running_totals)
        .drop("_slice")
    )


def with_row_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based `position` within its group, and the `group_size`."""
    running_counts = with_running_totals(
        df.withColumn("_rows", F.lit(1)), group_cols, order_cols, ["_rows"]
    )
    renames = {"_rows_before": "position", "_rows_total": "group_size"}
    return running_counts.withColumnsRenamed(renames).drop("_rows")


def with_nearest_marked_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, is_marked: str
) -> DataFrame:
    """Add `mark_below` and `mark_above`: the nearest values on each side where `is_marked` holds.

    `value_col` must be unique within a group. A marked row gets its own value in both columns.
    """
    partitioned = _materialize_range_partitions(
        df.withColumn("_mark", F.expr(f"IF({is_marked}, {value_col}, NULL)")),
        group_cols,
        [value_col],
    )
    partition_key = [*group_cols, "_slice"]
    boundary_marks = prepare_lookup(
        partitioned.groupBy(*partition_key)
        .agg(F.min("_mark").alias("lowest"), F.max("_mark").alias("highest"))
        .select(
            *partition_key,
            F.max("highest")
            .over(_preceding_rows_window(group_cols, ["_slice"]))
            .alias("mark_below"),
            F.min("lowest")
            .over(_preceding_rows_window(group_cols, [F.desc("_slice")]))
            .alias("mark_above"),
        )
    )
    local_below = F.max("_mark").over(
        _preceding_rows_window(partition_key, [value_col])
    )
    local_above = F.min("_mark").over(
        _preceding_rows_window(partition_key, [F.desc(value_col)])
    )
    nearest_marks = {
        "mark_below": F.coalesce("_mark", local_below, "mark_below"),
        "mark_above": F.coalesce("_mark", local_above, "mark_above"),
    }
    return (
        null_safe_join(partitioned, boundary_marks, partition_key)
        .withColumns(nearest_marks)
        .drop("_slice", "_mark")
    )


def with_successor(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `successor`: a struct of the `order_cols` of the group's next row, or null if none.

    The lookup holds only the first row of each partition, so this also scales to many groups.
    """
    sort_key = F.struct(
        F.struct(*group_cols).alias("group"), F.struct(*order_cols).alias("position")
    )
    partitioned = _materialize_range_partitions(df, group_cols, order_cols).withColumn(
        "_place", sort_key
    )
    next_partition_starts = prepare_lookup(
        partitioned.groupBy("_slice")
        .agg(F.min("_place").alias("first"))
        .select("_slice", F.lead("first").over(Window.orderBy("_slice")).alias("_next"))
    )
    local_next = F.lead("_place").over(Window.partitionBy("_slice").orderBy("_place"))
    return (
        partitioned.join(next_partition_starts, "_slice")
        .withColumn("_next", F.coalesce(local_next, "_next"))
        .selectExpr(
            *df.columns,
            "IF(_next.group = _place.group, _next.position, NULL) successor",
        )
    )


def _materialize_range_partitions(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add the partition ID as `_slice`.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols)
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id()))


def _preceding_rows_window(
    partition_cols: Sequence[str], order_cols: Sequence
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
