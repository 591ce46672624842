"""Exact medians for high-cardinality group keys with skewed group sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.operators.joins import null_safe_join
from hearthledger.operators.quantiles import compute_exact_quantiles
from hearthledger.sources.scratch import materialize_lookup

# Maximum group size to process in a single task.
ROWS_IN_TASK = 5000


def compute_group_medians(
    rows: DataFrame, group_cols: Sequence[str], value: str
) -> DataFrame:
    """Compute each group's `row_count` and `median` of a non-null column; group keys may be null.

    Small groups, such as villages, are sorted within a single task. Large groups are handled
    separately by `compute_exact_quantiles`. `rows` is read several times.
    """
    group_sizes = rows.groupBy(*group_cols).count()
    skewed_keys = materialize_lookup(
        group_sizes.filter(F.col("count") > ROWS_IN_TASK).drop("count")
    )
    large_groups, small_groups = (
        null_safe_join(rows, skewed_keys, group_cols, how)
        for how in ("left_semi", "left_anti")
    )
    return (
        small_groups.groupBy(*group_cols)
        .agg(F.count("*").alias("row_count"), F.median(value).alias("median"))
        .unionByName(
            compute_exact_quantiles(large_groups, group_cols, value, {"median": 0.5})
        )
    )
