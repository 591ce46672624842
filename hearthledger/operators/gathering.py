"""Repartition a level by household so that several aggregations share one shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.schema import SHORT_KEY

# Number of rows of a level that one task can compare in memory.
ROWS_PER_TASK = 400_000
PARTITION_COLUMN = "_part"


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that keeps the cores busy and fits each partition in memory."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        math.ceil(rows / ROWS_PER_TASK),
        min(shuffle_partitions, spark.sparkContext.defaultParallelism),
    )


def repartition_by_household(rows: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    """Repartition by short key, salting skewed keys, and add the salt as `PARTITION_COLUMN`.

    Aggregations grouped by at least the short key and salt need no further shuffle. A household's
    rows stay adjacent, so their identifiers compress in the shuffle and in any table written later.
    The partition count scales with the row count. A short key too large for one task is salted
    with a hash of `salt_cols`; all other keys get a salt of 0. `rows` is read twice.
    """
    key_hash = F.xxhash64(*SHORT_KEY)
    key_counts = rows.groupBy(key_hash.alias("short_key")).agg(
        F.count("*").alias("size")
    )
    # Safe to collect: there are fewer skewed keys than partitions.
    row_count, skewed_keys = key_counts.selectExpr(
        "ifnull(sum(size), 0)",
        f"collect_list(IF(size > {ROWS_PER_TASK}, short_key, NULL))",
    ).first()
    num_partitions = estimate_num_partitions(rows.sparkSession, row_count)
    if not skewed_keys:
        return rows.repartition(num_partitions, *SHORT_KEY).withColumn(
            PARTITION_COLUMN, F.lit(0)
        )
    salt = F.when(
        key_hash.isin(skewed_keys),
        F.pmod(F.xxhash64(*salt_cols), F.lit(num_partitions)),
    ).otherwise(0)
    return rows.withColumn(PARTITION_COLUMN, salt).repartition(
        num_partitions, *SHORT_KEY, PARTITION_COLUMN
    )
