"""DataFrame utilities shared by the corpus operators."""

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.sources.scratch import create_local_df

# Only the most frequent join keys are salted. Any other key has under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 100


def select_document_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, dropping null IDs and filling null text with ''."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text, *extra_cols).filter(
        "doc_id IS NOT NULL"
    )


def select_document_bytes(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Like `select_document_texts`, but with `text` cast to UTF-8 bytes."""
    return select_document_texts(docs, *extra_cols).withColumn(
        "text", F.col("text").cast("binary")
    )


def ascii_lower(text: str | Column) -> Column:
    """Lowercase only A-Z, so that results do not depend on the Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def get_partition_count(spark: SparkSession, total_size: int, target_size: int) -> int:
    """Return a partition count that caps each at about `target_size`, with at least one per core."""
    return max(
        math.ceil(total_size / target_size), spark.sparkContext.defaultParallelism
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join that tolerates arbitrary key skew in `left`.

    Hot keys are salted with a hash of `salt_cols` to spread them across tasks, and their few rows
    in `right` are replicated for each salt. `left` is read twice and should be materialized, unless
    `counted` supplies another DataFrame from which to compute the key frequencies.
    """
    spark = left.sparkSession
    key_hash = F.xxhash64(*on)
    max_salts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        (left if counted is None else counted)
        .groupBy(key_hash.alias("_key"))
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), "_key")
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return left.join(right.hint("merge"), list(on), how)
    salts_per_key = [
        (key, min(math.ceil(count / ROWS_PER_SALT), max_salts))
        for key, count in hot_keys
    ]
    salts_per_key = F.broadcast(
        create_local_df(spark, salts_per_key, "_key long, _salts long")
    )
    salt_count = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key", key_hash).join(
            salts_per_key, "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts")

    salted_left = add_salt(left, F.pmod(F.xxhash64(*salt_cols), salt_count))
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), salt_count - 1)))
    return salted_left.join(replicated_right.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
