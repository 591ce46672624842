"""Join helpers for nullable and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import sum_or_zero
from hearthledger.schema import KEY
from hearthledger.sources.scratch import prepare_lookup, materialize


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe key equality.

    Most households have a null sub-division number, so a standard join would drop them. When
    `right` has one row per key, adaptive query execution (AQE) handles skewed keys in `left`.

    Spark would shuffle and sort by two expressions per null-safe column. Joining on a single hash
    of the key takes half the time; matches are then verified column by column.
    """
    right_key_names = {name: f"_right_{name}" for name in on}
    left_types = dict(left.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast({name} AS {left_types[name]})' for name in on)})"
    left = left.selectExpr("*", f"{key_hash} AS _hash")
    right = right.selectExpr("*", f"{key_hash} AS _right_hash").withColumnsRenamed(
        right_key_names
    )
    # `least` acts as an AND from which the planner does not extract equi-join keys.
    keys_match = f"least(true, {', '.join(f'{name} <=> {right_key_names[name]}' for name in on)})"
    joined = left.join(right, F.expr(f"_hash = _right_hash AND {keys_match}"), how)
    return joined.drop("_hash", "_right_hash", *right_key_names.values())


def join_household_details(households: DataFrame, details: DataFrame) -> DataFrame:
    """Left join households to `details`, which must have at most one row per household key.

    Both sides grow with the survey. The planner estimates sizes from the files, where keys
    compress about 50x, so without the merge hint it would broadcast millions of households.
    """
    return null_safe_join(households, details.hint("merge"), KEY, "left")


def with_household_columns(
    lines: DataFrame, households: DataFrame, *columns: str
) -> DataFrame:
    """Join the household's `columns`, `weight` and `listings` count onto a level's rows.

    Duplicate household listings are aggregated first. This preserves sums and prevents join
    fan-out when both sides have duplicate keys. Neither side is broadcast.
    """
    household_totals = households.groupBy(*KEY, *columns).agg(
        F.count("*").alias("listings"), sum_or_zero("final_weight").alias("weight")
    )
    return null_safe_join(lines, household_totals.hint("merge"), KEY)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], rows_per_block: int = 200
) -> DataFrame:
    """Perform an inner join, salting skewed keys to spread their matches across tasks.

    AQE only sees input sizes, so it misses skew caused by join fan-out. Rows of a key that is
    skewed on either side are salted into blocks, and each pair of left and right blocks is joined
    independently. Both inputs are read more than once, so callers should materialize them.
    """
    on = list(on)
    keys = left.selectExpr(*on, "true AS _is_left").union(
        right.selectExpr(*on, "false")
    )
    block_counts = (
        F.expr(
            f"greatest(ceil(count_if({is_side}) / {rows_per_block}), 1) AS {side}_blocks"
        )
        for side, is_side in (("_left", "_is_left"), ("_right", "NOT _is_left"))
    )
    skewed_keys = prepare_lookup(
        keys.groupBy(*on).agg(*block_counts).filter("_left_blocks + _right_blocks > 2")
    )
    if skewed_keys.isEmpty():
        return left.join(right, on)

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salt = F.expr(f"monotonically_increasing_id() % {salt_col}_blocks")
        # Materialize the salts: they are nondeterministic and could change on a task retry.
        salted = materialize(df.join(skewed_keys, on).withColumn(salt_col, salt))
        other_salts = F.expr(f"explode(sequence(0L, {other_salt_col}_blocks - 1))")
        return salted.withColumn(other_salt_col, other_salts).drop(
            "_left_blocks", "_right_blocks"
        )

    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_key = [*on, "_left", "_right"]
    salted_left = salt_and_replicate(left, "_left", "_right")
    salted_right = salt_and_replicate(right, "_right", "_left")
    skewed_matches = salted_left.repartition(num_partitions, *salted_key).join(
        salted_right.hint("merge"), salted_key
    )
    unskewed_left, unskewed_right = (
        df.join(skewed_keys, on, "left_anti") for df in (left, right)
    )
    return unskewed_left.join(unskewed_right, on).unionByName(
        skewed_matches.drop("_left", "_right")
    )
