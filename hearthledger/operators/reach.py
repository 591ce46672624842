"""Approximate distinct counts of households and first-stage units per item, using HLL sketches."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.keys import key_hash
from hearthledger.functions.sql_text import sql_in
from hearthledger.operators.grouping import also_pooled
from hearthledger.schema import KEY

# 2^13 registers: at most 8 KB per sketch, with a standard error of about 1.2%.
SKETCH_BITS = 13


def build_reach_sketches(spend_df: DataFrame) -> DataFrame:
    """Build mergeable household and FSU sketches, plus an exact line count, per item and state."""
    return (
        spend_df.filter("item_code IS NOT NULL AND value_in_rs > 0")
        .select("item_code", "state", "fsu_serial_no", key_hash(KEY).alias("household"))
        .groupBy("item_code", "state")
        .agg(
            F.count("*").alias("spend_lines"),
            F.hll_sketch_agg("household", SKETCH_BITS).alias("household_sketch"),
            F.hll_sketch_agg("fsu_serial_no", SKETCH_BITS).alias("fsu_sketch"),
        )
    )


def estimate_reach_by_state(sketches_df: DataFrame) -> DataFrame:
    """Estimate reach per item and state. A null state marks the rollup across all states."""
    return _estimate_from_sketches(
        also_pooled(sketches_df, "state"), "item_code", "state"
    )


def estimate_reach_in_states(
    sketches_df: DataFrame, states: Iterable[int]
) -> DataFrame:
    """Estimate reach per item across the given states, without rescanning the spend lines."""
    return _estimate_from_sketches(
        sketches_df.filter(sql_in("state", states)), "item_code"
    )


def _estimate_from_sketches(sketches_df: DataFrame, *group_cols: str) -> DataFrame:
    return sketches_df.groupBy(*group_cols).agg(
        F.sum("spend_lines").alias("spend_lines"),
        F.hll_sketch_estimate(F.hll_union_agg("household_sketch")).alias("households"),
        F.hll_sketch_estimate(F.hll_union_agg("fsu_sketch")).alias("fsus"),
    )
