"""Bloom filter pre-filtering for joins, to avoid shuffling rows that cannot match."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key sets one bit in each 64-bit word of its block. The false positive rate is about 1%.
WORDS_PER_BLOCK, KEYS_PER_BLOCK = 8, 48
# Caps the filter at 32 MB. Beyond 25 million keys, each gets fewer bits and false positives rise.
MAX_BLOCKS = 2**19


def screen(
    rows: DataFrame, keys_df: DataFrame, join_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `keys_df` and definite non-matches.

    Matching is null-safe. Only a blocked Bloom filter of the keys is broadcast, and `rows` is not
    shuffled. Both inputs are read more than once, so they should be materialized.
    """
    num_blocks = min(max(math.ceil(keys_df.count() / KEYS_PER_BLOCK), 1), MAX_BLOCKS)
    dtypes = dict(rows.dtypes)
    digest = F.xxhash64(*(F.col(name).try_cast(dtypes[name]) for name in join_cols))
    hash_cols = {
        "_block": F.pmod("_digest", F.lit(num_blocks)),
        "_bits": F.xxhash64("_digest"),
    }
    bit_masks = {
        f"_word_{i}": f"shiftleft(1L, INT(shiftright(_bits, {6 * i}) & 63))"
        for i in range(WORDS_PER_BLOCK)
    }

    def with_hash_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("_digest", digest).withColumns(hash_cols)

    bloom_filter_df = (
        with_hash_columns(keys_df)
        # Repartition first; partial aggregation would shuffle every block from every task.
        .repartition("_block")
        .groupBy("_block")
        .agg(*(F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()))
    )
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in bit_masks.items()
    )
    might_match = F.expr(f"ifnull({all_bits_set}, false)")
    probed_df = with_hash_columns(rows).join(
        F.broadcast(bloom_filter_df), "_block", "left"
    )
    return probed_df.filter(might_match).select(*rows.columns), probed_df.filter(
        ~might_match
    ).select(*rows.columns)
