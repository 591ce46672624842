"""Frequent itemset mining on household food baskets.

Implements Apriori (Agrawal and Srikant, 1994) with bitmap-based support counting. Baskets are
packed into blocks of 64, with one 64-bit word per item, so counting an itemset in a block takes
a few bitwise ANDs. Once built, blocks are not shuffled again; only counts are. FP-growth would
instead send all baskets containing an item to a single task.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.operators.distribution import RURAL_OR_URBAN
from hearthledger.operators.grouping import union_tables
from hearthledger.schema import KEY
from hearthledger.sources.scratch import (
    collect_small,
    prepare_lookup,
    materialize,
    materialize_lookup,
)

CANDIDATES_PER_PASS = 100_000


def find_frequent_itemsets(food: DataFrame, min_support: float = 0.25) -> DataFrame:
    """Return every itemset consumed by at least `min_support` of a sector's households."""
    if not 0 < min_support <= 1:
        raise ValueError(
            f"The support must be above 0 and at most 1, not {min_support}"
        )
    numerator, denominator = (
        Fraction(min_support).limit_denominator(100_000).as_integer_ratio()
    )
    is_frequent = f"households * {denominator} >= baskets * {numerator}"

    # Item codes are deduplicated, so the code list bounds basket size even with duplicate rows.
    baskets = materialize(
        food.filter(
            f"{RURAL_OR_URBAN} AND item_code IS NOT NULL AND total_consumption_value_rs > 0"
        )
        .groupBy(*KEY)
        .agg(F.collect_set("item_code").alias("codes"))
        .selectExpr("sector", "codes", "monotonically_increasing_id() AS basket_no")
    )
    frequent_items = prepare_lookup(
        baskets.selectExpr("sector", "explode(codes) AS code")
        .groupBy("sector", "code")
        .agg(F.count("*").alias("households"))
        .join(baskets.groupBy("sector").agg(F.count("*").alias("baskets")), "sector")
        .filter(is_frequent)
    )
    item_codes = sorted({row.code for row in collect_small(frequent_items)})
    codes_sql = f"CAST(array({', '.join(map(str, item_codes))}) AS ARRAY<INT>)"

    # From here on, each item is encoded as its index in `item_codes`.
    singleton_sql = f"array(INT(array_position({codes_sql}, code)) - 1) AS places"
    itemsets_by_size = [
        frequent_items.selectExpr("sector", singleton_sql, "baskets", "households")
    ]
    if item_codes:
        blocks = materialize(_build_bitmap_blocks(baskets, item_codes))
        while not itemsets_by_size[-1].isEmpty():
            support_counts = _count_support(
                blocks,
                prepare_lookup(
                    _generate_candidates(itemsets_by_size[-1], len(itemsets_by_size))
                ),
                len(itemsets_by_size) + 1,
            )
            itemsets_by_size.append(
                materialize_lookup(support_counts.filter(is_frequent))
            )
    return union_tables(itemsets_by_size).selectExpr(
        "sector",
        f"array_join(transform(places, place -> STRING({codes_sql}[place])), ',') AS items",
        "size(places) AS item_count",
        "households",
        "households / baskets AS support",
    )


def _build_bitmap_blocks(baskets: DataFrame, item_codes: list[int]) -> DataFrame:
    """Build item bitmaps per sector and 64-basket block; bit b is set if basket b has the item."""
    bitmap_exprs = (
        f"bit_or(IF(array_contains(codes, {code}), own_bit, 0L))" for code in item_codes
    )
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        baskets.selectExpr(
            "*", "basket_no >> 6 AS block", "1L << INT(basket_no & 63) AS own_bit"
        )
        .groupBy("sector", "block")
        .agg(F.expr(f"array({', '.join(bitmap_exprs)}) AS words"))
        .repartition(num_partitions, "block")
        .drop("block")
    )


def _generate_candidates(frequent_itemsets: DataFrame, itemset_size: int) -> DataFrame:
    """Generate candidates of size `itemset_size + 1` by merging pairs of frequent itemsets that
    differ only in their last item."""
    later_items_sql = "slice(endings, no + 2, size(endings))"
    return (
        frequent_itemsets.groupBy(
            "sector",
            "baskets",
            F.expr(f"slice(places, 1, {itemset_size - 1}) AS start"),
        )
        .agg(F.expr(f"sort_array(collect_list(places[{itemset_size - 1}])) AS endings"))
        .selectExpr("*", "posexplode(endings) AS (no, ending)")
        .selectExpr("*", f"explode({later_items_sql}) AS added")
        .selectExpr(
            "sector", "concat(start, array(ending, added)) AS places", "baskets"
        )
    )


def _count_support(
    blocks: DataFrame, candidates: DataFrame, itemset_size: int
) -> DataFrame:
    """Count each candidate's support by joining it to the blocks that contain its last item.

    The join key has low cardinality, so candidates are always broadcast, one bounded batch per pass.
    """
    item_bitmaps = blocks.selectExpr("*", "posexplode(words) AS (last, word)").filter(
        "word != 0"
    )
    intersection_sql = " & ".join(
        ["word", *(f"words[places[{i}]]" for i in range(itemset_size - 1))]
    )
    num_batches = max(math.ceil(candidates.count() / CANDIDATES_PER_PASS), 1)
    keyed_candidates = candidates.selectExpr("*", f"places[{itemset_size - 1}] AS last")
    batches = (
        keyed_candidates.filter(f"pmod(hash(places), {num_batches}) = {i}")
        for i in range(num_batches)
    )
    return union_tables(
        item_bitmaps.join(F.broadcast(batch), ["sector", "last"])
        .groupBy("sector", "places", "baskets")
        .agg(F.expr(f"sum(bit_count({intersection_sql})) AS households"))
        for batch in batches
    )
