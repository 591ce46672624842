"""Exact set similarity join for the pairs left unresolved by the LSH Forest (Xiao et al., 2008).

Each document is represented by its symmetric difference D from a base set shared with its
candidates. The base may be empty. For a cluster of near duplicates it is their majority shingles,
so D contains only the edits. At a threshold of p / q, two documents match if and only if

    2 (p + q) |D(x) & D(y)| >= need(x) + need(y),  where need(x) = (p + q) |D(x)| - (q - p) |x|.

Each difference is sorted by document frequency, rarest first, and only a short prefix is added to
the inverted index (prefix filtering). A posting's `room` is the most its remaining shingles could
contribute beyond its own `need`, so two postings can match only if each one's `room` is at least
the other's `need`. Pairs are shuffled as ids, and sets are fetched only for those that pass.

Each posting list's pivot is first compared with all its other postings, which merges most
components in linear time. Postings still in different components are then compared exhaustively.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.llm.arrays import (
    columns,
    extend_hashes,
    run_start_mask,
    lengths_to_offsets,
)
from hearthledger.llm.components import update_components, with_components
from hearthledger.llm.frames import get_partition_count, salted_join
from hearthledger.operators.joins import many_to_many_join
from hearthledger.sources.scratch import materialize

SHINGLES_PER_CHUNK = 500_000
# Bitmap size in 64-bit words. Each shingle flips one bit, so the Hamming distance between two
# bitmaps is a lower bound on the size of the sets' symmetric difference.
PARITY_WORDS = 8
ID_COLUMNS = ("doc_id", "within", "circle", "component")
ID_SCHEMA = "doc_id long, within boolean, circle long, component long"
ENTRY_SCHEMA = f"{ID_SCHEMA}, n_shingles long, difference array<long>"
SHINGLE_STATS_SCHEMA = (
    "chunk long, shingle long, holders long, list long, low long, high long"
)
POSTING_SCHEMA = (
    f"{ID_SCHEMA}, list long, need long, room long, slack long, parity array<long>"
)
# Documents on the same join side do not need to be compared.
JOIN_SIDE_SQL = "IF(within, component, circle)"

Shingler = Callable[[pa.Array], Iterator[np.ndarray]]


def complete_components(
    components: DataFrame, members: DataFrame, shingler: Shingler, threshold: Fraction
) -> DataFrame:
    """Update the (node, component) rows by merging components connected by a match in `members`.

    `members` has `doc_id`, `text`, `circle`, `component`, `within` and `base`. Rows flagged `within`
    are compared with other components in their cluster (`circle`), and the rest with other clusters.
    """
    entries = materialize(
        members.mapInArrow(
            partial(_compute_set_differences, shingler=shingler), ENTRY_SCHEMA
        )
    )
    candidate_postings = materialize(
        _with_pivots(materialize(_build_postings(entries, threshold)))
    )
    if candidate_postings.isEmpty():
        return components
    pivot_pairs = candidate_postings.select(
        F.struct("*").alias("one"), F.col("pivot").alias("other")
    )
    components = update_components(
        components, _confirmed(pivot_pairs, entries, threshold)
    )

    # The pivot comparisons fully resolve the cluster-wide posting lists; see `_build_postings`.
    postings = with_components(
        candidate_postings.filter("room > -need").drop("pivot", "component"), components
    )
    unresolved = materialize(
        _with_cores(materialize(postings.withColumn("side", F.expr(JOIN_SIDE_SQL))))
    )
    if unresolved.isEmpty():
        return components
    return update_components(
        components,
        _confirmed(_generate_remaining_pairs(unresolved), entries, threshold),
    )


def _compute_set_differences(
    batches: Iterator[pa.RecordBatch], shingler: Shingler
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sizes, differences = [], []
        cluster_info = zip(*columns(batch, "within", "circle", "base"))
        for shingles, (within_cluster, cluster_id, base) in zip(
            shingler(batch["text"]), cluster_info
        ):
            sizes.append(len(shingles))
            if within_cluster:
                edits = np.setxor1d(
                    shingles, np.frombuffer(base or b"", np.uint64), True
                )
                shingles = extend_hashes(edits, cluster_id.view(np.uint64))
            differences.append(shingles.view(np.int64))
        arrays = [*batch.select(ID_COLUMNS).columns, sizes, pa.array(differences)]
        yield pa.record_batch(arrays, [*ID_COLUMNS, "n_shingles", "difference"])


def _build_postings(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index of the entries' prefixes, pre-aggregating shingle stats per chunk.

    Near duplicates can match even with disjoint differences if their `need` values sum to at most
    0. To cover that case, each cluster gets an extra posting list containing all its members.
    """
    total_size = entries.agg(F.sum(F.size("difference") + 1)).first()[0] or 0
    num_chunks = get_partition_count(
        entries.sparkSession, total_size, SHINGLES_PER_CHUNK
    )
    chunked = entries.withColumns(
        {
            "side": F.expr(JOIN_SIDE_SQL),
            "chunk": F.pmod(F.xxhash64("doc_id"), F.lit(num_chunks)),
        }
    ).groupBy("chunk")
    shingle_window = Window.partitionBy("shingle")
    shared_shingles = (
        chunked.applyInArrow(_compute_shingle_stats, SHINGLE_STATS_SCHEMA)
        .select(
            "chunk",
            "shingle",
            F.sum("holders").over(shingle_window).alias("holders"),
            F.bit_xor("list").over(shingle_window).alias("list"),
            (
                F.min("low").over(shingle_window) < F.max("high").over(shingle_window)
            ).alias("two_sides"),
        )
        .filter("two_sides")
    )

    def build_chunk_postings(
        chunk_entries: pa.Table, shingle_stats: pa.Table
    ) -> pa.Table:
        return _build_prefix_postings(chunk_entries, shingle_stats, threshold)

    need = _need(F.size("difference").cast("long"), F.col("n_shingles"), threshold)
    cluster_postings = entries.filter("within").select(
        *ID_COLUMNS,
        F.xxhash64("circle").alias("list"),
        need.alias("need"),
        (-need).alias("room"),
    )
    prefix_postings = chunked.cogroup(shared_shingles.groupBy("chunk")).applyInArrow(
        build_chunk_postings, POSTING_SCHEMA
    )
    postings = prefix_postings.unionByName(cluster_postings, allowMissingColumns=True)
    return postings.withColumn("side", F.expr(JOIN_SIDE_SQL))


def _need[Number](difference_size: Number, size: Number, threshold: Fraction) -> Number:
    p, q = threshold.as_integer_ratio()
    return (p + q) * difference_size - (q - p) * size


def _flatten_differences(
    entries: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the length of each entry's difference, and the row index and value of each shingle."""
    differences = entries["difference"].combine_chunks()
    lengths = differences.value_lengths().to_numpy().astype(np.int64)
    return (
        lengths,
        np.repeat(np.arange(len(lengths)), lengths),
        differences.flatten().to_numpy(),
    )


def _compute_shingle_stats(entries: pa.Table) -> pa.Table:
    """Compute the document frequency and min/max join side of each distinct shingle in a chunk.

    The posting list id (`list`) is a hash of the documents containing the shingle, so shingles from
    the same passage share a posting list.
    """
    _, rows, shingles = _flatten_differences(entries)
    order = shingles.argsort()
    rows, shingles = rows[order], shingles[order]
    starts = np.flatnonzero(run_start_mask(shingles))
    doc_ids, within_cluster, sides = columns(entries, "doc_id", "within", "side")
    entry_hashes = extend_hashes(
        doc_ids.view(np.uint64), within_cluster + np.uint64(1)
    ).view(np.int64)
    return pa.table(
        {
            "chunk": pa.repeat(entries["chunk"][0], len(starts)),
            "shingle": shingles[starts],
            "holders": np.diff(starts, append=len(rows)),
            "list": np.bitwise_xor.reduceat(entry_hashes[rows], starts),
            "low": np.minimum.reduceat(sides[rows], starts),
            "high": np.maximum.reduceat(sides[rows], starts),
        }
    )


def _build_prefix_postings(
    entries: pa.Table, shingle_stats: pa.Table, threshold: Fraction
) -> pa.Table:
    """Build a chunk's postings. Shingles on only one join side rank rarest and are not indexed."""
    p, q = threshold.as_integer_ratio()
    lengths, rows, shingles = _flatten_differences(entries)
    shared_shingles, doc_freqs, list_ids = columns(
        shingle_stats.sort_by("shingle"), "shingle", "holders", "list"
    )
    is_shared = np.isin(shingles, shared_shingles)
    rows, shingle_indices = rows[is_shared], shared_shingles.searchsorted(
        shingles[is_shared]
    )
    order = np.lexsort((list_ids[shingle_indices], doc_freqs[shingle_indices], rows))
    rows, shingle_indices = rows[order], shingle_indices[order]
    shared_counts = np.bincount(rows, minlength=len(entries))
    remaining = lengths_to_offsets(shared_counts)[rows + 1] - np.arange(len(rows))

    sizes, within_cluster = columns(entries, "n_shingles", "within")
    # Each skipped shingle either shrinks the intersection or grows the union.
    max_skipped = (q - p) * sizes // np.where(within_cluster, p, q)
    is_indexed = run_start_mask(rows, list_ids[shingle_indices]) & (
        (lengths - max_skipped)[rows] <= remaining
    )
    word_indices, bit_indices = np.divmod(
        shared_shingles[shingle_indices] % (64 * PARITY_WORDS), 64
    )
    parity = np.zeros((len(entries), PARITY_WORDS), np.int64)
    np.bitwise_xor.at(parity, (rows, word_indices), 1 << bit_indices)

    rows, needs = rows[is_indexed], _need(lengths, sizes, threshold)
    parity_offsets = np.arange(len(rows) + 1) * PARITY_WORDS
    return pa.table(
        {
            **{name: entries[name].take(rows) for name in ID_COLUMNS},
            "list": list_ids[shingle_indices[is_indexed]],
            "need": needs[rows],
            "room": 2 * (p + q) * remaining[is_indexed] - needs[rows],
            "slack": -_need(lengths - shared_counts, sizes, threshold)[rows],
            "parity": pa.ListArray.from_arrays(parity_offsets, parity[rows].ravel()),
        }
    )


def _with_pivots(postings: DataFrame) -> DataFrame:
    """Add each list's lowest-`need` posting as `pivot`, and drop postings with too little `room`."""
    pivot_key = F.struct(
        "need", (-F.col("room")).alias("lack"), *postings.drop("need").columns
    )
    pivots = (
        postings.groupBy("list")
        .agg(
            F.min(pivot_key).alias("pivot"),
            F.expr("min(side) < max(side) AS two_sides"),
        )
        .filter("two_sides")
        .drop("two_sides")
    )
    return salted_join(postings, pivots, ["list"], ["doc_id"]).filter(
        "room >= pivot.need"
    )


def _with_cores(postings: DataFrame) -> DataFrame:
    """Keep lists spanning several sides and components, flagging each largest side as `in_core`."""
    largest_sides = (
        postings.groupBy("list", "side")
        .agg(
            *map(
                F.expr,
                ("count(*) AS size", "min(component) AS low", "max(component) AS high"),
            )
        )
        .groupBy("list")
        .agg(
            F.expr("max(struct(size, side)).side AS core"),
            F.expr("count(*) > 1 AND min(low) < max(high) AS divided"),
        )
        .filter("divided")
    )
    joined = salted_join(postings, largest_sides, ["list"], ["doc_id"])
    return joined.selectExpr(*postings.columns, "side = core AS in_core")


def _generate_remaining_pairs(postings: DataFrame) -> DataFrame:
    """Self-join each posting list into (`one`, `other`) pairs, unless both are `in_core`.

    Long lists are joined in tiles. `other` is the posting with the smaller `need`, so it must
    satisfy `room >= need`, which filters out most postings.
    """
    left = postings.selectExpr(
        "list",
        "explode(IF(in_core, array(false), array(false, true))) AS lane",
        "struct(*) AS one",
    )
    right = postings.filter("room >= need").selectExpr(
        "list", "in_core AS lane", "struct(*) AS other"
    )
    return many_to_many_join(left, right, ["list", "lane"]).filter(
        "other.need < one.need OR other.need = one.need AND other.doc_id < one.doc_id"
    )


def _passes_candidate_filters(threshold: Fraction) -> Column:
    """Build a predicate applying the length, positional and bitmap filters to `one` and `other`."""
    popcounts = (
        f"bit_count(one.parity[{i}] ^ other.parity[{i}])" for i in range(PARITY_WORDS)
    )
    scaled_hamming = f"{sum(threshold.as_integer_ratio())}L * ({' + '.join(popcounts)})"
    return F.expr(f"""one.side <> other.side AND one.component <> other.component
            AND one.room >= other.need AND other.room >= one.need
            AND ifnull({scaled_hamming} <= one.slack + other.slack, true)""")


def _confirmed(
    candidates: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify candidate pairs against their full sets and return matches as (node, other) edges."""
    pairs = materialize(
        candidates.filter(_passes_candidate_filters(threshold))
        .selectExpr("one.doc_id AS node", "other.doc_id AS other", "one.within")
        .distinct()
    )
    if pairs.isEmpty():
        return pairs.drop("within")
    need = _need(F.size("difference").cast("long"), F.col("n_shingles"), threshold)
    joined = pairs
    for id_col, partner_col in (("node", "other"), ("other", "node")):
        lookup = entries.select("doc_id", "within", "difference", need)
        lookup = lookup.toDF(id_col, "within", f"{id_col}_difference", f"{id_col}_need")
        joined = salted_join(
            joined, lookup, [id_col, "within"], [partner_col], counted=pairs
        )
    overlap = F.size(F.array_intersect("node_difference", "other_difference")).cast(
        "long"
    )
    meets_threshold = 2 * sum(threshold.as_integer_ratio()) * overlap >= F.expr(
        "node_need + other_need"
    )
    return materialize(joined.filter(meets_threshold).select("node", "other"))
