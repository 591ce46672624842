"""MinHash signatures and LSH Forest candidate search (Bawa, Condie and Ganesan, 2005).

Each tree is a flattened prefix tree: the signatures sorted by a label made of their hash values. A
document's candidates are the neighbours that share the longest label prefix with it. Documents that
share the minimum-length prefix form a bucket. In a small bucket, all members are candidates. In an
oversized bucket, such as one caused by boilerplate, the prefix is extended until few remain. That
finds the closest pairs but can miss others, so the members are flagged `crowded` for exact search.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.arrays import columns, flatten_bytes
from hearthledger.llm.components import label_local_components
from hearthledger.llm.frames import salted_join
from hearthledger.sources.scratch import materialize

TREES, TREE_STRIDE, LABEL_DEPTH = 32, 8, 24
NUM_HASHES = TREES * TREE_STRIDE
# Odd multipliers that simulate random permutations. Also used to hash each minimum to one byte.
PERMUTATIONS = (
    np.random.default_rng(0).integers(2**32, size=(NUM_HASHES, 1), dtype=np.uint32) | 1
)
SHINGLE_BATCH_SIZE = 512
MISS_RATE, MISS_DEVIATIONS = 1e-5, 5
NEIGHBOUR_SCHEMA = "doc_id long, n_shingles long, other long, crowded boolean"


class ForestConfig(NamedTuple):
    """Search parameters for finding sets with a Jaccard similarity of at least `threshold`."""

    threshold: float
    neighbours: int = 64

    @property
    def min_depth(self) -> int:
        """The longest prefix a pair at the threshold shares in some tree with high probability."""
        depths = range(1, TREE_STRIDE + 1)
        safe_depths = (
            depth
            for depth in depths
            if (1 - self.threshold**depth) ** TREES <= MISS_RATE
        )
        return max(safe_depths, default=1)

    @property
    def min_agreement(self) -> float:
        """A high-probability lower bound on the matching hash count of a pair at the threshold."""
        stddev = math.sqrt(NUM_HASHES * self.threshold * (1 - self.threshold))
        return NUM_HASHES * self.threshold - MISS_DEVIATIONS * stddev


def signature(shingles: np.ndarray) -> bytes:
    """Compute the MinHash signature of the hashed shingles, using one byte per permutation."""
    values = (shingles >> np.uint64(32)).astype(np.uint32) | 1
    min_hashes = np.full(NUM_HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(values), SHINGLE_BATCH_SIZE):
        permuted = PERMUTATIONS * values[start : start + SHINGLE_BATCH_SIZE]
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return (min_hashes * PERMUTATIONS[::-1, 0] >> 24).astype(np.uint8).tobytes()


def search_forest(sketches: DataFrame, forest: ForestConfig) -> DataFrame:
    """Find the documents that have a candidate match or are in an oversized bucket (`crowded`).

    A candidate match is a neighbour in some tree with a compatible set size and full signature.
    Instead of emitting pairs, each batch emits the smallest id in the document's local connected
    component; these ids are collected in `others`. `sketches` has `doc_id`, `n_shingles` and
    `signature`. It is read more than once, so it should be materialized.
    """
    label = F.expr(
        f"substring(signature || signature, tree * {TREE_STRIDE} + 1, {LABEL_DEPTH})"
    )
    sort_keys = ["tree", label, F.xxhash64("doc_id", "tree")]
    # Only oversized buckets may be split across partitions, since they get an exact search anyway.
    split_keys = (F.when(F.col("crowded"), key) for key in sort_keys[1:])
    return (
        _flag_oversized_buckets(
            materialize(_get_colliding_entries(sketches, forest.min_depth)),
            forest.neighbours,
        )
        .join(
            sketches.select("doc_id", "n_shingles", "signature").hint("merge"), "doc_id"
        )
        .repartitionByRange("tree", label.substr(1, forest.min_depth), *split_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(partial(_walk_leaves, forest=forest), NEIGHBOUR_SCHEMA)
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.collect_set("other").alias("others"),
            F.bool_or("crowded").alias("crowded"),
        )
    )


def candidate_links(neighbours: DataFrame) -> DataFrame:
    """Build (node, other) edges connecting the candidates in a materialized `search_forest` result.

    Each document gets one edge to the smallest id in `others`, and the remaining ids are linked to
    that id. Many documents share the same `others`, so a large group has about one edge per member.
    """
    with_min_id = neighbours.selectExpr(
        "doc_id", "others", "array_min(others) AS other"
    )
    root_edges = with_min_id.selectExpr(
        "explode(array_remove(others, other)) AS node", "other"
    ).distinct()
    return with_min_id.selectExpr("doc_id AS node", "other").union(root_edges)


def compute_region_depths(
    prefix_lengths: np.ndarray, forest: ForestConfig
) -> np.ndarray:
    """Return the length of the longest prefix each entry shares with `forest.neighbours` others.

    `prefix_lengths[i]` is the common prefix length of the sorted entries i and i + 1.
    """
    window = forest.neighbours
    window_minima = sliding_window_view(np.pad(prefix_lengths, window), window).min(
        axis=1
    )
    return np.maximum(
        sliding_window_view(window_minima, window + 1).max(axis=1), forest.min_depth
    )


def _get_colliding_entries(sketches: DataFrame, min_depth: int) -> DataFrame:
    """Return one row per document and tree, excluding singleton buckets.

    Most documents are singletons in most trees, and detecting that does not shuffle signatures.
    """
    tree_expr = f"explode(sequence(0, {TREES - 1})) AS tree"
    bucket_key = F.expr(
        f"xxhash64(tree, substring(signature, tree * {TREE_STRIDE} + 1, {min_depth}))"
    )
    singletons = (
        sketches.selectExpr("doc_id", "signature", tree_expr)
        .groupBy(bucket_key)
        .agg(
            *map(
                F.expr,
                ("count(*) AS members", "min(doc_id) AS doc_id", "min(tree) AS tree"),
            )
        )
        .filter("members = 1")
        .groupBy("doc_id")
        .agg(F.expr("bit_or(shiftleft(1L, tree)) AS lonely_trees"))
    )
    return (
        sketches.join(singletons.hint("merge"), "doc_id", "left")
        .selectExpr("*", tree_expr)
        .filter("bit_get(ifnull(lonely_trees, 0L), tree) = 0")
        .select("tree", "doc_id", bucket_key.alias("root"))
    )


def _flag_oversized_buckets(entries: DataFrame, neighbours: int) -> DataFrame:
    """Add a `crowded` flag for entries whose bucket (`root`) has more than `neighbours` members."""
    oversized_buckets = (
        entries.groupBy("root").count().filter(F.col("count") > neighbours)
    )
    joined = salted_join(entries, oversized_buckets, ["root"], ["doc_id"], "left")
    return joined.selectExpr("tree", "doc_id", "count IS NOT NULL AS crowded")


def _walk_leaves(
    batches: Iterator[pa.RecordBatch], forest: ForestConfig
) -> Iterator[pa.RecordBatch]:
    overlap = []
    for batch in filter(len, batches):
        entries = pa.concat_batches([*overlap, batch])
        overlap = [entries[-forest.neighbours :]]
        yield _build_neighbour_batch(entries, _find_candidate_pairs(entries, forest))


def _build_neighbour_batch(
    entries: pa.RecordBatch, pairs: np.ndarray
) -> pa.RecordBatch:
    doc_ids, sizes, in_oversized_bucket = columns(
        entries, "doc_id", "n_shingles", "crowded"
    )
    doc_ids, first_rows, doc_indices = np.unique(
        doc_ids, return_index=True, return_inverse=True
    )
    has_candidate, is_crowded = np.zeros((2, len(doc_ids)), bool)
    has_candidate[doc_indices[pairs]], is_crowded[doc_indices[in_oversized_bucket]] = (
        True,
        True,
    )
    component_ids = doc_ids[label_local_components(len(doc_ids), *doc_indices[pairs])]
    data = {
        "doc_id": doc_ids,
        "n_shingles": sizes[first_rows],
        "other": component_ids,
        "crowded": is_crowded,
    }
    return pa.record_batch(data).filter(has_candidate | is_crowded)


def _find_candidate_pairs(entries: pa.RecordBatch, forest: ForestConfig) -> np.ndarray:
    """Return the row indices of candidate pairs that pass the size and full-signature filters."""
    trees, sizes = columns(entries, "tree", "n_shingles")
    signatures = flatten_bytes(entries["signature"])[0].reshape(-1, NUM_HASHES)
    label_indices = (trees[:, None] * TREE_STRIDE + np.arange(LABEL_DEPTH)) % NUM_HASHES
    labels = np.take_along_axis(signatures, label_indices, axis=1)
    prefix_lengths = (labels[1:] == labels[:-1]).cumprod(axis=1).sum(axis=1) * (
        trees[1:] == trees[:-1]
    )
    depths = compute_region_depths(prefix_lengths, forest)
    shared_depths = prefix_lengths
    pairs = []
    for distance in range(1, forest.neighbours + 1):
        required_depths = np.minimum(depths[:-distance], depths[distance:])
        left = np.flatnonzero(
            shared_depths >= (required_depths if distance > 1 else forest.min_depth)
        )
        right = left + distance
        smaller, larger = np.sort([sizes[left], sizes[right]], axis=0)
        agreement = (signatures[left] == signatures[right]).sum(axis=1, dtype=np.uint16)
        is_candidate = (smaller + 1 > forest.threshold * larger) & (
            agreement >= forest.min_agreement
        )
        pairs.append([left[is_candidate], right[is_candidate]])
        shared_depths = np.minimum(shared_depths[:-1], prefix_lengths[distance:])
    return np.concatenate(pairs, axis=1)
