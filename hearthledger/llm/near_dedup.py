"""Near-duplicate detection using LSH Forest candidates verified against the full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Candidate matches from the forest are connected into candidate clusters (the `circle` column).
3. Each cluster is compared in blocks of bounded size, which fully resolves small clusters. A large
   cluster is randomly partitioned into blocks twice, which connects most of it in linear time.
4. Edges can still be missing within large clusters and between members of oversized LSH buckets.
   An exact similarity join finds those; see `overlap_join`.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.arrays import (
    WHITESPACE,
    singleton_mask,
    iter_slices_by_size,
    extend_hashes,
    run_start_mask,
    iter_run_slices,
    split_words,
    iter_group_batches,
)
from hearthledger.llm.components import (
    connected_components,
    label_local_components,
    with_components,
)
from hearthledger.llm.frames import select_document_bytes, salted_join
from hearthledger.llm.lsh_forest import (
    ForestConfig,
    candidate_links,
    search_forest,
    signature,
)
from hearthledger.llm.overlap_join import Shingler, complete_components
from hearthledger.llm.sparse_join import SparseTable
from hearthledger.sources.scratch import materialize

SHINGLE_BATCH_BYTES = 2**22
BLOCK_SHINGLES = 1_000_000
COLUMN_BATCH_SIZE = 4096
UNRESOLVED_CONDITION = "crowded OR blocks > 1"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_size: int = 128,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, with A-Z lowercased; a text with fewer than `shingle_words`
    words yields one shingle. Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    connected component) and `kept` for each input row. Every match is verified on the full sets of
    64-bit shingle hashes. The forest misses about one pair in 100,000 at the threshold, and fewer
    above it. `block_size` documents are compared at a time, which does not affect the result.

    Null texts and texts without words never match. Duplicate rows are treated as one document and
    get the same result. Long texts are not truncated. Rows with a null id and extra columns are
    ignored. Empty input returns an empty result.
    """
    if shingle_words < 1 or not 0.5 <= threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be within 0.5 and 1"
        )
    texts = select_document_bytes(docs)
    sketches = materialize(
        texts.mapInArrow(
            partial(_compute_sketches, words=shingle_words),
            "doc_id long, n_shingles long, digest binary, signature binary",
        )
    )
    representatives = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    members = _get_candidate_members(
        texts,
        materialize(search_forest(representatives, ForestConfig(threshold))),
        block_size,
    )
    shingler = partial(shingle_sets, words=shingle_words)
    threshold_fraction = Fraction(threshold).limit_denominator(10**6)
    components = connected_components(
        materialize(_find_block_edges(members, shingler, threshold_fraction))
    )
    if not members.filter(UNRESOLVED_CONDITION).isEmpty():
        unresolved = _get_unresolved_members(members, components, shingler)
        components = complete_components(
            components, unresolved, shingler, threshold_fraction
        )

    labels = with_components(representatives, components).select("digest", "component")
    return salted_join(sketches, labels, ["digest"], ["doc_id"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "ifnull(component, doc_id) AS component_id",
        "doc_id = ifnull(component, doc_id) AS kept",
    )


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for batch_slice in iter_slices_by_size(texts, SHINGLE_BATCH_BYTES):
        tokenized = split_words(texts[batch_slice], WHITESPACE)
        # Zero-pad each text so that a short one still yields one complete shingle.
        pad_positions = np.repeat(tokenized.offsets[1:], words - 1)
        tokens = np.insert(
            tokenized.vocabulary_hashes()[tokenized.ids], pad_positions, 0
        )
        hashes = tokens
        for length in range(1, words):
            hashes = extend_hashes(hashes[:-1], tokens[length:])
        word_counts = np.diff(tokenized.offsets)
        starts = tokenized.offsets[:-1] + (words - 1) * np.arange(len(word_counts))
        for start, count in zip(
            starts, np.maximum(word_counts - words + 1, word_counts > 0)
        ):
            sorted_hashes = np.sort(hashes[start : start + count])
            yield sorted_hashes[run_start_mask(sorted_hashes)]


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketches = [
            (len(shingles), xxhash.xxh3_128_digest(shingles), signature(shingles))
            for shingles in shingle_sets(batch["text"], words)
        ]
        if sketches:
            names = ["doc_id", "n_shingles", "digest", "signature"]
            yield pa.record_batch(
                [batch["doc_id"], *map(pa.array, zip(*sketches))], names
            )


def _get_candidate_members(
    texts: DataFrame, neighbours: DataFrame, block_size: int
) -> DataFrame:
    """Materialize each candidate's text with its cluster (`circle`) and the cluster's block count."""
    clusters = connected_components(materialize(candidate_links(neighbours)))
    block_fraction = (
        f"least(greatest(1 / {block_size}, n_shingles / {BLOCK_SHINGLES}), 1)"
    )
    clustered = materialize(
        with_components(neighbours, clusters).selectExpr(
            "doc_id", "crowded", "component AS circle", f"{block_fraction} AS load"
        )
    )
    block_counts = clustered.groupBy("circle").agg(
        F.expr("IF(count(*) > 1, ceil(sum(load)), 0) AS blocks")
    )
    members = salted_join(clustered.drop("load"), block_counts, ["circle"], ["doc_id"])
    return materialize(
        SparseTable(members, row_bytes="48").joined(texts).dropDuplicates(["doc_id"])
    )


def _find_block_edges(
    members: DataFrame, shingler: Shingler, threshold: Fraction
) -> DataFrame:
    block_keys = ["circle", "deal", "block"]
    compare_blocks = partial(_compare_blocks, shingler=shingler, threshold=threshold)
    return (
        members.filter("blocks > 0")
        .withColumn("deal", F.expr("explode(IF(blocks > 1, array(0, 1), array(0)))"))
        .withColumn("block", F.expr("pmod(xxhash64(doc_id, deal), blocks)"))
        .select(*block_keys, "doc_id", "text")
        .repartition(*block_keys)
        .sortWithinPartitions(*block_keys)
        .mapInArrow(compare_blocks, "node long, other long")
    )


def _get_unresolved_members(
    members: DataFrame, components: DataFrame, shingler: Shingler
) -> DataFrame:
    """Return the members of oversized buckets and of large clusters that span several components.

    The latter are flagged `within` and carry a `base` set: the shingles found in a majority of one
    block's documents. The choice of base affects only performance, not the resulting edges.
    """

    def compute_base_set(block: pa.Table) -> pa.Table:
        sets = list(shingler(block["text"].combine_chunks()))
        shingles, doc_freqs = np.unique(np.concatenate(sets), return_counts=True)
        base = shingles[2 * doc_freqs > len(sets)].tobytes()
        return pa.table({"circle": block["circle"][:1], "base": [base]})

    labelled = materialize(
        with_components(members.filter(UNRESOLVED_CONDITION), components)
    )
    large_cluster_docs = labelled.filter("blocks > 1")
    sample_block = large_cluster_docs.filter(
        "pmod(xxhash64(doc_id), blocks) = 0"
    ).select("circle", "text")
    base_sets = sample_block.groupBy("circle").applyInArrow(
        compute_base_set, "circle long, base binary"
    )
    disconnected_clusters = (
        large_cluster_docs.groupBy("circle")
        .agg(F.expr("min(component) < max(component) AS within"))
        .filter("within")
        .join(base_sets.hint("merge"), "circle", "left")
    )
    oversized_bucket_docs = labelled.filter("crowded").withColumn(
        "within", F.lit(False)
    )
    return salted_join(
        large_cluster_docs, disconnected_clusters, ["circle"], ["doc_id"]
    ).unionByName(oversized_bucket_docs, True)


def _compare_blocks(
    batches: Iterator[pa.RecordBatch], shingler: Shingler, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of a spanning forest of the verified matches within each block."""
    nodes, roots = [], []
    for block in iter_group_batches(batches, "circle", "deal", "block"):
        block = block.sort_by("doc_id")
        sets = list(shingler(block["text"]))
        sizes = np.array(list(map(len, sets)))
        intersection = _compute_intersection_sizes(sets, sizes)
        union = sizes[:, None] + sizes - intersection
        is_match = (intersection > 0) & (
            intersection * threshold.denominator >= union * threshold.numerator
        )
        doc_ids = block["doc_id"].to_numpy()
        labels = doc_ids[
            label_local_components(len(sets), *np.nonzero(np.triu(is_match, 1)))
        ]
        nodes += doc_ids[labels != doc_ids].tolist()
        roots += labels[labels != doc_ids].tolist()
    if nodes:
        yield pa.record_batch({"node": nodes, "other": roots})


def _compute_intersection_sizes(
    sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Multiply the incidence matrix by its transpose, using only shingles in at least two sets."""
    shingles = np.concatenate(sets)
    order = shingles.argsort()
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~singleton_mask(is_run_start)
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    batch_ids, col_indices = np.divmod(
        np.cumsum(is_run_start[is_shared]) - 1, COLUMN_BATCH_SIZE
    )
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for batch_slice in iter_run_slices(run_start_mask(batch_ids)):
        incidence = np.zeros((len(sets), col_indices[batch_slice][-1] + 1), np.float32)
        incidence[set_indices[batch_slice], col_indices[batch_slice]] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
