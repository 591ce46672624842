"""Line-level deduplication of boilerplate such as menus, notices and signatures.

Only line hashes are shuffled. They are range-partitioned by hash, document and position to avoid
skew: a line that makes up a third of the corpus is spread over a third of the tasks. Each task
streams its sorted rows and keeps the first occurrences of each hash. The result joined back to each
document is a run-length encoded bitmap of the lines to keep.

A run of equal hashes may cross a partition boundary, so its first few documents are deferred to a
small second pass using the same rule. Lines in all later documents can be dropped regardless of
what other partitions contain.
"""

from collections.abc import Iterator
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.arrays import (
    build_binary_array,
    columns,
    run_start_mask,
    merge_spans,
)
from hearthledger.llm.coding import varint_decode, varint_encode
from hearthledger.llm.frames import select_document_bytes
from hearthledger.llm.sparse_join import SparseTable
from hearthledger.sources.scratch import materialize

CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
HASH_COLUMNS = ("high", "low")
LINE_SCHEMA = "high long, low long, doc_id long, position long"
DECISION_SCHEMA = f"{LINE_SCHEMA}, undecided boolean"


class LineDedupRule(NamedTuple):
    """Criteria for line deduplication.

    A line of at least `min_chars` code points that occurs in at least `min_documents` documents is
    kept only in the one with the largest ID. That document keeps every occurrence, or only the
    first if `keep_once` is set.
    """

    min_chars: int = 40
    min_documents: int = 5
    keep_once: bool = False


def remove_common_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Drop duplicate lines according to `rule` and rejoin the remaining lines with line feeds.

    Texts are split on line feeds. Lines are compared by a 128-bit hash after trimming ASCII
    whitespace and lowercasing A-Z. For each row, returns `doc_id`, `n_lines`, `n_dropped`,
    `keep_bitmap` and the deduplicated text as `kept`.

    A null or empty text counts as one empty line, and long texts are not truncated. Duplicate rows
    count as one document and get the same result. Rows with a null ID and extra columns are
    dropped, and empty input yields an empty result.
    """
    return apply_bitmaps(docs, build_keep_bitmaps(docs, rule))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply stored `build_keep_bitmaps` output to any subset of a corpus; see `remove_common_lines`.

    The texts must match those used to build the bitmaps. Texts without a bitmap are unchanged.
    """
    removals = bitmaps.select("doc_id", "n_dropped", "keep_bitmap")
    sparse_table = SparseTable(removals, row_bytes="40 + length(keep_bitmap)")
    with_bitmaps = sparse_table.added_to(select_document_bytes(docs))
    # Only send texts with dropped lines to the Python UDF.
    text_to_filter = F.when(F.isnotnull("keep_bitmap"), F.col("text"))
    filtered_text = F.arrow_udf(_filter_lines, "binary")(text_to_filter, "keep_bitmap")
    return with_bitmaps.select(
        "doc_id",
        F.expr(
            r"1L + length(text) - octet_length(replace(string(text), '\n')) AS n_lines"
        ),
        F.expr("ifnull(n_dropped, 0) AS n_dropped"),
        F.expr("ifnull(keep_bitmap, X'') AS keep_bitmap"),
        F.coalesce(filtered_text, "text").cast("string").alias("kept"),
    )


def build_keep_bitmaps(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Return `doc_id`, `n_dropped` and `keep_bitmap` for documents with lines to drop.

    See `decode_keep_bitmap` for the bitmap format.
    """
    if rule.min_chars < 0 or rule.min_documents < 1:
        raise ValueError(
            "A line cannot have a negative length, and is held by a document at least"
        )
    # Materialize because range partitioning makes an extra pass to sample the boundaries.
    lines = materialize(
        select_document_bytes(docs).mapInArrow(
            partial(_hash_lines, rule=rule), LINE_SCHEMA
        )
    )
    sort_cols = [*HASH_COLUMNS, F.desc("doc_id"), "position"]

    def find_duplicates(df: DataFrame, whole_runs: bool) -> DataFrame:
        process_partition = partial(
            _find_duplicate_lines, rule=rule, whole_runs=whole_runs
        )
        return df.sortWithinPartitions(*sort_cols).mapInArrow(
            process_partition, DECISION_SCHEMA
        )

    decisions = materialize(
        find_duplicates(lines.repartitionByRange(*sort_cols), whole_runs=False)
    )
    boundary_lines = (
        decisions.filter("undecided").drop("undecided").repartition(*HASH_COLUMNS)
    )
    bitmap = F.arrow_udf(_encode_bitmaps, "binary")("dropped")
    return (
        decisions.filter("NOT undecided")
        .union(find_duplicates(boundary_lines, whole_runs=True))
        .groupBy("doc_id")
        .agg(F.collect_set("position").alias("dropped"))
        .select(
            "doc_id",
            F.expr("bigint(size(dropped)) AS n_dropped"),
            bitmap.alias("keep_bitmap"),
        )
    )


def decode_keep_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decode a bitmap into a boolean mask of the lines to keep.

    The bitmap stores alternating run lengths of kept and dropped lines as varints. Lines after the
    last run are kept, so an empty bitmap keeps every line.
    """
    run_lengths = varint_decode(np.frombuffer(bitmap, np.uint8)).astype(np.int64)
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)[:n_lines]
    return np.concatenate([keep_mask, np.ones(n_lines - len(keep_mask), bool)])


def _hash_lines(
    batches: Iterator[pa.RecordBatch], rule: LineDedupRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = bytearray()
        row_indices = []
        positions = []
        for row_index, text in enumerate(batch["text"]):
            for position, line in enumerate(text.as_py().lower().split(b"\n")):
                key = line.strip()
                if len(key.translate(None, CONTINUATION_BYTES)) >= rule.min_chars:
                    digests += xxhash.xxh3_128_digest(key)
                    row_indices.append(row_index)
                    positions.append(position)
        if row_indices:
            hash_halves = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            arrays = [*hash_halves, batch["doc_id"].take(row_indices), positions]
            yield pa.record_batch(arrays, [*HASH_COLUMNS, "doc_id", "position"])


def _find_duplicate_lines(
    batches: Iterator[pa.RecordBatch], rule: LineDedupRule, whole_runs: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's lines to drop, plus `undecided` ones from its first and last runs.

    For the last run in a batch, only lines from its first `min_documents` documents are carried
    over to the next batch.
    """
    carryover, in_first_run = [], not whole_runs
    for batch in filter(len, batches):
        lines = pa.concat_batches([*carryover, batch])
        run_ids, is_leading, drop_mask = _classify_lines(lines, rule)
        carry_mask = is_leading & (run_ids == run_ids[-1])
        undecided = is_leading & (run_ids == 0) & in_first_run
        yield _build_decisions(lines, undecided).filter(
            ~carry_mask & (drop_mask | undecided)
        )
        carryover = [lines.filter(carry_mask)]
        in_first_run = in_first_run and run_ids[-1] == 0
    for lines in carryover:
        undecided = np.full(len(lines), not whole_runs)
        yield _build_decisions(lines, undecided).filter(
            _classify_lines(lines, rule)[2] | undecided
        )


def _classify_lines(
    lines: pa.RecordBatch, rule: LineDedupRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return run IDs, a mask of each run's first `min_documents` documents, and a drop mask."""
    *hashes, doc_ids, positions = columns(lines, *HASH_COLUMNS, "doc_id", "position")
    is_run_start = run_start_mask(*hashes)
    starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    cumulative_docs = np.cumsum(is_run_start | run_start_mask(doc_ids))
    ranks = cumulative_docs - cumulative_docs[starts][run_ids]
    is_common = np.maximum.reduceat(ranks, starts) + 1 >= rule.min_documents
    is_duplicate = (ranks > 0) | (
        rule.keep_once & (positions != positions[starts][run_ids])
    )
    return run_ids, ranks < rule.min_documents, is_common[run_ids] & is_duplicate


def _build_decisions(lines: pa.RecordBatch, undecided: np.ndarray) -> pa.RecordBatch:
    return lines.append_column("undecided", pa.array(undecided))


def _encode_bitmaps(dropped: pa.Array) -> pa.Array:
    rows = np.repeat(np.arange(len(dropped)), dropped.value_lengths().to_numpy())
    positions = dropped.flatten().to_numpy()
    rows, starts, ends = merge_spans(rows, positions, positions + 1)
    keep_lengths = starts - np.where(run_start_mask(rows), 0, np.roll(ends, 1))
    data, offsets = varint_encode(
        np.column_stack([keep_lengths, ends - starts]).ravel()
    )
    return build_binary_array(
        data, offsets[2 * rows.searchsorted(np.arange(len(dropped) + 1))]
    )


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def filter_text(text: bytes, bitmap: bytes) -> bytes:
        lines = text.split(b"\n")
        return b"\n".join(compress(lines, decode_keep_bitmap(bitmap, len(lines))))

    pairs = zip(texts.to_pylist(), bitmaps.to_pylist())
    return pa.array(
        [bitmap and filter_text(text, bitmap) for text, bitmap in pairs], pa.binary()
    )
