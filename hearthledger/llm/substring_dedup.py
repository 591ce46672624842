"""Exact substring deduplication using a depth-limited radix sort of suffixes.

An MSD radix sort orders suffixes by their first `window` bytes only. The groups that are still
equal at that depth are exactly the duplicate windows.

To distribute the sort without shuffling every window, the first digit is the window's *anchor*, or
minimizer: the smallest hash among its short substrings. Equal windows have equal anchors, and
adjacent windows usually do too, so about forty suffixes are shuffled as one *run*. Runs with a
unique anchor need no further sorting; only the rest are sorted by their bytes. Hashes therefore
determine partitioning only, never equality.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.llm.arrays import (
    HASH_MULTIPLIERS,
    singleton_mask,
    iter_slices_by_size,
    columns,
    extend_hashes,
    flatten_bytes,
    run_start_mask,
    flatten_struct_lists,
    merge_spans,
    concat_ranges,
    build_struct_lists,
    without_spans,
)
from hearthledger.llm.frames import select_document_bytes
from hearthledger.sources.scratch import materialize

ANCHOR_BYTES = 24
# Maximum number of anchors treated as hot keys. Affects partition balance, never the result.
HOT_ANCHOR_LIMIT = 100_000
HASHED_WINDOWS = 2**17
CUT_BYTES = 2**22
SORTED_BYTES = 2**19
SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 100, skew_threshold: int = 10_000
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that has an earlier occurrence.

    Occurrences are ordered by document ID, then by start offset. Substrings are matched against the
    original input, may overlap, and never cross documents. Returns each row's `doc_id`, `n_bytes`,
    the maximal removed byte `spans` and the `kept` bytes, which may end mid-character. To limit
    skew, anchors with more than `skew_threshold` runs are partitioned by individual window. `docs`
    is read twice, so it should be materialized.

    Null text is treated as empty, and text shorter than the window is unchanged. Duplicate rows tie
    in the ordering, so they all get the same result. Long texts are searched in full. Rows with a
    null ID and any other columns are ignored, and empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("The window must hold at least one byte")
    texts = select_document_bytes(docs)
    runs = materialize(_find_shared_runs(texts, window, skew_threshold))
    hot_anchors = (
        runs.select("crowd.*").dropna().distinct().orderBy(F.desc("runs"), "anchor")
    )
    hot_anchors = np.array(
        [row.anchor for row in hot_anchors.take(HOT_ANCHOR_LIMIT)], np.int64
    )

    runs_by_doc = runs.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "count")).alias("runs")
    )
    duplicate_spans = (
        texts.join(runs_by_doc.hint("merge"), "doc_id")
        .mapInArrow(
            partial(_extract_segments, window=window, crowded=hot_anchors),
            "key long, doc_id long, start long, end long, piece binary",
        )
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(
            partial(_sort_segments, window=window), "doc_id long, start long, end long"
        )
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    return texts.join(duplicate_spans.hint("merge"), "doc_id", "left").mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary"
    )


def group_equal_suffixes(
    data: np.ndarray, positions: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the suffixes in each bucket by their first `depth` bytes, using an MSD radix sort.

    Each pass reorders only the groups whose members differ in the current digit. Returns the
    suffixes in non-singleton groups, as indices into `positions`, and a mask of group starts.
    """
    digits = _sliding_uint64(data, ">u8")
    digit_bytes = (64 - len(positions).bit_length()) // 8
    order = np.arange(len(positions))
    positions = positions.copy()
    is_group_start = run_start_mask(buckets)
    for offset in range(0, depth, digit_bytes):
        bits = np.uint64(8 * min(digit_bytes, depth - offset))
        digit = digits[offset:][positions] >> np.uint64(64) - bits
        bounds = np.flatnonzero(np.append(is_group_start, True))
        split_groups = (
            bounds.searchsorted(np.flatnonzero(run_start_mask(digit) & ~is_group_start))
            - 1
        )
        split_groups = split_groups[run_start_mask(split_groups)]
        members = concat_ranges(
            bounds[split_groups], bounds[split_groups + 1] - bounds[split_groups]
        )
        keys = (
            np.cumsum(is_group_start[members], dtype=np.uint64) << bits | digit[members]
        )
        sort_idx = keys.argsort(kind="stable")
        order[members], positions[members] = (
            order[members[sort_idx]],
            positions[members[sort_idx]],
        )
        is_group_start[members] = run_start_mask(keys[sort_idx])
    has_duplicate = ~singleton_mask(is_group_start)
    return order[has_duplicate], is_group_start[has_duplicate]


def _find_shared_runs(texts: DataFrame, window: int, skew_threshold: int) -> DataFrame:
    """The runs whose anchor occurs more than once, and the `crowd` of a common one."""
    anchor_runs = texts.mapInArrow(
        partial(_emit_anchor_runs, window=window),
        "anchor long, doc_id long, start long, count long, runs long",
    )
    return (
        anchor_runs.withColumn("runs", F.sum("runs").over(Window.partitionBy("anchor")))
        .filter("runs > 1")
        .withColumn(
            "crowd", F.when(F.col("runs") > skew_threshold, F.struct("anchor", "runs"))
        )
        .drop("anchor", "runs")
    )


def _emit_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's runs, with one run per anchor carrying the batch's partial count.

    The anchor's other runs are already known to be shared, so they get salted keys to avoid skew.
    """
    for batch in batches:
        block_runs = list(
            _iter_anchor_runs(batch["text"], window, min(ANCHOR_BYTES, window))
        )
        if not block_runs:
            continue
        rows, starts, counts, anchors, has_repeated_anchor = map(
            np.concatenate, zip(*block_runs)
        )
        doc_ids = batch["doc_id"].to_numpy()[rows]
        _, first, anchor_counts = np.unique(
            anchors, return_index=True, return_counts=True
        )
        salted = _make_salt_keys(doc_ids, starts)
        runs = np.full(len(rows), 2)
        salted[first], runs[first] = (
            anchors[first],
            anchor_counts + has_repeated_anchor[first],
        )
        yield pa.record_batch(
            {
                "anchor": salted,
                "doc_id": doc_ids,
                "start": starts,
                "count": counts,
                "runs": runs,
            }
        )


def _make_salt_keys(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return evenly distributed keys for rows that do not need to be co-located."""
    return extend_hashes(doc_ids.view(np.uint64), starts.view(np.uint64)).view(np.int64)


def _iter_anchor_runs(
    texts: pa.Array, window: int, anchor_bytes: int
) -> Iterator[tuple]:
    """Yield arrays of each run's row, start, window count, anchor and repeated-anchor flag.

    Windows are processed in blocks, which bounds memory use and run length for any text.
    """
    data, offsets = flatten_bytes(texts)
    for block_start in range(0, len(data) - window + 1, HASHED_WINDOWS):
        block = data[block_start : block_start + HASHED_WINDOWS + window - 1]
        first_row, last_row = (
            offsets.searchsorted([block_start, block_start + len(block)], "right") - 1
        )
        block_offsets = (offsets[first_row : last_row + 2] - block_start).clip(
            0, len(block)
        )
        rows, starts, *rest = _find_runs_in_block(
            block, block_offsets, window, anchor_bytes
        )
        yield rows + first_row, starts + block_start - offsets[rows + first_row], *rest


def _find_runs_in_block(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> tuple:
    stops = offsets[1:] - window + 1
    has_window = stops > offsets[:-1]
    if not has_window.any():
        return (*np.empty((4, 0), np.int64), np.empty(0, bool))
    hashes = _hash_substrings(data, anchor_bytes)
    # Pack the position into the low 32 bits, so ties go to the leftmost hash and its index is kept.
    minima = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    hashes_per_window = window - anchor_bytes + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step

    is_boundary = np.append(run_start_mask(minima), True)
    is_boundary[offsets[:-1][has_window]] = is_boundary[stops[has_window]] = True
    bounds = np.flatnonzero(is_boundary)
    rows = offsets.searchsorted(bounds[:-1], "right") - 1
    within_text = bounds[:-1] < stops[rows]
    rows = rows[within_text]
    starts = bounds[:-1][within_text]
    counts = np.diff(bounds)[within_text]
    anchors = hashes[minima[starts].astype(np.uint32)].view(np.int64)
    is_run_start = run_start_mask(rows, anchors)
    first = np.flatnonzero(is_run_start)
    counts = np.add.reduceat(counts, first)
    return (
        rows[first],
        starts[first],
        counts,
        anchors[first],
        ~singleton_mask(is_run_start)[first],
    )


def _sliding_uint64(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Read the eight bytes at each offset as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), byte_order, padded, strides=(1,)).astype(np.uint64)


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    blocks = _sliding_uint64(data, "<u8")
    if length < 8:
        blocks &= np.uint64(256**length - 1)
    blocks *= HASH_MULTIPLIERS[0]
    blocks ^= blocks >> np.uint64(32)
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in (*range(0, length - 8, 8), max(length - 8, 0)):
        hashes += blocks[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIERS[1]
    return hashes


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int, crowded: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes of each shared run, keyed by anchor.

    Runs with a hot anchor (one in `crowded`) are split and keyed by window hash instead.
    """
    for batch in batches:
        for chunk in iter_slices_by_size(batch["text"], CUT_BYTES):
            rows, starts, counts = flatten_struct_lists(
                batch["runs"][chunk], "start", "count"
            )
            rows, starts, stops = merge_spans(rows, starts, starts + counts)
            substrings = _extract_substrings(
                batch["text"][chunk], rows, starts, stops - starts + window - 1
            )
            doc_ids = batch["doc_id"][chunk].to_numpy()[rows]
            block_runs = list(
                _split_into_runs(
                    doc_ids, starts, substrings, window, min(ANCHOR_BYTES, window)
                )
            )
            if not block_runs:
                continue
            runs = pa.concat_batches(block_runs)
            is_hot = np.isin(runs["key"].to_numpy(), crowded)
            yield _deduplicate_segments(runs.filter(~is_hot))
            hot_runs = runs.filter(is_hot)
            locations = columns(hot_runs, "doc_id", "start")
            yield from map(
                _deduplicate_segments,
                _split_into_runs(*locations, hot_runs["piece"], window, window),
            )


def _split_into_runs(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    substrings: pa.Array,
    window: int,
    anchor_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Split substrings into runs. `starts` holds each substring's offset in its document."""
    for rows, run_offsets, counts, anchors, _ in _iter_anchor_runs(
        substrings, window, anchor_bytes
    ):
        yield pa.record_batch(
            {
                "key": anchors,
                "doc_id": doc_ids[rows],
                "start": starts[rows] + run_offsets,
                "piece": _extract_substrings(
                    substrings, rows, run_offsets, counts + window - 1
                ),
            }
        )


def _extract_substrings(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    starts = starts + offsets[rows]
    view = memoryview(data)
    byte_ranges = zip(
        starts.tolist(), np.minimum(starts + lengths, offsets[rows + 1]).tolist()
    )
    return pa.array(
        [view[start:end].tobytes() for start, end in byte_ranges], pa.binary()
    )


def _deduplicate_segments(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Keep each segment's earliest occurrence for sorting; emit the rest as spans without bytes."""
    (keys, doc_ids, starts), segments = (
        columns(runs, "key", "doc_id", "start"),
        runs["piece"],
    )
    content_ids = segments.dictionary_encode().indices.to_numpy()
    ends = starts + np.diff(flatten_bytes(segments)[1])
    order = np.lexsort((starts, doc_ids, keys, content_ids))
    is_first = run_start_mask(content_ids[order], keys[order])
    earliest = order[is_first]
    duplicates = order[~is_first & run_start_mask(doc_ids[order], starts[order])]
    span_ids, span_starts, span_ends = merge_spans(
        doc_ids[duplicates], starts[duplicates], ends[duplicates]
    )
    return pa.record_batch(
        {
            "key": np.concatenate(
                [keys[earliest], _make_salt_keys(span_ids, span_starts)]
            ),
            "doc_id": np.concatenate([doc_ids[earliest], span_ids]),
            "start": np.concatenate([starts[earliest], span_starts]),
            "end": np.concatenate([np.zeros_like(earliest), span_ends]),
            "piece": pa.concat_arrays(
                [segments.take(earliest), pa.nulls(len(span_ids), "binary")]
            ),
        }
    )


def _sort_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Sort segments block by block and yield the duplicate spans.

    Segments of a block's last key carry over to the next block if they hold a first occurrence.
    """
    carryover = []
    for batch in batches:
        yield batch.filter(batch["piece"].is_null()).select(["doc_id", "start", "end"])
        batch = batch.filter(batch["piece"].is_valid())
        for chunk in iter_slices_by_size(batch["piece"], SORTED_BYTES):
            block = pa.concat_batches([*carryover, batch[chunk]])
            spans, has_first_occurrence = _find_duplicate_windows(block, window)
            keys = block["key"].to_numpy()
            carryover = [block.filter(has_first_occurrence & (keys == keys[-1]))]
            yield spans


def _find_duplicate_windows(
    block: pa.RecordBatch, window: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the spans of duplicate windows and a mask of segments holding a first occurrence."""
    keys, doc_ids, starts = columns(block, "key", "doc_id", "start")
    data, offsets = flatten_bytes(block["piece"])
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    rows = np.repeat(np.arange(len(block)), counts)
    locations = concat_ranges(
        np.unique(doc_ids, return_inverse=True)[1] << 32 | starts, counts
    )
    order, is_group_start = group_equal_suffixes(
        data, concat_ranges(offsets[:-1], counts), keys[rows], window
    )
    earliest = np.minimum.reduceat(locations[order], np.flatnonzero(is_group_start))
    is_duplicate = np.zeros(len(locations), bool)
    is_duplicate[order] = locations[order] > earliest[np.cumsum(is_group_start) - 1]

    is_span_start = run_start_mask(rows, is_duplicate)
    is_first = is_duplicate & is_span_start
    is_last = is_duplicate & np.roll(is_span_start, -1)
    spans = {
        "doc_id": doc_ids[rows[is_first]],
        "start": locations[is_first] & 0xFFFFFFFF,
        "end": (locations[is_last] & 0xFFFFFFFF) + window,
    }
    return (
        pa.record_batch(spans),
        np.bincount(rows[~is_duplicate], minlength=len(block)) > 0,
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices_by_size(batch["text"], CUT_BYTES):
            texts = batch["text"][chunk]
            sizes = np.diff(flatten_bytes(texts)[1])
            rows, starts, ends = flatten_struct_lists(
                batch["spans"][chunk], "start", "end"
            )
            in_bounds = ends <= sizes[rows]
            rows, starts, ends = merge_spans(
                rows[in_bounds], starts[in_bounds], ends[in_bounds]
            )
            spans = build_struct_lists(rows, len(texts), start=starts, end=ends)
            yield pa.record_batch(
                [batch["doc_id"][chunk], sizes, spans, without_spans(texts, spans)],
                ["doc_id", "n_bytes", "spans", "kept"],
            )
