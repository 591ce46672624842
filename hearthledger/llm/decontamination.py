"""Detect benchmark contamination in training text using one FM-index per shard.

Each task indexes the words of its documents, a few megabytes at a time, runs a backward search for
every benchmark n-gram, locates the matches and merges them into spans. Documents are not shuffled.
"""

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.arrays import (
    NOT_ALPHANUMERIC,
    TokenizedBatch,
    iter_slices_by_size,
    flatten_bytes,
    run_start_mask,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    build_struct_lists,
    without_spans,
)
from hearthledger.llm.fm_index import FMIndex
from hearthledger.llm.frames import select_document_bytes
from hearthledger.sources.scratch import materialize

SHARD_BYTES = 2**21
BENCHMARK_BLOCK_BYTES = 2**23
SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
FINDINGS_TYPE = f"struct<n_words: long, spans: {SPANS_TYPE}, item_ids: array<string>>"
SEPARATOR, FIRST_WORD = 1, 2


class BenchmarkNGrams(NamedTuple):
    """N-grams of benchmark items: n-gram `i` is `words[ends[i] - lengths[i] : ends[i]]`."""

    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find every occurrence of `window` consecutive words from a benchmark (item_id, text).

    Words are split on ASCII punctuation, whitespace and control characters, with A-Z lowercased.
    Items shorter than `window` are matched in full. For each row, returns `doc_id`, `n_words`,
    `n_hit`, the merged `spans` as word and byte offsets, the matched `item_ids` as sorted strings,
    and `clean_text` with the spans removed. The benchmark is broadcast to executor disks in blocks
    of about `block_bytes`. Each shard is indexed once and searched one block at a time.

    Null or empty texts have no words in either input. Items with a null id are matched but not
    listed, and duplicate items are listed once. Duplicate documents each get an output row. Long
    texts are indexed in full. Documents with a null id and extra columns are ignored. An empty
    benchmark produces no matches, and empty `docs` produces no rows.
    """
    matches = _build_benchmark_matcher(benchmark, window, block_bytes)(F.col("text"))
    item_ids = F.array_sort(F.array_compact(F.array_distinct("found.item_ids")))
    annotated_docs = (
        select_document_bytes(docs)
        .withColumn("found", matches)
        .select(
            "doc_id", "text", "found.n_words", "found.spans", item_ids.alias("item_ids")
        )
    )
    n_hit = F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )
    clean_text = F.arrow_udf(without_spans, "binary")("text", "spans").cast("string")
    return annotated_docs.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "spans",
        "item_ids",
        clean_text.alias("clean_text"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return the rows with no `find_contamination` match, with all columns unchanged.

    Rows are filtered map-side, with no join or shuffle regardless of how many are dropped. Null and
    empty texts are kept, and duplicate rows are all kept or all dropped. No id is required.
    """
    matcher = _build_benchmark_matcher(benchmark, window, block_bytes)
    return docs.filter(
        F.size(matcher(F.col("text").cast("string").cast("binary"))["spans"]) == 0
    )


def _build_benchmark_matcher(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Callable[[Column], Column]:
    """Build a UDF that finds benchmark matches in a text column."""
    if window < 1:
        raise ValueError("The window must hold at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string").cast("binary")
    ).filter("length(text) > 0")
    items = materialize(items.distinct())
    total_size = items.agg(
        F.sum(F.length("text") + F.ifnull(F.length("item_id"), F.lit(0)))
    ).first()[0]
    num_blocks = math.ceil((total_size or 1) / block_bytes)
    blocks = []
    for block_id in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
        )
        ngrams = _extract_ngrams(block_items.toArrow(), window)
        blocks.append(benchmark.sparkSession.sparkContext.broadcast(tuple(ngrams)))

    def find_matches(texts: pa.Array) -> pa.Array:
        shards = iter_slices_by_size(texts, SHARD_BYTES)
        return pa.concat_arrays(
            [
                _mark(texts[shard], map(_read_broadcast_block, blocks))
                for shard in shards
            ]
        )

    return F.arrow_udf(find_matches, FINDINGS_TYPE)


def _read_broadcast_block(block: Broadcast) -> BenchmarkNGrams:
    """Load a block from its file if it has one, as workers never release a broadcast's `value`."""
    path = getattr(block, "_path", None)
    return BenchmarkNGrams(*(block.load_from_path(path) if path else block.value))


def _extract_ngrams(items: pa.Table, window: int) -> BenchmarkNGrams:
    words = split_words(items["text"], NOT_ALPHANUMERIC)
    word_counts = np.diff(words.offsets)
    lengths = np.minimum(word_counts, window)
    ngram_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
    item_indices = np.repeat(np.arange(len(word_counts)), ngram_counts)
    ends = concat_ranges(words.offsets[:-1] + lengths, ngram_counts)
    item_ids = items["item_id"].combine_chunks()
    return BenchmarkNGrams(
        words.vocabulary, words.ids, ends, lengths[item_indices], item_indices, item_ids
    )


def _mark(texts: pa.Array, blocks: Iterable[BenchmarkNGrams]) -> pa.Array:
    """Match one shard of texts against all benchmark blocks."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    index = FMIndex(np.insert(words.ids + FIRST_WORD, words.offsets[1:], SEPARATOR))
    spans, item_rows, items = zip(
        *(_find_occurrences(index, words, ngrams) for ngrams in blocks)
    )
    rows, starts, ends = merge_spans(*map(np.concatenate, zip(*spans)))
    word_offsets = words.offsets[rows]
    byte_offsets = flatten_bytes(texts)[1][rows]
    spans = build_struct_lists(
        rows,
        len(texts),
        first_word=starts,
        end_word=ends,
        start=words.byte_starts[word_offsets + starts] - byte_offsets,
        end=words.byte_ends[word_offsets + ends - 1] - byte_offsets,
    )
    item_rows = np.concatenate(item_rows)
    item_ids = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(item_rows, minlength=len(texts))),
        pa.concat_arrays(items).take(item_rows.argsort()),
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.offsets), spans, item_ids], ["n_words", "spans", "item_ids"]
    )


def _find_occurrences(
    index: FMIndex, words: TokenizedBatch, ngrams: BenchmarkNGrams
) -> tuple[tuple, np.ndarray, pa.Array]:
    """Return the merged (row, first word, end word) spans and the matching (row, item id) pairs."""
    shard_word_ids = (
        pc.index_in(ngrams.vocabulary, words.vocabulary)
        .fill_null(-FIRST_WORD)
        .to_numpy()
    )
    range_starts, counts = index.search(
        (shard_word_ids + FIRST_WORD)[ngrams.words], ngrams.ends, ngrams.lengths
    )

    # Identical n-grams from different items share an index range, so locate them only once.
    matches = np.flatnonzero(counts)
    matches = matches[
        np.lexsort(
            (ngrams.items[matches], ngrams.lengths[matches], range_starts[matches])
        )
    ]
    matches = matches[
        run_start_mask(
            range_starts[matches], ngrams.lengths[matches], ngrams.items[matches]
        )
    ]
    group_starts = np.flatnonzero(
        run_start_mask(range_starts[matches], ngrams.lengths[matches])
    )
    distinct = matches[group_starts]
    positions = index.locate(concat_ranges(range_starts[distinct], counts[distinct]))
    group_ids = np.repeat(np.arange(len(group_starts)), counts[distinct])
    text_starts = words.offsets + np.arange(len(words.offsets))
    rows = text_starts.searchsorted(positions, "right") - 1
    starts = positions - text_starts[rows]
    spans = merge_spans(rows, starts, starts + ngrams.lengths[distinct][group_ids])

    rows, group_ids = np.divmod(np.unique(rows << 32 | group_ids), 2**32)
    item_counts = np.diff(group_starts, append=len(matches))[group_ids]
    item_indices = ngrams.items[
        matches[concat_ranges(group_starts[group_ids], item_counts)]
    ]
    rows, item_indices = np.divmod(
        np.unique(np.repeat(rows, item_counts) << 32 | item_indices), 2**32
    )
    return spans, rows, ngrams.item_ids.take(item_indices)
