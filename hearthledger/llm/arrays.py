"""NumPy and Arrow helpers for processing batches of texts as flat arrays."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
# Odd constants with well-mixed bits, from the SplitMix64 generator.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class TokenizedBatch(NamedTuple):
    """A batch of tokenized texts. Text `i` has the word IDs `ids[offsets[i] : offsets[i + 1]]`."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array, separators: bytes) -> TokenizedBatch:
    """Lowercase A-Z and tokenize on `separators`, which must be ASCII and include the space."""
    data, offsets = flatten_bytes(texts)
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    normalized = data.tobytes().translate(translation_table)
    is_word_byte = np.frombuffer(normalized, np.uint8) != ord(" ")
    is_continuation = np.zeros(len(is_word_byte) + 1, bool)
    is_continuation[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    is_continuation[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
    words = build_binary_array(
        normalized.translate(None, b" "), lengths_to_offsets(ends - starts)
    )
    encoded = words.dictionary_encode()
    return TokenizedBatch(
        encoded.indices.to_numpy(),
        starts.searchsorted(offsets),
        encoded.dictionary,
        starts,
        ends,
    )


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and text offsets, including the end. Nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_struct_lists(
    row_indices: np.ndarray, row_count: int, **fields: np.ndarray
) -> pa.Array:
    """Build one list of structs per row from flat field arrays and their ascending row indices."""
    offsets = row_indices.searchsorted(np.arange(row_count + 1)).astype(np.int32)
    values = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, values)


def flatten_struct_lists(lists: pa.Array, *names: str) -> list[np.ndarray]:
    """Return each struct's row index, then the named fields. Inverse of `build_struct_lists`."""
    row_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return [row_indices, *(lists.flatten().field(name).to_numpy() for name in names)]


def columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def iter_slices_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of about `target_bytes` each, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return iter_run_slices(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_bytes)
    )


def iter_run_slices(is_run_start: np.ndarray) -> Iterator[slice]:
    bounds = [*np.flatnonzero(is_run_start).tolist(), len(is_run_start)]
    return map(slice, bounds, bounds[1:])


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with equal keys. The caller must bound the run size."""
    pending = None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        *complete, pending = (
            rows[run] for run in iter_run_slices(run_start_mask(*columns(rows, *keys)))
        )
        yield from complete
    if pending is not None:
        yield pending


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def singleton_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask marking runs of length one."""
    return is_run_start & np.roll(is_run_start, -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort half-open spans and merge overlapping or adjacent spans within each row."""
    order = np.lexsort((starts, row_indices))
    row_indices = row_indices[order]
    starts = starts[order]
    ends = ends[order]
    row_shift = np.cumsum(run_start_mask(row_indices)) << 32
    max_end = np.maximum.accumulate(ends + row_shift)
    is_start = np.ones(len(row_indices), bool)
    is_start[1:] = (starts + row_shift)[1:] > max_end[:-1]
    return (
        row_indices[is_start],
        starts[is_start].astype(np.int64),
        (max_end - row_shift)[np.roll(is_start, -1)],
    )


def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove (start, end) byte spans from each text. Spans must be sorted and disjoint."""
    data, offsets = flatten_bytes(texts)
    row_indices, starts, ends = flatten_struct_lists(spans, "start", "end")
    bounds = (np.column_stack([starts, ends]) + offsets[row_indices, None]).ravel()
    segment_lengths = np.diff(bounds, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_before = lengths_to_offsets(ends - starts)[
        row_indices.searchsorted(np.arange(len(offsets)))
    ]
    return build_binary_array(data[keep_mask], offsets - removed_before)


def extend_hashes(prefix_hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash word sequences by combining each prefix hash with the hash of the last word."""
    mixed = prefix_hashes * HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(29)
    mixed += words
    mixed *= HASH_MULTIPLIERS[1]
    return mixed ^ (mixed >> np.uint64(32))
