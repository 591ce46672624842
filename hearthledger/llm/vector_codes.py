"""Compress embeddings to one byte per subvector with product quantisation (Jégou et al., 2011).

Codebooks are trained on all vectors using Lloyd's algorithm with code vector activity detection
(Kaukoranta, Fränti and Nevalainen, 2000). Each subvector is stored with its assigned centroid and
its exact distance to it. If that centroid has not moved, no other unchanged centroid can be closer,
so the subvector is compared only with the centroids that moved. All arithmetic is in integers, so
the codes do not depend on the partitioning.

Vectors are never shuffled. Each iteration scans them once: tasks accumulate partial sums while
assigning subvectors, and only the per-centroid sums are collected. Between iterations each vector
is packed into one binary value, which Spark stores and passes to Python without per-component work.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from hearthledger.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    lengths_to_offsets,
)
from hearthledger.sources.scratch import IterationCheckpointer

# Maximum number of values across all codebooks, which are sent to every task.
CODEBOOK_NUMBERS = 2**22
SUBVECTOR_BATCH_SIZE = 1024
# Wide enough for any component whose squared errors fit in 64 bits.
COMPONENT_DTYPE = np.dtype("<i4")


class Codebooks(NamedTuple):
    """Trained codebooks. `entries[part, index]` is a subvector centroid, multiplied by `scale`."""

    entries: np.ndarray
    scale: int

    def decoded(self, code: str | Column) -> Column:
        """Reconstruct the approximate vector for each `code`."""
        entries, scale = self

        def decode(codes: pa.Array) -> pa.Array:
            indexes = flatten_bytes(codes)[0].reshape(-1, len(entries))
            vectors = (entries[np.arange(len(entries)), indexes] + 0.5) / scale
            is_valid = codes.is_valid().to_numpy(zero_copy_only=False)
            return _to_list_array(vectors).take(
                pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
            )

        return F.arrow_udf(decode, "array<double>")(code)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per `part` and `entry`. Store it with the codes, as decoding needs it."""
        parts, entries = np.indices(self.entries.shape[:2]).reshape(2, -1)
        rows = {
            "part": parts,
            "entry": entries,
            "components": _to_list_array(self.entries[parts, entries]),
        }
        return spark.createDataFrame(pa.table(rows)).withColumn(
            "scale", F.lit(self.scale)
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Codebooks":
        """Load codebooks from `to_table` output, rejecting an empty, incomplete or mixed table."""
        agg_exprs = (
            "max(part) + 1",
            "max(entry) + 1",
            "max(size(components))",
            "count(*)",
        )
        *shape, count, is_uniform = table.selectExpr(
            *agg_exprs,
            """count(DISTINCT part, entry) = count(components) AND min(least(part, entry)) = 0
               AND count(DISTINCT size(components), scale) = 1""",
        ).first()
        if not is_uniform or count != shape[0] * shape[1]:
            raise ValueError(
                "The table does not hold exactly one whole set of codebooks"
            )
        _check_overflow(shape, largest=0)
        rows = table.toArrow().sort_by([("part", "ascending"), ("entry", "ascending")])
        entries = rows["components"].combine_chunks().flatten().to_numpy()
        return cls(entries.reshape(shape), rows["scale"][0].as_py())


def compress_vectors(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    carry: Sequence[str] = (),
) -> tuple[DataFrame, Codebooks]:
    """Split each `embedding` into equal `parts`, train a codebook per part and encode all vectors.

    Each component x is quantised to floor(scale * x). The codebooks are initialised from the
    `entries` vectors with the smallest `vec_id`s. Each iteration assigns every subvector to its
    nearest centroid, then updates each centroid to the floor of its subvectors' mean; unused
    centroids are unchanged. Returns the encoded rows and the codebooks. Each row has `vec_id`, its
    binary `code`, its squared `error` and a struct of the pass-through columns in `carry`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Short and
    empty vectors are zero-padded to the maximum length, rounded up to a multiple of `parts`. Ties
    go to the lower index. Duplicate rows count separately, and the codebooks are smaller if there
    are fewer rows than `entries`. Other columns are ignored, and empty input gives empty output.
    Raises ValueError if a component could make the error overflow 64 bits; lower `scale` if so.
    """
    if not 1 <= entries <= 256 or min(parts, scale) < 1 or rounds < 0:
        raise ValueError(
            "Use 1 to 256 entries, a positive scale and parts, and no negative rounds"
        )
    checkpointer = IterationCheckpointer()
    state = checkpointer.store(_initialize_state(vectors, parts, scale, carry))
    max_length, max_abs = _get_vector_bounds(state)
    shape = (parts, entries, max(math.ceil(max_length / parts), 1))
    _check_overflow(shape, max_abs)
    book = _initialize_centroids(state, shape)
    moved = np.ones(book.shape[:2], bool)
    for _ in range(rounds):
        if not moved.any():
            break
        checkpoint = checkpointer.store(_assign_codes_with_sums(state, book, moved))
        previous = book
        book = _update_centroids(checkpoint, book)
        state = checkpoint.dropna(subset="vec_id").drop("sums")
        moved = (book != previous).any(axis=2)
    return _select_codes(_assign_codes(state, book, moved)), Codebooks(book, scale)


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, carry: Sequence[str] = ()
) -> DataFrame:
    """Encode new vectors with trained codebooks. Rows are handled as in `compress_vectors`."""
    parts, entries, width = codebooks.entries.shape
    state = _initialize_state(vectors, parts, codebooks.scale, carry)
    max_length, max_abs = _get_vector_bounds(state)
    if max_length > parts * width or not entries:
        raise ValueError("The codebooks are empty, or were trained on shorter vectors")
    _check_overflow(codebooks.entries.shape, max_abs)
    return _select_codes(
        _assign_codes(state, codebooks.entries, np.ones((parts, entries), bool))
    )


def update_assignments(
    points: np.ndarray,
    codes: np.ndarray,
    distances: np.ndarray,
    book: np.ndarray,
    moved: np.ndarray,
) -> None:
    """Update one subspace's `codes` and `distances` in place, given which centroids `moved`."""
    needs_rescan = moved[codes]
    codes[needs_rescan], distances[needs_rescan] = nearest_entries(
        points[needs_rescan], book
    )
    stable = np.flatnonzero(~needs_rescan)
    active = np.flatnonzero(moved)
    if len(active):
        candidates, new_distances = nearest_entries(points[stable], book[active])
        wins_tie = (new_distances == distances[stable]) & (
            active[candidates] < codes[stable]
        )
        better = (new_distances < distances[stable]) | wins_tie
        codes[stable[better]], distances[stable[better]] = (
            active[candidates[better]],
            new_distances[better],
        )


def nearest_entries(
    points: np.ndarray, book: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index (the lowest on ties) and squared distance."""
    max_abs = int(max(np.abs(points).max(initial=0), np.abs(book).max()))
    # Doubles multiply much faster, and are exact while all sums stay below 2^53.
    dtype = np.float64 if 3 * book.shape[1] * max_abs**2 < 2**53 else np.int64
    doubled = (2 * book.T).astype(dtype)
    norms = (book**2).sum(axis=1).astype(dtype)
    nearest = np.empty(len(points), np.int64)
    for start in range(0, len(points), SUBVECTOR_BATCH_SIZE):
        chunk = slice(start, start + SUBVECTOR_BATCH_SIZE)
        nearest[chunk] = (norms - points[chunk].astype(dtype) @ doubled).argmin(axis=1)
    return nearest, ((points - book[nearest]) ** 2).sum(axis=1)


def _initialize_state(
    vectors: DataFrame, parts: int, scale: int, carry: Sequence[str]
) -> DataFrame:
    """Quantise valid vectors. The initial `code` is arbitrary, as all centroids start as moved."""
    input_df = vectors.dropna(subset=["vec_id", "embedding"]).select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>"),
        *([F.struct(*carry).alias("carried")] if carry else []),
    )
    schema = (
        input_df.drop("embedding")
        .schema.add("components", "binary")
        .add("largest", "double")
    )
    placeholders = {
        "code": F.lit(bytes(parts)),
        "distances": F.lit([0] * parts).cast("array<long>"),
    }
    return input_df.mapInArrow(
        partial(_scale_batches, scale=scale), schema
    ).withColumns(placeholders)


def _scale_batches(
    batches: Iterator[pa.RecordBatch], scale: int
) -> Iterator[pa.RecordBatch]:
    """Scale and pack finite vectors, recording the `largest` magnitude for overflow checks."""
    limit = np.iinfo(COMPONENT_DTYPE).max
    for batch in filter(len, batches):
        values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(batch["embedding"].value_lengths().to_numpy())
        scaled = np.floor(
            np.where(np.isinf(values), np.nan, values.clip(-limit, limit)) * scale
        )
        max_abs = np.maximum.reduceat(np.append(np.abs(scaled), 0), offsets[:-1])
        max_abs[np.diff(offsets) == 0] = 0
        int_values = np.nan_to_num(scaled).clip(-limit, limit).astype(COMPONENT_DTYPE)
        components = build_binary_array(
            int_values.tobytes(), offsets * COMPONENT_DTYPE.itemsize
        )
        packed = batch.drop_columns("embedding").append_column("components", components)
        yield packed.append_column("largest", pa.array(max_abs)).filter(
            ~np.isnan(max_abs)
        )


def _get_vector_bounds(state: DataFrame) -> tuple[int, int]:
    """Return the maximum vector length and the maximum absolute component value."""
    max_bytes, max_abs = (
        state.agg(F.max(F.length("components")), F.max("largest")).fillna(0).first()
    )
    return max_bytes // COMPONENT_DTYPE.itemsize, int(max_abs)


def _check_overflow(shape: tuple[int, int, int], largest: int) -> None:
    parts, _, width = shape
    if math.prod(shape) > CODEBOOK_NUMBERS:
        raise ValueError(f"Vectors of {parts * width:,} components need fewer entries")
    if parts * width * (2 * largest) ** 2 >= 2**63:
        raise ValueError(
            f"A scaled component of {largest:,} is too large; lower the scale"
        )


def _initialize_centroids(state: DataFrame, shape: tuple[int, int, int]) -> np.ndarray:
    parts, entries, width = shape
    # Find the cutoff id first, so that tasks do not each send their local top-k vectors.
    cutoff_id = (
        state.select("vec_id").orderBy("vec_id").limit(entries).agg(F.max("vec_id"))
    )
    seed_df = state.filter(F.col("vec_id") <= cutoff_id.first()[0]).select(
        "vec_id", "components"
    )
    packed = (
        seed_df.orderBy("vec_id", "components").limit(entries).toArrow()["components"]
    )
    vectors = _unpack_rows(packed, parts * width, COMPONENT_DTYPE)
    return vectors.reshape(-1, parts, width).swapaxes(0, 1).copy()


def _assign_codes(state: DataFrame, book: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Return the rows with an updated `code` and per-subvector `distances`."""
    return state.mapInArrow(
        partial(_assign_batches, book=book, moved=moved), state.schema
    )


def _assign_codes_with_sums(
    state: DataFrame, book: np.ndarray, moved: np.ndarray
) -> DataFrame:
    """Like `_assign_codes`, but append one row per task containing only its partial `sums`.

    The sums are written with the task's vectors, so retried tasks are not double-counted.
    """
    return state.mapInArrow(
        lambda batches: _append_partial_sums(
            _assign_batches(batches, book, moved), book.shape
        ),
        state.schema.toNullable().add("sums", ArrayType(LongType())),
    )


def _assign_batches(
    batches: Iterator[pa.RecordBatch], book: np.ndarray, moved: np.ndarray
) -> Iterator[pa.RecordBatch]:
    parts, _, width = book.shape
    for batch in filter(len, batches):
        points = _unpack_rows(
            batch["components"], parts * width, COMPONENT_DTYPE
        ).reshape(-1, parts, width)
        codes = _unpack_rows(batch["code"], parts, np.uint8)
        distances = np.array(batch["distances"].flatten()).reshape(-1, parts)
        for part in range(parts):
            update_assignments(
                points[:, part],
                codes[:, part],
                distances[:, part],
                book[part],
                moved[part],
            )
        updated = [
            *batch.columns[:-2],
            _pack_rows(codes.astype(np.uint8)),
            _to_list_array(distances),
        ]
        yield pa.record_batch(updated, batch.column_names)


def _append_partial_sums(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, int, int]
) -> Iterator[pa.RecordBatch]:
    """Yield the batches, then one row of per-centroid component sums and subvector counts."""
    parts, entries, width = shape
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    batch = None
    for batch in batches:
        points = _unpack_rows(
            batch["components"], parts * width, COMPONENT_DTYPE
        ).reshape(-1, width)
        centroid_ids = np.arange(parts) * entries + _unpack_rows(
            batch["code"], parts, np.uint8
        )
        flat_indexes = centroid_ids.reshape(-1, 1) * (width + 1) + np.arange(width + 1)
        np.add.at(
            sums, flat_indexes.ravel(), np.insert(points, width, 1, axis=1).ravel()
        )
        yield batch.append_column("sums", pa.nulls(len(batch), pa.list_(pa.int64())))
    if batch is not None:
        yield batch.take(pa.nulls(1, pa.int64())).append_column(
            "sums", _to_list_array(sums[None])
        )


def _update_centroids(checkpoint: DataFrame, book: np.ndarray) -> np.ndarray:
    """Merge the partial sums and set each used centroid to the floor of its subvectors' mean."""
    parts, entries, width = book.shape
    sums_df = (
        checkpoint.select(F.posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
    )
    sums = (
        sums_df.toArrow()
        .sort_by("pos")["total"]
        .to_numpy()
        .reshape(parts, entries, width + 1)
    )
    totals, counts = sums[..., :-1], sums[..., -1:]
    return np.floor_divide(totals, counts, out=book.copy(), where=counts > 0)


def _select_codes(state: DataFrame) -> DataFrame:
    error = "aggregate(distances, 0L, (total, distance) -> total + distance) AS error"
    return state.selectExpr("vec_id", "code", error, *{"carried"} & set(state.columns))


def _unpack_rows(packed: pa.Array, width: int, number: DTypeLike) -> np.ndarray:
    """Unpack binary values of dtype `number` into matrix rows, zero-padded to `width`."""
    data, offsets = flatten_bytes(packed)
    values = data.view(number)
    matrix = np.zeros((len(packed), width), np.int64)
    matrix[np.arange(width) < np.diff(offsets)[:, None] // values.itemsize] = values
    return matrix


def _pack_rows(rows: np.ndarray) -> pa.Array:
    return build_binary_array(rows.tobytes(), np.arange(len(rows) + 1) * rows[0].nbytes)


def _to_list_array(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1) * math.prod(rows.shape[1:])
    return pa.ListArray.from_arrays(offsets, rows.ravel())
