"""Exact deduplication using a Golomb-coded fingerprint exchange.

Most documents are unique, and a few bytes per document are enough to prove it (Sanders, Schlag and
Mueller, 2013). Each partition sends its sorted, delta-encoded fingerprints to the owners of their
hash ranges and receives one bit per fingerprint indicating whether another partition also sent it.
Full texts are compared only for the remaining duplicate candidates.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.arrays import (
    columns,
    run_start_mask,
    lengths_to_offsets,
    iter_run_slices,
)
from hearthledger.llm.coding import golomb_decode, golomb_encode
from hearthledger.llm.frames import (
    ascii_lower,
    select_document_texts,
    get_partition_count,
    salted_join,
)
from hearthledger.llm.sparse_join import SparseTable
from hearthledger.sources.scratch import materialize

FINGERPRINTS_PER_TASK = 2_000_000
ENVELOPE_SCHEMA = "sender long, owner long"


def find_exact_duplicates(
    docs: DataFrame, false_positive_rate: float = 0.001
) -> DataFrame:
    """Group documents whose texts are identical after lowercasing A-Z.

    For each row, returns `doc_id`, `keep_id` (the group's largest id), `group_size`, `kept` and
    the `text_sha256` of the lowercased text. `false_positive_rate` is the fraction of unique
    documents that are compared unnecessarily; it affects shuffle volume but never the result.

    Null and empty texts form one group. Duplicate rows each count towards `group_size` and get the
    same result. Texts are compared in full regardless of length. Rows with a null id and extra
    columns are ignored, and empty input produces an empty result.
    """
    texts = select_document_texts(docs)
    digest = F.arrow_udf(_compute_digests, "string")(F.col("text").cast("binary"))
    digests = materialize(texts.select("doc_id", digest.alias("text_sha256")))
    candidates = SparseTable(find_duplicate_candidates(digests, false_positive_rate))
    unique_docs = candidates.unlisted(digests).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    groups = unique_docs.unionByName(_verify_duplicates(candidates.listed(texts)))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


def find_duplicate_candidates(
    digests: DataFrame, false_positive_rate: float
) -> DataFrame:
    """Return the `doc_id` of rows whose fingerprint (a few bits of `text_sha256`) is not unique."""
    num_docs = digests.count()
    num_owners = get_partition_count(
        digests.sparkSession, num_docs, FINGERPRINTS_PER_TASK
    )
    owner_range = min(int(num_docs / false_positive_rate), 2**60) // num_owners + 1
    leading_bits = F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long")
    fingerprints = digests.select(
        "doc_id", (leading_bits % (num_owners * owner_range)).alias("value")
    )
    # Materialize so each reply joins to the exact request it answers, even if tasks are retried.
    requests = materialize(
        fingerprints.mapInArrow(
            partial(_build_fingerprint_messages, owner_range=owner_range),
            f"{ENVELOPE_SCHEMA}, count long, codes binary, copies array<long>, doc_ids array<long>",
        )
    )
    replies = (
        requests.select("sender", "owner", "count", "codes")
        .groupBy("owner")
        .applyInArrow(_build_replies, f"{ENVELOPE_SCHEMA}, bitmap binary")
    )
    joined = requests.drop("count", "codes").join(
        replies.hint("merge"), ["sender", "owner"]
    )
    return joined.mapInArrow(_read_replies, "doc_id long")


def _compute_digests(texts: pa.Array) -> pa.Array:
    digests = [hashlib.sha256(text.as_py().lower()).hexdigest() for text in texts]
    return pa.array(digests, pa.string())


def _build_fingerprint_messages(
    batches: Iterator[pa.RecordBatch], owner_range: int
) -> Iterator[pa.RecordBatch]:
    """Build one message per owner for each block, deduplicating fingerprints within the block."""
    for block_id, block in enumerate(_iter_blocks(batches)):
        doc_ids, fingerprints = columns(block.sort_by("value"), "doc_id", "value")
        fingerprints, doc_counts = np.unique(fingerprints, return_counts=True)
        owners, fingerprints = np.divmod(fingerprints, owner_range)
        is_run_start = run_start_mask(owners)
        bounds = np.append(np.flatnonzero(is_run_start), len(fingerprints))
        sender = TaskContext.get().partitionId() << 32 | block_id
        yield pa.record_batch(
            {
                "sender": np.full(len(bounds) - 1, sender),
                "owner": owners[is_run_start],
                "count": np.diff(bounds),
                "codes": [
                    golomb_encode(fingerprints[part])
                    for part in iter_run_slices(is_run_start)
                ],
                "copies": pa.ListArray.from_arrays(bounds, doc_counts),
                "doc_ids": pa.ListArray.from_arrays(
                    lengths_to_offsets(doc_counts)[bounds], doc_ids
                ),
            }
        )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= FINGERPRINTS_PER_TASK:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _build_replies(messages: pa.Table) -> pa.Table:
    codes, counts = columns(messages, "codes", "count")
    fingerprints = np.concatenate(list(map(golomb_decode, codes, counts)))
    _, inverse, sender_counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    flags = np.split(sender_counts[inverse] > 1, lengths_to_offsets(counts)[1:-1])
    bitmaps = pa.array([np.packbits(part).tobytes() for part in flags])
    return messages.select(["sender", "owner"]).append_column("bitmap", bitmaps)


def _read_replies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidate_ids = [np.empty(0, np.int64)]
        for bitmap, doc_counts, doc_ids in zip(
            *columns(batch, "bitmap", "copies", "doc_ids")
        ):
            has_remote_match = np.unpackbits(
                np.frombuffer(bitmap, np.uint8), count=len(doc_counts)
            )
            candidate_ids.append(
                doc_ids[np.repeat(doc_counts + has_remote_match > 1, doc_counts)]
            )
        yield pa.record_batch({"doc_id": np.concatenate(candidate_ids)})


def _verify_duplicates(candidates: DataFrame) -> DataFrame:
    """Group candidates by their lowercased bytes, so hash collisions cannot merge distinct texts."""
    normalized = materialize(
        candidates.withColumn("text", ascii_lower("text").cast("binary"))
    )
    groups = normalized.groupBy("text").agg(
        F.max("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
        F.sha2("text", 256).alias("text_sha256"),
    )
    return salted_join(normalized, groups, ["text"], ["doc_id"]).drop("text")
