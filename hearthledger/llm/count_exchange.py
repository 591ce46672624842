"""Aggregate counts by key across any number of shards and return the totals to each shard.

This is a salted aggregation over packed rows. For n shards there are about sqrt(n) salts and
sqrt(n) hash ranges. Each shard sends one row of delta-encoded keys per range to the groups for its
salt. Each group forwards its subtotals, in the same format, to sqrt(n) owners of finer ranges.
Totals are returned in key order, so replies omit the keys. At any scale, a group or owner reads
about as much data as one shard sends, in sqrt(n) rows, even for a hot key present in every shard.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from hearthledger.llm.arrays import lengths_to_offsets
from hearthledger.llm.coding import planes_decode, planes_encode

# Flag bit for vocabulary keys. Every shard receives the vocabulary's size and total count.
SINGLE = np.uint64(1)
REQUEST_SCHEMA = "sender int, receiver int, key_gaps binary, counts binary"
REPLY_SCHEMA = "sender int, receiver int, totals binary, tokens long, types long"


class CorpusTotals(NamedTuple):
    """Corpus-wide `counts` for a set of keys, plus the vocabulary's total count and size."""

    counts: np.ndarray
    tokens: int
    types: int


class _MergedRequests(NamedTuple):
    """Distinct keys across requests, their summed counts, and each request's indices into them."""

    keys: np.ndarray
    counts: np.ndarray
    places: list[np.ndarray]


def group_round_robin(df: DataFrame, id_col: str, num_groups: int) -> GroupedData:
    """Group by an integer column, assigning about `num_groups` groups round-robin to partitions."""
    num_partitions = min(
        num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(num_partitions, id_col).groupBy(id_col)


def get_range_and_salt_counts(num_shards: int) -> tuple[int, int]:
    num_ranges = math.isqrt(num_shards - 1) + 1
    return num_ranges, math.ceil(num_shards / num_ranges)


def pack_requests(
    keys: np.ndarray, counts: np.ndarray, shard_id: int, num_shards: int
) -> pa.Table:
    """Pack a shard's sorted keys and their counts into one row per group for its salt."""
    num_ranges, num_salts = get_range_and_salt_counts(num_shards)
    bounds = _assign_key_owners(keys, num_shards).searchsorted(
        np.arange(num_ranges + 1) * num_salts
    )
    return _build_requests(
        keys,
        counts,
        bounds,
        shard_id,
        first_receiver=shard_id // num_ranges * num_ranges,
    )


def answer_requests(requests: DataFrame, num_shards: int) -> DataFrame:
    """Return one reply per request, for its `sender` to decode with `read_totals`."""
    num_ranges, num_salts = get_range_and_salt_counts(num_shards)

    def forward_subtotals(table: pa.Table) -> pa.Table:
        (keys, subtotals, _), group_id = (
            _merge_requests(table),
            table["receiver"][0].as_py(),
        )
        first_owner = group_id % num_ranges * num_salts
        bounds = _assign_key_owners(keys, num_shards).searchsorted(
            first_owner + np.arange(num_salts + 1)
        )
        return _build_requests(keys, subtotals, bounds, group_id, first_owner)

    def aggregate_totals(table: pa.Table) -> pa.Table:
        keys, counts, key_indices = _merge_requests(table)
        vocab_counts = counts[keys & SINGLE == SINGLE]
        return _build_replies(
            table,
            key_indices,
            CorpusTotals(counts, vocab_counts.sum(), np.count_nonzero(vocab_counts)),
        )

    def reply_to_shards(table: pa.Table, replies: pa.Table) -> pa.Table:
        return _build_replies(
            table, _merge_requests(table).places, read_totals(replies)
        )

    groups = group_round_robin(requests, "receiver", num_shards)
    owners = group_round_robin(
        groups.applyInArrow(forward_subtotals, REQUEST_SCHEMA), "receiver", num_shards
    )
    totals = group_round_robin(
        owners.applyInArrow(aggregate_totals, REPLY_SCHEMA), "sender", num_shards
    )
    return groups.cogroup(totals).applyInArrow(reply_to_shards, REPLY_SCHEMA)


def read_totals(replies: pa.Table) -> CorpusTotals:
    """Decode all replies to one sender into totals aligned with its sorted keys."""
    counts = np.concatenate(_decode_messages(replies.sort_by("receiver")["totals"]))
    return CorpusTotals(
        counts, *(replies[name].to_numpy().sum() for name in ("tokens", "types"))
    )


def _assign_key_owners(keys: np.ndarray, num_shards: int) -> np.ndarray:
    num_owners = np.uint64(math.prod(get_range_and_salt_counts(num_shards)))
    return ((keys >> np.uint64(32)) * num_owners >> np.uint64(32)).view(np.int64)


def _build_requests(
    keys: np.ndarray,
    counts: np.ndarray,
    bounds: np.ndarray,
    sender: int,
    first_receiver: int,
) -> pa.Table:
    """Build one request per range, even if empty, as its reply has the range's vocabulary stats."""
    slices = [slice(*pair) for pair in pairwise(bounds)]
    return pa.table(
        {
            "sender": np.full(len(slices), sender, np.int32),
            "receiver": first_receiver + np.arange(len(slices), dtype=np.int32),
            "key_gaps": [
                planes_encode(np.diff(keys[part], prepend=np.uint64(0)))
                for part in slices
            ],
            "counts": [planes_encode(counts[part]) for part in slices],
        }
    )


def _merge_requests(requests: pa.Table) -> _MergedRequests:
    request_keys = [
        np.cumsum(deltas) for deltas in _decode_messages(requests["key_gaps"])
    ]
    keys, key_indices = np.unique(np.concatenate(request_keys), return_inverse=True)
    counts = np.bincount(
        key_indices, np.concatenate(_decode_messages(requests["counts"]))
    ).astype(np.int64)
    return _MergedRequests(
        keys,
        counts,
        np.split(key_indices, lengths_to_offsets(list(map(len, request_keys)))[1:-1]),
    )


def _build_replies(
    requests: pa.Table, key_indices: list[np.ndarray], totals: CorpusTotals
) -> pa.Table:
    return pa.table(
        {
            "sender": requests["sender"],
            "receiver": requests["receiver"],
            "totals": [
                planes_encode(totals.counts[indices]) for indices in key_indices
            ],
            "tokens": np.full(len(requests), totals.tokens),
            "types": np.full(len(requests), totals.types),
        }
    )


def _decode_messages(messages: pa.ChunkedArray) -> list[np.ndarray]:
    return list(map(planes_decode, messages.to_pylist()))
