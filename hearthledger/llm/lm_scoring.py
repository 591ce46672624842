"""Document scoring with a back-off n-gram model trained on corpus-wide counts.

The model is unpruned, so it stays distributed. Each document shard emits its distinct n-grams with
their counts in the shard's training texts. The counts are aggregated by hash range and the totals
joined back by shard. Each shard then builds and traverses only the states and arcs reachable from
its own texts. Frequent n-grams cause no skew, as every n-gram has at most one entry per shard.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.arrays import (
    WHITESPACE,
    columns,
    extend_hashes,
    lengths_to_offsets,
    split_words,
)
from hearthledger.llm.backoff import (
    END,
    BackoffAutomaton,
    NGrams,
    Smoothing,
    token_probabilities,
)
from hearthledger.llm.count_exchange import (
    REQUEST_SCHEMA,
    SINGLE,
    CorpusTotals,
    answer_requests,
    group_round_robin,
    pack_requests,
    read_totals,
)
from hearthledger.llm.frames import select_document_bytes, get_partition_count

SHARD_BYTES = 6 * 2**20
SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


class Shard(NamedTuple):
    """The concatenated tokens of a shard's texts, with their n-grams of each order."""

    tokens: np.ndarray
    offsets: np.ndarray
    levels: list[NGrams]

    def keys(self) -> np.ndarray:
        return np.concatenate([ngrams.key for ngrams in self.levels])


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 2,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Train an n-gram model on the documents that are not `held_out`, then score all documents.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. For each
    row, returns `doc_id`, `held_out`, `n_tokens`, `n_known` (seen in training), `train_tokens`, the
    log10 probability under the unigram model (`base_score`) and the full model (`score`), and
    `perplexity`. N-grams are identified across shards by 64-bit hashes.

    A null or empty text is a single end token. A null `held_out` is treated as false. Duplicate
    rows are counted and scored each time, and long texts are not truncated. With no training texts,
    every score is 0. Rows with a null ID and extra columns are dropped, and empty input yields an
    empty result.
    """
    if (
        order < 1
        or smoothing.prior_tokens <= 0
        or not 0 <= smoothing.shorter_share <= 1
    ):
        raise ValueError(
            "The order and the prior must be positive, and the share within 0 and 1"
        )
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = select_document_bytes(docs, is_held_out.alias("held_out"))
    total_bytes = texts.agg(F.sum(F.length("text") + 16)).first()[0] or 0
    n_shards = get_partition_count(
        docs.sparkSession, total_bytes * max(order - 1, 1), SHARD_BYTES
    )
    # Shard deterministically by document ID so that a retried task requests the same n-grams.
    texts = texts.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), n_shards).cast("int")
    )

    def request_counts(rows: pa.Table) -> pa.Table:
        return _build_count_requests(
            _read_shard(rows, order), rows["shard"][0].as_py(), n_shards
        )

    def score_shard(rows: pa.Table, shard_responses: pa.Table) -> pa.Table:
        totals = read_totals(shard_responses)
        return _scores(
            rows,
            _with_corpus_counts(_read_shard(rows, order), totals),
            totals,
            smoothing,
        )

    responses = answer_requests(
        group_round_robin(texts, "shard", n_shards).applyInArrow(
            request_counts, REQUEST_SCHEMA
        ),
        n_shards,
    )
    cogrouped = group_round_robin(texts, "shard", n_shards).cogroup(
        group_round_robin(responses, "sender", n_shards)
    )
    scores = cogrouped.applyInArrow(score_shard, SCORE_SCHEMA)
    return scores.withColumn("perplexity", F.expr("power(10, -score / n_tokens)"))


def _read_shard(rows: pa.Table, order: int) -> Shard:
    words = split_words(rows["text"], WHITESPACE)
    tokens = np.insert(words.ids + 1, words.offsets[1:], END)
    token_keys = np.insert(words.vocabulary_hashes(), END, 0) | SINGLE
    doc_lengths = np.diff(words.offsets) + 1
    offsets = lengths_to_offsets(doc_lengths)
    vocab_size = len(token_keys)
    is_training = np.repeat(~rows["held_out"].to_numpy(), doc_lengths)

    empty = np.zeros(vocab_size, np.int32)
    counts = np.bincount(tokens[is_training], minlength=vocab_size)
    levels = [NGrams(empty, empty, np.arange(vocab_size), token_keys, counts)]
    # `ngram_ids` identifies the n-gram ending at each token; `in_bounds` is false where that
    # n-gram would cross a document boundary.
    ngram_ids = tokens.copy()
    in_bounds = np.ones(len(tokens), bool)
    for length in range(2, order + 1):
        pairs = (
            np.roll(ngram_ids, 1)[in_bounds].astype(np.int64) * vocab_size
            + tokens[in_bounds]
        )
        pairs, pair_ids = np.unique(pairs, return_inverse=True)
        history, token = (
            part.astype(np.int32) for part in np.divmod(pairs, vocab_size)
        )
        suffix = np.empty(len(pairs), np.int32)
        suffix[pair_ids] = ngram_ids[in_bounds]
        keys = extend_hashes(levels[-1].key[history], token_keys[token]) & ~SINGLE
        counts = np.bincount(pair_ids[is_training[in_bounds]], minlength=len(pairs))
        levels.append(NGrams(history, suffix, token, keys, counts))
        ngram_ids[in_bounds] = pair_ids
        in_bounds[(offsets[:-1] + length - 2)[doc_lengths > length - 2]] = False
    return Shard(tokens, offsets, levels)


def _build_count_requests(shard: Shard, number: int, n_shards: int) -> pa.Table:
    keys = shard.keys()
    key_order = keys.argsort()
    keys = keys[key_order]
    counts = np.concatenate([ngrams.count for ngrams in shard.levels])[key_order]
    return pack_requests(keys, counts, number, n_shards)


def _with_corpus_counts(shard: Shard, corpus: CorpusTotals) -> Shard:
    """Replace the shard's local counts with the corpus-wide counts, which are sorted by key."""
    key_order = shard.keys().argsort()
    totals = np.empty(len(key_order), np.int64)
    totals[key_order] = corpus.counts
    level_counts = np.split(
        totals, np.cumsum([len(ngrams.key) for ngrams in shard.levels])
    )
    return shard._replace(
        levels=[
            ngrams._replace(count=counts)
            for ngrams, counts in zip(shard.levels, level_counts)
        ]
    )


def _scores(
    rows: pa.Table, shard: Shard, corpus: CorpusTotals, smoothing: Smoothing
) -> pa.Table:
    counts = shard.levels[0].count
    unigram_probs = token_probabilities(counts, corpus.tokens, corpus.types)
    token_scores = BackoffAutomaton(shard.levels, unigram_probs, smoothing).traverse(
        shard.tokens
    )
    doc_ids, held_out = columns(rows, "doc_id", "held_out")
    starts = shard.offsets[:-1]
    return pa.table(
        {
            "doc_id": doc_ids,
            "held_out": held_out,
            "n_tokens": np.diff(shard.offsets),
            "n_known": np.add.reduceat(
                (counts > 0)[shard.tokens], starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(rows), corpus.tokens),
            "base_score": np.add.reduceat(
                np.log10(unigram_probs)[shard.tokens], starts
            ),
            "score": np.add.reduceat(token_scores, starts),
        }
    )
