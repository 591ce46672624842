import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthledger.llm import count_exchange, lm_scoring
from hearthledger.llm.backoff import Smoothing
from hearthledger.llm.coding import planes_decode
from hearthledger.llm.lm_scoring import score_documents
from hearthledger.llm.queries import document_likelihoods
from tests.comparing import rows_of
from tests.llm.corpora import (
    create_documents_df,
    clean_rows,
    edge_case_rows,
    random_text,
    spaced_words,
)

BOUNDARY_TOKEN = None
ROWS = [
    *((i, random_text(i, i % 23, vocabulary=4 + i % 9).title()) for i in range(150)),
    *edge_case_rows(),
]
SMOOTHING = Smoothing(prior_tokens=3, shorter_share=0.2)


def context_token_pairs(text, order):
    tokens = [BOUNDARY_TOKEN, *spaced_words(text), BOUNDARY_TOKEN]
    return [
        (tuple(tokens[max(i - order + 1, 0) : i]), tokens[i])
        for i in range(1, len(tokens))
    ]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.grams, self.contexts = Counter(), Counter()
        for text in texts:
            for context, token in context_token_pairs(text, order):
                for start in range(len(context) + 1):
                    self.grams[context[start:], token] += 1
                    self.contexts[context[start:]] += 1
        self.types = [token for context, token in self.grams if not context]

    def probability(self, context, token):
        if not context:
            return (self.grams[(), token] + 1) / (
                self.contexts[()] + len(self.types) + 1
            )
        backoff_prob, (prior, backoff_weight) = (
            self.probability(context[1:], token),
            SMOOTHING,
        )
        ngram_count = self.grams[context, token]
        context_count = self.contexts[context]
        posterior = (ngram_count + prior * backoff_prob) / (context_count + prior)
        return (1 - backoff_weight) * posterior + backoff_weight * backoff_prob


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_automaton_scores_match_reference_model(spark, order):
    model = ReferenceNgramModel(
        [text for doc_id, text in clean_rows(ROWS) if doc_id % 3], order
    )
    scores_df = score_documents(
        create_documents_df(spark, ROWS), F.col("doc_id") % 3 == 0, order, SMOOTHING
    )
    for row, (doc_id, text) in zip(
        rows_of(scores_df), sorted(clean_rows(ROWS)), strict=True
    ):
        ngrams = context_token_pairs(text, order)
        in_vocab_count = sum(model.grams[(), token] > 0 for _, token in ngrams)
        unigram_score = sum(
            math.log10(model.probability((), token)) for _, token in ngrams
        )
        score = sum(math.log10(model.probability(*ngram)) for ngram in ngrams)
        assert row[:5] == (
            doc_id,
            doc_id % 3 == 0,
            len(ngrams),
            in_vocab_count,
            model.contexts[()],
        )
        assert row[5:] == pytest.approx(
            (unigram_score, score, 10 ** (-score / len(ngrams))), rel=1e-9
        )


@pytest.mark.parametrize("shard_bytes", [8000, 30_000])
def test_salting_does_not_change_scores(spark, monkeypatch, shard_bytes):
    docs_df = create_documents_df(spark, ROWS)
    is_held_out = F.col("doc_id") % 3 == 0
    baseline_scores = rows_of(score_documents(docs_df, is_held_out))
    monkeypatch.setattr(lm_scoring, "SHARD_BYTES", shard_bytes)
    assert rows_of(score_documents(docs_df, is_held_out)) == baseline_scores


@pytest.mark.parametrize("shards", [1, 2**14, 2**14 + 1, 17_000_000])
def test_fan_out_is_square_root_of_shard_count(shards):
    keys = np.arange(2**16, dtype=np.uint64) << np.uint64(48)
    requests = count_exchange.pack_requests(
        keys, np.ones_like(keys), shards - 1, shards
    )
    assert (
        len(requests)
        == max(count_exchange.get_range_and_salt_counts(shards))
        == math.ceil(shards**0.5)
    )
    decoded_keys = [
        planes_decode(deltas).cumsum() for deltas in requests["key_gaps"].to_pylist()
    ]
    assert np.array_equal(np.concatenate(decoded_keys), keys)


def test_more_salts_add_no_shuffles(spark, monkeypatch):
    def count_shuffles(shard_bytes):
        monkeypatch.setattr(lm_scoring, "SHARD_BYTES", shard_bytes)
        scores_df = score_documents(create_documents_df(spark, ROWS))
        return (
            scores_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        )

    assert count_shuffles(1) == count_shuffles(10**9)


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceNgramModel([text for _, text in ROWS[:150]], 3)
    for context in [(), (BOUNDARY_TOKEN,), ("w1", "w2"), ("unknown", "w0")]:
        total = sum(
            model.probability(context, token) for token in [*model.types, "unknown"]
        )
        assert total == pytest.approx(1)


def test_ngram_model_outperforms_unigram_on_held_out_text(spark, data_dir):
    held_out_df = document_likelihoods(spark, data_dir).filter("held_out")
    assert held_out_df.agg(F.sum("score") > F.sum("base_score")).first()[0]


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores_df = score_documents(
        create_documents_df(spark, [(1, "a b")]), F.lit(True)
    )
    assert rows_of(untrained_scores_df) == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert rows_of(score_documents(create_documents_df(spark, []))) == []


def test_texts_requests_and_responses_are_each_shuffled_once(spark, tiny_dir):
    scores_df = document_likelihoods(spark, tiny_dir)
    scores_df.collect()
    final_plan = (
        scores_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial")[0]
    )
    assert "ReusedExchange" in final_plan and "hashpartitioning" not in final_plan
    assert (
        "Subquery" not in final_plan and final_plan.count("FlatMapGroupsInArrow") == 3
    )
