import math
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hearthledger.llm import mixing
from hearthledger.llm.mixing import apply_mix, plan_mix, compute_source_targets
from hearthledger.llm.queries import cycling_weights
from hearthledger.sources.scratch import create_local_df
from tests.comparing import rows_of
from tests.llm.corpora import (
    create_documents_df,
    clean_rows,
    edge_case_rows,
    random_text,
    spaced_words,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot"] * 6 + ["b", "b", "Z", "é", None]
ROWS = [
    *((i, random_text(i, 5 + i % 400), SOURCES[i % 11]) for i in range(900)),
    *[(1000, "a tiny source", "tiny"), (1001, None, "void")],
    *((doc_id, text, "b") for doc_id, text in edge_case_rows()),
]


def create_source_sizes_df(spark, sizes):
    return create_local_df(spark, sizes.items(), "source string, source_size long")


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes_df = create_source_sizes_df(spark, {"a": 1, "b": 10, "c": 89, "d": 0})

    def get_targets(weights):
        return dict(
            rows_of(
                compute_source_targets(sizes_df, weights, 1.0, 3), "source", "target"
            )
        )

    assert get_targets({"a": 2, "b": 1, "c": 1, "d": 1}) == {
        "a": 3,
        "b": 30,
        "c": 67,
        "d": 0,
    }
    assert get_targets({"b": 1}) == {"a": 0, "b": 30, "c": 0, "d": 0}
    assert get_targets({}) == dict.fromkeys("abcd", 0)
    with pytest.raises(ValueError, match="negative"):
        get_targets({"a": -1})


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    weights_df = cycling_weights(
        create_source_sizes_df(spark, dict.fromkeys([None, "é", "b", "Z"], 1))
    )
    assert dict(rows_of(weights_df, "source", "weight")) == {
        "Z": 1,
        "b": 2,
        "é": 3,
        None: 1,
    }


def reference_sampling_key(doc_id, text, seed):
    """Return an exponential variate derived from the ID hash, divided by the text's letter ratio."""
    seed_hash = xxhash.xxh64_intdigest(struct.pack("<i", seed), 42)
    uniform = (
        (xxhash.xxh64_intdigest(struct.pack("<q", doc_id), seed_hash) >> 12) + 0.5
    ) / 2**52
    non_space_chars = text.replace(" ", "")
    return -math.log(uniform) / (
        sum(map(str.isalpha, non_space_chars)) / len(non_space_chars)
    )


def test_sampled_documents_match_sorted_prefix_reference(spark, as_if_large):
    weights = {"hot": 1, "b": 2, "Z": 1, "é": 0.5, None: 0.25}
    rows = [
        (i, random_text(i, 5 + i % 90) + " word" * (i % 7) ** 2, SOURCES[i % 11])
        for i in range(900)
    ]
    budget = sum(len(text.split()) for _, text, _ in rows)
    expected = {}
    for source, weight in weights.items():
        source_docs = sorted(
            (reference_sampling_key(i, t, 3), i, len(t.split()))
            for i, t, s in rows
            if s == source
        )
        target = budget * weight / sum(weights.values())
        epochs, remaining_budget = divmod(
            target, sum(size for _, _, size in source_docs)
        )
        assert epochs < 3
        for _, doc_id, size in source_docs:
            expected[doc_id] = epochs + (size / 2 <= remaining_budget)
            remaining_budget -= size
    plan_df = plan_mix(
        create_documents_df(spark, rows, SOURCE_DOCUMENT_SCHEMA), weights, seed=3
    )
    assert dict(rows_of(plan_df, "doc_id", "copies")) == expected
    assert set(expected.values()) == {0, 1, 2, 3}


def test_mixes_all_sources_in_skewed_high_cardinality_crawl(spark):
    docs_df = spark.range(180_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(1 + id % 17)) AS text",
        "IF(id % 3 = 0, 'large', concat('host', id)) AS source",
    )
    source_stats = (
        plan_mix(docs_df, cycling_weights)
        .groupBy("source", "source_size", "target")
        .agg(F.sum("taken").alias("taken"))
        .toArrow()
        .sort_by("source")
    )
    sizes, targets, sampled_sizes = (
        source_stats[name].to_numpy() for name in source_stats.column_names[1:]
    )
    assert len(sizes) == 120_001
    weights = np.arange(len(sizes)) % 3 + 1
    expected = sizes.sum() * weights / weights.sum()
    while excess := np.maximum(expected - 3 * sizes, 0).sum():
        uncapped_weights = weights * (expected < 3 * sizes)
        expected = (
            np.minimum(expected, 3 * sizes)
            + excess * uncapped_weights / uncapped_weights.sum()
        )
    np.testing.assert_allclose(targets, expected)
    assert np.abs(sampled_sizes - targets).max() <= 17 / 2


def test_mix_plan_is_unchanged_when_targets_are_not_broadcast(
    spark, as_if_large, monkeypatch
):
    docs_df = create_documents_df(spark, ROWS, SOURCE_DOCUMENT_SCHEMA)
    broadcast_result = rows_of(plan_mix(docs_df, cycling_weights))
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    assert rows_of(plan_mix(docs_df, cycling_weights)) == broadcast_result


def test_source_targets_are_filled_with_full_epochs_first(spark):
    plan_df = plan_mix(
        create_documents_df(spark, ROWS, SOURCE_DOCUMENT_SCHEMA), cycling_weights
    )
    sizes = sorted(
        (doc_id, len(spaced_words(text))) for doc_id, text, _ in clean_rows(ROWS)
    )
    assert rows_of(plan_df, "doc_id", "size") == sizes
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    assert round(sum(rows[0].target for rows in rows_by_source.values())) == sum(
        n for _, n in sizes
    )
    for rows in rows_by_source.values():
        target, source_size = rows[0].target, rows[0].source_size
        assert source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert all(
            row.copies - target // source_size in (0, 1) for row in rows if row.size
        )
        assert all(row.taken == row.copies * row.size <= 3 * row.size for row in rows)
    rerun_df = plan_mix(
        create_documents_df(spark, ROWS[::-1], SOURCE_DOCUMENT_SCHEMA, partitions=5),
        cycling_weights,
    )
    assert rows_of(rerun_df) == rows_of(plan_df)


def test_higher_quality_documents_are_sampled_more_often(spark):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "'two words' AS text", "'s' AS source"
    )
    quality = F.expr("CASE doc_id % 3 WHEN 0 THEN 4 WHEN 1 THEN 1 END")
    sampled_df = plan_mix(
        docs_df, {"s": 1}, budget_share=0.0625, quality=quality
    ).filter("copies > 0")
    sample_counts = Counter(row.doc_id % 3 for row in sampled_df.collect())
    assert 3 < sample_counts[0] / sample_counts[1] < 5 and sample_counts[2] == 0


def test_apply_mix_emits_one_row_per_planned_copy(spark):
    docs_df = create_documents_df(spark, ROWS, SOURCE_DOCUMENT_SCHEMA)
    plan_df = plan_mix(docs_df, cycling_weights)
    copy_counts = rows_of(plan_df.groupBy("doc_id").agg(F.sum("copies")))
    mixed_df = apply_mix(docs_df, plan_df)
    assert sorted(mixed_df.columns) == sorted(docs_df.columns)
    assert rows_of(mixed_df, "doc_id", "epoch") == [
        (i, e) for i, n in copy_counts for e in range(n)
    ]


def test_handles_empty_input(spark):
    assert (
        rows_of(
            plan_mix(
                create_documents_df(spark, [], SOURCE_DOCUMENT_SCHEMA), cycling_weights
            )
        )
        == []
    )
