import hashlib

import pytest

from hearthledger.llm import sparse_join
from hearthledger.llm.exact_dedup import (
    find_exact_duplicates,
    find_duplicate_candidates,
)
from tests.comparing import sort_rows, rows_of
from tests.llm.corpora import (
    create_documents_df,
    clean_rows,
    ascii_lower,
    edge_case_rows,
    random_text,
)

ROWS = [
    *((i, random_text(i % 170, 8)) for i in range(200)),
    *(
        (i, "A third of the Rows" if i % 2 else "a third of the rows")
        for i in range(200, 350)
    ),
    *[(400, "É"), (401, "é"), (402, "x "), (403, "x"), (-5, "X")],
    *edge_case_rows(),
]


def reference_exact_dedup(rows):
    normalized_rows = [(doc_id, ascii_lower(text)) for doc_id, text in clean_rows(rows)]
    for doc_id, text in normalized_rows:
        matching_ids = [
            other_id for other_id, other_text in normalized_rows if other_text == text
        ]
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield doc_id, max(matching_ids), len(matching_ids), doc_id == max(
            matching_ids
        ), digest


@pytest.mark.parametrize("false_alarm_rate, limit", [(0.001, 80_000), (20.0, 0)])
def test_duplicate_groups_are_unaffected_by_hash_collisions(
    spark, monkeypatch, false_alarm_rate, limit
):
    monkeypatch.setattr(sparse_join, "BROADCAST_BYTES", limit)
    result_df = find_exact_duplicates(
        create_documents_df(spark, ROWS), false_alarm_rate
    )
    assert rows_of(result_df) == sort_rows(reference_exact_dedup(ROWS))


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    digests_df = spark.range(0, 20_100, 1, 4).selectExpr(
        "id AS doc_id", "sha2(string(id % 20000), 256) AS text_sha256"
    )
    candidate_ids = {
        row.doc_id for row in find_duplicate_candidates(digests_df, 0.001).collect()
    }
    assert candidate_ids >= {*range(100), *range(20_000, 20_100)}
    assert len(candidate_ids) < 260


def test_bloom_filter_limits_shuffled_rows_with_many_candidates(
    spark, as_if_large, monkeypatch
):
    shuffled_counts = []
    original_passing = sparse_join.BloomFilter.passing

    def passing_spy(bloom_filter, df):
        if "text" in df.columns:
            shuffled_counts.append(original_passing(bloom_filter, df).count())
        return original_passing(bloom_filter, df)

    monkeypatch.setattr(sparse_join, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(sparse_join.BloomFilter, "passing", passing_spy)
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "string(id % 37000) AS text"
    )
    assert find_exact_duplicates(docs_df).filter("NOT kept").count() == 3000
    assert (
        len(shuffled_counts) == 1 and 6000 <= shuffled_counts[0] < 6000 + 0.02 * 34_000
    )


def test_empty_table(spark):
    assert rows_of(find_exact_duplicates(create_documents_df(spark, []))) == []
