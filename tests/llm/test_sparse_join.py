import pytest

from hearthledger.llm import sparse_join
from hearthledger.llm.sparse_join import BloomFilter, SparseTable
from tests.comparing import rows_of
from tests.llm.corpora import create_documents_df


@pytest.mark.parametrize("limit, bits", [(10**6, 10), (0, 10), (0, 0.01)])
def test_joins_are_exact_with_broadcast_or_bloom_filter(
    spark, as_if_large, monkeypatch, limit, bits
):
    monkeypatch.setattr(sparse_join, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(sparse_join, "BITS_PER_KEY", bits)
    rows = [(f"t{i}", i) for i in (*range(-9, 90), 3, None)]
    docs_df = create_documents_df(spark, rows, "text string, doc_id int")
    table = SparseTable(
        spark.range(0, 150_000, 3).selectExpr("id AS doc_id", "-id AS note")
    )
    matched_rows = [row for row in rows_of(docs_df) if row[1] in range(0, 90, 3)]
    assert rows_of(table.listed(docs_df)) == matched_rows
    assert rows_of(table.unlisted(docs_df)) == [
        row for row in rows_of(docs_df) if row not in matched_rows
    ]
    expected_left_join = [
        (row[0], -row[1] if row in matched_rows else None) for row in rows_of(docs_df)
    ]
    assert rows_of(table.added_to(docs_df), "text", "note") == expected_left_join
    assert rows_of(table.joined(docs_df), "text", "note") == [
        (row[0], -row[1]) for row in matched_rows
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(200_000).toDF("doc_id")
    keys_df = ids_df.filter("doc_id % 10 = 0")
    absent_keys_df = ids_df.filter("doc_id % 10 > 0")
    bloom = BloomFilter(keys_df, ["doc_id"], 20_000)
    assert bloom.failing(keys_df).isEmpty()
    assert bloom.passing(absent_keys_df).count() < 0.015 * 180_000
