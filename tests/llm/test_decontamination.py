import pytest

from hearthledger.llm import decontamination
from hearthledger.llm.decontamination import drop_contaminated, find_contamination
from hearthledger.llm.fm_index import FMIndex
from hearthledger.llm.queries import benchmark_overlap
from hearthledger.sources.scratch import materialize
from tests.comparing import get_query_plan, rows_of
from tests.llm.corpora import (
    create_documents_df,
    clean_rows,
    edge_case_rows,
    plain_words,
    random_text,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION = random_text("question", 25)
ITEMS = [
    *[
        (2, QUESTION),
        (2, QUESTION),
        (10, QUESTION.upper()),
        (3, "Short, item!"),
        (4, "çödé"),
    ],
    *[
        (5, None),
        (6, "?!"),
        (None, "nameless phrase"),
        (7, random_text(7, 40, vocabulary=2)),
    ],
]
ROWS = [
    *((i, random_text(i, 80, vocabulary=2)) for i in range(20, 50)),
    (1, f"Before: {QUESTION.replace(' ', ', ')}. A short item, a nameless phrase."),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[9:19])),
    *edge_case_rows(),
]


def reference_decontaminate(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text in sorted(clean_rows(rows)):
        words = plain_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions |= set(range(start, start + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_matches_brute_force_reference(spark, block_bytes):
    docs_df = create_documents_df(spark, ROWS)
    items_df = create_documents_df(spark, ITEMS, ITEM_SCHEMA)
    result_df = find_contamination(docs_df, items_df, block_bytes=block_bytes)
    assert rows_of(result_df.drop("spans", "clean_text")) == list(
        reference_decontaminate(ROWS, ITEMS)
    )


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_drops_only_contaminated_rows(spark, block_bytes):
    docs_df = create_documents_df(spark, ROWS)
    items_df = create_documents_df(spark, ITEMS, ITEM_SCHEMA)
    contaminated_ids = {
        doc_id
        for doc_id, _, num_matched, _ in reference_decontaminate(ROWS, ITEMS)
        if num_matched
    }
    clean_df = drop_contaminated(docs_df, items_df, block_bytes=block_bytes)
    assert rows_of(clean_df) == [
        row for row in rows_of(docs_df) if row[0] not in contaminated_ids
    ]


@pytest.mark.parametrize("operator", [find_contamination, drop_contaminated])
def test_multiple_blocks_build_one_index_without_copying_corpus(
    spark, monkeypatch, operator
):
    build_count = spark.sparkContext.accumulator(0)

    def fm_index_spy(symbols):
        build_count.add(1)
        return FMIndex(symbols)

    monkeypatch.setattr(decontamination, "FMIndex", fm_index_spy)
    docs_df = materialize(create_documents_df(spark, ROWS, partitions=1))
    result_df = operator(
        docs_df, create_documents_df(spark, ITEMS, ITEM_SCHEMA), block_bytes=50
    )
    assert result_df.collect() and build_count.value == 1
    assert result_df.inputFiles() == docs_df.inputFiles()


def test_merges_and_removes_contaminated_spans(spark):
    docs_df = create_documents_df(spark, [(1, "é: One two, three four. Five one two")])
    result_df = find_contamination(
        docs_df,
        create_documents_df(spark, [(1, "one two three")], ITEM_SCHEMA),
        window=2,
    )
    expected_spans = [(1, 4, 4, 18), (6, 8, 30, 37)]
    assert rows_of(result_df, "spans", "clean_text") == [
        (expected_spans, "é:  four. Five ")
    ]


def test_documents_are_not_shuffled(spark, tiny_dir):
    assert "Exchange" not in get_query_plan(benchmark_overlap(spark, tiny_dir))


def test_empty_tables(spark):
    assert (
        rows_of(
            find_contamination(
                create_documents_df(spark, []),
                create_documents_df(spark, ITEMS, ITEM_SCHEMA),
            )
        )
        == []
    )
    result_df = find_contamination(
        create_documents_df(spark, [(1, "a b")]),
        create_documents_df(spark, [], ITEM_SCHEMA),
    )
    assert rows_of(result_df) == [(1, 2, 0, [], [], "a b")]
