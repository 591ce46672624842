import pytest

import corpus_pipeline
from hearthledger.llm import definitions, queries
from hearthledger.llm.stages import SMALL_BATCH_CONF
from hearthledger.sources.scratch import create_local_df, materialize
from tests.comparing import assert_tables_equal, rows_of, run_sql
from tests.llm.corpora import create_documents_df, random_text

SCHEMA = "doc_id long, text string, lang string, source string"


def random_alphabetic_text(seed, words=100):
    return random_text(seed, words).translate(str.maketrans("0123456789", "aeioustrnl"))


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_local_df(
        spark, [(1, random_alphabetic_text("item", 20))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_exactly_the_expected_documents(spark, folder):
    rows = [(i, random_alphabetic_text(i), "xx", f"s{i % 3}") for i in range(30)]
    rows += [
        *[(100, None, "xx", "s0"), (101, "", None, None), (102, "123 456", "xx", "s0")],
        *[
            (103, "совсем другой язык и другие буквы", None, "s0"),
            (None, random_alphabetic_text(-1), "xx", "s0"),
        ],
        *[(110, random_alphabetic_text(0).upper(), "xx", "s1"), rows[1]],
        (120, random_alphabetic_text(2) + " one more", "xx", "s1"),
        (
            130,
            f"{random_alphabetic_text(130)} {random_alphabetic_text('item', 20)}",
            "xx",
            "s1",
        ),
        *[
            (140, random_alphabetic_text(140), None, None),
            (141, random_alphabetic_text(141, 50_000), "xx", "s2"),
        ],
    ]
    docs_df = create_documents_df(spark, rows, SCHEMA)
    remaining_ids = [row[0] for row in rows]
    dropped_ids_by_stage = [[100, 101, 102, 103, None], [0, 1], [120], [130]]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        result_df = materialize(stage(spark, docs_df, folder))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert result_df.columns == docs_df.columns
        assert rows_of(result_df, "doc_id") == [
            (doc_id,) for doc_id in sorted(remaining_ids)
        ]
        docs_df = result_df
    mixed_rows = rows_of(
        corpus_pipeline.mixed_to_weights(spark, docs_df, folder), "doc_id", "epoch"
    )
    assert {doc_id for doc_id, _ in mixed_rows} <= set(remaining_ids)
    assert [epoch for doc_id, epoch in mixed_rows if doc_id == 140] == [0, 1, 2]


@pytest.mark.parametrize(
    "name, expected",
    [
        ("language_id", [3, 3]),
        ("exact_dedup", [2, 3]),
        ("near_dedup", [1, 2, 3]),
        ("decontamination", [1, 2, 3, 3]),
        ("mixing", [3, 3]),
    ],
)
def test_each_stage_handles_nulls_duplicates_and_empty_input(
    spark, folder, name, expected
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [(1, None), (2, ""), (3, "said twice"), (3, "said twice"), (None, "no id")]
    docs_df = create_documents_df(spark, [(*row, None, None) for row in rows], SCHEMA)
    assert rows_of(stage(spark, docs_df, folder), "doc_id") == [
        (doc_id,) for doc_id in expected
    ]
    assert rows_of(stage(spark, create_documents_df(spark, [], SCHEMA), folder)) == []


@pytest.mark.parametrize("name", ["language_id", "decontamination"])
def test_per_document_filter_stages_do_not_shuffle(spark, as_if_large, folder, name):
    docs_df = materialize(
        create_documents_df(
            spark, [(i, random_alphabetic_text(i), "xx", "s") for i in range(9)], SCHEMA
        )
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_end_to_end_run_removes_duplicates(spark, tiny_dir):
    first_epoch_df = corpus_pipeline.run(spark, tiny_dir).filter("epoch = 0")
    assert (
        50 < first_epoch_df.count() == first_epoch_df.select("text").distinct().count()
    )
    assert all(spark.conf.get(key, None) is None for key in SMALL_BATCH_CONF)


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.exact_copies, definitions.EXACT_DEDUP_SQL),
        (queries.repeated_passages, definitions.SUBSTRING_DEDUP_SQL),
        (queries.near_copies, definitions.NEAR_DEDUP_SQL),
        (queries.benchmark_overlap, definitions.BENCHMARK_OVERLAP_SQL),
        (queries.embedding_codes, definitions.EMBEDDING_CODES_SQL),
        (queries.infilling_examples, definitions.FILL_IN_MIDDLE_SQL),
        (queries.common_lines, definitions.LINE_DEDUP_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_reference_sql(spark, tiny_dir, job, statement):
    assert_tables_equal(job(spark, tiny_dir).toArrow(), run_sql(statement, tiny_dir))
