import random
from collections import defaultdict

import pytest

from hearthledger.llm import sparse_join
from hearthledger.llm.line_dedup import (
    LineDedupRule,
    apply_bitmaps,
    build_keep_bitmaps,
    decode_keep_bitmap,
    remove_common_lines,
)
from tests.comparing import rows_of
from tests.llm.corpora import (
    create_documents_df,
    clean_rows,
    ascii_lower,
    edge_case_rows,
    random_text,
)

NOTICE = "Subscribe to our made-up newsletter for more of this"


def reference_line_dedup(rows, rule):
    def normalize_line(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in clean_rows(rows):
        for line in text.split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    for doc_id, text in sorted(clean_rows(rows)):
        lines = text.split("\n")
        kept_lines = []
        seen = set()
        for line in lines:
            key = normalize_line(line)
            is_common = (
                len(key) >= rule.min_chars
                and len(doc_ids_by_line[key]) >= rule.min_documents
            )
            is_canonical = doc_id == max(doc_ids_by_line[key]) and not (
                rule.keep_once and key in seen
            )
            if is_canonical or not is_common:
                kept_lines.append(line)
            seen.add(key)
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def make_pages():
    """Generate pages with lines shared by up to a third of them, varying case and whitespace."""
    rng = random.Random(0)
    for doc_id in range(-20, 200):
        lines = [random_text(rng.randrange(250), 9) for _ in range(rng.randrange(9))]
        lines += [NOTICE] * (doc_id % 3 == 0) * rng.randint(1, 3) + ["", "short"][
            : doc_id % 4
        ]
        rng.shuffle(lines)
        yield doc_id, "\n".join(
            rng.choice([line, f"\t{line.upper()} \r"]) for line in lines
        )


ROWS = [
    *make_pages(),
    *edge_case_rows(),
    *[(300, f"{NOTICE}\nown"), (300, f"{NOTICE}\nown")],
]


def removed(spark, rows, rule=LineDedupRule()):
    return rows_of(
        remove_common_lines(create_documents_df(spark, rows), rule).drop("keep_bitmap")
    )


@pytest.mark.parametrize(
    "rule", [LineDedupRule(), LineDedupRule(0, 1, True), LineDedupRule(5, 3, True)]
)
def test_matches_brute_force_reference(spark, rule):
    assert removed(spark, ROWS, rule) == list(reference_line_dedup(ROWS, rule))


@pytest.mark.parametrize("partitions, batch", [(2, 1), (40, 3), (150, 1000)])
def test_handles_runs_spanning_batches_and_partitions(
    spark, as_if_large, configure, partitions, batch
):
    configure("spark.sql.shuffle.partitions", str(partitions))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    rule = LineDedupRule(keep_once=batch == 3)
    assert removed(spark, ROWS, rule) == list(reference_line_dedup(ROWS, rule))


def test_handles_bitmaps_above_broadcast_threshold(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(sparse_join, "BROADCAST_BYTES", 0)
    assert removed(spark, ROWS) == list(reference_line_dedup(ROWS, LineDedupRule()))


def test_thresholds_count_code_points_and_distinct_documents(spark):
    long, short, rare = "é" * 40, "é" * 39, "x" * 40
    rows = [
        (0, f"{long}\n  {short} \nÉ{short}"),
        *((i, f"{long}\n{short}") for i in range(1, 5)),
    ]
    rows += [(i, f"{rare}\n{rare}") for i in (10, 11, 12, 13, 13)]
    assert removed(spark, rows) == [
        (0, 3, 1, f"  {short} \nÉ{short}"),
        *((i, 2, 1, short) for i in (1, 2, 3)),
        (4, 2, 0, f"{long}\n{short}"),
        *((i, 2, 0, f"{rare}\n{rare}") for i in (10, 11, 12, 13, 13)),
    ]


def test_bitmaps_are_run_length_encoded(spark):
    rows = [(0, "\n".join(["own"] * 3 + [NOTICE] * 30_000 + ["own"]))]
    rows += [(i, NOTICE) for i in range(1, 5)]
    first_row, *other_rows = rows_of(
        build_keep_bitmaps(create_documents_df(spark, rows))
    )
    assert first_row[:2] == (0, 30_000) and len(first_row[2]) == 4
    assert decode_keep_bitmap(first_row[2], 30_004).nonzero()[0].tolist() == [
        0,
        1,
        2,
        30_003,
    ]
    assert other_rows == [(i, 1, b"\x00\x01") for i in (1, 2, 3)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "\n")]])
def test_handles_empty_input_and_blank_documents(spark, rows):
    assert removed(spark, rows) == list(reference_line_dedup(rows, LineDedupRule()))


def test_preserves_remaining_bytes_with_invalid_utf8_and_many_lines(spark):
    # The first line is intentionally invalid UTF-8.
    invalid_line = b"\xff\xc3 \x80\xe6\x97"
    notice = NOTICE.encode()
    rows = [
        (i, b"\n".join([invalid_line, notice] * (100_000 if i == 0 else 1)))
        for i in range(5)
    ]
    result_df = remove_common_lines(
        create_documents_df(spark, rows, "doc_id long, text binary")
    )
    assert rows_of(
        result_df.selectExpr("doc_id", "n_lines", "n_dropped", "binary(kept)")
    ) == [
        (0, 200_000, 100_000, b"\n".join([invalid_line] * 100_000)),
        *((i, 2, 1, invalid_line) for i in (1, 2, 3)),
        (4, 2, 0, rows[4][1]),
    ]


def test_stored_bitmaps_deduplicate_subset_using_full_corpus_counts(spark, tmp_path):
    build_keep_bitmaps(create_documents_df(spark, ROWS)).write.parquet(
        f"{tmp_path}/bitmaps"
    )
    bitmaps_df = spark.read.parquet(f"{tmp_path}/bitmaps").selectExpr(
        "*", "'extra' AS text"
    )
    subset_df = create_documents_df(spark, ROWS).filter("doc_id IN (0, 3, 9000)")
    expected = [
        row
        for row in reference_line_dedup(ROWS, LineDedupRule())
        if row[0] in (0, 3, 9000)
    ]
    assert rows_of(apply_bitmaps(subset_df, bitmaps_df).drop("keep_bitmap")) == expected
    assert [row[2] > 0 for row in expected] == [True, True, False]
