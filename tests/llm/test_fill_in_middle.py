import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthledger.llm.arrays import flatten_bytes
from hearthledger.llm.exception_index import build_character_index
from hearthledger.llm.fill_in_middle import Sentinels, fill_in_middle, restore_text
from hearthledger.llm.queries import infilling_examples
from tests.comparing import get_query_plan, rows_of
from tests.llm.corpora import create_documents_df, clean_rows, edge_case_rows

TEXT_FRAGMENTS = [
    "a",
    "Zy",
    "word",
    " ",
    "\n",
    "é",
    "日本",
    "𝒳",
    "7",
    "<",
    "S>",
    "<M",
    ">",
    "@[`{",
]
ROWS = [
    *(
        (i, "".join(random.Random(i).choices(TEXT_FRAGMENTS, k=i % 40)))
        for i in range(-50, 400)
    ),
    *[(500, "has <P> in it"), (501, "<S>"), (502, "é" * 600_000 + "tail")],
    *edge_case_rows(),
]


def reference_fill_in_middle(doc_id, text, pattern="[A-Za-z]+|[^A-Za-z]", seed=1):
    units = re.findall(pattern, text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    hash_values = [
        int.from_bytes(digest[offset : offset + 4]) for offset in range(0, 16, 4)
    ]
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    fim_format = "spm" if hash_values[3] % 100 < 20 else "psm"
    context = (
        f"<S>{suffix}<P>{prefix}" if fim_format == "spm" else f"<P>{prefix}<S>{suffix}"
    )
    return (
        doc_id,
        len(units),
        fim_format,
        len(prefix),
        len(middle),
        f"{context}<M>{middle}",
    )


def test_splits_on_token_boundaries(spark):
    expected = [reference_fill_in_middle(*row) for row in sorted(clean_rows(ROWS))]
    assert rows_of(fill_in_middle(create_documents_df(spark, ROWS))) == expected
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


def test_splits_on_character_boundaries_with_custom_seed(spark):
    result_df = fill_in_middle(
        create_documents_df(spark, ROWS), unit="character", seed=7
    )
    assert rows_of(result_df) == [
        reference_fill_in_middle(*row, "(?s).", 7) for row in sorted(clean_rows(ROWS))
    ]


@pytest.mark.parametrize(
    "marks", [Sentinels(), Sentinels("⟦before⟧", "⟦after⟧", "⟦gap⟧")]
)
def test_text_round_trips_byte_for_byte(spark, marks):
    # The appended rows are intentionally invalid UTF-8.
    rows = [(doc_id, text.encode()) for doc_id, text in clean_rows(ROWS)]
    rows += [(i, b"\x80\x80ab\xe6\x97 \xff\xc3") for i in range(600, 640)]
    docs_df = create_documents_df(spark, rows, "doc_id long, text binary")
    examples_df = fill_in_middle(
        docs_df, rearranged_pct=100, suffix_first_pct=50, sentinels=marks
    )
    restored_col = restore_text(F.col("output"), F.col("form"), marks).cast("binary")
    assert rows_of(examples_df.select("doc_id", restored_col)) == sorted(rows)


@pytest.mark.parametrize(
    "marks", [("<a>", "<a>", "<c>"), ("||", "<b>", "<c>"), ("", "b", "c")]
)
def test_rejects_ambiguous_sentinels(spark, marks):
    with pytest.raises(ValueError, match="sentinel"):
        fill_in_middle(create_documents_df(spark, []), sentinels=Sentinels(*marks))


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text("ab é日𝒳", max_size=12), min_size=1, max_size=5))
def test_index_stores_only_multibyte_characters_and_round_trips_offsets(texts):
    index = build_character_index(*flatten_bytes(pa.array(texts)))
    joined_text = "".join(texts)
    offsets = [
        len(joined_text[:position].encode()) for position in range(len(joined_text) + 1)
    ]
    assert len(index) == sum(not character.isascii() for character in joined_text)
    assert index.to_offsets(np.arange(len(offsets))).tolist() == offsets
    assert index.to_units(np.array(offsets)).tolist() == list(range(len(offsets)))


def test_documents_are_not_shuffled(spark, tiny_dir):
    assert "Exchange" not in get_query_plan(infilling_examples(spark, tiny_dir))


def test_empty_table(spark):
    assert rows_of(fill_in_middle(create_documents_df(spark, []))) == []
