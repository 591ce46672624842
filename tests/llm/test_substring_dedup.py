import random
import re

import pytest

from hearthledger.llm.substring_dedup import remove_duplicate_substrings
from tests.comparing import rows_of
from tests.llm.corpora import (
    create_documents_df,
    clean_rows,
    edge_case_rows,
    random_text,
)

SHARED_PASSAGE = random_text("shared", 45)
ROWS = [
    *(
        (i, f"{random_text(i, i % 40)} {SHARED_PASSAGE} {random_text(-i, 30)}")
        for i in range(120)
    ),
    *(
        (i, "".join(random.Random(i).choices("aaaaaaab", k=400)))
        for i in range(200, 215)
    ),
    *[
        (300, "a" * 1000),
        (301, "héllo " * 200),
        (302, SHARED_PASSAGE[:99]),
        (303, SHARED_PASSAGE[:100]),
    ],
    *[(304, random_text("left", 30)), (305, random_text("right", 30))],
    (306, random_text("left", 30)[-60:] + random_text("right", 30)[:60]),
    *[(-(2**63), random_text("ends", 50)), (2**63 - 1, random_text("ends", 50))],
    *edge_case_rows(),
]


def reference_substring_dedup(rows, window):
    encoded_docs = sorted((doc_id, text.encode()) for doc_id, text in clean_rows(rows))
    first_occurrences = {}
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if first_occurrences.setdefault(
                data[start : start + window], (doc_id, start)
            ) < (doc_id, start):
                duplicate_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


@pytest.mark.parametrize(
    "window, crowd_limit", [(100, 10_000), (100, 5), (30, 50), (5, 10_000)]
)
def test_matches_brute_force_reference(spark, configure, window, crowd_limit):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, ROWS), window, crowd_limit
    )
    assert rows_of(result_df) == list(reference_substring_dedup(ROWS, window))


def test_repeated_byte_run_keeps_only_first_byte(spark):
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, [(1, "z" * 150), (2, "y" * 10**6)])
    )
    assert rows_of(result_df) == [
        (1, 150, [(1, 150)], b"z"),
        (2, 10**6, [(1, 10**6)], b"y"),
    ]


def test_handles_empty_input(spark):
    assert rows_of(remove_duplicate_substrings(create_documents_df(spark, []))) == []
