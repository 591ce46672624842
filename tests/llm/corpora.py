"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from hearthledger.sources.scratch import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names the operators use themselves, added to inputs to detect name collisions.
CONFLICTING_COLUMNS = (
    *(
        "size",
        "count",
        "key",
        "kept",
        "spans",
        "words",
        "shard",
        "held_out",
        "family",
        "digest",
    ),
    *(
        "blob",
        "path",
        "epoch",
        "copies",
        "score",
        "findings",
        "document",
        "_salt",
        "_key",
    ),
    *(
        "form",
        "cuts",
        "n",
        "output",
        "position",
        "keep_bitmap",
        "page",
        "bitmap",
        "codes",
        "error",
    ),
)


def create_documents_df(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    """Create a repartitioned DataFrame with conflicting columns that operators must tolerate."""
    extra_columns = (f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    return (
        create_local_df(spark, rows, schema)
        .repartition(partitions)
        .selectExpr("*", *extra_columns)
    )


def random_text(seed, words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def edge_case_rows(first_id=9000):
    """Return null, empty, blank, non-ASCII and very long texts, a duplicate row and a null id."""
    duplicate_text = random_text("repeated", 60)
    texts = [
        None,
        "",
        " \t\n",
        "Ünï çödé K 𝒳",
        random_text("long", 60_000),
        duplicate_text,
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[-1], (None, random_text("no id", 40))]


def clean_rows(rows):
    return [
        (doc_id, text or "", *rest)
        for doc_id, text, *rest in rows
        if doc_id is not None
    ]


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
