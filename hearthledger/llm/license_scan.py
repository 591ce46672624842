"""License notice detection using an exact set-similarity join (Xiao, Wang, Lin and Yu, 2008).

A block of text matches a template when it contains enough of the template's tokens, which are word
n-grams. Tokens are ordered by ascending block frequency in the corpus, so a block and a template
can only match if their short prefixes share a token. Length and positional filters prune most of
the remaining candidates before the overlap is computed. The scan uses only Spark's built-in
functions.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.frames import ascii_lower, select_document_texts
from hearthledger.sources.scratch import collect_small, create_local_df, materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Short notices consist of common words, so longer n-grams are needed to distinguish similar ones.
# From LONG_NOTICE words up, bigrams are distinctive enough and tolerate a changed word.
LONG_NOTICE, LONG_RUN, SHORT_RUN = 20, 4, 2

# Maps phrases, matched as exact word sequences, to license labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Pairs of (license label, public notice text).
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    (
        "gpl-2.0",
        "the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License",
    ),
    (
        "gpl-3.0",
        "the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    block_words: int = 128,
) -> DataFrame:
    """Label documents by exact phrases and by blocks with template containment >= `threshold`.

    Blocks of `block_words` words overlap by 50%, so a notice of up to half that length always fits
    within one block. Longer templates could be missed and are rejected.

    For each row, returns `doc_id`, `n_words`, phrase `places` (word, label), block `matches` (word,
    label, containment), the sorted distinct `labels`, and `score`. The score is the maximum
    containment: 1 for a phrase match and 0 if nothing matches. Word positions are zero-based.

    Null or empty texts have no words or matches, and long texts are not truncated. Tied templates
    all match. Duplicate rows get the same result. Rows with a null ID and extra columns are
    dropped, and empty input yields an empty result.
    """
    if not all(map(words_of, [*phrases, *(text for _, text in templates)])):
        raise ValueError("Every template and phrase needs a word")
    if not 0 < threshold <= 1 or block_words < 2:
        raise ValueError(
            "The threshold must be within 0 and 1, and a block needs two words"
        )
    min_words = 2 * max((len(words_of(text)) for _, text in templates), default=0)
    if block_words < min_words:
        raise ValueError(
            f"The longest template needs blocks of {min_words} words, not {block_words}"
        )
    token_sets = [(label, tokenize_template(text)) for label, text in templates]
    stride = block_words // 2

    tokenized = select_document_texts(docs).select(
        "doc_id",
        F.regexp_extract_all(ascii_lower("text"), F.lit(WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    scanned = materialize(
        tokenized.select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            _find_phrase_positions(phrases).alias("places"),
            _find_template_ngrams(
                set().union(*(tokens for _, tokens in token_sets))
            ).alias("runs"),
        )
    )
    first_block = f"greatest(ceil((end - {block_words}) / {stride}), 0)"
    last_block = f"least(start, greatest(n_words - {stride} - 1, 0)) DIV {stride}"
    blocks = (
        scanned.selectExpr("doc_id", "n_words", "inline(runs)")
        .selectExpr(
            "doc_id",
            "token",
            f"explode(sequence({first_block}, {last_block})) AS block",
        )
        .groupBy("doc_id", "block")
        .agg(F.collect_set("token").alias("tokens"))
    )
    match = F.struct((F.col("block") * stride).alias("word"), "label", "containment")
    matches = (
        containment_join(blocks, token_sets, Fraction(str(threshold)))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(match)).alias("matches"))
    )
    return (
        scanned.join(matches.hint("merge"), "doc_id", "left")
        .selectExpr(
            "doc_id", "n_words", "places", "ifnull(matches, array()) AS matches"
        )
        .selectExpr(
            "*",
            "sort_array(array_union(places.label, matches.label)) AS labels",
            "greatest(array_max(matches.containment), IF(size(places) > 0, 1D, 0D)) AS score",
        )
    )


def containment_join(
    blocks: DataFrame, templates: Sequence[tuple[str, set[str]]], threshold: Fraction
) -> DataFrame:
    """Return (doc_id, block, label, containment) for each block-template pair meeting `threshold`.

    `blocks` is read twice; its `tokens` column lists the template tokens found in each block. The
    templates are an in-memory argument, so their inverted index is broadcast.
    """
    counts = dict(
        collect_small(blocks.select(F.explode("tokens")).groupBy("col").count())
    )
    vocabulary = set().union(*(template_tokens for _, template_tokens in templates))
    rarest_first = sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))

    index = []
    for template_id, (label, template_tokens) in enumerate(templates):
        tokens = [token for token in rarest_first if token in template_tokens]
        required_overlap = math.ceil(threshold * len(tokens))
        for pos, token in enumerate(tokens[: len(tokens) - required_overlap + 1]):
            index.append(
                (
                    token,
                    len(tokens) - pos - 1,
                    template_id,
                    label,
                    tokens,
                    required_overlap,
                )
            )
    schema = "token string, after int, template int, label string, wanted array<string>, needed int"
    min_overlap = min((entry[-1] for entry in index), default=1)

    probes = (
        blocks.filter(F.size("tokens") >= min_overlap)
        .withColumn(
            "ordered", F.array_intersect(_string_array_literal(rarest_first), "tokens")
        )
        .selectExpr(
            "doc_id",
            "block",
            "tokens",
            f"posexplode(slice(ordered, 1, size(tokens) - {min_overlap} + 1)) AS (place, token)",
        )
    )
    return (
        probes.join(
            F.broadcast(create_local_df(blocks.sparkSession, index, schema)), "token"
        )
        # Length and prefix filter.
        .filter("size(tokens) >= needed AND place <= size(tokens) - needed")
        .groupBy("doc_id", "block", "tokens", "template", "label", "wanted", "needed")
        .agg(
            F.expr(
                "count(*) + min(least(after, size(tokens) - place - 1)) AS reachable"
            )
        )
        # Positional filter: overlap is at most the matches so far plus the tokens after the last.
        .filter("reachable >= needed")
        .withColumn("overlap", F.size(F.array_intersect("tokens", "wanted")))
        .filter("overlap >= needed")
        .selectExpr("doc_id", "block", "label", "overlap / size(wanted) AS containment")
    )


def words_of(text: str) -> list[str]:
    """Split a template or phrase into words, using the same tokenization as for documents."""
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def tokenize_template(template: str) -> set[str]:
    """Return a template's space-joined word n-grams. A very short template yields one n-gram."""
    words = words_of(template)
    length = min(len(words), SHORT_RUN if len(words) >= LONG_NOTICE else LONG_RUN)
    return {
        " ".join(words[pos : pos + length]) for pos in range(len(words) - length + 1)
    }


def _find_template_ngrams(vocabulary: set[str]) -> Column:
    """Return (start, end, token) for each n-gram in the `words` column that occurs in a template.

    Other n-grams cannot contribute to an overlap, so an n-gram is only built if its first word
    also starts a template n-gram.
    """

    def find_ngrams(length: int) -> Column:
        tokens = sorted(token for token in vocabulary if token.count(" ") + 1 == length)
        first_words = sorted({token.partition(" ")[0] for token in tokens})

        def build_ngram(word: Column, pos: Column) -> Column:
            token = F.array_join(F.slice("words", pos + 1, length), " ").alias("token")
            ngram = F.struct(pos.alias("start"), (pos + length).alias("end"), token)
            return F.when(word.isin(first_words), ngram)

        return F.filter(
            F.transform("words", build_ngram), lambda ngram: ngram["token"].isin(tokens)
        )

    empty = F.array().cast("array<struct<start: int, end: int, token: string>>")
    return F.concat(
        empty, *map(find_ngrams, sorted({token.count(" ") + 1 for token in vocabulary}))
    )


def _string_array_literal(tokens: Sequence[str]) -> Column:
    return F.lit(list(tokens)).cast("array<string>")


def _find_phrase_positions(phrases: Mapping[str, str]) -> Column:
    """Return a sorted array of (word, label), one per phrase occurrence in the `words` column."""
    empty = F.array().cast("array<struct<word: long, label: string>>")

    def find_positions(phrase: list[str], label: str) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size("words") - 1),
            lambda pos: F.slice("words", pos + 1, len(phrase))
            == _string_array_literal(phrase),
        )
        labelled = F.transform(
            starts,
            lambda pos: F.struct(
                pos.cast("long").alias("word"), F.lit(label).alias("label")
            ),
        )
        has_words = F.forall(
            _string_array_literal(phrase), lambda word: F.array_contains("words", word)
        )
        return F.when(has_words, labelled).otherwise(empty)

    matches = (
        find_positions(words_of(phrase), label) for phrase, label in phrases.items()
    )
    return F.sort_array(F.concat(empty, *matches))
