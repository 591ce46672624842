import random
import re
from fractions import Fraction

import pytest

from hearthledger.llm.license_scan import TEMPLATES, scan_licenses
from hearthledger.llm.queries import license_labels
from tests.comparing import get_query_plan, rows_of
from tests.llm.corpora import (
    create_documents_df,
    clean_rows,
    edge_case_rows,
    plain_words,
    random_text,
)


def make_degraded_notices(seed):
    """Generate synthetic text containing license notices with randomly dropped words."""
    rng = random.Random(seed)
    parts = []
    for _, notice in rng.choices(TEMPLATES, k=3):
        parts.append(random_text(seed, rng.randrange(150)))
        parts += [word for word in notice.split() if rng.random() > 0.15]
    return " ".join(parts)


def word_ngrams(words, n):
    return set(zip(*(words[offset:] for offset in range(n))))


def reference_license_scan(text, threshold):
    words, matches = plain_words(text), set()
    for start in range(0, max(len(words) - 64, 1), 64):
        ngrams_by_size = {
            n: word_ngrams(words[start : start + 128], n) for n in (2, 3, 4)
        }
        for label, notice in TEMPLATES:
            word_count = len(plain_words(notice))
            n = 2 if word_count >= 20 else min(word_count, 4)
            block_ngrams = ngrams_by_size[n]
            template_ngrams = word_ngrams(plain_words(notice), n)
            if len(template_ngrams & block_ngrams) >= Fraction(str(threshold)) * len(
                template_ngrams
            ):
                matches.add(
                    (
                        start,
                        label,
                        len(template_ngrams & block_ngrams) / len(template_ngrams),
                    )
                )
    return sorted(matches)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1.0])
def test_filters_retain_all_matching_blocks(spark, threshold):
    rows = [
        *((i, make_degraded_notices(i)) for i in range(150)),
        *edge_case_rows(),
        (7, make_degraded_notices(7)),
    ]
    expected = [
        (i, reference_license_scan(text, threshold))
        for i, text in sorted(clean_rows(rows))
    ]
    result_df = scan_licenses(create_documents_df(spark, rows), threshold=threshold)
    assert rows_of(result_df, "doc_id", "matches") == expected
    assert any(matches for _, matches in expected)


def test_license_labels_report(spark, tmp_path):
    rows = [
        (1, "ALL rights\nreserved. Licensed under CC-BY-NC; cc by"),
        (2, "Released under the MIT License."),
        (3, "écc by, all rights, general public licenses"),
        *[(4, None), (5, ""), (None, "cc by")],
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows_of(license_labels(spark, str(tmp_path))) == [
        (1, 10, 3, 0, 8, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
        (2, 5, 0, None, None, "", "mit", 1.0),
        (3, 7, 0, None, None, "", "", 0.0),
        (4, 0, 0, None, None, "", "", 0.0),
        (5, 0, 0, None, None, "", "", 0.0),
    ]


def test_labels_only_actual_license_notices(spark):
    gpl_header = (
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU {}General Public License as published by the Free Software Foundation; either "
        "version {} of the License, or (at your option) any later version."
    )
    expected_labels = {
        "The MIT student was released on bail after driving under a bridge without a license.": [],
        "Copyright MIT Media Lab. Licensed under the Apache License, Version 2.0": [
            "apache-2.0"
        ],
        "Free under the GNU General Public License, version 3. See section 2.": [
            "gpl-3.0"
        ],
        "Photo by Jane, Raleigh NC. Licensed under CC BY 4.0.": [],
        "Licensed under the Apache License, Version 2.0, or under the GNU General Public License, "
        "version 3, but not the MIT License.": ["apache-2.0", "gpl-3.0"],
        gpl_header.format("", 2): ["gpl-2.0"],
        gpl_header.format("", 3): ["gpl-3.0"],
        gpl_header.format("Lesser ", 3): ["lgpl"],
        "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this "
        'library and associated documentation files (the "Software"), to deal\n# in the Software '
        "without restriction, including without limitation the rights": ["mit"],
        "Licensed under a Creative Commons Attribution 4.0 International License.": [
            "cc-by"
        ],
        "Text is available under the CC BY-SA 4.0 license.": ["cc-by-sa"],
    }
    result_df = scan_licenses(
        create_documents_df(spark, list(enumerate(expected_labels)))
    )
    assert rows_of(result_df, "doc_id", "matches.label") == list(
        enumerate(expected_labels.values())
    )


def test_plan_has_no_python_udfs(spark):
    assert not re.search(
        "Python|Arrow|Pandas",
        get_query_plan(scan_licenses(create_documents_df(spark, []))),
    )


def test_long_template_requires_larger_blocks_and_matches_at_any_offset(spark):
    templates = [("house", " ".join(f"term{number}" for number in range(150)))]
    docs_df = create_documents_df(
        spark,
        [(i, f"{random_text(i, 17 * i)} {templates[0][1]} end") for i in range(20)],
    )
    with pytest.raises(ValueError, match="blocks of 300 words"):
        scan_licenses(docs_df, templates)
    result_df = scan_licenses(docs_df, templates, block_words=300)
    assert rows_of(result_df, "doc_id", "labels", "score") == [
        (i, ["house"], 1) for i in range(20)
    ]


def test_empty_table(spark):
    assert rows_of(scan_licenses(create_documents_df(spark, []))) == []
