from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthledger.llm.language_id import Encoder, fit_language_model, identify_languages
from hearthledger.llm.queries import document_languages
from tests.comparing import rows_of
from tests.llm.corpora import create_documents_df

LABELLED_SCHEMA = "doc_id long, text string, lang string"
TRAINING_ROWS = [
    (1, "the weather is nice and the children are playing in the garden", "en"),
    (2, "das Wetter ist schön und die Kinder spielen im Garten", "de"),
    (3, "погода хорошая и дети играют в саду", "ru"),
    *[(4, "unlabelled text", None), (5, None, "fr"), (6, "12345", "es")],
]


def test_held_out_accuracy(spark, data_dir):
    ground_truth_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out_df = (
        document_languages(spark, data_dir)
        .join(ground_truth_df, "doc_id")
        .filter("held_out")
    )
    count, accuracy = held_out_df.agg(
        F.count("*"), F.expr("avg(int(lang = lang_pred))")
    ).first()
    assert count > 100 and accuracy > 0.97


def test_handles_edge_case_rows(spark):
    model = fit_language_model(
        create_documents_df(spark, TRAINING_ROWS, LABELLED_SCHEMA)
    )
    assert model.languages == ["de", "en", "ru"]
    rows = [
        (1, "THE CHILDREN"),
        (1, "THE CHILDREN"),
        (2, "die Kinder " * 100_000),
        (3, "Дети!"),
    ]
    rows += [(4, None), (5, ""), (6, "12 + 3 ²"), (None, "the garden")]
    predictions = rows_of(identify_languages(create_documents_df(spark, rows), model))
    assert [language for _, language, _ in predictions] == [
        "en",
        "en",
        "de",
        "ru",
        "und",
        "und",
        "und",
    ]
    assert all(model.chance_score < score <= 1 for _, _, score in predictions[:4])
    assert [score for _, _, score in predictions[4:]] == [0, 0, 0]


def reference_profile(text, dimensions, seed):
    """Build a profile by rotating, multiplying and summing bipolar vectors for each trigram."""

    def encode_letter(letter, shift):
        bits = np.random.default_rng([seed, ord(letter)]).integers(
            2, size=dimensions, dtype=bool
        )
        return np.roll(np.where(bits, -1, 1), shift)

    words = "".join(
        letter if letter.isalpha() else " " for letter in text.lower()
    ).split()
    padded_text = f" {' '.join(words)} "
    profile = np.zeros(dimensions)
    for (a, b, c), count in Counter(
        zip(padded_text, padded_text[1:], padded_text[2:])
    ).items():
        profile += (
            count.bit_length()
            * encode_letter(a, 2)
            * encode_letter(b, 1)
            * encode_letter(c, 0)
        )
    return profile


def test_predictions_match_reference(spark):
    training_rows = [*TRAINING_ROWS[:3], (7, "Then, 2 gardens: the THE the!", "en")]
    prototypes = {
        language: sum(
            reference_profile(text, 512, 5)
            for _, text, lang in training_rows
            if lang == language
        )
        for language in ("de", "en", "ru")
    }
    words = " ".join(text for _, text, _ in training_rows).split()
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words, 2 + i))) for i in range(60)]
    expected = []
    for doc_id, text in rows:
        profile = reference_profile(text, 512, 5)
        score, language = max(
            (
                profile
                @ prototype
                / np.linalg.norm(profile)
                / np.linalg.norm(prototype),
                language,
            )
            for language, prototype in prototypes.items()
        )
        expected.append((doc_id, language, pytest.approx(score)))
    model = fit_language_model(
        create_documents_df(spark, training_rows, LABELLED_SCHEMA),
        dimensions=512,
        seed=5,
    )
    assert (
        rows_of(identify_languages(create_documents_df(spark, rows), model)) == expected
    )
    assert len({language for _, language, _ in expected}) == 3


def test_prototype_is_normalized_sum_of_profiles(spark):
    texts = ["one text", "another text", "one text"]
    model = fit_language_model(
        create_documents_df(spark, [(0, text, "en") for text in texts], LABELLED_SCHEMA)
    )
    encoder = Encoder(4096, 0)
    profile_sum = sum(
        encoder.bundle(*encoder.trigrams(text.encode())) for text in texts
    )
    assert np.allclose(model.prototypes[0], profile_sum / np.linalg.norm(profile_sum))


def test_bundle_is_weighted_sum_of_bipolar_vectors():
    encoder = Encoder(256, 0)
    rng = np.random.default_rng(0)
    trigrams, _ = encoder.trigrams(
        "".join(rng.choice(list("abcdefghij"), 3000)).encode()
    )
    weights = rng.integers(1000, size=len(trigrams))
    vectors = np.array(
        [encoder.bundle(trigram, np.array([1])) for trigram in trigrams[:, None]]
    )
    assert set(vectors.ravel()) == {-1, 1}
    assert np.array_equal(encoder.bundle(trigrams, weights), weights @ vectors)


def test_encoding_is_sensitive_to_letter_order():
    encoder = Encoder(4096, 0)
    profile, reversed_profile = (
        encoder.bundle(*encoder.trigrams(text)) for text in (b"abc", b"cba")
    )
    assert abs(profile @ reversed_profile) < 0.1 * (profile @ profile)


def test_ties_and_empty_tables(spark):
    docs_df = create_documents_df(
        spark, [(1, "same text", "b"), (2, "same text", "a")], LABELLED_SCHEMA
    )
    assert rows_of(
        identify_languages(docs_df, fit_language_model(docs_df)), "lang_pred"
    ) == [("a",), ("a",)]
    empty_df = create_documents_df(spark, [], LABELLED_SCHEMA)
    assert rows_of(identify_languages(empty_df, fit_language_model(docs_df))) == []
    assert (
        rows_of(identify_languages(docs_df, fit_language_model(empty_df)), "lang_pred")
        == [("und",)] * 2
    )
