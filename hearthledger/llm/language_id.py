"""Language identification using hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random bipolar (+1/-1) vector. A trigram vector is the product of its
letter vectors, each rotated by its position, and a text's profile is the sum over its trigrams. A
language's prototype is the sum of its training profiles. The predicted language is the one whose
prototype has the highest cosine similarity to the text's profile.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.llm.arrays import iter_slices_by_size
from hearthledger.llm.frames import select_document_texts

UNDETERMINED = "und"
# Capped because the prototypes are broadcast. More labels indicate bad data in the `lang` column.
MAX_LANGUAGES = 2_000
GRAM_LETTERS, LETTER_BITS = 3, 21
GRAMS_AT_ONCE, UNPACKED_AT_ONCE = 2048, 24
COUNT_BATCH_BYTES = 2**22


class LanguageModel(NamedTuple):
    """One L2-normalized prototype vector per language."""

    languages: list[str]
    prototypes: np.ndarray
    seed: int

    @property
    def chance_score(self) -> float:
        """Three standard deviations of the cosine similarity between unrelated profiles."""
        return 3 / self.prototypes.shape[1] ** 0.5


class Encoder:
    """Encodes texts as profiles. Vectors are bit-packed, so binding is an XOR."""

    def __init__(self, dimensions: int, seed: int) -> None:
        self._dimensions, self._seed = dimensions, seed
        self._is_letter = np.strings.isalpha(
            np.arange(sys.maxunicode + 1, dtype="u4").view("U1")
        )
        self._rows = np.full(sys.maxunicode + 1, -1, np.int32)
        self._rotations = np.empty((GRAM_LETTERS, 0, dimensions // 64), np.uint64)

    def trigrams(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct trigrams, weighted by log-scaled counts so that none dominates.

        Each run of non-letter characters is collapsed to a single space.
        """
        padded = f" {(text or b'').decode(errors='replace').lower()} "
        codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.int64)
        is_letter = self._is_letter[codes]
        keep_mask = is_letter | np.concatenate([[True], is_letter[:-1]])
        codes = np.where(is_letter, codes, ord(" "))[keep_mask]
        ngrams = (codes[:-2] << LETTER_BITS | codes[1:-1]) << LETTER_BITS | codes[2:]
        ngrams, counts = np.unique(ngrams, return_counts=True)
        return ngrams, np.frexp(counts)[1]

    def bundle(self, ngrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the trigram vectors. Weights must be non-negative integers."""
        shifts = LETTER_BITS * np.arange(GRAM_LETTERS)[:, None]
        rows = self._letter_rows(ngrams >> shifts & 2**LETTER_BITS - 1)
        bit_counts = np.zeros(self._dimensions, np.int64)
        for start in range(0, len(ngrams), GRAMS_AT_ONCE):
            chunk = slice(start, start + GRAMS_AT_ONCE)
            bit_counts += self._count_ones(rows[:, chunk], weights[chunk])
        return weights.sum() - 2 * bit_counts

    def _count_ones(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute weighted set-bit counts per dimension by carry-save addition of packed vectors.

        At each bit position, the trigrams whose weight has that bit set are added to the carries
        from the previous position.
        """
        carries, partial_sums = [], []
        while weights.any():
            last, middle, first = rows[:, weights & 1 == 1]
            bound = self._rotations[0].take(last, axis=0)
            bound ^= self._rotations[1].take(middle, axis=0)
            bound ^= self._rotations[2].take(first, axis=0)
            sums, carries = _carry_save_add(
                np.concatenate([bound, *carries]) if carries else bound
            )
            partial_sums.append(sums)
            weights = weights >> 1
        while carries:
            sums, carries = _carry_save_add(np.concatenate(carries))
            partial_sums.append(sums)
        bit_counts = np.zeros(self._dimensions, np.int64)
        for sums in reversed(partial_sums):
            bit_counts += bit_counts
            bit_counts += np.unpackbits(sums.view(np.uint8), axis=1).sum(
                axis=0, dtype=np.uint8
            )
        return bit_counts

    def _letter_rows(self, codes: np.ndarray) -> np.ndarray:
        """Return each letter's row index, generating and caching vectors for unseen letters.

        A vector depends only on the seed and the letter's code point.
        """
        rows = self._rows[codes]
        if rows.min(initial=0) >= 0:
            return rows
        new_codes = np.unique(codes[rows < 0])
        rngs = (np.random.default_rng([self._seed, code]) for code in new_codes)
        vectors = np.array(
            [rng.integers(2, size=self._dimensions, dtype=bool) for rng in rngs]
        )
        rotated = [np.roll(vectors, shift, axis=1) for shift in range(GRAM_LETTERS)]
        packed = np.packbits(rotated, axis=2).view(np.uint64)
        self._rows[new_codes] = self._rotations.shape[1] + np.arange(len(new_codes))
        self._rotations = np.concatenate([self._rotations, packed], axis=1)
        return self._rows[codes]


def fit_language_model(
    docs: DataFrame, dimensions: int = 4096, seed: int = 0
) -> LanguageModel:
    """Fit one prototype per `lang` by summing its profiles. Each task emits one vector per language.

    Rows with no label or no letters are ignored, duplicate rows count each time, and empty input
    yields a model with no languages. Sums use integer arithmetic, so results are deterministic.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("The number of dimensions must be a multiple of 64")
    labelled = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string").cast("binary")
    ).dropna()
    partial_sums = labelled.mapInArrow(
        partial(_sum_profiles, dimensions=dimensions, seed=seed),
        "lang string, profile array<long>",
    )
    rows = (
        partial_sums.select("lang", F.posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "profile"
            )
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"Expected at most {MAX_LANGUAGES:,} languages")
    profiles = np.array([row.profile for row in rows], float).reshape(
        len(rows), dimensions
    )
    return LanguageModel([row.lang for row in rows], _l2_normalize(profiles), seed)


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Return a struct of `lang_pred` and `score`, the cosine similarity to its prototype (0 to 1).

    Returns `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties resolve to the language that sorts first. Long texts are not truncated.
    """
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(*broadcast_model.value)
        encoder = Encoder(local_model.prototypes.shape[1], local_model.seed)
        arrow_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        for texts in batches:
            yield pa.array(
                [
                    _find_nearest_language(local_model, encoder, value.as_py())
                    for value in texts
                ],
                arrow_type,
            )

    return_type = "struct<lang_pred: string, score: double>"
    return F.arrow_udf(predict, return_type)(text.cast("string").cast("binary"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row; see `predict_language`.

    Duplicate rows are preserved. Rows with a null ID and extra columns are dropped, and empty
    input yields an empty result.
    """
    prediction = predict_language(docs.sparkSession, model, F.col("text"))
    return (
        select_document_texts(docs)
        .withColumn("best", prediction)
        .select("doc_id", "best.*")
    )


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter to rows whose language score is above chance, preserving all columns.

    This is a narrow transformation: it needs no join or shuffle, however many rows are dropped.
    Texts that are null or have no letters are dropped; a model with no languages drops only those.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = predict_language(docs.sparkSession, model, F.col("text"))
    return docs.filter(prediction["score"] > model.chance_score)


def _sum_profiles(
    batches: Iterator[pa.RecordBatch], dimensions: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's profiles by language.

    Bundling is linear, so trigram weights are pre-aggregated across texts before binding.
    """
    encoder = Encoder(dimensions, seed)
    profiles = defaultdict(lambda: np.zeros(dimensions, np.int64))
    for batch in batches:
        for chunk in iter_slices_by_size(batch["text"], COUNT_BATCH_BYTES):
            ngrams_by_language = defaultdict(list)
            for row in batch[chunk].to_pylist():
                ngrams_by_language[row["lang"]].append(encoder.trigrams(row["text"]))
            for language, weighted_ngrams in ngrams_by_language.items():
                ngrams, weights = map(np.concatenate, zip(*weighted_ngrams))
                if len(ngrams):
                    encoded = pa.array(ngrams).dictionary_encode()
                    totals = np.bincount(encoded.indices.to_numpy(), weights).astype(
                        np.int64
                    )
                    profiles[language] += encoder.bundle(
                        encoded.dictionary.to_numpy(), totals
                    )
    if profiles:
        yield pa.record_batch(
            {"lang": list(profiles), "profile": list(profiles.values())}
        )


def _find_nearest_language(
    model: LanguageModel, encoder: Encoder, text: bytes | None
) -> tuple[str, float]:
    ngrams, weights = encoder.trigrams(text)
    if not len(ngrams) or not model.languages:
        return UNDETERMINED, 0.0
    similarities = model.prototypes @ _l2_normalize(encoder.bundle(ngrams, weights))
    best_index = similarities.argmax()
    return model.languages[best_index], min(
        max(float(similarities[best_index]), 0.0), 1.0
    )


def _carry_save_add(vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Reduce packed vectors in place with 3:2 carry-save adders. Return partial sums and carries."""
    carries = []
    while len(vectors) > UNPACKED_AT_ONCE:
        third = len(vectors) // 3
        a = vectors[:third]
        b = vectors[third : 2 * third]
        c = vectors[-third:]
        b ^= a
        a ^= c
        c ^= b
        a |= b
        a ^= c
        carries.append(a)
        vectors = vectors[2 * third :]
    return vectors, carries


def _l2_normalize(profiles: np.ndarray) -> np.ndarray:
    return profiles / np.maximum(np.linalg.norm(profiles, axis=-1, keepdims=True), 1)
