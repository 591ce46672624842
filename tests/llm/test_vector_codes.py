import hashlib
import math
import random

import numpy as np
import pytest

from hearthledger.llm import vector_codes
from hearthledger.llm.queries import embedding_codes
from hearthledger.llm.vector_codes import (
    Codebooks,
    compress_vectors,
    encode_vectors,
    update_assignments,
)
from tests.comparing import rows_of
from tests.llm.corpora import create_documents_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [
    *[(-1, None, 0), (-2, [0.5, None, 0.5, 0.5], 0), (None, [0.5] * 4, 0)],
    *[(-3, [math.nan] * 4, 0), (-4, [0.5, 0.5, -math.inf, 0.5], None)],
]


def random_vectors(count, dimension, values):
    rng = random.Random(count)
    return [
        (i * 7 % count, rng.choices(values, k=dimension), i % 3 or None)
        for i in range(count)
    ]


def reference_lloyd(rows, parts, entries, rounds=4):
    """Run brute-force Lloyd's k-means on each subspace using exact Python integer arithmetic."""
    vectors = sorted(
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector, _ in rows
    )
    width = math.ceil(max(len(vector) for _, vector in vectors) / parts)
    codebooks, assignments = [], []
    for part in range(parts):
        points = [
            (vector + [0] * width * parts)[part * width :][:width]
            for _, vector in vectors
        ]
        codebook = points[:entries]
        for iteration in range(rounds + 1):
            nearest = [
                min(
                    (sum((a - b) ** 2 for a, b in zip(p, e)), code)
                    for code, e in enumerate(codebook)
                )
                for p in points
            ]
            for index in {code for _, code in nearest} if iteration < rounds else ():
                members = [
                    point for point, (_, code) in zip(points, nearest) if code == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codebooks.append(codebook)
        assignments.append(nearest)
    encoded_rows = [
        (
            vec_id,
            bytes(code for _, code in matches),
            sum(distance for distance, _ in matches),
        )
        for (vec_id, _), matches in zip(vectors, zip(*assignments))
    ]
    return encoded_rows, codebooks


@pytest.mark.parametrize(
    "rows, parts, entries",
    [
        (random_vectors(400, 8, np.linspace(-1, 1, 999).tolist()), 2, 16),
        (random_vectors(300, 4, [-0.002, -0.001, 0, 0.001, 0.002]) * 2, 2, 12),
        (random_vectors(100, 4, np.linspace(-3e5, 3e5, 999).tolist()), 1, 8),
        (
            [*random_vectors(50, 5, [-0.3, 0.1, 0.7]), (50, [], 1), (51, [0.4], 1)],
            3,
            256,
        ),
    ],
    ids=["spread", "ties and repeats", "beyond doubles", "uneven and few"],
)
def test_compression_matches_reference_lloyd(spark, rows, parts, entries):
    encoded_df, codebooks = compress_vectors(
        create_documents_df(spark, rows + INVALID_VECTORS, VECTOR_SCHEMA),
        parts,
        entries,
    )
    assert (rows_of(encoded_df), codebooks.entries.tolist()) == reference_lloyd(
        rows, parts, entries
    )


def test_centroid_sums_include_all_arrow_batches_and_partitions(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = random_vectors(300, 4, np.linspace(-1, 1, 999).tolist())
    vectors_df = create_documents_df(
        spark, rows + INVALID_VECTORS, VECTOR_SCHEMA
    ).repartition(11, "label")
    encoded_df, codebooks = compress_vectors(vectors_df, parts=2, entries=8)
    assert (rows_of(encoded_df), codebooks.entries.tolist()) == reference_lloyd(
        rows, 2, 8
    )


def test_points_with_unchanged_centroid_are_compared_only_to_moved_centroids(
    monkeypatch,
):
    calls = []
    nearest_entries = vector_codes.nearest_entries

    def spy_nearest_entries(points, codebook):
        calls.append((points.ravel().tolist(), codebook.ravel().tolist()))
        return nearest_entries(points, codebook)

    monkeypatch.setattr(vector_codes, "nearest_entries", spy_nearest_entries)
    points = np.array([[8], [12], [10], [0]])
    codebook = np.array([[6], [10], [14], [99]])
    codes = np.array([1, 1, 1, 0])
    distances = np.array([4, 4, 0, 0])
    update_assignments(
        points, codes, distances, codebook, np.array([True, False, True, False])
    )
    assert calls == [([0], [6, 10, 14, 99]), ([8, 12, 10], [6, 14])]
    assert (codes.tolist(), distances.tolist()) == ([0, 1, 1, 0], [4, 4, 0, 36])


def test_encoding_reproduces_codes_and_reconstruction_error_matches(spark):
    rows = random_vectors(200, 6, np.linspace(-1, 1, 99).tolist())
    vectors_df = create_documents_df(spark, rows, VECTOR_SCHEMA)
    encoded_df, codebooks = compress_vectors(vectors_df, parts=3, entries=32)
    assert rows_of(encode_vectors(vectors_df, codebooks)) == rows_of(encoded_df)
    originals = {
        vec_id: np.floor(1024 * np.array(vector)) for vec_id, vector, _ in rows
    }
    for vec_id, error, decoded in rows_of(
        encoded_df.select("vec_id", "error", codebooks.decoded("code"))
    ):
        assert (
            (np.floor(1024 * np.array(decoded)) - originals[vec_id]) ** 2
        ).sum() == error


def test_codebooks_round_trip_through_parquet(spark, tmp_path):
    vectors_df = create_documents_df(
        spark, random_vectors(200, 6, np.linspace(-1, 1, 99).tolist()), VECTOR_SCHEMA
    )
    encoded_df, codebooks = compress_vectors(
        vectors_df, parts=3, entries=20, rounds=1, scale=100
    )
    codebooks.to_table(spark).repartition(3).write.parquet(f"{tmp_path}/books")
    reloaded = Codebooks.from_table(spark.read.parquet(f"{tmp_path}/books"))
    assert (reloaded.entries.tolist(), reloaded.scale) == (
        codebooks.entries.tolist(),
        100,
    )
    assert rows_of(encode_vectors(vectors_df, reloaded)) == rows_of(encoded_df)


def test_rejects_corrupt_codebook_tables(spark):
    codebook_df = Codebooks(np.arange(12).reshape(2, 3, 2), 10).to_table(spark)
    incomplete_df = codebook_df.filter("entry != 1")
    removed_df = codebook_df.filter("entry = 1")
    rescaled_df = removed_df.selectExpr("part", "entry", "components", "20 AS scale")
    null_components_df = removed_df.selectExpr(
        "part", "entry", "NULL AS components", "scale"
    )
    inconsistent_dfs = (
        incomplete_df.union(df)
        for df in (codebook_df.filter("entry = 0"), rescaled_df, null_components_df)
    )
    for corrupt_df in (
        codebook_df.limit(0),
        incomplete_df,
        codebook_df.union(codebook_df),
        *inconsistent_dfs,
    ):
        with pytest.raises(ValueError, match="whole set"):
            Codebooks.from_table(corrupt_df)


def test_report_sums_errors_by_label_including_null_group(spark, tmp_path):
    rows = random_vectors(400, 8, np.linspace(-1, 1, 99).tolist())
    create_documents_df(spark, rows + INVALID_VECTORS, VECTOR_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    (encoded_rows, codebooks), labels = reference_lloyd(rows, 4, 256), {
        row[0]: row[2] for row in rows
    }
    totals = {
        label: sum(e for i, _, e in encoded_rows if labels[i] == label)
        for label in (None, 1, 2)
    }
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    expected = [
        (i, code.hex(), error, totals[labels[i]], digest)
        for i, code, error in encoded_rows
    ]
    assert rows_of(embedding_codes(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("vector", [[-1e30] * 4, [1e308], [2.0**21]])
def test_rejects_components_that_overflow_squared_error(spark, vector):
    with pytest.raises(ValueError, match="lower the scale"):
        compress_vectors(
            create_documents_df(spark, [(1, vector, 0)], VECTOR_SCHEMA),
            parts=len(vector),
        )


def test_errors_are_exact_for_largest_allowed_components(spark):
    rows = [(1, [-1.48e6], 0), (2, [], 0), (3, [1.48e6], 0)]
    encoded_df, codebooks = compress_vectors(
        create_documents_df(spark, rows + INVALID_VECTORS, VECTOR_SCHEMA),
        1,
        1,
        rounds=0,
    )
    assert (rows_of(encoded_df), codebooks.entries.tolist()) == reference_lloyd(
        rows, 1, 1, rounds=0
    )


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS])
def test_report_is_empty_without_valid_vectors(spark, tmp_path, rows):
    create_documents_df(spark, rows, VECTOR_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert rows_of(embedding_codes(spark, str(tmp_path))) == []
