"""Detection of duplicate and near-duplicate spend sheets within an FSU.

A sheet is a household's set of (item, value) lines, and similarity is the Jaccard index. One FSU
can hold a tenth of the survey, so an all-pairs comparison is avoided:

1. Compute MinHash LSH bands (Broder, 1997) in one map-side aggregate. Drop sheets that share no
   band with another sheet in the FSU, which is nearly all of them.
2. Deduplicate identical sheets, so each group of duplicates is compared once.
3. Generate candidate pairs from sheets that share both a band and one of their rarest lines.
   Every true match shares such a line (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006).
   Lines common to a whole village therefore generate no candidates.
4. Verify candidates by exact similarity, then expand the matches to include the duplicates.

Only the first step can produce false negatives: 0.2% at similarity 0.75, and none for exact
duplicates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.functions.sql_text import literal
from hearthledger.operators.joins import many_to_many_join
from hearthledger.schema import SHORT_KEY
from hearthledger.sources.scratch import materialize

LINE_COLUMNS = ("item_code", "value_in_rs")


def find_near_duplicates(
    spend: DataFrame,
    threshold: float = 0.75,
    min_lines: int = 10,
    num_bands: int = 16,
    hashes_per_band: int = 4,
) -> DataFrame:
    """Return one row per pair of sheets with at least `threshold` similarity, with exact metrics.

    A pair with similarity s is missed with probability (1 - s^hashes_per_band)^num_bands, so a
    lower threshold needs more bands or fewer hashes per band.
    """
    lines = spend.filter("item_code IS NOT NULL AND value_in_rs > 0").select(
        *SHORT_KEY, *LINE_COLUMNS
    )
    candidate_sheets = materialize(
        _find_lsh_collisions(lines, min_lines, num_bands, hashes_per_band)
    )
    candidate_lines = materialize(
        lines.join(candidate_sheets, list(SHORT_KEY), "left_semi")
    ).distinct()
    fingerprints = materialize(
        _compute_fingerprints(candidate_lines).filter(f"size >= {min_lines}")
    )

    # Deduplicate to one representative sheet per content hash.
    representatives = fingerprints.groupBy("content", "size").agg(
        F.min(F.struct(*SHORT_KEY)).alias("sheet")
    )
    representatives = representatives.select("content", "size", "sheet.*").join(
        candidate_sheets, list(SHORT_KEY)
    )
    content_lines = materialize(representatives.join(candidate_lines, list(SHORT_KEY)))

    near_matches = _verify_candidate_pairs(
        _generate_candidate_pairs(content_lines, threshold), content_lines, threshold
    )
    exact_matches = (
        fingerprints.groupBy("content", "size")
        .count()
        .filter("count > 1")
        .selectExpr(
            "content", "content AS other", "size AS shared_lines", "1D AS similarity"
        )
    )
    return _expand_to_household_pairs(
        near_matches.unionByName(exact_matches), fingerprints
    )


def _find_lsh_collisions(
    lines: DataFrame, min_lines: int, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Return sheets that collide in at least one LSH band, with their `shared_bands`.

    MinHash is unaffected by duplicate lines, so the input needs no deduplication.
    """

    def band_hash_sql(band_index: int) -> str:
        min_hashes = (
            f"min(hash(line_hash, {band_index * hashes_per_band + k}))"
            for k in range(hashes_per_band)
        )
        return f"xxhash64(fsu_serial_no, {', '.join(min_hashes)})"

    signatures = materialize(
        lines.withColumn("line_hash", F.xxhash64(*LINE_COLUMNS))
        .groupBy(*SHORT_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.expr(
                f"array({', '.join(map(band_hash_sql, range(num_bands)))}) AS bands"
            ),
        )
        .filter(f"row_count >= {min_lines}")
    )
    sheet_bands = signatures.select(*SHORT_KEY, F.explode("bands").alias("band"))
    shared_bands = materialize(
        sheet_bands.groupBy("band").count().filter("count > 1").drop("count")
    )
    return (
        sheet_bands.join(shared_bands, "band", "left_semi")
        .groupBy(*SHORT_KEY)
        .agg(F.collect_list("band").alias("shared_bands"))
    )


def _compute_fingerprints(distinct_lines: DataFrame) -> DataFrame:
    """Compute each sheet's `size` and `content`, a 128-bit hash of its FSU and its set of lines."""
    hash_halves = (
        f"bit_xor(xxhash64({seed}, fsu_serial_no, {', '.join(LINE_COLUMNS)}))"
        for seed in (1, 2)
    )
    return distinct_lines.groupBy(*SHORT_KEY).agg(
        F.expr("INT(count(*)) AS size"),
        F.expr(f"concat_ws(':', {', '.join(hash_halves)}) AS content"),
    )


def _generate_candidate_pairs(content_lines: DataFrame, threshold: float) -> DataFrame:
    line_key = ["fsu_serial_no", *LINE_COLUMNS]
    rarest_first = Window.partitionBy("content").orderBy("count", *LINE_COLUMNS)
    # Materialize the counts so AQE can handle skew when many sheets share a line.
    line_counts = materialize(content_lines.groupBy(*line_key).count())
    probes = materialize(
        content_lines.join(line_counts, line_key)
        .withColumn("place", F.row_number().over(rarest_first))
        .filter(f"count > 1 AND (size - place + 1) / size >= {literal(threshold)}")
        .select(
            "content", "size", *LINE_COLUMNS, F.explode("shared_bands").alias("band")
        )
        .select("content", "size", F.xxhash64("band", *LINE_COLUMNS).alias("probe"))
    )
    other_probes = probes.selectExpr("content AS other", "size AS other_size", "probe")
    pairs = many_to_many_join(probes, other_probes, ["probe"])
    return pairs.filter("content < other").drop("probe").distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, content_lines: DataFrame, threshold: float
) -> DataFrame:
    return (
        candidates.join(content_lines.select("content", *LINE_COLUMNS), "content")
        .join(
            content_lines.selectExpr("content AS other", *LINE_COLUMNS),
            ["other", *LINE_COLUMNS],
        )
        .groupBy("content", "other", "size", "other_size")
        .agg(F.expr("INT(count(*)) AS shared_lines"))
        .withColumn(
            "similarity", F.expr("shared_lines / (size + other_size - shared_lines)")
        )
        .filter(f"similarity >= {literal(threshold)}")
        .drop("size", "other_size")
    )


def _expand_to_household_pairs(
    matches: DataFrame, fingerprints: DataFrame
) -> DataFrame:
    """Expand content hash matches into household pairs, with the lower household key first."""
    household_key = (
        "struct(second_stage_stratum_no AS stratum, sample_hhld_no AS number)"
    )
    left_households = fingerprints.selectExpr(
        "content", "fsu_serial_no", f"{household_key} AS one"
    )
    right_households = fingerprints.selectExpr(
        "content AS other", f"{household_key} AS two"
    )
    return (
        many_to_many_join(
            materialize(matches.join(left_households, "content")),
            right_households,
            ["other"],
        )
        .filter("content != other OR one < two")
        .selectExpr("*", "least(one, two) AS a", "greatest(one, two) AS b")
        .selectExpr(
            "fsu_serial_no",
            "a.stratum AS stratum_a",
            "a.number AS household_a",
            "b.stratum AS stratum_b",
            "b.number AS household_b",
            "shared_lines",
            "similarity",
        )
    )
