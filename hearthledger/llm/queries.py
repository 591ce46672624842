"""Jobs that run the corpus operators on a directory of tables and return one row per input row."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.llm.decontamination import find_contamination
from hearthledger.llm.exact_dedup import find_exact_duplicates
from hearthledger.llm.fill_in_middle import fill_in_middle, restore_text
from hearthledger.llm.frames import salted_join
from hearthledger.llm.language_id import fit_language_model, identify_languages
from hearthledger.llm.license_scan import scan_licenses
from hearthledger.llm.line_dedup import remove_common_lines
from hearthledger.llm.lm_scoring import score_documents
from hearthledger.llm.mixing import plan_mix
from hearthledger.llm.near_dedup import find_near_duplicates
from hearthledger.llm.secret_scan import BASE_RULES, scan_secrets
from hearthledger.llm.stages import SMALL_BATCH_CONF
from hearthledger.llm.substring_dedup import remove_duplicate_substrings
from hearthledger.llm.vector_codes import compress_vectors
from hearthledger.operators.ordered import with_row_position
from hearthledger.session import with_defaults
from hearthledger.sources.scratch import materialize
from hearthledger.sources.tables import read_table


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a source mix the same size as the corpus, capping each source at three epochs."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), cycling_weights)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first, and report removals per document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses that it names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates with a Jaccard similarity of at least 0.8 on four-word shingles."""
    with with_defaults(spark, SMALL_BATCH_CONF):
        return find_near_duplicates(
            read_table(spark, data_dir, "documents"), shingle_words=4
        )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of five folds to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, of=5)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report secret counts and spans per document. With `ledger_dir`, only new texts are scanned."""
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"), ledger_dir=ledger_dir
    )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and keep the last document in each group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by a 10-gram from a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a back-off model of the corpus, holding out one of seven folds."""
    return score_documents(read_table(spark, data_dir, "documents"), in_fold(2, of=7))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize every embedding to four bytes, and report the error per vector and per label."""
    encoded, codebooks = compress_vectors(
        read_table(spark, data_dir, "embeddings"), carry=["label"]
    )
    encoded = materialize(encoded)
    # The label is wrapped in a struct, which makes the join null-safe.
    label_errors = encoded.groupBy("carried").agg(F.sum("error").alias("label_error"))
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return salted_join(encoded, label_errors, ["carried"], ["vec_id"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to 90% of documents, with checksums to verify the round trip."""
    restored = restore_text(F.col("output"), F.col("form"))
    digests = {
        "output_sha256": F.sha2("output", 256),
        "restored_sha256": F.sha2(restored, 256),
    }
    examples = fill_in_middle(read_table(spark, data_dir, "documents"))
    return examples.withColumns(digests).drop("output")


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents (keep last) and report removals."""
    return remove_common_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(kept, 256) AS kept_sha256"
    )


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Add a `weight` cycling through 1, 2, 3 to the sources in code point order, nulls last."""
    flagged = sources.withColumn("unnamed", F.isnull("source"))
    numbered = with_row_position(flagged, [], ["unnamed", "source"])
    return numbered.select(
        *sources.columns, (F.col("position") % 3 + 1).alias("weight")
    )


def in_fold(fold: int, of: int) -> Column:
    """Return a predicate for membership in `fold`, based on the CRC32 of `doc_id` as a string."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
