"""Build a training mix: language filtering, deduplication, decontamination and source mixing.

Each stage reads the previous stage's output. All but the last only filter rows, preserving every
column regardless of its name. Every stage drops rows with a null `doc_id`, processes long texts
without truncation, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthledger.llm.decontamination import drop_contaminated
from hearthledger.llm.exact_dedup import find_exact_duplicates
from hearthledger.llm.language_id import fit_language_model, keep_known_languages
from hearthledger.llm.mixing import apply_mix, plan_mix
from hearthledger.llm.near_dedup import find_near_duplicates
from hearthledger.llm.queries import cycling_weights
from hearthledger.llm.stages import in_small_batches, keep_once
from hearthledger.sources.files import Location
from hearthledger.sources.scratch import new_scratch_path, scratch_scope, write_table
from hearthledger.sources.tables import read_table


@in_small_batches
def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain no letters or match no labelled language better than chance.

    Unlabelled documents and duplicate rows are evaluated like any other row. If the corpus has no
    language labels, only texts without letters are dropped.
    """
    return keep_known_languages(
        docs.filter("doc_id IS NOT NULL"), fit_language_model(docs)
    )


@in_small_batches
def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest `doc_id`.

    Null and empty texts are treated as equal. Identical rows are kept only once.
    """
    return keep_once(docs, find_exact_duplicates(docs))


@in_small_batches
def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest `doc_id` in each cluster.

    Documents are clustered at 80% similarity over five-word shingles. Texts that are null or have
    no words are all retained. Identical rows are kept only once.
    """
    return keep_once(docs, find_near_duplicates(docs, shingle_words=5, threshold=0.8))


@in_small_batches
def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from the benchmark table in `sf_dir`.

    The whole document is dropped because the answer may appear near the match. Null and empty
    texts are retained, and duplicate rows are either all kept or all dropped.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.filter("doc_id IS NOT NULL"), benchmark)


@in_small_batches
def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights.

    The `epoch` column numbers a document's copies and overwrites any existing column of that name.
    Null sources form their own group, texts without words are dropped, and duplicate rows are
    counted separately.
    """
    return apply_mix(docs, plan_mix(docs, cycling_weights))


STAGES = [
    ("language_id", known_languages),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`.

    Each stage's output is materialized in the shared scratch directory for the next stage to read.
    When a stage finishes, its intermediate tables and the previous stage's output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = None
    for name, stage in STAGES:
        previous_output = output
        output = Location(spark, new_scratch_path(spark, name))
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), output.path)
        if previous_output:
            previous_output.remove()
    return docs
