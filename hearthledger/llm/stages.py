"""Helpers for pipeline stages that filter documents by operators' keep/drop decisions."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.llm.sparse_join import SparseTable
from hearthledger.session import with_defaults
from hearthledger.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def in_small_batches(stage: Stage) -> Stage:
    """Decorate a stage so that the jobs it runs limit Arrow batches to a few megabytes.

    The JVM and Python each hold several off-heap copies of a batch and retain the buffers afterwards.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        with with_defaults(spark, SMALL_BATCH_CONF):
            return stage(spark, docs, sf_dir)

    return wrapper


def drop_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows whose `doc_id` is null or appears in `excluded`, preserving all columns."""
    return SparseTable(excluded.select("doc_id")).unlisted(
        docs.filter("doc_id IS NOT NULL")
    )


def keep_once(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked `kept`, deduplicated. Expects one decision per input row."""
    dropped_or_duplicated = materialize(
        decisions.groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    unique = drop_documents(docs, dropped_or_duplicated)
    duplicated = dropped_or_duplicated.filter("kept")
    if duplicated.isEmpty():
        return unique
    duplicate_docs = SparseTable(duplicated.select("doc_id")).listed(docs)
    return unique.unionByName(duplicate_docs.dropDuplicates(["doc_id", "text"]))
