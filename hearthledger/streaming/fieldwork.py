"""Compute preliminary estimates while spend lines and visit records are still arriving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthledger.functions.aggregates import sum_or_zero
from hearthledger.method import STANDARD, Method
from hearthledger.operators.expenditure import (
    IS_COMPLETE,
    categorize_lines,
    aggregate_household_expenditure,
)
from hearthledger.schema import KEY, LEVEL_TABLES, SPEND, VISITS
from hearthledger.sources.releases import ReleaseStore
from hearthledger.sources.scratch import create_local_df, new_scratch_path
from hearthledger.sources.tables import stream_table
from hearthledger.streaming.keyed_table import KeyedTable, household_bucket_expr
from hearthledger.streaming.runner import await_and_stop, start, use_rocksdb_state_store

CATEGORY_TOTALS = "category_totals"


def category_totals(spend: DataFrame, method: Method = STANDARD) -> DataFrame:
    """Sum lines and weighted monthly spend by panel, sector and category (batch or streaming)."""
    weighted_spend = sum_or_zero("monthly_value * multiplier / 100")
    return (
        categorize_lines(spend, method)
        .groupBy("panel", "sector", "category")
        .agg(F.count("*").alias("spend_lines"), weighted_spend.alias("weighted_spend"))
    )


def start_category_totals(
    spend: DataFrame,
    out_dir: str,
    interval: str | None = None,
    method: Method = STANDARD,
) -> StreamingQuery:
    """Start a query that publishes the running `category_totals` after each micro-batch."""
    store = ReleaseStore(spend.sparkSession, out_dir)

    def publish_totals(totals_df: DataFrame, _batch_id: int) -> None:
        store.replace(CATEGORY_TOTALS, totals_df)

    writer = (
        category_totals(spend, method)
        .writeStream.outputMode("complete")
        .foreachBatch(publish_totals)
    )
    return start(writer, out_dir, CATEGORY_TOTALS, interval)


def stream_category_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the spend lines and return running weighted spend by panel, sector and category.

    These are preliminary estimates: each line is weighted by its own multiplier, with no capping.
    """
    out_dir = out_dir or new_scratch_path(spark, CATEGORY_TOTALS)
    spend = stream_table(spark, data_dir, LEVEL_TABLES[SPEND])
    await_and_stop(start_category_totals(spend, out_dir))
    release = ReleaseStore(spark, out_dir).current()
    if release and CATEGORY_TOTALS in release.tables:
        return release.read(CATEGORY_TOTALS)
    return create_local_df(spark, [], category_totals(spend).schema)


def household_progress(
    spend: DataFrame, visits: DataFrame, method: Method = STANDARD
) -> DataFrame:
    """Return each household's row counts and, once it is complete, its MPCE (batch or streaming).

    The state per household is a few sums and counts, regardless of its number of rows.
    """
    counts = {
        "spend_rows": F.count_if("is_spend"),
        "visit_rows": F.expr("count_if(NOT is_spend)"),
    }
    return aggregate_household_expenditure(spend, visits, method, counts).selectExpr(
        *KEY,
        *counts,
        f"({IS_COMPLETE}) IS TRUE AS is_complete",
        f"IF({IS_COMPLETE}, total_monthly_expenditure / p1, NULL) AS mpce",
    )


def get_progress_table(
    spark: SparkSession, out_dir: str, buckets: int | None = None
) -> KeyedTable:
    """Return the `household_progress` sink table. A batch rewrites only the affected buckets."""
    return KeyedTable(
        spark, out_dir, "household_progress", KEY, household_bucket_expr(spark, buckets)
    )


def start_household_progress(
    spend: DataFrame,
    visits: DataFrame,
    out_dir: str,
    interval: str | None = None,
    method: Method = STANDARD,
    buckets: int | None = None,
) -> StreamingQuery:
    """Start a query that upserts one row per household into the progress table."""
    table = get_progress_table(spend.sparkSession, out_dir, buckets)
    writer = household_progress(spend, visits, method).writeStream.outputMode("update")
    with use_rocksdb_state_store(spend.sparkSession):
        return start(writer.foreachBatch(table.upsert), out_dir, table.name, interval)


def stream_household_completion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the spend lines and visit records and return each household's current MPCE.

    A household's rows may arrive in any order and any batch. Its MPCE is null until it is complete.
    """
    out_dir = out_dir or new_scratch_path(spark, "progress")
    spend, visits = (
        stream_table(spark, data_dir, LEVEL_TABLES[level]) for level in (SPEND, VISITS)
    )
    await_and_stop(start_household_progress(spend, visits, out_dir))
    return get_progress_table(spark, out_dir).read(
        household_progress(spend, visits).schema
    )
