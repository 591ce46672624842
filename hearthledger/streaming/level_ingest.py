"""Streaming ingestion of raw survey lines into typed level tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthledger.functions.aggregates import alias_columns, sum_or_zero
from hearthledger.operators.grouping import union_tables
from hearthledger.parallel import run_together
from hearthledger.schema import KEY, KEY_TYPES, to_ddl, level_table
from hearthledger.sources.extraction import Extraction
from hearthledger.sources.releases import ReleaseStore
from hearthledger.sources.scratch import (
    create_local_df,
    new_scratch_path,
    scratch_scope,
)
from hearthledger.sources.tables import stream_table
from hearthledger.streaming.keyed_table import read_parts
from hearthledger.streaming.runner import get_unique_batch_id, await_and_stop, start

QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = (
    "line_id bigint, level int, reason string, column_name string, line_text string"
)


def start_level_ingest(
    lines_df: DataFrame,
    extraction: Extraction,
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends typed rows to the level tables and rejected lines to `quarantine`.

    A single query reads and validates each line once. Each batch adds a partition to every table
    it has rows for and commits them with its batch ID, so a replay after a restart is skipped.
    """
    store = ReleaseStore(extraction.spark, out_dir)

    @scratch_scope()
    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        unique_batch_id = get_unique_batch_id(batch_df, batch_id)
        current_release = store.current()
        if (
            current_release
            and current_release.notes.get("ingest_batch") == unique_batch_id
        ):
            return
        levels, rejected_df = extraction.split(batch_df)
        tables = {level_table(level): df for level, df in levels.items()} | {
            QUARANTINE: rejected_df
        }
        with store.release(carry_over=True) as draft:
            existing_tables = {name for name in tables if draft.parts(name)}

            def add_partition(name: str) -> None:
                if name not in existing_tables or not tables[name].isEmpty():
                    draft.write(f"{name}/batch-{unique_batch_id}", tables[name])

            run_together(
                extraction.spark,
                {name: partial(add_partition, name) for name in tables},
            )
            draft.notes["ingest_batch"] = unique_batch_id

    return start(
        lines_df.writeStream.foreachBatch(append_batch), out_dir, "ingest", interval
    )


def summarize_ingest(
    levels: Mapping[int, DataFrame], quarantine_df: DataFrame
) -> DataFrame:
    """Count rows, rejected lines and distinct households, and sum the multipliers, per level."""
    spark = quarantine_df.sparkSession
    empty_df = create_local_df(
        spark, [], to_ddl({"level": "int", **KEY_TYPES, "multiplier": "bigint"})
    )
    dfs = [
        df.selectExpr(f"{level} AS level", *KEY, "multiplier")
        for level, df in levels.items()
    ]
    households_df = (
        union_tables([empty_df, *dfs])
        .groupBy("level", *KEY)
        .agg(
            F.count("*").alias("row_count"), F.sum("multiplier").alias("multiplier_sum")
        )
        .selectExpr("level", "row_count", "1L AS households", "multiplier_sum")
    )
    rejected_df = quarantine_df.selectExpr("level", "1L AS rejected_lines")
    all_levels_df = create_local_df(spark, [(level,) for level in levels], "level int")
    metric_cols = ("row_count", "rejected_lines", "households", "multiplier_sum")
    return (
        union_tables([households_df, rejected_df, all_levels_df])
        .groupBy("level")
        .agg(*alias_columns({name: sum_or_zero(name) for name in metric_cols}))
    )


def stream_level_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the archived raw lines into typed tables and return a summary of the stored data."""
    out_dir = out_dir or new_scratch_path(spark, "ingest")
    extraction = Extraction.of_archive(spark, data_dir)
    await_and_stop(
        start_level_ingest(
            stream_table(spark, data_dir, "survey_lines"), extraction, out_dir
        )
    )
    read = partial(read_parts, spark, ReleaseStore(spark, out_dir).current())
    levels = {
        level: read(level_table(level), extraction.schema(level))
        for level in extraction.loaded
    }
    return summarize_ingest(levels, read(QUARANTINE, QUARANTINE_SCHEMA))
