"""Monitor the volume and latency of the revision feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthledger.sources.scratch import new_scratch_path
from hearthledger.sources.tables import stream_table
from hearthledger.streaming.keyed_table import KeyedTable
from hearthledger.streaming.runner import await_and_stop, start, use_rocksdb_state_store

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def revision_activity(revisions_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated revisions by UTC edit date and state (batch or streaming).

    A revision is late if received more than a day after the edit. Duplicates can arrive at any
    time, so the deduplication state retains every revision ID, but no other revision fields.
    """
    edit_micros = "unix_micros(edited_at)"
    epoch_day = (
        f"({edit_micros} - pmod({edit_micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}"
    )
    return (
        revisions_df.selectExpr(
            "revision_id",
            "state",
            f"date_from_unix_date(INT({epoch_day})) AS edit_date",
            "change_type <=> 'upsert' AS is_upsert",
            "change_type <=> 'delete' AS is_delete",
            f"unix_micros(received_at) - {edit_micros} AS delay",
        )
        .dropDuplicates(["revision_id"])
        .groupBy("edit_date", "state")
        .agg(
            F.count("*").alias("revisions"),
            F.count_if("is_upsert").alias("upserts"),
            F.count_if("is_delete").alias("deletes"),
            F.expr(f"count_if(delay > {MICROS_PER_DAY}) AS late_revisions"),
            F.expr(f"max(delay) / {MICROS_PER_SECOND} AS max_delay_seconds"),
        )
    )


def get_activity_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the `revision_activity` sink table, partitioned by year."""
    key_cols = ["edit_date", "state"]
    return KeyedTable(
        spark, out_dir, "revision_activity", key_cols, partition="year(edit_date)"
    )


def start_revision_activity(
    revisions_df: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start upserting into the activity table. A late revision updates its edit date's row."""
    table = get_activity_table(revisions_df.sparkSession, out_dir)
    writer = revision_activity(revisions_df).writeStream.outputMode("update")
    with use_rocksdb_state_store(revisions_df.sparkSession):
        return start(writer.foreachBatch(table.upsert), out_dir, table.name, interval)


def stream_revision_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the revision log and return deduplicated total and late counts by day and state."""
    out_dir = out_dir or new_scratch_path(spark, "activity")
    revisions_df = stream_table(spark, data_dir, "spend_revisions")
    await_and_stop(start_revision_activity(revisions_df, out_dir))
    return get_activity_table(spark, out_dir).read(
        revision_activity(revisions_df).schema
    )
