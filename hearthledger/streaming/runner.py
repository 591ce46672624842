"""Helpers for starting, awaiting and stopping streaming queries."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hearthledger.session import with_defaults

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter, out_dir: str, name: str, interval: str | None
) -> StreamingQuery:
    """Start a query checkpointed in `out_dir`, triggered every `interval` or by `availableNow`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = f"{out_dir}/_checkpoints/{name}"
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def get_unique_batch_id(batch_df: DataFrame, batch_id: int) -> str:
    """Prefix the batch ID with the query ID to detect replays, as new checkpoints restart at 0."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id}"


def await_and_stop(query: StreamingQuery) -> None:
    """Wait for the query to terminate and propagate any failure. The query is always stopped."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Use the RocksDB state store for queries started in this block, unless configured otherwise.

    Intended for state that grows with the data and would not fit on the JVM heap.
    """
    return with_defaults(spark, ROCKSDB_STATE_CONF)
