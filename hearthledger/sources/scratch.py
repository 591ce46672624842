"""Materialize intermediate results to shared storage, or broadcast them after a size check."""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthledger.sources.files import Location, without_globs

# Above this row count, a derived table is materialized instead of held in memory and broadcast.
SMALL_TABLE_ROWS = 100_000
# Maximum number of rows to collect to the driver for a list of files, layouts or findings.
MAX_COLLECT_ROWS = 100_000

_scoped_locations: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearthledger-"))
    return sc.getCheckpointDir()


@cache
def _get_app_scratch_dir(spark: SparkSession, shared: str) -> str:
    scratch_dir = f"{shared.rstrip('/')}/hearthledger-{uuid4().hex}"
    Location(spark, scratch_dir).create_until_exit()
    return scratch_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory, which is deleted on exit."""
    return f"{_get_app_scratch_dir(spark, get_checkpoint_dir(spark))}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables created by `materialize` in this block or function when it exits.

    Any result needed afterwards must be published or collected before then.
    """
    locations: list[Location] = []
    token = _scoped_locations.set(locations)
    try:
        yield
    finally:
        _scoped_locations.reset(token)
        for location in locations:
            location.remove()


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(without_globs(path))


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to scratch storage for reuse until the `scratch_scope` or application ends.

    A materialized table survives executor loss, truncates the lineage, gives the planner accurate
    size statistics, and allows column pruning on each read.
    """
    return write_table(rows, _new_scoped_location(rows.sparkSession).path, partition_by)


class IterationCheckpointer:
    """Checkpoints each iteration, deleting the previous checkpoint once the new one is written."""

    def __init__(self) -> None:
        self._latest: Location | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        previous, self._latest = self._latest, _new_scoped_location(rows.sparkSession)
        checkpoint_df = write_table(rows, self._latest.path)
        if previous:
            previous.remove()
        return checkpoint_df


def _new_scoped_location(spark: SparkSession) -> Location:
    location = Location(spark, new_scratch_path(spark, "stage"))
    if (locations := _scoped_locations.get()) is not None:
        locations.append(location)
    return location


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Evaluate a lookup table that is expected to be small, for joining to a large table.

    It gets a broadcast hint only if it has at most `SMALL_TABLE_ROWS` rows. A larger table is
    materialized and returned without a hint.
    """
    return _broadcast_collected_rows(rows, rows.take(SMALL_TABLE_ROWS + 1))


def prepare_lookup_with_flag(rows: DataFrame, flag_col: str) -> tuple[DataFrame, bool]:
    """Return the `prepare_lookup` result and whether `flag_col` is true in any row."""
    head_rows = rows.take(SMALL_TABLE_ROWS + 1)
    lookup_df = _broadcast_collected_rows(rows, head_rows)
    if any(row[flag_col] for row in head_rows):
        return lookup_df, True
    return (
        lookup_df,
        len(head_rows) > SMALL_TABLE_ROWS and not lookup_df.where(flag_col).isEmpty(),
    )


def _broadcast_collected_rows(rows: DataFrame, head_rows: list[Row]) -> DataFrame:
    if len(head_rows) > SMALL_TABLE_ROWS:
        return materialize(rows)
    return F.broadcast(create_local_df(rows.sparkSession, head_rows, rows.schema))


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Like `prepare_lookup`, but materialize first so a possibly large table is computed once."""
    lookup_df = materialize(rows)
    return (
        F.broadcast(lookup_df) if lookup_df.count() <= SMALL_TABLE_ROWS else lookup_df
    )


def collect_small(rows: DataFrame) -> list[Row]:
    """Collect a settings or report table, raising rather than truncating if it is too large."""
    head_rows = rows.take(MAX_COLLECT_ROWS + 1)
    if len(head_rows) > MAX_COLLECT_ROWS:
        raise ValueError(
            f"Expected at most {MAX_COLLECT_ROWS:,} rows of {', '.join(rows.columns)}"
        )
    return head_rows
