"""Locate and read the tables in a survey directory.

A table is either a Parquet file or directory named `<table>.parquet`, or the current release of a
directory named `<table>`, the layout used to cache the levels of a raw delivery. It may also be in
the current release of the survey directory itself, so one job's output can be another's input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthledger.parallel import run_together
from hearthledger.schema import LEVEL_TABLES, TABLE_TYPES, to_ddl
from hearthledger.sources.files import Location, without_globs
from hearthledger.sources.releases import ReleaseStore
from hearthledger.sources.scratch import create_local_df

# Process a backlog in micro-batches of this size, so that an interruption loses little work.
BYTES_PER_BATCH = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def find_table(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the paths that contain a table's data files."""
    if Location(spark, parquet_path := table_path(data_dir, name)).exists():
        return [parquet_path]
    for root in (f"{data_dir}/{name}", data_dir):
        if (release := ReleaseStore(spark, root).current()) and release.parts(name):
            return [release.path(part) for part in release.parts(name)]
    raise FileNotFoundError(f"There is no table {name} in {data_dir}")


def get_table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes when the table changes."""
    return " ".join(
        Location(spark, path).stamp() for path in find_table(spark, data_dir, name)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or with the file schema if none is declared."""
    reader = (
        spark.read.schema(to_ddl(TABLE_TYPES[name]))
        if name in TABLE_TYPES
        else spark.read
    )
    return reader.parquet(*map(without_globs, find_table(spark, data_dir, name)))


def read_level(spark: SparkSession, data_dir: str, level: int) -> DataFrame:
    """Read one typed level by its number."""
    return read_table(spark, data_dir, LEVEL_TABLES[level])


def read_stored_levels(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    """Read every typed level with its file schema instead of the declared one, for audits."""
    read_tasks = {
        level: partial(
            spark.read.parquet, *map(without_globs, find_table(spark, data_dir, name))
        )
        for level, name in LEVEL_TABLES.items()
    }
    return run_together(spark, read_tasks)


def read_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the state name lookup. Deliveries do not include it, so it is empty if missing."""
    try:
        return read_table(spark, data_dir, "state_names")
    except FileNotFoundError:
        return create_local_df(spark, [], to_ddl(TABLE_TYPES["state_names"]))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[name]))
    reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    location = Location(spark, table_path(data_dir, name))
    if location.is_folder() or not location.exists():
        return reader.parquet(without_globs(location.path))
    # The file source only accepts directories and globs, so match a single file with a glob.
    return reader.parquet(table_path(without_globs(str(data_dir)), "{" + name + "}"))
