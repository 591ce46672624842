"""Ingestion jobs for a raw delivery archived in `survey_files`, `survey_lines` and `level_layouts`.

To ingest a directory of raw files instead, use `Extraction.of_folder` or the `extract` command.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.functions.csv_lines import CsvFormat
from hearthledger.operators import audits
from hearthledger.operators.grouping import union_tables
from hearthledger.schema import SPEND
from hearthledger.sources.delivery import ArchivedDelivery, build_file_manifest
from hearthledger.sources.extraction import Extraction, LevelError
from hearthledger.sources.level_cache import cache_levels
from hearthledger.sources.releases import ReleaseStore
from hearthledger.sources.scratch import (
    collect_small,
    create_local_df,
    new_scratch_path,
)
from hearthledger.sources.tables import read_table

log = logging.getLogger(__name__)

CACHE_PROFILE_SCHEMA = (
    "level int, column_no int, column_name string, data_type string, "
    "filled_count bigint, null_count bigint, value_sum double"
)
# Overrides for archived levels where file name matching finds no file or selects a faulty one.
NAMED_FILES = {7: "level_07_fixed.csv", 10: "spend_lvl_10.csv"}


def level_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each delivered file to a level by file name and count its lines.

    Files are named manually, so the manifest shows which file is selected for each level and why
    the others are skipped.
    """
    files, lines = (
        read_table(spark, data_dir, name) for name in ("survey_files", "survey_lines")
    )
    return build_file_manifest(files, lines)


def extract_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status, row count and rejected line count for all 15 levels.

    A level is 'missing' if it has no file and 'failed' if its header has the wrong column count.
    Neither status affects other levels.
    """
    return Extraction.of_archive(spark, data_dir).report()


def level_scan(
    spark: SparkSession,
    data_dir: str,
    level: int = SPEND,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read one level's raw file into a typed DataFrame with the column names from its layout.

    An unknown level raises an error. A missing or failed level is logged and returns an empty
    DataFrame.
    """
    extraction = Extraction.of_archive(spark, data_dir, csv_format)
    schema = extraction.schema(level)
    try:
        return extraction.level(level)
    except LevelError as error:
        log.error("%s", error)
        return create_local_df(spark, [], schema)


def level_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Preview the first rows of each loaded level to check that column names and values align."""
    return Extraction.of_archive(spark, data_dir).preview(rows)


def level_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape and multiplier range of each level in a raw delivery before it is stored."""
    return Extraction.of_archive(spark, data_dir).shapes()


def level_line_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write raw lines that do not match their layout to `quarantine`, with the rejection reason."""
    rejected = Extraction.of_archive(spark, data_dir).rejected_lines()
    return ReleaseStore(spark, out_dir).replace("quarantine", rejected)


def level_parquet_cache(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cache the loaded levels as typed Parquet and profile every stored column.

    A rerun with the same `out_dir` reuses levels that are fully written and unchanged.
    """
    extraction = Extraction.of_archive(spark, data_dir)
    return _profile_levels(
        spark, cache_levels(extraction, out_dir or new_scratch_path(spark, "levels"))
    )


def complete_delivery_load(
    spark: SparkSession, data_dir: str, named_files: Mapping[int, str] = NAMED_FILES
) -> DataFrame:
    """Load all 15 levels using the built-in layouts and profile every loaded column.

    `named_files` maps levels to files, overriding file name matching. For a directory of raw files,
    use `Extraction.of_folder(...).levels()` or `extract --file`; for a single file, use
    `read_level_file`.
    """
    extraction = Extraction(ArchivedDelivery(spark, data_dir), named_files=named_files)
    levels, rejected = extraction.surviving(
        lambda: extraction.split(extraction.lines())
    )
    reject_counts = dict(collect_small(rejected.groupBy("level").count()))
    file_summary = create_local_df(
        spark,
        [
            (level, file.file_name, reject_counts.get(level, 0))
            for level, file in extraction.loaded.items()
        ],
        "level int, file_name string, rejected_lines bigint",
    )
    return F.broadcast(file_summary).join(_profile_levels(spark, levels), "level")


def _profile_levels(spark: SparkSession, levels: Mapping[int, DataFrame]) -> DataFrame:
    empty_df = create_local_df(spark, [], CACHE_PROFILE_SCHEMA)
    profiles = [
        audits.profile_columns(df).withColumn("level", F.lit(level))
        for level, df in levels.items()
    ]
    return union_tables([empty_df, *profiles]).select(*empty_df.columns)
