"""Readers for a raw delivery of level files, stored in a folder or archived in two tables."""

from collections.abc import Mapping, Sequence
from functools import cached_property, partial
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from hearthledger.functions.sql_text import literal, sql_in
from hearthledger.operators.grouping import union_tables
from hearthledger.parallel import run_together
from hearthledger.schema import LEVELS, TABLE_TYPES, to_ddl
from hearthledger.sources.files import Location, without_globs
from hearthledger.sources.scratch import (
    collect_small,
    create_local_df,
    prepare_lookup,
    materialize,
)
from hearthledger.sources.tables import read_table, get_table_fingerprint

# Level file name patterns: the extension, and the level number after the word "level".
TEXT_FILE_PATTERN = r"(?i)\.(csv|txt)\z"
LEVEL_PATTERN = r"(?i)level[\s_-]*0?(\d{1,2})"

# In a folder delivery, line 290 of file 14 has ID 14_000_000_000_290. The header is line 1.
IDS_PER_FILE = 10**12
LINE_SCHEMA = to_ddl(TABLE_TYPES["survey_lines"])


class RawFile(NamedTuple):
    file_id: int
    file_name: str


class Delivery(Protocol):
    """Interface for listing a delivery's files and reading their lines."""

    spark: SparkSession

    def files(self) -> DataFrame:
        """Return one row per file, with `file_id` and `file_name`."""

    def header(self, file: RawFile) -> str | None:
        """Return the file's first line, or None if it has none."""

    def lines(self, files: Sequence[RawFile]) -> DataFrame:
        """Return non-header lines: `file_id`, `line_text` and `line_id` (increasing per file)."""

    def identify(self, lines_df: DataFrame, condition: Column) -> DataFrame:
        """Return matching lines with stable, unique IDs. `lines_df` must contain whole files."""

    def leading_lines(
        self, filters: Mapping[RawFile, Sequence[Column]], limit: int
    ) -> DataFrame:
        """Return a superset of each file's first `limit` matches per filter, avoiding full scans."""

    def stamp(self, file: RawFile) -> str:
        """Return a fingerprint that changes when the file changes."""


class FolderDelivery:
    """Level files in a folder. Large files are split across tasks like any text input."""

    def __init__(
        self, spark: SparkSession, folder: str, encoding: str = "UTF-8"
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.encoding = encoding
        if not Location(spark, self.folder).is_folder():
            raise FileNotFoundError(f"There is no folder {folder}")

    def files(self) -> DataFrame:
        names = Location(self.spark, self.folder).file_names()
        return create_local_df(
            self.spark, enumerate(names, 1), "file_id bigint, file_name string"
        )

    def header(self, file: RawFile) -> str | None:
        if file.file_name.startswith((".", "_")):
            raise OSError(
                "Spark skips files whose names start with '.' or '_'; rename it"
            )
        first_row = self._text(file).head()
        return first_row.line_text if first_row else None

    def lines(self, files: Sequence[RawFile]) -> DataFrame:
        if not files:
            return create_local_df(self.spark, [], LINE_SCHEMA)
        # A file's input splits are numbered in file order, so ID 0 is always the header.
        line_id_expr = "monotonically_increasing_id() AS line_id"
        return union_tables(
            self._text(file)
            .selectExpr(line_id_expr, f"{file.file_id}L AS file_id", "line_text")
            .filter("line_id > 0")
            for file in files
        )

    def identify(self, lines_df: DataFrame, condition: Column) -> DataFrame:
        """Assign stable IDs to matching lines, filtering and counting each split in one pass."""
        split_keys = ["file_id", "split"]
        counts_df = materialize(
            lines_df.select(
                "file_id",
                F.expr("line_id >> 33 AS split"),
                F.when(condition, F.struct("line_id", "line_text")).alias("line"),
            )
            .groupBy(*split_keys, "line")
            .count()
        )
        cumsum = F.sum("lines").over(Window.partitionBy("file_id").orderBy("split"))
        splits = counts_df.groupBy(*split_keys).agg(F.sum("count").alias("lines"))
        splits = prepare_lookup(
            splits.select(*split_keys, (cumsum - F.col("lines")).alias("before"))
        )
        line_no = "before + line.line_id - (split << 33) + IF(split = 0, 1, 2)"
        return (
            counts_df.filter("line IS NOT NULL")
            .join(splits, split_keys)
            .selectExpr(
                f"file_id * {IDS_PER_FILE} + {line_no} AS line_id",
                "file_id",
                "line.line_text",
            )
        )

    def leading_lines(
        self, filters: Mapping[RawFile, Sequence[Column]], limit: int
    ) -> DataFrame:
        rows = {
            row
            for lines in _read_first_lines(self, filters, limit).values()
            for row in lines
        }
        return create_local_df(self.spark, rows, LINE_SCHEMA)

    def stamp(self, file: RawFile) -> str:
        return Location(self.spark, f"{self.folder}/{file.file_name}").stamp()

    def _text(self, file: RawFile) -> DataFrame:
        df = self.spark.read.text(without_globs(f"{self.folder}/{file.file_name}"))
        if self.encoding.upper() == "UTF-8":
            return df.toDF("line_text")
        return df.select(
            F.decode(F.col("value").cast("binary"), self.encoding).alias("line_text")
        )


class ArchivedDelivery:
    """Level files archived in the `survey_files` and `survey_lines` tables."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self.data_dir = spark, data_dir
        self._files = read_table(spark, data_dir, "survey_files")
        self._lines = read_table(spark, data_dir, "survey_lines")
        self._headers = {
            row.file_id: row.header_text for row in collect_small(self._files)
        }

    def files(self) -> DataFrame:
        return self._files.select("file_id", "file_name")

    def header(self, file: RawFile) -> str | None:
        return self._headers[file.file_id]

    def lines(self, files: Sequence[RawFile]) -> DataFrame:
        return self._lines.filter(sql_in("file_id", (file.file_id for file in files)))

    def identify(self, lines_df: DataFrame, condition: Column) -> DataFrame:
        return lines_df.filter(condition)

    def leading_lines(
        self, filters: Mapping[RawFile, Sequence[Column]], limit: int
    ) -> DataFrame:
        """Return a superset of each file's first `limit` matches per filter.

        Lines are stored unordered, but the maximum ID of any `limit` matches is an upper bound
        on the IDs of the first `limit`.
        """
        range_filters = [
            f"file_id = {file.file_id} AND line_id <= {max(line.line_id for line in lines)}"
            for (file, _), lines in _read_first_lines(self, filters, limit).items()
            if lines
        ]
        return self._lines.filter(" OR ".join(range_filters) or "false")

    def stamp(self, file: RawFile) -> str:
        return f"{self._archive_stamp}:{file.file_id}"

    @cached_property
    def _archive_stamp(self) -> str:
        return get_table_fingerprint(self.spark, self.data_dir, "survey_lines")


def _read_first_lines(
    delivery: Delivery, filters: Mapping[RawFile, Sequence[Column]], limit: int
) -> dict[tuple[RawFile, int], list[Row]]:
    """Collect up to `limit` matching lines for each file and filter.

    Spark scans one split, then progressively more, until it has enough lines or the file ends.
    """
    tasks = {
        (file, index): partial(delivery.lines([file]).filter(condition).take, limit)
        for file, conditions in filters.items()
        for index, condition in enumerate(conditions)
    }
    return run_together(delivery.spark, tasks)


def assign_levels(files_df: DataFrame) -> DataFrame:
    """Add a `level` column parsed from the file name, and a `status` column.

    Unsupported file types are 'ignored', names without a level 'unmatched', and invalid levels
    'out_of_range'. For each level, the first file by name is 'chosen' and the rest are marked
    'repeat', so the result does not depend on the file system's listing order.
    """
    is_text = f"file_name RLIKE {literal(TEXT_FILE_PATTERN)}"
    level_expr = f"CAST(nullif(regexp_extract(file_name, {literal(LEVEL_PATTERN)}, 1), '') AS INT)"
    status = f"""CASE WHEN NOT {is_text} THEN 'ignored'
                      WHEN level IS NULL THEN 'unmatched'
                      WHEN NOT {sql_in("level", LEVELS)} THEN 'out_of_range'
                      WHEN file_name = first_name THEN 'chosen'
                      ELSE 'repeat' END"""
    return (
        files_df.withColumn("level", F.expr(f"IF({is_text}, {level_expr}, NULL)"))
        .withColumn("first_name", F.min("file_name").over(Window.partitionBy("level")))
        .selectExpr("file_id", "file_name", "level", f"{status} AS status")
    )


def build_file_manifest(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the `assign_levels` output with each file's `line_count`, including blank lines."""
    counts_df = lines_df.groupBy("file_id").agg(F.count("*").alias("line_count"))
    return (
        assign_levels(files_df)
        .join(counts_df, "file_id", "left")
        .fillna({"line_count": 0})
    )
