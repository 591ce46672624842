"""Parse a raw delivery into one typed DataFrame per level. Failures are isolated per level."""

import hashlib
import logging
from collections.abc import Callable, Collection, Mapping
from functools import partial
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthledger.functions.csv_lines import CsvFormat, Layout, CsvLineParser
from hearthledger.method import STANDARD, Method
from hearthledger.parallel import run_together
from hearthledger.schema import HOUSEHOLDS, LEVELS, SPEND, VISITS, to_ddl
from hearthledger.sources.delivery import (
    ArchivedDelivery,
    Delivery,
    FolderDelivery,
    RawFile,
    assign_levels,
)
from hearthledger.sources.layouts import get_builtin_layouts, parse_layouts
from hearthledger.sources.scratch import collect_small, create_local_df, materialize
from hearthledger.sources.tables import read_table
from hearthledger.survey import Survey

log = logging.getLogger(__name__)

Result = TypeVar("Result")

READ_ERRORS = (PySparkException, Py4JJavaError, OSError)
SKIP_REASONS = {
    "unmatched": "its name gives no level",
    "out_of_range": "its level is out of range",
    "repeat": "its level already has a file",
}


class LevelError(ValueError):
    """Raised when a level is unknown, has no file, or its file does not match its layout."""


class Extraction:
    """A delivery whose files have been assigned to levels and validated against their layouts.

    Only file names and headers are read eagerly. Spark would accept a file with the wrong column
    count and shift its values into the wrong columns, so a level loads only if its header's column
    count matches the layout. Column names in the header are ignored. `named_files` maps levels to
    files explicitly, overriding name-based matching, and `levels` limits which levels to discover.
    """

    def __init__(
        self,
        delivery: Delivery,
        layouts: Mapping[int, Layout] | None = None,
        csv_format: CsvFormat = CsvFormat(),
        named_files: Mapping[int, str] | None = None,
        levels: Collection[int] = LEVELS,
    ) -> None:
        self.spark = delivery.spark
        self.delivery = delivery
        self.layouts = get_builtin_layouts() if layouts is None else layouts
        self.syntax = CsvLineParser(csv_format)
        self.chosen = self._choose_files(named_files or {}, levels)
        self.loaded, self.failures = dict(self.chosen), {}
        self._fail_levels(self._header_problem)
        if missing := [level for level in self.missing_levels() if level in levels]:
            log.warning("No file was found for levels %s", missing)

    @classmethod
    def of_folder(
        cls,
        spark: SparkSession,
        folder: str,
        layouts: Mapping[int, Layout] | None = None,
        csv_format: CsvFormat = CsvFormat(),
        named_files: Mapping[int, str] | None = None,
    ) -> "Extraction":
        """Create an extraction from a folder of level files, defaulting to the built-in layouts."""
        delivery = FolderDelivery(spark, folder, csv_format.encoding)
        return cls(delivery, layouts, csv_format, named_files)

    @classmethod
    def of_archive(
        cls, spark: SparkSession, data_dir: str, csv_format: CsvFormat = CsvFormat()
    ) -> "Extraction":
        """Create an extraction from `survey_files`, `survey_lines` and `level_layouts`."""
        layouts = parse_layouts(read_table(spark, data_dir, "level_layouts"))
        return cls(ArchivedDelivery(spark, data_dir), layouts, csv_format)

    def missing_levels(self) -> list[int]:
        return [level for level in LEVELS if level not in self.chosen]

    def layout(self, level: int) -> Layout:
        if level not in self.layouts:
            raise LevelError(
                f"Level {level} is unknown; there are {sorted(self.layouts)}"
            )
        return self.layouts[level]

    def schema(self, level: int) -> str:
        return to_ddl(
            {field.column_name: field.data_type for field in self.layout(level)}
        )

    def file(self, level: int) -> RawFile:
        """Return a level's file, or raise `LevelError` explaining why the level is not loaded."""
        self.layout(level)
        if level not in self.loaded:
            reason = self.failures.get(level, "it has no file")
            raise LevelError(f"Level {level} is not loaded: {reason}")
        return self.loaded[level]

    def fingerprint(self, level: int) -> str:
        """Hash the level's file fingerprint, layout and CSV format for change detection."""
        inputs = (
            self.delivery.stamp(self.file(level)),
            self.layout(level),
            self.syntax.format,
        )
        return hashlib.sha256(repr(inputs).encode()).hexdigest()

    def surviving(self, action: Callable[[], Result]) -> Result:
        """Run an action on the loaded levels, retrying once without any that are unreadable.

        Files are scanned individually only after an error, to identify the failed levels.
        """
        try:
            return action()
        except READ_ERRORS:
            if not self._fail_levels(self._reading_problem):
                raise
        return action()

    def lines(self, without: Collection[int] = ()) -> DataFrame:
        """Return the raw lines of all loaded levels except those in `without`."""
        files = {file for level, file in self.loaded.items() if level not in without}
        return self.delivery.lines(sorted(files))

    def level(self, level: int) -> DataFrame:
        """Return a level's typed rows, excluding blank and rejected lines."""
        lines_df = self.delivery.lines([self.file(level)])
        return self._typed(lines_df.filter(self._is_accepted(level)), level)

    def levels(self, requested: Collection[int] | None = None) -> dict[int, DataFrame]:
        """Return a typed DataFrame per loaded level, optionally limited to `requested`."""
        requested = self.loaded if requested is None else requested
        if skipped := [level for level in requested if level not in self.loaded]:
            log.warning("Going on without levels %s, which are not loaded", skipped)
        return {level: self.level(level) for level in requested if level in self.loaded}

    def survey(self, method: Method = STANDARD) -> Survey:
        """Build the `Survey` for analysis. Raise `LevelError` if a required level is not loaded."""
        return Survey(
            self.level(HOUSEHOLDS), self.level(SPEND), self.level(VISITS), method
        )

    def split(self, lines_df: DataFrame) -> tuple[dict[int, DataFrame], DataFrame]:
        """Validate raw lines once, and return each loaded level's typed rows and the rejects."""
        validated_df = materialize(
            self._checked(lines_df), partition_by=["fits", "level"]
        )
        level_dfs = {
            n: self._typed(validated_df.filter(f"fits AND level = {n}"), n)
            for n in self.loaded
        }
        return level_dfs, self._with_reasons(validated_df.filter("NOT fits"))

    def rejected_lines(self) -> DataFrame:
        """Return the raw lines of loaded levels that fail layout validation.

        `reason` is 'shape' for a wrong column count or malformed quoting, and 'encoding' for
        undecodable bytes. Otherwise `column_name` is the first invalid column, and `reason` is
        'missing' for an absent required value or 'type' for a type mismatch.
        """
        is_invalid = F.lit(False)
        for n, file in self.loaded.items():
            is_invalid |= F.expr(f"file_id = {file.file_id}") & ~self.syntax.fits(
                self.layouts[n]
            )
        candidates_df = self.delivery.identify(self.lines(), is_invalid)
        return self._with_reasons(self._checked(candidates_df).filter("NOT fits"))

    def report(self) -> DataFrame:
        """Return each level's status (loaded, failed or missing), with counts for loaded levels."""

        def count_lines() -> dict[int, list[int]]:
            by_level = self._checked(self.lines()).groupBy("level")
            counts = collect_small(by_level.agg(F.count("*"), F.count_if("fits")))
            return {
                level: [accepted, total - accepted] for level, total, accepted in counts
            }

        counts = self.surviving(count_lines)
        return create_local_df(
            self.spark,
            (self._state(level, counts.get(level, [0, 0])) for level in LEVELS),
            "level int, status string, file_name string, column_count int, "
            "row_count bigint, rejected_lines bigint",
        )

    def shapes(self, without: Collection[int] = ()) -> DataFrame:
        """Profile loaded levels: row and column counts, and multiplier type, nulls and range."""
        metadata_df = create_local_df(
            self.spark,
            [
                (level, len(self.layouts[level]), field.data_type, index)
                for level in self.loaded.keys() - without
                for index, field in enumerate(self.layouts[level])
                if field.column_name == "multiplier"
            ],
            "level int, column_count int, multiplier_type string, place int",
        )
        multiplier_expr = "try_cast(substring_index(multiplier, '.', 1) AS BIGINT)"
        stats_df = (
            self._checked(self.lines(without))
            .filter("fits")
            .join(F.broadcast(metadata_df), "level")
            .withColumn("text", F.get(self.syntax.fields(), "place"))
            .withColumn("multiplier", F.expr(self.syntax.value("text", "string")))
            .groupBy("level")
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr("count_if(multiplier IS NULL) AS null_multipliers"),
                F.expr(f"min({multiplier_expr}) AS min_multiplier"),
                F.expr(f"max({multiplier_expr}) AS max_multiplier"),
            )
        )
        return (
            metadata_df.join(stats_df, "level", "left")
            .fillna({"row_count": 0, "null_multipliers": 0})
            .select(
                "level",
                "row_count",
                "column_count",
                "multiplier_type",
                *stats_df.columns[2:],
            )
        )

    def preview(self, num_rows: int = 5) -> DataFrame:
        """Return each loaded level's first `num_rows` valid rows, unpivoted to one row per cell."""
        filters = {
            f: list(map(self._is_accepted, levels))
            for f, levels in self._by_file().items()
        }
        leading_df = self.delivery.leading_lines(filters, num_rows)
        row_no = F.row_number().over(Window.partitionBy("level").orderBy("line_id"))
        ranked_df = (
            self._checked(leading_df).filter("fits").withColumn("row_no", row_no)
        )
        cells_df = self._with_layouts(
            ranked_df.filter(f"row_no <= {int(num_rows)}")
        ).selectExpr(
            "level", "row_no", "inline(arrays_zip(layout, fields)) AS (field, text)"
        )
        text = self.syntax.value("text", "string")
        number = self.syntax.value("text", "double")
        return cells_df.selectExpr(
            "level",
            "row_no",
            "field.column_name",
            f"IF(field.data_type = 'string', {text}, NULL) AS text_value",
            f"IF(field.data_type = 'string', NULL, {number}) AS number_value",
        )

    def _state(self, level: int, counts: list[int]) -> tuple:
        if level in self.loaded:
            return (
                level,
                "loaded",
                self.loaded[level].file_name,
                len(self.layouts[level]),
                *counts,
            )
        if level in self.chosen:
            return level, "failed", self.chosen[level].file_name, None, None, None
        return level, "missing", None, None, None, None

    def _by_file(self) -> dict[RawFile, list[int]]:
        """Group loaded levels by file. A file in `named_files` may map to multiple levels."""
        files = self.loaded
        return {
            file: [level for level in files if files[level] == file]
            for file in files.values()
        }

    def _is_accepted(self, level: int) -> Column:
        return ~self.syntax.is_blank() & self.syntax.fits(self.layouts[level])

    def _typed(self, valid_df: DataFrame, level: int) -> DataFrame:
        fields = self.syntax.fitting_fields(self.layouts[level]).alias("fields")
        return valid_df.select(fields).selectExpr(
            *self.syntax.typed_columns(self.layouts[level])
        )

    def _checked(self, lines_df: DataFrame) -> DataFrame:
        """Return non-blank lines of loaded levels, adding `level` and the validity flag `fits`."""
        level_array = F.lit(None).cast("array<int>")
        is_valid = F.lit(False)
        for file, levels in self._by_file().items():
            level_array = F.when(
                F.expr(f"file_id = {file.file_id}"), F.lit(levels)
            ).otherwise(level_array)
        for level in self.loaded:
            matches_layout = self.syntax.fits(self.layouts[level])
            is_valid = F.when(F.expr(f"level = {level}"), matches_layout).otherwise(
                is_valid
            )
        df = lines_df.filter(~self.syntax.is_blank()).withColumn(
            "level", F.explode(level_array)
        )
        return df.withColumn("fits", is_valid)

    def _with_reasons(self, invalid_df: DataFrame) -> DataFrame:
        line_text = F.make_valid_utf8("line_text").alias("line_text")
        errors_df = self._with_layouts(invalid_df).withColumn(
            "fault", self.syntax.first_fault()
        )
        return errors_df.select(
            "line_id", "level", "fault.reason", "fault.column_name", line_text
        )

    def _with_layouts(self, validated_df: DataFrame) -> DataFrame:
        """Add each line's parsed `fields` and broadcast-join its `layout` (at most 15 layouts)."""
        layouts_df = create_local_df(
            self.spark,
            [
                (level, [field._asdict() for field in self.layouts[level]])
                for level in self.loaded
            ],
            "level int, "
            "layout array<struct<column_name string, data_type string, is_required boolean>>",
        )
        joined_df = validated_df.join(F.broadcast(layouts_df), "level")
        return joined_df.withColumn("fields", self.syntax.fields())

    def _choose_files(
        self, named_files: Mapping[int, str], levels: Collection[int]
    ) -> dict[int, RawFile]:
        for level in named_files:
            self.layout(level)
        files_by_level = {}
        levels_to_discover = set(levels) - set(named_files)
        for row in sorted(collect_small(assign_levels(self.delivery.files()))):
            matched_levels = [
                level for level, name in named_files.items() if name == row.file_name
            ]
            if row.status == "chosen" and row.level in levels_to_discover:
                matched_levels.append(row.level)
            files_by_level |= dict.fromkeys(
                matched_levels, RawFile(row.file_id, row.file_name)
            )
            if levels_to_discover and not matched_levels and row.status in SKIP_REASONS:
                log.warning("Skipping %r: %s", row.file_name, SKIP_REASONS[row.status])
        return dict(sorted(files_by_level.items()))

    def _fail_levels(self, validator: Callable[[int], str | None]) -> bool:
        """Validate each loaded level separately and record failures. Return True if any failed."""

        def validate_level(level: int) -> str | None:
            try:
                return validator(level)
            except READ_ERRORS as error:
                cause = (
                    error.java_exception if isinstance(error, Py4JJavaError) else error
                )
                file_name = self.loaded[level].file_name
                return f"{file_name!r} cannot be read: {str(cause).splitlines()[0]}"

        errors = run_together(
            self.spark, {n: partial(validate_level, n) for n in self.loaded}
        )
        for level, reason in errors.items():
            if reason:
                log.error("Level %d failed and is skipped: %s", level, reason)
                self.failures[level] = reason
                del self.loaded[level]
        return any(errors.values())

    def _reading_problem(self, level: int) -> None:
        self.delivery.lines([self.loaded[level]]).agg(
            F.max(F.length("line_text"))
        ).collect()

    def _header_problem(self, level: int) -> str | None:
        file = self.chosen[level]
        if level not in self.layouts:
            return "it has no layout"
        header = self.delivery.header(file)
        if header is None:
            return f"{file.file_name!r} has no header"
        actual = self.syntax.width(header)
        expected = len(self.layouts[level])
        if actual is None:
            return f"the header of {file.file_name!r} is not well-formed CSV"
        if actual != expected:
            return f"{file.file_name!r} has {actual} columns, but the layout has {expected}"
        return None


def read_level_file(
    spark: SparkSession,
    path: str,
    level: int,
    layouts: Mapping[int, Layout] | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read a single file as the given level, regardless of its name.

    Raise `LevelError` if the level is unknown, the file is missing or the column count is wrong.
    """
    folder, _, file_name = str(path).rpartition("/")
    delivery = FolderDelivery(spark, folder or ".", csv_format.encoding)
    return Extraction(delivery, layouts, csv_format, {level: file_name}, [level]).level(
        level
    )
