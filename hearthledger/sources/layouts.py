"""Load level layouts, which define each level's column names and types by position."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.csv_lines import DATA_TYPES, Field, Layout
from hearthledger.schema import (
    KEY,
    LEVELS,
    OPTIONAL_KEY_PARTS,
    TABLE_TYPES,
    to_ddl,
    level_types,
)
from hearthledger.sources.files import without_globs
from hearthledger.sources.scratch import collect_small


def get_builtin_layouts() -> dict[int, Layout]:
    """Return the built-in layouts for all fifteen levels."""
    required = {"survey_name", "year", "level", *KEY} - set(OPTIONAL_KEY_PARTS)
    return {
        level: [
            Field(name, dtype, name in required)
            for name, dtype in level_types(level).items()
        ]
        for level in LEVELS
    }


def parse_layouts(layouts_df: DataFrame) -> dict[int, Layout]:
    """Parse `level, column_no, column_name, data_type, is_required` rows into layouts by level."""
    layouts = defaultdict(list)
    for row in sorted(
        set(collect_small(layouts_df.selectExpr(*TABLE_TYPES["level_layouts"])))
    ):
        layout = layouts[row.level]
        if row.column_no != len(layout) + 1:
            raise ValueError(
                f"Level {row.level} must define column {len(layout) + 1} exactly once"
            )
        if row.data_type not in DATA_TYPES:
            raise ValueError(
                f"{row.column_name} has type {row.data_type}; use one of {DATA_TYPES}"
            )
        layout.append(Field(row.column_name, row.data_type, row.is_required))
    return dict(layouts)


def read_layouts(spark: SparkSession, path: str) -> dict[int, Layout]:
    """Read the layout table from Parquet, or from CSV with a header."""
    reader = spark.read.schema(to_ddl(TABLE_TYPES["level_layouts"]))
    if path.lower().endswith(".csv"):
        return parse_layouts(
            reader.csv(without_globs(path), header=True, mode="FAILFAST")
        )
    return parse_layouts(reader.parquet(without_globs(path)))
