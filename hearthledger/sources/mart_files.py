"""Export the marts to CSV for other tools and load them as typed tables for SQL queries."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearthledger.functions.csv_lines import CsvFormat, CsvLineParser
from hearthledger.functions.sql_text import literal
from hearthledger.method import STANDARD, Method
from hearthledger.operators.categories import with_full_names, with_short_names
from hearthledger.parallel import run_together
from hearthledger.schema import (
    CATEGORY_MART_TYPES,
    HOUSEHOLD_MART_TYPES,
    to_ddl,
    quote_identifier,
)
from hearthledger.sources.files import Location, without_globs
from hearthledger.sources.releases import ReleaseStore, Release
from hearthledger.survey import Marts

log = logging.getLogger(__name__)

HOUSEHOLD_MART = "household_master"
CATEGORY_MART = "household_category_spend"
SHARE_MART = "category_share_by_quintile"

CSV_OPTIONS = {"header": True, "escape": '"'}


class LoadError(ValueError):
    """An export has the wrong number of columns, or the loaded and exported row counts differ."""


def get_mart_schemas(method: Method = STANDARD) -> dict[str, dict[str, str]]:
    """Return the declared schemas of the three marts, keyed by table name."""
    share_types = {category.name: "double" for category in method.categories}
    return {
        HOUSEHOLD_MART: HOUSEHOLD_MART_TYPES,
        CATEGORY_MART: CATEGORY_MART_TYPES,
        SHARE_MART: {"sector": "int", "mpce_quintile": "int", **share_types},
    }


def marts_to_tables(marts: Marts, method: Method = STANDARD) -> dict[str, DataFrame]:
    """Return the marts with their published table and column names."""
    return {
        HOUSEHOLD_MART: marts.households,
        CATEGORY_MART: marts.category_spend,
        SHARE_MART: with_full_names(marts.shares, method.categories),
    }


def tables_to_marts(
    tables: Mapping[str, DataFrame], method: Method = STANDARD
) -> Marts:
    """Convert published tables back to `Marts`. This is the inverse of `marts_to_tables`."""
    shares_df = with_short_names(tables[SHARE_MART], method.categories)
    return Marts(tables[HOUSEHOLD_MART], tables[CATEGORY_MART], shares_df)


def export_marts(
    marts: Marts, export_dir: str | None, method: Method = STANDARD
) -> Release:
    """Publish the marts as CSV with headers and record their row counts for load validation."""
    spark = marts.households.sparkSession
    with ReleaseStore(spark, export_dir).release() as draft:

        def export_table(name: str, df: DataFrame) -> int:
            observation = Observation()
            observed_df = df.observe(observation, F.count("*").alias("rows"))
            observed_df.write.csv(draft.add(name), **CSV_OPTIONS)
            return observation.get["rows"]

        tables = marts_to_tables(marts, method)
        export_tasks = {
            name: partial(export_table, name, df) for name, df in tables.items()
        }
        draft.notes["classes"] = method.classes
        draft.notes["row_counts"] = run_together(spark, export_tasks)
    log.info(
        "Exported %s to %s/%s", draft.notes["row_counts"], draft.root, draft.folder
    )
    return draft


def read_export(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Read one exported mart, matching columns by position and treating empty fields as null.

    Integer columns accept 1.0 for 1, because some tools store nullable integers as floats. A header
    with the wrong column count raises `LoadError`; such a data row fails the query that reads it.
    """
    header = spark.read.text(without_globs(path)).head()
    num_cols = CsvLineParser(CsvFormat()).width(header.value) if header else None
    if num_cols != len(types):
        raise LoadError(
            f"{path} has {num_cols or 'no'} columns, but the mart has {len(types)}"
        )

    int_cols = {name for name, dtype in types.items() if dtype in ("int", "bigint")}
    read_types = {
        name: "string" if name in int_cols else dtype for name, dtype in types.items()
    }

    def build_cast_expr(name: str) -> str:
        if name not in int_cols:
            return quote_identifier(name)
        digits = f"IF(endswith({name}, '.0'), substring({name}, 1, length({name}) - 2), {name})"
        return f"CAST({digits} AS {types[name]}) AS {name}"

    # Disable column pruning so that Spark validates the field count of each row.
    reader = spark.read.schema(to_ddl(read_types)).option("columnPruning", False)
    return reader.csv(without_globs(path), mode="FAILFAST", **CSV_OPTIONS).selectExpr(
        *map(build_cast_expr, types)
    )


def read_exports(
    spark: SparkSession, export_dir: str, method: Method = STANDARD
) -> dict[str, DataFrame]:
    """Read the three marts from the current `export_marts` release or from `<table>.csv` files."""
    return _read_exports(
        spark, export_dir, ReleaseStore(spark, export_dir).current(), method
    )


def load_marts(
    spark: SparkSession,
    export_dir: str,
    table_dir: str | None,
    database: str | None = None,
    method: Method = STANDARD,
) -> dict[str, DataFrame]:
    """Load the exports into typed Parquet tables, validate row counts and register them for SQL.

    They are registered as temporary views, or as external tables if `database` is given. Nothing
    is published if validation fails, and a reload replaces the tables.
    """
    export = ReleaseStore(spark, export_dir).current()
    with ReleaseStore(spark, table_dir).release() as draft:
        tables = draft.write_all(_read_exports(spark, export_dir, export, method))
        row_counts = run_together(
            spark, {name: df.count for name, df in tables.items()}
        )
        if export and row_counts != export.notes["row_counts"]:
            raise LoadError(
                f"Exported {export.notes['row_counts']} rows, but loaded {row_counts}"
            )
    log.info("Loaded %s rows", row_counts)

    for name, types in get_mart_schemas(method).items():
        if database:
            _register_external_table(spark, database, name, types, draft.path(name))
        else:
            tables[name].createOrReplaceTempView(name)
    return tables


def _read_exports(
    spark: SparkSession, export_dir: str, export: Release | None, method: Method
) -> dict[str, DataFrame]:
    tables = {}
    for name, types in get_mart_schemas(method).items():
        source_path = export.path(name) if export else f"{export_dir}/{name}.csv"
        if not Location(spark, source_path).exists():
            raise FileNotFoundError(f"There is no export {source_path}")
        tables[name] = read_export(spark, source_path, types)
    return tables


def _register_external_table(
    spark: SparkSession, database: str, name: str, types: Mapping[str, str], path: str
) -> None:
    table = f"{quote_identifier(database)}.{name}"
    location = literal(Location(spark, path).uri())
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    columns = to_ddl(types)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION {location}"
    )
    spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
