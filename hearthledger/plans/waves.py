"""Jobs that process the next survey wave's raw delivery and compare it with the previous wave."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthledger.method import STANDARD, Method
from hearthledger.operators import consumption, drift, growth, inflation
from hearthledger.operators.capping import winsorize
from hearthledger.parallel import run_together
from hearthledger.plans.ingest import NAMED_FILES
from hearthledger.schema import FOOD, HOUSEHOLD_MART_TYPES, KEY, LEVEL_TABLES, to_ddl
from hearthledger.sources.delivery import ArchivedDelivery
from hearthledger.sources.extraction import Extraction, LevelError
from hearthledger.sources.releases import ReleaseStore
from hearthledger.sources.scratch import (
    collect_small,
    create_local_df,
    materialize,
    scratch_scope,
)
from hearthledger.sources.tables import read_level
from hearthledger.survey import ANALYSIS_LEVELS, Survey, filter_by_sector

log = logging.getLogger(__name__)

ITEM_MART = "item_consumption"
DRIFT_THRESHOLD = 0.1


@scratch_scope()
def publish_item_mart(
    extraction: Extraction, out_dir: str | None, method: Method = STANDARD
) -> DataFrame:
    """Publish `item_consumption` from a delivery's item levels, skipping any that fail to load.

    Raises `LevelError` and publishes nothing if level 1, 14 or 15 is unavailable.
    """
    mart = extraction.surviving(
        lambda: extraction.survey(method).mart(*KEY, "final_weight")
    )

    def publish() -> DataFrame:
        loaded_levels = extraction.levels(consumption.ITEM_LEVELS)
        levels = {
            level: filter_by_sector(df, method) for level, df in loaded_levels.items()
        }
        items = consumption.build_item_consumption(levels, mart, method.recall)
        return ReleaseStore(extraction.spark, out_dir).replace(ITEM_MART, items)

    return extraction.surviving(publish)


def item_consumption_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    named_files: Mapping[int, str] = NAMED_FILES,
    method: Method = STANDARD,
) -> DataFrame:
    """Publish consumption per household and item from all seven item levels of a delivery.

    If a level required for MPCE fails to load, logs the error and returns an empty DataFrame. For a
    delivery directory, use `publish_item_mart` or the `items` command.
    """
    try:
        return publish_item_mart(
            _open_archive(spark, data_dir, named_files), out_dir, method
        )
    except LevelError as error:
        log.error("Nothing was published. %s", error)
        return consumption.build_item_consumption(
            {}, create_local_df(spark, [], to_ddl(HOUSEHOLD_MART_TYPES))
        )


@scratch_scope()
def vet_delivery(
    extraction: Extraction, earlier_dir: str, limit: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Compute column drift against the typed levels in `earlier_dir`, warning above `limit`."""
    spark, earlier_levels = extraction.spark, {}
    for level in LEVEL_TABLES:
        try:
            earlier_levels[level] = read_level(spark, earlier_dir, level)
        except FileNotFoundError as error:
            log.warning("Level %d is skipped. %s", level, error)

    def compute_drift() -> DataFrame:
        return drift.compute_column_drift(
            spark, earlier_levels, extraction.levels(earlier_levels)
        )

    drift_df = extraction.surviving(compute_drift)
    drift_rows = collect_small(drift_df)
    for row in sorted(drift_rows):
        if row.distance is not None and row.distance > limit:
            column_label = f"Level {row.level}, {row.column_name}"
            log.warning(
                "%s has drifted: distance %.3f, limit %g",
                column_label,
                row.distance,
                limit,
            )
    return create_local_df(spark, drift_rows, drift_df.schema)


def delivery_drift_check(
    spark: SparkSession,
    data_dir: str,
    named_files: Mapping[int, str] = NAMED_FILES,
    limit: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Check a new delivery for column drift to detect swapped columns, unit changes and new codes.

    Compares the archived delivery with the typed levels in `data_dir`. For a delivery directory,
    use `vet_delivery` or the `drift` command.
    """
    return vet_delivery(_open_archive(spark, data_dir, named_files), data_dir, limit)


def food_inflation_between_rounds(
    spark: SparkSession,
    data_dir: str,
    named_files: Mapping[int, str] = NAMED_FILES,
    method: Method = STANDARD,
) -> DataFrame:
    """Compute a food price index between two waves per sector and state, and deflate MPCE growth.

    Any level of the later wave that fails to load is logged and treated as empty.
    """
    extraction = _open_archive(spark, data_dir, named_files)
    earlier_food = filter_by_sector(read_level(spark, data_dir, FOOD), method)
    load_later_level = partial(_load_level_or_empty, extraction)

    def build_inputs() -> dict[str, DataFrame]:
        earlier_survey = Survey.open(spark, data_dir, method)
        later_survey = Survey(*map(load_later_level, ANALYSIS_LEVELS), method)
        tasks = {
            "indices": lambda: inflation.compute_price_indices(
                earlier_food, load_later_level(FOOD)
            ),
            "earlier_mart": lambda: earlier_survey.capped("state", "final_weight"),
            "later_mart": lambda: later_survey.capped("state", "final_weight"),
        }
        return run_together(spark, tasks)

    return inflation.compute_real_growth(**extraction.surviving(build_inputs))


def growth_incidence(
    spark: SparkSession,
    data_dir: str,
    named_files: Mapping[int, str] = NAMED_FILES,
    method: Method = STANDARD,
) -> DataFrame:
    """Compute the growth incidence curve between two waves over twenty equal-sized MPCE classes."""
    extraction = _open_archive(spark, data_dir, named_files)
    return growth.compute_incidence_curve(
        *_materialize_masters(extraction, data_dir, method)
    )


def poverty_change_decomposition(
    spark: SparkSession,
    data_dir: str,
    named_files: Mapping[int, str] = NAMED_FILES,
    method: Method = STANDARD,
) -> DataFrame:
    """Decompose the poverty change between waves into growth, redistribution and food prices."""
    extraction = _open_archive(spark, data_dir, named_files)
    price_indices = _compute_price_indices(extraction, data_dir, method)
    return growth.poverty_change(
        *_materialize_masters(extraction, data_dir, method), price_indices
    )


@scratch_scope()
def publish_comparison(
    extraction: Extraction,
    earlier_dir: str,
    out_dir: str | None,
    method: Method = STANDARD,
) -> dict[str, DataFrame]:
    """Publish `food_inflation`, `growth_incidence` and `poverty_change` since the previous wave.

    Each level is read once for all three tables. Raises `LevelError` and publishes nothing if level
    1, 14 or 15 is unavailable. If the delivery has no food level, prices are treated as unchanged.
    """
    masters = _materialize_masters(extraction, earlier_dir, method, required=True)
    price_indices = materialize(_compute_price_indices(extraction, earlier_dir, method))
    capped_masters = (winsorize(master, method.cap_percentiles) for master in masters)
    tables = {
        "food_inflation": inflation.compute_real_growth(price_indices, *capped_masters),
        "growth_incidence": growth.compute_incidence_curve(*masters),
        "poverty_change": growth.poverty_change(*masters, price_indices),
    }
    with ReleaseStore(extraction.spark, out_dir).release() as draft:
        return draft.write_all(tables)


def _materialize_masters(
    extraction: Extraction, earlier_dir: str, method: Method, required: bool = False
) -> list[DataFrame]:
    """Materialize the household master tables of both waves.

    Unless `required` is set, any level of the later wave that fails to load is treated as empty.
    """
    spark = extraction.spark
    columns = (*growth.MASTER_COLUMNS, "final_weight")

    def load_later_survey() -> Survey:
        if required:
            return extraction.survey(method)
        return Survey(
            *(_load_level_or_empty(extraction, level) for level in ANALYSIS_LEVELS),
            method,
        )

    tasks = {
        "earlier": lambda: Survey.open(spark, earlier_dir, method).stored_master(
            *columns
        ),
        "later": lambda: extraction.surviving(
            lambda: load_later_survey().stored_master(*columns)
        ),
    }
    return list(run_together(spark, tasks).values())


def _compute_price_indices(
    extraction: Extraction, earlier_dir: str, method: Method
) -> DataFrame:
    earlier_food = filter_by_sector(
        read_level(extraction.spark, earlier_dir, FOOD), method
    )
    return extraction.surviving(
        lambda: inflation.compute_price_indices(
            earlier_food, _load_level_or_empty(extraction, FOOD)
        )
    )


def _load_level_or_empty(extraction: Extraction, level: int) -> DataFrame:
    loaded_levels = extraction.levels([level])
    return (
        loaded_levels[level]
        if loaded_levels
        else create_local_df(extraction.spark, [], extraction.schema(level))
    )


def _open_archive(
    spark: SparkSession, data_dir: str, named_files: Mapping[int, str]
) -> Extraction:
    return Extraction(ArchivedDelivery(spark, data_dir), named_files=named_files)
