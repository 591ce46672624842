"""Jobs that publish, export and load the three marts."""

import logging
from collections.abc import Mapping
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearthledger import monitoring
from hearthledger.functions.aggregates import weighted_mean
from hearthledger.method import RURAL, STANDARD, URBAN, Method
from hearthledger.operators import (
    audits,
    categories,
    disclosure,
    distribution,
    expenditure,
    people,
)
from hearthledger.operators.capping import cap_and_classify
from hearthledger.operators.grouping import union_tables
from hearthledger.parallel import run_together
from hearthledger.schema import (
    CATEGORY_MART_TYPES,
    DURABLES,
    FOOD,
    HOUSEHOLDS,
    KEY,
    MASTER_TYPES,
    PERSONS,
    PROFILES,
    SEGMENT,
)
from hearthledger.sources import mart_files
from hearthledger.sources.extraction import Extraction, LevelError
from hearthledger.sources.releases import ReleaseStore
from hearthledger.sources.scratch import (
    collect_small,
    create_local_df,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from hearthledger.sources.tables import read_level
from hearthledger.survey import ANALYSIS_LEVELS, Marts, Survey, filter_by_sector

log = logging.getLogger(__name__)

MART_SUMMARY_SCHEMA = (
    "sector int, mpce_quintile int, category string, households bigint, weighted_mpce double, "
    "category_rows bigint, share double"
)
WAVE_METRICS_SCHEMA = (
    "sector int, mpce_quintile int, weighted_mpce double, food_share double"
)
SCENARIOS = {
    "urban": Method(cap_percentiles=0.95, classes=4, sector=URBAN),
    "national": Method(cap_percentiles={RURAL: 0.97, URBAN: 0.93}, classes=8),
}


@scratch_scope()
def household_master_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    method: Method = STANDARD,
) -> DataFrame:
    """Publish the household mart, with MPCE capped per sector and then bucketed into quintiles.

    A household listed twice keeps both rows, each with its own weight. Quintiles are computed over
    the unweighted sample, not the weighted population.
    """
    mart = Survey.open(spark, data_dir, method).mart(*MASTER_TYPES)
    return ReleaseStore(spark, out_dir).replace(mart_files.HOUSEHOLD_MART, mart)


@scratch_scope()
def household_category_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    method: Method = STANDARD,
) -> DataFrame:
    """Publish each household's spend per category, with its quintile, weight and scale factor.

    Spend is unweighted and unscaled so that consumers can apply either adjustment. Categories in
    which a household has no spend lines are omitted.
    """
    mart = (
        Survey.open(spark, data_dir, method)
        .category_mart(*KEY)
        .select(*CATEGORY_MART_TYPES)
    )
    return ReleaseStore(spark, out_dir).replace(mart_files.CATEGORY_MART, mart)


@scratch_scope()
def category_share_by_quintile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    method: Method = STANDARD,
) -> DataFrame:
    """Publish budget shares by sector and quintile.

    The published columns use full category names; the returned columns use short names.
    """
    shares = Survey.open(spark, data_dir, method).shares()
    renamed_df = categories.with_full_names(shares, method.categories)
    published_df = ReleaseStore(spark, out_dir).replace(
        mart_files.SHARE_MART, renamed_df
    )
    return categories.with_short_names(published_df, method.categories)


@scratch_scope()
def household_wide_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    method: Method = STANDARD,
) -> DataFrame:
    """Publish a wide table joining MPCE to each household's profile, members, food and durables.

    The table is named `household_wide`. Food and durables totals are unweighted and unscaled, and
    durables totals are annual.
    """
    mart = Survey.open(spark, data_dir, method).mart(*KEY, "final_weight")
    levels = {
        level: read_level(spark, data_dir, level)
        for level in (PERSONS, PROFILES, FOOD, DURABLES)
    }
    wide_df = people.build_wide_households(mart.drop("winsor_scale_factor"), levels)
    published_df = ReleaseStore(spark, out_dir).replace("household_wide", wide_df)
    if (input_count := mart.count()) != (output_count := published_df.count()):
        log.warning(
            "Merging the levels turned %d rows into %d", input_count, output_count
        )
    return published_df


@scratch_scope()
def public_use_file(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    method: Method = STANDARD,
    min_households: int = 5,
) -> DataFrame:
    """Publish de-identified households, with keys removed and rare quasi-identifiers suppressed.

    Every remaining combination of location, size, livelihood, social group and religion is shared
    by at least `min_households` households, and weights are pooled by sector, state and quintile.
    Capped MPCE is assumed to be unknown to outsiders and is left exact. The information loss is
    logged: the households affected by each suppression step and the change in weighted MPCE. The
    release contains only this table.
    """
    mart = Survey.open(spark, data_dir, method).mart(
        *KEY, "household_size", "final_weight"
    )
    deidentified_df = disclosure.deidentify_households(
        mart, read_level(spark, data_dir, PROFILES)
    )
    suppressed_df = disclosure.suppress_rare_traits(deidentified_df, min_households)
    with ReleaseStore(spark, out_dir).release() as draft:
        published_df = draft.write(
            "public_use_file", disclosure.pool_weights(suppressed_df)
        )
    step_counts = collect_small(published_df.groupBy("withheld_steps").count())
    for step, traits in enumerate(disclosure.SUPPRESSION_STEPS):
        household_count = sum(
            count for num_steps, count in step_counts if num_steps > step
        )
        log.info(
            "Withheld %s from %d households", " and ".join(traits), household_count
        )
    exact_mpce, pooled_mpce = (
        df.agg(weighted_mean()).first()[0] for df in (suppressed_df, published_df)
    )
    if exact_mpce and pooled_mpce:
        log.info(
            "Pooling the weights moves weighted MPCE from %.2f to %.2f",
            exact_mpce,
            pooled_mpce,
        )
    return published_df


@scratch_scope()
def scenario_marts_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scenarios: Mapping[str, Method] = SCENARIOS,
) -> DataFrame:
    """Publish and summarise the three marts for each scenario's caps, classes and sector.

    Each scenario writes to its own subdirectory of `out_dir`, so rerunning one does not affect the
    others. Scenarios with the same recall rules and categories share one scan of the spend lines.
    """
    out_dir = out_dir or new_scratch_path(spark, "scenarios")
    master_cache = {}
    summaries = []
    for name, method in scenarios.items():
        cache_key = (method.recall, method.categories)
        if cache_key not in master_cache:
            full_survey = Survey.open(spark, data_dir, replace(method, sector=None))
            measures = categories.category_measure(method.categories)
            master_cache[cache_key] = materialize(full_survey.master(measures))
        master = filter_by_sector(master_cache[cache_key], method)
        marts = Marts.of(
            cap_and_classify(master, method.cap_percentiles, method.classes), method
        )
        tables = mart_files.marts_to_tables(marts, method)
        published_tables = ReleaseStore(spark, f"{out_dir}/{name}").publish(tables)
        summary = summarize_marts(
            mart_files.tables_to_marts(published_tables, method), method
        )
        summaries.append(summary.select(F.lit(name).alias("scenario"), "*"))
    return union_tables(summaries).withColumnRenamed("mpce_quintile", "mpce_class")


def build_and_export(
    extraction: Extraction, out_dir: str | None, method: Method = STANDARD
) -> Marts:
    """Build the marts from a raw delivery, log data quality checks, and export the marts as CSV.

    Each line is parsed once. Raises `LevelError` and publishes nothing if level 1, 14 or 15 is
    unavailable.
    """
    spark = extraction.spark
    listing, level_stats = extraction.surviving(
        lambda: _read_delivery(extraction, method)
    )
    monitoring.log_level_stats(level_stats.values())
    survey = extraction.survey(method)
    listed_count = level_stats[HOUSEHOLDS]["row_count"]
    master = expenditure.household_master(listing)
    marts = Marts.of(
        cap_and_classify(master, method.cap_percentiles, method.classes), method
    )
    benchmark_gaps = audits.compare_to_benchmarks({"capped": marts.households}, method)
    # The checks only log warnings, so the export can run concurrently with them.
    run_together(
        spark,
        {
            "export": lambda: mart_files.export_marts(marts, out_dir, method),
            "listing": lambda: monitoring.log_listing_quality(
                survey, listing, listed_count
            ),
            "caps": lambda: monitoring.log_capped_counts(marts.households),
            "benchmarks": lambda: monitoring.log_benchmark_gaps(benchmark_gaps),
        },
    )
    return marts


def _read_delivery(
    extraction: Extraction, method: Method
) -> tuple[DataFrame, dict[int, dict]]:
    """Return the materialized household listing and statistics for each level.

    Statistics for levels 1, 14 and 15 are collected as observed metrics to avoid an extra scan.
    """
    levels = {level: extraction.level(level) for level in ANALYSIS_LEVELS}
    agg_exprs = {
        level: audits.build_weight_aggregates(level, df) for level, df in levels.items()
    }
    observations = {level: Observation() for level in levels}
    survey = Survey(
        *(
            df.observe(observations[level], *agg_exprs[level])
            for level, df in levels.items()
        ),
        method,
    )
    measures = categories.category_measure(method.categories)
    results = run_together(
        extraction.spark,
        {
            "listing": lambda: materialize(survey.listing(measures)),
            "others": lambda: collect_small(extraction.shapes(without=levels)),
        },
    )
    level_stats = {row.level: row.asDict() for row in results["others"]}
    for level, df in levels.items():
        try:
            level_stats[level] = observations[level].get
        except Py4JJavaError:
            # Spark prunes a join's inputs, and their observed metrics, when one side is empty.
            level_stats[level] = df.agg(*agg_exprs[level]).first().asDict()
    return results["listing"], level_stats


def summarize_marts(marts: Marts, method: Method = STANDARD) -> DataFrame:
    """Return one row per sector, quintile and category, with metrics from all three marts."""
    segment_cols = list(SEGMENT)
    row_counts = marts.category_spend.groupBy(*segment_cols, "category").count()
    return (
        categories.unpivot_shares(marts.shares, method.categories)
        .join(distribution.weighted_mpce(marts.households, segment_cols), segment_cols)
        .join(row_counts, [*segment_cols, "category"], "left")
        .withColumn("category_rows", F.expr("coalesce(count, 0)"))
        .select(
            *segment_cols,
            "category",
            "households",
            "weighted_mpce",
            "category_rows",
            "share",
        )
    )


@scratch_scope()
def survey_folder_to_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    method: Method = STANDARD,
) -> DataFrame:
    """Build, check and summarise the three CSV marts from the archived raw delivery.

    If a required level fails to load, logs the error and returns an empty DataFrame.
    For a delivery directory, use `build_and_export` or the `build` command.
    """
    try:
        marts = build_and_export(
            Extraction.of_archive(spark, data_dir), out_dir, method
        )
    except LevelError as error:
        log.error("Nothing was published. %s", error)
        return create_local_df(spark, [], MART_SUMMARY_SCHEMA)
    return create_local_df(
        spark, collect_small(summarize_marts(marts, method)), MART_SUMMARY_SCHEMA
    )


@scratch_scope()
def mart_export_and_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
    method: Method = STANDARD,
) -> DataFrame:
    """Export the marts as CSV, load them as named, typed tables, and profile every column.

    Output is written to the `exports` and `tables` subdirectories of `out_dir`. Downstream systems
    can use the profile's counts and sums to reconcile their own loads.
    """
    out_dir = out_dir or new_scratch_path(spark, "marts")
    export_dir = f"{out_dir}/exports"
    mart_files.export_marts(
        Survey.open(spark, data_dir, method).marts(), export_dir, method
    )
    tables = mart_files.load_marts(
        spark, export_dir, f"{out_dir}/tables", database, method
    )
    profile_cols = ("column_no", "column_name", "row_count", "null_count", "value_sum")
    return union_tables(
        audits.profile_columns(table).select(
            F.lit(name).alias("table_name"), *profile_cols
        )
        for name, table in tables.items()
    )


def round_comparison(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Compare MPCE and food share between the typed survey and the next wave's raw delivery.

    Caps and quintiles are computed per wave. Households are not matched across waves, and prices
    are not adjusted for inflation.
    """

    def compute_later_metrics() -> DataFrame:
        try:
            return _compute_wave_metrics(
                Extraction.of_archive(spark, data_dir).survey(method)
            )
        except LevelError as error:
            log.error("The later wave has no figures. %s", error)
            return create_local_df(spark, [], WAVE_METRICS_SCHEMA)

    survey = Survey.open(spark, data_dir, method)
    wave_metrics = run_together(
        spark,
        {
            "earlier": lambda: _compute_wave_metrics(survey),
            "later": compute_later_metrics,
        },
    )
    earlier_df, later_df = (
        metrics_df.toDF(*SEGMENT, f"{wave}_mpce", f"{wave}_food_share")
        for wave, metrics_df in wave_metrics.items()
    )
    return earlier_df.join(later_df, list(SEGMENT), "full").select(
        *SEGMENT,
        "earlier_mpce",
        "later_mpce",
        F.try_divide("later_mpce", "earlier_mpce").alias("growth_ratio"),
        "earlier_food_share",
        "later_food_share",
    )


def _compute_wave_metrics(survey: Survey) -> DataFrame:
    mart = survey.mart_with_categories("final_weight")
    category_defs = survey.method.categories
    shares = categories.build_share_table(
        categories.explode_category_spend(mart, category_defs), SEGMENT, category_defs
    )
    metrics_df = distribution.weighted_mpce(mart, SEGMENT).join(
        shares, list(SEGMENT), "left"
    )
    return metrics_df.select(*SEGMENT, "weighted_mpce", "food_share")
