"""Aggregates for the dashboard and its drill-downs. Means are weighted."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import stabilize_mean, sum_or_zero, weighted_mean
from hearthledger.functions.labels import quintile_label, sector_label
from hearthledger.method import CATEGORIES, RURAL, URBAN
from hearthledger.operators.categories import (
    Categories,
    convert_to_percentages,
    unpivot_shares,
)
from hearthledger.operators.distribution import RURAL_OR_URBAN
from hearthledger.operators.grouping import also_pooled, union_tables, with_grand_total
from hearthledger.operators.joins import null_safe_join
from hearthledger.operators.quantiles import compute_exact_quantiles
from hearthledger.schema import SEGMENT
from hearthledger.sources.scratch import materialize

GEOGRAPHY = ("state", "nss_region", "district")
AREA_TYPES = ("nation", "state", "region", "district")


def with_state_names(df: DataFrame, state_names: DataFrame) -> DataFrame:
    """Add `state_name` after `state`, falling back to the state code if there is no name."""
    columns = list(df.columns)
    columns.insert(
        columns.index("state") + 1, "coalesce(state_name, STRING(state)) AS state_name"
    )
    return df.join(state_names, "state", "left").selectExpr(*columns)


def build_sector_dimension(households: DataFrame) -> DataFrame:
    """Return the distinct sectors with their labels."""
    return (
        households.select("sector")
        .distinct()
        .withColumn("sector_label", sector_label())
    )


def _to_partial_aggregates(mart: DataFrame) -> DataFrame:
    """Convert each household row to a mergeable partial aggregate."""
    sum_exprs = (
        "1L AS households",
        "final_weight AS weight",
        "final_weight * mpce AS spend",
    )
    return mart.selectExpr("*", *sum_exprs, "mpce AS lowest", "mpce AS highest")


def _merge_partial_aggregates(
    partials: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial aggregates per group and add `weighted_mpce`, exact if all values are equal."""
    sum_exprs = (F.sum(name).alias(name) for name in ("households", "weight", "spend"))
    min_max_exprs = F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    mean = F.expr(
        "IF(lowest = highest AND weight != 0, lowest, try_divide(spend, weight))"
    )
    return (
        partials.groupBy(*group_cols)
        .agg(*sum_exprs, *min_max_exprs, *extra_aggs)
        .withColumn("weighted_mpce", mean)
    )


def build_kpi_cards(mart: DataFrame) -> DataFrame:
    """Return sample size, households represented and weighted MPCE, per sector and for 'All'."""
    return _build_cards_from_aggregates(_to_partial_aggregates(mart))


def _build_cards_from_aggregates(partials: DataFrame) -> DataFrame:
    sector_totals = partials.groupBy("sector").agg(
        F.sum("households").alias("households"),
        sum_or_zero("weight").alias("households_represented"),
        sum_or_zero("spend").alias("spend"),
    )
    return with_grand_total(sector_totals, "sector").select(
        sector_label().alias("sector_label"),
        "sector",
        "households",
        "households_represented",
        F.try_divide("spend", "households_represented").alias("weighted_mpce"),
    )


def urban_rural_gap(mart: DataFrame) -> DataFrame:
    """Return rural and urban weighted MPCE and their difference for each quintile."""
    return (
        mart.filter(RURAL_OR_URBAN)
        .groupBy("mpce_quintile")
        .agg(
            quintile_label().alias("quintile_label"),
            weighted_mean(f"IF(sector = {RURAL}, mpce, NULL)").alias("rural_mpce"),
            weighted_mean(f"IF(sector = {URBAN}, mpce, NULL)").alias("urban_mpce"),
        )
        .withColumn("gap", F.expr("urban_mpce - rural_mpce"))
    )


def state_leaderboard(mart: DataFrame, state_names: DataFrame) -> DataFrame:
    """Rank states by weighted MPCE within each sector and within 'All'."""
    return _build_leaderboard_from_aggregates(_to_partial_aggregates(mart), state_names)


def _build_leaderboard_from_aggregates(
    partials: DataFrame, state_names: DataFrame
) -> DataFrame:
    rank_window = Window.partitionBy("sector_label").orderBy(
        F.desc_nulls_last("weighted_mpce")
    )
    ranked = (
        _merge_partial_aggregates(also_pooled(partials, "sector"), ["sector", "state"])
        .select(
            sector_label().alias("sector_label"), "state", "households", "weighted_mpce"
        )
        .withColumn(
            "mpce_rank",
            F.when(F.isnotnull("weighted_mpce"), F.rank().over(rank_window)),
        )
    )
    return with_state_names(ranked, state_names)


def compute_rank_stability(mart: DataFrame, state_names: DataFrame) -> DataFrame:
    """Return each state's leaderboard rank and its range across six variants of the mean.

    MPCE is capped or uncapped, and averaged over sample rows, represented households or
    represented persons.
    """
    mpce_exprs = {
        "capped": "mpce",
        "uncapped": "total_monthly_expenditure / household_size",
    }
    person_weight_sql = "final_weight * household_size"
    weight_exprs = {
        "rows": "1D",
        "households": "final_weight",
        "persons": person_weight_sql,
    }
    variants_sql = ", ".join(
        f"struct('{capping} {weighting}' AS way, {value} AS mpce, {weight} AS final_weight)"
        for capping, value in mpce_exprs.items()
        for weighting, weight in weight_exprs.items()
    )
    rank_ranges = (
        mart.selectExpr("state", f"inline(array({variants_sql}))")
        .groupBy("way", "state")
        .agg(stabilize_mean(weighted_mean()).alias("mean"))
        .filter("mean IS NOT NULL")
        .withColumn(
            "rank", F.rank().over(Window.partitionBy("way").orderBy(F.desc("mean")))
        )
        .groupBy("state")
        .agg(
            F.expr("max(rank) FILTER (WHERE way = 'capped households') AS mpce_rank"),
            F.min("rank").alias("best_rank"),
            F.max("rank").alias("worst_rank"),
            F.min("mean").alias("lowest_mean"),
            F.max("mean").alias("highest_mean"),
        )
    )
    return with_state_names(rank_ranges, state_names)


def build_geography_rollup(mart: DataFrame) -> DataFrame:
    """Roll up counts, weighted mean and median from district to nation, by sector and pooled."""
    area_key = ["depth", "sector", *GEOGRAPHY]
    medians = compute_exact_quantiles(
        _expand_rollup_levels(mart), area_key, "mpce", {"median_mpce": 0.5}
    )
    fsu_totals = mart.groupBy("sector", *GEOGRAPHY, "fsu_serial_no").agg(
        F.count("*").alias("households"),
        F.sum("final_weight").alias("weight"),
        F.expr("sum(final_weight * mpce) AS spend"),
    )
    area_stats = (
        _expand_rollup_levels(fsu_totals)
        .groupBy(*area_key)
        .agg(
            F.sum("households").alias("households"),
            F.count_distinct("fsu_serial_no").alias("fsus"),
            F.expr("try_divide(sum(spend), sum(weight)) AS weighted_mpce"),
        )
    )
    area_type = F.get(F.lit(list(AREA_TYPES)), "depth").alias("area_type")
    return null_safe_join(area_stats, medians, area_key).select(
        area_type, *area_stats.columns[1:], "median_mpce"
    )


def _expand_rollup_levels(df: DataFrame) -> DataFrame:
    """Replicate each row per `depth`, by sector and pooled, nulling finer geography columns."""
    depths = F.expr(f"explode(sequence(0, {len(GEOGRAPHY)}))")
    rollup_exprs = {
        name: F.expr(f"IF(depth > {idx}, {name}, NULL)")
        for idx, name in enumerate(GEOGRAPHY)
    }
    return (
        also_pooled(df, "sector").withColumn("depth", depths).withColumns(rollup_exprs)
    )


def build_visual_tables(
    mart: DataFrame, state_names: DataFrame, categories: Categories = CATEGORIES
) -> dict[str, DataFrame]:
    """Build one table per visual, plus the `sector` dimension that filters them by `sector_label`.

    The mart must include `spend_by_category` and is scanned once: all visuals derive from partial
    aggregates per sector, state and quintile. Metrics for 'All' come from pooled households, never
    from averaging the sectors.
    """
    share_cols = [category.share_column for category in categories]
    scaled_sums = (
        sum_or_zero(
            f"spend_by_category[{idx}] * winsor_scale_factor * final_weight"
        ).alias(name)
        for idx, name in enumerate(share_cols)
    )
    has_lines = F.expr(
        "bool_or(size(array_compact(spend_by_category)) > 0) AS has_lines"
    )
    partials = materialize(
        _merge_partial_aggregates(
            _to_partial_aggregates(mart), [*SEGMENT, "state"], has_lines, *scaled_sums
        )
    )
    sector_slices = also_pooled(partials, "sector")
    quintiles = _merge_partial_aggregates(sector_slices, SEGMENT).select(
        *SEGMENT, "households", "weighted_mpce"
    )
    sum_exprs = (F.sum(name).alias(name) for name in share_cols)
    shares = convert_to_percentages(
        sector_slices.filter("has_lines").groupBy(*SEGMENT).agg(*sum_exprs), categories
    )
    pooled_sector = mart.sparkSession.range(1).selectExpr("CAST(NULL AS INT) AS sector")
    return {
        "sector": build_sector_dimension(
            partials.select("sector").union(pooled_sector)
        ),
        "kpi": _build_cards_from_aggregates(partials),
        "quintile": quintiles.withColumn("sector_label", sector_label()),
        "state": _build_leaderboard_from_aggregates(partials, state_names),
        "category": unpivot_shares(shares, categories).withColumn(
            "sector_label", sector_label()
        ),
    }


def unpivot_visual_tables(visuals: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot `build_visual_tables` output into rows of `slice, visual, member, series, value`."""
    series_specs = [
        ("kpi", "0", "'weighted_mpce'", "weighted_mpce"),
        ("kpi", "0", "'households_represented'", "households_represented"),
        ("quintile", "mpce_quintile", "'weighted_mpce'", "weighted_mpce"),
        ("state", "state", "state_name", "weighted_mpce"),
        ("category", "mpce_quintile", "category", "share"),
    ]
    return union_tables(
        visuals[visual].selectExpr(
            "sector_label AS slice",
            f"'{visual}' AS visual",
            f"BIGINT({member}) AS member",
            f"{series} AS series",
            f"{value} AS value",
        )
        for visual, member, series, value in series_specs
    )
