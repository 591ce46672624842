"""Spend per category and budget shares.

A share is a ratio of weighted totals, not a mean of household shares. Each household's spend is
first scaled by its winsorization factor, so that a capped household cannot dominate its group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import alias_columns, sum_or_zero, weighted_mean
from hearthledger.functions.labels import quintile_label
from hearthledger.functions.spend import category_name
from hearthledger.functions.sql_text import literal
from hearthledger.method import CATEGORIES, RURAL, URBAN, Category
from hearthledger.operators.expenditure import Measures
from hearthledger.operators.grouping import also_pooled
from hearthledger.schema import KEY, SEGMENT

Categories = Sequence[Category]

SPEND_BY_CATEGORY = "spend_by_category"
UNALLOCATED = "Unallocated"
SCALED_SPEND = "category_spend * winsor_scale_factor * final_weight"


def category_measure(categories: Categories = CATEGORIES) -> Measures:
    """Return the `spend_by_category` measure: monthly sums, null for categories with no lines."""
    sum_exprs = (
        f"sum(IF(category_no = {idx}, coalesce(monthly_value, 0), NULL))"
        for idx in range(len(categories))
    )
    return {SPEND_BY_CATEGORY: F.expr(f"array({', '.join(sum_exprs)})")}


def aggregate_spend_by_category(
    lines: DataFrame, categories: Categories = CATEGORIES
) -> DataFrame:
    """Aggregate categorized lines to one row per household with its `spend_by_category` array."""
    return lines.groupBy(*KEY).agg(*alias_columns(category_measure(categories)))


def explode_category_spend(
    households: DataFrame, categories: Categories = CATEGORIES
) -> DataFrame:
    """Explode `spend_by_category` into one row per `category` with a non-null `category_spend`."""
    return (
        households.selectExpr(
            "*", "posexplode(spend_by_category) AS (category_no, category_spend)"
        )
        .filter("category_spend IS NOT NULL")
        .withColumn("category", category_name(categories))
        .drop(SPEND_BY_CATEGORY, "category_no")
    )


def compute_scaled_totals(
    category_mart: DataFrame,
    group_cols: Sequence[str],
    categories: Categories = CATEGORIES,
) -> DataFrame:
    """Sum weighted, scaled spend per group, aliasing each total to its category's share column."""
    sum_exprs = {
        c.share_column: sum_or_zero(
            f"IF(category = {literal(c.name)}, {SCALED_SPEND}, NULL)"
        )
        for c in categories
    }
    return category_mart.groupBy(*group_cols).agg(*alias_columns(sum_exprs))


def convert_to_percentages(
    totals: DataFrame, categories: Categories = CATEGORIES
) -> DataFrame:
    """Convert `compute_scaled_totals` output to percentages of the row total (null if it is 0)."""
    share_cols = [c.share_column for c in categories]
    total_sql = " + ".join(share_cols)
    shares = {
        name: F.expr(f"try_divide(100 * {name}, {total_sql})") for name in share_cols
    }
    return totals.withColumns(shares)


def build_share_table(
    category_mart: DataFrame,
    group_cols: Sequence[str] = SEGMENT,
    categories: Categories = CATEGORIES,
) -> DataFrame:
    """Return spend percentages with one row per group and one column per category."""
    return convert_to_percentages(
        compute_scaled_totals(category_mart, group_cols, categories), categories
    )


def unpivot_shares(shares: DataFrame, categories: Categories = CATEGORIES) -> DataFrame:
    """Unpivot a share table to one row per group and `category`, with its `share`."""
    stack_args = ", ".join(f"{literal(c.name)}, {c.share_column}" for c in categories)
    long_df = shares.selectExpr(
        "*", f"stack({len(categories)}, {stack_args}) AS (category, share)"
    )
    return long_df.drop(*(c.share_column for c in categories))


def with_full_names(
    shares: DataFrame, categories: Categories = CATEGORIES
) -> DataFrame:
    """Rename the share columns to the full category names used in the published mart."""
    return shares.withColumnsRenamed({c.share_column: c.name for c in categories})


def with_short_names(
    shares: DataFrame, categories: Categories = CATEGORIES
) -> DataFrame:
    """Restore the short share column names, reversing `with_full_names`."""
    return shares.withColumnsRenamed({c.name: c.share_column for c in categories})


def compute_share_shift(long_shares: DataFrame, richest_class: int = 5) -> DataFrame:
    """Compare each category's share between a sector's poorest and richest MPCE classes."""
    return (
        long_shares.groupBy("sector", "category")
        .agg(
            F.expr("max(IF(mpce_quintile = 1, share, NULL)) AS poorest_share"),
            F.expr(
                f"max(IF(mpce_quintile = {richest_class}, share, NULL)) AS richest_share"
            ),
        )
        .selectExpr(
            "*",
            "richest_share - poorest_share AS difference",
            "try_divide(richest_share, poorest_share) AS ratio",
        )
    )


def compute_stacked_offsets(long_shares: DataFrame) -> DataFrame:
    """Compute the base and top of each category's stacked bar segment per sector and quintile."""
    bar_window = Window.partitionBy(*SEGMENT).orderBy("category")
    offset = F.sum("share").over(bar_window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        long_shares.fillna({"share": 0.0})
        .select(
            *SEGMENT,
            quintile_label().alias("quintile_label"),
            F.row_number().over(bar_window).alias("stack_order"),
            "category",
            "share",
            F.ifnull(offset, F.lit(0.0)).alias("segment_base"),
        )
        .withColumn("segment_top", F.expr("segment_base + share"))
    )


def build_state_profile(
    category_mart: DataFrame, categories: Categories = CATEGORIES
) -> DataFrame:
    """Compare state and national category shares per sector, with an index (national = 100)."""
    shares = build_share_table(
        also_pooled(category_mart, "state"), ["sector", "state"], categories
    )
    national_sql = (
        "max(IF(state IS NULL, share, NULL)) OVER (PARTITION BY sector, category)"
    )
    return (
        unpivot_shares(shares, categories)
        .selectExpr(
            "sector",
            "state",
            "category",
            "share AS state_share",
            f"{national_sql} AS national_share",
        )
        .filter("state IS NOT NULL")
        .withColumn(
            "share_index", F.expr("try_divide(100 * state_share, national_share)")
        )
    )


def compute_panel_seasonality(
    mart: DataFrame, categories: Categories = CATEGORIES
) -> DataFrame:
    """Compute per-capita category spend by sector and panel, with an index (sector mean = 100).

    Panels are interviewed sequentially through the year, so they capture seasonality.
    """
    annual_mean_sql = "max(IF(panel IS NULL, spend_per_head, NULL)) OVER (PARTITION BY sector, category)"
    return (
        _explode_per_capita_spend(also_pooled(mart, "panel"), categories)
        .groupBy("sector", "panel", "category")
        .agg(
            F.count("*").alias("households"),
            weighted_mean("per_head").alias("spend_per_head"),
        )
        .withColumn(
            "seasonal_index",
            F.expr(f"try_divide(100 * spend_per_head, {annual_mean_sql})"),
        )
        .filter("panel IS NOT NULL")
    )


def compute_urban_rural_gap(
    mart: DataFrame, categories: Categories = CATEGORIES
) -> DataFrame:
    """Decompose each quintile's urban-rural gap in per-capita spend by category.

    A quintile's rows sum to its MPCE gap. `UNALLOCATED` holds the residual: changes in household
    size between visits, and lines counted in either MPCE or the categories but not both.
    """
    total_gap_sql = "sum(gap) OVER (PARTITION BY mpce_quintile)"
    allocated_sql = (
        "aggregate(spend_by_category, 0D, (sum, spend) -> sum + coalesce(spend, 0))"
    )
    with_residual = F.expr(
        f"array_append(spend_by_category, total_monthly_expenditure - {allocated_sql})"
    )
    df = mart.filter(f"sector IN ({RURAL}, {URBAN})").withColumn(
        SPEND_BY_CATEGORY, with_residual
    )
    return (
        _explode_per_capita_spend(
            df, [*categories, Category(UNALLOCATED, "unallocated_share")]
        )
        .groupBy("mpce_quintile", "category")
        .agg(
            weighted_mean(f"IF(sector = {RURAL}, per_head, NULL)").alias(
                "rural_per_head"
            ),
            weighted_mean(f"IF(sector = {URBAN}, per_head, NULL)").alias(
                "urban_per_head"
            ),
        )
        .withColumn("gap", F.expr("urban_per_head - rural_per_head"))
        .withColumn("gap_share", F.expr(f"try_divide(100 * gap, {total_gap_sql})"))
    )


def _explode_per_capita_spend(mart: DataFrame, categories: Categories) -> DataFrame:
    """Explode to one row per household and `category`, with winsorized spend `per_head`."""
    return (
        mart.selectExpr("*", "posexplode(spend_by_category) AS (category_no, spend)")
        .withColumn("category", category_name(categories))
        .withColumn(
            "per_head",
            F.expr("coalesce(spend, 0) * winsor_scale_factor / household_size"),
        )
    )
