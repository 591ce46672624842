"""Item, food, durable and online market summaries by sector and quintile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import (
    alias_columns,
    single_distinct_value,
    stable_sum,
    sum_or_zero,
    weighted_mean,
    weighted_pct,
)
from hearthledger.method import QUESTIONNAIRES, STANDARD, RecallRules
from hearthledger.operators.expenditure import Measures, with_monthly_value, visit_mean
from hearthledger.operators.grouping import union_tables
from hearthledger.operators.joins import join_household_details, with_household_columns
from hearthledger.schema import KEY, SEGMENT

PROFILE_TRAITS = (
    "household_type",
    "social_group",
    "ration_card_type",
    "cooking_energy",
)
HEAD_TRAITS = ("gender", "education_level_code")

HAS_WEIGHT = "final_weight > 0"


def _compute_segment_sizes(mart: DataFrame, weight_expr: str) -> DataFrame:
    return mart.groupBy(*SEGMENT).agg(F.expr(f"sum({weight_expr}) AS segment_size"))


def aggregate_item_spend(
    spend: DataFrame, rules: RecallRules = STANDARD.recall
) -> DataFrame:
    """Pre-aggregate the `lines` count and monthly `spend` by household and item, before joins."""
    return (
        with_monthly_value(spend, rules)
        .groupBy(*KEY, "item_code")
        .agg(F.count("*").alias("lines"), stable_sum("monthly_value").alias("spend"))
    )


def compare_tail_item_shares(mart: DataFrame, item_spend: DataFrame) -> DataFrame:
    """Compare each item's share of spend between winsorized and other households, by sector."""
    households = mart.withColumn("in_tail", F.expr("winsor_scale_factor < 1"))
    return (
        with_household_columns(item_spend, households, "in_tail")
        .groupBy("sector", "item_code")
        .agg(
            sum_or_zero("IF(in_tail, lines * listings, 0)").alias("tail_lines"),
            sum_or_zero("IF(in_tail, spend * weight, 0)").alias("tail"),
            sum_or_zero("IF(in_tail, 0, spend * weight)").alias("rest"),
        )
        .selectExpr(
            "sector",
            "item_code",
            "tail_lines",
            "try_divide(100 * tail, sum(tail) OVER (PARTITION BY sector)) AS tail_share",
            "try_divide(100 * rest, sum(rest) OVER (PARTITION BY sector)) AS rest_share",
        )
    )


def summarize_item_markets(mart: DataFrame, item_spend: DataFrame) -> DataFrame:
    """Summarize buyers, penetration and winsorized annual spend by segment and item."""
    households = mart.filter(HAS_WEIGHT)
    purchases = item_spend.filter("item_code IS NOT NULL AND spend > 0")
    return (
        with_household_columns(
            purchases, households, "mpce_quintile", "winsor_scale_factor"
        )
        .groupBy(*SEGMENT, "item_code")
        .agg(
            F.sum("listings").alias("buyers"),
            F.sum("weight").alias("buyers_represented"),
            F.expr("12 * sum(spend * winsor_scale_factor * weight) AS annual_spend"),
        )
        .join(_compute_segment_sizes(households, "final_weight"), list(SEGMENT))
        .selectExpr(
            *SEGMENT,
            "item_code",
            "buyers",
            "buyers_represented",
            "100 * buyers_represented / segment_size AS penetration_pct",
            "annual_spend",
        )
    )


def summarize_food_consumption(mart: DataFrame, food: DataFrame) -> DataFrame:
    """Summarize per-capita quantity, unit value and home-produced share by segment and food item.

    Per-capita quantities use the whole segment's population, including non-consumers.
    """
    households = mart.filter(HAS_WEIGHT)
    consumed = food.filter(
        "item_code IS NOT NULL"
        " AND total_consumption_quantity > 0 AND total_consumption_value_rs > 0"
    )
    return (
        with_household_columns(consumed, households, "mpce_quintile")
        .groupBy(*SEGMENT, "item_code")
        .agg(
            F.sum("listings").alias("food_lines"),
            sum_or_zero("total_consumption_quantity * weight").alias("quantity"),
            sum_or_zero("total_consumption_value_rs * weight").alias("value"),
            sum_or_zero("home_produce_value_rs * weight").alias("home_value"),
        )
        .join(
            _compute_segment_sizes(households, "final_weight * household_size"),
            list(SEGMENT),
        )
        .selectExpr(
            *SEGMENT,
            "item_code",
            "food_lines",
            "quantity / segment_size AS quantity_per_head",
            "value / quantity AS unit_value",
            "100 * home_value / value AS home_produce_pct",
        )
    )


def summarize_durable_markets(mart: DataFrame, durables: DataFrame) -> DataFrame:
    """Summarize annual new, hire-purchase, second-hand and repair spend by segment and durable.

    Hire-purchase spend is a subset of new spend.
    """
    spend_exprs = {
        "new_spend": "first_hand_purchase_value_rs",
        "hire_spend": "IF(whether_purchased_on_hire = '1', first_hand_purchase_value_rs, 0)",
        "used_spend": "second_hand_purchase_value_rs",
        "repair_spend": "repair_cost_rs",
    }
    weighted_sums = {
        name: sum_or_zero(f"{expr} * weight") for name, expr in spend_exprs.items()
    }
    purchases = durables.filter("item_code IS NOT NULL")
    return (
        with_household_columns(purchases, mart.filter(HAS_WEIGHT), "mpce_quintile")
        .groupBy(*SEGMENT, "item_code")
        .agg(F.sum("listings").alias("purchase_lines"), *alias_columns(weighted_sums))
    )


def online_spend_measures() -> Measures:
    """Return measures of a household's reported online spend on each visit's goods."""
    return {
        f"online_{visit_no}": visit_mean(visit_no, "online_spend_rs")
        for visit_no in QUESTIONNAIRES
    }


def summarize_online_spend(mart: DataFrame) -> DataFrame:
    """Summarize online buyer percentage, mean online spend and online share of spend by segment."""
    online_spend = " + ".join(
        f"coalesce(online_{visit_no}, 0)" for visit_no in QUESTIONNAIRES
    )
    weighted_online = "sum(online * final_weight)"
    weighted_total = "sum(total_monthly_expenditure * final_weight)"
    return (
        mart.filter(HAS_WEIGHT)
        .withColumn("online", F.expr(online_spend))
        .groupBy(*SEGMENT)
        .agg(
            F.count("*").alias("households"),
            weighted_pct("online > 0").alias("online_buyer_pct"),
            weighted_mean("online").alias("mean_online_spend"),
            F.expr(
                f"try_divide(100 * {weighted_online}, {weighted_total}) AS online_share"
            ),
        )
    )


def extract_household_traits(persons: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the traits of each household and its head. Conflicting answers become null."""
    heads = persons.filter("relation_to_head_code = '1'")
    return (
        union_tables(
            [profiles.select(*KEY, *PROFILE_TRAITS), heads.select(*KEY, *HEAD_TRAITS)]
        )
        .groupBy(*KEY)
        .agg(
            *alias_columns(
                {
                    name: single_distinct_value(name)
                    for name in (*PROFILE_TRAITS, *HEAD_TRAITS)
                }
            )
        )
    )


def compute_mpce_by_traits(
    mart: DataFrame, persons: DataFrame, profiles: DataFrame, top_quintile: int = 5
) -> DataFrame:
    """Compute weighted MPCE by sector and each trait from `extract_household_traits`."""
    id_cols = [*SEGMENT, "mpce", "final_weight"]
    return (
        join_household_details(mart, extract_household_traits(persons, profiles))
        .unpivot(id_cols, [*PROFILE_TRAITS, *HEAD_TRAITS], "trait", "trait_code")
        .groupBy("sector", "trait", "trait_code")
        .agg(
            F.count("*").alias("households"),
            weighted_mean().alias("weighted_mpce"),
            weighted_pct("mpce_quintile = 1").alias("poorest_pct"),
            weighted_pct(f"mpce_quintile = {top_quintile}").alias("richest_pct"),
        )
    )
