"""Sensitivity of the headline figures to alternative weights, recall rules and self-reported
spend. Each analysis defines the measures it requires in the household table."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import weighted_mean
from hearthledger.functions.spend import monthly_value
from hearthledger.method import QUESTIONNAIRES, RecallRules
from hearthledger.operators.expenditure import Measures, rescaled_total, visit_mean
from hearthledger.operators.quantiles import compute_exact_quantiles
from hearthledger.schema import SEGMENT


def visit_weight_measures() -> Measures:
    """Return measures for the survey weight recorded at each visit."""
    return {
        f"weight_{code}": visit_mean(visit, "multiplier / 100")
        for visit, code in QUESTIONNAIRES.items()
    }


def compare_weighting_schemes(master_df: DataFrame) -> DataFrame:
    """Compare household and person mean MPCE under the level 1 weight and each visit's weight."""
    weight_cols = {"level1": "final_weight"} | {
        code: f"weight_{code}" for code in QUESTIONNAIRES.values()
    }
    stack_args = ", ".join(
        f"'{name}', {column}" for name, column in weight_cols.items()
    )
    return (
        master_df.selectExpr(
            "*", f"stack({len(weight_cols)}, {stack_args}) AS (weight_source, weight)"
        )
        .groupBy("sector", "weight_source")
        .agg(
            F.count("weight").alias("households"),
            weighted_mean("mpce", "weight").alias("household_mean"),
            weighted_mean("mpce", "weight * household_size").alias("person_mean"),
        )
    )


def build_recall_variants(baseline: RecallRules) -> dict[str, RecallRules]:
    """Build plausible alternatives to the baseline recall period rules."""
    return {
        "no_conversion": replace(
            baseline, annual_sections=(), annual_items=(), weekly_sections=()
        ),
        "sections_only": replace(baseline, annual_items=()),
        "days_30_of_365": replace(baseline, months_per_year=365 / 30),
        "weekly_scaled": replace(baseline, weekly_sections=(12,)),
    }


def recall_measures(variants: Mapping[str, RecallRules]) -> Measures:
    """Return a spend measure per visit and variant, so that all are computed in a single scan."""
    measures = {}
    for name, rules in variants.items():
        monthly_spend = monthly_value(rules)
        for visit in QUESTIONNAIRES:
            visit_spend = F.sum(F.when(F.expr(f"visit_no = {visit}"), monthly_spend))
            measures[f"{name}_e{visit}"] = F.ifnull(visit_spend, F.lit(0.0))
    return measures


def compare_recall_variants(
    master_df: DataFrame, variants: Mapping[str, RecallRules]
) -> DataFrame:
    """Compute weighted MPCE per sector under 'standard' rules and each variant, and their ratio."""
    household_size = F.col("household_size")
    mpce_by_variant = {
        name: rescaled_total([f"{name}_e{visit}" for visit in QUESTIONNAIRES])
        / household_size
        for name in variants
    }
    baseline_sql = "max(IF(recall_rule = 'standard', weighted_mpce, NULL)) OVER (PARTITION BY sector)"
    return (
        master_df.selectExpr("*", "household_size AS p1", "mpce AS standard")
        .withColumns(mpce_by_variant)
        .unpivot(
            ["sector", "final_weight"],
            ["standard", *variants],
            "recall_rule",
            "per_head",
        )
        .groupBy("sector", "recall_rule")
        .agg(weighted_mean("per_head").alias("weighted_mpce"))
        .selectExpr(
            "*", f"try_divide(weighted_mpce, {baseline_sql}) AS ratio_to_standard"
        )
    )


def stated_spend_measure() -> Measures:
    """Return a measure for a household's self-reported monthly total, averaged over its visits."""
    spend_col = "usual_monthly_spend_rs"
    return {"stated_spend": F.expr(f"avg({spend_col}) FILTER (WHERE {spend_col} > 0)")}


def compute_stated_spend_gap(mart_df: DataFrame) -> DataFrame:
    """Compare stated and computed spend per sector and quintile, including their median ratio."""
    valid_df = mart_df.filter("stated_spend IS NOT NULL AND final_weight > 0")
    ratio_sql = "total_monthly_expenditure / stated_spend"
    medians_df = compute_exact_quantiles(
        valid_df, SEGMENT, ratio_sql, {"median_ratio": 0.5}
    ).drop("row_count")
    means_df = valid_df.groupBy(*SEGMENT).agg(
        F.count("*").alias("households"),
        weighted_mean("stated_spend").alias("stated_mean"),
        weighted_mean("total_monthly_expenditure").alias("computed_mean"),
    )
    return means_df.join(medians_df, list(SEGMENT))
