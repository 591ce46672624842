"""Distinguish data entry errors from genuinely high spending before outliers are capped.

A wealthy household spends more on everything, roughly as its features predict, whereas an entry
error inflates a single line. Each line is therefore compared with its item's median on a log scale,
and the household's deviations are decomposed into an overall level and a single-line spike.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.spend import summary_item
from hearthledger.functions.sql_text import sql_in
from hearthledger.method import CapPercentiles
from hearthledger.models.traits import fit_log_mpce, with_features
from hearthledger.operators.capping import compute_sector_thresholds
from hearthledger.operators.grouping import union_tables
from hearthledger.operators.joins import join_household_details
from hearthledger.operators.quantiles import compute_exact_quantiles
from hearthledger.parallel import run_together
from hearthledger.schema import KEY
from hearthledger.sources.scratch import collect_small, materialize

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Prevents inflated scores for items or sectors with near-constant values.
MIN_LOG_SPREAD = 0.2

# Households scoring above this many robust standard deviations are outliers.
OUTLIER_THRESHOLD = 3.5
# A summary line above this multiple of its itemised total is an error, even if not an outlier.
CONTRADICTED_THRESHOLD = 20
# A summary line within this multiple of its itemised total is valid, regardless of size.
CONFIRMED_THRESHOLD = 2
# Score assigned to a non-positive MPCE, which is always invalid.
IMPOSSIBLE_THRESHOLD = 10


def detect_anomalies(
    households: DataFrame,
    spend: DataFrame,
    durables: DataFrame,
    profiles: DataFrame,
    cap_percentiles: CapPercentiles,
) -> DataFrame:
    """Score and classify each distinct household in a materialized table with uncapped MPCE.

    `level_score` measures how far MPCE deviates from `expected_mpce`, the trait model's prediction.
    `spike_score` measures how far `spike_item`, the highest-scoring line, exceeds the level of the
    household's other lines. `contradiction_score` measures how far a summary line exceeds its
    itemised purchases, on the same scale. `anomaly_score` is the maximum of the three, using the
    absolute `level_score`, and is at least `IMPOSSIBLE_THRESHOLD` if MPCE is not positive. It
    exceeds `OUTLIER_THRESHOLD` for exactly the first three verdicts. The first match is assigned:

    - 'entry_error': MPCE is not positive, the itemised durables contradict a summary line, or a
      spike is not supported by itemised purchases.
    - 'large_purchase': a spike confirmed by the itemised durables.
    - 'unexplained_level': no spike, but the level is implausible given the household's features.
    - 'wealthy': above the sector's cap, with a plausible pattern and level.
    - 'ordinary'.
    """
    verdict = f"""CASE WHEN mpce <= 0 OR contradiction_score > {OUTLIER_THRESHOLD} THEN 'entry_error'
                       WHEN spike_score > {OUTLIER_THRESHOLD}
                           THEN IF(spike_confirmed, 'large_purchase', 'entry_error')
                       WHEN abs(level_score) > {OUTLIER_THRESHOLD} THEN 'unexplained_level'
                       WHEN mpce > cap THEN 'wealthy'
                       ELSE 'ordinary' END"""
    caps = compute_sector_thresholds(households, cap_percentiles).select(
        "sector", "cap"
    )
    scores = run_together(
        households.sparkSession,
        {
            "levels": lambda: _compute_level_scores(households, profiles),
            "spikes": lambda: materialize(_find_spend_spikes(spend, durables)),
        },
    )
    return join_household_details(
        scores["levels"].join(caps, "sector"), scores["spikes"]
    ).selectExpr(
        *KEY,
        "mpce",
        "expected_mpce",
        "level_score",
        "spike_item",
        "spike_score",
        "contradiction_score",
        f"""greatest(abs(level_score), spike_score, contradiction_score,
                     IF(mpce <= 0, {IMPOSSIBLE_THRESHOLD}, 0)) AS anomaly_score""",
        "mpce > cap AS above_cap",
        f"{verdict} AS verdict",
    )


def _compute_robust_stats(
    df: DataFrame, group_cols: list[str], value_expr: str
) -> DataFrame:
    """Compute each group's median (`usual`) and IQR-based `spread`, both robust to outliers."""
    quartiles = compute_exact_quantiles(
        df, group_cols, value_expr, {"q1": 0.25, "usual": 0.5, "q3": 0.75}
    )
    spread = f"greatest((q3 - q1) / {NORMAL_IQR}, {MIN_LOG_SPREAD}) AS spread"
    return quartiles.selectExpr(*group_cols, "usual", spread)


def _compute_level_scores(households: DataFrame, profiles: DataFrame) -> DataFrame:
    labelled = households.withColumn("actual_log_mpce", F.log("mpce"))
    examples = materialize(with_features(labelled, profiles))
    training = examples.filter("mpce > 0")
    if training.isEmpty():
        return households.selectExpr(
            "*", "DOUBLE(NULL) AS expected_mpce", "DOUBLE(NULL) AS level_score"
        )
    predictions = fit_log_mpce(training).transform(examples)
    scored = materialize(
        predictions.selectExpr(
            *KEY,
            "mpce",
            "exp(predicted_log_mpce) AS expected_mpce",
            "actual_log_mpce - predicted_log_mpce AS residual",
        )
    )
    return scored.join(
        _compute_robust_stats(scored, ["sector"], "residual"), "sector", "left"
    ).selectExpr(
        *KEY, "mpce", "expected_mpce", "(residual - usual) / spread AS level_score"
    )


def _find_spend_spikes(spend: DataFrame, durables: DataFrame) -> DataFrame:
    """Find each household's highest-scoring line and reconcile spend with itemised durables."""
    item_key = ["sector", "item_code"]
    valid_spend = spend.filter("item_code IS NOT NULL AND value_in_rs > 0")
    item_stats = _compute_robust_stats(valid_spend, item_key, "ln(value_in_rs)")
    scored_lines = valid_spend.join(item_stats, item_key).selectExpr(
        *KEY,
        "item_code",
        "value_in_rs",
        "spread",
        "(ln(value_in_rs) - usual) / spread AS score",
        # Break ties between equal scores by item code.
        "score + item_code * 1e-12 AS prominence",
    )
    purchases = (
        durables.filter("item_code > 0")
        .withColumn("item_code", summary_item())
        .selectExpr(*KEY, "item_code", "total_expenditure_rs AS paid", "1 AS purchase")
    )
    code_rows = collect_small(purchases.select("item_code").dropna().distinct())
    itemised_codes = (code for (code,) in code_rows)
    # Non-itemised lines share a null key, so they are aggregated per household before the shuffle.
    item_group = F.expr(
        f"IF({sql_in('item_code', itemised_codes)}, item_code, NULL) AS itemised_item"
    )
    # Return null rather than understating the total when a purchase has no amount.
    total_paid = "IF(count(purchase) = count(paid) AND sum(paid) > 0, sum(paid), NULL)"
    contradiction = f"{OUTLIER_THRESHOLD} * ln(max(value / itemised)) / ln({CONTRADICTED_THRESHOLD})"
    # The baseline is the precision-weighted mean log deviation of the household's other lines.
    baseline = "try_divide(excess - top_score / top_spread, precision - 1 / pow(top_spread, 2))"
    return (
        union_tables([scored_lines, purchases])
        .groupBy(*KEY, item_group)
        .agg(
            F.expr("sum(score / spread) AS excess"),
            F.expr("sum(1 / pow(spread, 2)) AS precision"),
            F.max("score").alias("score"),
            F.max("prominence").alias("prominence"),
            F.max_by("spread", "prominence").alias("spread"),
            F.max_by("item_code", "prominence").alias("item_code"),
            F.max("value_in_rs").alias("value"),
            F.expr(f"{total_paid} AS itemised"),
        )
        .groupBy(*KEY)
        .agg(
            F.sum("excess").alias("excess"),
            F.sum("precision").alias("precision"),
            F.max("score").alias("top_score"),
            F.max_by("spread", "prominence").alias("top_spread"),
            F.max_by("item_code", "prominence").alias("spike_item"),
            F.expr(
                f"max(score) FILTER (WHERE value <= {CONFIRMED_THRESHOLD} * itemised) AS confirmed_score"
            ),
            F.expr(f"{contradiction} AS contradiction_score"),
        )
        .selectExpr(
            *KEY,
            "spike_item",
            f"top_score - coalesce({baseline}, 0) / top_spread AS spike_score",
            "confirmed_score >= top_score AS spike_confirmed",
            "contradiction_score",
        )
    )
