"""Food price indices between two survey waves, based on the prices that households paid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import weighted_mean
from hearthledger.operators.grouping import also_pooled, union_waves
from hearthledger.operators.joins import null_safe_join
from hearthledger.operators.quantiles import compute_exact_quantiles
from hearthledger.operators.quantities import QUANTITY, VALUE
from hearthledger.sources.scratch import materialize

AREA_KEY = ("sector", "state")
CELL_KEY = (*AREA_KEY, "item_code")


def compute_price_indices(earlier_food: DataFrame, later_food: DataFrame) -> DataFrame:
    """Compute Laspeyres, Paasche and Fisher indices by sector and state, with sector rollups.

    The indices cover the `cells` (sector, state and item) with purchases in both waves. A cell's
    price is its median unit value, which is robust to unit errors in individual quantities.
    """
    is_valid_purchase = (
        f"item_code IS NOT NULL AND {VALUE} > 0 AND {QUANTITY} > 0 AND multiplier > 0"
    )
    amount_exprs = (
        f"{VALUE} / {QUANTITY} AS unit_value",
        f"{VALUE} * multiplier AS spend",
    )
    lines = union_waves(
        earlier_food.filter(is_valid_purchase),
        later_food.filter(is_valid_purchase),
        *CELL_KEY,
        *amount_exprs,
    )
    lines = materialize(lines)
    group_cols = [*CELL_KEY, "is_later"]
    cells = (
        lines.groupBy(*group_cols)
        .agg(F.sum("spend").alias("spend"))
        .join(
            compute_exact_quantiles(lines, group_cols, "unit_value", {"price": 0.5}),
            group_cols,
        )
        .groupBy(*CELL_KEY)
        .agg(
            F.expr("max(struct(price, spend)) FILTER (WHERE NOT is_later) AS earlier"),
            F.expr("max(struct(price, spend)) FILTER (WHERE is_later) AS later"),
        )
        .dropna(subset=["earlier", "later"])
    )
    return (
        also_pooled(cells, "state")
        .groupBy(*AREA_KEY)
        .agg(
            F.count("*").alias("cells"),
            weighted_mean("later.price / earlier.price", "earlier.spend").alias(
                "laspeyres"
            ),
            (1 / weighted_mean("earlier.price / later.price", "later.spend")).alias(
                "paasche"
            ),
        )
        .withColumn("fisher", F.expr("sqrt(laspeyres * paasche)"))
    )


def compute_real_growth(
    indices: DataFrame, earlier_mart: DataFrame, later_mart: DataFrame
) -> DataFrame:
    """Add nominal and real (Fisher-deflated) growth in weighted MPCE to the price indices."""
    households = union_waves(
        earlier_mart, later_mart, *AREA_KEY, "mpce", "final_weight"
    )
    later_mean, earlier_mean = (
        weighted_mean(f"IF({negation}is_later, mpce, NULL)")
        for negation in ("", "NOT ")
    )
    growth = (
        also_pooled(households, "state")
        .groupBy(*AREA_KEY)
        .agg(F.try_divide(later_mean, earlier_mean).alias("growth_ratio"))
    )
    joined = null_safe_join(indices, growth, AREA_KEY, "left")
    return joined.withColumn(
        "real_growth_ratio", F.try_divide("growth_ratio", "fisher")
    )
