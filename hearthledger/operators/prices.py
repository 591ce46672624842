"""Food price levels by state, for comparing spending in real terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.operators.distribution import weighted_mpce
from hearthledger.operators.fitting import Factor, fit_factors
from hearthledger.operators.quantiles import compute_exact_quantiles

GEARY_KHAMIS = (
    Factor("price", ["item_code"], "spend / price_level", "quantity"),
    Factor("price_level", ["state"], "spend", "price * quantity"),
)


def compute_price_levels(food: DataFrame, iterations: int = 30) -> DataFrame:
    """Compute each state's `price_level` using the Geary-Khamis method.

    National prices and state price levels are estimated by alternating updates. Recorded
    quantities contain unit errors, so a state's quantity of an item is derived as its value
    divided by the median price paid.
    """
    group_cols = ["state", "item_code"]
    value_col = "total_consumption_value_rs"
    quantity_col = "total_consumption_quantity"
    all_positive = " AND ".join(
        f"{name} > 0" for name in (value_col, quantity_col, "multiplier")
    )
    valid_lines = food.filter(f"item_code IS NOT NULL AND {all_positive}")
    cells = (
        valid_lines.groupBy(*group_cols)
        .agg(F.expr(f"sum({value_col} * multiplier) AS spend"))
        .join(
            compute_exact_quantiles(
                valid_lines, group_cols, f"{value_col} / {quantity_col}", {"price": 0.5}
            ),
            group_cols,
        )
        .selectExpr(*group_cols, "spend", "spend / price AS quantity")
    )
    return (
        fit_factors(cells, GEARY_KHAMIS, iterations)
        .select("state", "price_level")
        .distinct()
    )


def compute_real_mpce(mart: DataFrame, levels: DataFrame) -> DataFrame:
    """Compute each state's weighted MPCE in nominal terms and at national prices."""
    return levels.join(weighted_mpce(mart, ["state"]), "state", "left").selectExpr(
        "state",
        "price_level",
        "weighted_mpce",
        "weighted_mpce / price_level AS real_mpce",
    )
