"""Validation of recorded food quantities against local median prices."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.operators.medians import compute_group_medians
from hearthledger.sources.scratch import materialize, materialize_lookup

VALUE = "total_consumption_value_rs"
QUANTITY = "total_consumption_quantity"
# Geographic levels for the price lookup, most granular first, with their key columns.
AREAS = {
    "fsu": ("sector", "state", "district", "fsu_serial_no"),
    "district": ("sector", "state", "district"),
    "state": ("sector", "state"),
    "nation": (),
}


@dataclass(frozen=True)
class QuantityRules:
    """Thresholds for using an area's median price and for detecting unit errors."""

    min_priced_rows: int = 5
    # A line this many times cheaper than the local price is assumed to be in grams, not kilograms.
    too_cheap: float = 200.0
    unit_ratio: float = 1000.0


def compute_area_prices(food_df: DataFrame, min_priced_rows: int) -> DataFrame:
    """Compute the `median` unit value of each item in every `area` with enough priced rows."""
    geo_cols = AREAS["fsu"]
    unit_values_df = (
        food_df.filter(f"item_code IS NOT NULL AND {VALUE} > 0 AND {QUANTITY} > 0")
        .withColumn("area", F.explode(F.lit(list(AREAS))))
        .withColumn("unit_value", F.col(VALUE) / F.col(QUANTITY))
    )
    for name in geo_cols:
        is_area_key = F.col("area").isin(
            [area for area, area_cols in AREAS.items() if name in area_cols]
        )
        unit_values_df = unit_values_df.withColumn(
            name, F.when(is_area_key, F.col(name))
        )
    medians_df = compute_group_medians(
        unit_values_df, ["area", *geo_cols, "item_code"], "unit_value"
    )
    return medians_df.filter(F.col("row_count") >= min_priced_rows)


def clean_quantities(
    food_df: DataFrame, rules: QuantityRules = QuantityRules()
) -> DataFrame:
    """Add `price_area`, `local_price`, `action` and `clean_quantity` to every food row.

    The price comes from the most granular area that has one. A row without a price or a positive
    value is 'unchecked'. A null or non-positive quantity is 'imputed' from the price, one in the
    wrong unit is 'rescaled', and any other is 'kept'.
    """
    prices_df = materialize(compute_area_prices(food_df, rules.min_priced_rows))
    priced_df = food_df
    for area, area_cols in AREAS.items():
        price = F.struct("area", "median").alias(f"_{area}")
        area_prices_df = prices_df.filter(F.col("area") == area).select(
            *area_cols, "item_code", price
        )
        # Use a sort-merge join for FSUs, the only level that grows with the survey.
        area_prices_df = (
            area_prices_df.hint("merge")
            if area == "fsu"
            else materialize_lookup(area_prices_df)
        )
        priced_df = priced_df.join(area_prices_df, [*area_cols, "item_code"], "left")
    best_match = F.coalesce(*(f"_{area}" for area in AREAS))
    value = F.col(VALUE)
    quantity = F.col(QUANTITY)
    price = best_match["median"]
    action = (
        F.when(price.isNull() | value.isNull() | (value <= 0), "unchecked")
        .when(quantity.isNull() | (quantity <= 0), "imputed")
        .when(value / quantity < price / rules.too_cheap, "rescaled")
        .otherwise("kept")
    )
    clean_quantity = (
        F.when(F.col("action") == "imputed", value / F.col("local_price"))
        .when(F.col("action") == "rescaled", quantity / rules.unit_ratio)
        .otherwise(quantity)
    )
    new_cols = {
        "price_area": best_match["area"],
        "local_price": price,
        "action": action,
    }
    classified_df = priced_df.withColumns(new_cols).select(*food_df.columns, *new_cols)
    return classified_df.withColumn("clean_quantity", clean_quantity)
