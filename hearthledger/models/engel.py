"""Engel curves: each category's budget share as a function of per-capita expenditure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import weighted_mean
from hearthledger.functions.spend import category_name
from hearthledger.method import CATEGORIES
from hearthledger.operators.categories import Categories
from hearthledger.sources.scratch import prepare_lookup


def fit_engel_curves(
    master: DataFrame, categories: Categories = CATEGORIES
) -> DataFrame:
    """Regress budget share on log MPCE by weighted least squares, per sector and category.

    An `elasticity` below 1 indicates a necessity and one above 1 a luxury. The first pass centres
    log MPCE for numerical stability; the second fits all the regressions at once.
    """
    budget = " + ".join(
        f"coalesce(spend_by_category[{i}], 0)" for i in range(len(categories))
    )
    households = master.selectExpr("*", f"{budget} AS budget", "ln(mpce) AS x").filter(
        "final_weight > 0 AND mpce > 0 AND budget > 0"
    )
    sector_means = prepare_lookup(
        households.groupBy("sector").agg(
            weighted_mean("x").alias("mean_x"), F.expr("min(x) < max(x) AS x_varies")
        )
    )
    weighted_deviation = "final_weight * (x - mean_x)"
    slope = f"try_divide(sum({weighted_deviation} * y), sum({weighted_deviation} * (x - mean_x)))"
    return (
        households.join(sector_means, "sector")
        .selectExpr("*", "posexplode(spend_by_category) AS (category_no, spend)")
        .withColumn("y", F.expr("coalesce(spend, 0) / budget"))
        .groupBy("sector", "mean_x", "x_varies", "category_no")
        .agg(
            F.count("*").alias("households"),
            weighted_mean("y").alias("mean_share"),
            F.expr(f"IF(x_varies, {slope}, NULL) AS slope"),
        )
        .withColumn("category", category_name(categories))
        .selectExpr(
            "sector",
            "category",
            "households",
            "mean_share",
            "mean_share - slope * mean_x AS intercept",
            "slope",
            "1 + try_divide(slope, mean_share) AS elasticity",
        )
    )
