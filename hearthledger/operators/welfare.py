"""Fractile, inequality and poverty metrics, weighted by person rather than by sample household.

All results are exact. Rows are aggregated by distinct MPCE value, followed by a distributed
cumulative sum, which avoids both a single-partition sort per sector and a pairwise self-join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import (
    alias_columns,
    stable_sum,
    weighted_mean,
    weighted_pct,
)
from hearthledger.functions.sql_text import literal
from hearthledger.operators.expenditure import Measures
from hearthledger.operators.grouping import also_pooled
from hearthledger.operators.ordered import with_running_totals
from hearthledger.sources.scratch import prepare_lookup

# Weight in hundredths of a person. Multipliers are integers, so sums have no rounding error and
# a household exactly on a class boundary or the median is assigned deterministically.
PERSON_WEIGHT_SQL = "multiplier * household_size"

NESTED_AREAS = ("sector", "state", "district", "fsu_serial_no")

# Summary item code for hospitalisation, collected at the second visit.
HOSPITAL_ITEM = 419


def compute_cumulative_distribution(
    df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return household count, person weight and preceding cumulative weight per group and MPCE."""
    weights_by_mpce = df.groupBy(*group_cols, "mpce").agg(
        F.count("*").alias("households"), F.expr(f"sum({PERSON_WEIGHT_SQL}) AS heads")
    )
    return with_running_totals(weights_by_mpce, group_cols, ["mpce"], ["heads"])


def compute_fractile_classes(master: DataFrame, num_classes: int = 20) -> DataFrame:
    """Split each sector into equal-population MPCE classes and compute their spend shares."""
    class_sql = (
        f"1 + least(INT({num_classes} * heads_before / heads_total), {num_classes - 1})"
    )
    share_sql = "try_divide(100 * spend, sum(spend) OVER (PARTITION BY sector))"
    return (
        compute_cumulative_distribution(master.filter("multiplier > 0"), ["sector"])
        .groupBy("sector", F.expr(f"{class_sql} AS fractile_class"))
        .agg(
            F.sum("households").alias("households"),
            F.expr("sum(heads) / 100 AS persons"),
            F.min("mpce").alias("lowest_mpce"),
            F.max("mpce").alias("highest_mpce"),
            weighted_mean("mpce", "heads").alias("mean_mpce"),
            F.expr("sum(heads * mpce) AS spend"),
        )
        .withColumn("spend_share", F.expr(share_sql))
        .drop("spend")
    )


def compute_inequality(master: DataFrame) -> DataFrame:
    """Compute Gini and Theil indices per sector and state; a null state marks a sector-wide row."""
    group_cols = ["sector", "state"]
    households = also_pooled(master.filter("multiplier > 0 AND mpce > 0"), "state")
    spend = "sum(heads * mpce)"
    # In the sum of pairwise differences, each value is added once per person below it and
    # subtracted once per person above it.
    gini = f"sum(heads * mpce * (2 * heads_before + heads - heads_total)) / sum(heads) / {spend}"
    theil = f"sum(heads * mpce * ln(mpce)) / {spend} - ln({spend} / sum(heads))"
    return (
        compute_cumulative_distribution(households, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("households").alias("households"),
            weighted_mean("mpce", "heads").alias("mean_mpce"),
            F.expr(f"{gini} AS gini"),
            F.expr(f"IF(count(*) = 1, 0, greatest({theil}, 0)) AS theil"),
        )
    )


def decompose_theil_index(
    master: DataFrame, hierarchy: Sequence[str] = NESTED_AREAS
) -> DataFrame:
    """Decompose the national Theil index into between- and within-area terms per `area_level`."""
    area_totals = (
        master.filter("multiplier > 0 AND mpce > 0")
        .rollup(*hierarchy)
        .agg(
            F.bit_count(F.grouping_id()).alias("levels_pooled"),
            F.expr(f"sum({PERSON_WEIGHT_SQL}) AS heads"),
            F.expr(f"sum({PERSON_WEIGHT_SQL} * mpce) AS spend"),
            F.expr(f"sum({PERSON_WEIGHT_SQL} * mpce * ln(mpce)) AS log_spend"),
            F.min("mpce").alias("lowest"),
            F.max("mpce").alias("highest"),
        )
        .filter(f"levels_pooled < {len(hierarchy)}")
    )

    def theil_index(log_spend: str) -> Column:
        theil_sql = (
            f"greatest(sum({log_spend}) / sum(spend) - ln(sum(spend) / sum(heads)), 0)"
        )
        return F.expr(f"IF(min(lowest) = max(highest), 0, {theil_sql})")

    return (
        area_totals.groupBy(
            F.get(F.lit(list(hierarchy)[::-1]), "levels_pooled").alias("area_level")
        )
        .agg(
            F.count("*").alias("areas"),
            theil_index("log_spend").alias("theil"),
            theil_index("spend * ln(spend / heads)").alias("between_areas"),
        )
        .withColumn("within_areas", F.expr("theil - between_areas"))
        .withColumn("between_pct", F.expr("try_divide(100 * between_areas, theil)"))
    )


def compute_poverty_lines(df: DataFrame, fraction_of_median: float) -> DataFrame:
    """Compute each sector's `poverty_line` as a fraction of its person-weighted median MPCE."""
    return prepare_lookup(
        compute_cumulative_distribution(df, ["sector"])
        .filter("2 * (heads_before + heads) >= heads_total")
        .groupBy("sector")
        .agg(F.expr(f"{literal(fraction_of_median)} * min(mpce) AS poverty_line"))
    )


def poverty_measures() -> dict[str, Column]:
    """Return the Foster-Greer-Thorbecke (1984) aggregates, which need a `poverty_line` column."""
    shortfall = "IF(mpce < poverty_line, 1 - mpce / poverty_line, 0)"
    return {
        "headcount_ratio": weighted_mean("INT(mpce < poverty_line)", PERSON_WEIGHT_SQL),
        "poverty_gap": weighted_mean(shortfall, PERSON_WEIGHT_SQL),
        "squared_gap": weighted_mean(f"pow({shortfall}, 2)", PERSON_WEIGHT_SQL),
    }


def _with_poverty_line(master: DataFrame, fraction_of_median: float) -> DataFrame:
    """Join the sector's poverty line to households with a positive weight and MPCE.

    Each household appears twice: with its state, and with a null state for sector-wide totals.
    """
    df = master.filter("multiplier > 0 AND mpce > 0")
    return also_pooled(
        df.join(compute_poverty_lines(df, fraction_of_median), "sector"), "state"
    )


def compute_poverty(master: DataFrame, fraction_of_median: float = 0.6) -> DataFrame:
    """Compute the headcount ratio, poverty gap and squared gap per sector and state.

    The poverty line is a fraction of the sector's person-weighted median MPCE.
    """
    return (
        _with_poverty_line(master, fraction_of_median)
        .groupBy("sector", "state", "poverty_line")
        .agg(
            F.expr(f"sum({PERSON_WEIGHT_SQL}) / 100 AS persons"),
            *alias_columns(poverty_measures()),
        )
    )


def hospital_cost_measure() -> Measures:
    """Return the aggregate for a household's monthly hospitalisation spend."""
    amount_sql = (
        f"IF(item_code = {HOSPITAL_ITEM} AND visit_no = 2, monthly_value, NULL)"
    )
    return {"hospital_spend": stable_sum(amount_sql)}


def compute_hospital_burden(
    master: DataFrame, fraction_of_median: float = 0.6
) -> DataFrame:
    """Compute the percentages of people with any, catastrophic or impoverishing hospital costs."""
    conditions = {
        "paying_pct": "cost > 0",
        "over_10_pct": "cost > 0.1D * mpce",
        "over_25_pct": "cost > 0.25D * mpce",
        "impoverished_pct": "mpce >= poverty_line AND mpce - cost < poverty_line",
    }
    return (
        _with_poverty_line(master, fraction_of_median)
        .withColumn("cost", F.expr("greatest(hospital_spend / p2, 0)"))
        .groupBy("sector", "state")
        .agg(
            F.expr(f"sum({PERSON_WEIGHT_SQL}) / 100 AS persons"),
            *(
                weighted_pct(cond, PERSON_WEIGHT_SQL).alias(name)
                for name, cond in conditions.items()
            ),
        )
    )
