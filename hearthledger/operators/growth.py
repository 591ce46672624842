"""Growth incidence and decomposition of poverty change between two survey waves.

The waves sample different households, so positions in the distribution are compared rather than
individuals. Like the other welfare measures, these are person-weighted and cover households with
a positive weight and a positive, uncapped MPCE. Both master tables are read several times, so
callers should materialize them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import alias_columns, weighted_mean
from hearthledger.operators.grouping import also_pooled, union_waves
from hearthledger.operators.inflation import AREA_KEY
from hearthledger.operators.joins import null_safe_join
from hearthledger.operators.welfare import (
    PERSON_WEIGHT_SQL,
    compute_poverty_lines,
    poverty_measures,
    compute_cumulative_distribution,
)
from hearthledger.sources.scratch import prepare_lookup

MASTER_COLUMNS = (*AREA_KEY, "mpce", "multiplier", "household_size")
IS_ELIGIBLE = "multiplier > 0 AND mpce > 0"
# Flags for whether a scenario uses the later wave's mean, distribution shape and prices.
CHANGE_COMPONENTS = ("growth", "redistribution", "price")


def compute_incidence_curve(
    earlier: DataFrame, later: DataFrame, classes: int = 20
) -> DataFrame:
    """Compute MPCE growth by sector and population fractile class (Ravallion and Chen, 2003).

    Weight that spans a boundary is split between classes, so each holds an equal population share
    regardless of ties. `cumulative_growth_ratio` covers a class and all poorer ones.
    `relative_growth` exceeds 1 where a class grew faster than its sector, and is invariant to a
    uniform price change. The ratios are null for a sector present in only one wave.
    """
    if classes < 1:
        raise ValueError(f"There must be at least one class, not {classes}")
    first_class, last_class = (
        f"least(INT({bound}) + 1, {classes})" for bound in ("bottom", "top")
    )
    class_overlap = "least(top, fractile_class) - greatest(bottom, fractile_class - 1)"

    def growth_ratio_sql(order_clause: str) -> str:
        window = f"OVER (PARTITION BY sector {order_clause})"
        return f"sum(later_mpce) {window} / sum(earlier_mpce) {window}"

    return (
        compute_cumulative_distribution(
            _union_eligible_households(earlier, later), ["sector", "is_later"]
        )
        .selectExpr(
            "*",
            f"{classes} * heads_before / heads_total AS bottom",
            f"{classes} * (heads_before + heads) / heads_total AS top",
        )
        .withColumn(
            "fractile_class", F.expr(f"explode(sequence({first_class}, {last_class}))")
        )
        .groupBy("sector", "fractile_class")
        .agg(*_wave_means(class_overlap))
        .selectExpr(
            "*",
            "later_mpce / earlier_mpce AS growth_ratio",
            f"{growth_ratio_sql('ORDER BY fractile_class')} AS cumulative_growth_ratio",
            f"later_mpce / earlier_mpce / ({growth_ratio_sql('')}) AS relative_growth",
        )
    )


def poverty_change(
    earlier: DataFrame,
    later: DataFrame,
    indices: DataFrame,
    fraction_of_median: float = 0.6,
) -> DataFrame:
    """Decompose the change in each poverty `measure` into growth, redistribution and price effects.

    The poverty line comes from the earlier wave and is adjusted by the sector's Fisher index in
    `indices`, if there is one. Poverty is measured in the eight scenarios that take the mean,
    distribution shape and poverty line from either wave. Each effect is the component's marginal
    contribution averaged over all orderings (its Shapley value), so the effects sum to the total
    change (Kolenikov and Shorrocks, 2005).

    Returns rows for each sector and state present in both waves; a null state is the sector rollup.
    """
    households = also_pooled(_union_eligible_households(earlier, later), "state")
    area_stats = prepare_lookup(
        households.groupBy(*AREA_KEY)
        .agg(*_wave_means(PERSON_WEIGHT_SQL))
        .dropna(subset=["earlier_mpce", "later_mpce"])
        .join(
            compute_poverty_lines(earlier.filter(IS_ELIGIBLE), fraction_of_median),
            "sector",
        )
        .join(
            indices.filter("state IS NULL").select("sector", "fisher"), "sector", "left"
        )
    )
    # Rescaling MPCE to the target mean is equivalent to scaling the poverty line by the inverse.
    wave_mean, target_mean = (
        f"IF({flag}, later_mpce, earlier_mpce)" for flag in ("is_later", "growth")
    )
    adjusted_line = f"poverty_line * IF(price, ifnull(fisher, 1), 1) * ({wave_mean} / {target_mean})"
    flag_values = F.explode(F.lit([False, True]))
    measures = poverty_measures()
    scenarios = (
        null_safe_join(households, area_stats, AREA_KEY)
        .withColumn("growth", flag_values)
        .withColumn("price", flag_values)
        .withColumns(
            {"redistribution": F.col("is_later"), "poverty_line": F.expr(adjusted_line)}
        )
        .groupBy(*AREA_KEY, *CHANGE_COMPONENTS)
        .agg(*alias_columns(measures))
    )
    return (
        scenarios.unpivot(
            [*AREA_KEY, *CHANGE_COMPONENTS], list(measures), "measure", "poverty"
        )
        .groupBy(*AREA_KEY, "measure")
        .agg(
            F.expr(
                f"max(poverty) FILTER (WHERE NOT ({' OR '.join(CHANGE_COMPONENTS)})) AS earlier_poverty"
            ),
            F.expr(
                f"max(poverty) FILTER (WHERE {' AND '.join(CHANGE_COMPONENTS)}) AS later_poverty"
            ),
            *map(_shapley_effect, CHANGE_COMPONENTS),
        )
    )


def _union_eligible_households(earlier: DataFrame, later: DataFrame) -> DataFrame:
    return union_waves(earlier, later, *MASTER_COLUMNS).filter(IS_ELIGIBLE)


def _wave_means(weight: str) -> list[Column]:
    return [
        weighted_mean("IF(is_later, NULL, mpce)", weight).alias("earlier_mpce"),
        weighted_mean("IF(is_later, mpce, NULL)", weight).alias("later_mpce"),
    ]


def _shapley_effect(cause: str) -> Column:
    """Average the marginal contribution of `cause` over the six component orderings.

    It comes first in two, last in two, and second once after each of the other components.
    """
    other_a, other_b = (name for name in CHANGE_COMPONENTS if name != cause)
    weighted_terms = f"IF({cause}, poverty, -poverty) * IF({other_a} = {other_b}, 2, 1)"
    return F.expr(f"sum({weighted_terms}) / 6 AS {cause}_effect")
