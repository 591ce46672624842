"""Outlier capping and MPCE classification, based on unweighted quantiles within each sector.

These operators scan their input several times, so it should be materialized.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.method import DEFAULT_CAP_PERCENTILE, CapPercentiles
from hearthledger.operators.grouping import with_grand_total
from hearthledger.operators.quantiles import capped_total, locate_quantiles, quantile

NO_CAP = 1.0


def compute_sector_thresholds(
    master: DataFrame, percentiles: CapPercentiles, classes: int = 1
) -> DataFrame:
    """Compute each sector's `cap_percentile`, `cap` and capped MPCE class boundaries (`cuts`)."""
    if classes < 1:
        raise ValueError(f"There must be at least one class, not {classes}")
    cut_probabilities = [i / classes for i in range(1, classes)]
    percentile = _by_sector(percentiles, F.lit)
    cap = _by_sector(percentiles, quantile)
    capped_cuts = F.array(*(quantile(p, ceiling="cap") for p in cut_probabilities))
    return (
        locate_quantiles(
            master,
            ["sector"],
            "mpce",
            [*_normalize_percentiles(percentiles).values(), *cut_probabilities],
        )
        .withColumn("cap", cap)
        .select(
            "sector",
            percentile.alias("cap_percentile"),
            "cap",
            capped_cuts.alias("cuts"),
        )
    )


def aggregate_capped_mpce(
    households: DataFrame, percentiles: CapPercentiles
) -> DataFrame:
    """Return each sector's `households` count and its `total`, `lowest` and `highest` capped MPCE.

    `listings` is used as a frequency weight. All four statistics come from the quantile search,
    which avoids capping individual rows or rescanning the input.
    """
    probabilities = [0, *_normalize_percentiles(percentiles).values()]
    return locate_quantiles(
        households, ["sector"], "mpce", probabilities, "listings"
    ).select(
        "sector",
        F.col("row_count").alias("households"),
        _by_sector(percentiles, capped_total).alias("total"),
        quantile(0).alias("lowest"),
        _by_sector(percentiles, quantile).alias("highest"),
    )


def compute_group_caps(
    households: DataFrame, group_cols: Sequence[str], percentiles: CapPercentiles
) -> DataFrame:
    """Compute the MPCE `cap` for each group.

    `group_cols` must include the sector. Rows are weighted as in `aggregate_capped_mpce`.
    """
    quantiles_df = locate_quantiles(
        households,
        group_cols,
        "mpce",
        _normalize_percentiles(percentiles).values(),
        "listings",
    )
    return quantiles_df.select(
        *group_cols, _by_sector(percentiles, quantile).alias("cap")
    )


def cap_and_classify(
    master: DataFrame, percentiles: CapPercentiles, classes: int = 5
) -> DataFrame:
    """Cap `mpce` and add `winsor_scale_factor` and `mpce_quintile`, using one quantile search.

    No rows are dropped and totals stay uncapped; multiply them by the factor to match. Classes
    start at 1, the poorest. Boundary values go to the lower class, so ties are never split.
    """
    thresholds = compute_sector_thresholds(master, percentiles, classes).drop(
        "cap_percentile"
    )
    capped_mpce = "IF(mpce > cap, cap, mpce)"
    scale_factor = f"IF(mpce > 0, {capped_mpce} / mpce, 1)"
    return (
        master.join(thresholds, "sector", "left")
        .withColumns(
            {"mpce": F.expr(capped_mpce), "winsor_scale_factor": F.expr(scale_factor)}
        )
        .withColumn("mpce_quintile", _class_number(classes))
        .selectExpr(
            *dict.fromkeys([*master.columns, "winsor_scale_factor", "mpce_quintile"])
        )
    )


def winsorize(
    master: DataFrame, percentiles: CapPercentiles = DEFAULT_CAP_PERCENTILE
) -> DataFrame:
    """Cap the upper tail of `mpce` at a shared or per-sector percentile."""
    return cap_and_classify(master, percentiles, classes=1).drop("mpce_quintile")


def classify(master: DataFrame, classes: int = 5) -> DataFrame:
    """Add `mpce_quintile` based on the current `mpce` values, without applying a cap."""
    cuts = compute_sector_thresholds(master, NO_CAP, classes).select("sector", "cuts")
    classified = master.join(cuts, "sector", "left").withColumn(
        "mpce_quintile", _class_number(classes)
    )
    return classified.selectExpr(*dict.fromkeys([*master.columns, "mpce_quintile"]))


def audit_capped_households(
    master: DataFrame, percentiles: CapPercentiles
) -> DataFrame:
    """Return each sector's cap and count of households strictly above it, plus a grand total row."""
    group_cols = ["sector", "cap_percentile", "cap"]
    counts = (
        master.join(compute_sector_thresholds(master, percentiles), "sector")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("households"),
            F.expr("count_if(mpce > cap) AS capped_households"),
        )
    )
    return with_grand_total(counts, *group_cols).withColumn(
        "capped_pct", F.expr("try_divide(100 * capped_households, households)")
    )


def _normalize_percentiles(percentiles: CapPercentiles) -> dict[int | None, float]:
    """Return a sector-to-percentile mapping, with the default stored under the None key."""
    if isinstance(percentiles, Mapping):
        return {None: DEFAULT_CAP_PERCENTILE, **percentiles}
    return {None: percentiles}


def _by_sector(
    percentiles: CapPercentiles, build_expr: Callable[[float], Column]
) -> Column:
    """Return a column that evaluates `build_expr` at the percentile for each row's sector."""
    sector_percentiles = _normalize_percentiles(percentiles)
    expr = build_expr(float(sector_percentiles.pop(None)))
    for sector, percentile in sector_percentiles.items():
        in_sector = F.expr(f"sector = {int(sector)}")
        expr = F.when(in_sector, build_expr(float(percentile))).otherwise(expr)
    return expr


def _class_number(classes: int) -> Column:
    cuts_below_sql = "".join(
        f" + CAST(mpce > cuts[{i}] AS INT)" for i in range(classes - 1)
    )
    return F.expr(f"1{cuts_below_sql}")
