"""Optimal allocation of first-stage units (FSUs) across strata for the next sample.

A stratum with n FSUs contributes spread^2 / n to the variance of its sector's mean, so its n-th FSU
reduces that variance by spread^2 / (n * (n - 1)). Greedily taking the largest reductions gives the
exact integer optimum, which rounded proportions do not guarantee (Wright, 2012). The proportions
still bound the optimum, so only a few FSUs per stratum need ranking, regardless of the budget.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.sql_text import literal
from hearthledger.operators.ordered import with_running_totals
from hearthledger.operators.sampling import CLUSTER_KEY, STRATUM_KEY
from hearthledger.sources.scratch import prepare_lookup, materialize


def compute_stratum_spreads(mart: DataFrame) -> DataFrame:
    """Compute each stratum's count of positive-weight `fsus` and its `spread` (null for one FSU).

    The spread is rounded to a millionth of a rupee, so identical FSUs give 0 and equal strata tie.
    """
    clusters = (
        mart.filter("final_weight > 0")
        .groupBy(*CLUSTER_KEY)
        .agg(
            F.sum("final_weight").alias("weight"),
            F.expr("sum(final_weight * mpce) AS spend"),
        )
    )
    sector_aggs = ("sum(weight) AS sector_weight", "sum(spend) / sum(weight) AS mean")
    spread_sql = (
        "round(count(*) * stddev_samp((spend - mean * weight) / sector_weight), 6)"
    )
    return (
        clusters.join(
            prepare_lookup(clusters.groupBy("sector").agg(*map(F.expr, sector_aggs))),
            "sector",
        )
        .groupBy(*STRATUM_KEY)
        .agg(F.count("*").alias("fsus"), F.expr(f"{spread_sql} AS spread"))
    )


def allocate_fsus(
    strata: DataFrame, budget_ratio: float = 1.0, min_fsus: int = 2
) -> DataFrame:
    """Add the `proposed_fsus` that minimize the variance of each sector's mean.

    `strata` is the output of `compute_stratum_spreads`. Strata with a positive spread share a
    budget of `budget_ratio` times their current FSUs, but each gets at least `min_fsus` even if
    that exceeds the budget. Other strata keep their current allocation. Ties go to the lowest state
    and stratum. Summing `variance` or `proposed_variance` by sector gives the squared standard error.
    """
    if budget_ratio <= 0 or min_fsus < 1:
        raise ValueError(
            "The budget must be positive, and a stratum needs at least one FSU"
        )
    strata = materialize(strata)
    min_count = int(min_fsus)
    eligible_strata = strata.filter("spread > 0")
    budget_sql = f"greatest(BIGINT(round({literal(budget_ratio)} * sum(fsus))), {min_count} * count(*))"
    sector_aggs = (
        "count(*) AS rivals",
        "sum(spread) AS sector_spread",
        f"{budget_sql} AS budget",
    )
    lower_bound = f"greatest(floor(spread / sector_spread * (budget - {min_count} * rivals)) - 1, {min_count})"
    upper_bound = "ceil(spread / sector_spread * (budget + rivals)) + 1"
    # A stratum's first candidate row covers its guaranteed lower bound; each later row adds one FSU.
    candidates = (
        eligible_strata.join(
            prepare_lookup(
                eligible_strata.groupBy("sector").agg(*map(F.expr, sector_aggs))
            ),
            "sector",
        )
        .selectExpr(
            "*",
            f"posexplode(sequence({lower_bound}, greatest({upper_bound}, {min_count}))) AS (claim, n)",
        )
        .selectExpr(
            "*",
            "IF(claim = 0, n, 1) AS cost",
            "IF(claim = 0, DOUBLE('-inf'), -spread * spread / n / (n - 1)) AS variance_change",
        )
    )
    allocations = (
        with_running_totals(
            candidates, ["sector"], ["variance_change", "state", "stratum"], ["cost"]
        )
        .filter("cost_before + cost <= budget")
        .groupBy(*STRATUM_KEY)
        .agg(F.max("n").alias("granted"))
    )
    return strata.join(allocations, list(STRATUM_KEY), "left").selectExpr(
        *strata.columns,
        "ifnull(granted, fsus) AS proposed_fsus",
        "spread * spread / fsus AS variance",
        "spread * spread / ifnull(granted, fsus) AS proposed_variance",
    )
