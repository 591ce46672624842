"""Raking: redistributing the weight of dropped households across the remaining ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.operators.expenditure import IS_COMPLETE
from hearthledger.operators.fitting import Factor, fit_factors
from hearthledger.schema import KEY

Margins = Sequence[Sequence[str]]

MARGINS = (("state",), ("panel",), ("sector", "second_stage_stratum_no"))


def rake(
    listing_df: DataFrame, margins: Margins = MARGINS, sweeps: int = 20
) -> DataFrame:
    """Return complete households with a `raked_weight` calibrated to the listing's marginal totals.

    Uses iterative proportional fitting. Households with the same values on all margins get the same
    factor, so fitting runs on cell totals. A cell without complete households has no weight to
    adjust, but still counts towards the targets.
    """
    cell_cols = list(dict.fromkeys(name for margin in margins for name in margin))
    weighted_df = listing_df.filter("final_weight > 0")
    cell_totals_df = weighted_df.groupBy(*cell_cols).agg(
        F.sum("final_weight").alias("listed"),
        F.expr(f"sum(final_weight) FILTER (WHERE {IS_COMPLETE}) AS kept"),
    )
    factor_cols = [f"factor_{i}" for i in range(len(margins))]
    factors = [
        Factor(
            factor_cols[i],
            margin,
            "listed",
            " * ".join(["kept", *factor_cols[:i], *factor_cols[i + 1 :]]),
        )
        for i, margin in enumerate(margins)
    ]
    return (
        weighted_df.filter(IS_COMPLETE)
        .join(fit_factors(cell_totals_df, factors, sweeps), cell_cols)
        .selectExpr(
            *KEY,
            "final_weight",
            f"final_weight * {' * '.join(factor_cols)} AS raked_weight",
        )
    )
