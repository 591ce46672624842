"""Nearest-neighbour imputation of a missing durables visit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.sql_text import literal
from hearthledger.operators.expenditure import Measures
from hearthledger.operators.ordered import with_nearest_marked_values
from hearthledger.schema import KEY
from hearthledger.sources.scratch import materialize

DONOR_POOL_KEY = ("sector", "state")


def donor_measure() -> Measures:
    """Return the `is_donor` measure: whether a household's durables visit recorded any value."""
    return {
        "is_donor": F.expr("count_if(visit_no = 3 AND value_in_rs IS NOT NULL) > 0")
    }


def impute_durables(households: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Add imputed durables spend to the MPCE of each distinct household missing the visit.

    Donors come from the same sector and state and are nearest in per-capita food spend; all within
    `tolerance` of the minimum distance are averaged. Sorting finds the nearest donor on each side,
    and binning by the tolerance finds ties, which avoids a cross join of recipients and donors.
    """
    with_food_spend = households.withColumn("food", F.expr("e1 / household_size"))
    spend_groups = with_food_spend.groupBy(*DONOR_POOL_KEY, "food").agg(
        F.expr("bool_or(NOT is_donor) AS has_recipient"),
        F.count_if("is_donor").alias("donors"),
        F.expr("sum(e3 / p3) FILTER (WHERE is_donor) AS durables"),
    )

    def bin_sql(value: str) -> str:
        return f"rint({value} / {literal(2 * tolerance)})"

    neighbour_bins = (bin_sql("mark_below"), bin_sql("mark_above"))
    search_bins = (
        f"{neighbour_bin} + {offset}"
        for neighbour_bin in neighbour_bins
        for offset in (-1, 0, 1)
    )
    binned_recipients = (
        with_nearest_marked_values(spend_groups, DONOR_POOL_KEY, "food", "donors > 0")
        .filter("has_recipient")
        .selectExpr(
            *DONOR_POOL_KEY,
            "food",
            f"least(food - mark_below, mark_above - food) + {literal(tolerance)} AS radius",
            f"explode(array_distinct(array({', '.join(search_bins)}))) AS cell",
        )
    )
    binned_donors = spend_groups.filter("donors > 0").selectExpr(
        *DONOR_POOL_KEY,
        f"{bin_sql('food')} AS cell",
        "food AS donor_food",
        "donors",
        "durables",
    )
    matches = (
        binned_recipients.join(binned_donors, [*DONOR_POOL_KEY, "cell"])
        .filter("abs(donor_food - food) <= radius")
        .groupBy(*DONOR_POOL_KEY, "food")
        .agg(
            F.sum("donors").alias("donors"),
            F.expr("sum(durables) / sum(donors) AS durables_per_head"),
        )
    )
    # Materialize the matches so AQE can handle skew when many recipients have the same food spend.
    return (
        with_food_spend.filter("NOT is_donor")
        .join(materialize(matches), [*DONOR_POOL_KEY, "food"], "left")
        .selectExpr(
            *KEY,
            "coalesce(donors, 0) AS nearest_donors",
            "durables_per_head",
            "mpce",
            "mpce + coalesce(durables_per_head, 0) AS imputed_mpce",
        )
    )
