"""Point-in-time headline figures, computed in a single pass over the spend line history.

A vintage is a snapshot of the spend lines at the end of a UTC day; vintage 0 is the delivery before
any correction. Instead of rebuilding the households for each vintage, lines are summed per
household and validity interval, and MPCE is computed only at vintages where it may change. Sums
never use subtraction, so a large entry error leaves no floating-point residue once corrected.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import (
    alias_columns,
    stable_sum,
    sum_or_zero,
    weighted_mean,
)
from hearthledger.functions.spend import visit_no
from hearthledger.method import QUESTIONNAIRES, CapPercentiles, RecallRules
from hearthledger.operators import expenditure
from hearthledger.operators.capping import compute_group_caps
from hearthledger.operators.grouping import union_tables
from hearthledger.operators.revisions import get_effective_revisions
from hearthledger.schema import KEY
from hearthledger.sources.scratch import collect_small

MICROS_PER_DAY = 86_400_000_000


def get_revision_month_ends(revisions_df: DataFrame) -> list[date]:
    """Return the last day of each month in which a line was edited, in ascending order."""
    month_ends_df = (
        get_effective_revisions(revisions_df)
        .select(F.last_day(_utc_day("edited_at")))
        .distinct()
    )
    return sorted(day for (day,) in collect_small(month_ends_df.dropna()))


def build_household_versions(
    history_df: DataFrame,
    households_df: DataFrame,
    visits_df: DataFrame,
    as_of_dates: Sequence[date],
    rules: RecallRules,
) -> DataFrame:
    """Return `listings`, `weight` and uncapped `mpce` for every version of each complete household.

    A row is valid from `first_vintage` to `last_vintage`, and vintage n ends on the nth of the
    ascending `as_of_dates`. A household has no row for vintages in which it has no spend lines.
    """
    active_periods_sql = (
        "filter(periods, p -> p.opened <= first_vintage AND first_vintage < p.closed)"
    )
    spend_cols = {
        f"e{visit}": F.expr(
            f"aggregate(held.e{visit}, 0D, (spend, part) -> spend + part)"
        )
        for visit in QUESTIONNAIRES
    }
    return (
        _build_household_periods(
            history_df, households_df, visits_df, as_of_dates, rules
        )
        .withColumn(
            "changes", F.expr("sort_array(array_union(periods.opened, periods.closed))")
        )
        .selectExpr("*", "posexplode(changes) AS (place, first_vintage)")
        .withColumn("held", F.expr(active_periods_sql))
        .withColumns(spend_cols)
        .withColumn("total_monthly_expenditure", expenditure.rescaled_total())
        .filter(f"size(held) > 0 AND {expenditure.IS_COMPLETE}")
        .selectExpr(
            *KEY,
            "first_vintage",
            "get(changes, place + 1) - 1 AS last_vintage",
            "listings",
            "weight",
            f"{expenditure.MPCE} AS mpce",
        )
    )


def compute_sector_vintages(
    versions_df: DataFrame, as_of_dates: Sequence[date], percentiles: CapPercentiles
) -> DataFrame:
    """Compute weighted MPCE per sector and vintage, recomputing the cap for each vintage.

    `change_pct` is relative to the previous vintage, and `gap_to_latest_pct` to the latest one.
    `versions_df` is read several times, so it should be materialized. Its rows are exploded per
    vintage only as input to an aggregation.
    """
    group_cols = ["vintage", "sector"]
    exploded_df = versions_df.withColumn(
        "vintage", F.explode(F.sequence("first_vintage", "last_vintage"))
    )
    metrics = {
        "households": F.sum("listings"),
        "revised_households": sum_or_zero(
            "IF(vintage > 0 AND vintage = first_vintage, listings, 0)"
        ),
        "cap": F.max("cap"),
        "uncapped_mpce": weighted_mean("mpce", "weight"),
        "weighted_mpce": weighted_mean("least(mpce, cap)", "weight"),
    }

    def compute_pct_diff(baseline: str, window_frame: str = "") -> Column:
        baseline_sql = f"max({baseline}) OVER (PARTITION BY sector {window_frame})"
        return F.expr(f"100 * (try_divide(weighted_mpce, {baseline_sql}) - 1)")

    previous_vintage_frame = (
        "ORDER BY vintage RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return (
        exploded_df.join(
            compute_group_caps(exploded_df, group_cols, percentiles), group_cols
        )
        .groupBy(*group_cols)
        .agg(*alias_columns(metrics))
        .select(
            "vintage",
            F.get(_date_array(as_of_dates), F.col("vintage") - 1).alias("as_of"),
            "sector",
            *metrics,
            compute_pct_diff("weighted_mpce", previous_vintage_frame).alias(
                "change_pct"
            ),
            compute_pct_diff(
                f"IF(vintage = {len(as_of_dates)}, weighted_mpce, NULL)"
            ).alias("gap_to_latest_pct"),
        )
    )


def _build_household_periods(
    history_df: DataFrame,
    households_df: DataFrame,
    visits_df: DataFrame,
    as_of_dates: Sequence[date],
    rules: RecallRules,
) -> DataFrame:
    """Aggregate each listed household's size per visit and its spend per validity interval.

    The length of `periods` is bounded by the number of dates, regardless of how many lines and
    edits a household has.
    """
    lines_df = expenditure.with_monthly_value(history_df, rules).withColumns(
        {
            "opened": _first_vintage("valid_from", as_of_dates, open_end=0),
            "closed": _first_vintage(
                "valid_to", as_of_dates, open_end=len(as_of_dates) + 1
            ),
        }
    )
    listing_df = expenditure.with_final_weight(households_df).selectExpr(
        *KEY, "final_weight", "1 AS row"
    )
    combined_df = union_tables(
        [lines_df, visits_df.withColumn("is_spend", F.lit(False)), listing_df]
    )
    spend_aggs = {}
    household_aggs = {"listings": F.sum("row"), "weight": F.sum("final_weight")}
    for visit in QUESTIONNAIRES:
        spend_aggs[f"e{visit}"] = stable_sum(
            f"IF(visit_no = {visit}, coalesce(monthly_value, 0), 0)"
        )
        household_aggs[f"p{visit}"] = expenditure.visit_mean(visit, "household_size")
    period = F.when(
        F.col("opened") < F.col("closed"), F.struct("opened", "closed", *spend_aggs)
    )
    return (
        combined_df.withColumn("visit_no", visit_no())
        .groupBy(*KEY, "opened", "closed")
        .agg(*alias_columns(spend_aggs | household_aggs))
        .groupBy(*KEY)
        .agg(
            F.sort_array(F.collect_list(period)).alias("periods"),
            *(F.max(name).alias(name) for name in household_aggs),
        )
        .filter("listings > 0")
    )


def _first_vintage(
    timestamp_col: str, as_of_dates: Sequence[date], open_end: int
) -> Column:
    """Return the first vintage that includes an edit at `timestamp_col`, or `open_end` if null."""
    earlier_dates = F.filter(
        _date_array(as_of_dates), lambda day: day < _utc_day(timestamp_col)
    )
    return F.when(F.isnull(timestamp_col), open_end).otherwise(
        F.size(earlier_dates) + 1
    )


def _date_array(dates: Sequence[date]) -> Column:
    return F.lit([day.isoformat() for day in dates]).cast("array<date>")


def _utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    midnight_micros = f"unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {MICROS_PER_DAY})"
    return F.expr(f"date_from_unix_date(int(({midnight_micros}) DIV {MICROS_PER_DAY}))")
