"""Data-quality logging. These checks emit warnings and never fail a job."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.keys import key_hash
from hearthledger.method import QUESTIONNAIRES
from hearthledger.operators import audits
from hearthledger.operators.expenditure import IS_COMPLETE, household_master
from hearthledger.parallel import run_together
from hearthledger.schema import KEY, SHORT_KEY
from hearthledger.sources.scratch import collect_small
from hearthledger.survey import Survey

log = logging.getLogger(__name__)


def log_level_stats(level_stats: Iterable[Mapping]) -> None:
    """Log each level's row count, column count and multiplier statistics."""
    for stats in sorted(level_stats, key=lambda stats: stats["level"]):
        log.info(
            "Level %(level)d: %(row_count)d rows, %(column_count)d columns; multiplier is "
            "%(multiplier_type)s with %(null_multipliers)d nulls, "
            "from %(min_multiplier)s to %(max_multiplier)s",
            stats,
        )


def warn_on_missing_sizes(visits: DataFrame) -> None:
    """Warn if a questionnaire has no household sizes, which would drop every household."""
    visits_with_size = visits.filter("household_size IS NOT NULL")
    count_exprs = (
        F.count_if(F.col("questionnaire_no") == code)
        for code in QUESTIONNAIRES.values()
    )
    for code, count in zip(
        QUESTIONNAIRES.values(), visits_with_size.agg(*count_exprs).first()
    ):
        if not count:
            log.warning("No household has a size for questionnaire %s", code)


def warn_on_join_issues(
    rows_before: int, rows_after: int, duplicate_key_count: int
) -> None:
    if rows_before != rows_after:
        log.warning(
            "Attaching expenditure turned %d rows into %d", rows_before, rows_after
        )
    if duplicate_key_count:
        log.warning("%d households are listed more than once", duplicate_key_count)


def log_benchmark_gaps(gaps: DataFrame) -> None:
    """Log the results of `audits.compare_to_benchmarks`, warning on those outside the tolerance."""
    for row in collect_small(gaps):
        label = f"Sector {row.sector}, {row.stage}"
        if row.gap_pct is None:
            log.warning("%s: no estimate to compare with the benchmark", label)
            continue
        log.log(
            logging.INFO if row.within_tolerance else logging.WARNING,
            "%s: weighted MPCE %.2f is %.1f%% off the benchmark %.0f",
            *(label, row.weighted_mpce, row.gap_pct, row.benchmark),
        )


def log_capped_counts(capped_df: DataFrame) -> None:
    """Log the number and percentage of households whose MPCE was capped."""
    capped_count, row_count = capped_df.selectExpr(
        "count_if(winsor_scale_factor < 1)", "count(*)"
    ).first()
    log.info(
        "Capped %d of %d households (%.2f%%)",
        capped_count,
        row_count,
        100 * capped_count / (row_count or 1),
    )


def log_listing_quality(
    survey: Survey, listing: DataFrame, source_row_count: int | None = None
) -> None:
    """Log duplicate households, dropped households and benchmark gaps for a materialized listing.

    `source_row_count` is the row count of `survey.households`, if already known.
    """
    stages = {"uncapped": household_master(listing)}
    key_counts = listing.groupBy(*SHORT_KEY, key_hash(KEY)).count()
    results = run_together(
        listing.sparkSession,
        {
            "listed": lambda: (
                survey.households.count()
                if source_row_count is None
                else source_row_count
            ),
            "repeated": key_counts.filter("count > 1").count,
            "counts": listing.selectExpr("count(*)", f"count_if({IS_COMPLETE})").first,
            "gaps": lambda: log_benchmark_gaps(
                audits.compare_to_benchmarks(stages, survey.method)
            ),
        },
    )
    row_count, complete_count = results["counts"]
    warn_on_join_issues(results["listed"], row_count, results["repeated"])
    severity = logging.WARNING if complete_count < row_count else logging.INFO
    log.log(
        severity,
        "Dropped %d of %d listed households as incomplete",
        row_count - complete_count,
        row_count,
    )
    if not complete_count:
        warn_on_missing_sizes(survey.visits)
