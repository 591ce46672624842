"""Jobs that correct the survey levels using late-arriving revisions or cleaning rules."""

import logging
from collections.abc import Iterable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthledger.method import STANDARD, Method
from hearthledger.operators import quantities, repairs, vintages
from hearthledger.operators.capping import cap_and_classify
from hearthledger.operators.grouping import union_tables
from hearthledger.operators.history import build_line_history, get_lines_as_of
from hearthledger.operators.joins import join_household_details
from hearthledger.operators.revisions import (
    apply_latest_revisions,
    compute_quintile_transitions,
    get_latest_revisions,
)
from hearthledger.parallel import run_together
from hearthledger.schema import (
    FOOD,
    HOUSEHOLDS,
    KEY,
    LEVEL_TABLES,
    MASTER_TYPES,
    SPEND,
    VISITS,
)
from hearthledger.sources.mart_files import HOUSEHOLD_MART
from hearthledger.sources.releases import ReleaseStore
from hearthledger.sources.scratch import collect_small, materialize, scratch_scope
from hearthledger.sources.tables import read_level, read_table
from hearthledger.survey import Survey, filter_by_sector

log = logging.getLogger(__name__)

HISTORY = "spend_line_history"
CLEAN_FOOD = "clean_food"


@scratch_scope()
def apply_spend_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the full revision log to the spend lines and publish the result.

    Applying the log is idempotent, and an interrupted run leaves the previous table current.
    """
    revised_df = apply_latest_revisions(
        read_level(spark, data_dir, SPEND),
        _materialize_latest_revisions(spark, data_dir),
    )
    return ReleaseStore(spark, out_dir).replace(LEVEL_TABLES[SPEND], revised_df)


@scratch_scope()
def spend_line_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the full version history of the spend lines so earlier results can be reproduced.

    `spend_as_of` reads the published table, which retains all of the level's columns. Applying the
    revision log is idempotent.
    """
    revisions = read_table(spark, data_dir, "spend_revisions")
    history = build_line_history(read_level(spark, data_dir, SPEND), revisions)
    published_df = ReleaseStore(spark, out_dir).replace(HISTORY, history)
    return published_df.drop("survey_name", "year", "level")


def spend_as_of(spark: SparkSession, history_dir: str, time: datetime) -> DataFrame:
    """Return the spend lines as of `time` from a `spend_line_history` output directory."""
    return get_lines_as_of(read_table(spark, history_dir, HISTORY), time)


def mpce_vintages(
    spark: SparkSession,
    data_dir: str,
    method: Method = STANDARD,
    days: Iterable[date] | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Track each sector's weighted MPCE across revisions to show when the estimate stabilises.

    Returns the estimate as delivered and as of the end of each date in `days`, which defaults to
    the last day of each month with a revision. If `history_dir` points to `spend_line_history`
    output, the history is read from there instead of being rebuilt from the revision log.
    """
    survey = Survey.open(spark, data_dir, method)
    read_revisions = partial(read_table, spark, data_dir, "spend_revisions")
    days = (
        vintages.get_revision_month_ends(read_revisions())
        if days is None
        else sorted(set(days))
    )
    if history_dir:
        history = filter_by_sector(read_table(spark, history_dir, HISTORY), method)
    else:
        history = build_line_history(
            survey.spend, filter_by_sector(read_revisions(), method)
        )
    versions = vintages.build_household_versions(
        history, survey.households, survey.visits, days, method.recall
    )
    materialized_df = materialize(versions.drop(*(set(KEY) - {"sector"})))
    return vintages.compute_sector_vintages(
        materialized_df, days, method.cap_percentiles
    )


def revision_impact(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Preview how the logged revisions would move households between quintiles."""
    survey = Survey.open(spark, data_dir, method)
    latest_revisions = _materialize_latest_revisions(spark, data_dir)
    original_df = survey.stored_master(*KEY, "final_weight")
    revised_df = materialize(
        survey.revised_master(original_df, latest_revisions, latest_revisions)
    )
    cap_percentiles = method.cap_percentiles
    num_classes = method.classes
    return compute_quintile_transitions(
        *(
            cap_and_classify(df, cap_percentiles, num_classes)
            for df in (original_df, revised_df)
        )
    )


@scratch_scope()
def repair_and_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    method: Method = STANDARD,
) -> DataFrame:
    """Fix malformed codes and incorrect household keys, deduplicate, and rebuild the household mart.

    A single release contains the three repaired levels (so other jobs can run on `out_dir`), the
    mart, `repairs` (changed and removed row counts per level) and the returned
    `repaired_households` (each household's MPCE before and after repair). The source levels are
    not modified.
    """
    survey = Survey.open(spark, data_dir, method)
    repair_plans = {
        HOUSEHOLDS: repairs.repair_household_list(survey.households, survey.spend),
        SPEND: repairs.repair_codes(survey.spend),
        VISITS: repairs.repair_codes(survey.visits),
    }
    repaired_levels = run_together(
        spark, {level: partial(materialize, df) for level, df in repair_plans.items()}
    )
    sum_exprs = [
        f"coalesce(sum({name}), 0) AS {name}" for name in repairs.REPAIR_COUNTERS
    ]
    report = union_tables(
        df.selectExpr(f"{level} AS level", *sum_exprs)
        for level, df in repaired_levels.items()
    )
    original_df = survey.mart(*KEY).selectExpr(*KEY, "mpce AS mpce_before").distinct()
    relinked_flags = repaired_levels[HOUSEHOLDS].selectExpr(
        *KEY, "changed > 0 AS relinked"
    )

    with ReleaseStore(spark, out_dir).release() as draft:
        tables = {
            LEVEL_TABLES[level]: df.drop(*repairs.REPAIR_COUNTERS)
            for level, df in repaired_levels.items()
        }
        repaired_survey = Survey(*draft.write_all(tables).values(), method)
        for level, changed_count, removed_count in collect_small(
            draft.write("repairs", report)
        ):
            action = "relinked" if level == HOUSEHOLDS else "recoded"
            log.info(
                "Level %d: %d rows %s, %d repeats removed",
                level,
                changed_count,
                action,
                removed_count,
            )
        mart = draft.write(HOUSEHOLD_MART, repaired_survey.mart(*MASTER_TYPES))
        repaired_df = mart.select(
            *KEY, "final_weight", "household_size", "mpce", "mpce_quintile"
        )
        return draft.write(
            "repaired_households",
            join_household_details(
                join_household_details(repaired_df, relinked_flags), original_df
            ),
        )


@scratch_scope()
def clean_food_quantities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: quantities.QuantityRules = quantities.QuantityRules(),
) -> DataFrame:
    """Use local prices to correct food quantities entered in grams and impute missing ones.

    Publishes the full level as `clean_food` with the cleaning results added, and logs the row count
    per action. The source level and its reported quantities are not modified.
    """
    cleaned_df = quantities.clean_quantities(read_level(spark, data_dir, FOOD), rules)
    published_df = ReleaseStore(spark, out_dir).replace(CLEAN_FOOD, cleaned_df)
    for action, row_count in sorted(
        collect_small(published_df.groupBy("action").count())
    ):
        log.info("Food quantities %s: %d", action, row_count)
    reported_exprs = (
        f"{quantities.VALUE} AS value",
        f"{quantities.QUANTITY} AS reported_quantity",
    )
    result_cols = ("price_area", "local_price", "action", "clean_quantity")
    return published_df.selectExpr(*KEY, "item_code", *reported_exprs, *result_cols)


def _materialize_latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        get_latest_revisions(read_table(spark, data_dir, "spend_revisions"))
    )
