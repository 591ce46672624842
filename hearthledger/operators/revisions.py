"""Late-arriving corrections to spend lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import sum_or_zero, weighted_mean
from hearthledger.operators.grouping import union_tables
from hearthledger.operators.joins import null_safe_join
from hearthledger.operators.screening import screen
from hearthledger.schema import KEY, LINE_KEY, SPEND_TYPES

REVISION_COLUMNS = ("revision_id", "change_type", "edited_at", *SPEND_TYPES)


def get_effective_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the log's upserts and deletes, keeping only the columns that affect the data."""
    return revisions_df.filter("change_type IN ('upsert', 'delete')").selectExpr(
        *REVISION_COLUMNS
    )


def get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return each line's latest revision by `edited_at`, then `revision_id`, not by arrival order.

    Deletes are kept as tombstones, so the result can be merged with a later part of the log. Spark
    keeps one row per line in each task before the shuffle, however often a line was edited.
    """
    window = Window.partitionBy(*LINE_KEY).orderBy(
        F.desc("edited_at"), F.desc("revision_id")
    )
    ranked_df = get_effective_revisions(revisions_df).withColumn(
        "place", F.row_number().over(window)
    )
    return ranked_df.filter("place = 1").drop("place")


def apply_latest_revisions(
    spend_df: DataFrame, latest_revisions_df: DataFrame
) -> DataFrame:
    """Apply the latest revisions to the spend lines, tagging each with its `revision_id`, if any.

    An upsert replaces all rows for its line key with one row, and a delete removes them. Only lines
    that may match a revision are shuffled. Both inputs are read more than once.
    """
    revised_keys_df = latest_revisions_df.selectExpr(*LINE_KEY)
    candidates_df, unchanged_df = screen(spend_df, revised_keys_df, LINE_KEY)
    false_positives_df = null_safe_join(
        candidates_df, revised_keys_df.hint("merge"), LINE_KEY, "left_anti"
    )
    upserts_df = latest_revisions_df.filter("change_type = 'upsert'")
    return union_tables([unchanged_df, false_positives_df, upserts_df]).selectExpr(
        *SPEND_TYPES, "revision_id"
    )


def compute_quintile_transitions(
    before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Compute quintile transitions per sector between two versions of the household mart.

    Added households have a null `quintile_before`, and removed ones a null `quintile_after`.
    """
    combined_df = union_tables(
        mart_df.selectExpr(
            *KEY,
            f"mpce_quintile AS quintile_{suffix}",
            f"mpce AS mpce_{suffix}",
            f"final_weight AS weight_{suffix}",
        )
        for suffix, mart_df in {"before": before_df, "after": after_df}.items()
    )
    return (
        combined_df.groupBy(*KEY)
        .agg(
            F.max("quintile_before").alias("quintile_before"),
            F.max("quintile_after").alias("quintile_after"),
            F.expr("max(mpce_after) - max(mpce_before) AS change"),
            F.expr("greatest(count(mpce_before), count(mpce_after)) AS listings"),
            F.expr("coalesce(sum(weight_before), sum(weight_after)) AS weight"),
        )
        .groupBy("sector", "quintile_before", "quintile_after")
        .agg(
            F.sum("listings").alias("households"),
            sum_or_zero("weight").alias("households_represented"),
            weighted_mean("change", "weight").alias("mean_mpce_change"),
        )
    )
