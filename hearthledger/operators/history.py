"""Version history of spend lines with validity intervals (SCD Type 2)."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.operators.grouping import union_tables
from hearthledger.operators.joins import null_safe_join
from hearthledger.operators.ordered import with_successor
from hearthledger.operators.revisions import get_effective_revisions
from hearthledger.schema import LINE_KEY, SPEND_TYPES

EDIT_ORDER = ("edited_at", "revision_id")


def build_line_history(spend: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the original rows and every upsert, with `valid_from`, `valid_to` and `closed_by`.

    A version is valid from its edit time until the line's next upsert or delete; a null bound is
    open-ended. Redelivered revisions are deduplicated, and arrival order does not matter.
    """
    edits = with_successor(
        get_effective_revisions(revisions).distinct(), LINE_KEY, EDIT_ORDER
    )
    first_edits = edits.groupBy(*LINE_KEY).agg(
        F.min(F.struct(*EDIT_ORDER)).alias("successor")
    )
    originals = null_safe_join(spend, first_edits.hint("merge"), LINE_KEY, "left")
    return union_tables([originals, edits.filter("change_type = 'upsert'")]).selectExpr(
        *SPEND_TYPES,
        "revision_id",
        "edited_at AS valid_from",
        "successor.edited_at AS valid_to",
        "successor.revision_id AS closed_by",
    )


def get_lines_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the spend level at `as_of`, including edits made at that exact time."""
    has_begun = F.isnull("valid_from") | (F.col("valid_from") <= as_of)
    has_not_ended = F.isnull("valid_to") | (F.col("valid_to") > as_of)
    return history.filter(has_begun & has_not_ended).select(*SPEND_TYPES, "revision_id")
