"""Incrementally refresh the household mart from a stream of spend line revisions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthledger.method import STANDARD, Method
from hearthledger.operators.capping import cap_and_classify
from hearthledger.operators.revisions import (
    get_effective_revisions,
    get_latest_revisions,
)
from hearthledger.parallel import run_together
from hearthledger.schema import MASTER_TYPES, to_ddl
from hearthledger.sources.mart_files import HOUSEHOLD_MART
from hearthledger.sources.releases import ReleaseStore, Release
from hearthledger.sources.scratch import materialize, new_scratch_path, scratch_scope
from hearthledger.sources.tables import stream_table
from hearthledger.streaming.keyed_table import (
    household_bucket_expr,
    get_affected_partitions,
    read_parts,
    write_parts,
)
from hearthledger.streaming.runner import get_unique_batch_id, await_and_stop, start
from hearthledger.survey import Survey

# State tables stored with the mart: households before capping, and each line's latest revision.
UNCAPPED = "uncapped_households"
WINNERS = "winning_revisions"


class MartRefresher:
    """Applies batches of revisions to a published mart, with the same result as a full rebuild.

    The unrevised levels, latest revisions and household totals share the same bucketing by
    household key. A batch reads only the affected buckets and rewrites only their latest revisions
    and totals. Caps and quintile boundaries can change for any household, so the last step caps and
    classifies all totals again. Everything is committed in one release along with the batch ID, so
    a batch replayed after a restart is detected and skipped.
    """

    def __init__(
        self, survey: Survey, out_dir: str, buckets: int | None = None
    ) -> None:
        self.spark = survey.spend.sparkSession
        self.survey = survey
        self.publication = ReleaseStore(self.spark, out_dir)
        self._bucket = household_bucket_expr(self.spark, buckets)
        self._levels = {
            "listed": survey.households,
            "spend": survey.spend,
            "visits": survey.visits,
        }

    @scratch_scope()
    def publish_initial_mart(self) -> None:
        """Write the bucketed tables and publish the unrevised mart, unless already initialized."""
        current_release = self.publication.current()
        if current_release and "mart_bucket" in current_release.notes:
            return
        with self.publication.release(carry_over=True) as draft:
            draft.notes["mart_bucket"] = bucket_expr = self._bucket
            tables = self._levels | {UNCAPPED: self.survey.master()}
            write = partial(write_parts, draft, partition=bucket_expr)
            run_together(
                self.spark,
                {name: partial(write, name, tables[name]) for name in tables},
            )
            self._write_mart(draft)

    @scratch_scope()
    def apply(self, revisions_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of revisions and publish the updated mart."""
        unique_batch_id = get_unique_batch_id(revisions_df, batch_id)
        if unique_batch_id == self.publication.current().notes.get("mart_batch"):
            return
        with self.publication.release(carry_over=True) as draft:
            updates_df = materialize(get_effective_revisions(revisions_df))
            bucket_expr = draft.notes["mart_bucket"]
            affected_parts = get_affected_partitions(updates_df, bucket_expr)
            read = partial(read_parts, self.spark, draft, parts=affected_parts)
            combined_df = read(WINNERS, updates_df.schema).union(updates_df)
            write_parts(
                draft,
                WINNERS,
                get_latest_revisions(combined_df),
                bucket_expr,
                affected_parts,
            )

            levels = (read(name, df.schema) for name, df in self._levels.items())
            master_df = Survey(*levels, self.survey.method).revised_master(
                read(UNCAPPED, to_ddl(MASTER_TYPES)),
                updates_df,
                read(WINNERS, updates_df.schema),
            )
            write_parts(draft, UNCAPPED, master_df, bucket_expr, affected_parts)
            self._write_mart(draft)
            draft.notes["mart_batch"] = unique_batch_id

    def _write_mart(self, draft: Release) -> None:
        method = self.survey.method
        master_df = read_parts(self.spark, draft, UNCAPPED, to_ddl(MASTER_TYPES))
        mart_df = cap_and_classify(master_df, method.cap_percentiles, method.classes)
        draft.write(HOUSEHOLD_MART, mart_df)


def start_mart_refresh(
    revisions_df: DataFrame,
    survey: Survey,
    out_dir: str,
    interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Publish the initial household mart and start a query that refreshes it after each batch."""
    refresher = MartRefresher(survey, out_dir, buckets)
    refresher.publish_initial_mart()
    return start(
        revisions_df.writeStream.foreachBatch(refresher.apply),
        out_dir,
        "mart",
        interval,
    )


def stream_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    method: Method = STANDARD,
) -> DataFrame:
    """Apply the revision log to the household mart as a stream, and return the current mart.

    The result always matches a full rebuild: a late-arriving edit never overwrites a newer one.
    """
    out_dir = out_dir or new_scratch_path(spark, "mart")
    revisions_df = stream_table(spark, data_dir, "spend_revisions")
    await_and_stop(
        start_mart_refresh(revisions_df, Survey.open(spark, data_dir, method), out_dir)
    )
    return ReleaseStore(spark, out_dir).current().read(HOUSEHOLD_MART)
