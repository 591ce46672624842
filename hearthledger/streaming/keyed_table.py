"""Published tables that are partitioned so a batch rewrites only the partitions it affects."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthledger.operators.joins import null_safe_join
from hearthledger.schema import KEY
from hearthledger.sources.files import Location, without_globs
from hearthledger.sources.releases import ReleaseStore, Release
from hearthledger.sources.scratch import (
    collect_small,
    create_local_df,
    materialize,
    scratch_scope,
)

MIN_BUCKETS = 16


def household_bucket_expr(spark: SparkSession, buckets: int | None = None) -> str:
    """Return SQL that hashes household keys into buckets, by default one per shuffle partition."""
    buckets = buckets or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), MIN_BUCKETS
    )
    return f"pmod(xxhash64({', '.join(KEY)}), {buckets})"


def get_affected_partitions(rows: DataFrame, partition: str) -> list[int]:
    return [part for (part,) in collect_small(rows.selectExpr(partition).distinct())]


def read_parts(
    spark: SparkSession,
    release: Release | None,
    name: str,
    schema: StructType | str,
    parts: Collection[int] | None = None,
) -> DataFrame:
    """Read some or all partitions of a table, returning an empty DataFrame if none exist yet."""
    entries = set(release.parts(name)) if release else set()
    if parts is not None:
        entries &= {f"{name}/part={part}" for part in parts}
    if not entries:
        return create_local_df(spark, [], schema)
    paths = (without_globs(release.path(entry)) for entry in sorted(entries))
    return spark.read.schema(schema).parquet(*paths)


def write_parts(
    draft: Release,
    name: str,
    rows: DataFrame,
    partition: str,
    replaced: Collection[int] = (),
) -> None:
    """Write rows partitioned by the `partition` SQL, superseding the `replaced` partitions."""
    table_dir = f"{draft.root}/{draft.folder}/{name}"
    partitioned_df = rows.withColumn("part", F.expr(partition)).hint(
        "rebalance", "part"
    )
    partitioned_df.write.partitionBy("part").parquet(table_dir)
    for part in replaced:
        draft.tables.pop(f"{name}/part={part}", None)
    for partition_dir in Location(draft.spark, table_dir).folder_names():
        draft.add(f"{name}/{partition_dir}")


class KeyedTable:
    """A table with one current row per key, used as an upsert sink for an update-mode stream.

    `partition` is a SQL expression mapping the key to a partition number. An existing table keeps
    its original expression. Upserts are idempotent, so replaying a batch after a restart is safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        name: str,
        key: Sequence[str],
        partition: str,
    ) -> None:
        self.spark = spark
        self.publication = ReleaseStore(spark, out_dir)
        self.name = name
        self.key = key
        self.partition = partition

    def read(self, schema: StructType) -> DataFrame:
        """Return the current rows, or an empty DataFrame if no batch has been written yet."""
        return read_parts(self.spark, self.publication.current(), self.name, schema)

    @scratch_scope()
    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch by key and publish the affected partitions."""
        updates_df = materialize(updates_df)
        if updates_df.isEmpty():
            return
        with self.publication.release(carry_over=True) as draft:
            partition = draft.notes.setdefault(f"{self.name}_partition", self.partition)
            parts = get_affected_partitions(updates_df, partition)
            target_df = read_parts(
                self.spark, draft, self.name, updates_df.schema, parts
            )
            unchanged_df = null_safe_join(
                target_df, updates_df.hint("merge"), self.key, "left_anti"
            )
            write_parts(
                draft, self.name, unchanged_df.unionByName(updates_df), partition, parts
            )
            draft.notes[f"{self.name}_batch"] = batch_id
