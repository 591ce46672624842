"""Point-in-time filtering of captured URLs against blocklists and allowlists.

Each list is a change log. An entry is valid until the next one for its pattern, which turns the log
into validity intervals. Each capture looks up its host suffixes and path prefixes. Lookups and
intervals are then matched with an as-of join: both are sorted into one timeline per pattern, which
is range-partitioned into equal slices. This avoids row explosion, as well as skew from hot hosts or
long histories. Only built-in Spark functions are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.llm.frames import salted_join
from hearthledger.operators.grouping import union_tables
from hearthledger.sources.scratch import materialize

# An optional scheme and userinfo, the host, an optional port, and the path up to query or fragment.
URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?)?+"
    r"(\[[0-9A-Fa-f:.]+\]|[^\s/?#:@]+)(?::\d*)?(/[^?#\s]*|(?=[?#]|\s*$))"
)
SERIES_KEY = ("list_name", "pattern")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert (list_name, pattern, action, effective_at) rows to [valid_from, valid_to) intervals.

    A pattern is a host, which also matches its subdomains, optionally followed by whole path
    segments. The action is `block`, `allow` or `remove`. `valid_to` is null for the latest entry.

    Entries with the same timestamp resolve as block > allow > remove, so duplicates are harmless.
    A null `list_name` is treated as a separate list. Entries without a valid pattern, action or
    timestamp are ignored, as are other columns.
    """
    labels, segments = _parse_url(F.col("pattern"))
    changes = (
        entries.select(
            F.col("list_name").cast("string"),
            F.when(F.size(labels) > 0, _build_pattern(labels, segments)).alias(
                "pattern"
            ),
            F.array_position(
                F.lit(["remove", "allow", "block"]), F.col("action")
            ).alias("force"),
            F.col("effective_at").cast("timestamp").alias("valid_from"),
        )
        .filter("pattern IS NOT NULL AND force > 0 AND valid_from IS NOT NULL")
        .groupBy(*SERIES_KEY, "valid_from")
        .agg(F.max("force").alias("force"))
    )
    return (
        _with_preceding_aggregate(
            changes, [F.desc("valid_from")], F.min, "valid_from", "valid_to"
        )
        .filter("force > 1")
        .selectExpr(
            *SERIES_KEY,
            "IF(force = 3, 'block', 'allow') AS action",
            "valid_from",
            "valid_to",
        )
    )


def filter_urls(
    captures: DataFrame, entries: DataFrame, key_col: str = "page_id"
) -> DataFrame:
    """Classify each capture (`key_col`, url, fetched_at) by the entries in effect at fetch time.

    Returns each row's key, `url`, `host`, `fetched_at`, `verdict` and `keep`, plus the `list_name`,
    `pattern`, `valid_from` and `valid_to` of the best matching entry. The longest host takes
    precedence, then the longest path, then block over allow, then the list name that sorts last.
    The verdict is `block`, `allow` or `unlisted`; of these, only `block` sets `keep` to false.

    A null or hostless URL is `invalid` and is not kept. A capture without a timestamp is `undated`
    and is kept. Rows with null or duplicate keys are preserved and classified by their own URL.
    Lookups are limited to the maximum host and path depth in the lists. Other columns are ignored.
    Empty lists match nothing, and empty `captures` gives an empty result. See
    `build_validity_intervals` for the format of `entries`.
    """
    depths = {
        "host_depth": F.expr(r"size(split(substring_index(pattern, '/', 1), '[.]'))"),
        "path_depth": F.expr("size(split(pattern, '/')) - 1"),
    }
    intervals = materialize(build_validity_intervals(entries).withColumns(depths))
    max_host_depth, max_path_depth = intervals.agg(*map(F.max, depths)).first()

    urls = captures.select(
        F.col(key_col).alias("key"),
        F.col("url").cast("string"),
        F.col("fetched_at").cast("timestamp"),
    )
    labels, segments = _parse_url(F.col("url"))
    capture_id = F.expr(
        "unhex(md5(to_json(struct(key, url, unix_micros(fetched_at)))))"
    )
    derived_cols = {"capture": capture_id, "labels": labels, "segments": segments}
    urls = materialize(urls.withColumns(derived_cols))
    lookups = urls.filter("size(labels) > 0 AND fetched_at IS NOT NULL").select(
        "capture",
        F.col("fetched_at").alias("time"),
        F.explode(_covering_patterns(max_host_depth or 1, max_path_depth or 0)).alias(
            "pattern"
        ),
    )
    lookups = salted_join(
        lookups, intervals.select(*SERIES_KEY).distinct(), ["pattern"], ["capture"]
    )

    interval = F.struct("valid_from", "valid_to", "action", *depths).alias("interval")
    starts = intervals.select(*SERIES_KEY, F.col("valid_from").alias("time"), interval)
    # Interval starts have a null `capture`, so they sort before lookups with the same timestamp.
    order_by = [F.col("time"), F.col("capture")]
    ranked_entry = F.struct(*depths, "action", *SERIES_KEY, "valid_from", "valid_to")
    decisions = (
        _with_preceding_aggregate(
            union_tables([starts, lookups]), order_by, F.max, "interval", "latest"
        )
        .select(*SERIES_KEY, "capture", "time", "latest.*")
        .filter(
            "capture IS NOT NULL AND valid_from <= time AND (time < valid_to) IS NOT FALSE"
        )
        .groupBy("capture")
        .agg(F.max(ranked_entry).alias("entry"))
    )
    verdict_sql = (
        "CASE WHEN size(labels) = 0 THEN 'invalid' WHEN fetched_at IS NULL THEN 'undated'"
        " ELSE ifnull(entry.action, 'unlisted') END"
    )
    return urls.join(decisions.hint("merge"), "capture", "left").select(
        F.col("key").alias(key_col),
        "url",
        F.expr("nullif(array_join(labels, '.'), '') AS host"),
        "fetched_at",
        F.expr(f"{verdict_sql} AS verdict"),
        F.expr(f"{verdict_sql} NOT IN ('block', 'invalid') AS keep"),
        *(f"entry.{name}" for name in (*SERIES_KEY, "valid_from", "valid_to")),
    )


def _with_preceding_aggregate(
    df: DataFrame,
    order_by: list[Column],
    agg_fn: Callable[[str], Column],
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Add `out_col` as the min or max of `value_col` over the preceding rows of the same series.

    The window runs within range partitions. Each is seeded with one row per series that carries
    the aggregate of the preceding partitions.
    """
    partitioned = df.repartitionByRange(*SERIES_KEY, *order_by)
    sliced = materialize(
        partitioned.withColumns({"slice": F.spark_partition_id(), "own": F.lit(True)})
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    seed_rows = (
        sliced.groupBy(*SERIES_KEY, "slice")
        .agg(agg_fn(value_col).alias(value_col))
        .withColumn(
            value_col,
            agg_fn(value_col).over(preceding.partitionBy(*SERIES_KEY).orderBy("slice")),
        )
        .dropna(subset=value_col)
    )
    window = preceding.partitionBy(*SERIES_KEY, "slice").orderBy("own", *order_by)
    return (
        union_tables([sliced, seed_rows])
        .withColumn(out_col, agg_fn(value_col).over(window))
        .filter("own")
    )


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into lowercase host labels and case-preserved path segments, dropping empty ones."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), URL_PATTERN, group)
        for group in (1, 2)
    )
    return F.array_remove(F.split(F.lower(host), "[.]"), ""), F.array_remove(
        F.split(path, "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _covering_patterns(max_host_depth: int, max_path_depth: int) -> Column:
    """Combine each suffix of `labels` with each prefix of `segments`, up to the given depths."""
    host_depths = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_host_depth)))
    path_depths = F.sequence(
        F.lit(0), F.least(F.size("segments"), F.lit(max_path_depth))
    )

    def build_host_patterns(host_depth: Column) -> Column:
        host = F.slice("labels", -host_depth, host_depth)
        return F.transform(
            path_depths,
            lambda depth: _build_pattern(host, F.slice("segments", 1, depth)),
        )

    return F.flatten(F.transform(host_depths, build_host_patterns))
