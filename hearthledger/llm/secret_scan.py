"""Incremental secret scans over every version of every file, with a ledger of scanned blobs.

Each text is a blob identified by its SHA-256. The ledger records which rule versions each blob has
been scanned with, and their findings. A scan runs only the missing (blob, rule version) pairs, so
duplicates and unchanged files are not rescanned with unchanged rules. The ledger stores offsets,
never the secrets themselves.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthledger.llm.frames import salted_join
from hearthledger.llm.sparse_join import SparseTable
from hearthledger.sources.files import Location, without_globs
from hearthledger.sources.scratch import create_local_df, materialize, new_scratch_path

FINDINGS_TYPE = "array<struct<rule_version: long, start: long, end: long>>"
ENTRY_SCHEMA = f"blob binary, rule_versions array<long>, findings {FINDINGS_TYPE}"


class SecretRule(NamedTuple):
    """A regex rule that detects one kind of secret.

    Findings are the leftmost, non-overlapping matches whose `group` is at least `min_length` long.

    `screen` is an RE2 prefilter that must match every text with a finding. It runs first, in linear
    time, and defaults to `pattern`. Case folding is ASCII-only. Spans come from Python's `re`, which
    retries at every start position. A pattern that can fail after a long run of some characters
    must therefore not be able to start inside such a run; use a lookbehind to prevent that.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    screen: str | None = None

    @property
    def version(self) -> int:
        """A hash of the rule definition, so any change invalidates the rule's ledger results."""
        return int.from_bytes(
            hashlib.sha256(repr(tuple(self)).encode()).digest()[:8], signed=True
        )

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


# Generic secret patterns: credential assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented key and token formats.
JWT_PATTERN = r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule(
        "repository_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_-]{20,})"
    ),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", rf"(?<![A-Za-z0-9_-]){JWT_PATTERN}", screen=JWT_PATTERN),
    SecretRule("url_login", r"://[^\s/:@]+:[^\s/@]{3,}@"),
)
RULES = BASE_RULES + FORMAT_RULES


class ScanLedger:
    """An append-only directory of scan results. A batch is committed once its marker file exists."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def entries(self) -> DataFrame:
        """Return one row per blob and batch, with the rule versions run and their findings."""
        batch_names = Location(self._spark, f"{self._folder}/complete").file_names()
        if not batch_names:
            return create_local_df(self._spark, [], ENTRY_SCHEMA)
        paths = [
            without_globs(f"{self._folder}/{batch_name}") for batch_name in batch_names
        ]
        return self._spark.read.schema(ENTRY_SCHEMA).parquet(*paths)

    def append(self, entries: DataFrame) -> None:
        batch_name = f"batch-{uuid4().hex}"
        entries.write.parquet(f"{self._folder}/{batch_name}")
        Location(self._spark, f"{self._folder}/complete/{batch_name}").write_text("")


def scan_secrets(
    file_versions: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    ledger_dir: str | None = None,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Scan each row's `text` for secrets. `key_cols` identify a row, e.g. path and commit.

    Returns each row's key columns, `blob_sha256` and `findings` (kind, start, end). Findings use
    code point offsets and are ordered by start, then by rule. Pass the same `ledger_dir` to later
    scans to reuse results; without one, the ledger lasts only for this Spark application.

    Null text is treated as empty and has no findings. Null and duplicate keys are preserved, and
    every row gets the findings for its own text, regardless of length. Other columns are ignored,
    and empty input gives an empty result. An interrupted scan leaves the ledger unchanged.
    """
    spark = file_versions.sparkSession
    ledger = ScanLedger(spark, ledger_dir or new_scratch_path(spark, "ledger"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    blobs = file_versions.select(
        F.struct(*key_cols).alias("path"), digest.alias("blob"), text.alias("text")
    )
    blobs = blobs.withColumn("place", F.xxhash64("path"))
    paths = materialize(blobs.drop("text"))
    current_versions = F.array(*(F.lit(rule.version) for rule in rules)).cast(
        "array<long>"
    )

    pending = materialize(
        _find_pending_scans(paths, ledger.entries(), current_versions)
    )
    if not pending.isEmpty():
        texts = _get_pending_texts(blobs.drop("path"), paths, pending)
        scan = partial(
            _scan_batches,
            rules=rules,
            schema=to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA)),
        )
        ledger.append(texts.mapInArrow(scan, ENTRY_SCHEMA))

    blob_findings = (
        ledger.entries()
        .where(F.size("findings") > 0)
        .groupBy("blob")
        .agg(F.sort_array(F.flatten(F.collect_set("findings"))).alias("spans"))
        # Deduplicate adjacent sorted elements, since `array_distinct` is quadratic on structs.
        .selectExpr(
            "blob",
            "filter(spans, (span, i) -> NOT span <=> get(spans, i - 1)) findings",
        )
    )
    return salted_join(paths, blob_findings, ["blob"], ["path"], "left").select(
        "path.*",
        F.lower(F.hex("blob")).alias("blob_sha256"),
        _resolve_current_findings(rules, current_versions).alias("findings"),
    )


def _find_pending_scans(
    paths: DataFrame, entries: DataFrame, current_versions: Column
) -> DataFrame:
    """Return each blob that needs scanning, with one copy's `place` and the missing rule versions."""
    scanned = entries.groupBy("blob").agg(
        F.flatten(F.collect_set("rule_versions")).alias("seen")
    )
    missing_versions = F.array_except(current_versions, F.coalesce("seen", F.array()))
    return (
        paths.groupBy("blob")
        .agg(F.min("place").alias("place"))
        .join(scanned, "blob", "left")
        .select("place", "blob", missing_versions.alias("rule_versions"))
        .where(F.size("rule_versions") > 0)
    )


def _get_pending_texts(
    texts: DataFrame, paths: DataFrame, pending: DataFrame
) -> DataFrame:
    """Return the texts to scan with their `rule_versions`, avoiding a shuffle for most of them.

    Nearly all rows have the same pending rules: all of them on a first scan, the new ones after a
    rule change, and otherwise none. The most common value is the default; only overrides are joined.
    """
    join_keys = ["place", "blob"]
    empty_versions = F.array().cast("array<long>")
    scan_plan = materialize(
        paths.select(*join_keys, empty_versions.alias("rule_versions"))
        .unionByName(pending)
        .groupBy(*join_keys)
        .agg(F.max("rule_versions").alias("rule_versions"))
    )
    default_versions = (
        scan_plan.groupBy("rule_versions").count().orderBy(F.desc("count")).first()[0]
    )
    default_versions = F.lit(default_versions).cast("array<long>")
    overrides = scan_plan.where(F.col("rule_versions") != default_versions)
    return (
        SparseTable(overrides, join_keys, row_bytes="96 + 8 * size(rule_versions)")
        .added_to(texts)
        .withColumn("rule_versions", F.coalesce("rule_versions", default_versions))
        .where(F.size("rule_versions") > 0)
    )


def _scan_batches(
    batches: Iterator[pa.RecordBatch], rules: Sequence[SecretRule], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pending_versions = batch["rule_versions"]
        pending_rows = np.repeat(
            np.arange(len(batch)), pending_versions.value_lengths().to_numpy()
        )
        findings = [[] for _ in range(len(batch))]
        for rule in rules:
            version = rule.version
            rows = pending_rows[pending_versions.flatten().to_numpy() == version]
            texts = (
                batch["text"] if len(rows) == len(batch) else batch["text"].take(rows)
            )
            is_candidate = pc.match_substring_regex(texts, rule.screen or rule.pattern)
            for row in rows[is_candidate.to_numpy(zero_copy_only=False)]:
                text = (
                    batch["text"][row].as_buffer().to_pybytes().decode(errors="replace")
                )
                findings[row] += [(version, *span) for span in rule.spans(text)]
        yield pa.record_batch(
            [batch["blob"], pending_versions, findings], schema=schema
        )


def _resolve_current_findings(
    rules: Sequence[SecretRule], current_versions: Column
) -> Column:
    """Return the sorted findings of the current rules, excluding those of stale rule versions."""
    kinds = F.array(*(F.lit(rule.kind) for rule in rules)).cast("array<string>")
    indexed_findings = F.transform(
        F.coalesce("findings", F.array()),
        lambda finding: F.struct(
            finding["start"].alias("start"),
            F.array_position(current_versions, finding["rule_version"])
            .cast("int")
            .alias("rule"),
            finding["end"].alias("end"),
        ),
    )
    return F.transform(
        F.sort_array(F.filter(indexed_findings, lambda finding: finding["rule"] > 0)),
        lambda finding: F.struct(
            F.element_at(kinds, finding["rule"]).alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        ),
    )
