"""Mix sources to target weights using weighted sampling (Efraimidis and Spirakis, 2006).

Each source is repeated for as many full epochs as fit in its word budget. The remainder is filled
by weighted sampling without replacement: documents are sorted by an exponential key divided by
their quality, and selected while their running total size stays within the budget. Sources are kept
in DataFrames throughout, so this scales to millions of them, such as the hosts in a web crawl.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.arrays import WHITESPACE
from hearthledger.llm.frames import select_document_bytes, salted_join
from hearthledger.operators.joins import null_safe_join
from hearthledger.operators.ordered import with_running_totals
from hearthledger.sources.scratch import create_local_df, materialize

Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]

# Maximum size in bytes of the source names and targets for a broadcast join.
BROADCAST_BYTES = 2**24
MIN_QUALITY = 1e-6
SPACE, SYMBOL, LETTER = 0, 1, 2
BYTE_CLASSES = bytes(
    (
        SPACE
        if code in WHITESPACE
        else LETTER if code > 127 or chr(code).isalpha() else SYMBOL
    )
    for code in range(256)
)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document so that every `source` meets its word target.

    The budget is `budget_share` of the total word count, allocated by `weights`; see
    `compute_source_targets`. `quality` defaults to the fraction of non-whitespace bytes that are
    letters. Documents are never split, so a source misses its target by at most half a document.
    Returns `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and `taken` (copies times
    size) for each input row. Sampling uses hashes of the ids, so it is deterministic.

    A null source is treated as a separate source. Null or empty texts have size 0 and are never
    selected; long texts are not truncated. Null or non-positive quality sorts last. Ties go to the
    smaller id, and duplicate rows are counted separately. Rows with a null id and extra columns are
    ignored. Empty input returns an empty result.
    """
    custom_quality = (
        (F.lit(None) if quality is None else quality).cast("double").alias("given")
    )
    texts = select_document_bytes(docs, F.col("source").cast("string"), custom_quality)
    text_stats_udf = F.arrow_udf(
        _compute_text_stats, "struct<size: long, letter_share: double>"
    )
    quality_score = (
        F.col("measured.letter_share")
        if quality is None
        else F.nanvl("given", F.lit(0.0))
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    sampling_key = -F.log(uniform) / F.greatest(quality_score, F.lit(MIN_QUALITY))
    keyed_docs = materialize(
        texts.withColumn("measured", text_stats_udf("text")).select(
            "doc_id", "source", "measured.size", sampling_key.alias("key")
        )
    )

    source_sizes = materialize(
        keyed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = compute_source_targets(source_sizes, weights, budget_share, max_epochs)
    with_totals = with_running_totals(
        _with_targets(keyed_docs, targets), ["source"], ["key", "doc_id"], ["size"]
    )
    full_epochs = "floor(target / source_size)"
    fits_budget = f"size_before + size / 2 <= target - {full_epochs} * source_size"
    plan = with_totals.withColumn(
        "copies", F.expr(f"IF(size = 0, 0, {full_epochs} + IF({fits_budget}, 1, 0))")
    )
    return plan.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def compute_source_targets(
    source_sizes: DataFrame, weights: Weights, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add a `target` to each (source, source_size) row by allocating the word budget by weight.

    Each source is capped at `max_epochs`, and the excess is redistributed to the others. `weights`
    is a mapping, or a function that adds a `weight` column to `source_sizes`. Weights are cast to
    12-place decimals so their sums are order-independent. A missing weight is treated as 0.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("The budget and the number of epochs cannot be negative")
    weighted_sources = materialize(
        _with_weights(source_sizes, weights).selectExpr(
            "source",
            "source_size",
            "CAST(ifnull(weight, 0) AS DECIMAL(28, 12)) AS weight",
        )
    )
    total_words, min_weight = weighted_sources.agg(
        F.sum("source_size"), F.min("weight")
    ).first()
    if (min_weight or 0) < 0:
        raise ValueError("The weight of a source cannot be negative")
    limit = F.col("source_size") * max_epochs
    words_per_weight = _solve_words_per_weight(
        weighted_sources, limit, budget_share * (total_words or 0)
    )
    target = F.least(F.col("weight") * words_per_weight, limit)
    return weighted_sources.select("source", "source_size", target.alias("target"))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus, with one full document row per copy and a zero-based `epoch`.

    Copies of duplicate rows are numbered consecutively. An existing `epoch` column is replaced.
    """
    copies = (
        plan.filter("copies > 0").groupBy("doc_id").agg(F.sum("copies").alias("copies"))
    )
    doc_structs = docs.drop("epoch").select("doc_id", F.struct("*").alias("document"))
    sampled = doc_structs.join(copies.hint("merge"), "doc_id").dropDuplicates(
        ["doc_id"]
    )
    return sampled.selectExpr(
        "document.*", "explode(sequence(0L, copies - 1)) AS epoch"
    )


def _with_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    if callable(weights):
        return weights(source_sizes)
    rows = [(source, float(weight)) for source, weight in weights.items()]
    weights_df = create_local_df(
        source_sizes.sparkSession, rows, "source string, weight double"
    )
    return null_safe_join(source_sizes, F.broadcast(weights_df), ["source"], "left")


def _solve_words_per_weight(
    weighted_sources: DataFrame, limit: Column, budget: float
) -> float:
    """Solve for words per unit of weight, redistributing excess until no more sources hit `limit`.

    This is Newton's method on a concave function, so it converges in a few iterations even with
    many sources. Each iteration runs one aggregation that returns two numbers.
    """
    estimate = 0.0
    while True:
        is_capped = F.col("weight") * estimate >= limit
        capped_words, uncapped_weight = weighted_sources.agg(
            F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_estimate := (budget - capped_words) / float(uncapped_weight))
            <= estimate
        ):
            return estimate
        estimate = next_estimate


def _with_targets(keyed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Join targets to documents, using a broadcast join if they are small, else a salted join."""
    estimated_bytes = (
        targets.agg(F.expr("sum(ifnull(octet_length(source), 0) + 64)")).first()[0] or 0
    )
    # Wrap the join key in a struct to make the join null-safe.
    left, right = (
        df.withColumn("group", F.struct("source")) for df in (keyed_docs, targets)
    )
    if estimated_bytes <= BROADCAST_BYTES:
        return left.join(F.broadcast(right.drop("source")), "group").drop("group")
    return salted_join(left, right.drop("source"), ["group"], ["doc_id"]).drop("group")


def _compute_text_stats(texts: pa.Array) -> pa.Array:
    word_counts = np.zeros(len(texts), np.int64)
    letter_shares = np.zeros(len(texts))
    for row, text in enumerate(texts):
        byte_classes = np.frombuffer(
            (b" " + text.as_py()).translate(BYTE_CLASSES), np.uint8
        )
        non_space = byte_classes != SPACE
        word_counts[row] = np.count_nonzero(non_space[1:] > non_space[:-1])
        letter_shares[row] = np.count_nonzero(byte_classes == LETTER) / max(
            np.count_nonzero(non_space), 1
        )
    return pa.StructArray.from_arrays(
        [word_counts, letter_shares], ["size", "letter_share"]
    )
