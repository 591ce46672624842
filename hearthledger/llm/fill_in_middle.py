"""Fill-in-the-middle (FIM) transformation of training documents (Bavarian et al., 2022).

Each text is split at two points and its middle segment is moved to the end. Split points are
sampled in tokens or characters and converted to byte offsets with a sparse index of multibyte
characters, so texts are never decoded. The UDF returns only the split points; Spark slices and
concatenates the bytes. No shuffle is required.
"""

from functools import reduce
from itertools import permutations, product
from operator import or_
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.arrays import iter_slices_by_size, flatten_bytes
from hearthledger.llm.exception_index import build_character_index, build_token_index
from hearthledger.llm.frames import select_document_bytes

INDEX_BATCH_BYTES = 2**20
SPLIT_FIELDS = ("n", "prefix_chars", "middle_chars", "prefix_bytes", "middle_bytes")
# Segment order for each FIM format.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


class Sentinels(NamedTuple):
    """Sentinel tokens that precede the three segments."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def are_distinctive(self) -> bool:
        """Check that sentinels neither nest nor overlap, so none forms by accident next to text."""
        is_nested = any(sentinel in other for sentinel, other in permutations(self, 2))
        return not is_nested and not any(
            other.startswith(sentinel[start:])
            for sentinel, other in product(self, self)
            for start in range(1, len(sentinel))
        )


def fill_in_middle(
    docs: DataFrame,
    rearranged_pct: int = 90,
    suffix_first_pct: int = 20,
    unit: Literal["token", "character"] = "token",
    sentinels: Sentinels = Sentinels(),
    seed: int = 1,
) -> DataFrame:
    """Apply FIM to `rearranged_pct` of the texts, using 'spm' for `suffix_first_pct` of those.

    Other transformed texts use 'psm', and the rest stay 'plain'. A token is a run of ASCII letters
    or any other code point. For each row, returns `doc_id`, the unit count `n`, the `form`,
    `prefix_chars` and `middle_chars` in code points (null if plain), and the `output`. Sampling is
    based on the SHA-256 of `seed:doc_id`, so reruns are deterministic. Change the seed to get new
    split points for another epoch.

    Null texts are treated as empty. Empty texts and texts containing a sentinel stay plain. Equal
    split points produce an empty middle. Long texts are not chunked, and invalid UTF-8 bytes are
    preserved. Duplicate rows get the same result. Rows with a null id and extra columns are
    ignored, and empty input produces an empty result.
    """
    if unit not in ("token", "character"):
        raise ValueError(f"The unit must be 'token' or 'character', not {unit!r}")
    if not (0 <= rearranged_pct <= 100 and 0 <= suffix_first_pct <= 100):
        raise ValueError("The percentages must lie between 0 and 100")
    if not sentinels.are_distinctive():
        raise ValueError("No sentinel may hold another, or end as one begins")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    hashed_docs = select_document_bytes(docs).withColumn("digest", digest)
    random_values = [
        F.conv(F.substring("digest", pos, 8), 16, 10).cast("long")
        for pos in (1, 9, 17, 25)
    ]
    sentinel_checks = (
        F.col("text").cast("string").contains(sentinel) for sentinel in sentinels
    )
    is_plain = reduce(
        or_,
        sentinel_checks,
        (F.length("text") == 0) | (random_values[2] % 100 >= rearranged_pct),
    )
    fim_format = (
        F.when(is_plain, "plain")
        .when(random_values[3] % 100 < suffix_first_pct, "spm")
        .otherwise("psm")
    )

    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in SPLIT_FIELDS)}>")
    def sample_splits(
        texts: pa.Array, first_random: pa.Array, second_random: pa.Array
    ) -> pa.Array:
        random_pairs = np.stack([first_random, second_random])
        slices = iter_slices_by_size(texts, INDEX_BATCH_BYTES)
        return pa.concat_arrays(
            [
                _compute_splits(texts[part], random_pairs[:, part], unit)
                for part in slices
            ]
        )

    docs_with_splits = hashed_docs.withColumns(
        {"form": fim_format, "cuts": sample_splits("text", *random_values[:2])}
    )
    return docs_with_splits.select(
        "doc_id",
        "cuts.n",
        "form",
        F.expr("IF(form = 'plain', NULL, cuts.prefix_chars) AS prefix_chars"),
        F.expr("IF(form = 'plain', NULL, cuts.middle_chars) AS middle_chars"),
        _format_fim_text(sentinels).alias("output"),
    )


def restore_text(
    output: Column, fim_format: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from a `fill_in_middle` output and its format."""
    sentinel_map = sentinels._asdict()
    restored = output
    for name, order in FIM_FORMATS.items():
        segments = {
            segment: F.substring_index(output, sentinel_map[segment], -1)
            for segment in order
        }
        for segment, next_segment in zip(order, order[1:]):
            segments[segment] = F.substring_index(
                segments[segment], sentinel_map[next_segment], 1
            )
        text = F.concat(segments["prefix"], segments["middle"], segments["suffix"])
        restored = F.when(fim_format == name, text).otherwise(restored)
    return restored


def _compute_splits(texts: pa.Array, random_pairs: np.ndarray, unit: str) -> pa.Array:
    """Compute each text's splits from two random values, using offsets across the whole batch."""
    data, byte_offsets = flatten_bytes(texts)
    char_index = build_character_index(data, byte_offsets)
    token_index = (
        build_token_index(data, byte_offsets, char_index) if unit == "token" else None
    )
    char_offsets = char_index.to_units(byte_offsets)
    unit_offsets = (
        char_offsets if token_index is None else token_index.to_units(char_offsets)
    )
    unit_counts = np.diff(unit_offsets)
    splits = unit_offsets[:-1] + np.vstack(
        [0 * unit_counts, np.sort(random_pairs % (unit_counts + 1), axis=0)]
    )
    char_splits = splits if token_index is None else token_index.to_offsets(splits)
    lengths = (
        np.diff(bounds, axis=0)
        for bounds in (char_splits, char_index.to_offsets(char_splits))
    )
    return pa.StructArray.from_arrays(
        [unit_counts, *np.vstack(list(lengths))], SPLIT_FIELDS
    )


def _format_fim_text(sentinels: Sentinels) -> Column:
    prefix_length = "int(cuts.prefix_bytes)"
    middle_length = "int(cuts.middle_bytes)"
    segments = {
        "prefix": F.expr(f"substring(text, 1, {prefix_length})"),
        "middle": F.expr(f"substring(text, {prefix_length} + 1, {middle_length})"),
        "suffix": F.expr(f"substring(text, {prefix_length} + {middle_length} + 1)"),
    }
    sentinel_map = sentinels._asdict()
    output = F.col("text")
    for name, order in FIM_FORMATS.items():
        formatted = F.concat(
            *(F.concat(F.lit(sentinel_map[s].encode()), segments[s]) for s in order)
        )
        output = F.when(F.col("form") == name, formatted).otherwise(output)
    return output.cast("string")
