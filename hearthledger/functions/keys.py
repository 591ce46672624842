"""Null-safe key hashing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the key columns, also used as a deterministic pseudorandom number.

    Spark's hash functions skip nulls, so (1, null) and (null, 1) would collide without a null mask.
    """
    null_mask = " + ".join(
        f"IF({name} IS NULL, {1 << i}L, 0)" for i, name in enumerate(columns)
    )
    return F.expr(f"xxhash64({seed}, {null_mask}, {', '.join(columns)})")
