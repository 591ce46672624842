"""Join documents to a table that covers a subset of them, without shuffling most unmatched texts.

The table is broadcast if its measured size is small. Otherwise its keys go into a blocked Bloom
filter of bounded size, which is applied map-side so that only candidate matches are shuffled for
the exact join.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.sources.scratch import materialize

BROADCAST_BYTES = 16_000_000
# Each page is one Spark bitmap. All bits for a given key fall in the same page.
PAGE_BITS = 8 * 4096
# Caps the filter at 512 MB. Beyond 400 million keys, each key gets fewer bits and more false
# positives are shuffled.
MAX_PAGES = 2**17
BITS_PER_KEY, MAX_PROBES = 10, 4


class SparseTable:
    """A table with join keys `on`, materialized for joining to a much larger table.

    `row_bytes` is a SQL expression for the size of a row. The larger side may be read twice.
    """

    def __init__(
        self, rows: DataFrame, on: Sequence[str] = ("doc_id",), row_bytes: str = "8"
    ):
        self._on, self._filter = list(on), None
        materialized = materialize(rows)
        count, total_bytes = materialized.selectExpr(
            "count(*)", f"ifnull(sum({row_bytes}), 0)"
        ).first()
        if total_bytes <= BROADCAST_BYTES:
            self._rows = F.broadcast(materialized)
        else:
            self._rows = materialized.hint("merge")
            self._filter = BloomFilter(materialized, on, count)

    def listed(self, docs: DataFrame) -> DataFrame:
        """Return the documents with a match in this table (left semi join)."""
        return self._likely(docs).join(self._rows, self._same_key(docs), "left_semi")

    def joined(self, docs: DataFrame) -> DataFrame:
        """Return the matching documents with this table's columns added (inner join)."""
        return self._likely(docs).join(self._rows, self._on)

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the documents with no match in this table (left anti join)."""
        return self._join_all(docs, self._same_key(docs), "left_anti")

    def added_to(self, docs: DataFrame) -> DataFrame:
        """Return all documents with this table's columns added, null if unmatched (left join)."""
        return self._join_all(docs, self._on, "left")

    def _likely(self, docs: DataFrame) -> DataFrame:
        return self._filter.passing(docs) if self._filter else docs

    def _same_key(self, docs: DataFrame) -> list[Column]:
        return [docs[name] == self._rows[name] for name in self._on]

    def _join_all(self, docs: DataFrame, on: list, how: str) -> DataFrame:
        joined = self._likely(docs).join(self._rows, on, how)
        if self._filter:
            return joined.unionByName(
                self._filter.failing(docs), allowMissingColumns=True
            )
        return joined


class BloomFilter:
    """A blocked Bloom filter over `count` keys, with a false positive rate of about 1%."""

    def __init__(self, keys: DataFrame, on: Sequence[str], count: int) -> None:
        self._key_types = {name: keys.schema[name].dataType for name in on}
        self._page_count = min(math.ceil(count * BITS_PER_KEY / PAGE_BITS), MAX_PAGES)
        optimal_probes = math.log(2) * self._page_count * PAGE_BITS / count
        self._probes = min(math.ceil(optimal_probes), MAX_PROBES)
        page, bits = self._places(keys)
        self._pages = F.broadcast(
            materialize(
                keys.select(page.alias("page"), F.explode(F.array(*bits)).alias("bit"))
                # Repartition first, or partial aggregation would shuffle every page from every task.
                .repartition("page")
                .groupBy("page")
                .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
            )
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._pages, self._holds(rows), "left_semi")

    def failing(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._pages, self._holds(rows), "left_anti")

    def _places(self, rows: DataFrame) -> tuple[Column, list[Column]]:
        def hash_key(seed: int, modulus: int) -> Column:
            key_cols = (
                rows[name].cast(data_type)
                for name, data_type in self._key_types.items()
            )
            return F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(modulus))

        return hash_key(-1, self._page_count), [
            hash_key(probe, PAGE_BITS) for probe in range(self._probes)
        ]

    def _holds(self, rows: DataFrame) -> Column:
        def is_set(bit: Column) -> Column:
            byte = F.substring(
                self._pages["bitmap"], F.shiftright(bit, 3).cast("int") + 1, 1
            )
            return (
                F.bit_get(
                    F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")
                )
                == 1
            )

        page, bits = self._places(rows)
        return reduce(and_, map(is_set, bits), page == self._pages["page"])
