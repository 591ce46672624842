"""Publish multiple tables atomically, so readers never see a mix of old and new versions.

Tables are written to a new `release-*` directory. They become current only when a numbered
manifest is committed to `_releases`, so nothing is overwritten in place and an interrupted run
leaves the previous release intact. Only one writer at a time may publish to a directory.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hearthledger.parallel import run_together
from hearthledger.sources.files import Location, without_globs
from hearthledger.sources.scratch import new_scratch_path, write_table

# Number of its own releases that a long-running writer retains for in-flight readers.
MAX_RETAINED_RELEASES = 3


@dataclass
class Release:
    """A versioned set of named tables, with metadata about how they were produced."""

    spark: SparkSession
    root: str
    number: int
    folder: str
    tables: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root}/{self.tables[name]}"

    def parts(self, name: str) -> list[str]:
        """Return a table's manifest entries: `name` itself or its `name/...` partitions."""
        return [
            entry for entry in self.tables if name in (entry, entry.partition("/")[0])
        ]

    def read(self, *names: str) -> DataFrame:
        """Read one or more Parquet tables with the same schema into a single DataFrame."""
        return self.spark.read.parquet(
            *(without_globs(self.path(name)) for name in names)
        )

    def add(self, name: str) -> str:
        """Register a table in this release and return its output path."""
        self.tables[name] = f"{self.folder}/{name}"
        return self.path(name)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a Parquet table to this release and read it back."""
        return write_table(rows, self.add(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write Parquet tables to this release concurrently and read them back."""
        write_tasks = {
            name: partial(self.write, name, df) for name, df in tables.items()
        }
        return run_together(self.spark, write_tasks)


class ReleaseStore:
    """Manages the releases in an output directory, which defaults to a scratch path."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")
        self._made_here: list[Release] = []

    def current(self) -> Release | None:
        """Return the latest committed release, or None if there is none."""
        names = Location(self.spark, f"{self.root}/_releases").file_names()
        numbers = [
            int(stem)
            for name in names
            if (stem := name.removesuffix(".json")).isdigit()
        ]
        if not numbers:
            return None
        manifest = json.loads(self._manifest(max(numbers)).read_text())
        return Release(self.spark, self.root, max(numbers), **manifest)

    @contextmanager
    def release(self, carry_over: bool = False) -> Iterator[Release]:
        """Yield a draft of the next release and commit it if the block exits without an error.

        With `carry_over`, the draft inherits any tables and notes that the block does not replace.
        """
        previous = self.current()
        number = previous.number + 1 if previous else 1
        draft = Release(
            self.spark, self.root, number, f"release-{number:06d}-{uuid4().hex[:12]}"
        )
        if previous and carry_over:
            draft.tables, draft.notes = previous.tables, previous.notes
        try:
            yield draft
        except Exception:
            self._folder(draft).remove()
            raise
        self._commit(draft)
        self._retire_superseded()

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace the current release with these Parquet tables and read them back."""
        with self.release() as draft:
            return draft.write_all(tables)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace one Parquet table and read it back, leaving the other tables unchanged."""
        with self.release(carry_over=True) as draft:
            return draft.write(name, rows)

    def _commit(self, draft: Release) -> None:
        manifest = {
            "folder": draft.folder,
            "tables": draft.tables,
            "notes": draft.notes,
        }
        staged_manifest = Location(
            self.spark, f"{self.root}/{draft.folder}/_manifest.json"
        )
        staged_manifest.write_text(json.dumps(manifest, indent=2, sort_keys=True))
        staged_manifest.rename(self._manifest(draft.number))
        self._made_here.append(draft)

    def _retire_superseded(self) -> None:
        """Delete this writer's expired releases unless a retained one references their tables."""
        recent = self._made_here[-MAX_RETAINED_RELEASES:]
        in_use = {
            path.partition("/")[0]
            for release in recent
            for path in release.tables.values()
        }
        for expired in self._made_here[:-MAX_RETAINED_RELEASES]:
            if expired.folder not in in_use:
                self._manifest(expired.number).remove()
                self._folder(expired).remove()
                self._made_here.remove(expired)

    def _folder(self, release: Release) -> Location:
        return Location(self.spark, f"{self.root}/{release.folder}")

    def _manifest(self, number: int) -> Location:
        return Location(self.spark, f"{self.root}/_releases/{number:06d}.json")
