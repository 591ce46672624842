"""Cache raw levels as typed Parquet so that text is parsed only once per delivery."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from hearthledger.parallel import run_together
from hearthledger.schema import level_table
from hearthledger.sources.extraction import Extraction
from hearthledger.sources.releases import ReleaseStore

log = logging.getLogger(__name__)


def cache_levels(extraction: Extraction, cache_dir: str) -> dict[int, DataFrame]:
    """Cache every loaded level and return the cached DataFrames.

    Each level is published independently, so completed levels are preserved across restarts. A
    level is reparsed only if its file, layout or read options have changed. Batch jobs accept
    `cache_dir` as their `data_dir`. Levels with unreadable files are logged and skipped.
    """

    def cache_loaded_levels() -> dict[int, DataFrame]:
        tasks = {
            n: partial(_get_or_cache_level, extraction, cache_dir, n)
            for n in extraction.loaded
        }
        return run_together(extraction.spark, tasks)

    return extraction.surviving(cache_loaded_levels)


def _get_or_cache_level(
    extraction: Extraction, cache_dir: str, level: int
) -> DataFrame:
    table_name = level_table(level)
    store = ReleaseStore(extraction.spark, f"{cache_dir}/{table_name}")
    fingerprint = extraction.fingerprint(level)
    current_release = store.current()
    if current_release and current_release.notes.get("source") == fingerprint:
        log.info("Level %d is already cached", level)
        return current_release.read(table_name)
    with store.release() as draft:
        draft.notes["source"] = fingerprint
        return draft.write(table_name, extraction.level(level))
