"""Test streams with incremental input and restarts against reference SQL over the full input."""

import pyarrow.parquet as pq
import pytest

from hearthledger import catalog
from hearthledger.operators.revisions import (
    apply_latest_revisions,
    get_latest_revisions,
)
from hearthledger.schema import LEVEL_TABLES, SPEND, SPEND_TYPES, TABLE_TYPES, VISITS
from hearthledger.sources.mart_files import HOUSEHOLD_MART
from hearthledger.streaming import fieldwork, keyed_table, mart_refresh
from hearthledger.streaming.mart_refresh import MartRefresher
from hearthledger.streaming.runner import start
from tests.builders import SurveyBuilder, build_arrow_table, key
from tests.comparing import assert_tables_equal, rows_of, run_sql
from tests.odd_survey import START, build_edge_case_survey

STREAM_SOURCE_TABLES = {
    "stream_level_ingest": ["survey_lines"],
    "stream_category_totals": [LEVEL_TABLES[SPEND]],
    "stream_household_completion": [LEVEL_TABLES[SPEND], LEVEL_TABLES[VISITS]],
    "stream_revision_activity": ["spend_revisions"],
    "stream_mart_refresh": ["spend_revisions"],
}


class IncrementalSurveyFeed:
    """A survey directory whose streamed tables receive out-of-order rows in batches."""

    def __init__(self, folder, streamed_tables, num_batches):
        self.folder = folder
        self.streamed = streamed_tables
        self.pieces = num_batches
        self.survey = build_edge_case_survey()
        self.survey.describe_layouts()
        for name in TABLE_TYPES:
            (folder / f"{name}.parquet").mkdir(parents=True)
            if name not in streamed_tables:
                self._write(name, "all", self.survey.rows[name])

    def deliver(self, batch_id):
        for name in self.streamed:
            self._write(name, batch_id, self.survey.rows[name][batch_id :: self.pieces])

    def assert_result(self, job, result):
        assert_tables_equal(
            result.toArrow(),
            run_sql(catalog.load_reference_queries()[job], self.folder),
        )

    def _write(self, name, batch_id, rows):
        staging_path = self.folder / f"{name}.parquet/_{batch_id}"
        pq.write_table(build_arrow_table(name, rows), staging_path)
        staging_path.rename(staging_path.with_name(f"{batch_id}.parquet"))


def test_applying_revisions_is_idempotent(spark):
    survey = build_edge_case_survey()
    latest_revisions = get_latest_revisions(survey.table(spark, "spend_revisions"))
    revised = apply_latest_revisions(survey.table(spark, SPEND), latest_revisions)
    assert_tables_equal(
        apply_latest_revisions(
            revised.select(*SPEND_TYPES), latest_revisions
        ).toArrow(),
        revised.toArrow(),
    )


def build_sample_survey() -> SurveyBuilder:
    survey = SurveyBuilder()
    for number in range(200):
        survey.complete(key(number), ("F", "5.1", 109, 100.0 + number))
    return survey


def record_reads(monkeypatch, module) -> list[tuple[str, set[str]]]:
    """Patch `module.read_parts` to record the table name and buckets read by each call."""
    reads, read_parts = [], keyed_table.read_parts

    def read_parts_spy(spark, release, name, *args, **kwargs):
        df = read_parts(spark, release, name, *args, **kwargs)
        reads.append((name, {file.split("/")[-2] for file in df.inputFiles()}))
        return df

    monkeypatch.setattr(module, "read_parts", read_parts_spy)
    return reads


def get_rewritten_tables(release) -> list[str]:
    return sorted(
        name for name, path in release.tables.items() if path.startswith(release.folder)
    )


def test_revising_one_household_reads_and_rewrites_only_its_bucket(
    spark, tmp_path, monkeypatch
):
    survey = build_sample_survey()
    survey.revise(1, "upsert", START, key(7), ("F", "5.1", 109, 1.0))
    refresher = MartRefresher(survey.survey(spark), str(tmp_path), buckets=8)
    refresher.publish_initial_mart()
    reads = record_reads(monkeypatch, mart_refresh)
    refresher.apply(survey.table(spark, "spend_revisions"), 0)

    *totals_reads, labels_read = reads
    (bucket,) = set().union(*(buckets for _, buckets in totals_reads))
    assert labels_read[0] == mart_refresh.UNCAPPED and len(labels_read[1]) == 8
    release = refresher.publication.current()
    affected_parts = [
        f"{name}/{bucket}" for name in (mart_refresh.UNCAPPED, mart_refresh.WINNERS)
    ]
    assert get_rewritten_tables(release) == [HOUSEHOLD_MART, *affected_parts]
    mart = rows_of(release.read(HOUSEHOLD_MART), "mpce", "sample_hhld_no")
    assert len(mart) == 200 and mart[:2] == [(1, 7), (100, 0)]


def test_household_progress_upsert_reads_and_rewrites_only_its_bucket(
    spark, tmp_path, monkeypatch
):
    survey = build_sample_survey().survey(spark)
    progress = fieldwork.household_progress(survey.spend, survey.visits)
    fieldwork.get_progress_table(spark, str(tmp_path), buckets=8).upsert(progress, 0)
    table = fieldwork.get_progress_table(spark, str(tmp_path), buckets=3)
    reads = record_reads(monkeypatch, keyed_table)
    table.upsert(progress.filter("sample_hhld_no = 7"), 1)
    [(name, [bucket])] = reads
    assert get_rewritten_tables(table.publication.current()) == [f"{name}/{bucket}"]
    assert rows_of(table.read(progress.schema)) == rows_of(progress)
