"""Test publishing releases, exporting marts to CSV and loading the exports."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from hearthledger import Survey, catalog
from hearthledger.sources import mart_files, scratch
from hearthledger.sources.files import Location
from hearthledger.sources.releases import MAX_RETAINED_RELEASES, ReleaseStore
from tests.comparing import assert_tables_equal, rows_of


@pytest.fixture(scope="module")
def marts(spark, tiny_dir):
    return Survey.open(spark, tiny_dir).marts()


def test_failed_publish_leaves_previous_release_intact(spark, tmp_path):
    store = ReleaseStore(spark, tmp_path)
    store.publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(PySparkException):
        store.publish(
            {"a": spark.range(5), "b": spark.range(1).selectExpr("1 / id AS id")}
        )
    assert rows_of(store.current().read("a", "b")) == [(0,), (0,)]
    assert len(list(tmp_path.glob("release-*"))) == 1


def test_writer_deletes_only_its_own_unreferenced_releases(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    ReleaseStore(spark, tmp_path).replace("changing", spark.range(1))
    previous_run_path = Path(ReleaseStore(spark, tmp_path).current().path("changing"))
    store = ReleaseStore(spark, tmp_path)
    store.replace("steady", spark.range(2))
    for size in range(MAX_RETAINED_RELEASES + 2):
        store.replace("changing", spark.range(size))
    current = store.current()
    assert (current.read("steady").count(), current.read("changing").count()) == (
        2,
        size,
    )
    assert len(list(tmp_path.glob("release-*"))) == MAX_RETAINED_RELEASES + 2
    assert previous_run_path.exists() and (tmp_path / "notes.txt").exists()


def test_concurrent_write_conflict_rejects_later_commit(spark, tmp_path):
    with pytest.raises(FileExistsError), ReleaseStore(
        spark, tmp_path
    ).release() as slow_writer:
        slow_writer.write("rows", spark.range(1))
        ReleaseStore(spark, tmp_path).replace("rows", spark.range(2))
    assert ReleaseStore(spark, tmp_path).current().read("rows").count() == 2


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_checkpoint_dir(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_marts_round_trip_through_export_and_load(spark, tmp_path, marts):
    export_dir = str(tmp_path / "exports")
    table_dir = str(tmp_path / "tables")
    mart_files.export_marts(marts, export_dir)
    for _ in range(2):
        mart_files.load_marts(spark, export_dir, table_dir, database="round_trip")
    for name, exported in mart_files.marts_to_tables(marts).items():
        assert_tables_equal(
            spark.table(f"round_trip.{name}").toArrow(), exported.toArrow()
        )
    assert rows_of(spark.table("round_trip.household_master")) == rows_of(
        marts.households
    )


def test_load_with_missing_rows_fails_without_publishing(spark, tmp_path, marts):
    export = mart_files.export_marts(marts, str(tmp_path / "exports"))
    part_file = next(Path(export.path(mart_files.CATEGORY_MART)).glob("part-*"))
    part_file.write_text("")
    with pytest.raises(mart_files.LoadError):
        mart_files.load_marts(
            spark, str(tmp_path / "exports"), str(tmp_path / "tables")
        )
    assert ReleaseStore(spark, tmp_path / "tables").current() is None


def test_read_export_accepts_integers_formatted_as_floats(spark, tmp_path):
    csv_path = tmp_path / "mart.csv"
    csv_path.write_text('x,y,z\n9007199254740993.0,1.0,"a, ""b"""\n2,,c\n')
    column_types = {"serial": "bigint", "unit": "int", "a.name": "string"}
    rows = rows_of(mart_files.read_export(spark, str(csv_path), column_types))
    assert rows == [(2, None, "c"), (9007199254740993, 1, 'a, "b"')]


def test_wrong_field_count_fails_even_when_selecting_one_column(spark, tmp_path):
    (csv_path := tmp_path / "mart.csv").write_text("x,y\n1,2\n0,1,2\n")
    export = mart_files.read_export(
        spark, str(csv_path), {"x": "double", "y": "double"}
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        export.select("x").collect()


@pytest.mark.parametrize(
    "name",
    ["household_master_mart", "survey_folder_to_marts", "stream_revision_activity"],
)
def test_job_cleans_up_intermediate_tables_after_publishing(
    spark, tiny_dir, tmp_path, name
):
    scratch_dir = Location(
        spark, scratch.new_scratch_path(spark, "any").rpartition("/")[0]
    )
    dirs_before = scratch_dir.folder_names()
    result = catalog.jobs()[name](spark, tiny_dir, str(tmp_path))
    assert scratch_dir.folder_names() == dirs_before
    assert result.collect()
