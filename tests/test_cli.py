"""End-to-end CLI tests, from raw file ingestion to query results."""

from pathlib import Path

import pytest

from hearthledger import catalog
from hearthledger.cli import main
from hearthledger.schema import HOUSEHOLDS, LEVELS, SPEND, VISITS, level_types
from hearthledger.sources.mart_files import HOUSEHOLD_MART, get_mart_schemas
from hearthledger.sources.releases import ReleaseStore
from tests.builders import SurveyBuilder, key
from tests.comparing import rows_of


def write_raw_survey(raw_dir, levels=(HOUSEHOLDS, SPEND, VISITS)) -> str:
    """Write raw CSV files for five rural households that spend 100 to 500 on food."""
    survey = SurveyBuilder()
    for household_no in range(1, 6):
        survey.complete(key(household_no), ("F", "5.1", 109, 100.0 * household_no))
    raw_dir.mkdir()
    for level in levels:
        (raw_dir / f"LEVEL - {level:02d}.csv").write_text(
            "\n".join(survey.raw_lines(level))
        )
    return str(raw_dir)


def test_build_report_and_sql_end_to_end(spark, tmp_path, caplog):
    export_dir, report_dir, result_dir = (
        str(tmp_path / name) for name in ("exports", "report", "answer")
    )
    options = ["--cap", "1=0.75", "--classes", "2"]
    assert (
        main(["build", write_raw_survey(tmp_path / "raw"), export_dir, *options]) == 0
    )
    assert "Level 14: 5 rows, 22 columns" in caplog.text
    assert "Capped 1 of 5 households" in caplog.text

    assert main(["report", export_dir, report_dir]) == 0
    release = ReleaseStore(spark, f"{report_dir}/answers").current()
    assert len(release.tables) == 10
    assert rows_of(release.read("overall_mpce_stats")) == [(5, 280, 100, 400)]
    assert rows_of(release.read("extreme_quintile_shares"), "mpce_quintile") == [
        (1,),
        (2,),
    ]

    query = "SELECT min(`Food, Beverages & Tobacco`) AS food FROM category_share_by_quintile"
    assert main(["sql", export_dir, query, "--save", result_dir]) == 0
    assert rows_of(spark.read.parquet(result_dir)) == [(100,)]


def test_jobs_run_on_cached_extract(spark, tmp_path, capsys):
    cache_dir, quarantine_dir, result_dir = (
        str(tmp_path / name) for name in ("cache", "rejects", "result")
    )
    options = [
        "--cache-dir",
        cache_dir,
        "--quarantine-dir",
        quarantine_dir,
        "--preview",
        "1",
    ]
    assert main(["extract", write_raw_survey(tmp_path / "raw"), *options]) == 0
    assert "value_in_rs" in capsys.readouterr().out
    assert ReleaseStore(spark, quarantine_dir).current().read("quarantine").isEmpty()
    assert main(["run", "state_leaderboard", cache_dir, "--save", result_dir]) == 0
    actual = rows_of(
        spark.read.parquet(result_dir), "sector_label", "state_name", "households"
    )
    assert actual == [("All", "1", 5), ("Rural", "1", 5)]


def test_missing_inputs_fail_without_publishing(spark, tmp_path):
    raw_dir = write_raw_survey(tmp_path / "raw", [HOUSEHOLDS, SPEND])
    export_dir = tmp_path / "exports"
    assert main(["extract", str(tmp_path / "nowhere")]) == 1
    assert main(["extract", raw_dir, "--layouts", str(tmp_path / "nothing.csv")]) == 1
    assert main(["build", raw_dir, str(export_dir)]) == 1
    assert main(["load", raw_dir, str(export_dir)]) == 1
    assert main(["run", "kpi_summary", raw_dir]) == 1
    assert not export_dir.exists()


def test_jobs_command_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(catalog.jobs())


def test_extract_uses_default_layouts_and_accepts_file_overrides(
    spark, tmp_path, capsys
):
    for level in LEVELS:
        filename = "tenth.csv" if level == 10 else f"level{level}.csv"
        line = ",".join("1" * len(level_types(level)))
        (tmp_path / filename).write_text(f"{line}\n{line}\n")
    assert main(["extract", str(tmp_path), "--file", "10=tenth.csv"]) == 0
    assert capsys.readouterr().out.count("|loaded") == 15
    assert main(["extract", str(tmp_path), "--file", "16=tenth.csv"]) == 1


def test_build_succeeds_with_header_only_level(spark, tmp_path, caplog):
    raw_dir = Path(write_raw_survey(tmp_path / "raw"))
    households_file = raw_dir / "LEVEL - 01.csv"
    households_file.write_text(households_file.read_text().splitlines()[0])
    assert main(["build", str(raw_dir), str(tmp_path / "exports")]) == 0
    assert "Level 1: 0 rows" in caplog.text and "Level 14: 5 rows" in caplog.text


def test_rejects_exports_with_extra_index_column(spark, tmp_path, caplog):
    for name, schema in get_mart_schemas().items():
        num_columns = len(schema) + (name == HOUSEHOLD_MART)
        (tmp_path / f"{name}.csv").write_text((",".join("1" * num_columns) + "\n") * 2)
    out_dir = str(tmp_path / "out")
    query = f"SELECT avg(mpce) FROM {HOUSEHOLD_MART}"
    for command, argument in {"sql": query, "load": out_dir, "report": out_dir}.items():
        caplog.clear()
        assert main([command, str(tmp_path), argument]) == 1
        assert "has 27 columns, but the mart has 26" in caplog.text


def test_run_applies_cap_classes_and_sector_options(spark, tmp_path):
    survey = SurveyBuilder()
    for household_no in range(1, 11):
        survey.complete(
            key(household_no, sector=1 + household_no % 2),
            ("F", "5.1", 109, 100.0 * household_no),
        )
    input_dir = survey.write(tmp_path / "levels")
    result_dir = str(tmp_path / "result")
    options = ["--cap", "0.75", "--classes", "2", "--sector", "2", "--save", result_dir]
    assert main(["run", "rural_households", input_dir, *options]) == 0
    assert rows_of(
        spark.read.parquet(result_dir), "sector", "mpce", "mpce_quintile"
    ) == [*[(2, 100, 1), (2, 300, 1), (2, 500, 1), (2, 700, 2), (2, 700, 2)]]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["household_master_mart"], "name their folder with --out-dir"),
        (["stream_mart_refresh"], "name their folder with --out-dir"),
        (["state_rank", "--out-dir", "out"], "publishes nothing"),
        (["weight_profile", "--sector", "1"], "takes no --cap"),
        (["state_rank", "--cap", "99"], "between 0 and 1"),
        (["state_rank", "--cap", "0.9", "--cap", "1=0.8"], "either one cap"),
        (["state_rank", "--classes", "0"], "at least one class"),
    ],
)
def test_rejects_invalid_job_options(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", arguments[0], "levels", *arguments[1:]])
    assert complaint in capsys.readouterr().err


def test_rerunning_a_scenario_leaves_other_scenarios_unchanged(
    spark, tiny_dir, tmp_path
):
    for name, classes in [("coarse", "2"), ("fine", "6"), ("coarse", "3")]:
        options = ["--classes", classes, "--sector", "2"]
        assert main(["scenario", tiny_dir, str(tmp_path), name, *options]) == 0
    for name, classes in {"coarse": 3, "fine": 6}.items():
        mart_df = ReleaseStore(spark, tmp_path / name).current().read(HOUSEHOLD_MART)
        segments = set(rows_of(mart_df, "sector", "mpce_quintile"))
        assert segments == {(2, i + 1) for i in range(classes)}
