"""Test point-in-time MPCE estimates (vintages) across revisions to synthetic surveys."""

from dataclasses import replace
from datetime import UTC, date, datetime, time, timedelta

import pytest
from pyspark.sql import functions as F

from hearthledger import Method, Survey
from hearthledger.cli import main
from hearthledger.operators.distribution import weighted_mpce
from hearthledger.operators.revisions import (
    apply_latest_revisions,
    get_latest_revisions,
)
from hearthledger.plans.revisions import mpce_vintages, spend_line_history
from hearthledger.sources.tables import read_table
from tests.builders import SurveyBuilder, key
from tests.comparing import assert_rows, assert_tables_equal
from tests.odd_survey import build_edge_case_survey

JANUARY = date(2002, 1, 31)
FEBRUARY = date(2002, 2, 28)
APRIL = date(2002, 4, 30)
MEDIAN_CAP = Method(cap_percentiles=0.5)


def food_item(amount: float | None) -> tuple:
    return "F", "5.1", 109, amount


def end_of_day(day: date) -> datetime:
    return datetime.combine(day, time.max, UTC)


@pytest.fixture
def corrected(tmp_path):
    """Write a survey with spend revisions for three households.

    Household 1's food line is updated, household 2's is deleted and later reinserted, and
    household 3's is inserted and deleted between two month ends.
    """
    survey = SurveyBuilder()
    survey.complete(key(1), food_item(700), ("D", "13.1", 609, 1200), size=2)
    survey.complete(key(2), food_item(100), multiplier=300)
    survey.complete(key(3))
    survey.revise(1, "upsert", end_of_day(JANUARY), key(1), food_item(300))
    survey.revise(
        2,
        "delete",
        end_of_day(JANUARY) + timedelta(microseconds=1),
        key(2),
        food_item(None),
    )
    survey.revise(3, "upsert", end_of_day(date(2002, 2, 3)), key(3), food_item(50))
    survey.revise(4, "delete", end_of_day(date(2002, 2, 4)), key(3), food_item(None))
    survey.revise(5, "Upsert", end_of_day(date(2002, 3, 9)), key(1), food_item(1))
    survey.revise(6, "upsert", end_of_day(APRIL), key(2), food_item(200))
    return survey.write(tmp_path / "tables")


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_households_and_cap_are_recomputed_at_each_month_end(
    spark, configure, corrected, zone
):
    configure("spark.sql.session.timeZone", zone)
    assert_rows(
        mpce_vintages(spark, corrected, MEDIAN_CAP),
        (0, None, 1, 2, 0, 250, 175, 137.5, None, -31.25),
        (1, JANUARY, 1, 2, 1, 150, 125, 112.5, -200 / 11, -43.75),
        (2, FEBRUARY, 1, 1, 0, 200, 200, 200, 700 / 9, 0),
        (3, APRIL, 1, 2, 1, 200, 200, 200, 0, 0),
    )


def test_cli_reads_requested_days_from_published_history(spark, corrected, tmp_path):
    history_dir = str(tmp_path / "history")
    output_dir = str(tmp_path / "saved")
    spend_line_history(spark, corrected, history_dir)
    day_args = ["--day", "2002-02-03", "--day", "2002-01-30", "--day", "2002-02-03"]
    assert (
        main(
            [
                "vintages",
                corrected,
                "--history-dir",
                history_dir,
                *day_args,
                "--save",
                output_dir,
            ]
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(output_dir).select(
            "vintage", "as_of", "households", "uncapped_mpce"
        ),
        *[
            (0, None, 2, 175),
            (1, date(2002, 1, 30), 2, 175),
            (2, date(2002, 2, 3), 2, 125),
        ],
    )


def test_corrected_outlier_causes_no_precision_loss(spark, tmp_path):
    survey = SurveyBuilder()
    survey.complete(key(1), food_item(1e20), ("F", "5.2", 119, 0.25))
    survey.revise(1, "upsert", end_of_day(JANUARY), key(1), food_item(10))
    vintages = mpce_vintages(spark, survey.write(tmp_path / "tables"))
    assert_rows(vintages.select("vintage", "weighted_mpce"), (0, 1e20), (1, 10.25))


def test_each_vintage_matches_point_in_time_rebuild(spark, as_if_large, tmp_path):
    builder = build_edge_case_survey()
    days = [JANUARY, FEBRUARY]
    for revision in builder.rows["spend_revisions"]:
        revision["edited_at"] = end_of_day([*days, APRIL][revision["revision_id"] % 3])
    folder = builder.write(tmp_path / "tables")
    survey = Survey.open(spark, folder)
    revision_log = read_table(spark, folder, "spend_revisions")
    vintages = mpce_vintages(spark, folder, days=days)
    for day in days:
        latest_revisions = get_latest_revisions(
            revision_log.filter(F.col("edited_at") <= end_of_day(day))
        )
        rebuilt = replace(
            survey, spend=apply_latest_revisions(survey.spend, latest_revisions)
        )
        expected = weighted_mpce(rebuilt.capped("final_weight"))
        actual = vintages.filter(F.col("as_of") == day).select(*expected.columns)
        assert_tables_equal(actual.toArrow(), expected.toArrow())
