"""Tests for spend line revision history and food quantity cleaning, using synthetic data."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from hearthledger.cli import main
from hearthledger.operators import medians
from hearthledger.operators.revisions import (
    apply_latest_revisions,
    get_latest_revisions,
)
from hearthledger.plans import revisions
from hearthledger.schema import FOOD, SPEND, level_types
from hearthledger.sources.tables import read_level, read_table
from tests.builders import SurveyBuilder, key
from tests.comparing import assert_rows, assert_tables_equal, rows_of
from tests.odd_survey import START, build_edge_case_survey


def food_item(amount: float | None) -> tuple:
    return "F", "5.1", 109, amount


def day(offset: int):
    return START + timedelta(days=offset)


def test_each_version_is_closed_by_next_revision(spark, tmp_path):
    builder = SurveyBuilder()
    builder.spends(key(1), food_item(10), food_item(10), ("C", "8.1", None, 7))
    edits = [
        (5, "upsert", 1, 11),
        (5, "upsert", 1, 11),
        (6, "upsert", 1, 12),
        (2, "delete", 2, 0),
    ]
    for revision_id, operation, edit_day, value in [
        *edits,
        (1, "upsert", 4, 13),
        (9, "Delete", 5, 0),
    ]:
        builder.revise(revision_id, operation, day(edit_day), key(1), food_item(value))
    builder.revise(7, "delete", day(1), key(2), food_item(None))
    builder.revise(8, "upsert", day(3), key(2), food_item(20))
    input_dir = builder.write(tmp_path / "tables")
    output_dir = str(tmp_path / "history")
    day_offsets = (
        F.timestamp_diff("DAY", F.lit(START), bound)
        for bound in ("valid_from", "valid_to")
    )
    columns = [
        "sample_hhld_no",
        "value_in_rs",
        "revision_id",
        *day_offsets,
        "closed_by",
    ]
    for _ in range(2):
        assert_rows(
            revisions.spend_line_history(spark, input_dir, output_dir).select(*columns),
            *[(1, 10, None, None, 1, 5)] * 2,
            *[(1, 11, 5, 1, 1, 6), (1, 12, 6, 1, 2, 2), (1, 13, 1, 4, None, None)],
            *[(1, 7, None, None, None, None), (2, 20, 8, 3, None, None)],
        )

    assert (
        main(
            ["rewind", output_dir, "2002-01-01T22:00", "--save", str(tmp_path / "then")]
        )
        == 0
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "then")), "value_in_rs") == [
        (7,),
        (12,),
    ]


def test_as_of_snapshot_matches_revision_log_replay(spark, as_if_large, tmp_path):
    input_dir = build_edge_case_survey().write(tmp_path / "tables")
    output_dir = str(tmp_path / "history")
    revisions.spend_line_history(spark, input_dir, output_dir)
    spend_df = read_level(spark, input_dir, SPEND)
    log_df = read_table(spark, input_dir, "spend_revisions")
    for hours in (-1, 0, 1.5, 3):
        as_of = START + timedelta(hours=hours)
        expected_df = apply_latest_revisions(
            spend_df, get_latest_revisions(log_df.filter(F.col("edited_at") <= as_of))
        )
        assert_tables_equal(
            revisions.spend_as_of(spark, output_dir, as_of).toArrow(),
            expected_df.toArrow(),
        )


@pytest.mark.parametrize("rows_in_task", [5, medians.ROWS_IN_TASK])
def test_cleans_quantities_using_most_local_reference_price(
    spark, tmp_path, caplog, monkeypatch, rows_in_task
):
    monkeypatch.setattr(medians, "ROWS_IN_TASK", rows_in_task)
    caplog.set_level("INFO", "hearthledger")
    # Input (location, item, quantity, value), then expected (area, price, action, clean quantity).
    cases = [
        (({}, 101, 1, 10), ("fsu", 10, "kept", 1)),
        (({}, 101, 1, 20), ("fsu", 10, "kept", 1)),
        (({}, 101, 1, 30), ("fsu", 10, "kept", 1)),
        (({}, 101, 200, 10), ("fsu", 10, "kept", 200)),
        (({}, 101, 2000, 20), ("fsu", 10, "rescaled", 2)),
        (({}, 101, None, 45), ("fsu", 10, "imputed", 4.5)),
        (({}, 101, -1, 5), ("fsu", 10, "imputed", 0.5)),
        (({}, 101, 3, 0), ("fsu", 10, "unchecked", 3)),
        (({"fsu_serial_no": 2}, 101, 1, 40), ("district", 15, "kept", 1)),
        (({"district": 2}, 101, 1, 50), ("state", 20, "kept", 1)),
        (({"sector": 2}, 101, 0, 60), ("nation", 20, "imputed", 3)),
        (({}, 102, 9000, 1), (None, None, "unchecked", 9000)),
        (({}, None, None, 1), (None, None, "unchecked", None)),
    ]
    builder = SurveyBuilder()
    output_dir = str(tmp_path / "clean")
    for household_no, ((location, item, quantity, value), _) in enumerate(cases):
        amounts = {
            "total_consumption_quantity": quantity,
            "total_consumption_value_rs": value,
        }
        builder.add(FOOD, key(household_no, **location), item_code=item, **amounts)
    input_dir = builder.write(tmp_path / "tables")
    cleaned_df = revisions.clean_food_quantities(spark, input_dir, output_dir)
    actual_df = cleaned_df.select("sample_hhld_no", *cleaned_df.columns[-4:])
    assert_rows(
        actual_df,
        *(
            (household_no, *expected)
            for household_no, (_, expected) in enumerate(cases)
        ),
    )
    stored_df = read_table(spark, output_dir, revisions.CLEAN_FOOD)
    assert rows_of(stored_df, *level_types(FOOD)) == rows_of(
        read_level(spark, input_dir, FOOD)
    )
    assert "Food quantities imputed: 3" in caplog.text
