"""Test the item mart, drift and price indices on a synthetic second wave against hand-computed values."""

import math

import numpy as np
import pytest

from hearthledger import Method
from hearthledger.cli import main
from hearthledger.operators.drift import compute_column_drift
from hearthledger.plans import waves
from hearthledger.schema import DURABLES, FOOD, HOUSEHOLDS, KEY, SPEND, VISITS
from hearthledger.sources.releases import ReleaseStore
from tests.builders import SurveyBuilder, key
from tests.comparing import assert_rows, rows_of


def food(amount: float) -> tuple:
    return "F", "5.1", 109, amount


def add_food_consumption(
    survey: SurveyBuilder,
    household_key: dict,
    item_code,
    quantity,
    value,
    level=FOOD,
    **fields,
) -> None:
    amounts = {
        "total_consumption_quantity": quantity,
        "total_consumption_value_rs": value,
    }
    survey.add(level, household_key, item_code=item_code, **amounts, **fields)


def write_raw_survey(survey: SurveyBuilder, raw_dir, *levels: int) -> str:
    raw_dir.mkdir(exist_ok=True)
    for level in levels:
        (raw_dir / f"level_{level}.csv").write_text("\n".join(survey.raw_lines(level)))
    return str(raw_dir)


@pytest.fixture
def consumers():
    survey = SurveyBuilder()
    survey.complete(key(1), food(100))
    survey.listed(key(1), 250)
    survey.complete(key(2), food(400), multiplier=None)
    add_food_consumption(survey, key(1), 101, 2, 30, home_produce_value_rs=10)
    add_food_consumption(survey, key(1), 101, None, 5)
    add_food_consumption(survey, key(1), None, None, None)
    add_food_consumption(survey, key(3), 101, 1, 8, level=6)
    survey.add(9, key(2), item_code=411, value_rs=120)
    survey.add(9, key(2), item_code=421, value_rs=120)
    survey.add(12, key(2), item_code=401, quantity=3, value_rs=240)
    for new_count, used_count in [(1, 2), (None, 4), (None, None)]:
        purchase_counts = {
            "first_hand_purchase_number": new_count,
            "second_hand_purchase_number": used_count,
        }
        survey.add(
            DURABLES,
            key(1),
            item_code=701,
            total_expenditure_rs=1200,
            **purchase_counts,
        )
    return survey


def test_item_mart_unions_levels_with_different_schemas(
    spark, consumers, tmp_path, caplog
):
    consumers.deliver_levels(consumers)
    consumers.deliver("level_8.csv", ["too,narrow"])
    method = Method(cap_percentiles=0.75, classes=2)
    mart_df = waves.item_consumption_mart(
        spark, consumers.write(tmp_path), method=method
    )
    assert_rows(
        mart_df.drop(*KEY[:-1]),
        (1, 5, 101, 2, 35, 10, 2, 1, 1, 3.5),
        (1, 5, None, 1, None, None, None, 1, 1, 3.5),
        (1, 13, 701, 3, 300, None, 7, 1, 1, 3.5),
        (2, 9, 411, 1, 10, None, None, 2, 250 / 400, None),
        (2, 9, 421, 1, 120, None, None, 2, 250 / 400, None),
        (2, 12, 401, 1, 20, None, 3, 2, 250 / 400, None),
        (3, 6, 101, 1, 8, None, 1, None, None, None),
    )
    assert "Going on without levels [8, 10]" in caplog.text


def test_rerun_on_raw_directory_replaces_item_mart(spark, consumers, tmp_path):
    def run_items_command(*levels):
        exit_code = main(
            [
                "items",
                write_raw_survey(consumers, tmp_path / "raw", *levels),
                output_dir,
            ]
        )
        release = ReleaseStore(spark, output_dir).current()
        return exit_code, release and set(
            rows_of(release.read(waves.ITEM_MART), "level")
        )

    output_dir = str(tmp_path / "out")
    assert run_items_command(HOUSEHOLDS, SPEND, 9) == (1, None)
    assert run_items_command(VISITS) == (0, {(9,)})
    (tmp_path / "raw" / "level_9.csv").write_text("too,narrow")
    assert run_items_command(12) == (0, {(12,)})


def test_drift_reports_swapped_columns_unit_changes_and_new_codes(
    spark, tmp_path, caplog
):
    baseline = SurveyBuilder()
    current = SurveyBuilder()
    for item_code, quantity, source in [
        (101, 1, "1"),
        (101, 2, "1"),
        (102, 3, "2"),
        (103, 4, None),
    ]:
        add_food_consumption(
            baseline, key(1), item_code, quantity, 10 * quantity, source=source
        )
    for item_code, value, source in [
        (101, 10, "01"),
        (104, 30, "2"),
        (105, 40, None),
    ] * 2:
        add_food_consumption(
            current,
            key(2),
            item_code,
            100 * value,
            value,
            source=source,
            home_produce_quantity=1,
        )
    raw_dir = write_raw_survey(current, tmp_path / "raw", FOOD)
    output_dir = str(tmp_path / "drift")
    tables_dir = baseline.write(tmp_path / "tables")
    assert (
        main(["drift", raw_dir, tables_dir, "--limit", "0.5", "--save", output_dir])
        == 0
    )
    assert_rows(
        spark.read.parquet(output_dir),
        (5, "item_code", "code", 0, 0, 2 / 3, 2),
        (5, "source", "code", 25, 100 / 3, 2 / 3, 1),
        (5, "home_produce_quantity", "amount", 100, 0, None, None),
        (5, "home_produce_value_rs", "amount", 100, 100, None, None),
        (5, "total_consumption_quantity", "amount", 0, 0, 1, None),
        (5, "total_consumption_value_rs", "amount", 0, 0, 1 / 6, None),
        (5, "multiplier", "amount", 0, 0, 0, None),
    )
    drifted_columns = [
        message.split()[2] for message in caplog.messages if "has drifted" in message
    ]
    assert drifted_columns == ["item_code", "source", "total_consumption_quantity"]


def test_distances_across_partitions_are_exact_and_symmetric(spark, as_if_large):
    def compute_distances(baseline_df, current_df):
        drift_df = compute_column_drift(
            spark, {SPEND: baseline_df}, {SPEND: current_df}
        )
        return dict(rows_of(drift_df, "column_name", "distance"))

    rng = np.random.default_rng(2)
    samples = []
    spend_dfs = []
    for size, scale in [(700, 1), (1100, 1.1)]:
        survey, values = SurveyBuilder(), np.sort(
            np.rint(rng.normal(0, 300, size)) * scale
        )
        survey.spends(key(1), *map(food, values))
        samples.append(values)
        spend_dfs.append(survey.table(spark, SPEND))
    ecdfs = [
        values.searchsorted(np.hstack(samples), "right") / len(values)
        for values in samples
    ]
    distances = compute_distances(*spend_dfs)
    assert distances["value_in_rs"] == np.abs(ecdfs[0] - ecdfs[1]).max()
    assert distances == compute_distances(*reversed(spend_dfs))
    assert (
        distances["section"] == distances["item_code"] == distances["multiplier"] == 0
    )


def test_price_indices_and_real_growth(spark, tmp_path):
    baseline = SurveyBuilder()
    current = SurveyBuilder()
    baseline.complete(key(1), food(100))
    current.complete(key(1), food(300))
    # The unit price of rice rises from 10 to 20, despite an outlier quantity in grams; milk stays at 5.
    for quantity, value in [(1, 10), (1000, 10), (1, 10), (0, 99)]:
        add_food_consumption(baseline, key(1), 101, quantity, value)
    for value in (15, 25):
        add_food_consumption(current, key(1), 101, 1, value, multiplier=50)
    add_food_consumption(baseline, key(1), 102, 2, 10)
    add_food_consumption(current, key(1), 102, 6, 30)
    add_food_consumption(current, key(1), 103, 1, 77)
    add_food_consumption(baseline, key(2, state=2), 101, 1, 10)
    add_food_consumption(current, key(2, state=2), 101, 1, 30)
    baseline.deliver_levels(current)
    state_1_fisher = math.sqrt(70 / 40 * 50 / 40)
    pooled_fisher = math.sqrt(100 / 50 * 80 / 50)
    assert_rows(
        waves.food_inflation_between_rounds(spark, baseline.write(tmp_path)),
        (1, 1, 2, 70 / 40, 50 / 40, state_1_fisher, 3, 3 / state_1_fisher),
        (1, 2, 1, 3, 3, 3, None, None),
        (1, None, 3, 100 / 50, 80 / 50, pooled_fisher, 3, 3 / pooled_fisher),
    )
