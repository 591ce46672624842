"""Tests for MPCE and budget shares against hand-calculated values."""

import logging
import random
from dataclasses import replace

import pytest

from hearthledger import STANDARD, Category, RecallRules, monitoring
from hearthledger.operators import audits, expenditure
from hearthledger.plans import households
from hearthledger.schema import SPEND, VISITS
from tests.builders import SurveyBuilder, key
from tests.comparing import rows_of

RICE = ("F", "5.1", 109, 100.0)


def test_spend_is_rescaled_to_food_visit_household_size(spark):
    builder = SurveyBuilder()
    builder.listed(key(1), multiplier=250)
    builder.spends(key(1), ("F", "5.1", 109, 800.0), ("C", "8.1", 309, 200.0))
    builder.spends(key(1), ("C", "10.1", 409, 1200.0), ("D", "14.10", 709, 6000.0))
    builder.spends(key(1), ("f", "5.1", 109, 999.0), (None, "5.1", 109, 999.0))
    builder.visited(key(1), ("F", 3), ("F", 5), ("F", None), ("C", 2), ("D", 5))
    household = builder.survey(spark).master().first()
    assert (household.e1, household.e2, household.e3) == (800, 300, 500)
    assert household.total_monthly_expenditure == 800 + 300 / 2 * 4 + 500 / 5 * 4
    assert (household.household_size, household.final_weight, household.mpce) == (
        4,
        2.5,
        450,
    )


def test_household_key_join_is_null_safe(spark):
    builder = SurveyBuilder()
    key_parts = [(None, None), (None, 1), (-1, None), (0, None), (1, None)]
    for value, (unit, division) in enumerate(key_parts):
        household_key = key(1, sample_su_no=unit, sample_sub_division_no=division)
        builder.complete(household_key, ("F", "5.1", 109, float(value)))
    master_df = builder.survey(spark).master()
    actual = rows_of(master_df, "sample_su_no", "sample_sub_division_no", "mpce")
    assert actual == [(*pair, value) for value, pair in enumerate(key_parts)]


def test_dropped_households_report_first_failed_check(spark):
    builder = SurveyBuilder()
    sizes = {2: (None, 1, 1), 3: (1, 0, None), 4: (0, 0, 1), 5: (0, 1, 1), 6: (1, 1, 1)}
    builder.complete(key(1))
    for household_no, visit_sizes in sizes.items():
        builder.listed(key(household_no))
        builder.spends(key(household_no), ("X", None, None, None))
        builder.visited(key(household_no), *zip("FCD", visit_sizes))
    survey = builder.survey(spark)
    assert rows_of(
        audits.get_dropped_households(survey.listing()), "sample_hhld_no", "outcome"
    ) == [
        (1, "no_spend"),
        (2, "no_food_size"),
        (3, "no_other_size"),
        (4, "zero_other_size"),
        (5, "food_size_not_positive"),
    ]
    assert rows_of(survey.master(), "sample_hhld_no", "mpce") == [(6, 0.0)]


def test_recall_period_and_category_edge_cases(spark):
    cases = [
        (" 013.1", None, 13, 10.0, "Durable Goods"),
        ("14", 409, 14, 10.0, "Education & Institutional Medical"),
        ("11.4", 899, 11, 10.0, "Conveyance, Services, Entertainment & Rent"),
        ("12.1", 579, 12, 120.0, "Pan, Tobacco & Intoxicants"),
        ("130.1", 1, 130, 120.0, None),
        ("+13.1", 1, None, 120.0, None),
        ("１３.1", 1, None, 120.0, None),
        ("13\n", 1, None, 120.0, None),
        ("0000000013", 1, None, 120.0, None),
        (None, 899, None, 10.0, None),
    ]
    builder = SurveyBuilder()
    for household_no, (section, item, *_) in enumerate(cases):
        builder.spends(key(household_no), ("C", section, item, 120.0))
    categorized_df = expenditure.categorize_lines(builder.table(spark, SPEND))
    actual = rows_of(
        categorized_df, "sample_hhld_no", "section_major", "monthly_value", "category"
    )
    assert actual == [
        (household_no, *case[2:]) for household_no, case in enumerate(cases)
    ]


def test_mpce_is_bitwise_identical_regardless_of_row_order(spark):
    rng, builder = random.Random(1), SurveyBuilder()
    lines = [("D", "13.1", item, rng.uniform(1, 90_000)) for item in range(30)]
    for household_no in range(40):
        builder.complete(key(household_no), *rng.sample(lines, len(lines)), size=3)
    survey = builder.survey(spark)
    master_df = replace(survey, spend=survey.spend.repartition(7)).master()
    assert master_df.select("mpce").distinct().count() == 1


def test_shares_are_ratios_of_weighted_totals_with_custom_method(spark):
    builder = SurveyBuilder()
    builder.complete(key(1), RICE, multiplier=300)
    builder.complete(key(2), ("C", "8.1", 309, 6000.0), multiplier=100)
    method = replace(
        STANDARD,
        recall=RecallRules(annual_sections=(8,)),
        categories=(
            Category("Cook's", "food", (5,)),
            Category("Fuel", "fuel", items=(309,)),
        ),
        cap_percentiles=0.5,
        classes=1,
    )
    marts = replace(builder.survey(spark), method=method).marts()
    assert rows_of(marts.households, "mpce", "winsor_scale_factor") == [
        (100, 1),
        (300, 0.6),
    ]
    spend = rows_of(marts.category_spend, "category", "category_spend")
    assert spend == [("Cook's", 100), ("Fuel", 500)]
    assert rows_of(marts.shares) == [pytest.approx((1, 1, 50, 50))]


def test_master_build_warns_on_data_quality_issues_without_failing(
    spark, tmp_path, caplog
):
    builder = SurveyBuilder()
    builder.complete(key(1), RICE)
    builder.listed(key(1), multiplier=None)
    builder.listed(key(2))
    with caplog.at_level(logging.WARNING):
        master_df = households.household_master(spark, builder.write(tmp_path))
    assert rows_of(master_df, "final_weight", "mpce") == [(None, 100), (1, 100)]
    assert "1 households are listed more than once" in caplog.text
    assert "Dropped 1 of 3 listed households" in caplog.text
    assert "Sector 1, uncapped: weighted MPCE 100.00 is 97.3% off" in caplog.text
    assert "Sector 2, uncapped: no estimate" in caplog.text


def test_warns_for_each_questionnaire_without_household_sizes(spark, caplog):
    builder = SurveyBuilder()
    builder.visited(key(1), ("F", 2), ("C", None), ("d", 2))
    monitoring.warn_on_missing_sizes(builder.table(spark, VISITS))
    assert [message[-1] for message in caplog.messages] == ["C", "D"]


def test_benchmark_tolerance_is_inclusive(spark):
    df = spark.sql(
        "VALUES (1, 105D, 1D), (2, 189D, 1D) AS t(sector, mpce, final_weight)"
    )
    gaps_df = audits.compare_to_benchmarks(
        {"only": df}, replace(STANDARD, benchmarks={1: 100, 2: 200})
    )
    actual = rows_of(gaps_df, "gap_pct", "within_tolerance", "stage_passed")
    assert actual == [(5, True, False), (5.5, False, False)]
