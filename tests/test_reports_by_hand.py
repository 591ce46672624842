"""Test sampling errors, profiles and comparisons on synthetic data against hand-computed values."""

from dataclasses import replace

import pytest

from hearthledger import Method
from hearthledger.plans import dashboard, markets, marts, revisions, sampling
from hearthledger.schema import FOOD, PERSONS, PROFILES
from tests.builders import SurveyBuilder, key
from tests.comparing import assert_rows
from tests.odd_survey import START

UNCAPPED_SINGLE_CLASS = Method(cap_percentiles=1.0, classes=1)
FOODS = "Food, Beverages & Tobacco"
FUELS = "Fuel & Light"


def food_item(amount: float) -> tuple:
    return "F", "5.1", 109, amount


def fuel_item(amount: float) -> tuple:
    return "C", "8.1", 309, amount


@pytest.fixture(scope="module")
def three_villages(tmp_path_factory):
    """Write three households: MPCE 100 and 300 in state 1, and 500 (higher weight) in state 2."""
    survey = SurveyBuilder()
    survey.complete(key(1), food_item(100))
    survey.complete(
        key(1, fsu_serial_no=2, sub_sample=2, panel=2), food_item(600), size=2
    )
    survey.complete(
        key(1, fsu_serial_no=3, state=2), food_item(250), fuel_item(250), multiplier=200
    )
    survey.rows["state_names"] = [{"state": 1, "state_name": "North"}]
    return survey.write(tmp_path_factory.mktemp("villages"))


def test_standard_errors_require_two_clusters_in_a_stratum(spark, three_villages):
    assert_rows(
        sampling.mpce_standard_errors(
            spark, three_villages, method=UNCAPPED_SINGLE_CLASS
        ),
        *[(1, 1, 2, 200, 100), (1, 2, 1, 500, None), (1, None, 3, 350, 50)],
    )


def test_half_sample_agreement(spark, three_villages):
    assert_rows(
        sampling.half_sample_agreement(
            spark, three_villages, method=UNCAPPED_SINGLE_CLASS
        ),
        *[
            (1, 1, 2, 100, 300, 50),
            (1, 2, 1, 500, None, None),
            (1, None, 3, 1100 / 3, 300, 10),
        ],
    )


def test_state_category_shares_are_relative_to_sector_shares(spark, three_villages):
    profile = dashboard.state_category_profile(
        spark, three_villages, method=UNCAPPED_SINGLE_CLASS
    )
    assert_rows(
        profile.filter("national_share > 0").drop("sector", "state"),
        ("North", FOODS, 100, 1200 / 17, 1700 / 12),
        ("North", FUELS, 0, 500 / 17, 0),
        ("2", FOODS, 50, 1200 / 17, 850 / 12),
        ("2", FUELS, 50, 500 / 17, 170),
    )
    assert profile.filter("state_share = 0 AND share_index IS NULL").count() == 12


def test_panel_seasonality_is_relative_to_annual_mean(spark, three_villages):
    seasonality = dashboard.panel_seasonality(
        spark, three_villages, method=UNCAPPED_SINGLE_CLASS
    )
    assert_rows(
        seasonality.filter(seasonality["category"] == FOODS).drop("sector", "category"),
        *[(1, 2, 200, 20_000 / 225), (2, 1, 300, 30_000 / 225)],
    )


def test_state_rank_depends_on_weighting(spark, tmp_path):
    survey = SurveyBuilder()
    survey.complete(key(1), food_item(100), multiplier=300)
    survey.complete(key(2), food_item(4500), size=9)
    survey.complete(key(3, state=2), food_item(250))
    assert_rows(
        dashboard.state_rank_stability(
            spark, survey.write(tmp_path), method=UNCAPPED_SINGLE_CLASS
        ),
        *[(1, "1", 2, 1, 2, 200, 400), (2, "2", 1, 1, 2, 250, 250)],
    )


def test_frequent_baskets_require_25_percent_support(spark, tmp_path):
    survey = SurveyBuilder()
    baskets = [(9, 10, 3), (9, 10, 10), (9, None), (4,), (3, 5)]
    for number, items in enumerate(baskets):
        for item in items:
            survey.add(FOOD, key(number), item_code=item, total_consumption_value_rs=1)
    for sector, value in [(1, 0), (2, 1), (9, 1)]:
        survey.add(
            FOOD, key(7, sector=sector), item_code=4, total_consumption_value_rs=value
        )
    assert_rows(
        markets.frequent_food_baskets(spark, survey.write(tmp_path)),
        *[
            (1, "3", 1, 2, 0.4),
            (1, "9", 1, 3, 0.6),
            (1, "10", 1, 2, 0.4),
            (1, "9,10", 2, 2, 0.4),
        ],
        (2, "4", 1, 1, 1),
    )


def test_revision_impact_reports_class_changes_and_removed_households(spark, tmp_path):
    survey = SurveyBuilder()
    for number in range(1, 5):
        survey.complete(key(number), food_item(100 * number), multiplier=100 * number)
    survey.revise(1, "upsert", START, key(1), food_item(500))
    survey.revise(2, "delete", START, key(4), food_item(None))
    assert_rows(
        revisions.revision_impact(
            spark, survey.write(tmp_path), replace(UNCAPPED_SINGLE_CLASS, classes=2)
        ),
        *[
            (1, 1, 2, 1, 1, 400),
            (1, 1, 1, 1, 2, 0),
            (1, 2, 1, 1, 3, 0),
            (1, 2, None, 1, 4, None),
        ],
    )


def test_compares_two_survey_rounds(spark, tmp_path):
    earlier, later = SurveyBuilder(), SurveyBuilder()
    earlier.complete(key(1), food_item(100), fuel_item(100))
    later.complete(key(1), food_item(75), fuel_item(225))
    later.complete(key(2, sector=2), food_item(80))
    earlier.deliver_levels(later)
    assert_rows(
        marts.round_comparison(spark, earlier.write(tmp_path), UNCAPPED_SINGLE_CLASS),
        *[(1, 1, 200, 300, 1.5, 50, 25), (2, 1, None, 80, None, None, 100)],
    )


def test_yes_takes_precedence_and_invalid_answers_count_as_unknown(spark, tmp_path):
    survey = SurveyBuilder()
    for number, answers in enumerate([["1"], ["2"], ["2", "1"], ["01"]], 1):
        survey.complete(key(number), food_item(100), multiplier=100 * number)
        for answer in answers:
            survey.add(4, key(number), used_ration_card=answer)
    survey.deliver_levels(survey)
    rates = markets.ownership_and_benefit_rates(
        spark, survey.write(tmp_path), method=UNCAPPED_SINGLE_CLASS
    )
    assert_rows(
        rates.filter("question IN ('used_ration_card', 'ration_rice')"),
        (1, 1, 4, "used_ration_card", 2, 1, 1, 4, 400 / 6),
        (1, 1, 4, "ration_rice", 0, 0, 4, 0, None),
    )


def test_sector_gap_reweights_rural_households_to_urban_trait_distribution(
    spark, tmp_path
):
    survey = SurveyBuilder()
    # (state, sector, education of household head, MPCE, weight)
    households = [
        *[(1, 1, "low", 100, 3), (1, 1, "high", 300, 1), (1, 1, None, 50, 4)],
        *[(1, 2, "low", 200, 1), (1, 2, "high", 400, 3), (1, 2, None, 600, 1)],
        *[(2, 2, "low", 1000, 5), (2, 1, "low", 70, 0), (3, 9, "low", 70, 1)],
    ]
    for number, (state, sector, education, mpce, weight) in enumerate(households):
        household = key(number, state=state, sector=sector)
        survey.complete(household, food_item(mpce), multiplier=100 * weight)
        survey.add(PROFILES, household, household_type="1", social_group="1")
        survey.add(
            PERSONS,
            household,
            relation_to_head_code="1",
            education_level_code=education,
        )
        survey.add(
            PERSONS, household, relation_to_head_code="2", education_level_code="other"
        )
    assert_rows(
        markets.like_for_like_sector_gap(
            spark, survey.write(tmp_path), UNCAPPED_SINGLE_CLASS
        ),
        (1, 100, 400, 50, 80, 150, 350, 250),
        (2, None, 1000, None, 0, None, None, None),
        (None, 100, 700, 50, 40, 150, 350, 250),
    )
