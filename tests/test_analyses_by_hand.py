"""Test welfare, weighting, price, market and repair logic against hand-computed results."""

import math
from dataclasses import replace
from datetime import timedelta

import pytest

from hearthledger import Category, Method, RecallRules
from hearthledger.models import demand, engel
from hearthledger.operators import (
    imputation,
    markets,
    people,
    prices,
    raking,
    sensitivity,
    welfare,
)
from hearthledger.operators.third_visit import with_third_visit
from hearthledger.plans.revisions import repair_and_rebuild
from hearthledger.schema import DURABLES, FOOD, KEY, PERSONS, PROFILES
from hearthledger.sources.releases import ReleaseStore
from hearthledger.sources.scratch import create_local_df
from tests.builders import SurveyBuilder, key
from tests.comparing import assert_rows
from tests.odd_survey import START


def food_item(amount: float) -> tuple:
    return "F", "5.1", 109, amount


def add_food_consumption(
    survey: SurveyBuilder, household: dict, item: int, quantity, value, **extra_fields
) -> None:
    amounts = {
        "total_consumption_quantity": quantity,
        "total_consumption_value_rs": value,
    }
    survey.add(FOOD, household, item_code=item, **amounts, **extra_fields)


@pytest.fixture(scope="module")
def four_people(spark):
    """Four rural persons, a household with a null weight, and one person in an unknown sector."""
    rows = [
        *[(1, 1, 100, 100, 1, 10), (1, 1, 300, 100, 1, 150)],
        *[(1, 2, 300, 50, 2, 120), (1, 2, 500, 100, 1, -5), (1, 2, 900, None, 3, 900)],
        (9, 1, 50, 100, 1, None),
    ]
    schema = (
        "sector int, state long, mpce double, multiplier long, household_size double, "
        "hospital_spend double"
    )
    return create_local_df(spark, rows, schema).selectExpr("*", "household_size AS p2")


def test_households_with_equal_mpce_share_a_fractile(four_people):
    assert_rows(
        welfare.compute_fractile_classes(four_people, 4),
        *[(1, 1, 1, 1, 100, 100, 100, 100 / 12), (1, 2, 2, 2, 300, 300, 300, 50)],
        *[(1, 4, 1, 1, 500, 500, 500, 500 / 12), (9, 1, 1, 1, 50, 50, 50, 100)],
    )


def test_gini_and_theil_indices(four_people):
    indices_df = welfare.compute_inequality(four_people)
    assert_rows(
        indices_df.drop("theil"),
        *[(1, None, 4, 300, 0.25), (1, 1, 2, 200, 0.25), (1, 2, 2, 400, 0.125)],
        *[(9, None, 1, 50, 0), (9, 1, 1, 50, 0)],
    )
    theil = (math.log(1 / 3) + 5 * math.log(5 / 3)) / 12
    assert_rows(indices_df.filter("state IS NULL").select("theil"), (theil,), (0,))
    between = (math.log(2 / 3) + 2 * math.log(4 / 3)) / 3
    decomposition_df = welfare.decompose_theil_index(
        four_people.filter("sector = 1"), ["state"]
    )
    assert_rows(
        decomposition_df,
        ("state", 2, theil, between, theil - between, 100 * between / theil),
    )


def test_poverty_and_hospital_burden_are_person_weighted(four_people):
    assert_rows(
        welfare.compute_poverty(four_people),
        *[(1, None, 180, 4, 0.25, 1 / 9, 4 / 81), (1, 1, 180, 2, 0.5, 2 / 9, 8 / 81)],
        *[(1, 2, 180, 2, 0, 0, 0), (9, None, 30, 1, 0, 0, 0), (9, 1, 30, 1, 0, 0, 0)],
    )
    assert_rows(
        welfare.compute_hospital_burden(four_people).filter("sector = 1"),
        *[
            (1, None, 4, 75, 50, 25, 25),
            (1, 1, 2, 100, 50, 50, 50),
            (1, 2, 2, 50, 50, 0, 0),
        ],
    )


def test_raking_redistributes_weight_of_dropped_household(spark):
    survey = SurveyBuilder()
    for household_no, (state, panel) in enumerate([(1, 1), (1, 2), (2, 1), (2, 2)]):
        survey.complete(key(household_no, state=state, panel=panel), food_item(1.0))
    survey.listed(key(8))
    survey.complete(key(9, sector=9), food_item(1.0), multiplier=None)
    raked_df = raking.rake(
        survey.survey(spark).listing(), [["state"], ["panel"]], sweeps=2
    )
    weights_df = raked_df.select("state", "panel", "raked_weight")
    assert_rows(weights_df, (1, 1, 1.8), (1, 2, 1.2), (2, 1, 1.2), (2, 2, 0.8))


def test_price_levels_scale_with_prices_despite_unit_errors(spark):
    survey = SurveyBuilder()
    low_price_lines = [
        (101, 4.0, 4.0),
        (101, 4.0, 4.0),
        (101, 2000.0, 2.0),
        (102, 10.0, 20.0),
    ]
    for state, lines in {
        1: low_price_lines,
        2: [(101, 10.0, 20.0), (102, 10.0, 40.0)],
    }.items():
        for line in lines:
            add_food_consumption(survey, key(1, state=state), *line)
    add_food_consumption(survey, key(2, state=3), 101, 1.0, 99.0, multiplier=None)
    price_levels_df = prices.compute_price_levels(
        survey.table(spark, FOOD), iterations=2
    )
    mart_df = spark.sql(
        "VALUES (1, 100D, 1D), (1, 900D, NULL) AS t(state, mpce, final_weight)"
    )
    assert_rows(
        prices.compute_real_mpce(mart_df, price_levels_df),
        (1, 2 / 3, 100, 150),
        (2, 4 / 3, None, None),
    )


def test_mean_mpce_under_each_recall_variant(spark):
    survey = SurveyBuilder()
    non_food_items = [
        ("C", "12.1", 579, 70.0),
        ("C", "10.1", 409, 120.0),
        ("D", "14.1", 709, 1200.0),
    ]
    survey.complete(key(1), food_item(100.0), *non_food_items, size=2)
    survey.complete(key(2), food_item(999.0), multiplier=None)
    variants = sensitivity.build_recall_variants(RecallRules())
    master_df = survey.survey(spark).master(sensitivity.recall_measures(variants))
    means = {
        "standard": 140,
        "no_conversion": 745,
        "sections_only": 195,
        "weekly_scaled": 255,
    }
    means["days_30_of_365"] = (170 + 1320 * 30 / 365) / 2
    expected = [(1, rule, mean, mean / 140) for rule, mean in means.items()]
    assert_rows(sensitivity.compare_recall_variants(master_df, variants), *expected)


@pytest.fixture(scope="module")
def reweighted():
    """A one-person household whose weight varies by visit, and a three-person household."""
    survey = SurveyBuilder()
    survey.listed(key(1))
    survey.spends(key(1), food_item(100.0))
    for code, multiplier, stated_spend in [
        ("F", 200, 40.0),
        ("F", 400, 60.0),
        ("C", None, 0.0),
    ]:
        survey.visited(
            key(1),
            (code, 1),
            multiplier=multiplier,
            usual_monthly_spend_rs=stated_spend,
        )
    survey.visited(key(1), ("D", 1), multiplier=0, online_spend_rs=35.0)
    survey.complete(key(2), food_item(600.0), size=3)
    return survey


def test_weighting_schemes_stated_spend_gap_and_online_spend(spark, reweighted):
    survey = replace(
        reweighted.survey(spark), method=Method(cap_percentiles=1, classes=1)
    )
    assert_rows(
        sensitivity.compare_weighting_schemes(
            survey.master(sensitivity.visit_weight_measures())
        ),
        *[(1, "level1", 2, 150, 175), (1, "F", 2, 125, 150)],
        *[(1, "C", 1, 200, 200), (1, "D", 2, 200, 200)],
    )
    measures = sensitivity.stated_spend_measure() | markets.online_spend_measures()
    mart_df = survey.mart(
        "final_weight", "total_monthly_expenditure", measures=measures
    )
    assert_rows(sensitivity.compute_stated_spend_gap(mart_df), (1, 1, 1, 50, 100, 2))
    assert_rows(markets.summarize_online_spend(mart_df), (1, 1, 2, 50, 17.5, 5))


@pytest.mark.parametrize(
    ("diary", "expected"),
    [
        ([("F", 1), ("C", 2), ("D", 3), ("F", 4)], ("F", 3, False)),
        ([("F", 3), ("C", 3), ("D", 3)], ("D", 0, False)),
        ([("F", 1), ("D", 2), ("C", 3)], ("C", 1, True)),
        ([("F", 3), ("C", 2), ("d", 1)], (None, 1, True)),
    ],
    ids=["logged again", "one sitting", "no weight", "no time"],
)
def test_third_visit_weight_and_fallback(spark, reweighted, diary, expected):
    log_builder = SurveyBuilder()
    for code, day in diary:
        visit = {"questionnaire_no": code, "visited_at": START + timedelta(days=day)}
        log_builder.rows["visit_log"].append(key(1) | visit)
    master_df = reweighted.survey(spark).master(sensitivity.visit_weight_measures())
    result_df = with_third_visit(
        master_df, log_builder.table(spark, "visit_log")
    ).filter("sample_hhld_no = 1")
    assert_rows(result_df.select("third_visit", "weight", "is_fallback"), expected)


def test_imputation_averages_equidistant_donors(spark):
    survey = SurveyBuilder()
    for household_no, (food_spend, durable_spend) in enumerate(
        [(100.0, 120.0), (300.0, 360.0), (300.0, 600.0)]
    ):
        survey.complete(
            key(household_no), food_item(food_spend), ("D", "14.1", 709, durable_spend)
        )
    survey.complete(key(10), food_item(400.0), size=2)
    survey.complete(key(11), food_item(120.0), multiplier=None)
    survey.listed(key(11))
    survey.complete(key(12, sector=9), food_item(100.0))
    households_df = survey.survey(spark).distinct_households(
        "e1", "e3", "p3", "household_size", measures=imputation.donor_measure()
    )
    imputed_df = imputation.impute_durables(households_df).drop(*KEY[:-1])
    assert_rows(
        imputed_df,
        (10, 3, 30, 200, 230),
        (11, 1, 10, 120, 130),
        (12, 0, None, 100, 100),
    )


@pytest.fixture(scope="module")
def shoppers():
    """Households with MPCE 100, 400, 100, 200. The second is listed twice; a median cap halves it."""
    survey = SurveyBuilder()
    survey.complete(key(1), food_item(60.0), food_item(40.0))
    lines = [food_item(100.0), ("D", "14.1", 709, 2400.0), ("F", "5.1", None, 100.0)]
    survey.complete(key(2), *lines, multiplier=200)
    survey.listed(key(2), None)
    survey.complete(
        key(3), food_item(100.0), ("F", "5.2", 119, 50.0), ("F", "5.2", 119, -50.0)
    )
    survey.complete(key(4), food_item(200.0), multiplier=0)
    add_food_consumption(survey, key(1), 101, 2.0, 20.0, home_produce_value_rs=7.0)
    add_food_consumption(survey, key(2), 101, 3.0, 60.0)
    add_food_consumption(survey, key(3), 101, 0.0, 60.0)
    hire_purchase = {
        "first_hand_purchase_value_rs": 1000.0,
        "whether_purchased_on_hire": "1",
    }
    survey.add(DURABLES, key(2), item_code=701, repair_cost_rs=10.0, **hire_purchase)
    for _ in range(2):
        second_hand_purchase = {
            "second_hand_purchase_value_rs": 50.0,
            "total_expenditure_rs": 50.0,
        }
        survey.add(DURABLES, key(1), item_code=701, **second_hand_purchase)
    for household_no, household_type in [(1, "1"), (2, "1"), (3, "1"), (3, "2")]:
        survey.add(PROFILES, key(household_no), household_type=household_type)
    head = {
        "relation_to_head_code": "1",
        "gender": "2",
        "age_in_years": 30,
        "meals_at_home": 45,
    }
    for _ in range(2):
        survey.add(PERSONS, key(1), **head, used_internet="2", meals_on_payment=15)
    survey.add(PERSONS, key(2), **head, used_internet="1", years_of_education=12)
    survey.add(PERSONS, key(2), age_in_years=14)
    survey.add(PERSONS, key(2), relation_to_head_code="1", gender="1", age_in_years=999)
    return survey


def build_single_class_survey(spark, builder):
    return replace(builder.survey(spark), method=Method(cap_percentiles=0.5, classes=1))


def test_tail_item_shares_and_market_sizes(spark, shoppers):
    survey = build_single_class_survey(spark, shoppers)
    mart_df = survey.mart(*KEY, "final_weight")
    item_spend_df = markets.aggregate_item_spend(survey.spend)
    assert_rows(
        markets.compare_tail_item_shares(mart_df, item_spend_df),
        *[
            (1, 109, 2, 25, 100),
            (1, 119, 0, 0, 0),
            (1, 709, 2, 50, 0),
            (1, None, 2, 25, 0),
        ],
    )
    market_sizes_df = markets.summarize_item_markets(mart_df, item_spend_df)
    assert_rows(
        market_sizes_df, (1, 1, 109, 3, 4, 100, 3600), (1, 1, 709, 1, 2, 50, 2400)
    )


def test_food_consumption_durable_markets_and_mpce_by_traits(spark, shoppers):
    mart_df = build_single_class_survey(spark, shoppers).mart(
        *KEY, "final_weight", "household_size"
    )
    consumption_df = markets.summarize_food_consumption(
        mart_df, shoppers.table(spark, FOOD)
    )
    assert_rows(consumption_df, (1, 1, 101, 2, 2, 17.5, 5))
    durable_markets_df = markets.summarize_durable_markets(
        mart_df, shoppers.table(spark, DURABLES)
    )
    assert_rows(durable_markets_df, (1, 1, 701, 3, 2000, 2000, 100, 20))
    traits_df = markets.compute_mpce_by_traits(
        mart_df, *(shoppers.table(spark, level) for level in (2, 3))
    )
    by_type_df = traits_df.filter("trait = 'household_type'").drop("trait")
    assert_rows(by_type_df, (1, "1", 3, 500 / 3, 100, 0), (1, None, 2, 100, 100, 0))


def test_deduplicates_members_and_treats_invalid_ages_as_unknown(spark, shoppers):
    mart_df = build_single_class_survey(spark, shoppers).mart(*KEY, "final_weight")
    level_dfs = {
        level: shoppers.table(spark, level)
        for level in (PERSONS, PROFILES, FOOD, DURABLES)
    }
    assert_rows(
        people.build_population_profile(mart_df, level_dfs[PERSONS]),
        (1, 1, "2", "30-59", 2, 3, 8, 200 / 3, 10),
        *[
            (1, 1, None, "0-14", 1, 2, 0, None, None),
            (1, 1, "1", "unknown", 1, 2, 0, None, None),
        ],
    )
    columns = (
        "household_type",
        "members",
        "children",
        "head_age",
        "head_gender",
        "durable_value",
    )
    assert_rows(
        people.build_wide_households(mart_df, level_dfs).select(
            "sample_hhld_no", *columns
        ),
        *[
            (1, "1", 1, 0, 30, "2", 50),
            (2, "1", 3, 1, 30, None, 0),
            (2, "1", 3, 1, 30, None, 0),
        ],
        *[(3, *[None] * 6), (4, *[None] * 6)],
    )


def test_engel_curves_recover_known_linear_coefficients(spark):
    rows = [
        (1, math.e, 1, [8, 2]),
        *[(1, math.e**2, 0.5, [6, 4])] * 2,
        (1, math.e**3, 1, [4, 6]),
    ]
    rows += [(1, 5, None, [0, 1]), (9, 5, 1, [1, None])]
    schema = (
        "sector int, mpce double, final_weight double, spend_by_category array<double>"
    )
    categories = (Category("Food", "food_share"), Category("Other", "other_share"))
    assert_rows(
        engel.fit_engel_curves(create_local_df(spark, rows, schema), categories),
        *[(1, "Food", 4, 0.6, 1, -0.2, 2 / 3), (1, "Other", 4, 0.4, 0, 0.2, 1.5)],
        *[(9, "Food", 1, 1, None, None, None), (9, "Other", 1, 0, None, None, None)],
    )


def test_recovers_known_elasticities_from_village_median_prices(spark):
    survey = SurveyBuilder()
    for village, price in enumerate([2, 4, 10]):
        for household_no, (mpce, markup) in enumerate(
            [(100.0, 0.5), (400.0 + village, 1.5)]
        ):
            household = key(household_no, fsu_serial_no=village)
            quantity = price**-0.7 * mpce**0.3
            survey.complete(
                household, food_item(mpce), multiplier=100 * (1 + household_no)
            )
            add_food_consumption(
                survey, household, 101, quantity, quantity * price * markup
            )
            add_food_consumption(survey, household, 102, quantity, quantity * 3)
    elasticities_df = demand.estimate_price_elasticities(
        survey.survey(spark).master(), survey.table(spark, FOOD)
    )
    assert_rows(elasticities_df, (1, 101, 6, -0.7, 0.3), (1, 102, 6, None, None))


def test_repairs_are_counted_and_idempotent(spark, tmp_path):
    survey = SurveyBuilder()
    uncapped_method = Method(cap_percentiles=1)
    survey.complete(
        key(1), food_item(100.0), food_item(100.0), (" f", "5.1", 109, 100.0)
    )
    survey.listed(key(1), 300)
    survey.listed(key(1), None)
    survey.listed(key(2, sample_su_no=7))
    survey.spends(key(2), food_item(50.0))
    survey.visited(key(2), ("F", 1), ("c", 1), ("D", 1))
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")

    first_run_df = repair_and_rebuild(
        spark, survey.write(tmp_path / "in"), first_dir, uncapped_method
    ).drop(*KEY)
    assert_rows(first_run_df, (3, 1, 100, 5, False, 200), (1, 1, 50, 1, True, None))
    report_df = ReleaseStore(spark, first_dir).current().read("repairs")
    assert_rows(report_df, (1, 1, 2), (14, 1, 2), (15, 1, 0))

    second_run_df = repair_and_rebuild(
        spark, first_dir, second_dir, uncapped_method
    ).drop(*KEY)
    assert_rows(second_run_df, (3, 1, 100, 5, False, 100), (1, 1, 50, 1, False, 50))
    report_df = ReleaseStore(spark, second_dir).current().read("repairs")
    assert_rows(report_df, (1, 0, 0), (14, 0, 0), (15, 0, 0))
