"""Test the wide mart on synthetic households with many food records."""

from hearthledger.operators.people import build_wide_households
from hearthledger.plans.marts import household_wide_mart
from hearthledger.schema import DURABLES, FOOD, HOUSEHOLDS, KEY, PERSONS, PROFILES
from tests.builders import SurveyBuilder, key
from tests.comparing import count_exchange_rows


def test_each_food_record_is_shuffled_once(spark, as_if_large):
    survey = SurveyBuilder()
    for household_number in range(100):
        survey.listed(key(household_number))
        for item_code in range(20):
            survey.add(FOOD, key(household_number), item_code=item_code)
    level_dfs = {
        level: survey.table(spark, level)
        for level in (PERSONS, PROFILES, FOOD, DURABLES)
    }
    wide_df = build_wide_households(
        survey.table(spark, HOUSEHOLDS).select(*KEY), level_dfs
    )
    # Besides the food records, allow one shuffled food aggregate per household,
    # plus the household row for each of up to four joins.
    assert 2000 < count_exchange_rows(wide_df) <= 2000 + 5 * 100
