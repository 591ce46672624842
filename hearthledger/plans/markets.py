"""Market research jobs covering household purchases, regional demand and prices."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hearthledger.method import STANDARD, Method
from hearthledger.operators import markets, matching, people, prices, reach
from hearthledger.operators.baskets import find_frequent_itemsets
from hearthledger.parallel import run_together
from hearthledger.plans.ingest import NAMED_FILES
from hearthledger.schema import DURABLES, FOOD, KEY, PERSONS, PROFILES, SPEND
from hearthledger.sources.delivery import ArchivedDelivery
from hearthledger.sources.extraction import Extraction
from hearthledger.sources.releases import ReleaseStore
from hearthledger.sources.scratch import create_local_df
from hearthledger.sources.tables import read_level
from hearthledger.survey import ANALYSIS_LEVELS, Survey, filter_by_sector

log = logging.getLogger(__name__)

ANSWER_RATES_SCHEMA = (
    "sector int, mpce_quintile int, level int, question string, yes_households bigint, "
    "no_households bigint, unknown_households bigint, yes_represented double, yes_pct double"
)


def top_tail_drivers(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Compare item spend shares between capped households and all other households.

    If a few durables dominate, the upper tail reflects large purchases rather than a higher
    standard of living, which justifies capping it.
    """
    survey = Survey.open(spark, data_dir, method)
    item_spend = markets.aggregate_item_spend(survey.spend, method.recall)
    return markets.compare_tail_item_shares(
        survey.capped(*KEY, "final_weight"), item_spend
    )


def item_market_size(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Estimate each item's market size (buyers and annual spend) by sector and quintile."""
    survey = Survey.open(spark, data_dir, method)
    item_spend = markets.aggregate_item_spend(survey.spend, method.recall)
    return markets.summarize_item_markets(survey.mart(*KEY, "final_weight"), item_spend)


def food_consumption_by_quintile(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Compare per-capita food quantity, price paid and home-grown share across quintiles.

    Per-capita quantities use the quintile's whole population, including non-consuming households.
    """
    mart = Survey.open(spark, data_dir, method).mart(
        *KEY, "final_weight", "household_size"
    )
    return markets.summarize_food_consumption(mart, read_level(spark, data_dir, FOOD))


def durable_purchase_mix(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Break down annual spend on each durable into new, hire-purchase, second-hand and repairs."""
    mart = Survey.open(spark, data_dir, method).mart(*KEY, "final_weight")
    return markets.summarize_durable_markets(
        mart, read_level(spark, data_dir, DURABLES)
    )


def online_spend_by_quintile(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Summarise online purchases and their share of spending, by sector and quintile."""
    mart = Survey.open(spark, data_dir, method).mart(
        "final_weight",
        "total_monthly_expenditure",
        measures=markets.online_spend_measures(),
    )
    return markets.summarize_online_spend(mart)


def mpce_by_household_traits(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Summarise MPCE by livelihood, social group, ration card, fuel and household head traits."""
    mart = Survey.open(spark, data_dir, method).mart(*KEY, "final_weight")
    persons, profiles = (
        read_level(spark, data_dir, level) for level in (PERSONS, PROFILES)
    )
    return markets.compute_mpce_by_traits(mart, persons, profiles, method.classes)


def like_for_like_sector_gap(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Estimate the urban-rural gap explained by state, livelihood, social group and education."""
    mart = Survey.open(spark, data_dir, method).capped(*KEY, "final_weight")
    persons, profiles = (
        read_level(spark, data_dir, level) for level in (PERSONS, PROFILES)
    )
    return matching.compute_matched_gap(
        mart, markets.extract_household_traits(persons, profiles)
    )


def approx_item_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct counts of households and FSUs reporting each item, per state and overall.

    The per-state sketches are published as `item_sketches` for `reach.estimate_reach_in_states`.
    """
    sketches = reach.build_reach_sketches(read_level(spark, data_dir, SPEND))
    return reach.estimate_reach_by_state(
        ReleaseStore(spark, out_dir).replace("item_sketches", sketches)
    )


def frequent_food_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent food itemsets with at least 25% support among rural or urban households."""
    return find_frequent_itemsets(read_level(spark, data_dir, FOOD))


def state_price_levels(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Compute each state's food price level and compare MPCE across states in real terms.

    A price level above 1 indicates a costlier state, where nominal MPCE overstates real spending.
    """
    survey = Survey.open(spark, data_dir, method)
    food = filter_by_sector(read_level(spark, data_dir, FOOD), method)
    inputs = run_together(
        spark,
        {
            "mart": lambda: survey.mart("state", "final_weight"),
            "levels": lambda: prices.compute_price_levels(food),
        },
    )
    return prices.compute_real_mpce(**inputs)


def population_profile(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Summarise education, internet use and meals away from home by quintile, gender and age."""
    mart = Survey.open(spark, data_dir, method).mart(*KEY, "final_weight")
    return people.build_population_profile(mart, read_level(spark, data_dir, PERSONS))


def ownership_and_benefit_rates(
    spark: SparkSession,
    data_dir: str,
    named_files: Mapping[int, str] = NAMED_FILES,
    method: Method = STANDARD,
) -> DataFrame:
    """Compute rates of goods ownership, online ordering and receipt of rations or benefits.

    Responses come from levels 4, 7 and 11 of the archived raw delivery, and quintiles are derived
    from the same delivery. If all three levels or any required analysis level is missing, logs an
    error and returns an empty DataFrame.
    """
    extraction = Extraction(ArchivedDelivery(spark, data_dir), named_files=named_files)
    responses = {
        level: extraction.level(level)
        for level in people.QUESTIONS
        if level in extraction.loaded
    }
    if not responses or not extraction.loaded.keys() >= set(ANALYSIS_LEVELS):
        log.error(
            "There are no rates: only levels %s are loaded", list(extraction.loaded)
        )
        return create_local_df(spark, [], ANSWER_RATES_SCHEMA)
    return people.compute_answer_rates(
        extraction.survey(method).mart(*KEY, "final_weight"), responses
    )
