"""Summaries of household members, profiles and yes/no survey answers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import (
    alias_columns,
    single_distinct_value,
    sum_or_zero,
    weighted_mean,
)
from hearthledger.operators.gathering import repartition_by_household
from hearthledger.operators.grouping import union_tables
from hearthledger.operators.joins import join_household_details, with_household_columns
from hearthledger.schema import (
    DURABLES,
    FOOD,
    KEY,
    PERSONS,
    PROFILES,
    SEGMENT,
    payload_types,
)

YES, NO = 1, 2
KNOWN_AGE = "IF(age_in_years BETWEEN 0 AND 120, age_in_years, NULL)"
AGE_BANDS = {"0-14": 14, "15-29": 29, "30-59": 59, "60+": 120}
MEALS_AWAY = (
    "meals_from_school",
    "meals_from_employer",
    "meals_from_others",
    "meals_on_payment",
)

# All but one of the string columns in the rations, benefits and goods levels are yes/no questions.
QUESTIONS = {
    level: [
        name
        for name, data_type in payload_types(level).items()
        if data_type == "string" and name != "television_service"
    ]
    for level in (4, 7, 11)
}


def build_wide_households(
    mart: DataFrame, levels: Mapping[int, DataFrame]
) -> DataFrame:
    """Join each mart row to its profile and to summaries of its members, food and durables.

    Exact duplicates are dropped, and conflicting answers become null. A level's columns are all
    null for a household with no rows in that level. Each level is aggregated to one row per key
    in a single shuffle before it is joined, which prevents join fan-out.
    """
    is_head = "relation_to_head_code = '1'"
    item_count = F.expr("BIGINT(size(collect_set(item_code)))")
    aggs_by_level = {
        PERSONS: {
            "members": F.count("*"),
            "children": F.expr(f"count_if({KNOWN_AGE} < 15)"),
            "head_age": single_distinct_value(f"IF({is_head}, {KNOWN_AGE}, NULL)"),
            "head_gender": single_distinct_value(f"IF({is_head}, gender, NULL)"),
        },
        FOOD: {
            "food_items": item_count,
            "food_value": sum_or_zero("total_consumption_value_rs"),
            "home_produce_value": sum_or_zero("home_produce_value_rs"),
        },
        DURABLES: {
            "durable_items": item_count,
            "durable_value": sum_or_zero("total_expenditure_rs"),
        },
    }
    profile_aggs = {
        name: single_distinct_value(name) for name in payload_types(PROFILES)
    }
    wide = mart
    for level, level_aggs in aggs_by_level.items():
        deduplicated = repartition_by_household(
            levels[level], levels[level].columns
        ).distinct()
        wide = join_household_details(
            wide, deduplicated.groupBy(*KEY).agg(*alias_columns(level_aggs))
        )
    # Join the widest level last to avoid shuffling its columns in later joins.
    profiles = repartition_by_household(levels[PROFILES], levels[PROFILES].columns)
    wide = join_household_details(
        wide, profiles.groupBy(*KEY).agg(*alias_columns(profile_aggs))
    )
    return wide.select(
        *mart.columns,
        *profile_aggs,
        *(name for aggs in aggs_by_level.values() for name in aggs),
    )


def build_population_profile(mart: DataFrame, persons: DataFrame) -> DataFrame:
    """Summarize population, schooling, internet use and meals away by segment, gender and age band."""
    age_band_cases = " ".join(
        f"WHEN {KNOWN_AGE} <= {max_age} THEN '{band}'"
        for band, max_age in AGE_BANDS.items()
    )
    internet_use = f"CASE used_internet WHEN '{YES}' THEN 100 WHEN '{NO}' THEN 0 END"
    meals_away = " + ".join(f"coalesce({name}, 0L)" for name in MEALS_AWAY)
    total_meals = f"{meals_away} + coalesce(meals_at_home, 0)"
    meals_away_pct = (
        f"try_divide(100 * sum(({meals_away}) * weight), sum(({total_meals}) * weight))"
    )
    return (
        with_household_columns(
            persons.distinct(), mart.filter("final_weight > 0"), "mpce_quintile"
        )
        .groupBy(
            *SEGMENT,
            "gender",
            F.expr(f"CASE {age_band_cases} ELSE 'unknown' END AS age_band"),
        )
        .agg(
            F.sum("listings").alias("persons"),
            F.sum("weight").alias("persons_represented"),
            weighted_mean("coalesce(years_of_education, 0)", "weight").alias(
                "mean_school_years"
            ),
            weighted_mean(internet_use, "weight").alias("internet_pct"),
            F.expr(f"{meals_away_pct} AS meals_away_pct"),
        )
    )


def compute_answer_rates(mart: DataFrame, levels: Mapping[int, DataFrame]) -> DataFrame:
    """Compute answer counts and yes rates for the levels' `QUESTIONS`, by sector and quintile.

    When a household has multiple rows, yes takes precedence over no, and no over unknown.
    """
    questions = [(level, question) for level in levels for question in QUESTIONS[level]]
    answer_cases = f"WHEN '{YES}' THEN {YES} WHEN '{NO}' THEN {NO}"
    coded_answers = union_tables(
        df.selectExpr(
            *KEY,
            *(f"CASE {q} {answer_cases} END AS {q}_{level}" for q in QUESTIONS[level]),
        )
        for level, df in levels.items()
    )
    answers = F.array(*(F.min(f"{question}_{level}") for level, question in questions))
    labels = ", ".join(
        f"struct({level} AS level, '{q}' AS question)" for level, q in questions
    )
    return (
        join_household_details(
            mart.filter("final_weight > 0"),
            coded_answers.groupBy(*KEY).agg(answers.alias("answers")),
        )
        .selectExpr("*", f"explode(sequence(0, {len(questions) - 1})) AS no")
        .withColumn("answer", F.expr("answers[no]"))
        .groupBy(*SEGMENT, "no")
        .agg(
            F.expr(f"array({labels})[no] AS label"),
            F.expr(f"count_if(answer = {YES}) AS yes_households"),
            F.expr(f"count_if(answer = {NO}) AS no_households"),
            F.expr("count_if(answer IS NULL) AS unknown_households"),
            sum_or_zero(f"IF(answer = {YES}, final_weight, NULL)").alias(
                "yes_represented"
            ),
            weighted_mean(f"100 * INT(answer = {YES})").alias("yes_pct"),
        )
        .selectExpr(*SEGMENT, "label.*", f"* EXCEPT ({', '.join(SEGMENT)}, no, label)")
    )
