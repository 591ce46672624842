"""A small synthetic test survey with deliberate data quality issues.

Covers nulls in nearly every optional column, duplicate rows and keys, zero and negative amounts,
many tied households, a sector with a single household, and a sector with no weight.
"""

import random
from datetime import UTC, datetime, timedelta

from hearthledger.schema import (
    DURABLES,
    FOOD,
    HOUSEHOLDS,
    LEVEL_TABLES,
    PERSONS,
    PROFILES,
    SPEND,
    VISITS,
    payload_types,
)
from tests.builders import SurveyBuilder, key

ITEMS = [
    ("F", "5.1", 109),
    ("F", "6.2", 119),
    ("C", "8.1", 309),
    ("C", "10.1", 409),
    ("C", "10.3", 449),
    ("C", "11.4", 899),
    ("C", "12.1", 579),
    ("D", "13.1", 609),
    ("D", "14.10", 709),
]
EDGE_CASE_SECTIONS = [
    None,
    "",
    " 013.1",
    "13",
    "B.2",
    "15.1",
    "+5.1",
    "1234567890.1",
    "\t5.1",
    ".5",
]
EDGE_CASE_CODES = [None, "f", " D", "X"]
START = datetime(2001, 12, 31, 22, tzinfo=UTC)


def build_edge_case_survey(seed: int = 7) -> SurveyBuilder:
    rng, survey = random.Random(seed), SurveyBuilder()
    households = [
        key(
            i // 2,
            sector=1 + i % 2,
            state=1 + i % 5,
            district=1 + i % 3,
            fsu_serial_no=1 + i % 20 // 2 + i // 60 * 10,
            panel=1 + i % 3,
            sub_sample=1 + i // 7 % 2,
            sample_su_no=rng.choice([None, 1, -1]),
            sample_sub_division_no=rng.choice([None, None, 0, 1]),
        )
        for i in range(120)
    ]
    for household in households:
        _populate_household(survey, household, rng)
    for i in range(12):
        survey.complete(
            key(500 + i, sector=1 + i % 2, state=9), ("F", "5.1", 109, 240.0)
        )
    survey.complete(key(600, sector=9), ("F", "5.1", 109, 60.0))
    survey.complete(key(601, sector=7), ("F", None, None, 0.0), multiplier=None)
    survey.complete(key(602, sector=8), ("F", "5.1", 109, -5.0), multiplier=0)

    _add_revisions(survey, households, rng)
    _add_diary_and_details(survey, households, random.Random(seed))
    for rows in survey.rows.values():
        rows.extend(rng.sample(rows, len(rows) // 10))
        rng.shuffle(rows)
    survey.rows["state_names"] = [
        {"state": 1, "state_name": "Côte, Nord & Sud"},
        {"state": 77, "state_name": "Unused"},
    ]
    _add_raw_files(survey)
    return survey


def _populate_household(
    survey: SurveyBuilder, household: dict, rng: random.Random
) -> None:
    def maybe_corrupt(value, *edge_cases):
        return value if rng.random() < 0.9 else rng.choice(edge_cases or [None])

    def random_amount():
        return maybe_corrupt(
            rng.randrange(1, 90_000) / 8, None, 0.0, -rng.randrange(1, 999) / 8
        )

    def random_weight():
        return maybe_corrupt(rng.randrange(1, 900), None, 0)

    for _ in range(maybe_corrupt(1, 0, 2, 3)):
        survey.listed(household, random_weight())
    for code, section, item in rng.sample(ITEMS, maybe_corrupt(7, 0, 1, 2)):
        line = (
            maybe_corrupt(code, *EDGE_CASE_CODES),
            maybe_corrupt(section, *EDGE_CASE_SECTIONS),
            maybe_corrupt(item),
            random_amount(),
        )
        survey.spends(household, line)
    for code in maybe_corrupt("FCD", "FC", "FFCD", "FCDD", "", "FCDf"):
        size = rng.randrange(1, 7) if rng.random() < 0.95 else rng.choice([None, 0])
        usual_spend = random_amount()
        online_spend = rng.choice([0, random_amount()])
        spend_fields = {
            "usual_monthly_spend_rs": usual_spend,
            "online_spend_rs": online_spend,
        }
        minutes = maybe_corrupt(rng.randrange(5, 90), None, 0)
        survey.visited(
            household,
            (code, size),
            multiplier=random_weight(),
            interview_minutes=minutes,
            **spend_fields,
        )
    for member in range(maybe_corrupt(3, 0, 1)):
        survey.add(
            PERSONS,
            household,
            person_srl_no=maybe_corrupt(member + 1, None, 1, -1, 63, 64, 65),
            relation_to_head_code=maybe_corrupt(str(member + 1), None, "1"),
            gender=maybe_corrupt(rng.choice("12")),
            age_in_years=maybe_corrupt(rng.randrange(80), None, 999),
        )
    for _ in range(maybe_corrupt(1, 0, 2)):
        household_type = maybe_corrupt(rng.choice("123"))
        social_group = maybe_corrupt("1", " 1")
        traits = {"household_type": household_type, "social_group": social_group}
        survey.add(
            PROFILES, household, hh_size_for_fdq=maybe_corrupt(3, None, 0, 4), **traits
        )
    for item in rng.sample([101, 102, 111, 20, 1000], maybe_corrupt(3, 0, 5)):
        survey.add(
            FOOD,
            household,
            item_code=maybe_corrupt(item, None, 0, -3),
            total_consumption_quantity=random_amount(),
            total_consumption_value_rs=random_amount(),
            home_produce_value_rs=rng.choice([None, random_amount()]),
            multiplier=random_weight(),
        )
    for item in rng.sample([701, 702, 711], maybe_corrupt(1, 0, 3)):
        cost_columns = (
            "first_hand_purchase_value_rs",
            "repair_cost_rs",
            "total_expenditure_rs",
        )
        survey.add(
            DURABLES,
            household,
            item_code=maybe_corrupt(item),
            whether_purchased_on_hire=rng.choice(["1", "2", None]),
            **{name: random_amount() for name in cost_columns},
        )


def _add_diary_and_details(
    survey: SurveyBuilder, households: list[dict], rng: random.Random
):
    for household in households:
        for code in rng.choice(["FCD", "FCDH", "DCFF", "FC", "FCd"]):
            visited_at = rng.choice(
                [None, *(START + timedelta(days=day // 2) for day in range(9))]
            )
            visit = {"questionnaire_no": code, "visited_at": visited_at}
            survey.rows["visit_log"].append(household | visit)
        if rng.random() < 0.3:
            cost = rng.choice([None, -8.0, rng.randrange(900_000) / 8])
            survey.spends(household, (rng.choice("CCCF"), "10.2", 419, cost))
    for person in survey.rows[LEVEL_TABLES[PERSONS]]:
        person["education_level_code"] = person["gender"]
        person["used_internet"] = rng.choice(["1", "2", " 1", None])
        for name in ("years_of_education", "meals_from_school", "meals_at_home"):
            person[name] = rng.choice([None, 0, rng.randrange(20)])
    survey.listed(key(700, sample_su_no=2))
    survey.spends(key(700), ("f ", "5.1", 109, 90.0))
    survey.visited(key(700), ("F", 1), ("c", 1), ("D", 1))


def _add_revisions(
    survey: SurveyBuilder, households: list[dict], rng: random.Random
) -> None:
    for revision_no in range(300):
        code, section, item = rng.choice([*ITEMS[:3], (None, "5.1", None)])
        survey.revise(
            revision_no,
            rng.choice(["upsert", "upsert", "delete", "Upsert", None]),
            START + timedelta(hours=rng.randrange(4)),
            rng.choice(households[:40]),
            (code, section, item, rng.choice([None, rng.randrange(9000) / 8])),
            late=timedelta(hours=rng.choice([0, 24]), microseconds=rng.choice([0, 1])),
        )
    survey.revise(300, "delete", START, key(500, state=9), ("F", "5.1", 109, None))


def _add_raw_files(survey: SurveyBuilder) -> None:
    for level in (HOUSEHOLDS, PROFILES, SPEND, VISITS):
        header, first, *rest = survey.raw_lines(level)
        edge_case_lines = [
            *("", "   ", "\t", header, first[:20], first + ",", '"' + first),
            first.replace("TEST", '"a, ""b"" é"'),
            first.replace("TEST", "NA"),
            first.replace(",2001,", ",2001,x"),
        ]
        survey.deliver(
            f"Level-{level:02d}.CSV", [header, *edge_case_lines, first, *rest]
        )
    survey.deliver("level_1 copy.csv", survey.raw_lines(HOUSEHOLDS))
    survey.deliver("LEVEL 2.txt", survey.raw_lines(HOUSEHOLDS))
    survey.deliver("level_5.csv", [])
    survey.deliver("level_013.csv", survey.raw_lines(DURABLES)[:1])
    survey.deliver("level_16.csv", ["a", "1"])
    survey.deliver("level_3.xlsx", [])

    rng = random.Random(0)
    household_lines = survey.raw_lines(HOUSEHOLDS)
    filenames = {
        4: "level_4.csv",
        7: "level_07_fixed.csv",
        10: "spend_lvl_10.csv",
        12: "level12.txt",
    }
    for level, filename in filenames.items():
        num_fields = len(payload_types(level)) + 1
        rows = (
            line.split(",")[:18] + rng.choices(["1", "2", "2", "", "01"], k=num_fields)
            for line in household_lines[:-20] + household_lines[1:30]
        )
        survey.deliver(filename, list(map(",".join, rows)))
    survey.deliver("LEVEL_07.csv", ["too,narrow"])
