"""Test near-duplicate interview detection against brute-force pairwise Jaccard similarity."""

import random
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq

from hearthledger.operators.near_copies import find_near_duplicates
from hearthledger.plans import audits
from hearthledger.schema import LEVEL_TABLES, SHORT_KEY, SPEND
from tests.builders import SurveyBuilder, key
from tests.comparing import rows_of


def reference_matches(lines: list[dict]) -> set[tuple]:
    item_sets_by_fsu = defaultdict(lambda: defaultdict(set))
    for line in lines:
        if line["item_code"] is not None and (line["value_in_rs"] or 0) > 0:
            fsu, *household_key = (line[name] for name in SHORT_KEY)
            item_sets_by_fsu[fsu][tuple(household_key)].add(
                (line["item_code"], line["value_in_rs"])
            )
    return {
        (fsu, *key_a, *key_b, len(a & b), len(a & b) / len(a | b))
        for fsu, item_sets in item_sets_by_fsu.items()
        for (key_a, a), (key_b, b) in combinations(sorted(item_sets.items()), 2)
        if min(len(a), len(b)) >= 10 and len(a & b) / len(a | b) >= 0.75
    }


def assert_high_recall(actual: list[tuple], expected: set[tuple]):
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 0
    assert {match for match in expected if match[-1] == 1} <= set(actual) <= expected


def test_finds_near_duplicates_in_sample_data(spark, data_dir):
    lines = pq.read_table(f"{data_dir}/{LEVEL_TABLES[SPEND]}.parquet").to_pylist()
    actual = rows_of(audits.near_copy_interviews(spark, data_dir))
    assert_high_recall(actual, reference_matches(lines))


def test_handles_borderline_pairs_large_duplicate_groups_and_invalid_lines(spark):
    rng, survey = random.Random(2), SurveyBuilder()

    def generate_lines(size):
        return [
            ("F", "5.1", item, float(rng.randrange(1, 10**6))) for item in range(size)
        ]

    for number in range(100):
        shared = generate_lines(12)
        survey.spends(key(number), *shared, *generate_lines(2))
        survey.spends(
            key(number, second_stage_stratum_no=0),
            *shared,
            *generate_lines(2 + number % 2),
        )
    duplicated = generate_lines(10)
    too_short = generate_lines(9)
    invalid = [("F", "5.1", None, 5.0), ("F", "5.1", 77, None), ("F", "5.1", 78, 0.0)]
    for number in range(1000, 1210):
        survey.spends(
            key(number), *duplicated, *duplicated[: number % 3], *invalid[: number % 4]
        )
    survey.spends(key(2000), *duplicated, *generate_lines(1))
    survey.spends(key(1000, fsu_serial_no=2), *duplicated)
    for number in (3000, 3001):
        survey.spends(key(number), *too_short, *too_short)
    actual = rows_of(find_near_duplicates(survey.table(spark, SPEND)))
    assert_high_recall(actual, reference_matches(survey.rows[LEVEL_TABLES[SPEND]]))
