"""Tests for suppression of household quasi-identifiers, using synthetic data."""

import random
from collections import Counter

import pytest

from hearthledger.operators.disclosure import pool_weights, suppress_rare_traits
from hearthledger.plans.marts import public_use_file
from hearthledger.schema import PROFILES, SHORT_KEY
from hearthledger.sources.scratch import create_local_df
from hearthledger.sources.tables import read_table
from tests.builders import SurveyBuilder, key
from tests.comparing import assert_rows, sort_rows, rows_of

PEOPLE_SCHEMA = "id int, town int, trade string, age int"
SUPPRESSION_STEPS = (("age",), ("trade",), ("town",))


def reference_suppression(rows, min_rows):
    for step in range(len(SUPPRESSION_STEPS) + 1):
        rows = [(*row[: 4 - step], *[None] * step) for row in rows]
        class_sizes = Counter(row[1:] for row in rows)
        releasable = {
            traits
            for traits, n in class_sizes.items()
            if n >= min_rows or step == len(SUPPRESSION_STEPS)
        }
        yield from ((*row, step) for row in rows if row[1:] in releasable)
        rows = [row for row in rows if row[1:] not in releasable]


@pytest.mark.parametrize("min_rows", [1, 4])
def test_suppression_matches_python_reference_on_skewed_data(
    spark, as_if_large, min_rows
):
    rng = random.Random(0)
    rows = [
        (
            row_id,
            int(rng.expovariate(0.2)),
            rng.choice([*"abc", None]),
            rng.choice([1, 2, 3, None]),
        )
        for row_id in range(400)
    ]
    rows += [(400, 0, "a", None)] * 200
    actual = rows_of(
        suppress_rare_traits(
            create_local_df(spark, rows, PEOPLE_SCHEMA), min_rows, SUPPRESSION_STEPS
        )
    )
    assert actual == sort_rows(reference_suppression(rows, min_rows))
    assert {row[-1] for row in actual} == set(range(min_rows))
    assert (
        min(
            Counter(
                row[1:] for row in actual if row[-1] < len(SUPPRESSION_STEPS)
            ).values()
        )
        >= min_rows
    )


def test_duplicate_household_counts_once_toward_min_class_size(spark, tmp_path):
    builder = SurveyBuilder()
    # (district, members, religion)
    households = [
        (1, 3, "1"),
        (1, 3, "1"),
        (1, 4, "1"),
        (2, 4, "1"),
        (3, 5, "1"),
        (3, 6, "2"),
    ]
    for household_no, (district, members, religion) in enumerate(
        [*households, (4, 9, "3")]
    ):
        household_key = key(household_no, district=district)
        food_line = ("F", "5.1", 109, 100 * members)
        builder.complete(
            household_key, food_line, size=members, multiplier=600 * district
        )
        builder.add(PROFILES, household_key, religion=religion)
    builder.listed(key(6, district=4), multiplier=250)
    output_dir = str(tmp_path / "public")
    public_df = public_use_file(
        spark, builder.write(tmp_path / "tables"), output_dir, min_households=2
    )
    columns = (
        "state",
        "district",
        "size_band",
        "members",
        "religion",
        "final_weight",
        "mpce",
    )
    assert_rows(
        read_table(spark, output_dir, "public_use_file").select(
            *columns, "withheld_steps"
        ),
        *[(1, 1, "3-4", 3, "1", 11, 100, 0)] * 2,
        *[(1, None, "3-4", 4, "1", 11, 100, 1)] * 2,
        *[(1, None, "5-6", None, None, 11, 100, 4)] * 2,
        (None, None, None, None, None, 26.5, 100, 7),
    )
    assert not set(SHORT_KEY) & set(public_df.columns)


def test_pooled_weights_preserve_totals_and_are_equal_within_group(spark, as_if_large):
    weights = [(1, 10.0), (1, 20.0), (1, None), (None, 3.0), (None, 5.0), (2, None)]
    pooled_df = pool_weights(
        create_local_df(spark, weights, "town int, final_weight double"), ["town"]
    )
    assert_rows(pooled_df, *[(1, 10)] * 3, *[(None, 4)] * 2, (2, 0))


def test_rejects_zero_min_class_size(spark):
    with pytest.raises(ValueError, match="at least one row"):
        suppress_rare_traits(
            create_local_df(spark, [], PEOPLE_SCHEMA), 0, SUPPRESSION_STEPS
        )
