"""Tests for growth incidence and poverty decomposition against manual and person-level results."""

from itertools import permutations

import numpy as np
import pytest

from hearthledger.cli import main
from hearthledger.operators.growth import compute_incidence_curve, poverty_change
from hearthledger.schema import FOOD, HOUSEHOLDS, SPEND, VISITS
from hearthledger.sources.releases import ReleaseStore
from hearthledger.sources.scratch import create_local_df
from tests.builders import SurveyBuilder, key
from tests.comparing import assert_rows, rows_of

MASTER_SCHEMA = (
    "sector int, state long, mpce double, multiplier long, household_size double"
)
EXCLUDED_ROWS = [
    (1, 1, *pair, 1.0) for pair in [(0.0, 1), (-5.0, 1), (9.0, 0), (9.0, None)]
]
MEASURES = ("headcount_ratio", "poverty_gap", "squared_gap")


def create_master_dfs(spark, *waves):
    return [
        create_local_df(spark, rows + EXCLUDED_ROWS, MASTER_SCHEMA) for rows in waves
    ]


def indices(spark, *rows):
    return create_local_df(spark, rows, "sector int, state long, fisher double")


def random_wave(seed):
    """Generate a random survey wave in which a third of the households have the same MPCE."""
    rng = np.random.default_rng(seed)
    values = np.where(np.arange(300) % 3, rng.lognormal(7, seed / 2, 300), 1000.0)
    draws = rng.integers(1, 4, (300, 3)).tolist()
    return [
        (1, state, mpce, weight, float(size))
        for mpce, (state, weight, size) in zip(values, draws)
    ]


def expand_to_persons(rows, state=None):
    mpce_counts = [
        (mpce, int(weight * size))
        for _, row_state, mpce, weight, size in rows
        if state in (None, row_state)
    ]
    return np.sort(np.repeat(*zip(*mpce_counts)))


def test_boundary_household_is_split_between_classes(spark):
    earlier = [(1, 1, 100.0, 1, 3.0), (1, 2, 300.0, 1, 1.0), (2, 1, 50.0, 1, 1.0)]
    later = [(1, 1, 150.0, 2, 1.0), (1, 1, 250.0, 1, 2.0)]
    assert_rows(
        compute_incidence_curve(*create_master_dfs(spark, earlier, later), classes=2),
        (1, 1, 100, 150, 1.5, 1.5, 1.125),
        (1, 2, 200, 250, 1.25, 4 / 3, 0.9375),
        *((2, class_no, 50, None, None, None, None) for class_no in (1, 2)),
    )


def test_incidence_curve_matches_person_level_reference(spark, as_if_large):
    waves = random_wave(1), random_wave(2)
    old_means, new_means = (
        np.repeat(expand_to_persons(rows), 7).reshape(7, -1).mean(axis=1)
        for rows in waves
    )
    ratios = (
        new_means / old_means,
        new_means.cumsum() / old_means.cumsum(),
        new_means / old_means * old_means.sum() / new_means.sum(),
    )
    expected = zip([1] * 7, range(1, 8), old_means, new_means, *ratios)
    assert_rows(
        compute_incidence_curve(*create_master_dfs(spark, *waves), classes=7), *expected
    )


def test_incidence_curve_requires_at_least_one_class(spark):
    with pytest.raises(ValueError, match="at least one class"):
        compute_incidence_curve(*create_master_dfs(spark, [], []), classes=0)


def test_single_factor_accounts_for_entire_poverty_change(spark):
    """Sector 1 doubles spend, 2 redistributes it, 3 has doubled prices, and 4 has no later wave."""
    later_mpce = {1: (100, 200, 300), 2: (90, 100, 110), 3: (50, 100, 150)}
    earlier = [
        (sector, 1, float(x), 1, 1.0)
        for sector in (*later_mpce, 4)
        for x in (50, 100, 150)
    ]
    later = [
        (sector, 1, float(x), 1, 1.0)
        for sector, values in later_mpce.items()
        for x in values
    ]
    price_index_df = indices(spark, (3, None, 2.0), (3, 1, 9.0))
    change_df = poverty_change(
        *create_master_dfs(spark, earlier, later), price_index_df
    )
    assert_rows(
        change_df.filter("state = 1 AND measure = 'headcount_ratio'").drop(
            "state", "measure"
        ),
        (1, 1 / 3, 0, -1 / 3, 0, 0),
        (2, 1 / 3, 0, 0, -1 / 3, 0),
        (3, 1 / 3, 2 / 3, 0, 0, 1 / 3),
    )


def test_effects_match_brute_force_shapley_values(spark, as_if_large):
    waves = (random_wave(1), random_wave(2))
    expected = []
    poverty_line = 0.5 * np.quantile(
        expand_to_persons(waves[0]), 0.5, method="inverted_cdf"
    )

    def compute_fgt(state, power, factors):
        mean_source, distribution = (
            expand_to_persons(waves[factor in factors], state) for factor in "gr"
        )
        gaps = 1 - distribution * mean_source.mean() / distribution.mean() / (
            poverty_line * 1.2 if "p" in factors else poverty_line
        )
        return (gaps[gaps > 0] ** power).sum() / len(gaps)

    def compute_shapley(state, power, factor):
        prefixes = (
            "".join(order).partition(factor)[0] for order in permutations("grp")
        )
        return (
            sum(
                compute_fgt(state, power, prefix + factor)
                - compute_fgt(state, power, prefix)
                for prefix in prefixes
            )
            / 6
        )

    for state in (None, 1, 2, 3):
        for power, measure in enumerate(MEASURES):
            before_after = (
                compute_fgt(state, power, factors) for factors in ("", "grp")
            )
            expected.append(
                (
                    1,
                    state,
                    measure,
                    *before_after,
                    *(compute_shapley(state, power, factor) for factor in "grp"),
                )
            )
    actual_df = poverty_change(
        *create_master_dfs(spark, *waves), indices(spark, (1, None, 1.2)), 0.5
    )
    assert_rows(actual_df, *expected)


def test_compare_on_raw_folder_publishes_all_tables_or_none(spark, tmp_path):
    """Spending and food prices both double, so real growth is zero."""
    earlier, later = SurveyBuilder(), SurveyBuilder()
    for wave, factor in ((earlier, 1.0), (later, 2.0)):
        for household_no in (1, 2, 3):
            wave.complete(
                key(household_no), ("F", "5.1", 109, 50 * household_no * factor)
            )
        amounts = {
            "total_consumption_quantity": 2.0,
            "total_consumption_value_rs": 20 * factor,
        }
        wave.add(FOOD, key(1), item_code=101, **amounts)
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "out"
    command = [
        "compare",
        str(raw_dir),
        earlier.write(tmp_path / "tables"),
        str(output_dir),
    ]
    raw_dir.mkdir()
    for level in (HOUSEHOLDS, FOOD, SPEND):
        (raw_dir / f"level{level}.csv").write_text("\n".join(later.raw_lines(level)))
    assert main(command) == 1 and not output_dir.exists()

    (raw_dir / f"level{VISITS}.csv").write_text("\n".join(later.raw_lines(VISITS)))
    assert main(command) == 0
    release = ReleaseStore(spark, output_dir).current()
    assert_rows(
        release.read("food_inflation").select("fisher", "real_growth_ratio"),
        *[(2, 1)] * 2,
    )
    assert_rows(release.read("growth_incidence").select("growth_ratio"), *[(2,)] * 20)
    change_rows = rows_of(release.read("poverty_change"))
    assert len(change_rows) == 6
    for *_, before, after, growth, redistribution, price in change_rows:
        assert growth < 0
        assert (after, redistribution, price) == pytest.approx((before, 0, -growth))
