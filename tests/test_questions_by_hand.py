"""Test queries, dashboards and distributions on a synthetic mart against hand-computed values."""

import math

import pytest

from hearthledger.method import Category
from hearthledger.operators import categories, dashboard, distribution, questions
from hearthledger.sources.scratch import create_local_df
from tests.comparing import assert_rows

CATEGORIES = (Category("Food", "food_share"), Category("Fuel", "fuel_share"))


@pytest.fixture(scope="module")
def mart(spark):
    rows = [
        (1, 1, 1, 1, 100, 1, 1, [60, 40]),
        # Duplicate household; one of its rows has a null weight.
        (1, 2, 1, 1, 300, 5, 3, [150, 50]),
        (1, 2, 1, 1, 300, 5, None, [150, 50]),
        (2, 1, 1, 2, 200, 1, 1, [100, None]),
        (3, 1, 2, 2, 400, 1, 2, [300, 100]),
        # Two households share a short key; the second has zero weight.
        (3, 2, 2, 3, 600, 5, 2, [None, 600]),
        (3, 2, 2, 2, 300, 1, 0, [80, None]),
        # Unknown sector code, tied for the highest MPCE.
        (4, 1, 9, 4, 600, 1, None, [None, None]),
    ]
    schema = (
        "fsu_serial_no long, sample_hhld_no long, sector int, state long, mpce double, "
        "mpce_quintile int, final_weight double, spend_by_category array<double>"
    )
    constant_cols = (
        "second_stage_stratum_no",
        "nss_region",
        "district",
        "winsor_scale_factor",
    )
    return create_local_df(spark, rows, schema).selectExpr(
        "*", *(f"1 AS {name}" for name in constant_cols)
    )


@pytest.fixture(scope="module")
def category_mart(mart):
    return categories.explode_category_spend(mart, CATEGORIES)


@pytest.fixture(scope="module")
def state_names(spark):
    return create_local_df(
        spark, [(1, "North"), (7, "Unused")], "state long, state_name string"
    )


def test_sector_households_preserve_duplicates(mart):
    rural = [(1, 1, 100, 1), (1, 1, 300, 5), (1, 1, 300, 5), (2, 1, 200, 1)]
    assert_rows(questions.get_sector_households(mart), *rural)
    assert_rows(questions.get_sector_households(mart, 9), (4, 9, 600, 1))


def test_unweighted_averages_ignore_weights(mart):
    sums = questions.sector_sums(mart)
    assert_rows(questions.compute_overall_stats(sums), (8, 350, 100, 600))
    assert_rows(
        questions.compute_sector_averages(sums),
        (1, 225, 4),
        (2, 1300 / 3, 3),
        (9, 600, 1),
    )
    segments = [(1, 1, 150), (1, 5, 300), (2, 1, 350), (2, 5, 600), (9, 1, 600)]
    assert_rows(questions.compute_segment_averages(mart), *segments)


def test_category_totals_average_non_null_spend_and_break_ties_by_name(category_mart):
    totals = questions.compute_category_totals(category_mart)
    assert_rows(totals, ("Food", 840, 140, 1), ("Fuel", 840, 168, 2))


def test_top_households_break_ties_by_key(mart):
    expected = [(1, 3, 1, 2, 2, 600), (2, 4, 1, 1, 9, 600), (3, 3, 1, 1, 2, 400)]
    assert_rows(questions.get_top_households(mart, 3), *expected)


def test_category_join_fans_out_on_duplicate_short_keys(mart, category_mart):
    joined = questions.join_category_spend(mart, category_mart)
    assert_rows(
        joined.filter("sector = 2"),
        *[(2, 400, "Food", 300), (2, 400, "Fuel", 100)],
        *[
            (2, 600, "Fuel", 600),
            (2, 600, "Food", 80),
            (2, 300, "Fuel", 600),
            (2, 300, "Food", 80),
        ],
    )
    assert joined.filter("sector = 1 AND mpce = 300").count() == 8


def test_above_average_filter_excludes_values_equal_to_mean(mart):
    assert_rows(
        questions.filter_above_average(mart), (3, 2, 400), (3, 2, 600), (4, 9, 600)
    )
    assert_rows(questions.filter_above_average(mart.filter("state = 2")), (3, 2, 400))


def test_tied_states_share_a_rank_and_leave_a_gap(mart):
    assert_rows(
        questions.rank_states(mart),
        (3, 600, 1),
        (4, 600, 1),
        (2, 300, 3),
        (1, 700 / 3, 4),
    )


def test_extreme_class_shares_exclude_middle_classes_and_unknown_sectors(spark):
    shares = spark.sql(
        """VALUES (1, 1, 60, 5, 2, 9), (1, 3, 50, 8, 4, 8), (1, 5, 40, 15, 6, 5),
                  (2, 1, 50, 6, 3, 8), (2, 5, 30, 16, 9, 4), (9, 1, 99, 1, 0, 0)
           AS t(sector, mpce_quintile, food_share, durable_goods_share, education_medical_share,
                fuel_light_share)"""
    )
    assert_rows(
        questions.compare_extreme_class_shares(shares),
        *[
            (1, 1, 60, 5, 2, 9),
            (1, 5, 40, 15, 6, 5),
            (2, 1, 50, 6, 3, 8),
            (2, 5, 30, 16, 9, 4),
        ],
    )


def test_share_table_share_shift_and_stacked_offsets(category_mart):
    shares = categories.build_share_table(category_mart, categories=CATEGORIES)
    assert_rows(shares, (1, 1, 80, 20), (1, 5, 75, 25), (2, 1, 75, 25), (2, 5, 0, 100))
    rural = categories.unpivot_shares(shares, CATEGORIES).filter("sector = 1")
    expected_shift = [(1, "Food", 80, 75, -5, 0.9375), (1, "Fuel", 20, 25, 5, 1.25)]
    assert_rows(categories.compute_share_shift(rural), *expected_shift)
    expected_offsets = [
        (1, 1, "Q1", 1, "Food", 80, 0, 80),
        (1, 1, "Q1", 2, "Fuel", 20, 80, 100),
    ]
    assert_rows(
        categories.compute_stacked_offsets(rural).filter("mpce_quintile = 1"),
        *expected_offsets,
    )


def test_kpi_cards_report_row_counts_and_weighted_means(mart):
    assert_rows(
        dashboard.build_kpi_cards(mart),
        *[("Rural", 1, 4, 5, 240), ("Urban", 2, 3, 4, 500)],
        *[("9", 9, 1, 0, None), ("All", None, 8, 9, 3200 / 9)],
    )


def test_urban_rural_gap(mart):
    assert_rows(
        dashboard.urban_rural_gap(mart),
        (1, "Q1", 150, 400, 250),
        (5, "Q5", 300, 600, 300),
    )


def test_category_gaps_sum_to_mpce_gap(mart):
    households = mart.selectExpr(
        "*", "1 AS household_size", "mpce AS total_monthly_expenditure"
    )
    assert_rows(
        categories.compute_urban_rural_gap(households, CATEGORIES).filter(
            "mpce_quintile = 1"
        ),
        *[(1, "Food", 80, 300, 220, 88), (1, "Fuel", 20, 100, 80, 32)],
        (1, "Unallocated", 50, 0, -50, -20),
    )


def test_state_without_weight_has_null_rank(mart, state_names):
    assert_rows(
        dashboard.state_leaderboard(mart, state_names),
        *[("All", 3, "3", 1, 600, 1), ("All", 2, "2", 3, 1000 / 3, 2)],
        *[("All", 1, "North", 3, 250, 3), ("All", 4, "4", 1, None, None)],
        *[("Rural", 1, "North", 3, 250, 1), ("Rural", 2, "2", 1, 200, 2)],
        *[
            ("Urban", 3, "3", 1, 600, 1),
            ("Urban", 2, "2", 2, 400, 2),
            ("9", 4, "4", 1, None, None),
        ],
    )


def test_dashboard_aggregates_households_not_sector_means(mart, state_names):
    metrics = dashboard.unpivot_visual_tables(
        dashboard.build_visual_tables(mart, state_names, CATEGORIES)
    )
    assert_rows(
        metrics.filter("slice = 'All' AND member = 1").drop("slice", "member"),
        *[("quintile", "weighted_mpce", 275), ("state", "North", 250)],
        *[("category", "Food", 76), ("category", "Fuel", 24)],
    )


def test_national_rollup(mart):
    national = dashboard.build_geography_rollup(mart).filter("area_type = 'nation'")
    assert_rows(
        national.drop("area_type", *dashboard.GEOGRAPHY),
        *[(None, 8, 4, 3200 / 9, 300), (1, 4, 2, 240, 250), (2, 3, 1, 500, 400)],
        (9, 1, 1, None, 600),
    )


def test_summary_statistics_use_interpolated_quantiles(mart):
    summary = ("mpce", 8, 350, math.sqrt(220_000 / 7), 100, 275, 300, 450, 600)
    assert_rows(distribution.describe(mart, ["mpce"]), summary)
    assert_rows(
        distribution.compute_mean_and_median(mart),
        (1, 240, 250),
        (2, 500, 400),
        (9, None, 600),
    )
    classes = distribution.summarize_classes(mart.filter("sector = 2"), "class")
    assert_rows(classes, (2, 1, 2, 300, 400, 400), (2, 5, 1, 600, 600, 600))


def test_trimming_drops_households_and_capping_clips_mpce(mart):
    assert_rows(
        distribution.compute_trimmed_means(mart, 0.5),
        (1, 240, 150, 250),
        (2, 500, 400, 400),
    )
    benchmarks = {1: 210, 2: 550}
    assert_rows(
        distribution.sweep_cap_percentiles(mart, benchmarks, [50, 100]),
        *[(1, 50, 250, 210, 210), (1, 100, 300, 240, 210)],
        *[(2, 50, 400, 400, 550), (2, 100, 600, 500, 550)],
    )
    calibrated = distribution.calibrate_caps(mart, benchmarks)
    assert_rows(calibrated, (1, 210, 240, 250, 100 / 3), (2, 550, 500, None, 0))


def test_histogram_bins_are_half_open_except_last(mart):
    assert_rows(
        distribution.build_histogram(mart.filter("sector != 2 OR mpce = 400"), bins=4),
        *[
            (1, 0, 100, 150, 1),
            (1, 1, 150, 200, 0),
            (1, 2, 200, 250, 1),
            (1, 3, 250, 300, 2),
        ],
        *[(2, 0, 399.5, 399.75, 0), (2, 1, 399.75, 400, 0)],
        *[(2, 2, 400, 400.25, 1), (2, 3, 400.25, 400.5, 0)],
    )
