"""Test unweighted sector means, which are derived from the quantile search for sector caps."""

import numpy as np
import pyarrow as pa
import pytest

from hearthledger import Method, Survey
from hearthledger.operators import capping, expenditure, quantiles
from hearthledger.plans.questions import overall_mpce_stats, sector_average_mpce
from tests.builders import SurveyBuilder, key
from tests.comparing import assert_rows, get_query_plan, rows_of


@pytest.fixture
def folder(tmp_path):
    survey = SurveyBuilder()
    for number, amount in enumerate([100.0, 200.0, 1200.0]):
        survey.complete(key(number), ("F", "5.1", 109, amount), multiplier=None)
    survey.listed(key(1))
    for number in range(1, 12):
        survey.complete(key(number, sector=2), ("F", "5.1", 109, 20.0 * number), size=2)
    survey.complete(key(1, sector=9), ("F", "5.1", 109, -5.0))
    # One household is not listed, one has no spend, and one has no visits.
    survey.spends(key(7), ("F", "5.1", 109, 9e9))
    survey.spends(key(9), ("F", "5.1", 109, 9e9))
    for number in (7, 8):
        survey.visited(key(number), ("F", 1), ("C", 1), ("D", 1))
        survey.listed(key(number + 1))
    return survey.write(tmp_path)


def test_averages_include_duplicates_and_use_per_sector_caps(spark, folder):
    rural_sum = 100 + 2 * 200 + 1170
    urban_sum = 550 + 100
    expected = [(1, rural_sum / 4, 4), (2, urban_sum / 11, 11), (9, -5, 1)]
    assert_rows(sector_average_mpce(spark, folder), *expected)
    assert_rows(
        overall_mpce_stats(spark, folder),
        (16, (rural_sum + urban_sum - 5) / 16, -5, 1170),
    )
    Survey.prepare(spark, folder)
    assert_rows(sector_average_mpce(spark, folder), *expected)


@pytest.mark.parametrize("percentile, mean", [(0, 100), (0.5, 175), (1, 425)])
def test_custom_cap_percentile_with_sector_filter(spark, folder, percentile, mean):
    method = Method(cap_percentiles=percentile, sector=1)
    assert_rows(sector_average_mpce(spark, folder, method), (1, mean, 4))


@pytest.mark.parametrize("buckets", [8, quantiles.BUCKETS_PER_BRACKET])
def test_capped_sums_match_numpy(spark, as_if_large, monkeypatch, buckets):
    monkeypatch.setattr(quantiles, "BUCKETS_PER_BRACKET", buckets)
    rng = np.random.default_rng(5)
    percentiles = {0: 0.99, 1: 0.9, 2: 1 / 3}
    values = [
        rng.lognormal(8, 2, 900),
        1e6 + rng.random(900),
        rng.choice([0, 7.0], 900),
    ]
    sectors = np.repeat([0, 1, 2], 900)
    listings = rng.integers(1, 4, (3, 900))
    table = pa.table(
        {"sector": sectors, "mpce": np.ravel(values), "listings": listings.ravel()}
    )
    actual = rows_of(
        capping.aggregate_capped_mpce(spark.createDataFrame(table), percentiles)
    )
    for sector, percentile in percentiles.items():
        repeated_values = np.repeat(values[sector], listings[sector])
        capped = repeated_values.clip(max=np.quantile(repeated_values, percentile))
        expected = (sector, len(capped), capped.sum(), capped.min(), capped.max())
        assert actual[sector] == pytest.approx(expected, rel=1e-13)


def test_each_level_is_shuffled_once_and_not_rescanned_after_quantile_search(
    spark, tiny_dir
):
    survey = Survey.open(spark, tiny_dir)
    plan = get_query_plan(
        expenditure.compute_listed_mpce(survey.households, survey.expenditure())
    )
    assert plan.count(") Exchange") == 2 and "Join" not in plan
    assert "Scan parquet" not in get_query_plan(sector_average_mpce(spark, tiny_dir))
