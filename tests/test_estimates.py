"""Tests for sketches, the bootstrap and stratified sampling against exact or brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest

from hearthledger import Survey, catalog
from hearthledger.operators import reach
from hearthledger.operators.sampling import SAMPLING_UNIT_KEY, sample_units
from hearthledger.plans import distribution, markets, sampling
from hearthledger.schema import HOUSEHOLDS, KEY, LEVEL_TABLES, SPEND, VISITS
from hearthledger.sources.releases import ReleaseStore
from tests.comparing import rows_of, run_sql
from tests.odd_survey import build_edge_case_survey


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir
    return build_edge_case_survey().write(tmp_path_factory.mktemp("odd"))


def run_reference_query(name: str, folder: str) -> pd.DataFrame:
    return run_sql(catalog.load_reference_queries()[name], folder).to_pandas()


def level(level_no: int, folder: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{LEVEL_TABLES[level_no]}.parquet")


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    master_pdf = Survey.open(spark, folder).master().toPandas()
    groups = dict(list(master_pdf.groupby(["sector", "state"]).mpce))
    groups |= {
        (sector, None): values for sector, values in master_pdf.groupby("sector").mpce
    }
    actual = rows_of(distribution.approx_mpce_quantiles(spark, folder))
    assert len(actual) == 7 * len(groups)
    for sector, state, percentile, household_count, estimate in actual:
        values, rank_tolerance = groups[sector, state], household_count / 1000 + 1
        assert household_count == len(values)
        assert (
            values < estimate
        ).sum() - rank_tolerance <= household_count * percentile / 100
        assert (
            household_count * percentile / 100
            <= (values <= estimate).sum() + rank_tolerance
        )


def test_reach_approximates_distinct_counts_for_state_subsets(spark, folder, tmp_path):
    spend_pdf = level(SPEND, folder).query("value_in_rs > 0").dropna(subset="item_code")
    spend_pdf["household"] = spend_pdf.groupby(list(KEY), dropna=False).ngroup()
    by_item = dict(list(spend_pdf.groupby("item_code")))
    actual = rows_of(markets.approx_item_reach(spark, folder, str(tmp_path)))
    assert (
        len(actual) == len(by_item) + spend_pdf.groupby(["item_code", "state"]).ngroups
    )

    all_states = sorted(set(spend_pdf.state))
    state_subset = all_states[::2]
    sketches_df = ReleaseStore(spark, tmp_path).current().read("item_sketches")
    cases = [
        (item, all_states if state is None else [state], counts)
        for item, state, *counts in actual
    ]
    cases += [
        (item, state_subset, counts)
        for item, *counts in rows_of(
            reach.estimate_reach_in_states(sketches_df, state_subset)
        )
    ]
    for item, states, (line_count, household_count, unit_count) in cases:
        item_pdf = by_item[item][by_item[item].state.isin(states)]
        assert line_count == len(item_pdf)
        assert household_count == pytest.approx(
            item_pdf.household.nunique(), rel=0.05, abs=2
        )
        assert unit_count == pytest.approx(
            item_pdf.fsu_serial_no.nunique(), rel=0.05, abs=2
        )


def test_stratified_sample_keeps_whole_units_and_loads_as_survey(
    spark, folder, tmp_path
):
    actual_pdf = sampling.stratified_fsu_sample(spark, folder, str(tmp_path)).toPandas()
    sampled_pdf = actual_pdf.set_index(list(SAMPLING_UNIT_KEY)).sort_index()
    unit_counts = (
        level(HOUSEHOLDS, folder).groupby(["sector", "state"]).fsu_serial_no.nunique()
    )
    by_stratum = sampled_pdf.groupby(["sector", "state"])
    assert list(by_stratum.size()) == [math.ceil(count / 10) for count in unit_counts]
    np.testing.assert_allclose(by_stratum.inflation.sum(), unit_counts)
    count_columns = {
        HOUSEHOLDS: "household_rows",
        SPEND: "spend_rows",
        VISITS: "visit_rows",
    }
    for level_no, column in count_columns.items():
        row_counts = level(level_no, folder).groupby(list(SAMPLING_UNIT_KEY)).size()
        assert list(sampled_pdf[column]) == list(
            row_counts.reindex(sampled_pdf.index, fill_value=0)
        )
    weights = (
        level(HOUSEHOLDS, folder)
        .groupby(list(SAMPLING_UNIT_KEY))
        .multiplier.sum()[sampled_pdf.index]
    )
    np.testing.assert_allclose(
        sampled_pdf.sample_weight, sampled_pdf.inflation * weights / 100
    )

    shuffled_df = Survey.open(spark, folder).households.repartition(5)
    assert rows_of(sample_units(shuffled_df), *SAMPLING_UNIT_KEY) == list(
        sampled_pdf.index
    )
    sample_survey = Survey.open(
        spark, f"{tmp_path}/{ReleaseStore(spark, tmp_path).current().folder}"
    )
    assert sample_survey.spend.count() == sampled_pdf.spend_rows.sum()
