"""Test sample allocation against hand-computed results and a brute-force search."""

import heapq
import random
from itertools import product

import pytest

from hearthledger.operators.allocation import allocate_fsus
from hearthledger.plans.sampling import fsu_allocation, mpce_standard_errors
from hearthledger.sources.scratch import create_local_df
from tests.comparing import assert_rows, rows_of

STRATA_SCHEMA = "sector int, state long, stratum int, fsus long, spread double"


def get_proposed_fsus(spark, spreads, fsus, **options):
    rows = [
        (1, 1, stratum, fsus, float(spread)) for stratum, spread in enumerate(spreads)
    ]
    allocation_df = allocate_fsus(
        create_local_df(spark, rows, STRATA_SCHEMA), **options
    )
    return [count for _, count in rows_of(allocation_df, "stratum", "proposed_fsus")]


def test_ties_break_by_lowest_state_and_zero_or_null_spread_strata_keep_their_fsus(
    spark,
):
    rural = [
        (1, 1, 1, 6, 30.0),
        (1, 1, 2, 6, 10.0),
        (1, 2, 1, 1, None),
        (1, 2, 2, 5, 0.0),
    ]
    urban = [(2, 1, 9, 2, 6.0), (2, 2, 1, 3, 6.0)]
    allocations = [(9, 150, 100), (3, 100 / 6, 100 / 3), (1, None, None), (5, 0, 0)]
    allocations += [(3, 18, 12), (2, 12, 18)]
    expected = (row + allocation for row, allocation in zip(rural + urban, allocations))
    assert_rows(
        allocate_fsus(create_local_df(spark, rural + urban, STRATA_SCHEMA)), *expected
    )


def test_allocation_minimizes_variance(spark):
    spreads = (47, 1, 13, 22)
    candidates = (
        counts for counts in product(range(1, 18), repeat=4) if sum(counts) == 20
    )
    optimal = min(
        candidates, key=lambda counts: sum(s * s / n for s, n in zip(spreads, counts))
    )
    assert get_proposed_fsus(spark, spreads, 5, min_fsus=1) == list(optimal)


@pytest.mark.parametrize("budget_ratio, min_fsus", [(1, 2), (250, 3), (0.1, 2)])
def test_skewed_allocation_matches_greedy_reference(
    spark, as_if_large, budget_ratio, min_fsus
):
    rng = random.Random(5)
    spreads = [rng.lognormvariate(0, 2) for _ in range(99)]
    spreads.append(sum(spreads) / 2)

    def get_priority(stratum):
        return (
            -(spreads[stratum] ** 2) / counts[stratum] / (counts[stratum] + 1),
            stratum,
        )

    counts = [min_fsus] * 100
    heap = sorted(map(get_priority, range(100)))
    for _ in range(round(400 * budget_ratio) - sum(counts)):
        counts[top_stratum := heap[0][1]] += 1
        heapq.heapreplace(heap, get_priority(top_stratum))
    assert (
        get_proposed_fsus(
            spark, spreads, 4, budget_ratio=budget_ratio, min_fsus=min_fsus
        )
        == counts
    )


def test_stratum_variances_sum_to_squared_standard_errors(spark, data_dir):
    by_sector = fsu_allocation(spark, data_dir).groupBy("sector")
    sector_totals = rows_of(
        by_sector.sum("fsus", "proposed_fsus", "variance", "proposed_variance").dropna()
    )
    pooled_df = mpce_standard_errors(spark, data_dir).filter("state IS NULL")
    standard_errors = dict(rows_of(pooled_df, "sector", "standard_error"))
    assert len(sector_totals) >= 2
    for sector, fsus, proposed_fsus, variance, proposed_variance in sector_totals:
        assert variance == pytest.approx(standard_errors[sector] ** 2)
        assert proposed_fsus == fsus and proposed_variance <= variance


@pytest.mark.parametrize("options", [{"budget_ratio": 0}, {"min_fsus": 0}])
def test_rejects_invalid_allocation_options(spark, options):
    with pytest.raises(ValueError, match="at least one FSU"):
        get_proposed_fsus(spark, [1], 2, **options)
