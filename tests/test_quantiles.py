"""Test exact quantiles, winsorization and quantile classes against NumPy and pandas."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hearthledger.operators import capping, quantiles
from tests.comparing import rows_of

FRACTIONS = {
    "least": 0.0,
    "low": 0.2,
    "third": 1 / 3,
    "middle": 0.5,
    "high": 0.99,
    "most": 1.0,
}


def edge_case_groups() -> dict:
    rng = np.random.default_rng(3)
    return {
        "skewed": rng.lognormal(8, 2, 3000),
        "signed": rng.normal(0, 1e-3, 1000),
        "narrow": 1e6 + rng.random(2000) * 1e-4,
        "tied": rng.choice([0.0, 7.0, 7.0, 7.0, 7.0001], 2000),
        "far apart": np.array([-1e300, -0.0, 0.0, 5e-324, 1e300]),
        "single": np.array([4.0]),
        None: np.arange(6.0),
    }


def assert_quantiles_match_numpy(spark):
    groups = edge_case_groups()
    rows = [{"name": name, "x": x} for name, values in groups.items() for x in values]
    rows += [{"name": "single", "x": None}, {"name": "no values", "x": None}]
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    actual = quantiles.compute_exact_quantiles(df, ["name"], "x", FRACTIONS).collect()
    assert {row.name for row in actual} == groups.keys()
    for name, row_count, *values in actual:
        assert row_count == len(groups[name])
        expected = np.quantile(groups[name], list(FRACTIONS.values()))
        np.testing.assert_allclose(values, expected, rtol=1e-13)


def households(spark, sectors, values):
    return spark.createDataFrame(
        pa.table({"sector": sectors, "mpce": np.array(values, float)})
    )


def test_quantile_search_with_broadcast_brackets_matches_numpy(spark):
    assert_quantiles_match_numpy(spark)


@pytest.mark.parametrize("buckets", [32, quantiles.BUCKETS_PER_BRACKET])
def test_quantile_search_matches_numpy(spark, as_if_large, monkeypatch, buckets):
    monkeypatch.setattr(quantiles, "BUCKETS_PER_BRACKET", buckets)
    assert_quantiles_match_numpy(spark)


def test_quantiles_without_grouping_columns(spark, as_if_large):
    actual = quantiles.compute_exact_quantiles(
        spark.range(100_000), [], "id", {"median": 0.5}
    )
    assert rows_of(actual) == [(100_000, 49_999.5)]


def test_caps_and_classes_match_pandas(spark):
    rng = np.random.default_rng(4)
    sectors = rng.choice([1, 2, 9], 900)
    pdf = pd.DataFrame({"sector": sectors, "x": rng.lognormal(8, 1, 900)})
    mart = capping.cap_and_classify(
        households(spark, pdf.sector, pdf.x), {2: 0.9}
    ).toPandas()
    for sector, group in mart.groupby("sector"):
        values = pdf.x[pdf.sector == sector].sort_values()
        capped = values.clip(upper=values.quantile(0.9 if sector == 2 else 0.99))
        group = group.sort_values(
            ["mpce", "winsor_scale_factor"], ascending=[True, False]
        )
        np.testing.assert_allclose(group.mpce, capped)
        np.testing.assert_allclose(group.winsor_scale_factor, capped / values)
        assert list(group.mpce_quintile) == list(pd.qcut(capped, 5, labels=False) + 1)


@pytest.mark.parametrize(
    ("values", "classes"),
    [
        ([1, 2, 3, 4, 5, 6], [1, 1, 2, 3, 4, 5]),
        ([1, 1, 1, 1, 1, 9], [1, 1, 1, 1, 1, 5]),
        ([7], [1]),
    ],
    ids=[
        "a value on a cut goes down",
        "ties leave classes empty",
        "a lone row is poorest",
    ],
)
def test_class_boundaries(spark, values, classes):
    labelled = capping.classify(households(spark, [1] * len(values), values))
    assert rows_of(labelled, "mpce", "mpce_quintile") == list(zip(values, classes))


def test_non_positive_values_have_scale_factor_of_one(spark):
    capped = capping.winsorize(households(spark, [1, 1, 1], [-8, -4, 0]), 0.5)
    assert rows_of(capped, "mpce", "winsor_scale_factor") == [(-8, 1), (-4, 1), (-4, 1)]


def test_rejects_invalid_percentile_and_class_count(spark):
    df = households(spark, [1], [1])
    with pytest.raises(ValueError, match="between 0 and 1"):
        capping.winsorize(df, 99)
    with pytest.raises(ValueError, match="at least one class"):
        capping.classify(df, 0)
