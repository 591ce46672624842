"""Test the models on held-out data and on synthetic households with known ground truth."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from hearthledger.models import anomalies, segments, small_areas, targeting
from hearthledger.models.traits import fit_log_mpce
from hearthledger.plans import models
from hearthledger.schema import DURABLES, PERSONS, PROFILES, SPEND
from hearthledger.sources.releases import ReleaseStore
from tests.builders import SurveyBuilder, key
from tests.comparing import assert_tables_equal, rows_of
from tests.odd_survey import build_edge_case_survey


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_k_means_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 6, replace=False)
    for _ in range(100):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


@pytest.mark.parametrize("distinct", [3, 7])
def test_segment_count_is_limited_by_distinct_profiles(spark, distinct):
    profiles = spark.range(70).selectExpr(
        f"0.3333D + id % {distinct} * 1e-6 AS a", "1 - a AS b"
    )
    centroids = segments.fit_centroids(profiles, profiles.columns)
    assigned = segments.assign_segments(profiles, centroids, profiles.columns)
    assert {row.segment for row in assigned.collect()} == set(
        range(1, min(distinct, 6) + 1)
    )


def test_fit_centroids_logs_non_convergence(spark, monkeypatch, caplog):
    profiles = spark.range(70).selectExpr("0.3333D + id % 7 * 1e-6 AS a", "1 - a AS b")
    monkeypatch.setattr(segments, "MAX_ITERATIONS", 1)
    segments.fit_centroids(profiles, profiles.columns)
    assert "have not converged after 1 iterations" in caplog.text


@pytest.mark.parametrize("codes", [1100, 5000])
def test_model_has_one_coefficient_per_trait_code(spark, codes):
    train_df = spark.range(2 * codes).selectExpr(
        f"array('state=' || id % {codes}) AS codes", "DOUBLE(id % 2) AS actual_log_mpce"
    )
    model = fit_log_mpce(train_df)
    errors = model.transform(train_df).selectExpr(
        "max(abs(actual_log_mpce - predicted_log_mpce))"
    )
    assert len(model.stages[-1].coefficients) == codes and errors.first()[0] < 0.05


def test_held_out_targets_do_not_leak_into_training(spark):
    survey = build_edge_case_survey()
    households = survey.survey(spark).distinct_households("household_size")
    perturbed = households.withColumn(
        "mpce", F.expr("IF(sub_sample = 1, mpce, 50 * mpce)")
    )
    feature_tables = [survey.table(spark, level) for level in (PROFILES, PERSONS)]
    baseline_scores, perturbed_scores = (
        targeting.train_proxy_means_model(df, *feature_tables)
        .scores.drop("actual_log_mpce")
        .toArrow()
        for df in (households, perturbed)
    )
    assert (
        baseline_scores.num_rows > 0
        and baseline_scores["predicted_log_mpce"].null_count == 0
    )
    assert_tables_equal(baseline_scores, perturbed_scores)


def test_online_buyer_model_auc_and_calibration_on_held_out_data(
    spark, data_dir, tmp_path
):
    # Exports count rows with an Observation, and models must still work in the same session.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    scores = models.online_buyer_model(spark, data_dir, str(tmp_path)).toPandas()
    buyers, non_buyers = (
        scores.probability[scores.buys_online == label] for label in (True, False)
    )
    auc = (
        1 + np.sign(np.subtract.outer(buyers.to_numpy(), non_buyers.to_numpy())).mean()
    ) / 2
    assert auc >= 0.72 and scores.probability.between(0, 1).all()
    assert scores.probability.mean() == pytest.approx(
        scores.buys_online.mean(), abs=0.06
    )
    metrics = ReleaseStore(spark, tmp_path).current().notes["online_buyer_model"]
    assert metrics["test_area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_blended_district_estimates_reduce_mse_with_nominal_coverage(spark):
    rng = np.random.default_rng(5)
    rows = []
    truth = []
    for district in range(300):
        state_mean = 1000 * (1 + district % 4)
        trait_effect, district_effect = rng.normal(0, 0.08, 2)
        truth.append(state_mean * (1 + trait_effect + district_effect))
        for fsu in range(rng.integers(1, 4)):
            fsu_effect = rng.normal(0, 0.1)
            for predicted in 1 + trait_effect + rng.normal(0, 0.15, 5):
                mpce = state_mean * (
                    predicted + district_effect + fsu_effect + rng.normal(0, 0.3)
                )
                rows.append(
                    (1, district % 4, district, fsu, rng.uniform(1, 3), mpce, predicted)
                )
    columns = [
        "sector",
        "state",
        "district",
        "fsu_serial_no",
        "final_weight",
        "mpce",
        "expected",
    ]
    households = spark.createDataFrame(
        pa.Table.from_pandas(pd.DataFrame(rows, columns=columns))
    )
    result = small_areas.blend_estimates(households).toPandas().sort_values("district")
    blended_mse, direct_mse = (
        ((x - truth) ** 2).mean() for x in (result.estimated_mpce, result.direct_mpce)
    )
    assert blended_mse < 0.6 * direct_mse
    assert (
        0.9 <= ((result.lower_95 <= truth) & (truth <= result.upper_95)).mean() <= 0.99
    )
    assert result.groupby("fsus").direct_weight.mean().is_monotonic_increasing


def test_distinguishes_entry_errors_from_wealth_and_large_purchases(spark, tmp_path):
    rng = np.random.default_rng(6)
    survey = SurveyBuilder()

    def add_household(
        number, wealth, traits=None, error_scale=1, durable_scale=1, itemised_scale=1
    ):
        values = 100 * 2.0**wealth * rng.lognormal(0, 0.1, 12)
        lines = [
            ("F", "5.1", 109 + 10 * i, value) for i, value in enumerate(values[2:])
        ]
        lines += [
            ("C", "8.1", 309, values[0] * error_scale),
            ("D", "14.1", 709, values[1] * durable_scale),
        ]
        survey.complete(key(number), *lines)
        survey.add(
            PROFILES,
            key(number),
            wall_material=str(wealth if traits is None else traits),
        )
        survey.add(
            DURABLES,
            key(number),
            item_code=701,
            total_expenditure_rs=values[1] * itemised_scale,
        )

    for number in range(400):
        add_household(number, wealth=4 if number < 8 else number % 2)
    add_household(1001, 0, error_scale=100)
    add_household(1002, 0, durable_scale=100)
    add_household(1003, 0, durable_scale=100, itemised_scale=100)
    add_household(1004, 4, traits=0)
    add_household(1006, 0, itemised_scale=0.01)
    survey.complete(key(1005), ("F", None, None, -5.0))
    result = models.unusual_spending_patterns(spark, survey.write(tmp_path))
    verdicts = dict(rows_of(result, "sample_hhld_no", "verdict"))
    assert [verdicts[number] for number in range(1001, 1006)] == [
        *(
            "entry_error",
            "entry_error",
            "large_purchase",
            "unexplained_level",
            "entry_error",
        )
    ]
    for verdict, score in rows_of(result, "verdict", "anomaly_score"):
        assert (score > anomalies.OUTLIER_THRESHOLD) == (
            verdict not in ("wealthy", "ordinary")
        )
    assert verdicts[1006] == "entry_error"
    assert {verdicts[number] for number in range(8)} == {"wealthy", "ordinary"}
    assert {verdicts[number] for number in range(8, 400)} == {"ordinary"}


def test_spike_scores_use_exact_quartiles_of_log_amounts(spark):
    amounts = np.random.default_rng(7).lognormal(5, 1, 50)
    survey = SurveyBuilder()
    for number, amount in enumerate(amounts):
        survey.spends(key(number), ("F", "5.1", 109, amount))
    spikes = anomalies._find_spend_spikes(
        survey.table(spark, SPEND), survey.table(spark, DURABLES)
    )
    q1, median, q3 = np.quantile(np.log(amounts), [0.25, 0.5, 0.75])
    expected = (np.log(amounts) - median) * anomalies.NORMAL_IQR / (q3 - q1)
    scores = dict(rows_of(spikes, "sample_hhld_no", "spike_score"))
    assert scores == pytest.approx(dict(enumerate(expected)), abs=1e-9)
