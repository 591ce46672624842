"""Small area estimation of MPCE for districts whose sample is too small for a direct estimate.

A district's deviation from its state mean is decomposed into a component explained by household
features and a residual. Each follows a nested-error model (district, first-stage unit, household)
as in Battese, Harter and Fuller (1988), and is shrunk towards the state mean according to its
between-district share of variance. No census features are available for unsampled households, so
the explained component is also a noisy sample mean and is shrunk in the same way as the residual.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import weighted_mean
from hearthledger.models.traits import fit_log_mpce, with_features
from hearthledger.sources.scratch import prepare_lookup, materialize

STATE_KEY = ["sector", "state"]
DISTRICT_KEY = [*STATE_KEY, "district"]
Z_SCORE_95 = 1.96


def estimate_district_mpce(
    mart: DataFrame, profiles: DataFrame, persons: DataFrame
) -> DataFrame:
    """Fit the trait model to the weighted mart rows and blend it with the direct estimates."""
    labelled = mart.filter("final_weight > 0").withColumn(
        "actual_log_mpce", F.log("mpce")
    )
    examples = materialize(with_features(labelled, profiles, persons))
    training = examples.filter("mpce > 0")
    if training.isEmpty():
        return blend_estimates(examples.withColumn("expected", F.lit(1.0)))
    predictions = fit_log_mpce(training).transform(examples)
    columns = (*DISTRICT_KEY, "fsu_serial_no", "final_weight", "mpce")
    return blend_estimates(
        materialize(
            predictions.selectExpr(*columns, "exp(predicted_log_mpce) AS expected")
        )
    )


def blend_estimates(households: DataFrame) -> DataFrame:
    """Estimate MPCE per sector and district from households' actual `mpce` and `expected` MPCE.

    `direct_mpce` is the district's weighted mean, and `model_mpce` is predicted from its state and
    household features. `estimated_mpce` blends the two, with `direct_weight` as the weight given to
    the residual component. `standard_error` and the 95% bounds apply to the blended estimate, and
    `direct_error` to the direct estimate. They are null for sectors whose sample is too small to
    estimate the variance between first-stage units.
    """
    clusters = materialize(_compute_cluster_deviations(households))
    deviations = materialize(_compute_district_deviations(clusters))
    with_shrinkage = (
        deviations.join(
            _estimate_between_district_variance(deviations), ["sector", "part"], "left"
        )
        .withColumn("trust", F.expr("coalesce(try_divide(signal, signal + noise), 1)"))
        .withColumn("error", F.expr("trust * noise + (1 - trust) * state_noise"))
    )
    explained = "sum(IF(part = 'traits', trust * departure, 0))"
    return (
        with_shrinkage.groupBy(*DISTRICT_KEY, "households", "fsus", "state_mpce")
        .agg(
            F.expr("state_mpce * (1 + sum(departure)) AS direct_mpce"),
            F.expr("abs(state_mpce) * sqrt(sum(noise)) AS direct_error"),
            F.expr(f"state_mpce * (1 + {explained}) AS model_mpce"),
            F.expr("max(IF(part = 'rest', trust, NULL)) AS direct_weight"),
            F.expr("state_mpce * (1 + sum(trust * departure)) AS estimated_mpce"),
            F.expr("abs(state_mpce) * sqrt(sum(error)) AS standard_error"),
        )
        .drop("state_mpce")
        .selectExpr(
            "*",
            f"estimated_mpce - {Z_SCORE_95} * standard_error AS lower_95",
            f"estimated_mpce + {Z_SCORE_95} * standard_error AS upper_95",
        )
    )


def _compute_cluster_deviations(households: DataFrame) -> DataFrame:
    """Compute the mean relative deviation from the state per first-stage unit and component."""
    state_means = prepare_lookup(
        households.groupBy(*STATE_KEY).agg(
            weighted_mean().alias("state_mpce"),
            weighted_mean("expected").alias("state_expected"),
        )
    )
    explained = "expected / state_expected - 1"
    residual = "coalesce(try_divide(mpce, state_mpce), 1) - expected / state_expected"
    return (
        households.join(state_means, STATE_KEY)
        .selectExpr(
            "*", f"stack(2, 'traits', {explained}, 'rest', {residual}) AS (part, own)"
        )
        .groupBy(*DISTRICT_KEY, "state_mpce", "fsu_serial_no", "part")
        .agg(
            F.count("*").alias("households"),
            F.sum("final_weight").alias("weight"),
            F.expr("sum(final_weight * final_weight) AS squared_weights"),
            weighted_mean("own").alias("departure"),
            F.var_samp("own").alias("spread"),
        )
    )


def _compute_district_deviations(clusters: DataFrame) -> DataFrame:
    """Compute the mean deviation and its sampling variance (`noise`) per district and component.

    Most districts have too few first-stage units to estimate a variance, so the variance components
    are pooled across the sector.
    """
    districts = clusters.groupBy(*DISTRICT_KEY, "state_mpce", "part").agg(
        F.sum("households").alias("households"),
        F.count("*").alias("fsus"),
        F.sum("weight").alias("district_weight"),
        weighted_mean("departure", "weight").alias("departure"),
        F.expr("sum(weight * weight) / pow(sum(weight), 2) AS unit_factor"),
        F.expr("sum(squared_weights) / pow(sum(weight), 2) AS household_factor"),
        F.expr("sum(spread * (households - 1)) AS household_squares"),
        F.expr("var_samp(departure) * (count(*) - 1) AS unit_squares"),
        F.expr(
            "avg(squared_weights / pow(weight, 2)) * (count(*) - 1) AS household_leak"
        ),
    )
    within_var = (
        "coalesce(try_divide(sum(household_squares), sum(households - fsus)), 0)"
    )
    between_var = f"try_divide(sum(unit_squares) - {within_var} * sum(household_leak), sum(fsus - 1))"
    variance_components = districts.groupBy("sector", "part").agg(
        F.expr(f"{within_var} AS within_units"),
        F.expr(f"IF({between_var} < 0, 0, {between_var}) AS between_units"),
    )
    state_window = "OVER (PARTITION BY sector, state, part)"
    return (
        districts.join(variance_components, ["sector", "part"])
        .selectExpr(
            *DISTRICT_KEY,
            "state_mpce",
            "part",
            "households",
            "fsus",
            "departure",
            "between_units * unit_factor + within_units * household_factor AS noise",
            f"district_weight / sum(district_weight) {state_window} AS share",
        )
        .selectExpr(
            "*",
            f"sum(share * share * noise) {state_window} AS state_noise",
            f"sum(share * share) {state_window} AS concentration",
        )
    )


def _estimate_between_district_variance(parts: DataFrame) -> DataFrame:
    """Estimate between-district variance per sector and component by the method of moments.

    Deviations are measured from a state mean that includes the district itself; the `share` and
    `concentration` terms correct for this. The estimate is floored at its own standard error,
    because zero would imply with certainty that all districts in a state are equal.
    """
    expected_noise = "noise * (1 - 2 * share) + state_noise"
    degrees_of_freedom = "sum(1 - 2 * share + concentration)"
    excess_squares = f"sum(departure * departure - ({expected_noise}))"
    lower_bound = f"sqrt(2 * sum(pow({expected_noise}, 2)))"
    return parts.groupBy("sector", "part").agg(
        F.expr(
            f"try_divide(greatest({excess_squares}, {lower_bound}), {degrees_of_freedom}) AS signal"
        )
    )
