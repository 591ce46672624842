"""Jobs that fit models to household data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from hearthledger.method import STANDARD, Method
from hearthledger.models import (
    anomalies,
    demand,
    engel,
    segments,
    small_areas,
    targeting,
)
from hearthledger.operators import categories, imputation
from hearthledger.operators.expenditure import categorize_lines
from hearthledger.schema import DURABLES, FOOD, KEY, PERSONS, PROFILES, SPEND
from hearthledger.sources.releases import ReleaseStore
from hearthledger.sources.scratch import materialize, scratch_scope
from hearthledger.sources.tables import read_level
from hearthledger.survey import Survey

log = logging.getLogger(__name__)


def engel_curves(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Fit budget shares against per capita spending to distinguish necessities from luxuries."""
    survey = Survey.open(spark, data_dir, method)
    measures = categories.category_measure(method.categories)
    master = survey.stored_master("final_weight", measures=measures)
    return engel.fit_engel_curves(master, method.categories)


@scratch_scope()
def spending_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster households into six market segments by spending profile.

    Publishes the assignments as `spending_segments` and the centroids as `segment_centres`, which
    can be passed to `segments.assign_segments`.
    """
    spend_lines = categorize_lines(read_level(spark, data_dir, SPEND))
    profiles = materialize(segments.build_spending_profiles(spend_lines))
    assignments = segments.assign_segments(profiles, segments.fit_centroids(profiles))
    with ReleaseStore(spark, out_dir).release(carry_over=True) as draft:
        centroids = draft.write(
            "segment_centres", segments.compute_segment_means(assignments)
        )
        return draft.write(
            "spending_segments",
            segments.compute_distances_to_means(assignments, centroids),
        )


@scratch_scope()
def proxy_means_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    method: Method = STANDARD,
) -> DataFrame:
    """Train a log MPCE model on observable features in one half-sample and score the other.

    The model is published as `proxy_means_model`, with the model and baseline test errors.
    """
    households = Survey.open(spark, data_dir, method).distinct_households(
        "household_size"
    )
    result = targeting.train_proxy_means_model(
        households, *_read_profiles_and_persons(spark, data_dir)
    )
    return _publish_trial(result, "proxy_means_model", out_dir)


@scratch_scope()
def online_buyer_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    method: Method = STANDARD,
) -> DataFrame:
    """Train an online buyer classifier on one half-sample and score the other.

    The model is published as `online_buyer_model`, with its test ROC AUC.
    """
    households = Survey.open(spark, data_dir, method).distinct_households(
        "household_size", measures=targeting.online_buyer_measure()
    )
    result = targeting.train_online_buyer_model(
        households, *_read_profiles_and_persons(spark, data_dir)
    )
    return _publish_trial(result, "online_buyer_model", out_dir)


def impute_missing_durables(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Impute missing durables visits from the most similar households instead of assuming zero."""
    households = Survey.open(spark, data_dir, method).distinct_households(
        "e1", "e3", "p3", "household_size", measures=imputation.donor_measure()
    )
    return imputation.impute_durables(households)


def district_small_area_estimates(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Estimate capped MPCE for small-sample districts by combining direct and model estimates.

    Returns each district's direct, model and composite estimates, with errors and 95% bounds.
    """
    mart = Survey.open(spark, data_dir, method).mart(
        *KEY, "final_weight", "household_size"
    )
    return small_areas.estimate_district_mpce(
        mart, *_read_profiles_and_persons(spark, data_dir)
    )


def unusual_spending_patterns(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Score household spending for anomalies to distinguish data entry errors from real wealth.

    Run this before capping, which treats data entry errors and wealthy households alike.
    """
    survey = Survey.open(spark, data_dir, method)
    return anomalies.detect_anomalies(
        survey.distinct_households("household_size"),
        survey.spend,
        read_level(spark, data_dir, DURABLES),
        read_level(spark, data_dir, PROFILES),
        method.cap_percentiles,
    )


def food_price_elasticities(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Estimate each food item's demand elasticity with respect to local price and expenditure."""
    survey = Survey.open(spark, data_dir, method)
    master = survey.stored_master(*KEY, "final_weight", "household_size")
    return demand.estimate_price_elasticities(master, read_level(spark, data_dir, FOOD))


def _read_profiles_and_persons(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_level(spark, data_dir, PROFILES), read_level(spark, data_dir, PERSONS)


def _publish_trial(
    result: targeting.TrainingResult, name: str, out_dir: str | None
) -> DataFrame:
    """Publish the model, if fitted, as `<name>` and its scores as `<name>_scores`."""
    with ReleaseStore(result.scores.sparkSession, out_dir).release(
        carry_over=True
    ) as draft:
        if result.model is None:
            log.warning("%s was not fitted: there are no training households", name)
        else:
            result.model.save(draft.add(name))
            draft.notes[name] = result.metrics
            log.info("%s: %s", name, result.metrics)
        return draft.write(f"{name}_scores", result.scores)
