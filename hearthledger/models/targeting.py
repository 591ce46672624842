"""Household targeting models, trained on one half-sample and evaluated on the other."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.models.traits import fit_log_mpce, fit_pipeline, with_features
from hearthledger.operators.expenditure import Measures
from hearthledger.schema import KEY
from hearthledger.sources.scratch import prepare_lookup, materialize

IS_TRAINING = "sub_sample = 1"


class TrainingResult(NamedTuple):
    """A fitted model, its test set predictions and its evaluation metrics.

    If the training set is empty, `model` is None and `scores` and `metrics` are empty.
    """

    model: PipelineModel | None
    scores: DataFrame
    metrics: dict[str, float | None]


def build_proxy_features(
    households: DataFrame, profiles: DataFrame, persons: DataFrame
) -> DataFrame:
    """Build the proxy means model's features, which exclude spend. Requires `household_size`."""
    return with_features(households, profiles, persons)


def train_proxy_means_model(
    households: DataFrame, profiles: DataFrame, persons: DataFrame
) -> TrainingResult:
    """Train a log MPCE regression model. The baseline predicts the sector's training mean."""
    labelled = households.filter("mpce > 0").withColumn(
        "actual_log_mpce", F.log("mpce")
    )
    train_df, test_df = _split_train_test(
        build_proxy_features(labelled, profiles, persons)
    )
    columns = (*KEY, "actual_log_mpce")
    if train_df.isEmpty():
        return TrainingResult(
            None, train_df.selectExpr(*columns, "0D AS predicted_log_mpce"), {}
        )

    model = fit_log_mpce(train_df)
    scores = materialize(
        model.transform(test_df).select(*columns, "predicted_log_mpce")
    )
    sector_means = train_df.groupBy("sector").agg(
        F.avg("actual_log_mpce").alias("baseline")
    )
    mse_df = (
        scores.join(prepare_lookup(sector_means), "sector", "left")
        .withColumn(
            "baseline",
            F.coalesce("baseline", train_df.agg(F.avg(columns[-1])).scalar()),
        )
        .selectExpr(
            "avg(pow(actual_log_mpce - predicted_log_mpce, 2)) AS test_mse",
            "avg(pow(actual_log_mpce - baseline, 2)) AS baseline_mse",
        )
    )
    return TrainingResult(model, scores, mse_df.first().asDict())


def online_buyer_measure() -> Measures:
    """Return a measure that flags households reporting online spend at any visit."""
    return {"buys_online": F.expr("count_if(online_spend_rs > 0) > 0")}


def build_buyer_features(
    households: DataFrame, profiles: DataFrame, persons: DataFrame
) -> DataFrame:
    """Build the online buyer model's features. Requires `household_size` and `mpce`."""
    return with_features(households, profiles, persons, also=["ln(mpce)"])


def with_buyer_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Score the output of `build_buyer_features`. A model trained without buyers predicts 0."""
    probability = F.ifnull(F.get(vector_to_array("class_probabilities"), 1), F.lit(0.0))
    return model.transform(features).select(
        *features.columns, probability.alias("probability")
    )


def train_online_buyer_model(
    households: DataFrame, profiles: DataFrame, persons: DataFrame
) -> TrainingResult:
    """Train a `buys_online` classifier, using logistic regression for calibrated probabilities."""
    labelled = households.withColumn("label", F.expr("DOUBLE(buys_online)"))
    train_df, test_df = _split_train_test(
        build_buyer_features(labelled, profiles, persons)
    )
    columns = (*KEY, "buys_online")
    if train_df.isEmpty():
        return TrainingResult(
            None, train_df.selectExpr(*columns, "0D AS probability"), {}
        )

    estimator = LogisticRegression(
        probabilityCol="class_probabilities", regParam=0.03, tol=1e-4
    )
    model = fit_pipeline(train_df, estimator)
    scores = materialize(
        with_buyer_probability(model, test_df).select(*columns, "probability", "label")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(scores)
    return TrainingResult(model, scores.drop("label"), {"test_area_under_roc": auc})


def _split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(df)
    return materialized.filter(IS_TRAINING), materialized.filter(f"NOT {IS_TRAINING}")
