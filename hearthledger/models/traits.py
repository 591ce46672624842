"""Feature engineering and linear models based on easily observed household characteristics."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import alias_columns
from hearthledger.operators.grouping import union_tables
from hearthledger.operators.joins import join_household_details
from hearthledger.schema import KEY

PROFILE_CATEGORICAL_FEATURES = (
    "household_type",
    "social_group",
    "type_of_dwelling_unit",
    "wall_material",
    "roof_material",
    "floor_material",
    "cooking_energy",
    "lighting_energy",
    "drinking_water_source",
    "latrine_access",
    "latrine_type",
    "ration_card_type",
    "welfare_benefit",
    "occupation_division",
)
PROFILE_NUMERIC_FEATURES = {"log_land": "log1p(greatest(land_area_acres, 0))"}

# Averaged over household members, so a duplicate or missing member has little effect.
MEMBER_NUMERIC_FEATURES = {
    "head_schooling": "IF(relation_to_head_code = '1', years_of_education, NULL)",
    "adult_schooling": "IF(age_in_years BETWEEN 18 AND 120, years_of_education, NULL)",
    "child_share": "INT(age_in_years < 15)",
    "elder_share": "INT(age_in_years BETWEEN 60 AND 120)",
    "internet_share": "INT(used_internet = '1')",
    "paid_meals": "log1p(greatest(meals_on_payment, 0))",
}

# Spark's maximum vector size, so the vocabulary includes every category seen in training.
MAX_CATEGORIES = 2**31 - 1


def with_features(
    households: DataFrame,
    profiles: DataFrame,
    persons: DataFrame | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Add the feature columns `codes` and `x_*`; `also` lists extra numeric feature expressions.

    Preserves one row per household and treats a missing value as its own category. Conflicting
    categorical values resolve to the lowest code.
    """
    profiles = profiles.withColumn(
        "occupation_division", F.substring("occupation_code", 1, 1)
    )
    categorical_exprs = {
        name: _numeric_code_sql(name) for name in PROFILE_CATEGORICAL_FEATURES
    }
    sources, numeric_exprs = [
        _select_with_key(profiles, categorical_exprs | PROFILE_NUMERIC_FEATURES)
    ], list(PROFILE_NUMERIC_FEATURES)
    if persons is not None:
        sources.append(_select_with_key(persons, MEMBER_NUMERIC_FEATURES))
        numeric_exprs += MEMBER_NUMERIC_FEATURES
    aggs = {name: F.min(name) for name in categorical_exprs} | {
        name: F.avg(name) for name in numeric_exprs
    }
    features = union_tables(sources).groupBy(*KEY).agg(*alias_columns(aggs))

    numeric_exprs += ["ln(household_size)", *also]
    code_exprs = {
        name: name for name in ("sector", "state", *PROFILE_CATEGORICAL_FEATURES)
    }
    code_exprs["unknown"] = " || ".join(
        f"IF({expr} IS NULL, '1', '0')" for expr in numeric_exprs
    )
    tokens = (
        f"concat_ws('=', '{name}', STRING({expr}))" for name, expr in code_exprs.items()
    )
    return join_household_details(households, features).selectExpr(
        *households.columns,
        f"array({', '.join(tokens)}) AS codes",
        *(f"coalesce({expr}, 0) AS x_{i}" for i, expr in enumerate(numeric_exprs)),
    )


def fit_pipeline(train_df: DataFrame, estimator: Estimator) -> PipelineModel:
    """Encode `with_features` output and fit the estimator. The model ignores unseen categories."""
    numeric_cols = [name for name in train_df.columns if name.startswith("x_")]
    vectorizer = CountVectorizer(
        inputCol="codes", outputCol="flags", vocabSize=MAX_CATEGORIES, binary=True
    )
    assembler = VectorAssembler(
        inputCols=["flags", *numeric_cols], outputCol="features"
    )
    model = Pipeline(stages=[vectorizer, assembler, estimator]).fit(train_df)
    # Clear the training summary: it holds the session, which is not serializable after observe().
    model.stages[-1]._java_obj.setSummary(
        train_df.sparkSession._jvm.scala.Option.empty()
    )
    return model


def fit_log_mpce(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression that predicts `actual_log_mpce` from any number of features."""
    ridge = LinearRegression(
        labelCol="actual_log_mpce", predictionCol="predicted_log_mpce", regParam=0.02
    )
    return fit_pipeline(train_df, ridge)


def _numeric_code_sql(column: str) -> str:
    """Return SQL for an integer code, which aggregates without a sort and unifies '1', '01', ' 1'."""
    return f"coalesce(try_cast({column} AS INT), IF({column} IS NULL, NULL, hash({column})))"


def _select_with_key(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *KEY, *(f"{expr} AS {name}" for name, expr in expressions.items())
    )
