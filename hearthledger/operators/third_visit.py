"""Survey weights taken from each household's last visit, as in the official estimates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import alias_columns, sum_or_zero, weighted_mean
from hearthledger.method import QUESTIONNAIRES
from hearthledger.operators.distribution import Benchmarks, sector_benchmark
from hearthledger.operators.joins import join_household_details
from hearthledger.schema import KEY


def with_third_visit(master_df: DataFrame, visit_log_df: DataFrame) -> DataFrame:
    """Derive `third_visit`, `weight` and `is_fallback` for a master with `visit_weight_measures`.

    A visit logged more than once uses its latest timestamp, and ties between visits go to the later
    questionnaire. If any visit's timestamp or the third visit's weight is missing, the household
    falls back to its `final_weight`.
    """
    codes = list(QUESTIONNAIRES.values())
    visit_times = {
        f"at_{code}": F.expr(f"max(IF(questionnaire_no = '{code}', visited_at, NULL))")
        for code in codes
    }
    when_clauses = " ".join(f"WHEN at_{code} THEN '{code}'" for code in reversed(codes))
    third_visits_df = (
        visit_log_df.groupBy(*KEY)
        .agg(*alias_columns(visit_times))
        .dropna(subset=list(visit_times))
        .selectExpr(
            *KEY,
            f"CASE greatest({', '.join(visit_times)}) {when_clauses} END AS third_visit",
        )
    )
    weight_sql = f"CASE third_visit {' '.join(f"WHEN '{code}' THEN weight_{code}" for code in codes)} END"
    return join_household_details(master_df, third_visits_df).selectExpr(
        *KEY,
        "mpce",
        "final_weight",
        "third_visit",
        f"coalesce({weight_sql}, final_weight) AS weight",
        f"{weight_sql} IS NULL AS is_fallback",
    )


def compute_third_visit_means(
    stages_df: DataFrame, benchmarks: Benchmarks
) -> DataFrame:
    """Compute MPCE under both weights and the gap to the benchmark, per `stage` and sector."""
    benchmark = sector_benchmark(benchmarks)
    gap = F.abs(F.col("weighted_mpce") - benchmark)
    return (
        stages_df.groupBy("stage", "sector")
        .agg(
            F.count("*").alias("households"),
            F.count_if("is_fallback").alias("fallback_households"),
            sum_or_zero("weight").alias("households_represented"),
            weighted_mean("mpce", "weight").alias("weighted_mpce"),
            weighted_mean().alias("level1_mpce"),
        )
        .withColumn("gap_pct", F.try_divide(100 * gap, benchmark))
    )
