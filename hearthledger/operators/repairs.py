"""Repairs for data quality issues found by the audits that have an unambiguous fix.

Each repair is idempotent and adds two columns, `changed` and `removed`, which count the input rows
modified and dropped to produce each output row.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.operators.gathering import PARTITION_COLUMN, repartition_by_household
from hearthledger.schema import KEY, SHORT_KEY
from hearthledger.sources.scratch import materialize

REPAIR_COUNTERS = ("changed", "removed")


def repair_codes(level_df: DataFrame) -> DataFrame:
    """Trim and upper-case the questionnaire code, then drop exact duplicate rows."""
    normalized_code = F.translate(
        F.trim("questionnaire_no"), string.ascii_lowercase, string.ascii_uppercase
    )
    code_cols = {
        "misspelt": normalized_code != F.col("questionnaire_no"),
        "questionnaire_no": normalized_code,
    }
    return (
        repartition_by_household(level_df.withColumns(code_cols), level_df.columns)
        .groupBy(*level_df.columns, PARTITION_COLUMN)
        .agg(F.count_if("misspelt").alias("changed"), F.expr("count(*) - 1 AS removed"))
        .drop(PARTITION_COLUMN)
    )


def repair_household_list(households_df: DataFrame, spend_df: DataFrame) -> DataFrame:
    """Correct mismatched household keys from their spend lines, then deduplicate by key.

    A key is replaced only where its short key is unambiguous in both levels. Deduplication keeps
    the row with the largest multiplier.
    """
    all_keys_df = households_df.selectExpr(*KEY, "true AS listed").union(
        spend_df.selectExpr(*KEY, "false")
    )
    corrections_df = materialize(
        all_keys_df.distinct()
        .withColumn("key", F.struct(*KEY))
        .groupBy(*SHORT_KEY)
        .agg(
            F.expr("count(*) = 2 AND count_if(listed) = 1 AS unambiguous"),
            F.expr("max(IF(listed, key, NULL)) AS listed_key"),
            F.expr("max(IF(listed, NULL, key)) AS true_key"),
        )
        .filter("unambiguous AND listed_key != true_key")
        .select(*SHORT_KEY, "true_key")
    )
    corrected_keys = {
        name: F.expr(f"IF(true_key IS NULL, {name}, true_key.{name})") for name in KEY
    }
    other_cols = [
        name for name in households_df.columns if name not in (*KEY, "multiplier")
    ]
    return (
        households_df.join(corrections_df, list(SHORT_KEY), "left")
        .withColumns(corrected_keys)
        .groupBy(*KEY)
        .agg(
            F.max(F.struct("multiplier", *other_cols)).alias("kept"),
            F.count("true_key").alias("changed"),
            F.expr("count(*) - 1 AS removed"),
        )
        .select(*KEY, "kept.*", *REPAIR_COUNTERS)
        .select(*households_df.columns, *REPAIR_COUNTERS)
    )
