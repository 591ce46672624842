"""Item-level consumption, combined from seven survey levels with different schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.spend import summary_item
from hearthledger.method import STANDARD, RecallRules
from hearthledger.operators.grouping import union_tables
from hearthledger.operators.joins import join_household_details
from hearthledger.schema import KEY, KEY_TYPES, to_ddl
from hearthledger.sources.scratch import create_local_df

ITEM_LEVELS = (5, 6, 8, 9, 10, 12, 13)
# Clothing and durables have a one-year recall period.
ANNUAL_LEVELS = (12, 13)
# Source columns for each amount. A level may have any subset of them, including none.
AMOUNT_SOURCE_COLUMNS = {
    "value": ("total_consumption_value_rs", "value_rs", "total_expenditure_rs"),
    "home_value": ("home_produce_value_rs",),
    "quantity": (
        "total_consumption_quantity",
        "quantity",
        "first_hand_purchase_number",
        "second_hand_purchase_number",
    ),
}
LINE_TYPES = {
    **KEY_TYPES,
    "level": "int",
    "item_code": "int",
    **dict.fromkeys(AMOUNT_SOURCE_COLUMNS, "double"),
}


def normalize_item_level(df: DataFrame, level: int) -> DataFrame:
    """Map an item level to the common schema. The file's `level` overrides any value in `df`."""

    def build_amount_sql(name: str) -> str:
        source_exprs = [
            f"DOUBLE({column})"
            for column in AMOUNT_SOURCE_COLUMNS[name]
            if column in df.columns
        ]
        sum_exprs = [" + ".join(source_exprs)] if len(source_exprs) > 1 else []
        return f"coalesce({', '.join([*sum_exprs, *source_exprs, 'DOUBLE(NULL)'])}) AS {name}"

    return df.selectExpr(
        *KEY,
        f"{int(level)} AS level",
        "item_code",
        *map(build_amount_sql, AMOUNT_SOURCE_COLUMNS),
    )


def build_item_consumption(
    levels: Mapping[int, DataFrame],
    mart: DataFrame,
    rules: RecallRules = STANDARD.recall,
) -> DataFrame:
    """Aggregate monthly values and recorded quantity per level, household and item.

    An item is annual if its level or its summary item is. The sums are neither weighted nor scaled.
    The household's quintile, scale factor and summed weight are joined from the mart, and are null
    for unmatched households.
    """
    empty_df = create_local_df(mart.sparkSession, [], to_ddl(LINE_TYPES))
    is_annual = F.col("level").isin(*ANNUAL_LEVELS) | summary_item().isin(
        *rules.annual_items
    )
    recall_months = F.when(is_annual, rules.months_per_year).otherwise(1)
    items = (
        union_tables(
            [
                empty_df,
                *(normalize_item_level(df, level) for level, df in levels.items()),
            ]
        )
        .groupBy(*KEY, "level", "item_code")
        .agg(
            F.count("*").alias("item_lines"),
            (F.sum("value") / recall_months).alias("monthly_value"),
            (F.sum("home_value") / recall_months).alias("monthly_home_value"),
            F.sum("quantity").alias("recorded_quantity"),
        )
    )
    households = mart.groupBy(*KEY, "mpce_quintile", "winsor_scale_factor")
    return join_household_details(
        items, households.agg(F.sum("final_weight").alias("final_weight"))
    )
