"""Monthly per-capita expenditure (MPCE), derived from spend lines and visit records.

A household is visited three times, for food, consumables and durables. Each visit gives a monthly
spend (e1, e2, e3) and a household size (p1, p2, p3), which can change between visits.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.functions import spend as line
from hearthledger.functions.aggregates import alias_columns, stable_sum, sum_or_zero
from hearthledger.method import QUESTIONNAIRES, STANDARD, Method, RecallRules
from hearthledger.operators.grouping import union_tables
from hearthledger.operators.joins import join_household_details
from hearthledger.schema import KEY, MASTER_TYPES

# Extra named aggregates over a household's spend lines and visit records. They are computed
# in the same shuffle as MPCE, which avoids a second scan and a join.
Measures = Mapping[str, Column]

IS_COMPLETE = "total_monthly_expenditure IS NOT NULL AND p1 > 0"
MPCE = "total_monthly_expenditure / p1"


def with_monthly_value(
    spend: DataFrame, rules: RecallRules = STANDARD.recall
) -> DataFrame:
    """Add `section_major`, `is_annual` and `monthly_value` to spend lines."""
    return spend.withColumn("section_major", line.section_major()).withColumns(
        {"is_annual": line.is_annual(rules), "monthly_value": line.monthly_value(rules)}
    )


def categorize_lines(spend: DataFrame, method: Method = STANDARD) -> DataFrame:
    """Add monthly values, `category` and its index `category_no` to spend lines."""
    return (
        with_monthly_value(spend, method.recall)
        .withColumn("category_no", line.category_no(method.categories))
        .withColumn("category", line.category_name(method.categories))
    )


def with_final_weight(df: DataFrame) -> DataFrame:
    """Add `final_weight`, the number of households that each row represents."""
    return df.withColumn("final_weight", F.expr("multiplier / 100"))


def aggregate_spend_by_questionnaire(
    spend: DataFrame, rules: RecallRules = STANDARD.recall
) -> DataFrame:
    """Sum monthly spend per household and questionnaire code, including unknown codes."""
    return (
        with_monthly_value(spend, rules)
        .groupBy(*KEY, "questionnaire_no")
        .agg(
            F.count("*").alias("spend_lines"),
            sum_or_zero("monthly_value").alias("monthly_spend"),
        )
    )


def visit_mean(visit_no: int, value_sql: str) -> Column:
    """Return a measure that averages a SQL expression over a household's records for one visit."""
    return F.expr(
        f"avg({value_sql}) FILTER (WHERE NOT is_spend AND visit_no = {visit_no})"
    )


def rescaled_total(spend_exprs: Sequence[str] = ("e1", "e2", "e3")) -> Column:
    """Sum the three visits' spend, each rescaled to the household's size at the food visit.

    The result is null if any size is null or a later visit's size is 0, even if nothing was spent.
    """
    food, consumables, durables = spend_exprs
    return F.expr(
        f"{food} + try_divide({consumables}, p2) * p1 + try_divide({durables}, p3) * p1"
    )


def aggregate_household_expenditure(
    spend: DataFrame,
    visits: DataFrame,
    method: Method = STANDARD,
    measures: Measures | None = None,
) -> DataFrame:
    """Compute e1 to e3, p1 to p3 and the rescaled total for each household in either input.

    The inputs are unioned and aggregated once, which replaces two pivots and a full outer join
    with a single shuffle and also supports streaming. A visit without spend counts as 0, but a
    household without any spend line has a null total. Expressions in `measures` can also
    reference each record's `is_spend` and `visit_no`.
    """
    records = union_tables(
        [
            categorize_lines(spend, method).withColumn("is_spend", F.lit(True)),
            visits.withColumn("is_spend", F.lit(False)),
        ]
    ).withColumn("visit_no", line.visit_no())
    spend_aggs, size_aggs = {}, {}
    for visit_no in QUESTIONNAIRES:
        amount_sql = f"IF(visit_no = {visit_no}, coalesce(monthly_value, 0), 0)"
        spend_aggs[f"e{visit_no}"] = stable_sum(f"IF(is_spend, {amount_sql}, NULL)")
        size_aggs[f"p{visit_no}"] = visit_mean(visit_no, "household_size")
    totals = records.groupBy(*KEY).agg(
        *alias_columns({**spend_aggs, **size_aggs, **(measures or {})})
    )
    return totals.withColumn("total_monthly_expenditure", rescaled_total())


def build_household_listing(households: DataFrame, expenditure: DataFrame) -> DataFrame:
    """Every row of the household list with its weight and, where known, its expenditure."""
    return join_household_details(
        with_final_weight(households.selectExpr(*KEY, "multiplier")), expenditure
    )


def household_master(listing: DataFrame) -> DataFrame:
    """Return complete `build_household_listing` rows with MPCE. Any measure columns come last."""
    derived = {"household_size": "p1", "mpce": MPCE}
    columns = [
        f"{derived[name]} AS {name}" if name in derived else name
        for name in MASTER_TYPES
    ]
    measure_cols = [
        name for name in listing.columns if name not in MASTER_TYPES and name != "p1"
    ]
    return listing.filter(IS_COMPLETE).selectExpr(*columns, *measure_cols)


def compute_listed_mpce(households: DataFrame, expenditure: DataFrame) -> DataFrame:
    """Return one row per `household_master` key, with its `mpce` and `listings` count.

    Without weights the household list only has to be counted. Counts and totals are then
    co-partitioned by key, so combining them needs no join or additional shuffle.
    """
    counts = households.groupBy(*KEY).agg(F.count("*").alias("listings"))
    totals = expenditure.selectExpr(*KEY, f"IF({IS_COMPLETE}, {MPCE}, NULL) AS mpce")
    return (
        union_tables([totals, counts])
        .groupBy(*KEY)
        .agg(F.max("mpce").alias("mpce"), F.max("listings").alias("listings"))
        .dropna(subset=["mpce", "listings"])
    )


def filter_durable_buyers(master: DataFrame) -> DataFrame:
    """Return the households with positive spend at the durables visit."""
    return master.filter("e3 > 0").select(*KEY, "e3")
