"""Data-quality checks. Each returns its findings as a DataFrame and never fails on dirty data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import alias_columns, sum_or_zero, weighted_mean
from hearthledger.functions.keys import key_hash
from hearthledger.functions.spend import section_major, summary_item
from hearthledger.functions.sql_text import literal, sql_in
from hearthledger.method import QUESTIONNAIRES, SECTIONS, STANDARD, Method
from hearthledger.operators.expenditure import (
    Measures,
    build_household_listing,
    visit_mean,
)
from hearthledger.operators.gathering import PARTITION_COLUMN, repartition_by_household
from hearthledger.operators.grouping import union_tables
from hearthledger.operators.quantiles import compute_exact_quantiles
from hearthledger.schema import (
    HOUSEHOLDS,
    KEY,
    LEVEL_GRAINS,
    SHORT_KEY,
    quote_identifier,
)
from hearthledger.sources.scratch import prepare_lookup

SPEND_RULES = {
    "bad_section": "section_major IS NULL",
    "unknown_section": f"NOT {sql_in('section_major', SECTIONS)}",
    "bad_questionnaire": f"({sql_in('questionnaire_no', QUESTIONNAIRES.values())}) IS NOT TRUE",
    "no_item": "item_code IS NULL",
    "no_value": "value_in_rs IS NULL",
    "negative_value": "value_in_rs < 0",
}

# Reasons MPCE cannot be computed for a listed household; the first match is reported.
DROP_REASONS = {
    "no_spend": "e1 IS NULL",
    "no_food_size": "p1 IS NULL",
    "no_other_size": "p2 IS NULL OR p3 IS NULL",
    "zero_other_size": "p2 = 0 OR p3 = 0",
    "food_size_not_positive": "p1 <= 0",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, null count and `value_sum` checksum.

    The checksum is the sum of values for numeric columns and the sum of lengths for string columns.
    """

    def build_profile_sql(position: int, name: str, data_type: str) -> str:
        value_sql = (
            f"length({quote_identifier(name)})"
            if data_type == "string"
            else quote_identifier(name)
        )
        return f"""struct({position} AS column_no, {literal(name)} AS column_name,
            '{data_type}' AS data_type, count({quote_identifier(name)}) AS filled_count,
            sum(CAST({value_sql} AS DOUBLE)) AS value_sum)"""

    profiles_sql = ", ".join(
        build_profile_sql(position, *column)
        for position, column in enumerate(df.dtypes, start=1)
    )
    return (
        df.selectExpr("count(*) AS row_count", f"array({profiles_sql}) AS columns")
        .selectExpr("row_count", "inline(columns)")
        .selectExpr("*", "row_count - filled_count AS null_count")
    )


def build_weight_aggregates(level: int, df: DataFrame) -> list[Column]:
    """Build aggregates for a level's shape and its multiplier's type, null count and range."""
    aggs = (
        f"{level} AS level",
        "count(*) AS row_count",
        f"{len(df.columns)} AS column_count",
        f"'{dict(df.dtypes)['multiplier']}' AS multiplier_type",
        "count(*) - count(multiplier) AS null_multipliers",
        "try_cast(min(multiplier) AS BIGINT) AS min_multiplier",
        "try_cast(max(multiplier) AS BIGINT) AS max_multiplier",
    )
    return list(map(F.expr, aggs))


def weight_profile(levels: Mapping[int, DataFrame]) -> DataFrame:
    """Return one row of `build_weight_aggregates` statistics per level."""
    return union_tables(
        df.agg(*build_weight_aggregates(level, df)) for level, df in levels.items()
    )


def audit_join_cardinality(households: DataFrame, expenditure: DataFrame) -> DataFrame:
    """Row counts around the join of expenditure to the household list, and its repeated keys.

    Expenditure has one row per key, so equal counts alone would hide a household listed twice.
    """
    expenditure_keys = expenditure.select(*KEY, F.lit(True).alias("matched"))
    join_counts = build_household_listing(households, expenditure_keys).selectExpr(
        "count(*) AS rows_after", "count(*) - count(matched) AS unmatched_rows"
    )
    has_conflict = (
        "min(multiplier) < max(multiplier) OR count(multiplier) NOT IN (0, count(*))"
    )
    short_key_counts = (
        households.groupBy(*KEY)
        .agg(F.count("*").alias("listings"), F.expr(f"{has_conflict} AS conflicting"))
        .groupBy(*SHORT_KEY)
        .agg(
            F.sum("listings").alias("rows_before"),
            F.count("*").alias("distinct_households"),
            F.expr("count_if(listings > 1) AS repeated_keys"),
            F.count_if("conflicting").alias("conflicting_keys"),
            F.expr("IF(count(*) > 1, 1, 0) AS ambiguous_short_keys"),
        )
    )
    count_cols = (
        "rows_before",
        "rows_after",
        "unmatched_rows",
        "distinct_households",
        "repeated_keys",
        "conflicting_keys",
        "ambiguous_short_keys",
    )
    return union_tables([short_key_counts, join_counts]).agg(
        *alias_columns({name: sum_or_zero(name) for name in count_cols})
    )


def summarize_household_completeness(listing: DataFrame) -> DataFrame:
    """Return the household count and total weight by sector and outcome ('kept' or a drop reason)."""
    return listing.groupBy("sector", _outcome_column()).agg(
        F.count("*").alias("households"),
        sum_or_zero("final_weight").alias("weight_total"),
    )


def get_dropped_households(listing: DataFrame) -> DataFrame:
    """Return listing rows without an MPCE, with their drop reason and per-visit household sizes."""
    outcomes = listing.select(*KEY, "final_weight", "p1", "p2", "p3", _outcome_column())
    return outcomes.filter("outcome != 'kept'")


def _outcome_column() -> Column:
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in DROP_REASONS.items()
    )
    return F.expr(f"CASE {when_clauses} ELSE 'kept' END AS outcome")


def effort_measures() -> Measures:
    """Return measures for each visit: whether it was recorded, its duration and spend line count."""
    measures = {}
    for visit_no in QUESTIONNAIRES:
        measures[f"held_{visit_no}"] = F.expr(
            f"count_if(visit_no = {visit_no} AND NOT is_spend) > 0"
        )
        measures[f"minutes_{visit_no}"] = visit_mean(visit_no, "interview_minutes")
        measures[f"lines_{visit_no}"] = F.expr(
            f"count_if(visit_no = {visit_no} AND is_spend)"
        )
    return measures


def summarize_interview_effort(expenditure: DataFrame) -> DataFrame:
    """Summarize interview duration and spend lines per visit, by field office and questionnaire.

    Items that an interviewer skips count as zero spend. A `lines_index` of 100 means an office's
    lines per visit match the average across all offices.
    """
    stack_args = ", ".join(
        f"'{code}', held_{visit_no}, minutes_{visit_no}, lines_{visit_no}"
        for visit_no, code in QUESTIONNAIRES.items()
    )
    unpivot_sql = f"stack({len(QUESTIONNAIRES)}, {stack_args}) AS (questionnaire_no, held, minutes, lines)"
    window_sql = "OVER (PARTITION BY questionnaire_no)"
    overall_mean = (
        f"sum(lines_per_visit * visits) {window_sql} / sum(visits) {window_sql}"
    )
    return (
        expenditure.selectExpr("fod_sub_region", unpivot_sql)
        .filter("held")
        .groupBy("fod_sub_region", "questionnaire_no")
        .agg(
            F.count("*").alias("visits"),
            F.expr("count_if(lines = 0) AS empty_visits"),
            F.avg("minutes").alias("mean_minutes"),
            F.avg("lines").alias("lines_per_visit"),
        )
        .withColumn(
            "lines_index", F.expr(f"try_divide(100 * lines_per_visit, {overall_mean})")
        )
    )


def compare_to_benchmarks(
    stages: Mapping[str, DataFrame], method: Method = STANDARD
) -> DataFrame:
    """Compare the weighted MPCE of each stage's household table with the published benchmarks.

    A sector without an estimate fails the check instead of being skipped.
    """
    sector_structs = [
        F.struct(
            F.lit(sector).alias("sector"),
            weighted_mean(f"IF(sector = {sector}, mpce, NULL)").alias("weighted_mpce"),
            F.lit(float(benchmark)).alias("benchmark"),
        )
        for sector, benchmark in method.benchmarks.items()
    ]
    estimates = union_tables(
        df.agg(F.array(*sector_structs).alias("sectors")).selectExpr(
            f"{literal(stage)} AS stage", "inline(sectors)"
        )
        for stage, df in stages.items()
    )
    if method.sector is not None:
        estimates = estimates.filter(F.col("sector") == method.sector)
    gap_sql = "try_divide(100 * abs(weighted_mpce - benchmark), benchmark)"
    return (
        estimates.withColumn("gap_pct", F.expr(gap_sql))
        .withColumn(
            "within_tolerance",
            (F.col("gap_pct") <= method.tolerance_pct).eqNullSafe(True),
        )
        .selectExpr(
            "*", "bool_and(within_tolerance) OVER (PARTITION BY stage) AS stage_passed"
        )
    )


def audit_level_keys(levels: Mapping[int, DataFrame]) -> DataFrame:
    """Check each level for referential integrity with level 1, duplicate rows and conflicting keys.

    Each row is shuffled once, with no joins. Within a short key, hashes identify households,
    grain keys and rows. Successively coarser aggregations build a bitmask of each household's levels.
    """

    def in_level_sql(level: int) -> str:
        return f"getbit(levels, {level}) = 1"

    is_listed = in_level_sql(HOUSEHOLDS)
    household_aggs = []
    short_key_aggs = [f"bool_or({is_listed}) AS short_key_listed"]
    level_structs = []
    for level_no in levels:
        household_aggs += [
            f"sum(IF(level = {level_no}, rows - versions, 0)) AS surplus_{level_no}",
            f"count_if(level = {level_no} AND versions > 1) AS conflicts_{level_no}",
        ]
        short_key_aggs += [
            f"count_if({in_level_sql(level_no)}) AS present_{level_no}",
            f"count_if({in_level_sql(level_no)} AND NOT {is_listed}) AS orphans_{level_no}",
            f"count_if({is_listed} AND NOT {in_level_sql(level_no)}) AS absent_{level_no}",
            f"sum(surplus_{level_no}) AS surplus_{level_no}",
            f"sum(conflicts_{level_no}) AS conflicts_{level_no}",
        ]
        level_structs.append(
            f"""struct({level_no} AS level, sum(present_{level_no}) AS households,
                sum(orphans_{level_no}) AS orphan_households,
                sum(IF(short_key_listed, orphans_{level_no}, 0)) AS near_miss_households,
                sum(absent_{level_no}) AS absent_households,
                sum(surplus_{level_no}) AS surplus_copies, sum(conflicts_{level_no}) AS conflicting_keys)"""
        )
    hashed_df = union_tables(
        df.select(
            *SHORT_KEY,
            key_hash(KEY).alias("household"),
            F.lit(level_no).alias("level"),
            (
                key_hash(LEVEL_GRAINS[level_no]) if LEVEL_GRAINS[level_no] else F.lit(0)
            ).alias("grain"),
            key_hash(df.columns).alias("version"),
        )
        for level_no, df in levels.items()
    )
    return (
        repartition_by_household(hashed_df, ["household", "level", "grain"])
        .groupBy(*hashed_df.columns, PARTITION_COLUMN)
        .count()
        .groupBy(*hashed_df.drop("version").columns, PARTITION_COLUMN)
        .agg(F.sum("count").alias("rows"), F.count("*").alias("versions"))
        .groupBy(*SHORT_KEY, "household")
        .agg(F.expr("bit_or(1 << level) AS levels"), *map(F.expr, household_aggs))
        .groupBy(*SHORT_KEY)
        .agg(*map(F.expr, short_key_aggs))
        .selectExpr(f"inline(array({', '.join(level_structs)}))")
        .fillna(0)
    )


def find_spend_violations(spend: DataFrame) -> DataFrame:
    """Validate spend lines against `SPEND_RULES`, returning one row per line and violated rule."""
    violations_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in SPEND_RULES.items()
    )
    columns = (*KEY, "questionnaire_no", "section", "item_code", "value_in_rs")
    return (
        spend.withColumn("section_major", section_major())
        .filter(" OR ".join(f"({condition})" for condition in SPEND_RULES.values()))
        .selectExpr(*columns, f"explode(array({violations_sql})) AS problem")
        .filter("problem IS NOT NULL")
    )


def find_summary_detail_mismatches(
    food: DataFrame, durables: DataFrame, spend: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return household items whose summary value does not reconcile with the detail records."""
    details = (
        food.selectExpr(*KEY, "item_code", "total_consumption_value_rs AS detail")
        .union(durables.select(*KEY, "item_code", "total_expenditure_rs"))
        .filter("item_code > 0")
        .withColumns({"item_code": summary_item(), "is_detail": F.lit(True)})
    )
    detailed_items = prepare_lookup(details.select("item_code").distinct())
    summaries = spend.join(detailed_items, "item_code", "left_semi").selectExpr(
        *KEY, "item_code", "value_in_rs AS summary", "false AS is_detail"
    )
    return (
        union_tables([details, summaries])
        .groupBy(*KEY, "item_code")
        .agg(
            F.count_if("is_detail").alias("detail_rows"),
            sum_or_zero("detail").alias("detail_value"),
            F.expr("count_if(NOT is_detail) AS summary_rows"),
            sum_or_zero("summary").alias("summary_value"),
        )
        .filter(f"abs(detail_value - summary_value) > {literal(tolerance)}")
    )


def find_household_size_conflicts(
    persons: DataFrame, profiles: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return households whose size differs between the roster, profile and food visit."""
    # Count distinct serial numbers with 64-bit bitmaps, reducing a roster to one row before the shuffle.
    rosters = (
        persons.groupBy(*KEY, F.expr("person_srl_no >> 6 AS word"))
        .agg(F.expr("bit_count(bit_or(1L << (person_srl_no & 63))) AS members"))
        .drop("word")
    )
    food_visits = visits.filter(F.col("questionnaire_no") == QUESTIONNAIRES[1])
    sizes_sql = "roster_size, profile_size, visit_size"
    return (
        union_tables([rosters, profiles.select(*KEY, "hh_size_for_fdq"), food_visits])
        .groupBy(*KEY)
        .agg(
            F.sum("members").alias("roster_size"),
            F.avg("hh_size_for_fdq").alias("profile_size"),
            F.avg("household_size").alias("visit_size"),
        )
        .filter(f"least({sizes_sql}) < greatest({sizes_sql})")
    )


def find_value_outliers(
    spend: DataFrame, min_lines: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return spend lines above Q3 + `iqr_multiplier` * IQR, on a log scale, per sector and item."""
    group_cols = ["sector", "item_code"]
    valid_spend = spend.filter("item_code IS NOT NULL AND value_in_rs > 0")
    fences = (
        compute_exact_quantiles(
            valid_spend, group_cols, "value_in_rs", {"q1": 0.25, "q3": 0.75}
        )
        .filter(F.col("row_count") >= min_lines)
        .selectExpr(
            *group_cols, f"q3 * pow(q3 / q1, {literal(iqr_multiplier)}) AS upper_fence"
        )
    )
    outliers = valid_spend.join(fences, group_cols).filter("value_in_rs > upper_fence")
    return outliers.select(*KEY, "item_code", "value_in_rs", "upper_fence")
