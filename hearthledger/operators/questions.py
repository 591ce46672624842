"""Standard analytical queries on the marts. All means are unweighted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import stabilize_mean
from hearthledger.method import RURAL, URBAN
from hearthledger.operators.joins import many_to_many_join
from hearthledger.schema import SEGMENT, SHORT_KEY


def get_sector_households(mart_df: DataFrame, sector: int = RURAL) -> DataFrame:
    """Return every household in a sector with its MPCE and quintile."""
    sector_df = mart_df.filter(F.col("sector") == sector)
    return sector_df.select("fsu_serial_no", "sector", "mpce", "mpce_quintile")


def sector_sums(mart_df: DataFrame) -> DataFrame:
    """Compute each sector's `households` count and its `total`, `lowest` and `highest` MPCE."""
    return mart_df.groupBy("sector").agg(
        F.count("*").alias("households"),
        F.sum("mpce").alias("total"),
        F.min("mpce").alias("lowest"),
        F.max("mpce").alias("highest"),
    )


def compute_overall_stats(sector_sums_df: DataFrame) -> DataFrame:
    """Roll up the sector sums to an overall household count and mean, minimum and maximum MPCE."""
    return sector_sums_df.selectExpr(
        "coalesce(sum(households), 0) AS total_households",
        "sum(total) / sum(households) AS average_mpce",
        "min(lowest) AS lowest_mpce",
        "max(highest) AS highest_mpce",
    )


def compute_sector_averages(sector_sums_df: DataFrame) -> DataFrame:
    """Compute the mean MPCE and sample size of every sector present in the sector sums."""
    return sector_sums_df.selectExpr(
        "sector",
        "total / households AS average_mpce",
        "households AS number_of_households",
    )


def compute_segment_averages(mart_df: DataFrame) -> DataFrame:
    """Compute mean MPCE per sector and quintile."""
    return mart_df.groupBy(*SEGMENT).agg(F.avg("mpce").alias("average_mpce"))


def compute_category_totals(category_mart_df: DataFrame) -> DataFrame:
    """Rank categories by total spend, descending. Means cover only reporting households."""
    spend_window = Window.orderBy(F.desc("total_spend"), "category")
    return (
        category_mart_df.groupBy("category")
        .agg(
            F.sum("category_spend").alias("total_spend"),
            F.avg("category_spend").alias("average_spend_per_household"),
        )
        .withColumn("spend_order", F.row_number().over(spend_window))
    )


def get_top_households(mart_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top households by MPCE. Ties are common at a cap and are broken by key."""
    sort_cols = [F.desc("mpce"), *SHORT_KEY, "sector"]
    rank = F.row_number().over(Window.orderBy(*sort_cols)).alias("place")
    return (
        mart_df.orderBy(*sort_cols)
        .limit(top_n)
        .select(rank, *SHORT_KEY, "sector", "mpce")
    )


def join_category_spend(mart_df: DataFrame, category_mart_df: DataFrame) -> DataFrame:
    """Join household MPCE to category spend on the short key (many-to-many)."""
    households_df = mart_df.select(*SHORT_KEY, "sector", "mpce")
    spend_df = category_mart_df.select(*SHORT_KEY, "category", "category_spend")
    return many_to_many_join(households_df, spend_df, SHORT_KEY).drop(*SHORT_KEY)


def filter_above_average(mart_df: DataFrame) -> DataFrame:
    """Return the households whose MPCE is strictly above the mean across all sectors."""
    mean_mpce = mart_df.agg(stabilize_mean(F.avg("mpce"))).scalar()
    return mart_df.filter(F.col("mpce") > mean_mpce).select(
        "fsu_serial_no", "sector", "mpce"
    )


def rank_states(mart_df: DataFrame) -> DataFrame:
    """Rank states by mean MPCE, descending. Ties share a rank and leave a gap."""
    return (
        mart_df.groupBy("state")
        .agg(stabilize_mean(F.avg("mpce")).alias("average_mpce"))
        .withColumn("mpce_rank", F.rank().over(Window.orderBy(F.desc("average_mpce"))))
    )


def compare_extreme_class_shares(shares_df: DataFrame, top_class: int = 5) -> DataFrame:
    """Return four key budget shares for the bottom and top MPCE classes, rural and urban."""
    return shares_df.filter(
        f"sector IN ({RURAL}, {URBAN}) AND mpce_quintile IN (1, {top_class})"
    ).select(
        *SEGMENT,
        "food_share",
        "durable_goods_share",
        "education_medical_share",
        "fuel_light_share",
    )


def build_all_answers(
    mart_df: DataFrame,
    category_mart_df: DataFrame,
    shares_df: DataFrame,
    top_class: int = 5,
) -> dict[str, DataFrame]:
    """Build the result of every standard query, keyed by report name."""
    return {
        "rural_households": get_sector_households(mart_df),
        "overall_mpce_stats": compute_overall_stats(sector_sums(mart_df)),
        "sector_average_mpce": compute_sector_averages(sector_sums(mart_df)),
        "category_totals": compute_category_totals(category_mart_df),
        "top_households": get_top_households(mart_df),
        "sector_quintile_average": compute_segment_averages(mart_df).orderBy(*SEGMENT),
        "household_category_listing": join_category_spend(mart_df, category_mart_df),
        "above_average_households": filter_above_average(mart_df),
        "state_rank": rank_states(mart_df),
        "extreme_quintile_shares": compare_extreme_class_shares(
            shares_df, top_class
        ).orderBy(*SEGMENT),
    }
