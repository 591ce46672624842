"""Jobs that derive each household's monthly per-capita expenditure (MPCE) from spend rows."""

from pyspark.sql import DataFrame, SparkSession

from hearthledger import monitoring
from hearthledger.method import DEFAULT_CAP_PERCENTILE, STANDARD, Method
from hearthledger.operators import capping, categories, distribution, expenditure
from hearthledger.schema import KEY, MASTER_TYPES, SPEND, VISITS
from hearthledger.sources.scratch import materialize
from hearthledger.sources.tables import read_level
from hearthledger.survey import Survey

LINE_COLUMNS = (*KEY, "questionnaire_no", "section", "item_code")
DECILES = Method(cap_percentiles=DEFAULT_CAP_PERCENTILE, classes=10)


def monthly_equivalent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert annual spend to monthly values so that all rows can be summed."""
    spend = expenditure.with_monthly_value(read_level(spark, data_dir, SPEND))
    return spend.select(*LINE_COLUMNS, "section_major", "is_annual", "monthly_value")


def item_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a category to each spend row, or null if no rule matches."""
    categorized = expenditure.categorize_lines(read_level(spark, data_dir, SPEND))
    return categorized.select(*LINE_COLUMNS, "monthly_value", "category")


def spend_by_questionnaire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly spend per household and questionnaire code, including codes not used in MPCE."""
    return expenditure.aggregate_spend_by_questionnaire(
        read_level(spark, data_dir, SPEND)
    )


def household_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly spend per household and category, including households without an MPCE."""
    categorized = expenditure.categorize_lines(read_level(spark, data_dir, SPEND))
    totals = categories.explode_category_spend(
        categories.aggregate_spend_by_category(categorized)
    )
    return totals.select(*KEY, "category", "category_spend")


def household_expenditure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each household's spend over its three visits, rescaled to its size at the food visit.

    Returns one row per household with a spend or visit record, even if it is not in the household
    list. The total is null if a household size is missing, or is zero at a later visit.
    """
    spend, visits = (read_level(spark, data_dir, level) for level in (SPEND, VISITS))
    monitoring.warn_on_missing_sizes(visits)
    return expenditure.aggregate_household_expenditure(spend, visits)


def household_master(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Build the master table of complete listed households with their weight and uncapped MPCE.

    Logs duplicate households, dropped households and deviations from the published benchmarks.
    """
    survey = Survey.open(spark, data_dir, method)
    listing = materialize(survey.listing())
    monitoring.log_listing_quality(survey, listing)
    return expenditure.household_master(listing)


def weighted_mean_mpce(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Estimate the headline metric: each sector's weighted mean of uncapped MPCE."""
    return distribution.weighted_mpce(Survey.open(spark, data_dir, method).master())


def winsorize_mpce(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Cap MPCE outliers without dropping households, and log how many are capped.

    A few genuine but very large purchases would otherwise dominate the mean.
    """
    master = Survey.open(spark, data_dir, method).stored_master(*MASTER_TYPES)
    capped = capping.winsorize(master, method.cap_percentiles)
    monitoring.log_capped_counts(capped)
    return capped


def mpce_quintiles(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Assign each household to a quantile class within its sector, leaving MPCE uncapped."""
    survey = Survey.open(spark, data_dir, method)
    return capping.classify(survey.stored_master(*KEY), method.classes)


def mpce_deciles(
    spark: SparkSession, data_dir: str, method: Method = DECILES
) -> DataFrame:
    """Summarise MPCE deciles per sector, using the same cap percentile for all sectors."""
    mart = Survey.open(spark, data_dir, method).mart("final_weight")
    return distribution.summarize_classes(mart, "decile")


def durable_buyers(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """List the households with durables spend, to check whether a few purchases drive the mean."""
    return expenditure.filter_durable_buyers(
        Survey.open(spark, data_dir, method).master()
    )
