"""Jobs that build the source tables for the charts and dashboard."""

from pyspark.sql import DataFrame, SparkSession

from hearthledger.method import STANDARD, Method
from hearthledger.operators import categories, dashboard
from hearthledger.schema import HOUSEHOLDS
from hearthledger.sources.releases import ReleaseStore
from hearthledger.sources.scratch import scratch_scope
from hearthledger.sources.tables import read_level, read_state_names
from hearthledger.survey import Survey


def sector_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the distinct sector codes in the household list, including unrecognised codes."""
    return dashboard.build_sector_dimension(read_level(spark, data_dir, HOUSEHOLDS))


def kpi_summary(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Build the KPI cards: weighted MPCE and households represented, by sector and overall."""
    return dashboard.build_kpi_cards(
        Survey.open(spark, data_dir, method).mart("final_weight")
    )


def urban_rural_by_quintile(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Compare rural and urban weighted MPCE for each quintile."""
    return dashboard.urban_rural_gap(
        Survey.open(spark, data_dir, method).mart("final_weight")
    )


def urban_rural_gap_by_category(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Break down each quintile's urban-rural spending gap by category."""
    mart = Survey.open(spark, data_dir, method).mart_with_categories(
        "final_weight", "household_size", "total_monthly_expenditure"
    )
    return categories.compute_urban_rural_gap(mart, method.categories)


def panel_seasonality(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Compute per-capita spend by category for each panel of the survey year."""
    survey = Survey.open(spark, data_dir, method)
    mart = survey.mart_with_categories("panel", "final_weight", "household_size")
    return categories.compute_panel_seasonality(mart, method.categories)


def category_share_shift(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Compute the change in each budget share from the poorest quintile to the richest."""
    shares = Survey.open(spark, data_dir, method).shares()
    return categories.compute_share_shift(
        categories.unpivot_shares(shares, method.categories), method.classes
    )


def stacked_share_offsets(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Compute each segment's bottom and top offsets for the stacked bar chart of budget shares."""
    shares = Survey.open(spark, data_dir, method).shares()
    return categories.compute_stacked_offsets(
        categories.unpivot_shares(shares, method.categories)
    )


def state_leaderboard(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Rank named states by weighted MPCE, overall and within each sector."""
    mart = Survey.open(spark, data_dir, method).mart("state", "final_weight")
    return dashboard.state_leaderboard(mart, read_state_names(spark, data_dir))


def state_rank_stability(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Measure the sensitivity of each state's rank to the choice of caps and weights."""
    mart = Survey.open(spark, data_dir, method).mart(
        "state", "final_weight", "household_size", "total_monthly_expenditure"
    )
    return dashboard.compute_rank_stability(mart, read_state_names(spark, data_dir))


def state_category_profile(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Compare each state's category spending with the national figure for the same sector."""
    mart = Survey.open(spark, data_dir, method).category_mart("state")
    profile = categories.build_state_profile(mart, method.categories)
    return dashboard.with_state_names(profile, read_state_names(spark, data_dir))


def geography_rollup(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Roll up MPCE at the district, region, state and national levels.

    Geography columns finer than a row's rollup level are null, as is the sector in all-sector rows.
    Medians and FSU counts are exact.
    """
    survey = Survey.open(spark, data_dir, method)
    mart = survey.mart(*dashboard.GEOGRAPHY, "fsu_serial_no", "final_weight")
    return dashboard.build_geography_rollup(mart)


@scratch_scope()
def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    method: Method = STANDARD,
) -> DataFrame:
    """Publish each visual's table and the sector slicer in one release; return unpivoted values.

    A `slice` is a slicer selection: either a sector label or 'All'.
    """
    mart = Survey.open(spark, data_dir, method).mart_with_categories(
        "state", "final_weight"
    )
    state_names = read_state_names(spark, data_dir)
    visual_tables = dashboard.build_visual_tables(mart, state_names, method.categories)
    return dashboard.unpivot_visual_tables(
        ReleaseStore(spark, out_dir).publish(visual_tables)
    )
