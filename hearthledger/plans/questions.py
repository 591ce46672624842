"""Standard analytical queries on the marts, run individually or as a single report."""

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hearthledger.method import RURAL, STANDARD, Method
from hearthledger.operators import categories, questions
from hearthledger.operators.grouping import union_tables
from hearthledger.schema import SHORT_KEY
from hearthledger.sources import mart_files
from hearthledger.sources.releases import ReleaseStore
from hearthledger.sources.scratch import new_scratch_path, scratch_scope
from hearthledger.survey import Survey

log = logging.getLogger(__name__)

# The column of each query result that is summed as a checksum in the report summary.
CHECKSUMS = {
    "rural_households": "mpce",
    "overall_mpce_stats": "average_mpce",
    "sector_average_mpce": "average_mpce",
    "category_totals": "total_spend",
    "top_households": "mpce",
    "sector_quintile_average": "average_mpce",
    "household_category_listing": "category_spend",
    "above_average_households": "mpce",
    "state_rank": "average_mpce",
    "extreme_quintile_shares": "food_share",
}


def rural_households(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Return the households in the method's sector (rural by default), with MPCE and quintile."""
    sector = RURAL if method.sector is None else method.sector
    survey = Survey.open(spark, data_dir, replace(method, sector=sector))
    return questions.get_sector_households(survey.mart("fsu_serial_no"), sector)


def overall_mpce_stats(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Return the household count and the unweighted mean, minimum and maximum MPCE."""
    return questions.compute_overall_stats(
        Survey.open(spark, data_dir, method).sector_sums()
    )


def sector_average_mpce(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Return the unweighted mean MPCE and sample size for each sector."""
    return questions.compute_sector_averages(
        Survey.open(spark, data_dir, method).sector_sums()
    )


def category_totals(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Return the categories ordered by total monthly spend in the sample.

    The sums are unweighted and uncapped, so they describe the sample rather than the market.
    """
    return questions.compute_category_totals(
        Survey.open(spark, data_dir, method).category_spend()
    )


def top_households(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Return the ten households with the highest capped MPCE."""
    return questions.get_top_households(
        Survey.open(spark, data_dir, method).capped(*SHORT_KEY)
    )


def sector_quintile_average(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Return the unweighted mean MPCE for each sector and quintile."""
    return questions.compute_segment_averages(
        Survey.open(spark, data_dir, method).mart()
    )


def household_category_listing(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Join household MPCE to category spend on the short key.

    This reproduces the join that analysts write by hand. Households that share a short key also
    match each other's category rows, so the join can fan out.
    """
    mart = Survey.open(spark, data_dir, method).mart_with_categories(*SHORT_KEY)
    return questions.join_category_spend(
        mart, categories.explode_category_spend(mart, method.categories)
    )


def above_average_households(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Return the households whose MPCE exceeds the national sample mean."""
    return questions.filter_above_average(
        Survey.open(spark, data_dir, method).capped("fsu_serial_no")
    )


def state_rank(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Rank the states by unweighted mean MPCE."""
    return questions.rank_states(Survey.open(spark, data_dir, method).capped("state"))


def extreme_quintile_shares(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Compare four budget shares between the bottom and top quintiles in each sector."""
    return questions.compare_extreme_class_shares(
        Survey.open(spark, data_dir, method).shares(), method.classes
    )


def answer_from_exports(
    spark: SparkSession,
    export_dir: str,
    out_dir: str,
    database: str | None = None,
    method: Method = STANDARD,
) -> dict[str, DataFrame]:
    """Load and validate exported marts once, then publish full query results under `answers`."""
    tables = mart_files.load_marts(
        spark, export_dir, f"{out_dir}/tables", database, method
    )
    marts = mart_files.tables_to_marts(tables, method)
    if not marts.shares.head():
        log.warning("The share table is empty")
    export_release = ReleaseStore(spark, export_dir).current()
    top_class = export_release.notes["classes"] if export_release else method.classes
    return ReleaseStore(spark, f"{out_dir}/answers").publish(
        questions.build_all_answers(*marts, top_class)
    )


def summarize_answers(answers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and checksum of each query result."""
    return union_tables(
        df.selectExpr(
            f"'{name}' AS report",
            "count(*) AS row_count",
            f"sum({CHECKSUMS[name]}) AS measure_sum",
        )
        for name, df in answers.items()
    )


@scratch_scope()
def analysis_report_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    method: Method = STANDARD,
) -> DataFrame:
    """Export and load the marts, run all queries on that snapshot, and summarise the results."""
    out_dir = out_dir or new_scratch_path(spark, "report")
    export_dir = f"{out_dir}/exports"
    mart_files.export_marts(
        Survey.open(spark, data_dir, method).marts(), export_dir, method
    )
    return summarize_answers(
        answer_from_exports(spark, export_dir, out_dir, method=method)
    )
