"""Data quality jobs for the typed levels and each stage of the analysis."""

from pyspark.sql import DataFrame, SparkSession

from hearthledger import monitoring
from hearthledger.method import STANDARD, Method
from hearthledger.operators import audits, capping
from hearthledger.operators.near_copies import find_near_duplicates
from hearthledger.schema import DURABLES, FOOD, PERSONS, PROFILES, SPEND, VISITS
from hearthledger.sources.scratch import materialize
from hearthledger.sources.tables import read_level, read_stored_levels
from hearthledger.survey import Survey


def weight_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each typed level's shape and multiplier to catch loading problems early."""
    return audits.weight_profile(read_stored_levels(spark, data_dir))


def level_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned, miskeyed and missing households, duplicates and conflicts per level.

    An orphan has no match in the household list. A near miss is an orphan that matches on the short
    key, which suggests a data entry error in a key column. A conflict is a key with multiple
    distinct rows.
    """
    return audits.audit_level_keys(read_stored_levels(spark, data_dir))


def join_cardinality_audit(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Audit the expenditure join, warning if the row count changes or keys are duplicated."""
    survey = Survey.open(spark, data_dir, method)
    audit = materialize(
        audits.audit_join_cardinality(survey.households, survey.expenditure())
    )
    counts = audit.first()
    monitoring.warn_on_join_issues(
        counts.rows_before, counts.rows_after, counts.repeated_keys
    )
    return audit


def incomplete_household_audit(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Report the count and survey weight of listed households without an MPCE, by reason."""
    survey = Survey.open(spark, data_dir, method)
    monitoring.warn_on_missing_sizes(survey.visits)
    return audits.summarize_household_completeness(survey.listing())


def dropped_households(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """List households without an MPCE and the reason, for follow-up by field offices."""
    return audits.get_dropped_households(Survey.open(spark, data_dir, method).listing())


def interview_effort_audit(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Find field offices with short or sparsely filled interviews, which understate spending."""
    expenditure = Survey.open(spark, data_dir, method).expenditure(
        audits.effort_measures()
    )
    return audits.summarize_interview_effort(expenditure)


def capped_household_audit(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Report each sector's MPCE cap and the number of capped households."""
    survey = Survey.open(spark, data_dir, method)
    return capping.audit_capped_households(
        survey.stored_master(), method.cap_percentiles
    )


def benchmark_validation(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Compare uncapped and capped weighted MPCE with the published benchmarks and warn on gaps.

    A large gap usually indicates missing items or an incorrect join. Means are household-weighted.
    """
    survey = Survey.open(spark, data_dir, method)
    master = survey.stored_master("final_weight")
    capped = capping.winsorize(master, method.cap_percentiles)
    stages = {"uncapped": master, "capped": capped}
    gaps = materialize(audits.compare_to_benchmarks(stages, survey.method))
    monitoring.log_benchmark_gaps(gaps)
    return gaps


def spend_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spend rows that the MPCE formula or category rules would ignore or misinterpret."""
    return audits.find_spend_violations(read_level(spark, data_dir, SPEND))


def summary_detail_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find summary spend rows that do not match their food and durables detail records.

    MPCE is computed from the summary rows alone, so any error in transcribing a total propagates
    directly to it.
    """
    levels = (read_level(spark, data_dir, level) for level in (FOOD, DURABLES, SPEND))
    return audits.find_summary_detail_mismatches(*levels)


def household_size_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find households whose size differs between the roster, profile and food visit.

    Household size is the denominator of MPCE, so being off by one member changes it substantially.
    """
    levels = (
        read_level(spark, data_dir, level) for level in (PERSONS, PROFILES, VISITS)
    )
    return audits.find_household_size_conflicts(*levels)


def item_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spend rows that are high outliers for their item and sector.

    Outliers need manual review to distinguish data entry errors from genuine large purchases.
    Items with fewer than 20 rows in a sector are never flagged.
    """
    return audits.find_value_outliers(read_level(spark, data_dir, SPEND))


def near_copy_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find neighbours with exact or near-duplicate spend records, a sign of copied interviews."""
    return find_near_duplicates(read_level(spark, data_dir, SPEND))
