"""Sample design jobs: sampling errors, subsamples and weighting."""

from pyspark.sql import DataFrame, SparkSession

from hearthledger import monitoring
from hearthledger.method import STANDARD, Method
from hearthledger.operators import allocation, audits, sampling, third_visit
from hearthledger.operators.capping import winsorize
from hearthledger.operators.grouping import union_tables
from hearthledger.operators.raking import rake
from hearthledger.operators.sensitivity import visit_weight_measures
from hearthledger.schema import HOUSEHOLDS, KEY, LEVEL_TABLES, SPEND, VISITS
from hearthledger.sources.releases import ReleaseStore
from hearthledger.sources.scratch import materialize, scratch_scope
from hearthledger.sources.tables import read_level, read_table
from hearthledger.survey import Survey


def mpce_standard_errors(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Compute design-based standard errors of weighted MPCE so that differences can be assessed.

    Households within an FSU are correlated, so ignoring the clustering would greatly underestimate
    the errors. The caps are treated as fixed.
    """
    mart = Survey.open(spark, data_dir, method).mart(
        *sampling.CLUSTER_KEY, "final_weight"
    )
    return sampling.compute_mean_standard_errors(mart)


def fsu_allocation(
    spark: SparkSession,
    data_dir: str,
    method: Method = STANDARD,
    budget_ratio: float = 1.0,
    min_fsus: int = 2,
) -> DataFrame:
    """Allocate the next wave's FSUs to strata to minimise the variance of each sector's mean MPCE.

    The allocation targets the national means; raise `min_fsus` to preserve precision for small
    states. Dispersion estimates based on few FSUs are noisy, in which case the precision gain will
    be smaller than predicted.
    """
    mart = Survey.open(spark, data_dir, method).capped(
        *sampling.CLUSTER_KEY, "final_weight"
    )
    return allocation.allocate_fsus(
        allocation.compute_stratum_spreads(mart), budget_ratio, min_fsus
    )


def half_sample_agreement(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Check each state's MPCE by comparing the survey's two independent half-samples."""
    mart = Survey.open(spark, data_dir, method).mart(
        "state", "sub_sample", "final_weight"
    )
    return sampling.compare_half_samples(mart)


def bootstrap_share_errors(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Estimate each budget share's sampling error with a cluster bootstrap over FSUs.

    Quintiles and scale factors are fixed across the 200 replicates. Resampling is deterministic.
    """
    survey = Survey.open(spark, data_dir, method)
    return sampling.bootstrap_shares(survey.category_mart(*sampling.CLUSTER_KEY))


@scratch_scope()
def stratified_fsu_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, one_in: int = 10
) -> DataFrame:
    """Publish a stratified sample of whole FSUs from levels 1, 14 and 15, and summarise its units.

    The release directory has the same layout as `data_dir`, so other jobs can run on it. Survey
    multipliers are unchanged; multiply them by `inflation` to represent the full survey.
    """
    levels = {
        level: read_level(spark, data_dir, level)
        for level in (HOUSEHOLDS, SPEND, VISITS)
    }
    sampled_levels = sampling.sample_levels(levels, one_in)
    tables = {
        f"{LEVEL_TABLES[level]}.parquet": df for level, df in sampled_levels.items()
    }
    published_tables = ReleaseStore(spark, out_dir).publish(tables)
    return sampling.describe_sample(dict(zip(levels, published_tables.values())))


def rake_weights(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Rake the weights of the complete households to the totals of the full household list.

    Dropped households take their weight with them, and not evenly. Raking restores the totals by
    state, by panel, and by sector and second-stage stratum.
    """
    listing = Survey.open(spark, data_dir, method).listing()
    input_df = listing.select(*KEY, "final_weight", "total_monthly_expenditure", "p1")
    return rake(materialize(input_df))


def third_visit_weighted_mpce(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Estimate MPCE using each household's last-visit weight, following the official method.

    Visit order is randomised per household, so the last visit is determined from the visit log.
    Deviations from the published benchmarks are logged. For household-level results, use
    `third_visit.with_third_visit`.
    """
    master = Survey.open(spark, data_dir, method).master(visit_weight_measures())
    visit_log = read_table(spark, data_dir, "visit_log")
    households = materialize(third_visit.with_third_visit(master, visit_log))
    stages = {
        "uncapped": households,
        "capped": winsorize(households, method.cap_percentiles),
    }
    reweighted_stages = {
        name: df.withColumn("final_weight", df.weight) for name, df in stages.items()
    }
    monitoring.log_benchmark_gaps(
        audits.compare_to_benchmarks(reweighted_stages, method)
    )
    combined_df = union_tables(
        df.selectExpr(f"'{name}' AS stage", "*") for name, df in stages.items()
    )
    return third_visit.compute_third_visit_means(combined_df, method.benchmarks)
