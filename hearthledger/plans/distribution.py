"""Jobs that analyse the MPCE distribution and its sensitivity to methodology choices."""

from pyspark.sql import DataFrame, SparkSession

from hearthledger.method import STANDARD, Method
from hearthledger.operators import distribution, sensitivity, welfare
from hearthledger.survey import Survey

PERSON_WEIGHT = ("multiplier", "household_size")


def describe_expenditure(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Summarise capped MPCE, its scale factor and uncapped total spend, with exact quartiles."""
    mart = Survey.open(spark, data_dir, method).mart("total_monthly_expenditure")
    return distribution.describe(
        mart, ["mpce", "winsor_scale_factor", "total_monthly_expenditure"]
    )


def distribution_markers(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Compute each sector's weighted mean and median of capped MPCE for histogram markers."""
    return distribution.compute_mean_and_median(
        Survey.open(spark, data_dir, method).mart("final_weight")
    )


def mpce_histogram(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Count rural and urban households in 50 equal-width bins of capped MPCE."""
    return distribution.build_histogram(Survey.open(spark, data_dir, method).mart())


def approx_mpce_quantiles(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Estimate quintile boundaries, median and cap thresholds per sector and state in one pass."""
    return distribution.compute_approx_quantiles(
        Survey.open(spark, data_dir, method).master()
    )


def trimmed_weighted_mean(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Measure how much the top 1% of households raise each sector's weighted mean.

    The trimmed mean excludes these households rather than capping them.
    """
    survey = Survey.open(spark, data_dir, method)
    return distribution.compute_trimmed_means(survey.stored_master("final_weight"))


def cap_sensitivity(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Sweep the cap percentile and compare each weighted mean with the published benchmark.

    Each cap is applied to uncapped MPCE; 100 means no cap.
    """
    survey = Survey.open(spark, data_dir, method)
    return distribution.sweep_cap_percentiles(
        survey.stored_master("final_weight"), method.benchmarks
    )


def calibrate_cap(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Solve for the cap at which each sector's mean matches its published benchmark.

    This avoids a trial-and-error search over percentiles. Capping can only lower a mean, so the cap
    is null for a sector that is already at or below its benchmark.
    """
    survey = Survey.open(spark, data_dir, method)
    master = survey.stored_master("final_weight")
    return distribution.calibrate_caps(master, method.benchmarks)


def weight_choice_sensitivity(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Compare MPCE under household-list and per-visit weights, per household and per person.

    The analysis uses the weight from the household list, although weights vary between visits. This
    job quantifies the effect of that simplification.
    """
    master = Survey.open(spark, data_dir, method).master(
        sensitivity.visit_weight_measures()
    )
    return sensitivity.compare_weighting_schemes(master)


def recall_rule_sensitivity(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Compare each sector's weighted MPCE under alternative recall period rules."""
    survey = Survey.open(spark, data_dir, method)
    variants = sensitivity.build_recall_variants(method.recall)
    master = survey.master(sensitivity.recall_measures(variants))
    return sensitivity.compare_recall_variants(master, variants)


def usual_spend_gap(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Compare computed spend with self-reported household spend, by sector and quintile."""
    mart = Survey.open(spark, data_dir, method).mart(
        "final_weight",
        "total_monthly_expenditure",
        measures=sensitivity.stated_spend_measure(),
    )
    return sensitivity.compute_stated_spend_gap(mart)


def weighted_fractile_classes(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Split each sector's population into 20 MPCE classes and compute their spend shares."""
    return welfare.compute_fractile_classes(
        Survey.open(spark, data_dir, method).master()
    )


def inequality_by_state(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Compute Gini and Theil indices for each sector, per state and nationally."""
    return welfare.compute_inequality(Survey.open(spark, data_dir, method).master())


def inequality_decomposition(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Decompose the Theil index between and within sectors, states, districts and FSUs."""
    return welfare.decompose_theil_index(Survey.open(spark, data_dir, method).master())


def poverty_by_state(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Estimate the poverty headcount ratio and gap at 60% of each sector's median MPCE.

    All states in a sector share one poverty line. The gap and squared gap are averaged over the
    whole population, including the non-poor. A null state marks a sector-wide row.
    """
    survey = Survey.open(spark, data_dir, method)
    return welfare.compute_poverty(survey.stored_master("state", *PERSON_WEIGHT))


def hospital_cost_burden(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Estimate the share of people with catastrophic or impoverishing hospital costs.

    Costs are catastrophic above 10% or 25% of spending. The poverty line is the same as in
    `poverty_by_state`. A null state marks a sector-wide row.
    """
    master = Survey.open(spark, data_dir, method).stored_master(
        "state", "p2", *PERSON_WEIGHT, measures=welfare.hospital_cost_measure()
    )
    return welfare.compute_hospital_burden(master)
