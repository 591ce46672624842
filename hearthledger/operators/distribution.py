"""MPCE distribution statistics and the sensitivity of the mean to the upper tail.

Most of these operators read their input at least twice, so it should be materialized.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import weighted_mean
from hearthledger.functions.sql_text import literal, sql_in
from hearthledger.method import SECTOR_LABELS
from hearthledger.operators.grouping import also_pooled
from hearthledger.operators.ordered import with_running_totals
from hearthledger.operators.quantiles import compute_exact_quantiles
from hearthledger.sources.scratch import create_local_df, prepare_lookup

Benchmarks = Mapping[int, float]

RURAL_OR_URBAN = sql_in("sector", SECTOR_LABELS)


def weighted_mpce(
    households: DataFrame, group_cols: Sequence[str] = ("sector",)
) -> DataFrame:
    """Return sample size and household-weighted mean MPCE per group, or overall if ungrouped."""
    return households.groupBy(*group_cols).agg(
        F.count("*").alias("households"), weighted_mean().alias("weighted_mpce")
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact quartiles per column."""
    long_df = df.unpivot([], list(columns), "measure", "value")
    probabilities = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    quartiles = compute_exact_quantiles(long_df, ["measure"], "value", probabilities)
    stats = long_df.groupBy("measure").agg(
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return (
        create_local_df(
            df.sparkSession, [(name,) for name in columns], "measure string"
        )
        .join(stats.join(quartiles, "measure"), "measure", "left")
        .fillna({"value_count": 0})
        .select(*stats.columns[:-1], "p25", "p50", "p75", "max_value")
    )


def compute_mean_and_median(households: DataFrame) -> DataFrame:
    """Return each sector's weighted mean and unweighted median, which diverge with outliers."""
    medians = compute_exact_quantiles(
        households, ["sector"], "mpce", {"median_mpce": 0.5}
    )
    stats = weighted_mpce(households).join(medians, "sector")
    return stats.select("sector", "weighted_mpce", "median_mpce")


def summarize_classes(classified: DataFrame, class_col: str) -> DataFrame:
    """Return size, range and weighted mean per sector and MPCE class, aliased to `class_col`."""
    return classified.groupBy("sector", F.col("mpce_quintile").alias(class_col)).agg(
        F.count("*").alias("households"),
        F.min("mpce").alias("lowest_mpce"),
        F.max("mpce").alias("highest_mpce"),
        weighted_mean().alias("weighted_mpce"),
    )


def compute_trimmed_means(master: DataFrame, percentile: float = 0.99) -> DataFrame:
    """Compute rural and urban weighted means with and without households above `percentile`."""
    df = master.filter(RURAL_OR_URBAN)
    return (
        df.join(
            compute_exact_quantiles(df, ["sector"], "mpce", {"cutoff": percentile}),
            "sector",
        )
        .groupBy("sector", "cutoff")
        .agg(
            weighted_mean().alias("full_mean"),
            weighted_mean("IF(mpce <= cutoff, mpce, NULL)").alias("trimmed_mean"),
        )
        .select("sector", "full_mean", "trimmed_mean", "cutoff")
    )


def sweep_cap_percentiles(
    master: DataFrame,
    benchmarks: Benchmarks,
    percents: Sequence[int] = (90, 93, 95, 97, 99, 100),
) -> DataFrame:
    """Compare the weighted mean under each cap with the benchmark, using one quantile search."""
    df = master.filter(sql_in("sector", benchmarks))
    quantiles = compute_exact_quantiles(
        df, ["sector"], "mpce", {f"cap_{p}": p / 100 for p in percents}
    )
    stack_args = ", ".join(f"{percent}, cap_{percent}" for percent in percents)
    caps = quantiles.selectExpr(
        "sector", f"stack({len(percents)}, {stack_args}) AS (cap_percent, cap)"
    )
    return (
        df.join(caps, "sector")
        .groupBy("sector", "cap_percent", "cap")
        .agg(weighted_mean("IF(mpce > cap, cap, mpce)").alias("estimate"))
        .withColumn("benchmark", sector_benchmark(benchmarks))
    )


def calibrate_caps(master: DataFrame, benchmarks: Benchmarks) -> DataFrame:
    """Find the cap at which a sector's weighted mean equals its benchmark; null if none is needed.

    The capped mean is piecewise linear in the cap, with breakpoints at the observed values. It is
    also concave, so the solution is the largest cap at which any extended segment intersects the
    benchmark, and no search is needed.
    """
    df = master.filter(f"final_weight > 0 AND {sql_in('sector', benchmarks)}")
    totals_by_mpce = df.groupBy("sector", "mpce").agg(
        F.sum("final_weight").alias("weight"),
        F.expr("sum(final_weight * mpce) AS spend"),
    )
    intersection_sql = "try_divide(benchmark * weight_total - spend_before, weight_total - weight_before)"
    caps = prepare_lookup(
        with_running_totals(totals_by_mpce, ["sector"], ["mpce"], ["weight", "spend"])
        .withColumn("benchmark", sector_benchmark(benchmarks))
        .groupBy("sector", "benchmark")
        .agg(
            F.expr("max(spend_total / weight_total) AS uncapped_mean"),
            F.expr(f"max({intersection_sql}) AS cap"),
        )
        .withColumn("cap", F.expr("IF(uncapped_mean > benchmark, cap, NULL)"))
    )
    capped_pct = F.expr("100 * count_if(mpce > cap) / count(*) AS capped_pct")
    return df.join(caps, "sector").groupBy(*caps.columns).agg(capped_pct)


def build_histogram(households: DataFrame, bins: int = 50) -> DataFrame:
    """Count rural and urban households in equal-width MPCE bins over each sector's range.

    Empty bins are included, and the last bin includes the maximum. A sector with a single value
    gets a range of one rupee around it.
    """
    df = households.filter(f"{RURAL_OR_URBAN} AND mpce IS NOT NULL")
    padding_sql = "IF(min(mpce) = max(mpce), 0.5D, 0)"
    ranges = prepare_lookup(
        df.groupBy("sector").agg(
            F.expr(f"min(mpce) - {padding_sql} AS low"),
            F.expr(f"max(mpce) + {padding_sql} AS high"),
        )
    )

    def build_edge_sql(bin_no: str) -> str:
        return f"low + ({bin_no}) * (high - low) / {bins}"

    # Floating-point division can pick an adjacent bin, so correct it against the published edges.
    corrected_bin_sql = f"guess - INT(mpce < {build_edge_sql('guess')}) + INT(mpce >= {build_edge_sql('guess + 1')})"
    counts = (
        df.join(ranges, "sector")
        .withColumn("guess", F.expr(f"INT((mpce - low) / (high - low) * {bins})"))
        .groupBy("sector", F.expr(f"least({corrected_bin_sql}, {bins - 1}) AS bin_no"))
        .count()
    )
    return (
        ranges.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin_no")
        .join(counts, ["sector", "bin_no"], "left")
        .selectExpr(
            "sector",
            "bin_no",
            f"{build_edge_sql('bin_no')} AS bin_start",
            f"{build_edge_sql('bin_no + 1')} AS bin_end",
            "coalesce(count, 0) AS households",
        )
    )


def compute_approx_quantiles(
    master: DataFrame,
    percents: Sequence[int] = (20, 40, 50, 60, 80, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles per sector and state in one pass (relative rank error 1 / `accuracy`)."""
    estimates = F.percentile_approx(
        "mpce", [percent / 100 for percent in percents], accuracy
    )
    stack_args = ", ".join(
        f"{percent}, estimates[{idx}]" for idx, percent in enumerate(percents)
    )
    return (
        also_pooled(master, "state")
        .groupBy("sector", "state")
        .agg(F.count("*").alias("households"), estimates.alias("estimates"))
        .selectExpr(
            "*",
            f"stack({len(percents)}, {stack_args}) AS (percent_point, mpce_estimate)",
        )
        .select("sector", "state", "percent_point", "households", "mpce_estimate")
    )


def sector_benchmark(benchmarks: Benchmarks) -> Column:
    """Return the published benchmark for a row's `sector`, or null if there is none."""
    sector_cases = (
        f"WHEN {sector} THEN {literal(float(mpce))}"
        for sector, mpce in benchmarks.items()
    )
    return F.expr(f"CASE sector {' '.join(sector_cases)} END")
