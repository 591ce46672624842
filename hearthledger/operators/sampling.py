"""Design-based sampling errors and subsamples for a stratified sample of first-stage units (FSUs).

Households are aggregated per FSU first, so even a fully enumerated FSU reduces to one row. Random
numbers are derived from key hashes, so draws are deterministic across reruns and task retries.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import alias_columns, sum_or_zero, weighted_mean
from hearthledger.functions.keys import key_hash
from hearthledger.method import CATEGORIES
from hearthledger.operators.categories import (
    Categories,
    convert_to_percentages,
    compute_scaled_totals,
    unpivot_shares,
)
from hearthledger.operators.grouping import also_pooled, union_tables
from hearthledger.operators.joins import null_safe_join
from hearthledger.operators.ordered import with_row_position
from hearthledger.schema import HOUSEHOLDS, SEGMENT, SPEND, VISITS
from hearthledger.sources.scratch import prepare_lookup, materialize

STRATUM_KEY = ("sector", "state", "stratum")
CLUSTER_KEY = (*STRATUM_KEY, "fsu_serial_no")
SAMPLING_UNIT_KEY = ("sector", "state", "fsu_serial_no")


def compute_mean_standard_errors(mart_df: DataFrame) -> DataFrame:
    """Compute weighted MPCE and its linearised standard error, per sector and state and per sector.

    Variance cannot be estimated for a stratum with a single FSU, so it contributes none.
    """
    group_cols = ["sector", "state"]
    clusters_df = (
        mart_df.filter("final_weight > 0")
        .groupBy(*CLUSTER_KEY)
        .agg(
            F.sum("final_weight").alias("weight"),
            F.expr("sum(final_weight * mpce) AS spend"),
        )
        .withColumn("home_state", F.col("state"))
        .transform(also_pooled, "state")
    )
    means_df = prepare_lookup(
        clusters_df.groupBy(*group_cols).agg(
            F.sum("weight").alias("group_weight"),
            F.expr("sum(spend) / sum(weight) AS weighted_mpce"),
        )
    )
    variance_sql = (
        "count(*) * var_samp((spend - weighted_mpce * weight) / group_weight)"
    )
    return (
        null_safe_join(clusters_df, means_df, group_cols)
        .groupBy(*group_cols, "weighted_mpce", "home_state", "stratum")
        .agg(F.count("*").alias("clusters"), F.expr(f"{variance_sql} AS variance"))
        .groupBy(*group_cols, "weighted_mpce")
        .agg(
            F.sum("clusters").alias("clusters"),
            F.expr("sqrt(sum(variance)) AS standard_error"),
        )
        .select(*group_cols, "clusters", "weighted_mpce", "standard_error")
    )


def compare_half_samples(mart_df: DataFrame) -> DataFrame:
    """Compare half-sample weighted MPCE per sector and state. A null state marks the sector rollup.

    The halves are drawn and surveyed independently, so `divergence_pct` (half their difference as
    a percentage of their mean) reflects both fieldwork and sampling error.
    """
    first_col = "first_half_mpce"
    second_col = "second_half_mpce"
    divergence_sql = f"abs(try_divide(100 * ({first_col} - {second_col}), {first_col} + {second_col}))"
    return (
        also_pooled(mart_df.filter("sub_sample IN (1, 2)"), "state")
        .groupBy("sector", "state")
        .agg(
            F.count("*").alias("households"),
            weighted_mean("IF(sub_sample = 1, mpce, NULL)").alias(first_col),
            weighted_mean("IF(sub_sample = 2, mpce, NULL)").alias(second_col),
        )
        .withColumn("divergence_pct", F.expr(divergence_sql))
    )


def bootstrap_shares(
    category_mart_df: DataFrame,
    categories: Categories = CATEGORIES,
    num_replicates: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Compute category shares with standard errors from the Rao-Wu (1988) rescaled bootstrap.

    Each replicate draws n - 1 of a stratum's n FSUs with replacement. The FSUs are indexed, and
    all but the last generate one draw each, so even the largest stratum is resampled in parallel.
    No table that grows with the number of FSUs is broadcast.
    """
    share_cols = [category.share_column for category in categories]
    totals_df = materialize(
        compute_scaled_totals(
            category_mart_df, [*CLUSTER_KEY, "mpce_quintile"], categories
        )
    )
    indexed_fsus_df = materialize(
        with_row_position(
            totals_df.select(*CLUSTER_KEY).distinct(), STRATUM_KEY, CLUSTER_KEY[-1:]
        )
    )

    num_partitions = int(
        category_mart_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    draws_df = (
        indexed_fsus_df.filter("position < group_size - 1 OR group_size = 1")
        .repartition(num_partitions, *CLUSTER_KEY)
        .withColumn("replicate", F.expr(f"explode(sequence(1, {num_replicates}))"))
        .withColumn(
            "position",
            F.pmod(key_hash([*CLUSTER_KEY, "replicate"], seed), "group_size"),
        )
        .select(*STRATUM_KEY, "position", "replicate")
    )
    scale_factor_sql = "group_size / greatest(group_size - 1, 1)"
    indexed_totals_df = totals_df.join(indexed_fsus_df.hint("merge"), list(CLUSTER_KEY))
    # Force a sort-merge join: the planner ignores the replicates and underestimates the draws.
    resampled_df = (
        draws_df.join(indexed_totals_df.hint("merge"), ["position", *STRATUM_KEY])
        .groupBy(*SEGMENT, "replicate")
        .agg(
            *alias_columns(
                {
                    name: sum_or_zero(f"{name} * {scale_factor_sql}")
                    for name in share_cols
                }
            )
        )
    )
    observed_df = totals_df.groupBy(*SEGMENT).agg(
        *alias_columns({name: sum_or_zero(name) for name in share_cols})
    )
    return (
        unpivot_shares(
            convert_to_percentages(
                union_tables([resampled_df, observed_df]), categories
            ),
            categories,
        )
        .groupBy(*SEGMENT, "category")
        .agg(
            F.expr("max(share) FILTER (WHERE replicate IS NULL) AS share"),
            F.expr(
                "stddev_samp(share) FILTER (WHERE replicate IS NOT NULL) AS standard_error"
            ),
        )
    )


def sample_units(
    households_df: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a simple random sample of FSUs per sector and state, with their `inflation` factor.

    The sample size is the FSU count divided by `downsample_factor`, rounded up so that every state
    is represented.
    """
    fsus_df = (
        households_df.select(*SAMPLING_UNIT_KEY)
        .distinct()
        .withColumn("lot", key_hash(SAMPLING_UNIT_KEY, seed))
    )
    return (
        with_row_position(fsus_df, ["sector", "state"], ["lot", "fsu_serial_no"])
        .withColumn(
            "quota",
            F.expr(f"(group_size + {downsample_factor - 1}) DIV {downsample_factor}"),
        )
        .filter("position < quota")
        .selectExpr(*SAMPLING_UNIT_KEY, "group_size / quota AS inflation")
    )


def sample_levels(
    levels: Mapping[int, DataFrame], downsample_factor: int = 10, seed: int = 0
) -> dict[int, DataFrame]:
    """Filter each level to the FSUs sampled from level 1 and add their `inflation` factor.

    The sampled FSUs have the lowest key hashes in their sector and state, so rows that hash above
    the cutoff can be filtered out before the join to the sample.
    """
    fsu_hash = key_hash(SAMPLING_UNIT_KEY, seed)
    sampled_fsus_df = materialize(
        sample_units(levels[HOUSEHOLDS], downsample_factor, seed)
    )
    cutoffs_df = prepare_lookup(
        sampled_fsus_df.groupBy("sector", "state").agg(
            F.max(fsu_hash).alias("last_lot")
        )
    )
    return {
        level: level_df.join(cutoffs_df, ["sector", "state"])
        .filter(fsu_hash <= F.col("last_lot"))
        .join(sampled_fsus_df, list(SAMPLING_UNIT_KEY))
        .selectExpr(*level_df.columns, "inflation")
        for level, level_df in levels.items()
    }


def describe_sample(levels: Mapping[int, DataFrame]) -> DataFrame:
    """Return each sampled FSU's row count per level and the number of households it represents."""
    count_cols = {
        HOUSEHOLDS: "household_rows",
        SPEND: "spend_rows",
        VISITS: "visit_rows",
    }
    combined_df = union_tables(
        levels[level].selectExpr(
            *SAMPLING_UNIT_KEY, "inflation", "multiplier", f"{level} AS level"
        )
        for level in count_cols
    )
    return combined_df.groupBy(*SAMPLING_UNIT_KEY, "inflation").agg(
        *(
            F.expr(f"count_if(level = {level}) AS {name}")
            for level, name in count_cols.items()
        ),
        sum_or_zero(f"IF(level = {HOUSEHOLDS}, inflation * multiplier / 100, 0)").alias(
            "sample_weight"
        ),
    )
