"""Disclosure control for household rows: k-anonymity by local suppression (Sweeney, 2002).

Dropping the key is not enough: quasi-identifiers such as district, size and community are known to
neighbours, and their combination is often unique in the sample. They are suppressed in steps, and
only for households still at risk. Equivalence classes are counted map-side and joined back, so no
class is collected in a single task, and each step reads only the rows the previous one left at risk.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import alias_columns, single_distinct_value
from hearthledger.operators.grouping import union_tables
from hearthledger.operators.joins import join_household_details, null_safe_join
from hearthledger.schema import KEY
from hearthledger.sources.scratch import prepare_lookup, materialize

LOCATION_COLUMNS = ("sector", "state", "nss_region", "district")
PROFILE_COLUMNS = ("household_type", "social_group", "religion")
WEIGHT_POOL_KEY = ("sector", "state", "mpce_quintile")
SIZE_BANDS = {"1-2": 2, "3-4": 4, "5-6": 6}
# Quasi-identifiers suppressed at each step, starting with those least useful to analysts.
SUPPRESSION_STEPS = (
    ("district",),
    ("members",),
    ("nss_region",),
    ("religion",),
    ("household_type", "social_group"),
    ("state",),
    ("size_band", "sector"),
)


def deidentify_households(mart: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per household, with quasi-identifiers in place of its key.

    Duplicate listings are merged and their weights summed, so that a household cannot inflate its
    own equivalence class. Conflicting profile values become null.
    """
    mpce_cols = ("mpce", "mpce_quintile")
    deduplicated = mart.groupBy(*KEY, "household_size", *mpce_cols).agg(
        F.sum("final_weight").alias("final_weight")
    )
    unique_profiles = profiles.groupBy(*KEY).agg(
        *alias_columns({name: single_distinct_value(name) for name in PROFILE_COLUMNS})
    )
    band_cases = (
        f"WHEN household_size <= {max_size} THEN '{band}'"
        for band, max_size in SIZE_BANDS.items()
    )
    return join_household_details(deduplicated, unique_profiles).selectExpr(
        *LOCATION_COLUMNS,
        f"CASE {' '.join(band_cases)} ELSE '{max(SIZE_BANDS.values()) + 1}+' END AS size_band",
        "ceil(household_size) AS members",
        *PROFILE_COLUMNS,
        "final_weight",
        *mpce_cols,
    )


def suppress_rare_traits(
    df: DataFrame, min_rows: int, steps: Sequence[Sequence[str]] = SUPPRESSION_STEPS
) -> DataFrame:
    """Null out quasi-identifiers until at least `min_rows` rows share each combination.

    The quasi-identifiers are the columns named in `steps`, compared with null-safe equality.
    `withheld_steps` is added; no row is dropped and no other column changes. Rows still at risk at
    the last step lose every quasi-identifier, and only their class may be smaller than `min_rows`.
    """
    if min_rows < 1:
        raise ValueError(f"A class must hold at least one row, not {min_rows}")
    quasi_identifiers = list(chain.from_iterable(steps))
    dtypes = dict(df.dtypes)
    df, anonymized_dfs = materialize(df), []
    for step in steps:
        class_sizes = df.groupBy(*quasi_identifiers).agg(F.count("*").alias("_peers"))
        rare_classes = class_sizes.filter(F.col("_peers") < min_rows)
        flagged = materialize(
            null_safe_join(df, rare_classes.hint("merge"), quasi_identifiers, "left")
        )
        anonymized_dfs.append(flagged.filter("_peers IS NULL").drop("_peers"))
        null_exprs = {name: F.lit(None).cast(dtypes[name]) for name in step}
        df = flagged.filter("_peers IS NOT NULL").drop("_peers").withColumns(null_exprs)
    return union_tables(
        step_df.withColumn("withheld_steps", F.lit(idx))
        for idx, step_df in enumerate([*anonymized_dfs, df])
    )


def pool_weights(
    df: DataFrame, group_cols: Sequence[str] = WEIGHT_POOL_KEY
) -> DataFrame:
    """Replace `final_weight` with its group mean, preserving each group's total.

    Neighbours share a weight that few others have, so the original could reveal a suppressed
    location. A null weight counts as 0. `df` is read twice, so it should be materialized.
    """
    mean_weights = prepare_lookup(
        df.groupBy(*group_cols).agg(
            F.expr("avg(ifnull(final_weight, 0)) AS final_weight")
        )
    )
    return null_safe_join(df.drop("final_weight"), mean_weights, group_cols).select(
        *df.columns
    )
