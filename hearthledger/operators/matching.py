"""Rural-urban comparison using exact matching on household traits (Ñopo, 2008)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import alias_columns, weighted_mean, weighted_pct
from hearthledger.method import RURAL, URBAN
from hearthledger.operators.grouping import also_pooled
from hearthledger.operators.joins import join_household_details
from hearthledger.schema import KEY

MATCHED_TRAITS = ("household_type", "social_group", "education_level_code")
SECTORS = {"rural": RURAL, "urban": URBAN}


def compute_matched_gap(
    mart: DataFrame, traits: DataFrame, match_cols: Sequence[str] = MATCHED_TRAITS
) -> DataFrame:
    """Compute rural and urban MPCE for all and for matched households, by state and overall.

    A *cell* is a combination of state and trait values. It is matched if all traits are non-null
    and it contains both sectors. `adjusted_rural_mpce` is rural MPCE reweighted to the urban
    distribution of cells, so its difference from `matched_rural_mpce` is the part of the gap
    explained by the traits. Households are aggregated per cell and never joined pairwise.
    """
    households = mart.filter(f"sector IN ({RURAL}, {URBAN}) AND final_weight > 0")
    cell_aggs = {}
    for name, code in SECTORS.items():
        weight = f"IF(sector = {code}, final_weight, NULL)"
        cell_aggs |= {
            name: weighted_mean("mpce", weight),
            f"{name}_weight": F.sum(F.expr(weight)),
        }
    is_matched = " AND ".join(f"{name} IS NOT NULL" for name in (*match_cols, *SECTORS))
    cells = (
        join_household_details(households, traits.select(*KEY, *match_cols))
        .groupBy("state", *match_cols)
        .agg(*alias_columns(cell_aggs))
        .withColumn("matched", F.expr(is_matched))
    )
    state_aggs = {
        **{f"{name}_mpce": weighted_mean(name, f"{name}_weight") for name in SECTORS},
        **{
            f"{name}_matched_pct": weighted_pct("matched", f"{name}_weight")
            for name in SECTORS
        },
        "matched_rural_mpce": weighted_mean("IF(matched, rural, NULL)", "rural_weight"),
        "matched_urban_mpce": weighted_mean("IF(matched, urban, NULL)", "urban_weight"),
        "adjusted_rural_mpce": weighted_mean(
            "IF(matched, rural, NULL)", "urban_weight"
        ),
    }
    return also_pooled(cells, "state").groupBy("state").agg(*alias_columns(state_aggs))
