"""The three survey levels used in the analysis and the household tables derived from them."""

import logging
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hearthledger.method import STANDARD, Method
from hearthledger.operators import categories, expenditure
from hearthledger.operators.capping import (
    cap_and_classify,
    aggregate_capped_mpce,
    winsorize,
)
from hearthledger.operators.expenditure import Measures
from hearthledger.operators.joins import null_safe_join
from hearthledger.operators.revisions import apply_latest_revisions
from hearthledger.schema import (
    CATEGORY_MART_TYPES,
    HOUSEHOLD_MART_TYPES,
    HOUSEHOLDS,
    KEY,
    LEVEL_TABLES,
    MASTER_TYPES,
    SEGMENT,
    SPEND,
    VISITS,
)
from hearthledger.sources.releases import ReleaseStore
from hearthledger.sources.scratch import materialize, materialize_lookup
from hearthledger.sources.tables import read_level, get_table_fingerprint

log = logging.getLogger(__name__)

ANALYSIS_LEVELS = (HOUSEHOLDS, SPEND, VISITS)
HOUSEHOLD_TOTALS_TABLE = "household_totals"


def filter_by_sector(df: DataFrame, method: Method) -> DataFrame:
    """Filter to the method's sector, or return all rows if no sector is set."""
    # Using `=` would make the column non-nullable and force every downstream stage to recompile.
    return (
        df if method.sector is None else df.filter(f"sector <=> {int(method.sector)}")
    )


class Marts(NamedTuple):
    """The three analyst-facing data marts."""

    households: DataFrame
    category_spend: DataFrame
    shares: DataFrame

    @classmethod
    def of(cls, classified_df: DataFrame, method: Method = STANDARD) -> "Marts":
        """Build the marts from capped, classified households with a `spend_by_category` column."""
        category_spend_df = categories.explode_category_spend(
            classified_df, method.categories
        )
        return cls(
            classified_df.selectExpr(*HOUSEHOLD_MART_TYPES),
            category_spend_df.selectExpr(*CATEGORY_MART_TYPES),
            categories.build_share_table(category_spend_df, SEGMENT, method.categories),
        )


@dataclass
class Survey:
    """A household list (level 1), its spend lines (level 14) and its visit records (level 15).

    Caps and classes take several passes over the households. The methods that need them scan the
    spend lines once and store the household rows, with only the `columns` that the caller names
    besides `sector` and `mpce`.
    """

    households: DataFrame
    spend: DataFrame
    visits: DataFrame
    method: Method = STANDARD
    # Excluded from __init__ so a copy with different levels or method never inherits stale totals.
    prepared: DataFrame | None = field(default=None, init=False)

    def __post_init__(self) -> None:
        self.households, self.spend, self.visits = (
            filter_by_sector(df, self.method)
            for df in (self.households, self.spend, self.visits)
        )

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, method: Method = STANDARD
    ) -> "Survey":
        """Load a survey from a directory of typed tables, reusing precomputed totals if valid."""
        survey = cls(
            *(read_level(spark, data_dir, level) for level in ANALYSIS_LEVELS), method
        )
        if release := ReleaseStore(
            spark, f"{data_dir}/{HOUSEHOLD_TOTALS_TABLE}"
        ).current():
            if release.notes["sources"] == _get_totals_dependencies(
                spark, data_dir, method
            ):
                survey.prepared = filter_by_sector(
                    release.read(HOUSEHOLD_TOTALS_TABLE), method
                )
            else:
                log.warning(
                    "The prepared totals are of other levels or rules, and are not used"
                )
        return survey

    @classmethod
    def prepare(
        cls, spark: SparkSession, data_dir: str, method: Method = STANDARD
    ) -> "Survey":
        """Write household totals to `data_dir` so later jobs can skip scanning the spend lines."""
        dependencies = _get_totals_dependencies(spark, data_dir, method)
        survey = cls.open(spark, data_dir, replace(method, sector=None))
        if survey.prepared is None:
            totals_df = survey.listing(categories.category_measure(method.categories))
            with ReleaseStore(
                spark, f"{data_dir}/{HOUSEHOLD_TOTALS_TABLE}"
            ).release() as draft:
                draft.notes["sources"] = dependencies
                draft.write(HOUSEHOLD_TOTALS_TABLE, totals_df)
        return cls.open(spark, data_dir, method)

    def expenditure(self, measures: Measures | None = None) -> DataFrame:
        """Aggregate spend and household size per visit for every household that has either."""
        return expenditure.aggregate_household_expenditure(
            self.spend, self.visits, self.method, measures
        )

    def listing(self, measures: Measures | None = None) -> DataFrame:
        """Return every listed household, complete or not, with its weight and expenditure."""
        requested = set(measures or ())
        precomputed = {categories.SPEND_BY_CATEGORY}
        if self.prepared is not None and requested <= precomputed:
            return self.prepared.drop(*precomputed - requested)
        return expenditure.build_household_listing(
            self.households, self.expenditure(measures)
        )

    def master(self, measures: Measures | None = None) -> DataFrame:
        """Return the complete households with uncapped MPCE, evaluated lazily."""
        return expenditure.household_master(self.listing(measures))

    def revised_master(
        self, master_df: DataFrame, edits_df: DataFrame, latest_revisions_df: DataFrame
    ) -> DataFrame:
        """Apply the latest revisions to `master_df`, recomputing only households in `edits_df`."""
        affected_keys_df = materialize_lookup(edits_df.selectExpr(*KEY).distinct())

        def filter_to_affected(df: DataFrame) -> DataFrame:
            return null_safe_join(df, affected_keys_df, KEY, "left_semi")

        affected_survey = replace(
            self,
            households=filter_to_affected(self.households),
            spend=apply_latest_revisions(
                filter_to_affected(self.spend), filter_to_affected(latest_revisions_df)
            ),
            visits=filter_to_affected(self.visits),
        )
        unaffected_df = null_safe_join(master_df, affected_keys_df, KEY, "left_anti")
        return unaffected_df.union(
            affected_survey.master().selectExpr(*master_df.columns)
        )

    def category_spend(self) -> DataFrame:
        """Return one row per master row and category, without capping or classification."""
        master_df = self.master(categories.category_measure(self.method.categories))
        return categories.explode_category_spend(master_df, self.method.categories)

    def stored_master(
        self, *columns: str, measures: Measures | None = None
    ) -> DataFrame:
        """Materialize the master table for analyses that read it more than once."""
        selected_columns = dict.fromkeys(
            [*columns, "sector", "mpce", *(measures or {})]
        )
        return materialize(self.master(measures).selectExpr(*selected_columns))

    def distinct_households(
        self, *columns: str, measures: Measures | None = None
    ) -> DataFrame:
        """Materialize the master table, deduplicated to one row per household key."""
        selected_columns = dict.fromkeys([*KEY, *columns, "mpce", *(measures or {})])
        return materialize(
            self.master(measures).selectExpr(*selected_columns).distinct()
        )

    def sector_sums(self) -> DataFrame:
        """Return unweighted count, sum and range of capped MPCE by sector; see `aggregate_capped_mpce`."""
        if self.prepared is None:
            mpce_df = expenditure.compute_listed_mpce(
                self.households, self.expenditure()
            )
        else:
            mpce_df = self.master().selectExpr("*", "1L AS listings")
        materialized_df = materialize(mpce_df.select("sector", "mpce", "listings"))
        return aggregate_capped_mpce(materialized_df, self.method.cap_percentiles)

    def capped(self, *columns: str) -> DataFrame:
        """Return the winsorized mart without classes, for queries that need no class boundaries."""
        return winsorize(self.stored_master(*columns), self.method.cap_percentiles)

    def mart(self, *columns: str, measures: Measures | None = None) -> DataFrame:
        """Return households with capped `mpce`, `winsor_scale_factor` and `mpce_quintile`."""
        master_df = self.stored_master(*columns, measures=measures)
        return cap_and_classify(
            master_df, self.method.cap_percentiles, self.method.classes
        )

    def mart_with_categories(self, *columns: str) -> DataFrame:
        """Return the household mart with a `spend_by_category` column."""
        return self.mart(
            *columns, measures=categories.category_measure(self.method.categories)
        )

    def category_mart(self, *columns: str) -> DataFrame:
        """Return one row per mart row and category, with `category_spend` and `final_weight`."""
        mart_df = self.mart_with_categories(*columns, "final_weight")
        return categories.explode_category_spend(mart_df, self.method.categories)

    def shares(self) -> DataFrame:
        """Return category shares by sector and quintile, with one column per category."""
        return categories.build_share_table(
            self.category_mart(), SEGMENT, self.method.categories
        )

    def marts(self) -> Marts:
        """Build all three full marts from the same snapshot of the households."""
        return Marts.of(self.mart_with_categories(*MASTER_TYPES), self.method)


def _get_totals_dependencies(
    spark: SparkSession, data_dir: str, method: Method
) -> list[str]:
    """Return the cache key for household totals. It omits caps and classes, which apply later."""
    fingerprints = (
        get_table_fingerprint(spark, data_dir, LEVEL_TABLES[level])
        for level in ANALYSIS_LEVELS
    )
    return [*fingerprints, repr((method.recall, method.categories))]
