"""Display labels for codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthledger.method import SECTOR_LABELS


def sector_label() -> Column:
    """Map `sector` to 'Rural', 'Urban' or 'All' (null rollup rows); cast other codes to string."""
    when_clauses = " ".join(
        f"WHEN {code} THEN '{label}'" for code, label in SECTOR_LABELS.items()
    )
    return F.expr(
        f"CASE sector {when_clauses} ELSE coalesce(CAST(sector AS STRING), 'All') END"
    )


def quintile_label() -> Column:
    """Format `mpce_quintile` as 'Q1' (poorest), 'Q2', and so on."""
    return F.expr("concat('Q', CAST(mpce_quintile AS STRING))")
