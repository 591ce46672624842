"""Test the broadcast behavior of the bootstrap on synthetic FSUs."""

from hearthledger.method import CATEGORIES
from hearthledger.operators.sampling import bootstrap_shares
from tests.comparing import count_exchange_rows


def test_bootstrap_does_not_broadcast_draws_or_fsus(spark):
    first_category, second_category = (category.name for category in CATEGORIES[:2])
    constant_columns = (
        "sector",
        "state",
        "stratum",
        "mpce_quintile",
        "winsor_scale_factor",
    )
    mart_df = spark.range(600).selectExpr(
        *(f"1 AS {name}" for name in (*constant_columns, "final_weight")),
        "id DIV 2 AS fsu_serial_no",
        f"IF(id % 2 = 0, '{first_category}', '{second_category}') AS category",
        "sqrt(id) AS category_spend",
    )
    standard_errors_df = bootstrap_shares(mart_df)
    assert count_exchange_rows(standard_errors_df, "Broadcast") < 300
    assert {
        row.category for row in standard_errors_df.collect() if row.standard_error > 0
    } == {first_category, second_category}
