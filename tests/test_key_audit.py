"""Tests for the key audit on synthetic levels with many rows per household."""

from hearthledger.plans.audits import level_key_audit
from tests.builders import SurveyBuilder, key
from tests.comparing import count_exchange_rows


def test_each_row_is_shuffled_once(spark, as_if_large, tmp_path):
    builder = SurveyBuilder()
    for household_no in range(100):
        builder.spends(
            key(household_no), *(("F", "5.1", item, 1.0) for item in range(30))
        )
    assert (
        3000
        <= count_exchange_rows(level_key_audit(spark, builder.write(tmp_path)))
        < 3100
    )
