"""Test pre-filtering by key when only a few synthetic spend lines have revisions."""

import pytest

from hearthledger.operators import screening
from hearthledger.operators.revisions import (
    apply_latest_revisions,
    get_latest_revisions,
)
from hearthledger.schema import SPEND
from hearthledger.sources.scratch import materialize
from tests.builders import SurveyBuilder, key
from tests.comparing import count_exchange_rows, rows_of
from tests.odd_survey import START


def test_lines_without_a_revision_are_not_shuffled(spark, as_if_large):
    survey = SurveyBuilder()
    for number in range(1000):
        survey.spends(key(number), *[("F", "5.1", None, 1.0)] * 2)
    for number, change_type in ((0, "delete"), (1, "upsert"), (1000, "upsert")):
        survey.revise(number, change_type, START, key(number), ("F", "5.1", None, 9.0))
    latest_revisions = materialize(
        get_latest_revisions(survey.table(spark, "spend_revisions"))
    )
    revised = apply_latest_revisions(survey.table(spark, SPEND), latest_revisions)
    assert 0 < count_exchange_rows(revised) < 100
    expected = [(1, 9, 1), (1000, 9, 1000)] + [
        (number, 1, None) for number in range(2, 1000)
    ] * 2
    assert rows_of(revised, "sample_hhld_no", "value_in_rs", "revision_id") == sorted(
        expected
    )


@pytest.mark.parametrize(
    "max_blocks, most_passing", [(screening.MAX_BLOCKS, 2400), (16, 14_000)]
)
def test_screen_preserves_all_rows_and_has_no_false_negatives(
    spark, monkeypatch, max_blocks, most_passing
):
    monkeypatch.setattr(screening, "MAX_BLOCKS", max_blocks)
    df = spark.range(20_000).selectExpr(
        "INT(id) AS a", "IF(id % 3 = 0, NULL, 'x') AS b"
    )
    keys = df.filter("a % 10 = 0").selectExpr("BIGINT(a) AS a", "b")
    candidates, unmatched = map(rows_of, screening.screen(df, keys, ["a", "b"]))
    assert sorted(candidates + unmatched) == rows_of(df)
    assert set(rows_of(keys)) <= set(candidates) and len(candidates) < most_passing
