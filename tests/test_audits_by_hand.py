"""Audits and household listings of made-up surveys, worked out by hand."""

import pytest

from hearthledger.plans import audits, households
from hearthledger.schema import (
    DURABLES,
    FOOD,
    KEY,
    OPTIONAL_KEY_PARTS,
    PERSONS,
    PROFILES,
)
from tests.builders import SurveyBuilder, key
from tests.comparing import assert_rows


def food_item(amount: float | None) -> tuple:
    return "F", "5.1", 109, amount


@pytest.fixture
def survey():
    return SurveyBuilder()


@pytest.fixture
def run(spark, survey, tmp_path):
    """Return a job runner that trims a full household key to `sample_hhld_no` and `key_columns`."""

    def run_job(job, *key_columns):
        result_df = job(spark, survey.write(tmp_path))
        drop_columns = (
            set(KEY) - {"sample_hhld_no", *key_columns}
            if set(KEY) <= set(result_df.columns)
            else ()
        )
        return result_df.drop(*drop_columns)

    return run_job


def test_join_audit_counts_duplicate_conflicting_and_ambiguous_keys(
    survey, run, caplog
):
    listings = {1: (100, 100), 2: (100, 200), 3: (100, None), 5: (None, None)}
    for household_no, multipliers in listings.items():
        for multiplier in multipliers:
            survey.listed(key(household_no), multiplier)
    survey.listed(key(4))
    survey.listed(key(4, sample_su_no=7))
    for household_no in (1, 4, 9):
        survey.spends(key(household_no), food_item(10.0), food_item(20.0))
    survey.visited(key(2), ("F", 3))
    assert run(audits.join_cardinality_audit).first().asDict() == {
        "rows_before": 10,
        "rows_after": 10,
        "unmatched_rows": 5,
        "distinct_households": 6,
        "repeated_keys": 4,
        "conflicting_keys": 2,
        "ambiguous_short_keys": 1,
    }
    assert "4 households are listed more than once" in caplog.text


def test_keys_with_nulls_in_different_columns_are_distinct(survey, run, caplog):
    survey.listed(key(1, sample_su_no=1))
    survey.complete(key(1, sample_sub_division_no=1), food_item(10.0))
    assert_rows(run(audits.join_cardinality_audit), (2, 2, 1, 2, 0, 0, 1))
    assert "more than once" not in caplog.text


def test_only_values_above_the_cap_are_capped(survey, run):
    amounts_by_sector = {1: [100, 200, 300], 2: range(10, 111, 10), 9: [100, 200]}
    for sector, amounts in amounts_by_sector.items():
        for household_no, amount in enumerate(amounts):
            survey.complete(
                key(household_no, sector=sector), food_item(amount), multiplier=None
            )
    survey.listed(key(2))
    assert_rows(
        run(audits.capped_household_audit),
        (1, 0.99, 300, 4, 0, 0),
        (2, 0.9, 100, 11, 1, 100 / 11),
        (9, 0.99, 199, 2, 1, 50),
        (None, None, None, 17, 2, 200 / 17),
    )


def test_cap_audit_returns_total_row_for_empty_survey(run):
    assert_rows(run(audits.capped_household_audit), (None, None, None, 0, 0, None))


def test_aggregates_spend_by_key_and_questionnaire_including_invalid_codes(survey, run):
    survey.spends(
        key(1),
        food_item(None),
        food_item(None),
        ("X", "5.1", 109, 50),
        (None, "5.1", 109, 7),
    )
    survey.spends(
        key(1), ("f", "5.1", 109, -3), ("D", "13.1", 609, 1200), ("D", "14.10", 709, 24)
    )
    survey.spends(
        key(1), ("C", "10.1", 409, 120), ("C", "10.3", 449, 30), ("C", None, None, None)
    )
    survey.spends(key(1, sample_su_no=1), food_item(5), food_item(5))
    survey.spends(key(1, sample_sub_division_no=1), food_item(6))
    assert_rows(
        run(households.spend_by_questionnaire, *OPTIONAL_KEY_PARTS),
        (None, None, 1, "F", 2, 0),
        (None, None, 1, "C", 3, 40),
        (None, None, 1, "D", 2, 102),
        (None, None, 1, "X", 1, 50),
        (None, None, 1, "f", 1, -3),
        (None, None, 1, None, 1, 7),
        (1, None, 1, "F", 2, 10),
        (None, 1, 1, "F", 1, 6),
    )


def test_durable_buyers_have_positive_spend_at_durables_visit(survey, run):
    purchases = {
        1: [1200],
        2: [],
        3: [-120],
        4: [600, -600],
        5: [None],
        6: [36, -12],
        7: [0],
    }
    for household_no, values in purchases.items():
        lines = (("D", "14.1", 709, value) for value in values)
        survey.complete(
            key(household_no), food_item(10), ("C", "13.1", 609, 99), *lines, size=4
        )
    survey.listed(key(6), None)
    # Household 8 has no visits, and household 9 is missing from the listing.
    survey.listed(key(8))
    survey.visited(key(9), ("F", 1), ("C", 1), ("D", 1))
    for household_no in (8, 9):
        survey.spends(key(household_no), ("D", "14.1", 709, 1200))
    assert_rows(run(households.durable_buyers), (1, 100), (6, 2), (6, 2))


def test_key_audit_counts_orphans_partial_matches_duplicates_and_conflicts(survey, run):
    for household_no in (1, 2, 2):
        survey.listed(key(household_no))
    survey.spends(
        key(1), food_item(10), food_item(10), food_item(11), ("C", "5.1", 109, 10)
    )
    survey.spends(key(2, sample_su_no=5), food_item(10))
    survey.spends(key(9), food_item(10))
    empty_level_rows = ((level, 0, 0, 0, 2, 0, 0) for level in (2, 3, 5, 13, 15))
    assert_rows(
        run(audits.level_key_audit),
        (1, 2, 0, 0, 0, 1, 0),
        (14, 3, 2, 1, 1, 1, 1),
        *empty_level_rows,
    )


def test_spend_validation_emits_one_row_per_rule_violation(survey, run):
    survey.spends(key(1), food_item(0), ("D", " 013.1", 609, 5))
    survey.spends(key(2), ("f", "B.2", None, None))
    survey.spends(key(3), ("F", "15.1", 109, -1), ("F", "15.1", 109, -1))
    assert_rows(
        run(audits.spend_row_validation).select("sample_hhld_no", "problem"),
        *(
            (2, problem)
            for problem in ("bad_questionnaire", "bad_section", "no_item", "no_value")
        ),
        *[(3, "unknown_section"), (3, "negative_value")] * 2,
    )


def test_reconciliation_reports_summary_detail_mismatches(survey, run):
    for household_no, item, value in [
        (1, 101, 4),
        (1, 102, 6),
        (2, 101, 4),
        (2, 103, None),
    ]:
        survey.add(
            FOOD, key(household_no), item_code=item, total_consumption_value_rs=value
        )
    survey.add(DURABLES, key(1), item_code=701, total_expenditure_rs=900)
    survey.spends(key(1), food_item(10.004), ("C", "8.1", 309, 77))
    survey.spends(key(2), food_item(4), food_item(4))
    survey.spends(key(3), food_item(3))
    assert_rows(
        run(audits.summary_detail_reconciliation),
        *[(1, 709, 1, 900, 0, 0), (2, 109, 2, 4, 2, 8), (3, 109, 0, 0, 1, 3)],
    )


def test_household_size_conflict_requires_two_non_null_sizes(survey, run):
    for household_no, person_no in [(1, 1), (1, 2), (1, 2), (2, 1), (3, None)]:
        survey.add(PERSONS, key(household_no), person_srl_no=person_no)
    for household_no, size in [(1, 2), (3, 4), (4, 5)]:
        survey.add(PROFILES, key(household_no), hh_size_for_fdq=size)
    survey.visited(key(1), ("F", 1), ("F", 3), ("C", 9))
    survey.visited(key(2), ("F", 0))
    survey.visited(key(3), ("F", 4), ("F", 5))
    assert_rows(
        run(audits.household_size_conflicts), (2, 1, None, 0), (3, None, 4, 4.5)
    )


def test_outliers_exclude_values_at_threshold_and_small_groups(survey, run):
    for household_no, value in enumerate(
        [10] * 10 + [20] * 9 + [160, 161, 0, -5, None]
    ):
        survey.spends(key(household_no), food_item(value))
    for household_no, value in enumerate([10] * 18 + [9999]):
        survey.spends(key(household_no, sector=2), food_item(value))
    assert_rows(run(audits.item_value_outliers), (20, 109, 161, 160))


def test_interview_effort_per_visit_by_field_office(survey, run):
    other_region_household = key(3, fod_sub_region=2)
    for household, minutes in [
        (key(1), 30),
        (key(1), 50),
        (key(2), 20),
        (other_region_household, None),
    ]:
        survey.visited(household, ("F", 1), ("X", 1), interview_minutes=minutes)
    for household in (key(1), other_region_household):
        survey.spends(household, food_item(1), food_item(2), food_item(None))
    assert_rows(
        run(audits.interview_effort_audit),
        *[(1, "F", 2, 1, 30, 1.5, 75), (2, "F", 1, 0, None, 3, 150)],
    )
