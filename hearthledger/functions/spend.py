"""Derived columns for spend lines: section, recall period, category and summary item."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthledger.functions.sql_text import literal, sql_in
from hearthledger.method import QUESTIONNAIRES, SECTIONS, Category, RecallRules


def section_major() -> Column:
    """Parse the number before the first dot in `section`; null unless it has one to nine digits.

    This runs on every spend line, so well-formed sections use a prefix check that avoids copying
    strings. Only the remaining values fall back to the regex.
    """
    prefix_clauses = " ".join(
        f"WHEN startswith(section, '{major}.') THEN {major}" for major in SECTIONS
    )
    number_pattern = literal(r"\A *[0-9]{1,9} *(\.|\z)")
    parsed = "CAST(substring_index(section, '.', 1) AS INT)"
    return F.expr(
        f"CASE {prefix_clauses} WHEN section RLIKE {number_pattern} THEN {parsed} END"
    )


def visit_no() -> Column:
    """Map `questionnaire_no` to 1 (food), 2 (consumables) or 3 (durables); otherwise null."""
    when_clauses = " ".join(
        f"WHEN '{code}' THEN {visit}" for visit, code in QUESTIONNAIRES.items()
    )
    return F.expr(f"CASE questionnaire_no {when_clauses} END")


def _is_annual_sql(rules: RecallRules) -> str:
    by_section = sql_in("section_major", rules.annual_sections)
    by_item = sql_in("item_code", rules.annual_items)
    return f"coalesce({by_section} OR {by_item}, false)"


def is_annual(rules: RecallRules) -> Column:
    """Check whether a line's `section_major` or `item_code` has an annual recall period."""
    return F.expr(_is_annual_sql(rules))


def monthly_value(rules: RecallRules) -> Column:
    """Convert `value_in_rs` from the line's recall period to a monthly amount."""
    return F.expr(
        f"""CASE WHEN {_is_annual_sql(rules)} THEN value_in_rs / {literal(rules.months_per_year)}
                 WHEN {sql_in("section_major", rules.weekly_sections)}
                     THEN value_in_rs * {literal(rules.weeks_per_month)}
                 ELSE value_in_rs END"""
    )


def category_no(categories: Sequence[Category]) -> Column:
    """Return the index of a line's category in `categories`, or null if no rule matches."""
    by_item = [(sql_in("item_code", c.items), i) for i, c in enumerate(categories)]
    by_section = [
        (sql_in("section_major", c.sections), i) for i, c in enumerate(categories)
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN {i}" for condition, i in by_item + by_section
    )
    return F.expr(f"CASE {when_clauses} END")


def category_name(categories: Sequence[Category]) -> Column:
    """Map `category_no` to the full category name."""
    when_clauses = " ".join(
        f"WHEN {i} THEN {literal(c.name)}" for i, c in enumerate(categories)
    )
    return F.expr(f"CASE category_no {when_clauses} END")


def summary_item() -> Column:
    """Map a detailed `item_code` to its summary item by replacing the last digit with 9."""
    return F.expr("try_add(item_code - item_code % 10, 9)")
