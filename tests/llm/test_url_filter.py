import random
from datetime import datetime, timedelta

from hearthledger.llm.url_filter import filter_urls, build_validity_intervals
from tests.comparing import rows_of
from tests.llm.corpora import create_documents_df

# All hosts, credentials and filter list entries in this module are fake test values.
FILTER_ENTRY_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp"
)
CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp"


def day(offset):
    return datetime(2024, 1, 1).astimezone() + timedelta(days=offset)


def get_verdicts(spark, captures, entries):
    result_df = filter_urls(
        create_documents_df(spark, captures, CAPTURE_SCHEMA),
        create_documents_df(spark, entries, FILTER_ENTRY_SCHEMA),
    )
    return rows_of(result_df, "page_id", "verdict")


def test_entries_are_valid_until_superseded(spark):
    entries = [
        *[("l", "A.test.", "block", day(0)), ("l", "a.test", "block", day(0))],
        *[
            ("l", "a.test", "remove", day(100)),
            ("l", "https://a.test/", "allow", day(101)),
        ],
        *[("l", "a.test", "remove", day(101)), (None, "a.test/x/", "block", day(5))],
        *[("l", None, "block", day(1)), ("l", "a.test", "?", day(1))],
        ("l", "a.test", "allow", None),
    ]
    intervals_df = build_validity_intervals(
        create_documents_df(spark, entries, FILTER_ENTRY_SCHEMA)
    ).selectExpr(
        "list_name",
        "pattern",
        "action",
        "(bigint(valid_to) - bigint(valid_from)) / 86400",
    )
    assert rows_of(intervals_df) == [
        (None, "a.test/x", "block", None),
        ("l", "a.test", "allow", None),
        ("l", "a.test", "block", 100),
    ]


def test_handles_boundaries_pattern_specificity_and_edge_cases(spark):
    entries = [
        *[("spam", "a.test", "block", day(10)), ("spam", "a.test", "remove", day(200))],
        *[
            ("good", "a.test/docs", "allow", day(0)),
            ("good", "a.test", "allow", day(150)),
        ],
    ]
    cases = [
        ("http://a.test", day(9), "unlisted"),
        ("http://a.test", day(10), "block"),
        ("HTTPS://me:pw@WWW.A.test.:8080/x?docs#docs", day(50), "block"),
        ("http://a.test/docs/1", day(50), "allow"),
        ("http://a.test/docs2", day(50), "block"),
        ("http://nota.test/a.test", day(50), "unlisted"),
        ("http://a.test@b.test/", day(50), "unlisted"),
        ("http://a.test/", day(160), "block"),
        ("http://a.test/", day(200), "allow"),
        ("http://" + "x." * 5000 + "a.test" + "/y" * 50_000, day(50), "block"),
        ("http://a.test/", None, "undated"),
        *((url, day(50), "invalid") for url in (None, "", "not a url", "http:///x")),
    ]
    captures = [(i, url, fetched_at) for i, (url, fetched_at, _) in enumerate(cases)]
    expected = [(i, verdict) for i, (_, _, verdict) in enumerate(cases)]
    captures += [(None, "http://a.test", day(20)), captures[-1]]
    assert get_verdicts(spark, captures, entries) == [
        (None, "block"),
        *expected,
        expected[-1],
    ]


def test_skewed_host_with_long_history_matches_brute_force_reference(
    spark, as_if_large
):
    rng = random.Random(0)
    patterns = ["a.test", "a.test/p", "w.a.test", "w.a.test/p"]
    actions = ["remove", "allow", "block"]
    changelog = [
        (rng.choice(patterns), rng.randrange(3), rng.randrange(120)) for _ in range(150)
    ]
    fetches = [(rng.choice(patterns), rng.randrange(-5, 130)) for _ in range(1500)]

    def reference_verdict(url, fetch_day):
        for pattern in reversed(patterns):
            history = [
                (entry_day, priority)
                for entry_pattern, priority, entry_day in changelog
                if entry_pattern == pattern and entry_day <= fetch_day
            ]
            if pattern in url and history and max(history)[1]:
                return actions[max(history)[1]]
        return "unlisted"

    captures = [
        (i, f"http://{url}", day(fetch_day))
        for i, (url, fetch_day) in enumerate(fetches)
    ]
    entries = [
        ("l", pattern, actions[priority], day(entry_day))
        for pattern, priority, entry_day in changelog
    ]
    assert get_verdicts(spark, captures, entries) == [
        (i, reference_verdict(*fetch)) for i, fetch in enumerate(fetches)
    ]


def test_handles_empty_inputs(spark):
    assert get_verdicts(spark, [(1, "http://a.test", day(0))], []) == [(1, "unlisted")]
    assert get_verdicts(spark, [], [("l", "a.test", "block", day(0))]) == []
