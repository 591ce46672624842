import hashlib
import random
import re
import time

import pytest

from hearthledger.llm import sparse_join
from hearthledger.llm.queries import secret_findings
from hearthledger.llm.secret_scan import RULES, ScanLedger, SecretRule, scan_secrets
from hearthledger.sources.scratch import create_local_df
from tests.comparing import rows_of
from tests.llm.corpora import create_documents_df, edge_case_rows

# All credentials in this module are fake test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP" * 2
FILE_VERSION_SCHEMA = "path string, revision int, text string"
CASES = {
    f'é𝒳 Token = "{HEX}"': [("assign", 3, 44), ("hex", 12, 44)],
    f"{ACCESS} {ACCESS[:-1]} {HEX[:-1]}": [("access", 0, 16)],
    "password=1234567 API_KEY':12345678": [("assign", 17, 34)],
    "token: secret: abcdefghij": [],
    "toKen=abcdefghij": [],
    "see db://made:up-login@host and -----BEGIN RSA PRIVATE KEY-----": [
        ("url_login", 6, 23),
        ("private_key", 32, 63),
    ],
    "x" * 500_000 + HEX: [("hex", 500_000, 500_032)],
}


def test_detects_secrets_and_handles_edge_cases(spark):
    rows = [
        *enumerate(CASES),
        *edge_case_rows(),
        *((i, HEX) for i in range(100, 400)),
        (None, HEX),
    ]
    expected = {**CASES, HEX: [("hex", 0, 32)]}
    findings_df = scan_secrets(create_documents_df(spark, rows))
    assert sorted(rows_of(findings_df, "doc_id", "blob_sha256"), key=str) == sorted(
        ((i, hashlib.sha256((text or "").encode()).hexdigest()) for i, text in rows),
        key=str,
    )
    spans_by_hash = {
        hashlib.sha256(text.encode()).hexdigest(): spans
        for text, spans in expected.items()
    }
    assert all(
        row.findings == spans_by_hash.get(row.blob_sha256, [])
        for row in findings_df.collect()
    )


@pytest.mark.parametrize("limit", [10**6, 0])
def test_incremental_scan_processes_only_new_blob_rule_pairs(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(sparse_join, "BROADCAST_BYTES", limit)

    def run_scan(rows, rules=RULES):
        versions_df = create_local_df(spark, rows, FILE_VERSION_SCHEMA)
        findings_df = scan_secrets(
            versions_df, ["path", "revision"], str(tmp_path), rules
        )
        pair_count = (
            ScanLedger(spark, str(tmp_path))
            .entries()
            .selectExpr("explode(rule_versions)")
            .count()
        )
        return rows_of(findings_df, "path", "revision", "findings.kind"), pair_count

    history = [("a", 1, HEX), ("a", 2, "clean"), ("b", 1, HEX)]
    initial_findings = [("a", 1, ["hex"]), ("a", 2, []), ("b", 1, ["hex"])]
    assert run_scan(history) == run_scan(history) == (initial_findings, 2 * len(RULES))

    (tmp_path / "batch-of-a-stopped-run").mkdir()
    (tmp_path / "batch-of-a-stopped-run" / "part-0.parquet").write_text("cut off")
    history += [("c", 3, HEX), ("b", 3, ACCESS)]
    assert run_scan(history) == (
        [*initial_findings, ("b", 3, ["access"]), ("c", 3, ["hex"])],
        3 * len(RULES),
    )

    stricter_rules = [rule for rule in RULES if rule.kind != "hex"] + [
        SecretRule("hex", "[0-9a-f]{40,}")
    ]
    findings, pair_count = run_scan(history, stricter_rules)
    assert [kinds for *_, kinds in findings if kinds] == [["access"]]
    assert pair_count == 3 * len(RULES) + 3


def test_report_counts_and_hashes_only_base_rule_spans(spark, tmp_path):
    text = f"secret={HEX} ftp://made:up-login@host"
    create_documents_df(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    base_spans = "assign:0:39,hex:7:39"
    assert rows_of(secret_findings(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},url_login:43:60",
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def reference_base_spans(text):
    """Match the base rules without length constraints, then drop matches that are too short."""
    keywords = "password|passwd|secret|token|api_?key"
    case_insensitive_keywords = re.sub(
        "[a-z]", lambda letter: f"[{letter[0]}{letter[0].upper()}]", keywords
    )
    base_rules = [
        (
            "assign",
            rf"""({case_insensitive_keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    return sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(base_rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )


def test_base_rules_match_reference_on_random_texts(spark, tmp_path):
    fragments = [
        "Token",
        "PASSWD=",
        "api_key:",
        "apikey",
        "ſecret",
        "AKIA",
        "MADEUP",
        HEX[:11],
    ]
    fragments += [HEX[:16], ACCESS[:10], " ", "=", ":", "'", '"', "é𝒳", "\n", "x.-"]
    rows = [
        (i, "".join(random.Random(i).choices(fragments, k=i % 200))) for i in range(600)
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        spans = reference_base_spans(text)
        counts = (
            sum(span_rule == rule_index for _, span_rule, _ in spans)
            for rule_index in range(3)
        )
        serialized_spans = ",".join(span for *_, span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert rows_of(secret_findings(spark, str(tmp_path)).drop("spans")) == expected
    assert all(sum(row[column] for row in expected) > 50 for column in (1, 2, 3))


# For each rule, fragments that almost match it no matter how often they are repeated.
NEAR_MISSES = {
    "assign": ["token" + " " * 5000, "token=", "token'"],
    "access": ["AKIAAKIAAKIAAKI "],
    "hex": [HEX[:31] + " "],
    "private_key": ["-----BEGIN ", "-"],
    "repository_token": ["ghp_", "-ghp_" + "a" * 35, "glpat-glpat-glpat- "],
    "chat_token": ["xoxb-xoxb-abcd "],
    "web_token": ["eyJ-", "eyJ-" * 50_000 + "."],
    "url_login": ["://a:", "://" + "a:" * 50_000],
}


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.kind)
def test_scans_adversarial_input_in_linear_time(rule):
    for fragment in NEAR_MISSES[rule.kind]:
        start_time = time.process_time()
        rule.spans(fragment * (5_000_000 // len(fragment)))
        assert time.process_time() - start_time < 10


def test_handles_document_with_many_findings(spark):
    token = ".".join(["eyJmadeup123"] * 3)
    text = f"{token} " + f"{ACCESS} " * 200_000 + "eyJ-" * 400_000
    findings_df = scan_secrets(create_documents_df(spark, [(1, text)]))
    assert findings_df.selectExpr("size(findings)", "findings[0].kind").first() == (
        200_001,
        "web_token",
    )


def test_handles_empty_input(spark):
    assert rows_of(scan_secrets(create_documents_df(spark, []))) == []
