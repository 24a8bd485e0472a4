"""Tests for secret scanning and the blob scan cache. All credentials here are fake."""

from __future__ import annotations

import re
from hashlib import sha256

from rollbook.llm import queries
from rollbook.llm.secret_scan import BASE_RULES, DEFAULT_RULES, BlobScanCache, Rule
from rollbook.operators.columns import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.odd_rows import LONG_TEXT, EDGE_CASE_ROWS, in_order, create_text_df

HEX = "0123456789abcdef"
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP" * 3
HISTORY_SCHEMA = "path string, version int, text string"


def find_base_matches(text: str) -> list[tuple[str, re.Match]]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(matches, key=lambda pair: pair[1].start())


def test_query_matches_reference_regex_search(spark, larger_data, documents):
    findings_by_id = {
        row.doc_id: row for row in queries.secret_findings(spark, larger_data).collect()
    }
    for doc in documents.collect():
        matches = find_base_matches(doc.text)
        match_spans = ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in matches)
        value_spans = ",".join(
            f"{kind}:{m.start(m.re.groups)}:{m.end()}" for kind, m in matches
        )
        counts = [sum(kind == rule.kind for kind, _ in matches) for rule in BASE_RULES]
        digest = sha256(match_spans.encode()).hexdigest()
        assert findings_by_id[doc.doc_id][1:] == (
            *counts,
            digest,
            match_spans,
            value_spans,
        )
    assert any(row.n_assign for row in findings_by_id.values())


def test_handles_min_lengths_overlaps_and_code_point_offsets(spark):
    texts = [
        f'🙂é API_KEY\' : "{HEX}" {FAKE_AWS_ACCESS_KEY}',
        f"token: password: {HEX[:12]}",
        f"paſſword={HEX[:15]} {FAKE_AWS_ACCESS_KEY[:17]} secret={HEX[:11]}",
        f"{LONG_TEXT} {HEX}",
    ]
    findings = in_order(
        BlobScanCache(spark).scan(create_text_df(spark, texts)), "secrets"
    )
    assert findings[0] == [
        ("assign", 3, 31, 15, 31),
        ("hex", 15, 31, 15, 31),
        ("access", 33, 55, 33, 55),
    ]
    trailing_span = len(LONG_TEXT) + 1, len(LONG_TEXT) + 17
    assert findings[1:] == [[], [], [("hex", *trailing_span, *trailing_span)]]


def test_detects_known_credential_formats(spark):
    texts = [
        f"-----BEGIN PRIVATE KEY-----\n{'MADEUP' * 8}\n-----END PRIVATE KEY-----",
        f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 20}",
        f"ghp_{'madeup' * 6}",
        "https://nobody:made-up-word@example.org/",
    ]
    findings = in_order(
        BlobScanCache(spark).scan(create_text_df(spark, texts)), "secrets"
    )
    assert [[secret.kind for secret in secrets] for secrets in findings] == [
        [rule.kind] for rule in DEFAULT_RULES[3:]
    ]


def test_scans_only_uncached_blob_and_rule_version_pairs(spark, tmp_path):
    def run_scan(rows, rules):
        cache = BlobScanCache(spark, str(tmp_path), rules)
        findings_df = cache.scan(
            create_literal_df(spark, rows, HISTORY_SCHEMA), ["path", "version"]
        )
        return cache.scanned_pairs, [
            [s.kind for s in row[-1]] for row in collect_sorted_rows(findings_df)
        ]

    history = [("a", 1, HEX), ("a", 2, "removed again"), ("b", 1, HEX)]
    assert run_scan(history, BASE_RULES) == (6, [["hex"], [], ["hex"]])
    history += [("c", 1, HEX), ("d", 1, FAKE_AWS_ACCESS_KEY)]
    assert run_scan(history, BASE_RULES) == (
        3,
        [["hex"], [], ["hex"], ["hex"], ["access"]],
    )
    stricter_rules = [*BASE_RULES[:2], Rule("hex", "[0-9a-f]{17,}")]
    assert run_scan(history, stricter_rules) == (3, [[], [], [], [], ["access"]])
    assert run_scan(history[:1], BASE_RULES) == (0, [["hex"]])
    cache_df = spark.read.parquet(f"{tmp_path}/*")
    assert cache_df.selectExpr("sum(size(rules))").first()[0] == 12


def test_findings_propagate_to_all_duplicates_of_a_blob(spark, no_broadcasts):
    cache = BlobScanCache(spark)
    findings_df = cache.scan(create_text_df(spark, [HEX] * 300 + ["clean"]))
    assert in_order(findings_df, "secrets") == [[("hex", 0, 16, 0, 16)]] * 300 + [[]]
    assert cache.scanned_pairs == 2 * len(DEFAULT_RULES)


def test_redacts_overlapping_secrets_once(spark):
    texts = [f"{HEX} é token={HEX}XYZ;{FAKE_AWS_ACCESS_KEY}", "clean", None]
    redacted_df = BlobScanCache(spark).redact(create_text_df(spark, texts))
    assert in_order(redacted_df, "text") == [
        "[SECRET] é token=[SECRET];[SECRET]",
        "clean",
        None,
    ]


def test_handles_edge_case_rows_and_empty_input(spark, odd):
    cache = BlobScanCache(spark)
    assert cache.scan(odd.limit(0)).count() == cache.redact(odd.limit(0)).count() == 0
    expected = [
        (doc_id, sha256((text or "").encode()).hexdigest(), [])
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted(collect_sorted_rows(cache.scan(odd)), key=repr) == sorted(
        expected, key=repr
    )
    redacted_df = cache.redact(odd)
    assert redacted_df.columns == odd.columns
    assert collect_sorted_rows(
        redacted_df, "doc_id", "text", "blob"
    ) == collect_sorted_rows(odd, "doc_id", "text", "blob")
