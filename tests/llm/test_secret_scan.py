"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

from milepost.llm.queries import document_secrets
from milepost.llm.secret_scan import (
    BASE_RULES,
    ScanLedger,
    SecretRule,
    scan_for_secrets,
)
from tests.llm.corpora import documents, read_table_rows, with_clashing_columns
from tests.support import assert_rows_equal, get_query_plan

PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
HEX = "0123456789abcdef"


def brute_force(text):
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda span: span[1])


def collect_findings(df, *keys):
    rows = df.select(*keys, "findings").collect()
    return sorted(
        ((*key_values, [*map(tuple, findings)]) for *key_values, findings in rows),
        key=str,
    )


def test_sample_corpus_matches_brute_force_without_python_udfs(spark, large_sample_dir):
    expected = []
    for row in read_table_rows(large_sample_dir):
        findings = brute_force(row["text"])
        spans = ",".join(":".join(map(str, span)) for span in findings)
        counts = [sum(span[0] == kind for span in findings) for kind in PATTERNS]
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    result = document_secrets(spark, large_sample_dir)

    assert not re.search("Python|Arrow|Pandas", get_query_plan(result))
    assert_rows_equal(result, expected)


def test_length_thresholds_overlaps_and_code_point_offsets(spark, tmp_path):
    parts = [
        "token",
        "Api_Key",
        "paſſwd",
        "=",
        ": ",
        "'",
        " ",
        "😀",
        "é",
        "\n",
        "AKIA",
        "ABCDEFG",
    ]
    parts += ["abcdef01", "0123456", "x" * 11]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)]
    texts += [None, "", HEX, HEX[1:], "AKIA" + "Z" * 14, "AKIA" + "Z" * 13]
    texts += ["token=" + "x" * 12, "token=" + "x" * 11, "token=token: " + "x" * 12]
    texts += [f"😀 {HEX} " * 30_000, "a" * 2_000_000]
    docs = with_clashing_columns(documents(spark, enumerate(texts)))

    result = scan_for_secrets(docs, str(tmp_path), rules=BASE_RULES)
    assert dict(collect_findings(result, "doc_id")) == dict(
        enumerate(map(brute_force, texts))
    )


def test_default_rules_detect_additional_secret_types(spark, tmp_path):
    secrets = {
        "private_key": "-----BEGIN EXAMPLE PRIVATE KEY-----",
        "web_token": ".".join(["eyJ" + "x" * 10, "eyJ" + "y" * 10, "z" * 20]),
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 12,
        "url_password": "://user:example@",
    }
    docs = documents(spark, [(1, " ".join(secrets.values()))])
    [(_, findings)] = collect_findings(scan_for_secrets(docs, str(tmp_path)), "doc_id")
    assert {
        kind: " ".join(secrets.values())[start:end] for kind, start, end in findings
    } == secrets


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    long_hex_rule = SecretRule("hex", "[0-9a-f]+", 16)
    short_hex_rule = SecretRule("hex", "[0-9a-f]+", 4)
    pin_rule = SecretRule("pin", "PIN [0-9]+")
    history = [("a.cfg", 1, HEX), ("a.cfg", 2, "PIN 1234"), ("copy.cfg", 2, HEX)]
    ledger = ScanLedger(spark, str(tmp_path))

    def scan(rows, *rules):
        versions_df = spark.createDataFrame(
            rows, "path string, commit int, text string"
        )
        result = scan_for_secrets(versions_df, ledger.folder, ["path", "commit"], rules)
        n_pairs = sum(len(entry.scanned) for entry in ledger.entries().collect())
        return [
            findings for *_, findings in collect_findings(result, "path", "commit")
        ], n_pairs

    hex_spans = [("hex", 0, 16)]
    pin_spans = [("pin", 0, 8)]
    assert scan(history, long_hex_rule, pin_rule) == (
        [hex_spans, pin_spans, hex_spans],
        4,
    )
    assert scan(history, long_hex_rule, pin_rule) == (
        [hex_spans, pin_spans, hex_spans],
        4,
    )
    history += [("moved.cfg", 3, HEX), ("new.cfg", 3, "nothing")]
    assert scan(history, long_hex_rule, pin_rule) == (
        [hex_spans, pin_spans, hex_spans, hex_spans, []],
        6,
    )
    combined_spans = [*pin_spans, ("hex", 4, 8)]
    assert scan(history, short_hex_rule, pin_rule) == (
        [hex_spans, combined_spans, hex_spans, hex_spans, []],
        9,
    )


def test_ledger_ignores_uncommitted_scan(spark, tmp_path):
    scan_for_secrets(documents(spark, [(1, HEX)]), str(tmp_path / "done"))
    entries_df = ScanLedger(spark, str(tmp_path / "done")).entries()
    entries_df.write.parquet(str(tmp_path / "broken" / "_scan-unfinished"))
    assert ScanLedger(spark, str(tmp_path / "broken")).entries().isEmpty()


def test_duplicate_rows_null_keys_and_empty_table(spark, tmp_path):
    assert_rows_equal(scan_for_secrets(documents(spark, []), str(tmp_path)), [])

    text = f"x {HEX} {HEX}"
    findings = [("hex", 2, 18), ("hex", 19, 35)]
    docs = documents(spark, [(1, text), (1, text), (None, text), (None, text)])
    expected = [(1, findings), (1, findings), (None, findings), (None, findings)]
    assert collect_findings(scan_for_secrets(docs, str(tmp_path)), "doc_id") == expected
