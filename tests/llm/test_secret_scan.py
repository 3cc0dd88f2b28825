"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import re
import time
from hashlib import sha256

import pytest

from radiocov.llm.queries import secret_spans
from radiocov.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from radiocov.llm.tables import read_corpus_table
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    documents,
    make_edge_case_documents,
)


def _detected_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (secret.kind, text[secret.start : secret.end]) for secret in find_secrets(text)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('😀 "API_Key" : "madeupvalue"', [("assign", "madeupvalue")]),
        ("token=seven77", [("literal", "seven77")]),
        ("token=shorter", []),
        ("to\N{KELVIN SIGN}en=madeupvalue", []),
        (f"secret={'ab12' * 8}", [("assign", "ab12" * 8), ("hex", "ab12" * 8)]),
        (f"{'a' * 31} AKIAMADEUP00000", []),
        ("xAKIAMADEUP000000y", [("access", "AKIAMADEUP000000")]),
    ],
)
def test_detects_secret_patterns(text, expected):
    assert _detected_secrets(text) == expected


@pytest.mark.parametrize(
    ("text", "literals"),
    [
        ('a = "Made#Up42"\nb = a\ndb_pwd = b', ["Made#Up42"]),
        (
            "head = 'Made'; tail = 'Up42'\nauthKey = head + tail + '!'",
            ["Made", "Up42", "!"],
        ),
        ('pwd = "Made"\npwd += "Up#42"', ["Made", "Up#42"]),
        ("export X=Made#Up42\nexport DB_PASS=${X}", ["Made#Up42"]),
        ('x = "Made#Up42"\nheaders = {"Authorization": f"{x}"}', ["Made#Up42"]),
        ("$x = 'Made#Up42';\n$conf['pwd'] = $x;", ["Made#Up42"]),
        ('passphrase: str = ("Made#"\n   + "Up42")', ["Made#", "Up42"]),
        ('pwd := "Ma\\"de#Up42"', ['Ma\\"de#Up42']),
        ("db:\n  credentials:\n    pwd: Made#Up42", ["Made#Up42"]),
        ("note: pwd = Made#Up42", ["Made#Up42"]),
        ("<password>Made#Up42</password>", ["Made#Up42"]),
        ("see db://me:MadeUp42@host.example", ["MadeUp42"]),
        ('url = "db://me:MadeUp42@host.example"', ["MadeUp42"]),
        ('dsn = "Server=here;Pwd=Made#Up42;"', ["Made#Up42"]),
        ('connect(user="me", pwd="Made#Up42")', ["Made#Up42"]),
        ('x = "madeuphorsebatterystaple"; password = x', ["madeuphorsebatterystaple"]),
        ('x = "MadeUpLetters"; access_token = x', ["MadeUpLetters"]),
        ('passphrase = "made up of plain words"', ["made up of plain words"]),
        ('a = "made"; pwd = a + "-up-"', ["made", "-up-"]),
        ('DB_PASS = "madeup2abc"', ["madeup2abc"]),
        ('sort_key = "surnames"; pass_mode = "forwards"', []),
        ('x = "changeme"; password = x', []),
        ('a = "Made#Up42"\ncolour = a', []),
        ('a = "Made#Up42"\na = read()\npwd = a', []),
        ('if pwd == "Made#Up42": pass', []),
        ('pwd_file = "/etc/Made#Up42"', []),
        ('pwd = "<Your42Pwd>"\npwd = ${UNSET_42}\npwd = environ["PWD_42"]', []),
        ("The key: patience, and the pass: closed.", []),
    ],
)
def test_tracks_literals_assigned_to_sensitive_names(text, literals):
    assert _detected_secrets(text) == [("literal", literal) for literal in literals]


@pytest.mark.parametrize(
    "text",
    [
        'a = "Made#Up42"\n' + "a = a + a\npwd = a\n" * 10_000,
        'pwd += "x1"\n' * 20_000,
        "a=" * 100_000,
        "a:" * 100_000,
        "a=" * 100_000 + "(",
        'a = \\"' * 40_000,
        "=" + "a" * 200_000,
        "://a:" * 40_000,
    ],
    ids=range(8),
)
def test_scans_adversarial_input_in_linear_time(text):
    start_time = time.process_time()
    find_secrets(text)
    assert time.process_time() - start_time < 5


def test_documents_table_matches_reference_regexes(spark, data_dir):
    assign_pattern = r"(?ia)(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([\w+/.=-]+)"
    rules = [
        ("assign", assign_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    texts = dict(
        rows(read_corpus_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    result = secret_spans(spark, data_dir).collect()
    assert len(result) == len(texts) and any(row.spans for row in result)
    for row in result:
        for kind, pattern, min_length in rules:
            matches = re.finditer(pattern, texts[row.doc_id])
            expected = [
                f"{kind}:{m.start()}:{m.end()}"
                for m in matches
                if len(m[1]) >= min_length
            ]
            assert [
                span for span in row.spans.split(",") if span.startswith(kind)
            ] == expected
            assert row[f"n_{kind}"] == len(expected)


def test_reported_spans_and_digest_cover_full_matches(spark, tmp_path):
    cases = [
        ('😀 "API_Key" : "madeupvalue"', (1, 0, 0), "assign:3:26", ""),
        (f"secret={'ab12' * 8}", (1, 0, 1), "assign:0:39,hex:7:39", ""),
        ("my_token: AKIAMADEUP000000", (1, 1, 0), "assign:3:26,access:10:26", ""),
        (
            "token=madeupvalue\npwd='Made#Up42'",
            (1, 0, 0),
            "assign:0:17",
            ",literal:23:32",
        ),
        ("token=shorter", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    docs = documents(spark, enumerate(text for text, *_ in cases))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, secret_spans(spark, str(tmp_path)).collect())) == [
        (
            doc_id,
            *counts,
            sha256(pattern_spans.encode()).hexdigest(),
            pattern_spans + literal_spans,
        )
        for doc_id, (_, counts, pattern_spans, literal_spans) in enumerate(cases)
    ]


def test_redacts_overlapping_secrets_once(spark):
    docs = documents(spark, [(1, f"é token={'ab12' * 8}, x = 'Made#Up42'; pwd = x")])
    assert (
        redact_secrets(docs).first().text == "é token=<secret>, x = '<secret>'; pwd = x"
    )


def test_handles_edge_case_rows(spark):
    result = scan_secrets(make_edge_case_documents(spark, "secrets")).collect()
    assert_passed_through(result)
    assert [(row.doc_id, *s[:3]) for row in result for s in row.secrets] == [
        (9, "hex", 0, 30_000)
    ]
    redacted = redact_secrets(make_edge_case_documents(spark))
    assert rows(redacted, "doc_id", "text") == rows(
        [*EDGE_CASE_ROWS[:-1], (9, "<secret>")]
    )


def test_handles_empty_input(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
