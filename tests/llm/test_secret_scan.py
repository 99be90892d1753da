"""Tests for secret scanning against reference regular expressions. All credentials are fake."""

import random
import re
from hashlib import sha256

from seedline.llm import jobs
from seedline.llm.secret_scan import DETECTION_RULES, SECRET, find_secrets
from tests.comparing import assert_rows, assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, stored

FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET_KEY = "MadeUp0/" * 5
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
HIGH_CONFIDENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": ("AKIA[A-Z0-9]+", 20),
    "hex": ("[0-9a-f]+", 24),
}


def find_high_confidence_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[match.lastindex or 0]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_spans(text: str | None, reach: int) -> list[tuple]:
    """Return the expected spans by comparing every pair of rule matches."""
    text = text or ""
    boundaries = [match.start() for match in re.finditer(r"\n(?= *\n)", text)]
    matches = [
        (rule, match)
        for rule in DETECTION_RULES
        for match in re.finditer(rule.pattern, text, re.A)
    ]
    spans = []
    for rule, match in matches:
        is_short = bool(rule.least_value) and len(match[2]) < rule.least_value
        linked_roles = {
            other_rule.role
            for other_rule, other in matches
            if (rule.role == SECRET) != (other_rule.role == SECRET)
            and max(other.start() - match.end(), match.start() - other.end()) <= reach
            and all(
                (pos < match.start()) == (pos < other.start()) for pos in boundaries
            )
        }
        if linked_roles or (rule.strong and not is_short):
            spans.append(
                ("short_" * is_short + rule.name, *match.span(), sorted(linked_roles))
            )
    return sorted(spans, key=lambda span: span[1])


def test_job_finds_high_confidence_spans(spark, data_dir):
    expected = []
    for doc_id, text in stored(data_dir, "documents", "doc_id", "text"):
        spans = find_high_confidence_spans(text)
        counts = [
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_RULES
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    assert any(row[1] for row in expected)
    columns = "doc_id n_assign n_access n_hex base_sha256"
    assert_rows(jobs.secret_scan(spark, data_dir), columns, expected)


def test_low_confidence_matches_require_nearby_counterpart_in_same_scope(spark):
    cases = {
        FAKE_SECRET_KEY: [],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}": ["access", "random_key"],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY}\n[other]\n{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY}{' ' * 300}{FAKE_SECRET_KEY}": ["access", "random_key"],
        f"{FAKE_ACCESS_KEY}{' ' * 301}{FAKE_SECRET_KEY}": ["access"],
        "user=nobody host=db.example": [],
        "user=nobody host=db.example password=x1": ["account", "host", "short_assign"],
        "postgres://nobody:madeup@db.example/x": ["url", "url_login"],
        "token:token:abcdef": [],
    }
    result_df = find_secrets(documents(spark, enumerate(cases)))
    assert_rows(result_df, "doc_id findings.kind", enumerate(cases.values()))


def test_random_texts_and_edge_case_rows_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        FAKE_SECRET_KEY,
        "0a" * 12,
        "0a" * 11,
        "TOKEN",
        "api_key'",
        " = ",
        ":",
    ]
    fragments += [
        "toKen=abcdef",
        "user=nobody",
        "pwd:x",
        "https://a.example",
        "192.0.2.1:80",
        "😀é",
    ]
    fragments += ["\n", "\n\n", " ", " ", " " * 15]
    rows = [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(150)
    ] + EDGE_CASE_ROWS
    rows.append((200, f"{FAKE_ACCESS_KEY} pwd=x " * 300))
    actual = find_secrets(documents(spark, rows), reach=20).collect()
    spans = [
        (n, [(f.kind, f.start, f.end, f.linked_to) for f in findings])
        for n, findings in actual
    ]
    assert_same_rows(spans, [(n, brute_force_spans(text, 20)) for n, text in rows])
    high_confidence_spans = [
        (n, [(f.kind, f.start, f.end) for f in findings if f.strong])
        for n, findings in actual
    ]
    assert_same_rows(
        high_confidence_spans,
        [(n, find_high_confidence_spans(text)) for n, text in rows],
    )


def test_empty_input(spark):
    assert find_secrets(documents(spark, [])).count() == 0
