"""Tests for secret detection rules, inferred formats and redaction. All credentials are fake."""

import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql.functions import col

from shelfcast.llm import plans
from shelfcast.llm.automata import infer_automaton
from shelfcast.llm.secret_scan import fit_secret_scanner
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import create_df, to_sorted_rows

HEX_DIGITS = "0123456789abcdef"


def make_fake_secret(seed, prefix, alphabet, length):
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def make_shop_key(seed):
    return make_fake_secret(seed, "shop-", string.digits + "XYZ", 24)


def reference_rule_spans(text):
    assign_pattern = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assign_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


@pytest.fixture(scope="module")
def scanner(spark):
    rows = [(i, f"{prose(i, 2000)} api_key: {make_shop_key(i)}") for i in range(60)]
    known_secrets = [
        ("till", make_fake_secret(i, "TILL/", string.ascii_letters, 22))
        for i in range(200)
    ]
    credentials_df = create_df(
        spark,
        "kind string, value string",
        [*known_secrets, (None, "x"), ("till", None)],
    )
    return fit_secret_scanner(
        documents(spark, [*rows, rows[0], (None, None)]), credentials_df
    )


def test_state_merging_recovers_generating_automaton():
    rng = random.Random(0)
    automaton = infer_automaton(
        "k" + "ab" * int(rng.expovariate(0.4)) for _ in range(2000)
    )
    assert len(automaton.moves) == 3
    probabilities = [
        math.exp(automaton.log_likelihood("k" + "ab" * count)) for count in range(80)
    ]
    assert sum(probabilities) == pytest.approx(1) and probabilities[-1] > 0
    assert (
        automaton.log_likelihood("kaab") == automaton.log_likelihood("ka") == -math.inf
    )


@pytest.mark.parametrize("lead", ["🍞 use ", "🍞 KEY="])
def test_formats_detect_credentials_missed_by_rules(spark, scanner, lead):
    secrets = [
        make_shop_key(1000),
        make_fake_secret(1000, "TILL/", string.ascii_letters, 22),
        make_fake_secret(1000, "ghp_", string.ascii_letters + string.digits, 36),
    ]
    docs_df = documents(spark, enumerate(f"{lead}{secret}." for secret in secrets))
    actual = sorted(docs_df.select("doc_id", scanner.spans("text")).collect())
    assert actual == [
        (i, [("format", 6, 6 + len(secret))]) for i, secret in enumerate(secrets)
    ]


def test_detects_delimited_credentials_inside_longer_tokens(spark, scanner):
    secrets = [
        make_fake_secret(1000, "ghp_", string.ascii_letters + string.digits, 36),
        make_fake_secret(1000, "TILL/", string.ascii_letters, 22),
    ]
    templates = [
        "🍞 https://host/hook/{0}",
        "host.{0}.json",
        "/v1/{0}/send",
        "{0}=1",
        "a/{0}/b={0}",
    ]
    templates.append("a/" * 5000 + "{0}")
    docs_df = documents(
        spark,
        enumerate(
            template.format(secret) for template in templates for secret in secrets
        ),
    )
    expected = [template.format("[SECRET]") for template in templates for _ in secrets]
    assert to_sorted_rows(docs_df.select("doc_id", scanner.redact("text"))) == list(
        enumerate(expected)
    )


def test_short_tokens_are_classified_by_likelihood_ratio(spark):
    keys = [make_fake_secret(i, "K_", string.digits, 9) for i in range(201)]
    rows = [
        (i, f"{prose(i, 200)} {i % 10} token: {key}") for i, key in enumerate(keys[1:])
    ]
    short_key_scanner = fit_secret_scanner(documents(spark, rows))
    docs_df = documents(spark, [(1, f"use {keys[0]} on till 7")])
    assert to_sorted_rows(docs_df.select(short_key_scanner.redact("text"))) == [
        ("use [SECRET] on till 7",)
    ]


def test_benign_long_tokens_are_not_redacted(spark, scanner):
    tokens = "internationalization 1234567890123456 docs/getting_started.html 192.168.100.200/24"
    docs_df = documents(
        spark, enumerate([tokens, tokens.upper(), "=" * 40, *EDGE_CASE_TEXTS])
    )
    assert (
        docs_df.filter(~scanner.redact("text").eqNullSafe(col("text"))).collect() == []
    )


def test_overlapping_spans_merge_into_one_placeholder(spark, scanner):
    text = f'柚子 token = "{make_fake_secret(1, "v1.", HEX_DIGITS, 30)}_x" and {make_shop_key(1000)}, end'
    redacted_df = documents(spark, [(1, text)]).select(scanner.redact("text"))
    assert to_sorted_rows(redacted_df) == [
        ('柚子 token = "[SECRET]" and [SECRET], end',)
    ]


def test_assignment_span_includes_name_but_only_value_is_redacted(spark, scanner):
    docs_df = documents(spark, [(1, f'🍞 Token = "{"a" * 24}"')])
    actual = docs_df.select(scanner.spans("text"), scanner.redact("text")).first()
    assert tuple(actual) == (
        [("assign", 2, 35), ("hex", 11, 35)],
        '🍞 Token = "[SECRET]"',
    )


def test_secret_spans_plan_matches_reference_spans_and_digests(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "Token",
        "API_KEY",
        "apikey",
        "passwd",
        "ſecret",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "é",
        "🍞",
    ]
    fragments += ["AKIA", "Q7" * 4, "0a1b2c3d", "x", "secret=", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=400)) for _ in range(150)),
    ]
    texts += [
        "token=" + "a" * 24,
        "token=AKIA" + "B" * 16,
        "AKIA" + "B" * 15,
        "token=abcde",
    ]
    docs_df = documents(
        spark, enumerate(texts), "lang string, source string, n_chars bigint"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(plans.secret_spans(spark, str(tmp_path)).collect())
    for text, row in zip(texts, actual, strict=True):
        expected_spans = reference_rule_spans(text)
        serialized_spans = ",".join(expected_spans)
        assert row[1:4] == tuple(
            map(serialized_spans.count, ("assign", "access", "hex"))
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert re.findall(r"(?:assign|access|hex)[\d:]+", row.spans) == expected_spans
