"""Tokenizer, case-folding, stripping and quoting expressions on edge cases."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexitally.functions.text import (
    alpha_tokens,
    boundary_tokens,
    fold_line,
    fold_token,
    json_quote,
    strip_white_space,
    token_class,
)
from lexitally.sinks.text import render_counts
from lexitally.sources.count_files import parse_count_lines

# Texts with their expected boundary and letter tokens.
CASES = [
    ("Hello, world!", ["Hello", ",", "world", "!"], ["Hello", "world"]),
    ("don't re-use x_1 3.14", ["don", "'", "t", "re", "-", "use", "x_1", "3", ".", "14"],
     ["don", "t", "re", "use", "x"]),
    ("a , . b", ["a", ", .", "b"], ["a", "b"]),
    ("end. ", ["end", ". "], ["end"]),
    ("  (x)", ["  (", "x", ")"], ["x"]),
    ("   ", ["   "], []),
    ("", [], []),
    ("---", ["---"], []),
    ("a,\t;b", ["a", ",\t;", "b"], ["a", "b"]),
    ("a.\r\n-b\rc", ["a", ".", "-", "b", "c"], ["a", "b", "c"]),
    ("caf\u00e9 na\u00efve", ["caf\u00e9", "na\u00efve"], ["caf", "na", "ve"]),
    ("e\u0301a", ["e\u0301a"], ["e", "a"]),
    ("a\u00a0b", ["a", "\u00a0", "b"], ["a", "b"]),
    ("x\x0b\x0cy", ["x", "y"], ["x", "y"]),
]


@pytest.fixture(scope="module")
def tokenized(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES], "line string")
    rows = df.select("line", boundary_tokens("line").alias("b"),
                     alpha_tokens("line").alias("a")).collect()
    return {r.line: (r.b, r.a) for r in rows}


@pytest.mark.parametrize("text,boundary,alpha", CASES)
def test_tokens(tokenized, text, boundary, alpha):
    got_boundary, got_alpha = tokenized[text]
    assert got_boundary == boundary
    assert got_alpha == alpha


def test_null_line_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "line string")
    row = df.select(F.explode_outer(boundary_tokens("line")).alias("b")).collect()
    assert row[0].b is None
    assert df.select(F.explode(alpha_tokens("line"))).count() == 0


def test_fold_order(spark):
    df = spark.createDataFrame([("\u212aelvin \u0130zmir",)], "line string")
    row = df.select(alpha_tokens(fold_line("line")).alias("line_first"),
                    F.transform(alpha_tokens("line"), fold_token).alias("token_first")).first()
    assert row.line_first == ["kelvin", "i", "zmir"]
    assert row.token_first == ["elvin", "zmir"]


def test_case_sensitive_line_is_unchanged(spark):
    df = spark.createDataFrame([("The Cat",)], "line string")
    assert df.select(fold_line("line", case_sensitive=True).alias("x")).first().x == "The Cat"


def test_strip(spark):
    df = spark.createDataFrame([("\t a b \u00a0",), ("\u3000\u2028x\u205f",), ("  ",), (None,)],
                               "line string")
    got = [r.s for r in df.select(strip_white_space("line").alias("s")).collect()]
    assert got == ["a b", "x", "", None]


@pytest.mark.parametrize("token,cls", [
    ("caf\u00e9", "word"), ("x_1", "word"), ("42", "number"), ("\u0663", "number"),
    ("   ", "space"), ("\t\u00a0", "space"), (", .", "other"), ("_", "other")])
def test_token_class(spark, token, cls):
    df = spark.createDataFrame([(token,)], "t string")
    assert df.select(token_class("t").alias("c")).first().c == cls


def _quoted(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "w string")
    return [r.q for r in df.select(json_quote("w").alias("q")).collect()]


def test_json_quote_fixed(spark):
    words = ["cat", 'say "hi"', "back\\slash", "tab\there", "\b\f\n\r", "\x01\x1f\x7f",
             "na\u00efve", "\U0001f600", "", "e\u0301\u0301"]
    assert _quoted(spark, words) == [json.dumps(w) for w in words]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_json_quote_matches_python(spark, words):
    assert _quoted(spark, words) == [json.dumps(w) for w in words]


def test_very_long_runs_need_no_stack(spark):
    long_run = "a_" * 100_000
    row = spark.createDataFrame([(long_run,)], "line string").select(boundary_tokens("line").alias("t")).first()
    assert row.t == [long_run]


def test_long_word_survives_writing_and_reading(spark):
    word = "w" * 100_000
    counts = spark.createDataFrame([(word, 3)], "word string, cnt bigint")
    lines = render_counts(counts, "json_tsv").selectExpr("1L AS line_id", "'p' AS path", "'json_tsv' AS format", "line")
    assert parse_count_lines(lines).select("word", "cnt", "malformed").first() == (word, 3, False)
