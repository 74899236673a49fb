"""Physical plans have the intended shape, and results satisfy the
relations that hold between the jobs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from conftest import as_dict, lines_df
from lexitally.plans import corpus, profile, wordcount
from lexitally.plans.wordcount import CASED, FOLD_LINE, FOLD_TOKEN, count_alpha, count_boundary


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE_JOBS = [wordcount.wordcount_boundary, wordcount.wordcount_fold_line,
             wordcount.wordcount_stop_words, wordcount.wordcount_cased,
             wordcount.wordcount_fold_token, wordcount.most_used_word,
             corpus.wordcount_per_corpus, profile.document_frequency,
             profile.token_class_counts, profile.duplicate_files]


@pytest.mark.parametrize("job", CORE_JOBS, ids=[j.__name__ for j in CORE_JOBS])
def test_no_python_in_plans(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_counting_combines_before_the_shuffle(spark, data_dir):
    plan = plan_of(wordcount.wordcount_fold_token(spark, f"{data_dir}/sf0.001"))
    assert "partial_count" in plan


def test_stop_words_are_broadcast(spark, data_dir):
    df = wordcount.wordcount_stop_words(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "LeftAnti" in plan


def test_most_used_is_a_bounded_sort(spark, data_dir):
    plan = plan_of(wordcount.most_used_word(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_top_per_group_limits_before_the_shuffle(spark, data_dir):
    df = corpus.top_words_per_corpus(spark, f"{data_dir}/sf0.001")
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString() or \
        "WindowGroupLimit" in plan_of(df)


def test_corpus_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(corpus.scan_text_lines(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(corpus), EqualTo(corpus,poetry)" in plan


def test_projection_is_pruned(spark, data_dir):
    plan = plan_of(wordcount.wordcount_cased(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan or \
        "ReadSchema: struct<line:string>" in plan


# ---------------------------------------------------------------- relations

TEXTS = ["The cat and the Hat.", "A cat, a hat!", None, "", "\u212aelvin \u0130zmir  x_1 3.14",
         "na\u00efve caf\u00e9 r\u00e9sum\u00e9 -- ' \" \t end.", "THE end is 2 near", "the cat's end"]


@pytest.fixture(scope="module")
def lines(spark):
    return lines_df(spark, TEXTS * 3)


def test_counts_sum_to_tokens(lines):
    n_alpha = lines.select(F.sum(F.size(F.regexp_extract_all("line", F.lit("[a-zA-Z]+"), 0))
                                 .cast("bigint"))).first()[0]
    for case in (CASED, FOLD_TOKEN):
        assert count_alpha(lines, case).agg(F.sum("cnt")).first()[0] == n_alpha


def test_case_sensitive_line_fold_equals_cased(lines):
    assert as_dict(wordcount.count_fold_line(lines, case_sensitive=True)) == \
        as_dict(count_alpha(lines, CASED))


def test_fold_token_is_lowercased_cased(lines):
    folded = {}
    for word, cnt in as_dict(count_alpha(lines, CASED)).items():
        folded[word.lower()] = folded.get(word.lower(), 0) + cnt
    assert as_dict(count_alpha(lines, FOLD_TOKEN)) == folded


def test_repartitioning_changes_nothing(lines):
    assert as_dict(count_boundary(lines.repartition(5))) == as_dict(count_boundary(lines))
    assert as_dict(count_alpha(lines.repartition(3), FOLD_LINE)) == \
        as_dict(count_alpha(lines, FOLD_LINE))


def test_stop_words_remove_only_their_rows(spark, lines):
    stops = spark.createDataFrame([("the",), ("cat",), ("Hat",)], "word string")
    full = as_dict(wordcount.count_fold_line(lines))
    without = as_dict(wordcount.count_fold_line(lines, stop_words=stops))
    assert without == {w: c for w, c in full.items() if w not in {"the", "cat", "Hat"}}


def test_most_used_is_the_maximum(lines):
    counts = as_dict(count_alpha(lines, FOLD_TOKEN))
    best = max(counts.items(), key=lambda wc: (wc[1], [-b for b in wc[0].encode()]))
    top = wordcount.most_used(lines).first()
    assert (top.word, top.cnt) == (min(w for w, c in counts.items() if c == best[1]), best[1])


def formatted_plan(df) -> str:
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_corpus_counts_never_shuffle_lines_by_file(spark, data_dir):
    plan = plan_of(corpus.wordcount_per_corpus(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    # Only counts per file and word move; no exchange is keyed by the file alone.
    assert not re.search(r"hashpartitioning\(file_id#\d+L, \d+\)", plan)


def test_duplicate_detection_moves_no_text(spark, data_dir):
    plan = formatted_plan(profile.duplicate_files(spark, f"{data_dir}/sf0.001"))
    sections = plan.split("\n\n")
    exchanges = [s for s in sections if s.lstrip().startswith("(") and " Exchange" in s.split("\n")[0]]
    assert exchanges
    for section in exchanges:
        inputs = [line for line in section.split("\n") if line.startswith("Input")]
        assert inputs and not any("line#" in line for line in inputs)
