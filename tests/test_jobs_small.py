"""The word-count jobs on a small corpus of two text files and on the
behaviour cases of each operator."""

from __future__ import annotations

import bz2
import gzip
import os

import pytest
from pyspark.errors import AnalysisException

from conftest import as_dict, lines_df
from lexitally.operators.counting import merge_counts
from lexitally.operators.ranking import most_frequent
from lexitally.plans.wordcount import (
    CASED,
    FOLD_LINE,
    FOLD_TOKEN,
    count_alpha,
    count_boundary,
    count_fold_line,
    most_used,
)
from lexitally.sinks.text import write_counts
from lexitally.sources.stop_words import read_stop_file
from lexitally.sources.text import read_text_files

# Two small text files; the second has a blank line and no final newline.
FILES = {"a.txt": "The cat and the Hat.\nA cat, a hat!\n",
         "b.txt": "THE end is 2 near\n\nthe cat's end"}
# The sample stop list: eight words and two punctuation marks.
STOP = ["a", "an", "and", "but", "is", "or", "the", "to", ".", ","]

EXPECTED = {
    "boundary": {"!": 1, "'": 1, ",": 1, ".": 1, "2": 1, "A": 1, "Hat": 1, "THE": 1, "The": 1,
                 "a": 1, "and": 1, "cat": 3, "end": 2, "hat": 1, "is": 1, "near": 1, "s": 1,
                 "the": 2},
    "fold_line": {"a": 2, "and": 1, "cat": 3, "end": 2, "hat": 2, "is": 1, "near": 1, "s": 1,
                  "the": 4},
    "stop_words": {"cat": 3, "end": 2, "hat": 2, "near": 1, "s": 1},
    "stop_words_cased": {"A": 1, "Hat": 1, "THE": 1, "The": 1, "cat": 3, "end": 2, "hat": 1,
                         "near": 1, "s": 1},
    "cased": {"A": 1, "Hat": 1, "THE": 1, "The": 1, "a": 1, "and": 1, "cat": 3, "end": 2,
              "hat": 1, "is": 1, "near": 1, "s": 1, "the": 2},
    "fold_token": {"a": 2, "and": 1, "cat": 3, "end": 2, "hat": 2, "is": 1, "near": 1, "s": 1,
                   "the": 4},
}


@pytest.fixture()
def corpus(spark, tmp_path):
    paths = []
    for name, text in FILES.items():
        path = tmp_path / name
        path.write_text(text, encoding="utf-8")
        paths.append(str(path))
    return read_text_files(spark, paths)


@pytest.fixture()
def stop_words(spark, tmp_path):
    path = tmp_path / "stop_words.txt"
    path.write_text("\n".join(STOP) + "\n", encoding="utf-8")
    return read_stop_file(spark, str(path))


def test_small_corpus_jobs(corpus, stop_words):
    assert as_dict(count_boundary(corpus)) == EXPECTED["boundary"]
    assert as_dict(count_fold_line(corpus)) == EXPECTED["fold_line"]
    assert as_dict(count_fold_line(corpus, stop_words=stop_words)) == EXPECTED["stop_words"]
    assert as_dict(count_fold_line(corpus, case_sensitive=True,
                                   stop_words=stop_words)) == EXPECTED["stop_words_cased"]
    assert as_dict(count_alpha(corpus, CASED)) == EXPECTED["cased"]
    assert as_dict(count_alpha(corpus, FOLD_TOKEN)) == EXPECTED["fold_token"]
    assert [tuple(r) for r in most_used(corpus).collect()] == [("the", 4)]


def test_compressed_files_are_decoded_by_suffix(spark, tmp_path):
    text = FILES["a.txt"].encode()
    (tmp_path / "a.txt.gz").write_bytes(gzip.compress(text))
    (tmp_path / "a.txt.bz2").write_bytes(bz2.compress(text))
    lines = read_text_files(spark, [str(tmp_path / "a.txt.gz"), str(tmp_path / "a.txt.bz2")])
    counts = as_dict(count_alpha(lines, FOLD_TOKEN))
    assert counts == {"the": 4, "cat": 4, "and": 2, "hat": 4, "a": 4}


def test_repeated_input_doubles_counts(spark, tmp_path):
    path = tmp_path / "a.txt"
    path.write_text(FILES["a.txt"], encoding="utf-8")
    once = as_dict(count_alpha(read_text_files(spark, str(path)), FOLD_TOKEN))
    twice = as_dict(count_alpha(read_text_files(spark, [str(path), str(path)]), FOLD_TOKEN))
    assert twice == {w: 2 * c for w, c in once.items()}


def test_tie_goes_to_smallest_word(spark):
    assert [tuple(r) for r in most_used(lines_df(spark, ["b a b a"])).collect()] == [("a", 2)]


@pytest.mark.parametrize("texts", [[], ["123 !!!"], [None]])
def test_no_tokens_give_no_rows(spark, texts):
    lines = lines_df(spark, texts) if texts else spark.createDataFrame(
        [], "line_id bigint, file_id bigint, line string")
    for case in (FOLD_LINE, CASED, FOLD_TOKEN):
        assert count_alpha(lines, case).count() == 0
    assert most_used(lines).count() == 0


def test_stop_entries_are_verbatim(spark):
    stops = spark.createDataFrame([("The",), ("cat ",), ("c.t",)], "word string")
    got = as_dict(count_fold_line(lines_df(spark, ["The cat"]), stop_words=stops))
    assert got == {"cat": 1, "the": 1}


def test_repeated_and_null_stop_entries(spark):
    stops = spark.createDataFrame([("a",), ("a",), (None,)], "word string")
    got = as_dict(count_fold_line(lines_df(spark, ["a a a b", None]), stop_words=stops))
    assert got == {"b": 1}


def test_missing_stop_file_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_stop_file(spark, str(tmp_path / "no_such_file.txt")).count()


def test_large_counts_do_not_wrap(spark):
    parts = spark.createDataFrame([("x", 2147483647), ("x", 1)], "word string, cnt int")
    assert as_dict(merge_counts(parts)) == {"x": 2147483648}


def test_merge_of_shards_equals_count_of_union(spark):
    texts = ["a b c", "b c", "c", "A c"]
    whole = as_dict(count_alpha(lines_df(spark, texts), FOLD_TOKEN))
    shards = [count_alpha(lines_df(spark, texts[:2]), FOLD_TOKEN),
              count_alpha(lines_df(spark, texts[2:]), FOLD_TOKEN)]
    assert as_dict(merge_counts(shards)) == whole


def test_most_frequent_per_group(spark):
    counts = spark.createDataFrame(
        [(1, "b", 2), (1, "a", 2), (1, "c", 1), (2, "z", 5), (3, "q", 1)],
        "g int, word string, cnt bigint")
    got = sorted(tuple(r) for r in most_frequent(counts, ["g"]).collect())
    assert got == [(1, "a", 2), (2, "z", 5), (3, "q", 1)]


def _read_lines(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    data = b"".join(open(os.path.join(folder, f), "rb").read() for f in parts)
    return data


def test_sink_bytes(spark, scratch):
    counts = spark.createDataFrame([("cat", 3)], "word string, cnt bigint")
    write_counts(counts, f"{scratch}/tsv", "tsv")
    write_counts(counts, f"{scratch}/json", "json_tsv")
    assert _read_lines(f"{scratch}/tsv") == b"cat\t3\n"
    assert _read_lines(f"{scratch}/json") == b'"cat"\t3\n'


def test_tab_in_token_reads_back(spark, scratch):
    counts = count_boundary(lines_df(spark, ["a,\t;b"]))
    write_counts(counts, f"{scratch}/out", "tsv")
    back = {}
    for line in _read_lines(f"{scratch}/out").decode().splitlines():
        word, cnt = line.rsplit("\t", 1)
        back[word] = int(cnt)
    assert back == {"a": 1, ",\t;": 1, "b": 1}


def test_output_in_word_byte_order(spark, scratch):
    words = ["b", "Z", "a", "\u00e9", "ab", "A", "_"]
    counts = spark.createDataFrame([(w, 1) for w in words], "word string, cnt bigint")
    write_counts(counts.repartition(4), f"{scratch}/out", "tsv")
    got = [line.rsplit("\t", 1)[0] for line in _read_lines(f"{scratch}/out").decode().splitlines()]
    assert got == sorted(words, key=lambda w: w.encode("utf-8"))


def test_existing_output_is_an_error_and_untouched(spark, scratch):
    folder = os.path.join(scratch, "out")
    os.makedirs(folder)
    with open(os.path.join(folder, "keep.txt"), "w") as handle:
        handle.write("old")
    counts = spark.createDataFrame([("cat", 3)], "word string, cnt bigint")
    with pytest.raises(AnalysisException):
        write_counts(counts, folder, "tsv")
    assert os.listdir(folder) == ["keep.txt"]
