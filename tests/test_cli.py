"""The command line runs a job from text files to a new output folder."""

from __future__ import annotations

import os

import pytest

from lexitally import cli


def _lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            out += open(os.path.join(folder, name), encoding="utf-8").read().splitlines()
    return out


@pytest.fixture()
def inputs(tmp_path):
    (tmp_path / "a.txt").write_text("The cat and the Hat.\nA cat, a hat!\n", encoding="utf-8")
    (tmp_path / "stop.txt").write_text("a\nthe\nand\n", encoding="utf-8")
    return tmp_path


def test_stop_words_job(spark, inputs):
    out = str(inputs / "out")
    status = cli.main(["wordcount_stop_words", str(inputs / "a.txt"), "--output", out,
                       "--stop-words", str(inputs / "stop.txt")])
    assert status == 0
    assert _lines(out) == ["cat\t2", "hat\t2"]


def test_quoted_format_and_most_used(spark, inputs):
    out = str(inputs / "out")
    assert cli.main(["most_used_word", str(inputs / "a.txt"), "--output", out]) == 0
    assert _lines(out) == ['"a"\t2']


def test_existing_output_fails(spark, inputs):
    out = inputs / "out"
    out.mkdir()
    assert cli.main(["wordcount_cased", str(inputs / "a.txt"), "--output", str(out)]) == 1
    assert os.listdir(out) == []


def test_missing_input_fails(spark, inputs):
    assert cli.main(["wordcount_cased", str(inputs / "missing.txt"),
                     "--output", str(inputs / "out")]) == 1


def test_option_for_another_job_is_refused(inputs):
    with pytest.raises(SystemExit):
        cli.parse_args(["wordcount_cased", "x", "--output", "y", "--stop-words", "s"])


def test_tables_input_matches_the_job(spark, data_dir, tmp_path):
    from lexitally.plans.wordcount import wordcount_stop_words

    folder = f"{data_dir}/sf0.001"
    out = str(tmp_path / "out")
    assert cli.main(["wordcount_stop_words", "--tables", folder, "--stop-list", "extended",
                     "--output", out]) == 0
    lines = _lines(out)
    expected = {r.word: r.cnt for r in wordcount_stop_words(spark, folder).collect()}
    assert len(lines) == len(expected)
    words = [line.rsplit("\t", 1)[0] for line in lines]
    assert words == sorted(words, key=lambda w: w.encode())
    assert {w: int(line.rsplit("\t", 1)[1]) for w, line in zip(words, lines)} == expected


def test_unknown_corpus_fails_and_writes_nothing(spark, data_dir, tmp_path):
    out = tmp_path / "out"
    assert cli.main(["wordcount_cased", "--tables", f"{data_dir}/sf0.001", "--corpus", "no such corpus",
                     "--output", str(out)]) == 1
    assert not out.exists()


def test_tables_and_paths_are_exclusive():
    with pytest.raises(SystemExit):
        cli.parse_args(["wordcount_cased", "x", "--tables", "t", "--output", "y"])
    with pytest.raises(SystemExit):
        cli.parse_args(["wordcount_cased", "--corpus", "poetry", "x", "--output", "y"])
