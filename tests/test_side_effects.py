"""Side effects that jobs promise: refusing unknown stop lists, setting
malformed count lines aside, and writing merged counts in word order."""

from __future__ import annotations

import os

import pytest

from lexitally.plans.count_files import merge_count_files, merge_count_files_to
from lexitally.plans.wordcount import wordcount_stop_words
from lexitally.sources.stop_words import UnknownStopList, load_stop_words


def test_unknown_stop_list_is_an_error(spark, data_dir):
    with pytest.raises(UnknownStopList):
        load_stop_words(spark, f"{data_dir}/sf0.001", ["no_such_list"])
    with pytest.raises(UnknownStopList):
        wordcount_stop_words(spark, f"{data_dir}/sf0.001", stop_list="no_such_list")


def test_known_lists_load(spark, data_dir):
    rows = load_stop_words(spark, f"{data_dir}/sf0.001", ["core"]).collect()
    assert rows and {r.list_name for r in rows} == {"core"}


def test_merge_count_files_writes_and_quarantines(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    out, bad = f"{scratch}/merged", f"{scratch}/quarantine"
    merge_count_files_to(spark, folder, out, bad)
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), "rb") as handle:
                lines += handle.read().split(b"\n")[:-1]
    words = [line.rsplit(b"\t", 1)[0] for line in lines]
    assert words == sorted(words)
    expected = {r.word: r.cnt for r in merge_count_files(spark, folder).collect()}
    assert {w.decode(): int(line.rsplit(b"\t", 1)[1]) for w, line in zip(words, lines)} == expected
    quarantined = spark.read.parquet(bad)
    assert quarantined.count() > 0
    assert set(quarantined.columns) == {"line_id", "path", "format", "line"}
