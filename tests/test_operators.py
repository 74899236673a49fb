"""Positions, duplicate detection, approximate jobs and count-line parsing,
each checked against a brute-force computation in plain Python."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from lexitally.operators.positions import global_positions, positions_in_group
from lexitally.plans.corpus import approx_vocabulary_size, vocabulary_per_corpus
from lexitally.plans.profile import duplicate_groups
from lexitally.plans.wordcount import sink_counts_json_tsv, wordcount_boundary
from lexitally.sources.count_files import parse_count_lines


def test_global_positions_brute_force(spark):
    rnd = random.Random(7)
    words = list({"".join(rnd.choice("abcXYZ\u00e9_") for _ in range(rnd.randint(1, 6)))
                  for _ in range(3000)})
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(5)
    got = {r.word: r.pos for r in global_positions(df, [F.col("word").asc()], "pos", 7).collect()}
    expected = {w: i + 1 for i, w in enumerate(sorted(words, key=lambda w: w.encode()))}
    assert got == expected


def test_positions_in_a_hot_group(spark):
    # One group much larger than a block, with gaps in the order column.
    rnd = random.Random(3)
    rows = []
    for group, size in ((1, 5000), (2, 3), (3, 1)):
        numbers = sorted(rnd.sample(range(10 * size + 10), size))
        rows += [(group, n) for n in numbers]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "g bigint, n bigint")
    got = positions_in_group(df, ["g"], "n", block_bits=6).collect()
    expected = {}
    for group in (1, 2, 3):
        numbers = sorted(n for g, n in rows if g == group)
        expected.update({(group, n): i + 1 for i, n in enumerate(numbers)})
    assert {(r.g, r.n): r.pos for r in got} == expected


def test_duplicate_groups_brute_force(spark):
    # Made-up files: copies with other line numbers, NULL lines, a prefix and a reorder.
    files = {
        10: [(1, "a"), (2, None), (3, "b")],
        11: [(5, "a"), (9, None), (20, "b")],
        12: [(1, "a"), (2, None)],
        13: [(1, "b"), (2, None), (3, "a")],
        14: [(1, "a"), (2, ""), (3, "b")],
        15: [(7, "a"), (8, None), (9, "b")],
        16: [(1, "x")],
        17: [(1, "x")],
    }
    rows = [(fid, no, line) for fid, lines in files.items() for no, line in lines]
    df = spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string")
    got = {(r.file_id, r.group_id, r.n_files) for r in duplicate_groups(df).collect()}
    content = {fid: tuple(line for _, line in sorted(lines)) for fid, lines in files.items()}
    expected = set()
    for fid, body in content.items():
        same = [f for f, b in content.items() if b == body]
        if len(same) > 1:
            expected.add((fid, min(same), len(same)))
    assert got == expected


def test_approx_vocabulary_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {r.corpus: r.n_words for r in vocabulary_per_corpus(spark, folder).collect()
             if r.n_words > 0}
    approx = {r.corpus: r.n_words for r in approx_vocabulary_size(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n


def test_json_sink_lines_decode_back(spark, data_dir):
    folder = f"{data_dir}/odd"
    counts = {r.word: r.cnt for r in wordcount_boundary(spark, folder).collect()}
    lines = sink_counts_json_tsv(spark, folder).collect()
    assert len(lines) == len(counts)
    for r in lines:
        literal, cnt = r.line.rsplit("\t", 1)
        assert r.line.isascii()
        assert literal == json.dumps(r.word)
        assert json.loads(literal) == r.word and int(cnt) == counts[r.word]


# Made-up count output lines, one per malformation.
PARSE_CASES = [
    ("tsv", "cat\t3", "cat", 3),
    ("tsv", "\ufeffcat\t3", "cat", 3),
    ("tsv", "a\tb\t7", "a\tb", 7),
    ("tsv", " cat \t007", " cat ", 7),
    ("tsv", "cat 3", None, None),
    ("tsv", "cat\t", None, None),
    ("tsv", "cat\t3\r", None, None),
    ("tsv", "cat\t3\n", None, None),
    ("tsv", "cat\t-3", None, None),
    ("tsv", "cat\t3.0", None, None),
    ("tsv", "cat\t 3", None, None),
    ("tsv", "cat\t9223372036854775807", "cat", 9223372036854775807),
    ("tsv", "cat\t9223372036854775808", None, None),
    ("tsv", "\t3", None, None),
    ("tsv", "", None, None),
    ("json_tsv", '"cat"\t3', "cat", 3),
    ("json_tsv", '"na\\u00efve"\t2', "na\u00efve", 2),
    ("json_tsv", '"a\\tb\\"c\\\\"\t1', 'a\tb"c\\', 1),
    ("json_tsv", '"cat\t3', None, None),
    ("json_tsv", 'cat\t3', None, None),
    ("json_tsv", '"ca"t"\t3', None, None),
    ("json_tsv", '"c\\x"\t3', None, None),
    ("json_tsv", '""\t3', None, None),
    ("json_tsv", '"cat" \t3', None, None),
]


def test_parse_count_lines(spark):
    rows = [(i, "/out/part-0", fmt, line) for i, (fmt, line, _, _) in enumerate(PARSE_CASES)]
    df = spark.createDataFrame(rows, "line_id bigint, path string, format string, line string")
    got = {r.line_id: (r.word, r.cnt, r.malformed) for r in parse_count_lines(df).collect()}
    for i, (_, line, word, cnt) in enumerate(PARSE_CASES):
        assert got[i] == (word, cnt, word is None), line
