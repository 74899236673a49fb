"""Results stay exact when one file holds a third of all lines and one word
a third of all tokens; checked against plain Python counts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lexitally.operators.ranking import most_frequent, top_k_per_group
from lexitally.plans.corpus import file_counts
from lexitally.plans.wordcount import FOLD_TOKEN, count_alpha


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(11)
    vocab = ["w" + "".join(chr(97 + int(d)) for d in str(i)) for i in range(300)]
    rows, line_id = [], 0
    for file_id in range(1, 31):
        n_lines = 600 if file_id == 1 else 40  # file 1 holds a third of the lines
        for _ in range(n_lines):
            line_id += 1
            words = ["hot"] * 3 + [rnd.choice(vocab) for _ in range(rnd.randint(0, 6))]
            rnd.shuffle(words)
            rows.append((line_id, file_id, " ".join(words)))
    df = spark.createDataFrame(rows, "line_id bigint, file_id bigint, line string").repartition(8)
    return df, rows


def test_counts_with_hot_file_and_word(skewed):
    df, rows = skewed
    expected = Counter(w for _, _, line in rows for w in line.split())
    got = {r.word: r.cnt for r in count_alpha(df, FOLD_TOKEN).collect()}
    assert got == dict(expected)
    per_file = Counter((f, w) for _, f, line in rows for w in line.split())
    got_files = {(r.file_id, r.word): r.cnt for r in file_counts(df).collect()}
    assert got_files == dict(per_file)


def test_per_group_rankings_with_hot_group(skewed, spark):
    df, rows = skewed
    counts = file_counts(df).where("word != 'hot'")
    per_file = {}
    for _, f, line in rows:
        for w in line.split():
            if w != "hot":
                per_file.setdefault(f, Counter())[w] += 1
    best = {r.file_id: (r.word, r.cnt) for r in most_frequent(counts, ["file_id"]).collect()}
    tops = {}
    for r in top_k_per_group(counts, ["file_id"], 5).collect():
        tops.setdefault(r.file_id, []).append((r.rank, r.word, r.cnt))
    for f, c in per_file.items():
        ordered = sorted(c.items(), key=lambda wc: (-wc[1], wc[0].encode()))
        assert best[f] == ordered[0]
        assert sorted(tops[f]) == [(i + 1, w, n) for i, (w, n) in enumerate(ordered[:5])]
