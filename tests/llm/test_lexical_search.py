"""Ranked search equals scoring every document for every query in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from lexitally.llm.search import benchmark_matches, best_matches
from lexitally.llm.workspace import Workspace

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWERED = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return TERM.findall((text or "").translate(LOWERED))


def plain_search(documents, queries, k):
    counts = [(doc_id, Counter(words(text))) for doc_id, text in documents if words(text)]
    n, total = len(counts), sum(c.total() for _, c in counts)
    found = Counter(term for _, c in counts for term in c)
    result = set()
    for item_id, text in queries:
        ranked = []
        for doc_id, c in counts:
            m = 100 - 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * found[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(words(text)) if c[t])
            ranked.append((-score, doc_id))
        result |= {(item_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(ranked)[:k], 1) if s < 0}
    return result


def search(spark, documents, queries, k):
    got = best_matches(spark.createDataFrame(documents, "doc_id bigint, text string"),
                       spark.createDataFrame(queries, "item_id bigint, text string"), Workspace(spark, "test"), k)
    assert got.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    return {tuple(r) for r in got.collect()}


def test_random_texts_with_frequent_terms_and_ties(spark):
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(120)]
    usual = [1 / (i + 1) for i in range(120)]
    documents = [(i, " ".join(pick.choices(vocabulary, usual, k=pick.choice([1, 5, 5, 40, 300])))) for i in range(600)]
    documents += [(1000 + i, documents[i][1]) for i in range(100)]
    queries = [(i, " ".join(pick.choices(vocabulary, k=pick.choice([1, 4, 30])))) for i in range(40)]
    for k in (1, 7, 50):
        assert search(spark, documents, queries, k) == plain_search(documents, queries, k)


def test_terms_and_odd_rows(spark):
    documents = [(1, "Été! ÉTÉ, x_1 1a"), (2, None), (3, ""), (4, " .,- \x7f"), (5, "\U0001f600 x 1A"), (6, "x " * 30_000), (7, "zebra")]
    queries = [(1, "été"), (2, "X 1a"), (3, None), (4, "ÉTÉ \U0001f600"), (5, "missing"), (6, "...")]
    assert search(spark, documents, queries, 3) == plain_search(documents, queries, 3)
    assert {(1, 2)} <= {(i, r) for i, r, *_ in search(spark, [(1, "a b"), (1, "a b"), (2, "c")], [(1, "a")], 5)}
    assert not search(spark, [(None, "a"), (2, "b")], [(None, "b"), (1, "a")], 5)
    assert not search(spark, [], [(1, "a")], 5)
    assert not search(spark, documents, [], 5)


def test_benchmark_items(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    tables = [[tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(key, "text").collect()]
              for t, key in (("documents", "doc_id"), ("benchmark", "item_id"))]
    assert {tuple(r) for r in benchmark_matches(spark, folder).collect()} == plain_search(*tables, 50)
