"""Vector search against brute force, and source mixing against its rules."""

from __future__ import annotations

import numpy as np
import pytest

from lexitally.llm.lines import drop_repeated_lines
from lexitally.llm.quality import keep_good
from lexitally.llm.sampling import mix_sources, source_targets, take_mix
from lexitally.llm.vectors import nearest_vectors
from lexitally.llm.workspace import Workspace


def test_nearest_vectors(spark):
    pick = np.random.default_rng(1)
    vectors = pick.normal(size=(3_000, 16)).astype(np.float32)
    vectors[100:900] = vectors[100]  # a large group of equal vectors
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(3_000, None, "x"), (3_001, [0.0] * 16, "x"), (3_002, [float("nan")] + [1.0] * 15, "x"), (None, [1.0] * 16, "x")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score string")
    found: dict[int, list] = {}
    for r in nearest_vectors(table, table.where("vec_id % 50 = 0"), Workspace(spark, "test")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3_000, 50))
    hits = 0
    exact = vectors.astype(np.float64)
    for query, neighbours in found.items():
        scores = np.einsum("j,kj->k", exact[query], exact)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(scores)), -scores))[:20]
        hits += len(set(best) & {n for n, _ in neighbours})
        assert neighbours == sorted(neighbours, key=lambda x: (-x[1], x[0]))
        assert all(score == pytest.approx(scores[n], abs=1e-12) for n, score in neighbours)
    assert hits / (20 * len(found)) >= 0.9


def test_targets():
    assert source_targets({"a": 100, "b": 100, None: 100}) == {"a": 200, "b": pytest.approx(500 / 3), None: pytest.approx(250 / 3)}
    assert source_targets({}) == {} and source_targets({"a": 0}) == {"a": 0}


def test_mix(spark):
    rows = [(i, "word " * (i % 50), ["a", "b", None][i % 3], 0, "k") for i in range(900)]
    table = spark.createDataFrame([*rows, (900, None, "a", 0, "k")], "doc_id bigint, text string, source string, before int, key string")
    one, two = ({r.doc_id: r for r in mix_sources(table, Workspace(spark, "test")).collect()} for _ in "ab")
    assert one == two and len(one) == 901
    for source in ("a", "b", None):
        mine = [r for r in one.values() if r.source == source]
        assert sum(r.size for r in mine) == mine[0].source_size
        assert abs(sum(r.size * r.passes for r in mine) - mine[0].target) <= 50
        assert max(r.passes for r in mine) <= 2
    assert mix_sources(table.limit(0), Workspace(spark, "test")).count() == 0


def test_pipeline_stages_leave_extra_columns_alone(spark, scratch):
    extra = ["_gone", "n_removed", "_passes", "_pass", "_text", "score", "_range", "before"]
    text = "Some plain words that a person could well have written here today."
    rows = [(i, f"{text} {i}", "a", *(10 * i + j for j in range(len(extra)))) for i in range(4)]
    documents = spark.createDataFrame(
        rows, "doc_id bigint, text string, source string, " + ", ".join(f"{c} bigint" for c in extra))
    spark.createDataFrame([(0, 1, 0), (1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    for stage in (lambda d: keep_good(spark, d, scratch), lambda d: drop_repeated_lines(spark, d),
                  lambda d: take_mix(spark, d)):
        left = stage(documents)
        assert left.columns == documents.columns
        assert {tuple(r) for r in left.collect()} == set(rows)
