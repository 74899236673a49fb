"""The language model counts like plain Python, gives true probabilities and predicts
new text better than word counts do."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest

from lexitally.llm.mixing import AT_ONCE, BLOCKS, Model, document_scores, text_scores
from lexitally.llm.workspace import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWERED = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def tokens(text):
    return [*WORD.findall((text or "").translate(LOWERED)), None]


def scores(spark, documents):
    table = spark.createDataFrame(documents, "doc_id bigint, text string, held boolean")
    return text_scores(table.repartition(3), Workspace(spark, "test")).collect()


def check_counts(rows, documents):
    """Compare all counts and the plain score, for (id, text, held) of each document."""
    learned = Counter(t for _, text, held in documents if not held for t in tokens(text))
    total = learned.total()
    expected = sorted(
        (i, held, len(tokens(text)), sum(learned[t] > 0 for t in tokens(text)), total,
         pytest.approx(sum(math.log10((learned[t] + 1) / (total + len(learned) + 1)) for t in tokens(text))))
        for i, text, held in documents)
    got = sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows)
    assert got == expected


def test_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    documents = [(r.doc_id, r.text, zlib.crc32(str(r.doc_id).encode()) % 7 == 2)
                 for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    rows = document_scores(spark, folder).collect()
    check_counts(rows, documents)
    new = [r for r in rows if r.held_out]
    assert sum(r.score for r in new) > 0.95 * sum(r.base_score for r in new)
    size = {i: len((text or "").encode()) for i, text, _ in documents}
    assert all(r.bits_per_byte == pytest.approx(-r.score / math.log10(2) / size[r.doc_id]) for r in rows if size[r.doc_id])


def test_probabilities_of_all_texts_stay_below_one(spark):
    learned = [(i, text, False) for i, text in enumerate(["a b", "a", "b b a", "c", "a b"] * 20)]
    every = [" ".join(t) for n in range(5) for t in product(["a", "b", "c", "d", "dd"], repeat=n)]
    rows = scores(spark, learned + [(1000 + i, text, True) for i, text in enumerate(every)])
    found = sum(10 ** r.score for r in rows if r.held_out)
    assert 0.5 < found <= 1


def test_equal_texts_score_alike_and_copied_text_is_expected(spark):
    copied = " ".join(f"word{i * i % 101}" for i in range(300))
    mixed = " ".join(sorted(copied.split(), key=lambda w: zlib.crc32(w.encode())))
    rows = scores(spark, [(i, copied, False) for i in range(20)] + [(30, copied, True), (31, copied, True), (32, mixed, True)])
    score = {r.doc_id: r.score for r in rows}
    assert score[0] == pytest.approx(score[30]) and score[30] == pytest.approx(score[31])
    assert score[30] > score[32]


def test_odd_texts(spark):
    documents = [(1, None, False), (2, "", True), (3, " \t\n", False), (None, "A a É é", False), (5, "x" * 300_000, True),
                 (6, "y " * 50_000, False), (6, "y " * 50_000, False), (7, "\U0001f600 \x00 A", True)]
    rows = scores(spark, documents)
    assert len(rows) == len(documents) and all(math.isfinite(r.score) and r.score <= 0 for r in rows)
    assert {r.doc_id for r in rows if r.bits_per_byte is None} == {1, 2}
    alone = scores(spark, [(1, "only new words", True), (2, None, True)])  # nothing to learn from
    check_counts(alone, [(1, "only new words", True), (2, None, True)])
    assert all(math.isfinite(r.score) and r.score < 0 for r in alone)
    assert scores(spark, []) == []


def test_weights_are_learned_from_every_text(spark, monkeypatch):
    models, restore = [], Model.restore
    monkeypatch.setattr(Model, "restore", lambda self, numbers: (models.append(self), restore(self, numbers)))
    table = spark.createDataFrame([(i, f"a b c a word{i}", i % 4 == 0) for i in range(40)], "doc_id bigint, text string, held boolean")
    text_scores(table.repartition(20), Workspace(spark, "test"))
    assert models[0].mixers[0].used.sum() == pytest.approx(30 * 6)  # five words and an end each
    assert models[0].speller.mixer.used.sum() == sum(8 * len(f"word{i} ") for i in range(40) if i % 4)


def test_few_blocks_are_read_at_once(spark):
    space = Workspace(spark, "test")
    space.keep(spark.range(50).coalesce(1), "blocks", **BLOCKS)
    file, = spark.read.parquet(f"{space.folder}/blocks").inputFiles()
    groups = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert max(groups.row_group(i).num_rows for i in range(groups.num_row_groups)) <= AT_ONCE
