"""Classifiers by held-out accuracy; tokens, pieces and fingerprints by exact
comparison with the text or the tokenizer's library."""

from __future__ import annotations

import os
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format
from tokenizers import Tokenizer

from lexitally.llm.fingerprints import common_length, fingerprint, likeness, neighbour_fingerprints, with_next_text
from lexitally.llm.pieces import encode_pieces, load_model, model_bytes
from lexitally.llm.quality import document_quality, quality_scores
from lexitally.llm.token_files import token_positions, write_token_files
from lexitally.llm.toxicity import document_toxicity, toxicity_scores
from lexitally.llm.workspace import Workspace

SCHEMA = "doc_id bigint, text string, score string, ids int"
ODD = ["", None, " ", "  two  spaces ", "tab\tand\nline\r\n", "Große Straße 梦 \U0001F600", "x" * 30_000,
       "don't <|endoftext|> stop 12345", "same", "same",
       "They're here, aren't they?!' a,'s b.c,d e;\u0301f \u0301g x\x01y \x01 z"]


def odd_documents(spark):
    return spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(ODD)], SCHEMA)


@pytest.mark.parametrize("job, label, least", [(document_quality, "quality", 0.95), (document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, data_dir, job, label, least):
    folder = f"{data_dir}/sf0.1"
    scores = job(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = scores.select("predicted", label).collect()
    for value in (0, 1):  # each label by itself, as one of them is rare
        right = [p == value for p, truth in rows if truth == value]
        assert sum(right) / len(right) >= least - 0.05


def test_classifiers_without_labels_and_with_odd_texts(spark):
    documents = odd_documents(spark)
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r.score for r in quality_scores(documents, none).collect()} == {0.5}
    some = spark.createDataFrame([(5, 1), (7, 0), (None, 1), (2, None)], "doc_id bigint, quality int")
    scores = quality_scores(documents, some).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)
    scores = toxicity_scores(documents, none, none, 0.2).collect()
    assert len(scores) == len(ODD) and all(r.score == pytest.approx(0.2) for r in scores)


def test_token_files_hold_the_library_s_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        table = write_token_files(odd_documents(spark), file.read(), Workspace(spark, "test"))
    tokenizer = Tokenizer.from_file(path)
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in ODD]
    rows = table.orderBy("doc_id").collect()
    assert [r.ids for r in rows] == expected and [r.n_tokens for r in rows] == [len(x) for x in expected]


def test_positions_in_token_files(spark):
    """Ids in many files, with a repeated and a missing ``doc_id``."""
    ids = [None, 3, 3, *range(10, 400)]
    rows = spark.createDataFrame([(d, 1 + i % 7, [i] * (1 + i % 7)) for i, d in enumerate(ids)],
                                 "doc_id bigint, n_tokens int, ids array<int>")
    space = Workspace(spark, "test")
    ordered = rows.repartitionByRange(9, "doc_id").sortWithinPartitions("doc_id")
    found = sorted(token_positions(space.keep(ordered, "tokens"), space).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == ids
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    for r in found[3:]:
        i = ids.index(r.doc_id)
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{r.n_tokens}I", *[i] * r.n_tokens))
    space = Workspace(spark, "test")
    assert token_positions(space.keep(rows.limit(0), "tokens"), space).count() == 0


def test_pieces_round_trip_and_agree_with_the_library(spark):
    rows = encode_pieces(odd_documents(spark), model_bytes()).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == [t or "" for t in ODD]
    # The library as a judge: the same pieces and scores as a unigram model.
    model, own = model_format.ModelProto.FromString(model_bytes()), load_model(model_bytes())
    model.trainer_spec.model_type = 1
    for piece, score in zip(model.pieces, own.scores):
        if piece.type == 1:
            piece.score = float(score)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    assert [r.ids for r in rows if "x" * 99 not in r.decoded] == [
        library.encode(t or "") for t in ODD if "x" * 99 not in (t or "")]


def test_common_length_equals_the_textbook_table():
    pick = random.Random(3)
    for _ in range(100):
        a, b = ("".join(pick.choices("abcd", k=pick.randrange(20))) for _ in "ab")
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in np.ndindex(len(a), len(b)):
            table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert common_length(a, b) == table[-1, -1]


def test_fingerprints_stay_similar_when_a_text_is_edited(spark):
    pick = random.Random(5)
    one, two = (" ".join(f"word{pick.randrange(500)}" for _ in range(800)) for _ in "ab")
    edited = one[:2000] + " inserted words " + one[2000:]
    assert likeness(fingerprint(one), fingerprint(edited)) > 0.8 > 0.4 > likeness(fingerprint(one), fingerprint(two))
    rows = neighbour_fingerprints(odd_documents(spark)).orderBy("doc_id").collect()
    texts = [t or "" for t in ODD]
    for row, text, following in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        half = len(text) // 2
        assert row.edited == text[:len(text) - half] + following[:half]
        assert row.fingerprint == fingerprint(text)
    assert neighbour_fingerprints(odd_documents(spark).limit(0)).count() == 0


@pytest.mark.parametrize("words", [1, 5, 20, 200])
def test_fingerprints_of_repeated_passages_cover_the_whole_text(words):
    pick = random.Random(words)
    passage, other = (" ".join(f"word{pick.randrange(500)}" for _ in range(n)) + " " for n in (words, 3000))
    text = (passage * 3000)[:16_000]
    edited = text[:8_000] + other[:8_000]
    assert 0.4 < likeness(fingerprint(text), fingerprint(edited)) < 0.75
    assert likeness(fingerprint(text), fingerprint(other[:16_000])) < 0.4


def test_blocks_of_neighbours_join_up(spark):
    rows = [(i * 3, f"text {i}", None, 1) for i in range(40)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = with_next_text(documents, 7).collect()
    own = sorted((r.doc_id, r.block) for r in found if not r.borrowed)
    assert [i for i, _ in own] == [r[0] for r in rows]
    lent = {r.block: r.doc_id for r in found if r.borrowed}
    for (_, block), (following, other) in zip(own, own[1:] + own[:1]):
        assert block == other or lent[block] == following


def test_pieces_of_an_empty_batch():
    ids, sizes = load_model(model_bytes()).encode(pa.array([None, ""], pa.string()))
    assert len(ids) == 0 and sizes.tolist() == [0, 0]
