"""Repeated passages, repeated lines and near-duplicates against brute force."""

from __future__ import annotations

import itertools
import random
import re

from lexitally.llm.jaccard import similar_documents
from lexitally.llm.lines import patience, remove_repeated_lines
from lexitally.llm.repeats import remove_repeated_passages
from lexitally.llm.workspace import Workspace

SCHEMA = "doc_id bigint, text string, source string, size bigint"


def invented(count: int = 120) -> list[tuple]:
    """Made-up documents: copies, edited copies, shared passages, nulls, empty, short
    and very long texts, with columns whose names the operators use themselves."""
    pick = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(pick.choices(words, k=60))
    texts: list[str | None] = [None, "", " \n\t ", "one two", "one two", "same " * 300]
    for i in range(count):
        body = pick.choices(words, k=pick.choice([12, 13, 40, 200]))
        kind = i % 6
        if kind == 1:
            texts.append(texts[-1])
            continue
        if kind == 2:
            edited = (texts[-1] or "").split()
            edited[len(edited) // 2:len(edited) // 2 + 1] = ["changed"]
            texts.append(" ".join(edited))
            continue
        if kind == 3:
            body[5:5] = passage.split()
        texts.append("\n".join(" ".join(body[a:a + 12]) for a in range(0, len(body), 12)))
    texts.append(" ".join(pick.choices(words, k=30_000)))
    return [(i, t, None, i) for i, t in enumerate(texts)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(spark):
    rows = invented()
    found = {r.doc_id: r for r in remove_repeated_passages(
        spark.createDataFrame(rows, SCHEMA), Workspace(spark, "test")).collect()}
    assert len(found) == len(rows)
    first: dict[tuple, int] = {}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        windows = [tuple(words[i:i + 13]) for i in range(len(words) - 12)]
        kept = [True] * len(words)
        for i, window in enumerate(windows):
            if first.get(window, doc_id) < doc_id:
                kept[i:i + 13] = [False] * 13
        for window in windows:
            first.setdefault(window, doc_id)
        assert found[doc_id].text == " ".join(itertools.compress(words, kept))
        assert (found[doc_id].n_words, found[doc_id].n_removed) == (len(words), kept.count(False))


def test_near_duplicates(spark):
    rows = invented()
    found = {r.doc_id: r for r in similar_documents(
        spark.createDataFrame(rows + rows[:3], SCHEMA), Workspace(spark, "test")).collect()}
    sets: dict[frozenset, int] = {}
    own = {}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        grams = frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset([doc_id])
        own[doc_id] = sets.setdefault(grams, doc_id)
    root, links = {i: i for i in sets.values()}, dict.fromkeys(sets.values(), 0)
    for (a, i), (b, j) in itertools.combinations(sets.items(), 2):
        if 5 * len(a & b) >= 4 * len(a | b):
            links[i] += 1
            links[j] += 1
            low, high = sorted((root[i], root[j]))
            root = {k: low if v == high else v for k, v in root.items()}
    assert {i: (r.class_id, r.n_links) for i, r in found.items()} == {i: (root[s], links[s]) for i, s in own.items()}


def test_near_duplicates_made_of_widely_shared_passages(spark):
    # Made-up texts: over 500 different ones hold each passage, so every bucket of a passage is split.
    pick = random.Random(3)
    passages = [[f"p{i}w{j}" for j in range(100)] for i in range(24)]
    rows = []
    for i in range(0, 2600, 2):
        words = sum(pick.sample(passages, 6), [])
        at = pick.randrange(500)
        rows += [(i, " ".join(words), None, 0),
                 (i + 1, " ".join([*words[:at], *(f"new{i}w{j}" for j in range(58)), *words[at + 58:]]), None, 0)]
    found = {r.doc_id: r.class_id for r in similar_documents(
        spark.createDataFrame(rows, SCHEMA), Workspace(spark, "test")).collect()}
    lost = sum(found[i] != found[i + 1] for i in range(0, 2600, 2))
    assert lost <= 5  # of 1300; the wanted recall lets 2.6 go on average


def test_repeated_lines(spark):
    long = [f"this is the long line number {i} of ten words" for i in range(8)]
    rows = [(1, "\n".join(["start", *long[:4]]), "a", 0),
            (2, "\n".join(["other", *long[1:3], "", long[3], "end"]), "a", 0),  # a block with a blank line inside
            (3, "end\nstart", "a", 0),  # short lines alone are chance
            (4, "\n".join([long[3], long[0]]), "a", 0),  # moved: only one of the two can be aligned
            (5, None, None, 0), (6, "", None, 0)]
    found = {r.doc_id: r for r in remove_repeated_lines(
        spark.createDataFrame(rows, SCHEMA), Workspace(spark, "test")).collect()}
    assert found[1].text == rows[0][1] and found[3].text == "end\nstart"
    assert found[2].text == "other\n\nend" and found[2].n_removed == 3
    assert found[4].n_removed == 1
    assert found[5].text is None and found[6].text == ""


def removed_lines(spark, texts: list[list[str]]) -> list[int]:
    rows = [(i, "\n".join(lines), None, 0) for i, lines in enumerate(texts)]
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA), Workspace(spark, "test")).collect()
    return [r.n_removed for r in sorted(found, key=lambda r: r.doc_id)]


def test_repeated_blocks_of_short_or_repeated_lines(spark):
    verse = [f"short line {i}" for i in range(6)]
    twice = [f"this is the long line number {i} of ten words" for i in range(3)] * 2
    assert removed_lines(spark, [["a", *verse], ["b", *verse, "c"], twice, [*twice, "d"], verse[:3]]) == [0, 6, 0, 6, 0]


def test_repeated_lines_meet_an_earlier_document_in_the_same_order(spark):
    a, b, c, d, e = (f"this is the long line number {i} of ten words" for i in range(5))
    assert removed_lines(spark, [[a, b], [b, a], [b, a]]) == [0, 1, 2]
    # Each pair of neighbours has an earlier holder, but only the fourth text holds all in this order.
    assert removed_lines(spark, [[c, d, e, "x", a, b], ["y", b, c], ["z"], [a, b, c, d, e], [a, b, c, d, e, "end"]])[4] == 5


def test_patience_keeps_the_longest_ascending_series():
    assert patience([(0, 5), (1, 0), (2, 1), (3, 9), (4, 2)]) == [(1, 0), (2, 1), (4, 2)]
    assert patience([]) == []


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (remove_repeated_passages, remove_repeated_lines, similar_documents):
        assert operator(empty, Workspace(spark, "test")).count() == 0
