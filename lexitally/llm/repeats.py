"""Removing passages that an earlier document already holds.

Seed and extend: every document is reduced to winnowed anchors, short word
sequences chosen so that any repeat of ``length`` words holds at least one.
Anchors are joined to find those that several documents share.  Only around
these are matches extended both ways to full length; overlapping matches join
into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.words import Words, ngrams, split_words, steps
from lexitally.llm.workspace import Workspace
from lexitally.sources.tables import read_table

LENGTH = 13
ANCHOR = 5


def anchor_windows(words: Words, hashes: np.ndarray, length: int, anchor: int
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of the anchor beginning at each word, the smallest of the
    anchors inside the ``length`` words from there, and whether these all lie in
    one text.  The smallest one is the window's winnowed anchor: equal windows
    choose equal anchors."""
    found, _ = ngrams(words, hashes, anchor)
    last = np.repeat(words.first[1:], np.diff(words.first))
    whole = np.arange(len(found)) + length <= last
    smallest = found.copy()
    for i in range(1, length - anchor + 1):
        smallest[:-i] = np.minimum(smallest[:-i], found[i:])
    return found, smallest, whole


def repeated_passages(documents: DataFrame, space: Workspace, length: int = LENGTH,
                      anchor: int = ANCHOR) -> DataFrame:
    """``doc_id, spans``: the maximal runs of words of a document of which every
    ``length`` consecutive words also stand in a document with a smaller id.

    ``spans`` lists ``(start, n_words)``, counted in words from 0.  Documents
    without repeats have no row.  Null and empty texts and documents shorter than
    ``length`` words repeat nothing; rows without ``doc_id`` take no part.  Rows
    with the same ``doc_id`` are one document and don't repeat each other.
    """
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    reach = length - anchor

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            words = split_words(batch["text"])
            if not len(words.start):
                continue
            found, smallest, whole = anchor_windows(words, words.hashes(), length, anchor)
            chosen = np.zeros(len(found), bool)
            for i in range(reach + 1):
                n = len(found) - i
                chosen[i:] |= whole[:n] & (found[i:] == smallest[:n])
            at = np.flatnonzero(chosen)
            text = words.text[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[at].view(np.int64)), batch["doc_id"].take(pa.array(text)),
                 pa.array((at - words.first[text]).astype(np.int32))],
                ["anchor", "doc_id", "place"])

    places = texts.mapInArrow(anchors, "anchor bigint, doc_id bigint, place int")
    # Stored first, so that Spark can split the join at a very common anchor.
    shared = space.keep(places.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                        .where("a < b").select("anchor"), "shared")
    seeds = space.keep(places.join(shared, "anchor").groupBy("doc_id")
                       .agg(F.collect_list("place").alias("places")), "seeds")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            words = split_words(batch["text"])
            if not len(words.start):
                continue
            hashes = words.hashes()
            found, smallest, whole = anchor_windows(words, hashes, length, anchor)
            places = batch["places"]
            seed = np.zeros(len(found), bool)
            counts = places.value_lengths().to_numpy(zero_copy_only=False)
            seed[places.flatten().to_numpy() + np.repeat(words.first[:-1], counts)] = True
            begins = np.zeros(len(found), bool)
            for i in range(reach + 1):
                n = len(found) - i
                begins[:n] |= seed[i:] & (found[i:] == smallest[:n])
            at = np.flatnonzero(begins & whole)
            text = words.text[at]
            # Two hashes, 96 bits: far too many for two passages to agree by chance.
            one, two = (ngrams(words, hashes, length, s)[0][at] for s in (11, 12))
            yield pa.RecordBatch.from_arrays(
                [pa.array(one.view(np.int64)), pa.array((two >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                 batch["doc_id"].take(pa.array(text)), pa.array((at - words.first[text]).astype(np.int32))],
                ["one", "two", "doc_id", "start"])

    windows = space.keep(texts.join(seeds, "doc_id")
                         .mapInArrow(extend, "one bigint, two int, doc_id bigint, start int"), "windows")
    # Stored, so that the shuffle files of this step are gone before the next one.
    earliest = space.keep(windows.groupBy("one", "two").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                          .where("a < b").select("one", "two", "a"), "earliest")

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for starts in batch["starts"]:
                starts = np.unique(starts.values.to_numpy())
                runs = np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1)
                spans.append([{"start": int(r[0]), "n_words": len(r) - 1 + length} for r in runs])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("n_words", pa.int32())])))],
                ["doc_id", "spans"])

    spans = space.keep(windows.join(earliest, ["one", "two"]).where("doc_id > a").groupBy("doc_id")
                       .agg(F.collect_list("start").alias("starts"))
                       .mapInArrow(join_up, "doc_id bigint, spans array<struct<start:int,n_words:int>>"), "spans")
    space.drop("shared", "seeds", "windows", "earliest")
    return spans


def remove_repeated_passages(documents: DataFrame, space: Workspace, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_words, n_removed, text, spans`` for every row of ``documents``:
    the text without the words that lie in a repeated passage, the others joined
    by one space.  See ``repeated_passages`` for what counts as repeated."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            sizes, removed, texts = [], [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                words = (text.as_py() or "").encode().split()
                kept = np.ones(len(words), bool)
                for span in spans.as_py() or ():
                    kept[span["start"]:span["start"] + span["n_words"]] = False
                sizes.append(len(words))
                removed.append(int(len(words) - kept.sum()))
                texts.append(b" ".join(compress(words, kept) if removed[-1] else words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string()), batch["spans"]],
                ["doc_id", "n_words", "n_removed", "text", "spans"])

    found = repeated_passages(documents, space, length)
    return documents.select("doc_id", "text").join(found, "doc_id", "left").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, text string, "
             "spans array<struct<start:int,n_words:int>>")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many a repeated passage of 13 or more words
    takes away, and the SHA-256 of the words kept."""
    space = Workspace(spark, "repeated_passages")
    return (remove_repeated_passages(read_table(spark, tables_dir, "documents"), space)
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
