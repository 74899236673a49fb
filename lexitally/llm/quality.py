"""Scoring text quality by the labels of the most similar labelled texts.

Texts are placed in a latent-semantic space: counts of short character
patterns, weighted by how rare they are and reduced by a singular value
decomposition.  Every document is compared with every labelled one, and its
nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.labelled import add_scores, held_out, text_sample
from lexitally.llm.words import mix, split_words, steps, text_bytes
from lexitally.llm.workspace import free_name
from lexitally.sources.tables import read_table

# At most so many labelled texts are compared with every document.
MOST_LABELLED = 6_000
DIMENSIONS = 32
NEIGHBOURS = 15

# Kinds of characters: space, line end, small and capital letters, digits, other
# scripts and accents, and ASCII punctuation in eight groups.
KINDS = 14
KIND = np.array([
    0 if chr(b) in " \t" else 1 if b in (10, 11, 12, 13) else 2 if chr(b) in "abcdefghijklmnopqrstuvwxyz"
    else 3 if 65 <= b <= 90 else 4 if 48 <= b <= 57 else 5 if b > 127 else 6 + b % 8 for b in range(256)])
TERMS = KINDS ** 3 + 1


def term_counts(texts: pa.Array) -> np.ndarray:
    """How often each text holds each pattern of three character kinds and, last,
    a word that it has already used."""
    data, offsets = text_bytes(texts)
    kind = KIND[data]
    pattern = (kind[:-2] * KINDS + kind[1:-1]) * KINDS + kind[2:]
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    whole = text[:-2] == text[2:]
    counts = np.bincount(text[:-2][whole] * TERMS + pattern[whole],
                         minlength=len(texts) * TERMS).reshape(-1, TERMS).astype(np.float32)
    words = split_words(texts)
    if len(words.start):
        _, once = np.unique(words.hashes() ^ mix(words.text.astype(np.uint64)), return_index=True)
        counts[:, -1] = np.diff(words.first) - np.bincount(words.text[once], minlength=len(texts))
    return counts


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class LatentSpace:
    """``terms``: those that the fitted texts hold; others say nothing."""

    terms: np.ndarray
    weights: np.ndarray
    axes: np.ndarray

    def place(self, counts: np.ndarray) -> np.ndarray:
        """The unit vector of each row of term counts (zeros for an empty text)."""
        return unit(unit(np.log1p(counts[:, self.terms]) * self.weights) @ self.axes).astype(np.float32)


def latent_space(counts: np.ndarray, dimensions: int = DIMENSIONS) -> LatentSpace:
    """Fit the term weights and the leading singular vectors."""
    held = np.count_nonzero(counts, axis=0)
    terms = np.flatnonzero(held)
    weights = (np.log((1 + len(counts)) / (1 + held[terms])) + 1).astype(np.float32)
    rows = unit(np.log1p(counts[:, terms]) * weights)
    _, vectors = np.linalg.eigh(rows.T @ rows)
    return LatentSpace(terms, weights, vectors[:, ::-1][:, :dimensions])


def vote(vectors: np.ndarray, known: np.ndarray, labels: np.ndarray,
         neighbours: int = NEIGHBOURS, sharpness: float = 20.0) -> np.ndarray:
    """The mean label of each vector's nearest ``known`` ones, weighted by
    cosine similarity to the power ``sharpness``; the overall mean label counts
    as one more neighbour of little weight."""
    near = np.maximum(vectors @ known.T, 0)
    best = np.argpartition(-near, min(neighbours, len(known)) - 1, axis=1)[:, :neighbours]
    weight = np.take_along_axis(near, best, 1).astype(np.float64) ** sharpness
    return ((weight * labels[best]).sum(1) + 1e-3 * labels.mean()) / (weight.sum(1) + 1e-3)


def quality_scores(documents: DataFrame, labelled: DataFrame, keep: list[str] | None = None,
                   most: int = MOST_LABELLED, name: str = "score") -> DataFrame:
    """``documents`` (or its columns ``keep``) with column ``name``: how likely each
    text is good, from 0 to 1.

    ``labelled`` holds ``doc_id, quality`` (0 or 1; nulls are ignored); at most
    ``most`` of its documents are used, chosen by a hash of ``doc_id``.  A null
    text scores as an empty one.  Without usable labels every score is 0.5.
    """
    ids = labelled.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = text_sample(documents, ids, most)
    if not sample.num_rows:
        return add_scores(documents, lambda texts: np.full(len(texts), 0.5), keep, name)
    counts = np.concatenate([term_counts(b["text"]) for b in steps(sample.to_batches())])
    space = latent_space(counts)
    shared = documents.sparkSession.sparkContext.broadcast(
        (space, space.place(counts), sample["quality"].to_numpy().astype(np.float64)))

    def scores(texts: pa.Array) -> np.ndarray:
        space, known, labels = shared.value
        return vote(space.place(term_counts(texts)), known, labels)

    return add_scores(documents, scores, keep, name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality.  A third of the documents is held out: no
    label is learned from them, so their scores show how well new text is judged."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(3, 1))
    return (quality_scores(read_table(spark, tables_dir, "documents"), labels, ["doc_id"])
            .select("doc_id", held_out(3, 1).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def keep_good(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that score at least 0.5, with their columns unchanged."""
    name = free_name(documents, "score")
    return (quality_scores(documents, read_table(spark, tables_dir, "labels"), name=name)
            .where(F.col(name) >= 0.5).select(*documents.columns))
