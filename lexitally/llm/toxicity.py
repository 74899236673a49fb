"""Finding toxic text from confirmed toxic examples and unlabelled text.

Most text is never reviewed, so only toxic examples are known for certain.
Non-negative positive-unlabelled learning fits a classifier to such data: the
share of toxic text in the unlabelled part (the class prior) is subtracted from
its risk, and the remainder is kept from falling below zero, which would be
overfitting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.labelled import add_scores, held_out, text_sample
from lexitally.llm.words import BYTES, mix, split_words, steps
from lexitally.sources.tables import read_table

# Words here are runs of ASCII letters and non-ASCII characters, both cases alike.
LETTERS = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
LOWERED = BYTES[[b | 32 if 65 <= b <= 90 else b for b in range(256)]]
BUCKETS = 1 << 18
PREFIXES = (4, 5, 6, 7, 8, 9)

# A classifier is fitted on at most so many confirmed and unlabelled texts.
MOST_TOXIC = 4_000
MOST_UNLABELLED = 12_000


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``bucket, first``: hashed features of every text's different words, and
    where each text's features begin.  A word gives itself and its beginnings of
    several lengths, so inflected and compound forms share features."""
    words = split_words(texts, ~LETTERS)
    hashes = words.hashes(LOWERED)
    if not len(hashes):
        return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    _, once = np.unique(hashes ^ mix(words.text.astype(np.uint64)), return_index=True)
    once.sort()
    start, size, text = words.start[once], (words.end - words.start)[once], words.text[once]
    rows = [hashes[once]]
    state = np.zeros(len(once), np.uint64)
    last = len(words.data) - 1
    for i in range(max(PREFIXES)):
        state = (state + LOWERED[words.data[np.minimum(start + i, last)]]) * np.uint64(0x9E3779B97F4A7C15)
        if i + 1 in PREFIXES:
            rows.append(np.where(size > i, mix(state), np.uint64(0)))
    found = np.stack(rows, axis=1)
    present = found != 0
    counts = np.bincount(text, present.sum(1), len(texts)).astype(np.int64)
    return ((found[present] % np.uint64(BUCKETS)).astype(np.int32),
            np.concatenate([[0], np.cumsum(counts)]))


def sample_features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """``word_features`` of many texts, a few at a time to save memory."""
    return [word_features(b["text"]) for b in steps([pa.record_batch([texts], ["text"])])]


def only(telling: np.ndarray, parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The features marked in ``telling``, of all texts together."""
    counts = np.concatenate([sums(telling[bucket], first) for bucket, first in parts]).astype(np.int64)
    return np.concatenate([b[telling[b]] for b, _ in parts]), np.concatenate([[0], np.cumsum(counts)])


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of ``values`` from each entry of ``first`` to the next."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


@dataclass
class Classifier:
    weights: np.ndarray
    bias: float

    def margins(self, bucket: np.ndarray, first: np.ndarray) -> np.ndarray:
        return sums(self.weights[bucket], first) + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """How likely each text is toxic, from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.margins(*word_features(texts)), -30, 30)))


def fit_classifier(toxic: pa.Array, unlabelled: pa.Array, prior: float, rounds: int = 300,
                   rate: float = 0.03, decay: float = 2e-2, least: float = 0.01, lift: float = 2.0) -> Classifier:
    """Fit by the non-negative risk estimator with logistic loss.  ``prior`` is
    the share of toxic texts expected in ``unlabelled``.  A feature gets a weight
    only if at least the share ``least`` of the toxic texts (and three of them)
    hold it, ``lift`` times as often as unlabelled texts do.  Without examples of
    either kind, every text scores the prior."""
    model = Classifier(np.zeros(BUCKETS), float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))
    if not len(toxic) or not len(unlabelled):
        return model
    sets = [sample_features(x) for x in (toxic, unlabelled)]
    held, usual = (sum(np.bincount(b, minlength=BUCKETS) for b, _ in parts) for parts in sets)
    telling = (held >= max(3, least * len(toxic))) & (held / len(toxic) >= lift * usual / len(unlabelled))
    sets = [only(telling, parts) for parts in sets]
    rows = [np.repeat(np.arange(len(f) - 1), np.diff(f)) for _, f in sets]
    mean, spread = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, rounds + 1):
        p, u = (1 / (1 + np.exp(-np.clip(model.margins(*s), -30, 30))) for s in sets)
        negative = (np.mean(-np.log1p(-np.minimum(u, 1 - 1e-12)))
                    - prior * np.mean(-np.log1p(-np.minimum(p, 1 - 1e-12))))
        slope_p, slope_u = prior * (p - 1) / len(p), u / len(u)
        if negative >= 0:
            slope_p = slope_p - prior * p / len(p)
        else:  # overfitted: only undo the part that fell below zero
            slope_p, slope_u = prior * p / len(p), -slope_u
        slope = np.append(sum(np.bincount(s[0], g[r], BUCKETS) for s, g, r in
                              zip(sets, (slope_p, slope_u), rows)), slope_p.sum() + slope_u.sum())
        slope[:-1] += decay * model.weights * prior
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        model.weights -= move[:-1]
        model.bias -= float(move[-1])
    return model


def toxicity_scores(documents: DataFrame, toxic: DataFrame, unlabelled: DataFrame, prior: float,
                    keep: list[str] | None = None) -> DataFrame:
    """``documents`` (or its columns ``keep``) with ``score``: how likely each
    text is toxic, from 0 to 1.

    ``toxic`` and ``unlabelled`` hold the ``doc_id`` of confirmed toxic documents
    and of a general sample; at most ``MOST_TOXIC`` and ``MOST_UNLABELLED`` of
    them are used, chosen by a hash of ``doc_id``.  A null text scores as an empty
    one.  Without examples every text scores ``prior``.
    """
    texts = [text_sample(documents, ids.select("doc_id"), most)["text"].combine_chunks()
             for ids, most in ((toxic, MOST_TOXIC), (unlabelled, MOST_UNLABELLED))]
    shared = documents.sparkSession.sparkContext.broadcast(fit_classifier(*texts, prior))
    return add_scores(documents, lambda batch: shared.value.scores(batch), keep)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity.  A quarter of the documents is held out:
    they take no part in fitting, so their scores show how well new text is judged."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(4, 2))
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    return (toxicity_scores(documents, labels.where("toxic = 1"), documents.where(~held_out(4, 2)),
                            prior, ["doc_id"])
            .select("doc_id", held_out(4, 2).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))
