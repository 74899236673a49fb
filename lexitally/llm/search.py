"""Ranked lexical search: the documents that best match each of many queries.

Terms are scored one after the other, the rarest first, and each document that holds
one gets an accumulator for its partial score.  Once the terms that are left cannot lift
a new document to the score of the ``k``-th best, no accumulator is added any more: the
existing ones are completed, and those that cannot get that far are dropped.  To know
this score early, the best documents of the rarest terms are completed first.  All
scores are whole numbers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexitally.llm.words import BYTES, split_words, steps
from lexitally.llm.workspace import Workspace
from lexitally.sources.tables import read_table

# Terms are runs of ASCII letters, digits and non-ASCII characters.  Only ASCII
# letters are lowercased.  Terms are told apart by 64-bit hashes.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWERED = BYTES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
FIRST = 20  # the rarest terms are completed first: up to one that FIRST * k documents hold

# How much a term counts in a document, given its occurrences there (tf) and the
# document's length in percent of the mean, taken half (m).
SHARE = "(1000000000 * tf) div (1000 * tf + 20 * m)"
LENGTH = "100 - 50 + (50 * n * {documents}L) div {terms}L"
WEIGHT = "floor(1000 * ln((2 * {documents}L + 2) / (2 * df + 1)))"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of texts with terms, and of all their terms."""
    for batch in steps(batches):
        size = np.diff(split_words(batch["text"], BETWEEN).first)
        yield pa.RecordBatch.from_arrays([pa.array([np.count_nonzero(size)]), pa.array([size.sum()])], ["texts", "terms"])


def list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each different term of each text, with its occurrences (``tf``) and the
    text's number of terms (``n``), after all columns but the text."""
    for batch in steps(batches):
        words = split_words(batch["text"], BETWEEN)
        hashes, text, size = words.hashes(LOWERED), words.text, np.diff(words.first)
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        fresh = np.flatnonzero((np.diff(hashes, prepend=0) != 0) | (np.diff(text, prepend=-1) != 0))
        times, text = np.diff(np.append(fresh, len(order))), text[fresh]
        others = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c].take(pa.array(text)) for c in others), pa.array(size[text], pa.int64()),
             pa.array(hashes[fresh].view(np.int64)), pa.array(times, pa.int64())], [*others, "n", "term", "tf"])


def weighed_terms(postings: DataFrame, asked: DataFrame, documents: int, k: int) -> DataFrame:
    """``item_id, term, weight, ahead, early`` of all query terms that occur.  ``ahead``:
    the most that a term and all more frequent ones can add to a score; ``early``:
    whether the term is among those that are completed first."""
    stats = postings.groupBy("term").agg(F.count("*").alias("df"), F.max("share").alias("most"))
    rare_first = Window.partitionBy("item_id").orderBy("df", "term")
    onwards, before = rare_first.rowsBetween(0, Window.unboundedFollowing), rare_first.rowsBetween(Window.unboundedPreceding, -1)
    return (asked.join(stats, "term").withColumn("weight", F.expr(WEIGHT.format(documents=documents)))
            .select("item_id", "term", "weight", F.sum(F.col("weight") * F.col("most")).over(onwards).alias("ahead"),
                    (F.coalesce(F.max("df").over(before), F.lit(0)) < FIRST * k).alias("early")))


def best_matches(documents: DataFrame, queries: DataFrame, space: Workspace, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents (``doc_id, text``) with the
    highest scores above 0 for each query (``item_id, text``), ties by ``doc_id``.

    Null and empty texts have no terms, so they match nothing.  Rows without an id are
    left out.  Rows that repeat a ``doc_id`` are documents of their own; queries that
    repeat an ``item_id`` are one query with the terms of all.
    """
    asked = space.keep(queries.where("item_id IS NOT NULL").select("item_id", "text")
                       .mapInArrow(list_terms, "item_id bigint, n bigint, term bigint, tf bigint")
                       .select("item_id", "term").distinct(), "asked")
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    count, terms = (texts.select("text").mapInArrow(count_terms, "texts bigint, terms bigint")
                    .agg(F.sum("texts"), F.sum("terms")).first())
    if not count:
        return documents.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    postings = space.keep(
        texts.withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(list_terms, "doc_id bigint, row bigint, n bigint, term bigint, tf bigint")
        .join(asked.select("term").distinct(), "term").withColumn("m", F.expr(LENGTH.format(documents=count, terms=terms)))
        .select("row", "doc_id", "term", F.expr(SHARE).alias("share")), "postings")
    plan = space.keep(weighed_terms(postings, asked, count, k), "plan")

    place = ["item_id", "row", "doc_id"]
    gained = F.sum(F.col("weight") * F.col("share")).alias("score")
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id", "row")
    ranked = F.row_number().over(best_first).alias("rank")

    def best(scores: DataFrame) -> DataFrame:
        return scores.select(*place, "score", ranked).where(F.col("rank") <= k)

    def gains(found: DataFrame, terms: DataFrame) -> DataFrame:
        """What ``terms`` add to the scores of the documents in ``found``."""
        return (found.select("item_id", "row").join(postings, "row").join(terms, ["item_id", "term"])
                .groupBy(*place).agg(gained))

    first = space.keep(best(plan.where("early").join(postings, "term").groupBy(*place).agg(gained)), "first")
    reached = best(gains(first, plan)).where(F.col("rank") == k).select("item_id", F.col("score").alias("kth"))
    plan = space.keep(plan.join(reached, "item_id", "left").withColumn("adds", F.expr("kth IS NULL OR ahead >= kth")), "limits")
    rest = plan.groupBy("item_id").agg(F.max("kth").alias("kth"), F.coalesce(F.max(F.expr("IF(adds, NULL, ahead)")), F.lit(0)).alias("rest"))
    found = space.keep(plan.where("adds").join(postings, "term").groupBy(*place).agg(gained).join(rest, "item_id")
                       .where("kth IS NULL OR score + rest >= kth").select(*place, "score"), "found")
    scores = found.union(gains(found, plan.where("NOT adds"))).groupBy(*place).agg(F.sum("score").alias("score"))
    return best(scores.where("score > 0")).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return best_matches(*(read_table(spark, tables_dir, t) for t in ("documents", "benchmark")),
                        Workspace(spark, "search"))
