"""Most frequent words, top-k lists and global positions in word order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The word with the greatest ``cnt``, per group of ``keys`` or overall.

    A tie goes to the word smallest in UTF-8 byte order.  Without keys this is
    a top-1 sort (one candidate per task is kept before the final merge) and
    gives no row for an empty input.  With keys it is an aggregate of
    ``min((-cnt, word))``, which combines map-side, so a group holding a large
    share of all rows never lands whole in one task.
    """
    if not keys:
        return counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(1)
    best = F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("word").alias("word")))
    return (counts.groupBy(*keys).agg(best.alias("best"))
            .select(*keys, F.col("best.word").alias("word"),
                    (-F.col("best.neg")).alias("cnt")))


def top_k(counts: DataFrame, k: int) -> DataFrame:
    """The first ``k`` words by ``cnt`` descending, then word ascending, with
    ``rank`` 1..k.  Ties never share a rank."""
    best = counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("cnt").desc(), F.col("word").asc())
    # The window sees at most k rows, which the limit above has bounded.
    return best.select(F.row_number().over(order).cast("int").alias("rank"),
                       "word", "cnt")


def top_k_per_group(counts: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` words of every group, with ``rank`` 1..k.

    Written as ``row_number() <= k``, which Spark plans with a partial group
    limit before the shuffle: each task forwards at most ``k`` rows per group,
    so a hot group is cut down before it reaches a single task.
    """
    order = Window.partitionBy(*keys).orderBy(F.col("cnt").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return (ranked.where(F.col("rank") <= k)
            .select(*keys, F.col("rank").cast("int").alias("rank"), "word", "cnt"))
