"""Turning token arrays into count tables and combining count tables.

A count table has one row per distinct ``word`` (per group, when grouping
keys are given) and a 64-bit ``cnt``.  Counting is a hash aggregate with a
partial (map-side) step, so a very frequent word shrinks to one row per task
before the shuffle and needs no salting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_tokens(df: DataFrame, tokens: Column, keep: Sequence[str] = (),
                   word: Column | None = None) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns and ``word``.

    ``word``, if given, is applied to each exploded token (for instance a
    case fold after tokenizing).  A NULL or empty token array gives no rows.
    """
    exploded = df.select(*keep, F.explode(tokens).alias("word"))
    if word is not None:
        exploded = exploded.withColumn("word", word)
    return exploded


def drop_empty_tokens(df: DataFrame) -> DataFrame:
    """Remove zero-length tokens; white-space-only tokens stay."""
    return df.where(F.col("word") != F.lit(""))


def count_words(tokens: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences per word (and per ``keys``): columns ``*keys, word, cnt``."""
    return tokens.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("cnt"))


def merge_counts(counts: DataFrame | Sequence[DataFrame],
                 keys: Sequence[str] = ()) -> DataFrame:
    """Merge partial count tables into one count per word.

    Accepts one table holding every partial row or several tables of the same
    shape.  Counts are summed as 64-bit integers, so the result equals
    counting the union of the inputs at once, however rows were split.
    """
    if not isinstance(counts, DataFrame):
        tables = list(counts)
        merged = tables[0]
        for other in tables[1:]:
            merged = merged.unionByName(other)
        counts = merged
    return counts.groupBy(*keys, "word").agg(
        F.sum(F.col("cnt").cast("bigint")).alias("cnt"))


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame,
                      keys: Sequence[str] = ()) -> DataFrame:
    """Drop tokens equal, code point for code point, to a stop entry.

    ``stop_words`` has a ``word`` column (and the ``keys`` columns when each
    group has its own list).  This is a left anti join, so repeated entries
    act once and NULL entries match nothing.  Spark broadcasts the stop side
    when its measured size is below the broadcast threshold and shuffles
    otherwise.
    """
    on = [*keys, "word"]
    return tokens.join(stop_words.select(*on), on=on, how="left_anti")
