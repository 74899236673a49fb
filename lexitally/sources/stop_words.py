"""Stop lists: literal entries, one per line of a list file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.sources.tables import read_table


class UnknownStopList(ValueError):
    """A requested stop list has no entries table rows at all."""


def load_stop_words(spark: SparkSession, tables_dir: str,
                    lists: Sequence[str] | None = None, distinct: bool = True) -> DataFrame:
    """Every stop list as a set of verbatim entries: ``list_name, entry``.

    Entries are kept exactly as stored -- no trimming, case folding or
    pattern meaning -- so ``'wam'`` and ``'wam '`` are two entries and the
    empty string is an entry.  A repeated entry gives one row and a NULL entry
    none.  Naming a list that does not exist is an error.  With ``distinct``
    false repeated entries are kept, for uses such as an anti join where
    they act once anyway.
    """
    table = read_table(spark, tables_dir, "stop_lists")
    if lists is not None:
        wanted = sorted(set(lists))
        table = table.where(F.col("list_name").isin(wanted))
        # The stop-list table is a small side table: its list names fit on the driver.
        found = {r.list_name for r in table.select("list_name").distinct().collect()}
        missing = [name for name in wanted if name not in found]
        if missing:
            raise UnknownStopList(f"stop list(s) not found: {missing}")
    entries = table.where(F.col("entry").isNotNull()).select("list_name", "entry")
    return entries.distinct() if distinct else entries


def stop_words_of(spark: SparkSession, tables_dir: str, list_name: str) -> DataFrame:
    """The entries of one list as a one-column table ``word``."""
    return (load_stop_words(spark, tables_dir, [list_name], distinct=False)
            .select(F.col("entry").alias("word")))


def read_stop_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a stop-list file, one literal entry per line, as column ``word``.

    A missing or unreadable file raises an error instead of silently running
    with an empty list.
    """
    return spark.read.text(path).select(F.col("value").alias("word")).distinct()
