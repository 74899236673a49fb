"""Stop lists: loading them, checking their entries, measuring what they
remove, and counting once per list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.text import strip_white_space
from lexitally.operators.counting import remove_stop_words
from lexitally.plans.wordcount import FOLD_LINE, WORDCOUNT_FOLD_LINE_SQL, count_alpha, lines_of
from lexitally.sources.stop_words import load_stop_words as _load_stop_words
from lexitally.sources.tables import read_table


def load_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stop list as a set of verbatim entries: ``list_name, entry``."""
    return _load_stop_words(spark, tables_dir)


def stop_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag each stop-list row: ``null``, ``empty``, ``repeated`` (an earlier
    line of the same list has the same entry), ``white_space`` (leading or
    trailing white space), ``not_letters`` (a character outside a-z) or
    ``ok``.  The window groups the copies of one entry of one list."""
    rows = read_table(spark, tables_dir, "stop_lists")
    entry = F.col("entry")
    first_line = F.min("line_no").over(Window.partitionBy("list_name", "entry"))
    problem = (F.when(entry.isNull(), "null")
               .when(entry == "", "empty")
               .when(F.col("line_no") > first_line, "repeated")
               .when(strip_white_space(entry) != entry, "white_space")
               .when(entry.rlike("[^a-z]"), "not_letters")
               .otherwise("ok"))
    return rows.select("entry_id", "list_name", "entry", problem.alias("problem"))


def stop_list_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stop list: distinct entries, entries matching some line-folded
    token, tokens removed, and their share of all tokens.

    Tokens are counted once (one row per distinct word), and the entries are
    joined to that vocabulary, so the lists never meet the raw tokens.
    """
    counts = count_alpha(lines_of(spark, tables_dir), FOLD_LINE)
    entries = _load_stop_words(spark, tables_dir)
    total = counts.agg(F.sum("cnt")).scalar()
    matched = (entries.join(counts, entries["entry"] == counts["word"])
               .groupBy("list_name")
               .agg(F.count(F.lit(1)).alias("n_matching"), F.sum("cnt").alias("tokens_removed")))
    sizes = (read_table(spark, tables_dir, "stop_lists").groupBy("list_name")
             .agg(F.count_distinct("entry").alias("n_entries")))
    removed = F.coalesce(F.col("tokens_removed"), F.lit(0))
    return (sizes.join(matched, "list_name", "left")
            .select("list_name", "n_entries",
                    F.coalesce("n_matching", F.lit(0)).alias("n_matching"),
                    removed.alias("tokens_removed"),
                    F.when(total > 0, removed.cast("double") / total).alias("share_removed")))


def wordcount_stop_words_per_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-folded counts once per stop list, each without its own entries.

    The vocabulary is counted once.  Each distinct word is then repeated
    once per list name (a generator, not a join), and one anti join on
    ``(list_name, word)`` removes each list's own entries.
    """
    counts = count_alpha(lines_of(spark, tables_dir), FOLD_LINE)
    entries = _load_stop_words(spark, tables_dir)
    # The names of the lists (a handful of rows of a side table) become a literal array.
    lists = read_table(spark, tables_dir, "stop_lists").select("list_name").distinct()
    names = sorted(r.list_name for r in lists.collect())
    if not names:
        return spark.createDataFrame([], "list_name string, word string, cnt bigint")
    per_list = counts.select(F.explode(F.array(*[F.lit(n) for n in names])).alias("list_name"),
                             "word", "cnt")
    stops = entries.select("list_name", F.col("entry").alias("word"))
    return remove_stop_words(per_list, stops, keys=["list_name"])


# ---------------------------------------------------------------- reference SQL

LOAD_STOP_WORDS_SQL = """
SELECT DISTINCT list_name, entry FROM stop_lists WHERE entry IS NOT NULL
"""

STOP_LIST_AUDIT_SQL = r"""
SELECT entry_id, list_name, entry,
  CASE WHEN entry IS NULL THEN 'null'
       WHEN entry = '' THEN 'empty'
       WHEN line_no > min(line_no) OVER (PARTITION BY list_name, entry) THEN 'repeated'
       WHEN regexp_matches(entry, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$') THEN 'white_space'
       WHEN regexp_matches(entry, '[^a-z]') THEN 'not_letters'
       ELSE 'ok' END AS problem
FROM stop_lists
"""

STOP_LIST_COVERAGE_SQL = f"""
WITH c AS ({WORDCOUNT_FOLD_LINE_SQL}),
e AS (SELECT DISTINCT list_name, entry FROM stop_lists),
n AS (SELECT sum(cnt) AS total FROM c)
SELECT e.list_name, count(e.entry)::BIGINT AS n_entries, count(c.word)::BIGINT AS n_matching,
       coalesce(sum(c.cnt), 0)::BIGINT AS tokens_removed,
       CASE WHEN (SELECT total FROM n) > 0
            THEN coalesce(sum(c.cnt), 0)::DOUBLE / (SELECT total FROM n) END AS share_removed
FROM e LEFT JOIN c ON e.entry = c.word
GROUP BY e.list_name
"""

WORDCOUNT_STOP_WORDS_PER_LIST_SQL = f"""
WITH c AS ({WORDCOUNT_FOLD_LINE_SQL}),
l AS (SELECT DISTINCT list_name FROM stop_lists)
SELECT l.list_name, c.word, c.cnt FROM l, c
WHERE NOT EXISTS (SELECT 1 FROM stop_lists s
                  WHERE s.list_name = l.list_name AND s.entry = c.word)
"""
