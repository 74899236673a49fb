"""Profiles of the text collection: how often words occur, in how many files,
how long they are, how lines look, which files are copies of each other and
which words are frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.text import alpha_tokens, is_blank, token_class
from lexitally.operators.counting import count_words
from lexitally.operators.positions import positions_in_group
from lexitally.operators.ranking import top_k
from lexitally.plans.corpus import FILE_TOKENS_SQL, file_counts
from lexitally.plans.wordcount import (
    CASED,
    FOLD_TOKEN,
    WORDCOUNT_BOUNDARY_SQL,
    WORDCOUNT_CASED_SQL,
    WORDCOUNT_FOLD_LINE_SQL,
    WORDCOUNT_FOLD_TOKEN_SQL,
    alpha_words,
    count_alpha,
    count_boundary,
    lines_of,
)
from lexitally.sources.tables import read_table


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word: the number of files holding it and its total count.

    Counted per ``(file_id, word)`` first, then per word, so no distinct
    aggregate is needed.
    """
    per_file = file_counts(lines_of(spark, tables_dir))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"),
                                        F.sum("cnt").alias("cnt"))


def hapax_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words occurring exactly once in all lines, with that line and file."""
    tokens = alpha_words(lines_of(spark, tables_dir), FOLD_TOKEN, keep=["line_id", "file_id"])
    # With one occurrence, both smallest values come from the same row.
    counted = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("line_id"),
                                         F.min("file_id").alias("file_id"))
    return counted.where(F.col("n") == 1).select("word", "line_id", "file_id")


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences and distinct words by word length."""
    counts = count_alpha(lines_of(spark, tables_dir), FOLD_TOKEN)
    return (counts.groupBy(F.length("word").cast("int").alias("len"))
            .agg(F.sum("cnt").alias("n_tokens"), F.count(F.lit(1)).alias("n_words")))


def file_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, NULL lines, blank lines, CR-ended lines, letter
    tokens and the longest line in code points."""
    lines = read_table(spark, tables_dir, "text_lines")
    line = F.col("line")
    per_line = lines.select(
        "file_id",
        line.isNull().cast("int").alias("is_null"),
        F.coalesce(is_blank(line), F.lit(False)).cast("int").alias("is_blank"),
        F.coalesce(line.endswith("\r"), F.lit(False)).cast("int").alias("is_cr"),
        F.coalesce(F.size(alpha_tokens(line)), F.lit(0)).alias("n_tok"),
        F.char_length(line).alias("chars"))
    return per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("is_null").cast("bigint").alias("n_null"),
        F.sum("is_blank").cast("bigint").alias("n_blank"),
        F.sum("is_cr").cast("bigint").alias("n_cr"),
        F.sum("n_tok").cast("bigint").alias("n_tokens"),
        F.max("chars").cast("bigint").alias("max_chars"))


def case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words written in more than one case form, with each form's count.

    The window below groups the forms of one lowercased base, which are few
    (at most one per case pattern), so its groups stay small.
    """
    forms = count_alpha(lines_of(spark, tables_dir), CASED)
    with_base = forms.select(F.lower("word").alias("base"), F.col("word").alias("form"), "cnt")
    n_forms = F.count(F.lit(1)).over(Window.partitionBy("base"))
    return (with_base.withColumn("n_forms", n_forms).where(F.col("n_forms") > 1)
            .select("base", "form", "cnt"))


def fold_order_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words whose count differs between lowercasing whole lines before
    finding letters and lowercasing the letters found.

    The two orders disagree only on lines where lowercasing creates ASCII
    letters from other characters (KELVIN SIGN, dotted capital I): exactly
    the non-ASCII lines whose lowercased form holds more ASCII letters than
    the line itself.  One pass over the lines emits, for every token, its
    token-folded count; and for those few lines, a correction of +1 for each
    line-folded token and -1 for each token-folded one.  One aggregate then
    gives both counts of every word: ``cnt_token`` and ``cnt_token +
    correction``.
    """
    line = F.col("line")
    letters = F.length(F.regexp_replace(line, "[^a-zA-Z]", ""))
    folded_letters = F.length(F.regexp_replace(F.lower(line), "[^a-z]", ""))
    special = F.coalesce(line.rlike("[^\\x00-\\x7F]") & (folded_letters != letters),
                         F.lit(False))

    def tagged(tokens, fold, t, d):
        return F.transform(tokens, lambda x: F.struct(
            (F.lower(x) if fold else x).alias("word"), F.lit(t).alias("t"), F.lit(d).alias("d")))

    by_token = alpha_tokens(line)
    plain = tagged(by_token, True, 1, 0)
    corrections = F.concat(tagged(alpha_tokens(F.lower(line)), False, 0, 1),
                           tagged(by_token, True, 0, -1))
    items = F.when(special, F.concat(plain, corrections)).otherwise(plain)
    rows = lines_of(spark, tables_dir).select(F.explode(items).alias("i"))
    sums = rows.groupBy(F.col("i.word").alias("word")).agg(
        F.sum("i.t").alias("cnt_token"), F.sum("i.d").alias("d"))
    return (sums.where(F.col("d") != 0)
            .select("word", (F.col("cnt_token") + F.col("d")).alias("cnt_line"), "cnt_token"))


def token_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary tokens split into word, number, space and other classes:
    occurrences and distinct tokens per class.  Tokens are counted first and
    each distinct token is classified once."""
    counts = count_boundary(lines_of(spark, tables_dir))
    return (counts.groupBy(token_class("word").alias("class"))
            .agg(F.sum("cnt").alias("n_tokens"), F.count(F.lit(1)).alias("n_distinct")))


def top_k_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent token-folded words with their rank."""
    return top_k(count_alpha(lines_of(spark, tables_dir), FOLD_TOKEN), k)


def approx_heavy_hitters(spark: SparkSession, tables_dir: str,
                         support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all tokens, with their count.

    The per-word counts come from the partial-then-final aggregate, whose
    shuffle carries one row per distinct word per task; the estimate is
    therefore exact, well inside the allowed error of half the support.
    """
    counts = count_alpha(lines_of(spark, tables_dir), FOLD_TOKEN)
    total = counts.agg(F.sum("cnt")).scalar()
    return (counts.where(F.col("cnt") >= F.lit(support) * total)
            .select("word", F.col("cnt").alias("est_cnt")))


# ---------------------------------------------------------------- duplicate files

def file_fingerprints(lines: DataFrame) -> DataFrame:
    """One row per file: its line count and two independent 64-bit XOR sums
    of hashes of (position, line).

    Each line is reduced to two 64-bit content hashes before anything is
    shuffled, so only ids and hashes move, never the text.  Positions are
    computed per block of line numbers, so a huge file is spread over many
    tasks, and the XOR sums are combined map-side.  Two files get equal
    fingerprints when their lines are equal position by position (NULL
    equal to NULL); unequal files collide with a chance of about 2^-128.
    """
    content = [F.col("line").isNull(), F.coalesce(F.col("line"), F.lit(""))]
    hashed = lines.select("file_id", "line_no",
                          F.xxhash64(F.lit(1), *content).alias("c1"),
                          F.xxhash64(F.lit(2), *content).alias("c2"))
    ranked = positions_in_group(hashed, ["file_id"], "line_no")
    return ranked.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64(F.col("pos"), F.col("c1"))).alias("h1"),
        F.bit_xor(F.xxhash64(F.col("pos"), F.col("c2"))).alias("h2"))


def duplicate_groups(lines: DataFrame) -> DataFrame:
    """Files identical line for line to at least one other file:
    ``file_id, group_id`` (the group's smallest file_id) ``, n_files``."""
    prints = file_fingerprints(lines)
    groups = (prints.groupBy("n", "h1", "h2")
              .agg(F.min("file_id").alias("group_id"), F.count(F.lit(1)).alias("n_files"))
              .where(F.col("n_files") > 1))
    return prints.join(groups, ["n", "h1", "h2"]).select("file_id", "group_id", "n_files")


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of files whose contents are identical line for line."""
    return duplicate_groups(read_table(spark, tables_dir, "text_lines"))


def wordcount_unique_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-folded counts reading each group of identical files once (its
    smallest file_id)."""
    skipped = (duplicate_files(spark, tables_dir)
               .where(F.col("file_id") != F.col("group_id")).select("file_id"))
    lines = lines_of(spark, tables_dir).join(skipped, "file_id", "left_anti")
    return count_words(alpha_words(lines, FOLD_TOKEN))


# ---------------------------------------------------------------- reference SQL

DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT file_id)::BIGINT AS n_files, count(*)::BIGINT AS cnt
FROM ({FILE_TOKENS_SQL}) GROUP BY word
"""

HAPAX_WORDS_SQL = """
SELECT word, min(line_id) AS line_id, min(file_id) AS file_id
FROM (SELECT line_id, file_id, lower(unnest(regexp_extract_all(line, '[a-zA-Z]+'))) AS word
      FROM text_lines)
GROUP BY word HAVING count(*) = 1
"""

WORD_LENGTH_HISTOGRAM_SQL = f"""
SELECT length(word)::INTEGER AS len, sum(cnt)::BIGINT AS n_tokens, count(*)::BIGINT AS n_words
FROM ({WORDCOUNT_FOLD_TOKEN_SQL}) GROUP BY length(word)
"""

_WS_CLASS = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}"
             r"\x{2029}\x{202F}\x{205F}\x{3000}]")

FILE_LINE_STATS_SQL = rf"""
SELECT file_id, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE line IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE regexp_full_match(line, '{_WS_CLASS}*'))::BIGINT AS n_blank,
       count(*) FILTER (WHERE suffix(line, chr(13)))::BIGINT AS n_cr,
       coalesce(sum(len(regexp_extract_all(line, '[a-zA-Z]+'))), 0)::BIGINT AS n_tokens,
       max(length(line))::BIGINT AS max_chars
FROM text_lines GROUP BY file_id
"""

CASE_VARIANTS_SQL = f"""
SELECT lower(word) AS base, word AS form, cnt FROM ({WORDCOUNT_CASED_SQL})
QUALIFY count(*) OVER (PARTITION BY lower(word)) > 1
"""

FOLD_ORDER_DIFFERENCES_SQL = f"""
SELECT coalesce(a.word, b.word) AS word, coalesce(a.cnt, 0)::BIGINT AS cnt_line,
       coalesce(b.cnt, 0)::BIGINT AS cnt_token
FROM ({WORDCOUNT_FOLD_LINE_SQL}) a FULL JOIN ({WORDCOUNT_FOLD_TOKEN_SQL}) b ON a.word = b.word
WHERE coalesce(a.cnt, 0) <> coalesce(b.cnt, 0)
"""

TOKEN_CLASS_COUNTS_SQL = rf"""
SELECT CASE WHEN regexp_matches(word, '\p{{L}}') THEN 'word'
            WHEN regexp_matches(word, '\p{{Nd}}') THEN 'number'
            WHEN regexp_full_match(word, '{_WS_CLASS}+') THEN 'space'
            ELSE 'other' END AS class,
       sum(cnt)::BIGINT AS n_tokens, count(*)::BIGINT AS n_distinct
FROM ({WORDCOUNT_BOUNDARY_SQL}) GROUP BY 1
"""

TOP_K_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY cnt DESC, word)::INTEGER AS rank, word, cnt
FROM ({WORDCOUNT_FOLD_TOKEN_SQL}) ORDER BY cnt DESC, word LIMIT 100
"""

APPROX_HEAVY_HITTERS_SQL = f"""
SELECT word, cnt AS est_cnt FROM ({WORDCOUNT_FOLD_TOKEN_SQL})
WHERE cnt >= 0.001 * (SELECT sum(cnt) FROM ({WORDCOUNT_FOLD_TOKEN_SQL}))
"""

DUPLICATE_FILES_SQL = """
WITH f AS (SELECT file_id, list(line ORDER BY line_no) AS content FROM text_lines GROUP BY file_id),
g AS (SELECT content, min(file_id) AS group_id, count(*) AS n_files FROM f
      GROUP BY content HAVING count(*) > 1)
SELECT f.file_id, g.group_id, g.n_files::BIGINT AS n_files FROM f JOIN g USING (content)
"""

WORDCOUNT_UNIQUE_FILES_SQL = f"""
WITH f AS (SELECT file_id, list(line ORDER BY line_no) AS content FROM text_lines GROUP BY file_id),
keep AS (SELECT min(file_id) AS file_id FROM f GROUP BY content)
SELECT word, count(*)::BIGINT AS cnt FROM ({FILE_TOKENS_SQL}) t
WHERE t.file_id IN (SELECT file_id FROM keep) GROUP BY word
"""
