"""Word counts over the shared documents table (``doc_id, text, lang,
source``).  A document's text is treated like one line that may itself hold
line breaks: the boundary tokenizer cuts it at CR and LF, and the letter
tokenizer treats line breaks like any other separator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators.counting import merge_counts
from lexitally.operators.ranking import most_frequent
from lexitally.plans.wordcount import (
    CASED,
    FOLD_LINE,
    FOLD_TOKEN,
    WORDCOUNT_BOUNDARY_SQL,
    alpha_sql,
    count_alpha,
    count_boundary,
)
from lexitally.session import new_work_dir
from lexitally.sources.tables import read_table


def document_lines(spark: SparkSession, tables_dir: str, *keys: str) -> DataFrame:
    """Each document's text as column ``line``, with the ``keys`` columns."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select(*keys, F.col("text").alias("line"))


def wordcount_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count ASCII-letter words of every document, whole text lowercased first."""
    return count_alpha(document_lines(spark, tables_dir), FOLD_LINE)


def wordcount_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-folded word counts per language (NULL language is one group)."""
    return count_alpha(document_lines(spark, tables_dir, "lang"), FOLD_TOKEN, keys=["lang"])


def count_by_source(docs: DataFrame, folder: str) -> DataFrame:
    """Count each source's documents as its own shard, store one count table
    per source (a partition of ``folder``), and merge the stored shard tables
    into one count per word."""
    shards = count_alpha(docs, FOLD_TOKEN, keys=["source"])
    (shards.repartitionByRange("source", "word").write.mode("errorifexists")
     .partitionBy("source").parquet(folder))
    stored = docs.sparkSession.read.parquet(folder)
    return merge_counts(stored.select("word", "cnt"))


def most_used_word_per_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent token-folded word of each language of the documents
    (NULL language is one group); a tie goes to the smallest word."""
    counts = count_alpha(document_lines(spark, tables_dir, "lang"), FOLD_TOKEN, keys=["lang"])
    return most_frequent(counts, ["lang"])


def merge_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-source shard counts of the documents, merged into one table."""
    folder = new_work_dir(spark, "merge_by_source")
    return count_by_source(document_lines(spark, tables_dir, "source"), folder)


def documents_wordcount_boundary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word, number and punctuation run of the documents, case kept."""
    return count_boundary(document_lines(spark, tables_dir))


def documents_wordcount_cased(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII-letter words of the documents, case kept."""
    return count_alpha(document_lines(spark, tables_dir), CASED)


def documents_most_used_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent token-folded word of the documents."""
    return most_frequent(count_alpha(document_lines(spark, tables_dir), FOLD_TOKEN))


# ---------------------------------------------------------------- reference SQL

WORDCOUNT_DOCUMENTS_SQL = f"""
SELECT t AS word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({alpha_sql("text", FOLD_LINE)}) AS t FROM documents)
GROUP BY t
"""

_DOC_FOLD_TOKEN_SQL = f"""
SELECT lower(t) AS word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({alpha_sql("text", CASED)}) AS t FROM documents)
GROUP BY lower(t)
"""

WORDCOUNT_BY_LANG_SQL = f"""
SELECT lang, lower(t) AS word, count(*)::BIGINT AS cnt
FROM (SELECT lang, unnest({alpha_sql("text", CASED)}) AS t FROM documents)
GROUP BY lang, lower(t)
"""

MERGE_BY_SOURCE_SQL = _DOC_FOLD_TOKEN_SQL

MOST_USED_WORD_PER_LANG_SQL = f"""
SELECT lang, arg_min(word, (-cnt, word)) AS word, max(cnt)::BIGINT AS cnt
FROM ({WORDCOUNT_BY_LANG_SQL}) GROUP BY lang
"""

DOCUMENTS_WORDCOUNT_BOUNDARY_SQL = (
    WORDCOUNT_BOUNDARY_SQL.replace("regexp_replace(line,", "regexp_replace(text,")
    .replace("FROM text_lines", "FROM documents"))

DOCUMENTS_WORDCOUNT_CASED_SQL = f"""
SELECT t AS word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({alpha_sql("text", CASED)}) AS t FROM documents)
GROUP BY t
"""

DOCUMENTS_MOST_USED_WORD_SQL = f"""
SELECT word, cnt FROM ({_DOC_FOLD_TOKEN_SQL}) ORDER BY cnt DESC, word LIMIT 1
"""
