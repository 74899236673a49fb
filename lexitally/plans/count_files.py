"""Count output files read back as text: parsing them, merging them into one
count table, quarantining malformed lines and summarising each output
folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators.counting import merge_counts
from lexitally.sinks.text import write_counts
from lexitally.sources.count_files import parse_count_lines
from lexitally.sources.tables import read_table


def parsed_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_count_lines(read_table(spark, tables_dir, "count_lines"))


def read_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every count line parsed into word and count, or marked malformed."""
    return parsed_count_lines(spark, tables_dir).select("line_id", "word", "cnt", "malformed")


def quarantine_malformed(parsed: DataFrame, folder: str) -> None:
    """Write the malformed lines, with their line_id, path and raw text, to a
    new folder for inspection."""
    (parsed.where(F.col("malformed")).select("line_id", "path", "format", "line")
     .write.mode("errorifexists").parquet(folder))


def merge_parsed_counts(parsed: DataFrame) -> DataFrame:
    """One 64-bit count per exact word over all well-formed lines."""
    return merge_counts(parsed.where(~F.col("malformed")).select("word", "cnt"))


def merge_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All parsed count files merged into one count per word."""
    return merge_parsed_counts(parsed_count_lines(spark, tables_dir))


def merge_count_files_to(spark: SparkSession, tables_dir: str, output: str,
                         quarantine: str) -> None:
    """Merge the count files, set malformed lines aside in ``quarantine`` and
    write the merged counts as ``word<TAB>cnt`` lines, in word order, to the
    new folder ``output``."""
    parsed = parsed_count_lines(spark, tables_dir)
    quarantine_malformed(parsed, quarantine)
    write_counts(merge_parsed_counts(parsed), output, "tsv")


def count_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per output folder: lines, malformed lines, distinct parsed words,
    total count and words parsed on more than one line.  Two aggregation
    levels (folder and word, then folder) replace distinct aggregates."""
    parsed = parsed_count_lines(spark, tables_dir).withColumn(
        "folder", F.regexp_replace("path", "/[^/]*$", ""))
    per_word = parsed.groupBy("folder", "word").agg(
        F.min("format").alias("format"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("malformed").cast("int")).alias("bad"),
        F.sum("cnt").alias("total"))
    return per_word.groupBy("folder").agg(
        F.min("format").alias("format"),
        F.sum("n").alias("n_lines"),
        F.sum("bad").cast("bigint").alias("n_malformed"),
        F.count("word").alias("n_words"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.when(F.col("word").isNotNull() & (F.col("n") > 1), True)).alias("repeated_words"))


# ---------------------------------------------------------------- reference SQL

PARSE_COUNT_LINES_SQL = r"""
WITH b AS (
  SELECT line_id, path, format,
         CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS body
  FROM count_lines),
s AS (
  SELECT line_id, path, format,
         regexp_matches(body, '(?s)^(.*)\t([0-9]+)\z') AS m,
         regexp_extract(body, '(?s)^(.*)\t([0-9]+)\z', 1) AS w,
         TRY_CAST(regexp_extract(body, '(?s)^(.*)\t([0-9]+)\z', 2) AS BIGINT) AS c
  FROM b),
p AS (
  SELECT line_id, path, format,
         CASE WHEN NOT m THEN NULL
              WHEN format = 'tsv' THEN w
              WHEN format = 'json_tsv'
                   AND regexp_matches(w, '^"(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"\z')
                THEN json_extract_string(w, '$') END AS word,
         CASE WHEN m THEN c END AS cnt
  FROM s)
SELECT line_id, path, format,
       CASE WHEN word IS NOT NULL AND word <> '' AND cnt IS NOT NULL THEN word END AS word,
       CASE WHEN word IS NOT NULL AND word <> '' AND cnt IS NOT NULL THEN cnt END AS cnt,
       NOT (word IS NOT NULL AND word <> '' AND cnt IS NOT NULL) AS malformed
FROM p
"""

READ_COUNT_FILES_SQL = f"""
SELECT line_id, word, cnt, malformed FROM ({PARSE_COUNT_LINES_SQL})
"""

MERGE_COUNT_FILES_SQL = f"""
SELECT word, sum(cnt)::BIGINT AS cnt FROM ({PARSE_COUNT_LINES_SQL}) WHERE NOT malformed GROUP BY word
"""

COUNT_FILE_VALIDATION_SQL = f"""
WITH p AS (SELECT *, regexp_replace(path, '/[^/]*$', '') AS folder FROM ({PARSE_COUNT_LINES_SQL})),
w AS (SELECT folder, word, count(*) AS n FROM p WHERE word IS NOT NULL GROUP BY folder, word)
SELECT p.folder, min(format) AS format, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE malformed)::BIGINT AS n_malformed,
       count(DISTINCT word)::BIGINT AS n_words,
       coalesce(sum(cnt), 0)::BIGINT AS total,
       (SELECT count(*) FROM w WHERE w.folder = p.folder AND w.n > 1)::BIGINT AS repeated_words
FROM p GROUP BY p.folder
"""
