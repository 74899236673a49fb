"""Submitted count jobs: checking each request, running every accepted one
over the lines of its corpora, and delivering results to output folders.

All accepted requests run in one Spark plan.  Lines are tokenized once per
tokenizer mode that some request needs (and only for the files of corpora
such requests name), counted per file, and only then joined to the requests
that name those files.  A corpus named twice by a request joins twice and so
counts twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.text import alpha_tokens, boundary_tokens, fold_line, fold_token
from lexitally.operators.counting import count_words, drop_empty_tokens, remove_stop_words
from lexitally.operators.ranking import most_frequent
from lexitally.plans.wordcount import CASED, FOLD_LINE, FOLD_TOKEN
from lexitally.session import new_work_dir
from lexitally.sinks.fs import path_exists
from lexitally.sinks.stored import materialize
from lexitally.sinks.text import write_counts
from lexitally.sources.tables import read_table

KNOWN_JOBS = ("wordcount_boundary", "wordcount_fold_line", "wordcount_stop_words",
              "wordcount_cased", "wordcount_fold_token", "most_used_word")
STOP_WORDS_JOB = "wordcount_stop_words"
MOST_USED_JOB = "most_used_word"
BOUNDARY = "boundary"

# Output file format of each job: plain ``word<TAB>cnt`` or a JSON-quoted word.
FORMAT_OF_JOB = {
    "wordcount_boundary": "tsv", "wordcount_fold_line": "tsv", "wordcount_stop_words": "tsv",
    "wordcount_cased": "json_tsv", "wordcount_fold_token": "json_tsv", "most_used_word": "json_tsv",
}


def check_requests(requests: DataFrame, files: DataFrame, stop_lists: DataFrame) -> DataFrame:
    """Every request with ``accepted`` and ``reason`` added.

    Checks run in order and the first failure is the reason: ``unknown_job``
    (NULL or not exactly a known job), ``no_input`` (NULL or empty corpora),
    ``unknown_corpus`` (a name matching no corpus of the file table),
    ``bad_option`` (a stop list given to another job, or naming no list),
    ``output_exists`` (an earlier accepted request, by submission time then
    id, names the same output).  The last check only orders the requests
    naming one output folder, a small group.
    """
    known = files.where(F.col("corpus").isNotNull()).select("corpus").distinct()
    named = requests.select("request_id", F.explode("corpora").alias("corpus"))
    unknown = (named.join(known, "corpus", "left_anti").select("request_id").distinct()
               .withColumn("has_unknown", F.lit(True)))
    lists = (stop_lists.select(F.col("list_name").alias("stop_list")).distinct()
             .withColumn("list_known", F.lit(True)))
    job = F.col("job")
    first_failure = (
        F.when(job.isNull() | ~job.isin(*KNOWN_JOBS), F.lit("unknown_job"))
        .when(F.col("corpora").isNull() | (F.size("corpora") == 0), F.lit("no_input"))
        .when(F.coalesce("has_unknown", F.lit(False)), F.lit("unknown_corpus"))
        .when(F.col("stop_list").isNotNull()
              & ((job != STOP_WORDS_JOB) | F.col("list_known").isNull()), F.lit("bad_option")))
    checked = (requests.join(unknown, "request_id", "left").join(lists, "stop_list", "left")
               .withColumn("reason", first_failure))
    order = Window.partitionBy("output", F.col("reason").isNull()).orderBy("submitted_at",
                                                                           "request_id")
    taken = (F.col("reason").isNull()) & (F.row_number().over(order) > 1)
    checked = checked.withColumn("reason", F.when(taken, F.lit("output_exists"))
                                 .otherwise(F.col("reason")))
    return (checked.withColumn("accepted", F.col("reason").isNull())
            .drop("has_unknown", "list_known"))


def checked_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_requests(read_table(spark, tables_dir, "count_requests"),
                          read_table(spark, tables_dir, "text_files"),
                          read_table(spark, tables_dir, "stop_lists"))


def validate_count_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's outcome: ``request_id, accepted, reason``."""
    return checked_requests(spark, tables_dir).select("request_id", "accepted", "reason")


def _mode(job: F.Column, case_sensitive: F.Column) -> F.Column:
    cased = F.coalesce(case_sensitive, F.lit(False))
    return (F.when(job == "wordcount_boundary", F.lit(BOUNDARY))
            .when(job.isin("wordcount_fold_line", STOP_WORDS_JOB),
                  F.when(cased, F.lit(CASED)).otherwise(F.lit(FOLD_LINE)))
            .when(job == "wordcount_cased", F.lit(CASED))
            .otherwise(F.lit(FOLD_TOKEN)))


def count_by_mode(lines: DataFrame, file_modes: DataFrame) -> DataFrame:
    """Counts per corpus in every tokenizer mode that some request needs:
    ``corpus, mode, word, cnt``, for ``file_modes`` (``file_id, corpus, modes``).

    One pass over the lines: each line carries its file's set of modes (at
    most four), is tokenized once per mode, and one aggregate counts
    ``(corpus, mode, word)``.  ``file_modes`` should be a stored table: Spark
    splits the lines of a huge file over several tasks only if nothing is
    aggregated between the shuffle and the join.
    """
    per_mode = (lines.join(file_modes, "file_id")
                .select("corpus", F.explode("modes").alias("mode"), "line"))
    mode, line = F.col("mode"), F.col("line")
    tokens = (F.when(mode == BOUNDARY, boundary_tokens(line))
              .when(mode == FOLD_LINE, alpha_tokens(fold_line(line)))
              .otherwise(alpha_tokens(line)))
    words = per_mode.select("corpus", "mode", F.explode(tokens).alias("word"))
    words = words.withColumn(
        "word", F.when(F.col("mode") == FOLD_TOKEN, fold_token("word")).otherwise(F.col("word")))
    return count_words(drop_empty_tokens(words), ["corpus", "mode"])


def run_requests(accepted: DataFrame, files: DataFrame, lines: DataFrame,
                 stop_lists: DataFrame) -> DataFrame:
    """Results of the ``accepted`` requests: ``request_id, word, cnt``."""
    # The accepted requests and the files they name are small control tables
    # feeding several branches below; they are written once, and read back
    # with their sizes known so that joins against the lines can broadcast
    # them.
    spark = accepted.sparkSession
    work = new_work_dir(spark, "run_requests")
    accepted = materialize(accepted.select("request_id", "job", "case_sensitive", "stop_list",
                                           "corpora"), f"{work}/accepted")
    # A corpus that a request names twice has two rows here and counts double.
    namings = materialize(
        accepted.select("request_id", _mode(F.col("job"), F.col("case_sensitive")).alias("mode"),
                        F.explode("corpora").alias("corpus")), f"{work}/namings")
    file_modes = materialize(namings.select("corpus", "mode").distinct()
                             .join(files.select("file_id", "corpus"), "corpus")
                             .groupBy("file_id", "corpus").agg(F.collect_set("mode").alias("modes")),
                             f"{work}/file_modes")

    # Most-used-word requests keep one row each; they are split from the
    # others before the per-request totals, so no total is computed twice.
    top_ids = accepted.where(F.col("job") == MOST_USED_JOB).select("request_id")
    joined = count_by_mode(lines, file_modes).join(namings, ["corpus", "mode"])

    def totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy("request_id", "word").agg(F.sum("cnt").alias("cnt"))

    stops = (accepted.where((F.col("job") == STOP_WORDS_JOB) & F.col("stop_list").isNotNull())
             .select("request_id", "stop_list")
             .join(stop_lists.where(F.col("entry").isNotNull())
                   .select(F.col("list_name").alias("stop_list"), F.col("entry").alias("word")),
                   "stop_list")
             .select("request_id", "word"))
    plain = remove_stop_words(totals(joined.join(top_ids, "request_id", "left_anti")), stops,
                              keys=["request_id"])
    top = most_frequent(totals(joined.join(top_ids, "request_id", "left_semi")), ["request_id"])
    return plain.unionByName(top.select("request_id", "word", "cnt"))


def files_to_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results of every accepted request: ``request_id, word, cnt``."""
    accepted = checked_requests(spark, tables_dir).where(F.col("accepted"))
    return run_requests(accepted, read_table(spark, tables_dir, "text_files"),
                        read_table(spark, tables_dir, "text_lines"),
                        read_table(spark, tables_dir, "stop_lists"))


# ---------------------------------------------------------------- delivery

@dataclass(frozen=True)
class Delivery:
    request_id: int
    output: str | None
    status: str  # delivered, already_delivered, rejected, blocked or failed
    detail: str | None


def deliver_requests(spark: SparkSession, tables_dir: str,
                     locate: Callable[[str], str] = lambda output: output) -> list[Delivery]:
    """Validate every request, run the accepted ones whose output folder is
    missing, and write each result in its job's format, ordered by word.

    ``locate`` maps a request's output string to the folder written.  A
    folder that exists is never touched: with a success marker it counts as
    delivered by an earlier run (so a restart reruns only the missing ones);
    without one it is a leftover of a stopped write and is reported as
    blocked.  Returns one outcome per request.
    """
    checked = checked_requests(spark, tables_dir)
    # The request table is a small job queue; its rows drive one write each.
    rows = checked.select("request_id", "accepted", "reason", "job", "output").collect()
    outcomes, pending = [], []
    for r in sorted(rows, key=lambda r: r.request_id):
        if not r.accepted:
            outcomes.append(Delivery(r.request_id, r.output, "rejected", r.reason))
            continue
        folder = locate(r.output)
        if path_exists(spark, folder):
            done = path_exists(spark, f"{folder}/_SUCCESS")
            outcomes.append(Delivery(r.request_id, r.output,
                                     "already_delivered" if done else "blocked",
                                     None if done else "incomplete output folder left untouched"))
            continue
        pending.append(r)
    if pending:
        ids = [r.request_id for r in pending]
        accepted = checked.where(F.col("request_id").isin(ids))
        results = run_requests(accepted, read_table(spark, tables_dir, "text_files"),
                               read_table(spark, tables_dir, "text_lines"),
                               read_table(spark, tables_dir, "stop_lists"))
        stored = new_work_dir(spark, "deliver_requests")
        results.write.partitionBy("request_id").parquet(stored)
        results = spark.read.schema(results.schema).parquet(stored)
        for r in pending:
            try:
                write_counts(results.where(F.col("request_id") == r.request_id)
                             .select("word", "cnt"), locate(r.output), FORMAT_OF_JOB[r.job])
                outcomes.append(Delivery(r.request_id, r.output, "delivered", None))
            except Exception as err:  # whatever stops one delivery, the others go on
                outcomes.append(Delivery(r.request_id, r.output, "failed", str(err)[:500]))
    return sorted(outcomes, key=lambda d: d.request_id)


# ---------------------------------------------------------------- reference SQL

VALIDATE_COUNT_REQUESTS_SQL = """
WITH known AS (SELECT DISTINCT corpus FROM text_files WHERE corpus IS NOT NULL),
bad_corpus AS (
  SELECT DISTINCT request_id FROM (SELECT request_id, unnest(corpora) AS corpus FROM count_requests) n
  WHERE n.corpus IS NULL OR n.corpus NOT IN (SELECT corpus FROM known)),
lists AS (SELECT DISTINCT list_name FROM stop_lists),
pre AS (
  SELECT r.*,
    CASE WHEN job IS NULL OR job NOT IN ('wordcount_boundary', 'wordcount_fold_line',
              'wordcount_stop_words', 'wordcount_cased', 'wordcount_fold_token', 'most_used_word')
           THEN 'unknown_job'
         WHEN corpora IS NULL OR len(corpora) = 0 THEN 'no_input'
         WHEN request_id IN (SELECT request_id FROM bad_corpus) THEN 'unknown_corpus'
         WHEN stop_list IS NOT NULL AND (job <> 'wordcount_stop_words'
              OR stop_list NOT IN (SELECT list_name FROM lists)) THEN 'bad_option'
    END AS reason
  FROM count_requests r)
SELECT request_id,
       reason IS NULL AND rn = 1 AS accepted,
       CASE WHEN reason IS NULL AND rn > 1 THEN 'output_exists' ELSE reason END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY output, reason IS NULL
                                   ORDER BY submitted_at, request_id) AS rn FROM pre)
"""

_FOLD_LINE_SQL = "lower(replace(line, chr(304), 'i' || chr(775)))"

FILES_TO_COUNTS_SQL = rf"""
WITH v AS ({VALIDATE_COUNT_REQUESTS_SQL}),
acc AS (SELECT r.* FROM count_requests r JOIN v USING (request_id) WHERE v.accepted),
namings AS (SELECT request_id, job, coalesce(case_sensitive, false) AS cs, stop_list,
                   unnest(corpora) AS corpus FROM acc),
lines AS (SELECT n.request_id, n.job, n.cs, n.stop_list, l.line
          FROM namings n JOIN text_files f ON f.corpus = n.corpus
          JOIN text_lines l ON l.file_id = f.file_id),
toks AS (
  SELECT request_id, job, stop_list,
         unnest(regexp_split_to_array(regexp_replace(line,
           '[ \t\x0B\f]*((?:[\p{{L}}\p{{Nd}}][\p{{L}}\p{{Nd}}\p{{Mn}}]*|_+)+)[ \t\x0B\f]*',
           chr(10) || '\1' || chr(10), 'g'), '[\r\n]')) AS word
  FROM lines WHERE job = 'wordcount_boundary'
  UNION ALL
  SELECT request_id, job, stop_list,
         unnest(regexp_extract_all(CASE WHEN cs THEN line ELSE {_FOLD_LINE_SQL} END, '[a-zA-Z]+'))
  FROM lines WHERE job IN ('wordcount_fold_line', 'wordcount_stop_words')
  UNION ALL
  SELECT request_id, job, stop_list, unnest(regexp_extract_all(line, '[a-zA-Z]+'))
  FROM lines WHERE job = 'wordcount_cased'
  UNION ALL
  SELECT request_id, job, stop_list, lower(unnest(regexp_extract_all(line, '[a-zA-Z]+')))
  FROM lines WHERE job IN ('wordcount_fold_token', 'most_used_word')),
counts AS (SELECT request_id, job, stop_list, word, count(*)::BIGINT AS cnt
           FROM toks WHERE word <> '' GROUP BY request_id, job, stop_list, word),
kept AS (SELECT * FROM counts c
         WHERE NOT (job = 'wordcount_stop_words' AND EXISTS (
           SELECT 1 FROM stop_lists s WHERE s.list_name = c.stop_list AND s.entry = c.word)))
SELECT request_id, word, cnt FROM kept WHERE job <> 'most_used_word'
UNION ALL
SELECT request_id, arg_min(word, (-cnt, word)) AS word, max(cnt)::BIGINT AS cnt
FROM kept WHERE job = 'most_used_word' GROUP BY request_id
"""
