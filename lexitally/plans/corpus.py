"""Word counts broken down by file, corpus and day, and stores of counts
that are kept up to date as files are added.

The raw lines are never shuffled by file (one file may hold a large share
of all lines): they are counted per ``(file_id, word)``, and only those counts
are joined to the file table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexitally.operators.counting import merge_counts
from lexitally.operators.ranking import most_frequent, top_k_per_group
from lexitally.plans.wordcount import (
    CASED,
    FOLD_TOKEN,
    alpha_sql,
    alpha_words,
    count_alpha,
    count_boundary,
    lines_of,
)
from lexitally.session import new_work_dir
from lexitally.sinks.stored import materialize, read_stored, replace_partitions
from lexitally.sources.tables import read_table
from lexitally.sources.text import corpus_lines
from lexitally.sources.text import scan_text_lines as _scan_text_lines


def file_counts(lines: DataFrame) -> DataFrame:
    """Token-folded counts per file: ``file_id, word, cnt``."""
    return count_alpha(lines, FOLD_TOKEN, keys=["file_id"])


def by_file_attribute(per_file: DataFrame, files: DataFrame, attribute: str) -> DataFrame:
    """Sum per-file counts into counts per ``attribute`` of the file (for
    example its corpus); a NULL attribute is one group."""
    return merge_counts(per_file.join(files.select("file_id", attribute), "file_id")
                        .select(attribute, "word", "cnt"), keys=[attribute])


def counts_by_file_attribute(lines: DataFrame, files: DataFrame, attribute: str) -> DataFrame:
    """Token-folded counts per ``attribute`` of each line's file.  Lines are
    counted per ``(file_id, word)`` and only those counts meet the file table."""
    return by_file_attribute(file_counts(lines), files, attribute)


def corpus_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-folded counts per corpus: ``corpus, word, cnt``."""
    files = read_table(spark, tables_dir, "text_files")
    return counts_by_file_attribute(lines_of(spark, tables_dir), files, "corpus")


def _file_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_files").select("file_id", F.to_date("added_at").alias("day"))


def _counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts_by_file_attribute(lines_of(spark, tables_dir), _file_days(spark, tables_dir), "day")


# ---------------------------------------------------------------- registered jobs

def wordcount_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-folded word counts of every file."""
    return file_counts(lines_of(spark, tables_dir))


def wordcount_per_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-folded word counts of every corpus (NULL corpus is one group)."""
    return corpus_counts(spark, tables_dir)


def most_used_word_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent word of every file with at least one token."""
    return most_frequent(file_counts(lines_of(spark, tables_dir)), ["file_id"])


def most_used_word_per_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent word of every corpus with at least one token."""
    return most_frequent(corpus_counts(spark, tables_dir), ["corpus"])


def most_used_word_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent word of the files added on each UTC day."""
    return most_frequent(_counts_by_day(spark, tables_dir), ["day"])


def vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day with new files: their tokens, how many of their words no earlier day
    brought, and how many different words there are so far."""
    counts = _counts_by_day(spark, tables_dir)
    first = (counts.groupBy("word").agg(F.min("day").alias("day"))
             .groupBy("day").agg(F.count(F.lit(1)).alias("new_words")))
    tokens = counts.groupBy("day").agg(F.sum("cnt").alias("n_tokens"))
    days = _file_days(spark, tables_dir).select("day").distinct()
    so_far = Window.orderBy("day")  # one row per day
    return (days.join(tokens, "day", "left").join(first, "day", "left")
            .select("day", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_tokens", "new_words")))
            .withColumn("total_words", F.sum("new_words").over(so_far)))


def wordcount_boundary_per_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every word, number and punctuation token of each corpus."""
    files = read_table(spark, tables_dir, "text_files")
    return by_file_attribute(count_boundary(lines_of(spark, tables_dir), ["file_id"]), files, "corpus")


def relative_frequency_by_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word's share of its corpus's tokens (corpora that are not NULL).

    Corpus totals are a separate small aggregate joined back, rather than a
    window over each corpus, so no corpus's vocabulary lands in one task.
    """
    counts = corpus_counts(spark, tables_dir).where(F.col("corpus").isNotNull())
    totals = counts.groupBy("corpus").agg(F.sum("cnt").alias("total"))
    return (counts.join(totals, "corpus")
            .select("corpus", "word", "cnt",
                    (F.col("cnt").cast("double") / F.col("total")).alias("share")))


def top_words_per_corpus(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of every corpus that is not NULL."""
    counts = corpus_counts(spark, tables_dir).where(F.col("corpus").isNotNull())
    return top_k_per_group(counts, ["corpus"], k)


def vocabulary_per_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines, tokens and distinct words of every corpus with a file."""
    files = read_table(spark, tables_dir, "text_files").select("file_id", "corpus")
    lines = read_table(spark, tables_dir, "text_lines")
    lines_per_file = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    file_side = (files.join(lines_per_file, "file_id", "left")
                 .groupBy("corpus")
                 .agg(F.count(F.lit(1)).alias("n_files"),
                      F.coalesce(F.sum("n"), F.lit(0)).alias("n_lines")))
    token_side = (corpus_counts(spark, tables_dir).groupBy("corpus")
                  .agg(F.sum("cnt").alias("n_tokens"), F.count(F.lit(1)).alias("n_words"))
                  .withColumnRenamed("corpus", "t_corpus"))
    joined = file_side.join(token_side, file_side["corpus"].eqNullSafe(token_side["t_corpus"]),
                            "left")
    return joined.select("corpus", "n_files", "n_lines",
                         F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
                         F.coalesce("n_words", F.lit(0)).alias("n_words"))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct words of every corpus with at least one token.

    Words are folded into HyperLogLog sketches (2^14 buckets, about 0.8 %
    relative error) as they are tokenized; each task sends one partial sketch
    per corpus, and no word crosses the network.
    """
    files = read_table(spark, tables_dir, "text_files").select("file_id", "corpus")
    tokens = alpha_words(lines_of(spark, tables_dir).join(files, "file_id"), FOLD_TOKEN, keep=["corpus"])
    return (tokens.groupBy("corpus").agg(F.hll_sketch_agg("word", lg_config_k).alias("s"))
            .select("corpus", F.hll_sketch_estimate("s").cast("double").alias("n_words")))


def scan_text_lines(spark: SparkSession, tables_dir: str, corpus: str = "poetry") -> DataFrame:
    """All lines of one corpus's files with each line's path and position."""
    return _scan_text_lines(spark, tables_dir, corpus)


UNION_CORPORA = ("poetry", "letters", "poetry")


def union_inputs(spark: SparkSession, tables_dir: str,
                 corpora: Sequence[str] = UNION_CORPORA) -> DataFrame:
    """Token-folded counts over several corpora read as one input; a corpus
    named twice is read twice."""
    return count_alpha(corpus_lines(spark, tables_dir, corpora), FOLD_TOKEN)


# ---------------------------------------------------------------- counts by day

DAILY_SCHEMA = "word string, cnt bigint, day date"


def write_daily_counts(spark: SparkSession, tables_dir: str, store: str,
                       days: Sequence[str] | None = None) -> None:
    """Count the words of the files added on each day and write each day as
    its own partition of the table at ``store``.  With ``days`` only those
    days are recounted, and only their partitions are replaced."""
    files = read_table(spark, tables_dir, "text_files").select(
        "file_id", F.to_date("added_at").alias("day"))
    lines = lines_of(spark, tables_dir)
    if days is not None:
        files = files.where(F.col("day").isin([F.lit(d).cast("date") for d in days]))
        lines = lines.join(files.select("file_id"), "file_id", "left_semi")
    daily = counts_by_file_attribute(lines, files, "day")
    touched = (files.select("day").distinct() if days is None else
               spark.createDataFrame([(d,) for d in days], "day string").select(F.col("day").cast("date")))
    replace_partitions(daily.select("word", "cnt", "day"), store, ["day"], ["word"], touched)


def daily_new_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-folded counts of the files added on each UTC day, written as one
    partition per day and read back."""
    store = new_work_dir(spark, "daily_new_file_counts")
    write_daily_counts(spark, tables_dir, store)
    return read_stored(spark, store, DAILY_SCHEMA).select("day", "word", "cnt")


# ---------------------------------------------------------------- current versions

VERSIONS_SCHEMA = "path string, file_id bigint, added_at timestamp_ntz, corpus string, bucket int"
COUNTS_SCHEMA = "path string, file_id bigint, corpus string, word string, cnt bigint, bucket int"


def _bucket(path_col: str = "path", buckets: int = 64):
    return F.pmod(F.xxhash64(F.col(path_col)), F.lit(buckets)).cast("int")


def merge_file_versions(spark: SparkSession, store: str, new_files: DataFrame,
                        lines: DataFrame, buckets: int = 64) -> None:
    """Merge newly added file versions into the count store at ``store``.

    The store keeps, for every path, its current version (latest
    ``added_at``, then largest ``file_id``) and that version's word counts,
    both partitioned by a hash bucket of the path.  A new version that
    supersedes the stored one replaces its counts; an older or identical one
    changes nothing, so merging the same files again is a no-op.  Only the
    buckets holding a changed path are rewritten.
    """
    versions_path, counts_path = f"{store}/versions", f"{store}/counts"
    stored_versions = read_stored(spark, versions_path, VERSIONS_SCHEMA)
    stored_counts = read_stored(spark, counts_path, COUNTS_SCHEMA)

    latest = F.max(F.struct("added_at", "file_id", "corpus")).alias("v")
    incoming = (new_files.groupBy("path").agg(latest)
                .select("path", "v.added_at", "v.file_id", "v.corpus")
                .withColumn("bucket", _bucket("path", buckets)))
    old = stored_versions.select("path", F.struct("added_at", "file_id").alias("old_key"))
    changed = materialize(
        incoming.join(old, "path", "left")
        .where(F.col("old_key").isNull() | (F.struct("added_at", "file_id") > F.col("old_key")))
        .drop("old_key"),
        new_work_dir(spark, "merge_file_versions"))
    if changed.isEmpty():
        return
    touched = changed.select("bucket").distinct()

    kept_versions = (stored_versions.join(touched, "bucket", "left_semi")
                     .join(changed.select("path"), "path", "left_anti"))
    new_versions = kept_versions.unionByName(changed.select(*kept_versions.columns))

    changed_lines = lines.join(changed.select("file_id"), "file_id", "left_semi")
    fresh_counts = (file_counts(changed_lines)
                    .join(changed.select("file_id", "path", "corpus", "bucket"), "file_id"))
    kept_counts = (stored_counts.join(touched, "bucket", "left_semi")
                   .join(changed.select("path"), "path", "left_anti"))
    new_counts = kept_counts.unionByName(fresh_counts.select(*kept_counts.columns))

    # Dynamic overwrite writes to a staging folder and swaps the touched
    # buckets in at commit, so reading the old buckets here is safe and a
    # failed run leaves the store as it was.  Counts go first: a rerun after
    # a stop between the two writes recomputes the same change.
    replace_partitions(new_counts, counts_path, ["bucket"], ["path", "word"], touched)
    replace_partitions(new_versions, versions_path, ["bucket"], ["path"])


def current_counts(spark: SparkSession, store: str) -> DataFrame:
    """Counts per corpus and word over the current versions in ``store``."""
    counts = read_stored(spark, f"{store}/counts", COUNTS_SCHEMA)
    return merge_counts(counts.select("corpus", "word", "cnt"), keys=["corpus"])


def current_corpus_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-folded counts per corpus over the current version of every path,
    maintained through the version store."""
    store = new_work_dir(spark, "current_corpus_counts")
    files = read_table(spark, tables_dir, "text_files")
    merge_file_versions(spark, store, files, lines_of(spark, tables_dir))
    return current_counts(spark, store)


# ---------------------------------------------------------------- reference SQL

FILE_TOKENS_SQL = f"""
SELECT l.file_id, lower(t) AS word
FROM (SELECT file_id, unnest({alpha_sql("line", CASED)}) AS t FROM text_lines) l
"""

WORDCOUNT_PER_FILE_SQL = f"""
SELECT file_id, word, count(*)::BIGINT AS cnt FROM ({FILE_TOKENS_SQL}) GROUP BY file_id, word
"""

WORDCOUNT_PER_CORPUS_SQL = f"""
SELECT f.corpus, t.word, count(*)::BIGINT AS cnt
FROM ({FILE_TOKENS_SQL}) t JOIN text_files f USING (file_id)
GROUP BY f.corpus, t.word
"""

MOST_USED_WORD_PER_FILE_SQL = f"""
SELECT file_id, arg_min(word, (-cnt, word)) AS word, max(cnt)::BIGINT AS cnt
FROM ({WORDCOUNT_PER_FILE_SQL}) GROUP BY file_id
"""

MOST_USED_WORD_PER_CORPUS_SQL = f"""
SELECT corpus, arg_min(word, (-cnt, word)) AS word, max(cnt)::BIGINT AS cnt
FROM ({WORDCOUNT_PER_CORPUS_SQL}) GROUP BY corpus
"""

RELATIVE_FREQUENCY_BY_CORPUS_SQL = f"""
SELECT corpus, word, cnt, cnt::DOUBLE / sum(cnt) OVER (PARTITION BY corpus) AS share
FROM ({WORDCOUNT_PER_CORPUS_SQL}) WHERE corpus IS NOT NULL
"""

TOP_WORDS_PER_CORPUS_SQL = f"""
SELECT corpus, rank::INTEGER AS rank, word, cnt FROM (
  SELECT corpus, word, cnt, row_number() OVER (PARTITION BY corpus ORDER BY cnt DESC, word) AS rank
  FROM ({WORDCOUNT_PER_CORPUS_SQL}) WHERE corpus IS NOT NULL)
WHERE rank <= 10
"""

VOCABULARY_PER_CORPUS_SQL = f"""
WITH fs AS (
  SELECT f.corpus, count(*) AS n_files, coalesce(sum(l.n), 0) AS n_lines
  FROM text_files f LEFT JOIN (SELECT file_id, count(*) AS n FROM text_lines GROUP BY file_id) l
    USING (file_id)
  GROUP BY f.corpus),
ts AS (
  SELECT corpus, sum(cnt) AS n_tokens, count(*) AS n_words FROM ({WORDCOUNT_PER_CORPUS_SQL})
  GROUP BY corpus)
SELECT fs.corpus, fs.n_files::BIGINT AS n_files, fs.n_lines::BIGINT AS n_lines,
       coalesce(ts.n_tokens, 0)::BIGINT AS n_tokens, coalesce(ts.n_words, 0)::BIGINT AS n_words
FROM fs LEFT JOIN ts ON fs.corpus IS NOT DISTINCT FROM ts.corpus
"""

SCAN_TEXT_LINES_SQL = """
SELECT l.file_id, f.path, l.line_no, l.line
FROM text_lines l JOIN text_files f USING (file_id)
WHERE f.corpus = 'poetry'
"""

UNION_INPUTS_SQL = f"""
SELECT lower(t) AS word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({alpha_sql("l.line", CASED)}) AS t
      FROM text_lines l JOIN text_files f USING (file_id)
      JOIN (VALUES ('poetry'), ('letters'), ('poetry')) AS n(corpus) ON f.corpus = n.corpus)
GROUP BY lower(t)
"""

DAILY_NEW_FILE_COUNTS_SQL = f"""
SELECT f.added_at::DATE AS day, t.word, count(*)::BIGINT AS cnt
FROM ({FILE_TOKENS_SQL}) t JOIN text_files f USING (file_id)
GROUP BY f.added_at::DATE, t.word
"""

MOST_USED_WORD_PER_DAY_SQL = f"""
SELECT day, arg_min(word, (-cnt, word)) AS word, max(cnt)::BIGINT AS cnt
FROM ({DAILY_NEW_FILE_COUNTS_SQL}) GROUP BY day
"""

VOCABULARY_GROWTH_SQL = f"""
WITH c AS ({DAILY_NEW_FILE_COUNTS_SQL}),
n AS (SELECT day, count(*) AS new_words FROM (SELECT word, min(day) AS day FROM c GROUP BY word) GROUP BY day),
t AS (SELECT day, sum(cnt) AS n_tokens FROM c GROUP BY day)
SELECT day, coalesce(n_tokens, 0)::BIGINT AS n_tokens, coalesce(new_words, 0)::BIGINT AS new_words,
       sum(coalesce(new_words, 0)) OVER (ORDER BY day)::BIGINT AS total_words
FROM (SELECT DISTINCT added_at::DATE AS day FROM text_files) LEFT JOIN t USING (day) LEFT JOIN n USING (day)
"""

CURRENT_CORPUS_COUNTS_SQL = f"""
WITH cur AS (
  SELECT file_id, corpus FROM (
    SELECT file_id, corpus,
           row_number() OVER (PARTITION BY path ORDER BY added_at DESC, file_id DESC) AS r
    FROM text_files) WHERE r = 1)
SELECT cur.corpus, t.word, count(*)::BIGINT AS cnt
FROM ({FILE_TOKENS_SQL}) t JOIN cur USING (file_id)
GROUP BY cur.corpus, t.word
"""
