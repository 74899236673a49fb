"""Count tables written by separate shard jobs: merging them, comparing a
rerun with the run before it, and keeping a merged table up to date as runs
arrive.

A run is one write of one shard's counts (``shard_id, run_id, word, cnt,
written_at``).  A shard may be rerun, and a file may have been loaded twice,
repeating rows exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.operators.counting import merge_counts
from lexitally.session import new_work_dir
from lexitally.sinks.stored import materialize, read_stored, replace_partitions
from lexitally.sources.tables import read_table

SHARD_COLUMNS = ["shard_id", "run_id", "word", "cnt", "written_at"]


def merge_partial_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum every partial count row, as given, into one 64-bit count per word."""
    return merge_counts(read_table(spark, tables_dir, "shard_counts").select("word", "cnt"))


def run_order(rows: DataFrame) -> DataFrame:
    """One row per run: ``shard_id, run_id, written_at, n_back`` where
    ``n_back`` is 1 for the shard's latest run (by written_at, then run_id),
    2 for the one before, and so on.  The window sees one row per run of a
    shard, a handful, however many rows the runs hold."""
    runs = rows.select("shard_id", "run_id", "written_at").distinct()
    latest_first = Window.partitionBy("shard_id").orderBy(F.col("written_at").desc(),
                                                          F.col("run_id").desc())
    return runs.withColumn("n_back", F.row_number().over(latest_first))


def rerun_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every shard with two or more runs, the words whose count differs
    between its latest run (new) and the run before it (old).  Exact repeated
    rows count once; an absent word counts 0."""
    rows = read_table(spark, tables_dir, "shard_counts").select(*SHARD_COLUMNS).distinct()
    roles = (run_order(rows).where(F.col("n_back") <= 2)
             .withColumn("has_old", F.max("n_back").over(Window.partitionBy("shard_id")) == 2)
             .where(F.col("has_old")).select("shard_id", "run_id", "n_back"))
    tagged = rows.join(roles, ["shard_id", "run_id"])
    per_word = tagged.groupBy("shard_id", "word").agg(
        F.sum(F.when(F.col("n_back") == 2, F.col("cnt")).otherwise(0)).alias("old_cnt"),
        F.sum(F.when(F.col("n_back") == 1, F.col("cnt")).otherwise(0)).alias("new_cnt"))
    return per_word.where(F.col("old_cnt") != F.col("new_cnt"))


# ---------------------------------------------------------------- upserted runs

STORE_SCHEMA = ("shard_id bigint, run_id bigint, written_at timestamp_ntz, "
                "word string, cnt bigint, bucket int")


def upsert_runs(spark: SparkSession, store: str, runs: DataFrame, buckets: int = 64) -> None:
    """Upsert shard count runs into the table at ``store``, keyed by shard
    and word.

    Each shard keeps only its current run: the one with the latest
    ``written_at``, ties broken by the larger ``run_id``.  A run newer than a
    shard's stored run replaces all of that shard's rows; an older or the
    same run changes nothing, so applying a run again leaves the table
    unchanged.  Exact repeated rows count once.  The table is partitioned by
    a hash bucket of the shard and only buckets holding a replaced shard are
    rewritten.
    """
    stored = read_stored(spark, store, STORE_SCHEMA)
    rows = runs.select(*SHARD_COLUMNS).distinct()
    newest = (run_order(rows).where(F.col("n_back") == 1)
              .select("shard_id", "run_id", "written_at"))
    current = stored.select("shard_id", F.struct("written_at", "run_id").alias("cur")).distinct()
    winners = materialize(
        newest.join(current, "shard_id", "left")
        .where(F.col("cur").isNull() | (F.struct("written_at", "run_id") > F.col("cur")))
        .select("shard_id", "run_id",
                F.pmod(F.xxhash64("shard_id"), F.lit(buckets)).cast("int").alias("bucket")),
        new_work_dir(spark, "upsert_runs"))
    if winners.isEmpty():
        return
    touched = winners.select("bucket").distinct()
    kept = (stored.join(touched, "bucket", "left_semi")
            .join(winners.select("shard_id"), "shard_id", "left_anti"))
    fresh = (rows.join(winners, ["shard_id", "run_id"])
             .groupBy("shard_id", "run_id", "written_at", "word", "bucket")
             .agg(F.sum("cnt").alias("cnt")))
    new_rows = kept.unionByName(fresh.select(*kept.columns))
    # Dynamic overwrite stages the new buckets and swaps them in at commit,
    # so reading the old buckets in the same job is safe.
    replace_partitions(new_rows, store, ["bucket"], ["shard_id", "word"])


def merged_counts(spark: SparkSession, store: str) -> DataFrame:
    """Merged counts of the current runs in ``store``: ``word, cnt,
    n_shards``."""
    rows = read_stored(spark, store, STORE_SCHEMA)
    return rows.groupBy("word").agg(F.sum("cnt").alias("cnt"),
                                    F.count(F.lit(1)).alias("n_shards"))


def upsert_shard_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged counts of every shard's current run, maintained by upserting
    the runs into a stored table."""
    store = new_work_dir(spark, "upsert_shard_counts")
    upsert_runs(spark, store, read_table(spark, tables_dir, "shard_counts"))
    return merged_counts(spark, store)


# ---------------------------------------------------------------- reference SQL

MERGE_PARTIAL_COUNTS_SQL = """
SELECT word, sum(cnt)::BIGINT AS cnt FROM shard_counts GROUP BY word
"""

_RUNS_SQL = """
runs AS (
  SELECT shard_id, run_id,
         row_number() OVER (PARTITION BY shard_id ORDER BY written_at DESC, run_id DESC) AS n_back
  FROM (SELECT DISTINCT shard_id, run_id, written_at FROM shard_counts)),
rows AS (SELECT DISTINCT shard_id, run_id, word, cnt, written_at FROM shard_counts)
"""

RERUN_DIFFERENCES_SQL = f"""
WITH {_RUNS_SQL},
pairs AS (SELECT shard_id FROM runs GROUP BY shard_id HAVING max(n_back) >= 2)
SELECT r.shard_id, r.word,
       sum(CASE WHEN n.n_back = 2 THEN r.cnt ELSE 0 END)::BIGINT AS old_cnt,
       sum(CASE WHEN n.n_back = 1 THEN r.cnt ELSE 0 END)::BIGINT AS new_cnt
FROM rows r JOIN runs n USING (shard_id, run_id)
WHERE n.n_back <= 2 AND r.shard_id IN (SELECT shard_id FROM pairs)
GROUP BY r.shard_id, r.word
HAVING sum(CASE WHEN n.n_back = 2 THEN r.cnt ELSE 0 END)
    <> sum(CASE WHEN n.n_back = 1 THEN r.cnt ELSE 0 END)
"""

UPSERT_SHARD_COUNTS_SQL = f"""
WITH {_RUNS_SQL}
SELECT word, sum(cnt)::BIGINT AS cnt, count(DISTINCT r.shard_id)::BIGINT AS n_shards
FROM rows r JOIN runs n USING (shard_id, run_id)
WHERE n.n_back = 1
GROUP BY word
"""
