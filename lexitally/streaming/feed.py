"""Jobs over a live feed of lines (``msg_id, source, produced_at,
ingested_at, line``) with Structured Streaming.

Every job reads the feed as a file stream in arrival order and first drops
redelivered messages: ``dropDuplicates("msg_id")`` keeps the set of seen ids
in the state store (RocksDB, so it lives on disk), which makes each message
count once however late its copy arrives.

Results are kept in two ways:

* tables of rows, for ingest and quarantine: Spark's file sink, which commits
  each micro-batch exactly once;
* running counts, for the aggregating jobs: each micro-batch is counted by
  itself and written by ``foreachBatch`` to a folder named by its id.  A
  replayed batch overwrites its own folder, so a restart never double counts.
  The current value of a key is the sum over all batches, which ``compact``
  adds up from time to time.

Each job takes a checkpoint folder; running it again with the same folder
resumes from the saved progress.  Timestamps are UTC (the session time zone
must be UTC, as ``lexitally.session.build_session`` sets it).
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexitally.functions.text import alpha_tokens
from lexitally.operators.counting import count_words
from lexitally.operators.ranking import most_frequent
from lexitally.plans.wordcount import FOLD_TOKEN, alpha_words
from lexitally.session import new_work_dir
from lexitally.sinks.fs import is_directory, path_exists
from lexitally.sources.tables import SCHEMAS, table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"

WINDOW = "10 minutes"
WINDOW_SECONDS = 600
MAX_DELAY = "30 minutes"
BURST_LEAST = 10  # uses in the hour
BURST_FACTOR = 5  # times the hourly average of the day before
TOTALS = "_totals"  # folder of compacted counts; the underscore hides it from table scans


def window_start(ts: str) -> Column:
    """Start of the 10-minute window (aligned to the hour) holding ``ts``."""
    seconds = F.unix_seconds(F.col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(WINDOW_SECONDS)))


# ---------------------------------------------------------------- the stream

def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    The set of seen message ids grows with the feed; the default in-memory
    provider would hold it all on the executors' heaps.
    """
    current = spark.conf.get(STATE_STORE_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB)
        # Commit each micro-batch as a changelog of its state changes rather
        # than a full snapshot.
        spark.conf.set(CHANGELOG_KEY, "true")


def read_feed(spark: SparkSession, feed_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed as a stream, timestamps as UTC instants.

    ``feed_path`` is a folder that receives Parquet files, or one Parquet
    file (read through its folder with a name filter).
    """
    reader = spark.readStream.schema(SCHEMAS["line_feed"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = feed_path.rstrip("/")
    if not is_directory(spark, path):
        reader = reader.option("pathGlobFilter", posixpath.basename(path))
        path = posixpath.dirname(path)
    stream = reader.parquet(path)
    return stream.select(
        "msg_id", "source",
        F.col("produced_at").cast("timestamp").alias("produced_at"),
        F.col("ingested_at").cast("timestamp").alias("ingested_at"),
        "line")


def distinct_messages(feed: DataFrame) -> DataFrame:
    """Each msg_id once: redeliveries are identical copies and are dropped."""
    return feed.dropDuplicates(["msg_id"])


def counted(feed: DataFrame) -> DataFrame:
    """Messages that count in production-time windows: a production time,
    and at most 30 minutes between production and arrival (arriving before
    the production time, from clock skew, counts)."""
    return feed.where(F.col("produced_at").isNotNull()
                      & (F.col("ingested_at") <= F.col("produced_at") + F.expr(f"INTERVAL {MAX_DELAY}")))


def quarantine_reason(feed: DataFrame) -> Column:
    """Why a message cannot be counted in windows, or NULL if it can."""
    produced, ingested = F.col("produced_at"), F.col("ingested_at")
    return (F.when(produced.isNull(), F.lit("no_time"))
            .when(F.col("line").isNull(), F.lit("no_text"))
            .when(produced > ingested, F.lit("future"))
            .when(ingested > produced + F.expr(f"INTERVAL {MAX_DELAY}"), F.lit("too_late")))


# ---------------------------------------------------------------- running

def run_to_parts(messages: DataFrame, count: Callable[[DataFrame], DataFrame], folder: str,
                 checkpoint: str, available_now: bool = True) -> None:
    """Apply ``count`` to each micro-batch and store its rows in a folder named by
    the batch, so a repeated batch replaces itself.  ``current_values`` adds the
    parts up.  With ``available_now`` the query processes everything that has
    arrived and stops; otherwise it keeps running and the caller manages it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        count(batch).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now
             else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()


def run_to_table(rows: DataFrame, folder: str, checkpoint: str,
                 available_now: bool = True) -> None:
    """Append a stream of rows to the Parquet table at ``folder``."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", folder).option("checkpointLocation", checkpoint))
    query = (writer.trigger(availableNow=True) if available_now
             else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()


def _compacted(spark: SparkSession, folder: str) -> int:
    """The last batch that a finished compaction covers, or -1."""
    try:
        found = spark.read.parquet(f"{folder}/{TOTALS}").select("upto").distinct().collect()
    except AnalysisException:  # never compacted
        return -1
    return max((r.upto for r in found if path_exists(spark, f"{folder}/{TOTALS}/upto={r.upto}/_SUCCESS")),
               default=-1)


def current_values(spark: SparkSession, folder: str, keys: list[str],
                   values: list[str]) -> DataFrame:
    """Every key's sums over all batches stored in ``folder``."""
    upto = _compacted(spark, folder)
    parts = (spark.read.option("basePath", folder).parquet(folder)
             .where(F.col("batch_id") > upto).select(*keys, *values))
    if upto >= 0:
        parts = parts.union(spark.read.parquet(f"{folder}/{TOTALS}/upto={upto}").select(*keys, *values))
    return parts.groupBy(*keys).agg(*(F.sum(v).alias(v) for v in values))


def compact(spark: SparkSession, folder: str, keys: list[str], values: list[str]) -> None:
    """Store the sums over all batches so far, so that reading no longer adds up
    each batch.  Run it while no batch is being written; a stopped run changes
    nothing."""
    last = spark.read.option("basePath", folder).parquet(folder).agg(F.max("batch_id")).first()[0]
    if last is not None and last > _compacted(spark, folder):
        current_values(spark, folder, keys, values).write.mode("overwrite").parquet(f"{folder}/{TOTALS}/upto={last}")


# ---------------------------------------------------------------- jobs

def ingest_feed(spark: SparkSession, feed_path: str, table: str, checkpoint: str,
                available_now: bool = True) -> None:
    """Land the feed in ``table`` with each message stored once."""
    use_disk_state(spark)
    run_to_table(distinct_messages(read_feed(spark, feed_path)), table, checkpoint, available_now)


def quarantine_feed(spark: SparkSession, feed_path: str, table: str, checkpoint: str,
                    available_now: bool = True) -> None:
    """Write each distinct message that cannot be counted in windows, whole
    and with its reason, to ``table`` as it arrives."""
    use_disk_state(spark)
    feed = distinct_messages(read_feed(spark, feed_path))
    rows = feed.withColumn("reason", quarantine_reason(feed)).where(F.col("reason").isNotNull())
    run_to_table(rows, table, checkpoint, available_now)


def count_feed_words(spark: SparkSession, feed_path: str, changelog: str, checkpoint: str,
                     available_now: bool = True) -> None:
    """Running token-folded word counts over the distinct messages."""
    use_disk_state(spark)
    run_to_parts(distinct_messages(read_feed(spark, feed_path)),
                 lambda batch: count_words(alpha_words(batch, FOLD_TOKEN)),
                 changelog, checkpoint, available_now)


def count_feed_windows(spark: SparkSession, feed_path: str, changelog: str, checkpoint: str,
                       available_now: bool = True, closed_only: bool = False) -> None:
    """Word counts per 10-minute window of production time.

    Whether a message counts depends on its own two times alone, so running
    counts need no watermark and messages may arrive in any order.

    With ``closed_only`` each window is written once, in append mode, when no
    message that counts can reach it any more: ``changelog`` then receives
    final rows only, ``slot_start, window_start, word, cnt``.  This needs the
    feed to arrive in ``ingested_at`` order across micro-batches.  The watermark
    runs on ``least(produced_at, ingested_at)`` with a 30 minute delay; a message
    that counts arrives at most 30 minutes after it was produced, so it is never
    behind it, even when clocks put production after arrival.
    """
    use_disk_state(spark)
    feed = counted(distinct_messages(read_feed(spark, feed_path)))
    if not closed_only:
        run_to_parts(feed, lambda batch: count_words(
            alpha_words(batch, FOLD_TOKEN, keep=[window_start("produced_at").alias("window_start")]),
            ["window_start"]), changelog, checkpoint, available_now)
        return
    feed = (feed.withColumn("seen", F.least("produced_at", "ingested_at"))
            .withWatermark("seen", MAX_DELAY))
    tokens = alpha_words(feed, FOLD_TOKEN,
                         keep=[F.window("seen", WINDOW).alias("slot"),
                               window_start("produced_at").alias("window_start")])
    counts = (tokens.groupBy("slot", "window_start", "word").count()
              .select(F.col("slot.start").alias("slot_start"), "window_start", "word",
                      F.col("count").alias("cnt")))
    run_to_table(counts, changelog, checkpoint, available_now)


def count_feed_sources(spark: SparkSession, feed_path: str, changelog: str, checkpoint: str,
                       available_now: bool = True) -> None:
    """Running message and token counts per source and production hour."""
    use_disk_state(spark)
    feed = distinct_messages(read_feed(spark, feed_path)).where(F.col("produced_at").isNotNull())

    def activity(batch: DataFrame) -> DataFrame:
        per_message = batch.select(
            "source", F.date_trunc("hour", "produced_at").alias("hour_start"),
            F.coalesce(F.size(alpha_tokens("line")), F.lit(0)).alias("n_tok"))
        return per_message.groupBy("source", "hour_start").agg(
            F.count(F.lit(1)).alias("n_messages"), F.sum("n_tok").cast("bigint").alias("n_tokens"))

    run_to_parts(feed, activity, changelog, checkpoint, available_now)


def word_bursts(hours: DataFrame) -> DataFrame:
    """The hours in which a word is used at least ``BURST_LEAST`` times and
    ``BURST_FACTOR`` times as often as in an average hour of the 24 before:
    ``hour_start, word, cnt, before_cnt``, from counts ``hour_start, word, cnt``."""
    day_before = (Window.partitionBy("word").orderBy(F.unix_seconds("hour_start"))
                  .rangeBetween(-24 * 3600, -3600))
    return (hours.withColumn("before_cnt", F.coalesce(F.sum("cnt").over(day_before), F.lit(0)))
            .where((F.col("cnt") >= BURST_LEAST) & (24 * F.col("cnt") >= BURST_FACTOR * F.col("before_cnt")))
            .select("hour_start", "word", "cnt", "before_cnt"))


def _bursts_between(spark: SparkSession, folder: str, after: Column, upto: Column | None = None) -> DataFrame:
    """Bursts of the hours that end later than ``after`` and, if given, no later than
    ``upto``.  Only these hours' counts and those of the day before are read."""
    end = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    hours = current_values(spark, f"{folder}/hours", ["hour_start", "word"], ["cnt"])
    hours = hours.where(end + F.expr("INTERVAL 24 HOURS") > after)
    if upto is not None:
        hours = hours.where(end <= upto)
    return word_bursts(hours).where(end > after)


def _closed_until(spark: SparkSession, folder: str, batch_id: int | None = None) -> Column:
    """No message that counts can still reach an hour that ends by this time.  With
    ``batch_id``, as it was before that batch."""
    clock = spark.read.schema("latest timestamp, batch_id bigint").parquet(f"{folder}/clock")
    if batch_id is not None:
        clock = clock.where(F.col("batch_id") < batch_id)
    latest = clock.agg(F.unix_micros(F.max("latest"))).first()[0]
    return F.timestamp_micros(F.lit(latest or 0)) - F.expr(f"INTERVAL {MAX_DELAY}")


def report_feed_bursts(spark: SparkSession, feed_path: str, folder: str, checkpoint: str,
                       available_now: bool = True) -> None:
    """Report words that suddenly become frequent, below ``folder``:

    * ``hours``: running word counts per hour of production time;
    * ``clock``: the latest arrival of each micro-batch;
    * ``bursts``: the bursts of each hour, written once, when no message that counts
      can reach the hour any more.

    The feed must arrive in ``ingested_at`` order across micro-batches.  Each batch
    writes folders of its own, so a batch repeated after a stop replaces itself.
    """
    use_disk_state(spark)

    def report(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        (count_words(alpha_words(counted(batch), FOLD_TOKEN,
                                 keep=[F.date_trunc("hour", "produced_at").alias("hour_start")]), ["hour_start"])
         .write.mode("overwrite").parquet(f"{folder}/hours/batch_id={batch_id}"))
        (batch.agg(F.max("ingested_at").alias("latest"))
         .write.mode("overwrite").parquet(f"{folder}/clock/batch_id={batch_id}"))
        batch.unpersist()
        (_bursts_between(session, folder, _closed_until(session, folder, batch_id), _closed_until(session, folder))
         .write.mode("overwrite").parquet(f"{folder}/bursts/batch_id={batch_id}"))

    writer = (distinct_messages(read_feed(spark, feed_path)).writeStream.foreachBatch(report)
              .option("checkpointLocation", checkpoint))
    query = (writer.trigger(availableNow=True) if available_now
             else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()


def reported_bursts(spark: SparkSession, folder: str, ended: bool = False) -> DataFrame:
    """The bursts reported so far.  If the feed has ``ended``, its last hours are
    final as well and are added."""
    columns = ["hour_start", "word", "cnt", "before_cnt"]
    rows = spark.read.option("basePath", f"{folder}/bursts").parquet(f"{folder}/bursts").select(*columns)
    return rows.union(_bursts_between(spark, folder, _closed_until(spark, folder))) if ended else rows


def window_counts(spark: SparkSession, changelog: str) -> DataFrame:
    """Current per-window word counts."""
    return current_values(spark, changelog, ["window_start", "word"], ["cnt"])


# ---------------------------------------------------------------- registered jobs

def _feed(tables_dir: str) -> str:
    return table_path(tables_dir, "line_feed")


def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed landed with each message once."""
    work = new_work_dir(spark, "feed_ingest")
    ingest_feed(spark, _feed(tables_dir), f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table").select(
        "msg_id", "source", "produced_at", "ingested_at", "line")


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be counted in windows, with the reason."""
    work = new_work_dir(spark, "feed_quarantine")
    quarantine_feed(spark, _feed(tables_dir), f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table").select("msg_id", "reason")


def streaming_wordcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts of the feed, each message once."""
    work = new_work_dir(spark, "streaming_wordcount")
    count_feed_words(spark, _feed(tables_dir), f"{work}/changes", f"{work}/checkpoint")
    return current_values(spark, f"{work}/changes", ["word"], ["cnt"])


def streaming_windowed_wordcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 10-minute production window, very late messages dropped."""
    work = new_work_dir(spark, "streaming_windowed_wordcount")
    count_feed_windows(spark, _feed(tables_dir), f"{work}/changes", f"{work}/checkpoint")
    return window_counts(spark, f"{work}/changes").select("window_start", "word", "cnt")


def streaming_most_used_word_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent word of each 10-minute production window."""
    work = new_work_dir(spark, "streaming_most_used_word_per_window")
    count_feed_windows(spark, _feed(tables_dir), f"{work}/changes", f"{work}/checkpoint")
    return most_frequent(window_counts(spark, f"{work}/changes"), ["window_start"])


def streaming_source_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and tokens per feed source and production hour."""
    work = new_work_dir(spark, "streaming_source_activity")
    count_feed_sources(spark, _feed(tables_dir), f"{work}/changes", f"{work}/checkpoint")
    return current_values(spark, f"{work}/changes", ["source", "hour_start"],
                          ["n_messages", "n_tokens"])


def streaming_word_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that suddenly become frequent in the feed, compared with the day before."""
    work = new_work_dir(spark, "streaming_word_bursts")
    report_feed_bursts(spark, _feed(tables_dir), work, f"{work}/checkpoint")
    return reported_bursts(spark, work, ended=True)


# ---------------------------------------------------------------- reference SQL

_DISTINCT_FEED_SQL = "(SELECT DISTINCT ON (msg_id) * FROM line_feed)"

FEED_INGEST_SQL = f"""
SELECT msg_id, source, produced_at, ingested_at, line FROM {_DISTINCT_FEED_SQL}
"""

FEED_QUARANTINE_SQL = f"""
SELECT msg_id, reason FROM (
  SELECT msg_id,
    CASE WHEN produced_at IS NULL THEN 'no_time'
         WHEN line IS NULL THEN 'no_text'
         WHEN produced_at > ingested_at THEN 'future'
         WHEN ingested_at > produced_at + INTERVAL 30 MINUTE THEN 'too_late' END AS reason
  FROM {_DISTINCT_FEED_SQL})
WHERE reason IS NOT NULL
"""

STREAMING_WORDCOUNT_SQL = f"""
SELECT lower(t) AS word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[a-zA-Z]+')) AS t FROM {_DISTINCT_FEED_SQL})
GROUP BY lower(t)
"""

STREAMING_WINDOWED_WORDCOUNT_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, produced_at) AS window_start, lower(t) AS word,
       count(*)::BIGINT AS cnt
FROM (SELECT produced_at, unnest(regexp_extract_all(line, '[a-zA-Z]+')) AS t
      FROM {_DISTINCT_FEED_SQL}
      WHERE produced_at IS NOT NULL AND ingested_at <= produced_at + INTERVAL 30 MINUTE)
GROUP BY 1, 2
"""

STREAMING_MOST_USED_WORD_PER_WINDOW_SQL = f"""
SELECT window_start, arg_min(word, (-cnt, word)) AS word, max(cnt)::BIGINT AS cnt
FROM ({STREAMING_WINDOWED_WORDCOUNT_SQL}) GROUP BY window_start
"""

STREAMING_SOURCE_ACTIVITY_SQL = f"""
SELECT source, date_trunc('hour', produced_at) AS hour_start, count(*)::BIGINT AS n_messages,
       coalesce(sum(len(regexp_extract_all(line, '[a-zA-Z]+'))), 0)::BIGINT AS n_tokens
FROM {_DISTINCT_FEED_SQL} WHERE produced_at IS NOT NULL
GROUP BY 1, 2
"""

STREAMING_WORD_BURSTS_SQL = f"""
WITH hours AS (
  SELECT date_trunc('hour', produced_at) AS hour_start, lower(t) AS word, count(*)::BIGINT AS cnt
  FROM (SELECT produced_at, unnest(regexp_extract_all(line, '[a-zA-Z]+')) AS t
        FROM {_DISTINCT_FEED_SQL}
        WHERE produced_at IS NOT NULL AND ingested_at <= produced_at + INTERVAL 30 MINUTE)
  GROUP BY 1, 2)
SELECT now.hour_start, now.word, now.cnt, coalesce(sum(before.cnt), 0)::BIGINT AS before_cnt
FROM hours AS now LEFT JOIN hours AS before
  ON before.word = now.word AND before.hour_start < now.hour_start
 AND before.hour_start >= now.hour_start - INTERVAL 24 HOUR
WHERE now.cnt >= 10
GROUP BY now.hour_start, now.word, now.cnt
HAVING 24 * now.cnt >= 5 * coalesce(sum(before.cnt), 0)
"""
