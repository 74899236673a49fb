"""Stored tables maintained across runs, streaming jobs resumed from their
checkpoints, and delivery of count requests to output folders."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lexitally.plans.corpus import (
    DAILY_SCHEMA,
    current_counts,
    daily_new_file_counts,
    merge_file_versions,
    write_daily_counts,
)
from lexitally.plans.requests import deliver_requests, files_to_counts
from lexitally.plans.shards import merged_counts, upsert_runs, upsert_shard_counts
from lexitally.plans.wordcount import lines_of
from lexitally.sinks.stored import read_stored
from lexitally.sources.tables import read_table
from lexitally.streaming import feed


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_in_batches_equals_one_shot(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    runs = read_table(spark, folder, "shard_counts")
    expected = _set(upsert_shard_counts(spark, folder))
    store = f"{scratch}/store"
    days = sorted(r.d for r in runs.select(F.to_date("written_at").alias("d")).distinct().collect())
    for day in days:  # runs arrive day by day, in written_at order
        upsert_runs(spark, store, runs.where(F.to_date("written_at") == F.lit(day)))
    assert _set(merged_counts(spark, store)) == expected
    before = _set(read_stored(spark, store, "shard_id bigint, run_id bigint, word string, "
                                            "cnt bigint, bucket int"))
    upsert_runs(spark, store, runs)  # applying every run again changes nothing
    after = _set(read_stored(spark, store, "shard_id bigint, run_id bigint, word string, "
                                           "cnt bigint, bucket int"))
    assert before == after


def test_versions_merge_in_batches(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    files = read_table(spark, folder, "text_files")
    lines = lines_of(spark, folder)
    one_shot = f"{scratch}/one"
    merge_file_versions(spark, one_shot, files, lines)
    expected = _set(current_counts(spark, one_shot))
    batched = f"{scratch}/batched"
    months = sorted(r.m for r in files.select(F.month("added_at").alias("m")).distinct().collect())
    for month in months:
        merge_file_versions(spark, batched, files.where(F.month("added_at") == month), lines)
    merge_file_versions(spark, batched, files, lines)  # a replay is a no-op
    assert _set(current_counts(spark, batched)) == expected


def test_rerunning_a_day_replaces_only_that_day(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    store = f"{scratch}/daily"
    write_daily_counts(spark, folder, store)
    parts = sorted(p for p in os.listdir(store) if p.startswith("day="))
    untouched = {p: sorted(os.listdir(f"{store}/{p}")) for p in parts[1:]}
    first_day = parts[0].split("=", 1)[1]
    before = _set(read_stored(spark, store, DAILY_SCHEMA))
    write_daily_counts(spark, folder, store, days=[first_day])
    assert {p: sorted(os.listdir(f"{store}/{p}")) for p in parts[1:]} == untouched
    assert _set(read_stored(spark, store, DAILY_SCHEMA)) == before
    total = daily_new_file_counts(spark, folder).agg(F.sum("cnt")).first()[0]
    assert total == sum(r[1] for r in before)


def _split_feed(data_dir, scratch, pieces=3, in_order=True):
    """Copy the feed into several files to stream from, in arrival
    (``ingested_at``) order or as the table stores it."""
    table = pq.read_table(f"{data_dir}/odd/line_feed.parquet")
    table = table.sort_by("ingested_at") if in_order else table
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = f"{scratch}/part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("job", ["words", "windows", "sources", "ingest", "quarantine"])
def test_stream_resumes_without_double_counting(spark, data_dir, scratch, job):
    pieces = _split_feed(data_dir, f"{scratch}", 3)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    run = {
        "words": lambda: feed.count_feed_words(spark, inbox, out, ck),
        "windows": lambda: feed.count_feed_windows(spark, inbox, out, ck),
        "sources": lambda: feed.count_feed_sources(spark, inbox, out, ck),
        "ingest": lambda: feed.ingest_feed(spark, inbox, out, ck),
        "quarantine": lambda: feed.quarantine_feed(spark, inbox, out, ck),
    }[job]
    for i, piece in enumerate(pieces):
        os.rename(piece, f"{inbox}/part-{i}.parquet")
        run()  # each run stops when it has caught up; the next resumes
    run()  # nothing new: no change
    odd = f"{data_dir}/odd"
    if job == "words":
        got = feed.current_values(spark, out, ["word"], ["cnt"])
        expected = feed.streaming_wordcount(spark, odd)
    elif job == "windows":
        got = feed.window_counts(spark, out)
        expected = feed.streaming_windowed_wordcount(spark, odd)
    elif job == "sources":
        got = feed.current_values(spark, out, ["source", "hour_start"], ["n_messages", "n_tokens"])
        expected = feed.streaming_source_activity(spark, odd)
    elif job == "quarantine":
        got = spark.read.parquet(out)
        expected = feed.feed_quarantine(spark, odd)
    else:
        got = spark.read.parquet(out)
        expected = feed.feed_ingest(spark, odd)
    assert _set(got.select(*expected.columns)) == _set(expected)


def test_batches_out_of_order_lose_nothing(spark, data_dir, scratch):
    os.makedirs(f"{scratch}/inbox")
    for i, piece in enumerate(_split_feed(data_dir, scratch, 3, in_order=False)):
        os.rename(piece, f"{scratch}/inbox/part-{i}.parquet")
        feed.count_feed_windows(spark, f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ck")
    expected = _set(feed.streaming_windowed_wordcount(spark, f"{data_dir}/odd"))
    columns = ["window_start", "word", "cnt"]
    assert _set(feed.window_counts(spark, f"{scratch}/out").select(*columns)) == expected
    feed.compact(spark, f"{scratch}/out", ["window_start", "word"], ["cnt"])
    assert _set(feed.window_counts(spark, f"{scratch}/out").select(*columns)) == expected


def test_new_version_without_words_clears_the_old_one(spark, scratch):
    files = spark.createDataFrame(
        [(1, "/a", "c", "2026-01-01"), (2, "/a", "c", "2026-01-02")],
        "file_id bigint, path string, corpus string, day string").withColumn(
        "added_at", F.to_timestamp_ntz("day"))
    lines = spark.createDataFrame([(1, "old words"), (2, "...")], "file_id bigint, line string")
    for file_id, expected in ((1, [("c", "old", 1), ("c", "words", 1)]), (2, [])):
        merge_file_versions(spark, f"{scratch}/s", files.where(F.col("file_id") == file_id), lines)
        assert _set(current_counts(spark, f"{scratch}/s").select("corpus", "word", "cnt")) == expected


def test_deliver_requests_and_restart(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    root = f"{scratch}/results"

    def locate(output):
        return root + "/" + output.split("://", 1)[-1]

    first = deliver_requests(spark, folder, locate)
    delivered = [d for d in first if d.status == "delivered"]
    assert delivered and all(d.status in ("delivered", "rejected") for d in first)
    results = {}
    for r in files_to_counts(spark, folder).collect():
        results.setdefault(r.request_id, {})[r.word] = r.cnt
    for d in delivered:
        out = locate(d.output)
        lines = []
        for name in sorted(os.listdir(out)):
            if name.startswith("part-"):
                lines += open(f"{out}/{name}", encoding="utf-8").read().splitlines()
        assert len(lines) == len(results.get(d.request_id, {}))
    # A restart finds every folder in place and rewrites nothing.
    again = deliver_requests(spark, folder, locate)
    assert {d.request_id for d in again if d.status == "already_delivered"} == \
        {d.request_id for d in delivered}


def test_leftover_output_is_blocked_and_untouched(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    root = f"{scratch}/results"

    def locate(output):
        return root + "/" + output.split("://", 1)[-1]

    accepted = [r for r in validate_rows(spark, folder) if r.accepted]
    target = locate(accepted[0].output)
    os.makedirs(target)
    with open(f"{target}/part-00000", "w") as handle:
        handle.write("partial\n")  # made up: what a stopped write could leave behind
    outcomes = {d.request_id: d for d in deliver_requests(spark, folder, locate)}
    assert outcomes[accepted[0].request_id].status == "blocked"
    assert sorted(os.listdir(target)) == ["part-00000"]
    assert open(f"{target}/part-00000").read() == "partial\n"
    assert all(outcomes[r.request_id].status == "delivered" for r in accepted[1:])


def validate_rows(spark, folder):
    from lexitally.plans.requests import checked_requests

    return checked_requests(spark, folder).select("request_id", "accepted", "output").collect()


def test_closed_windows_are_final(spark, data_dir, scratch):
    pieces = _split_feed(data_dir, scratch, 3)
    # Arrivals seen before the last micro-batch set the watermark it applies.
    earlier = pq.read_table(pieces[0]).column("ingested_at").to_pylist() + \
        pq.read_table(pieces[1]).column("ingested_at").to_pylist()
    cutoff = max(earlier)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    closed, ck = f"{scratch}/closed", f"{scratch}/ck"
    for i, piece in enumerate(pieces):
        os.rename(piece, f"{inbox}/part-{i}.parquet")
        feed.count_feed_windows(spark, inbox, closed, ck, closed_only=True)
    emitted = (spark.read.parquet(closed).groupBy("window_start", "word")
               .agg(F.sum("cnt").alias("cnt")))
    final = feed.streaming_windowed_wordcount(spark, f"{data_dir}/odd")
    # Windows ending 30 minutes (plus a margin) before that watermark's arrivals are closed.
    closed_final = final.where(
        F.col("window_start") + F.expr("INTERVAL 45 MINUTES") < F.lit(cutoff).cast("timestamp"))
    assert closed_final.count() > 0
    emitted_closed = emitted.join(closed_final.select("window_start").distinct(), "window_start")
    assert _set(emitted_closed.select("window_start", "word", "cnt")) == _set(closed_final)
    # Nothing emitted is ever a partial count.
    assert emitted.join(final, ["window_start", "word", "cnt"], "left_anti").count() == 0


def test_bursts_are_reported_once_when_their_hour_is_closed(spark, scratch):
    # A feed made up for this test: (msg_id, produced, arrived, line), times in minutes.
    arrivals = [
        [(1, 10, 10, "storm " * 24), (2, 20, 21, "calm " * 9)],
        [(3, 59, 85, "Storm calm"), (3, 59, 85, "Storm calm"), (4, 70, 71, "storm " * 4)],
        [(5, None, 95, "storm"), (6, 61, 92, "storm " * 90), (7, 100, 101, "storm " * 6 + "calm " * 12)],
        [(8, 1500, 1501, "calm " * 10), (9, 1510, 1510, None)],
    ]
    start = datetime(2026, 3, 1)

    def at(minutes):
        return None if minutes is None else start + timedelta(minutes=minutes)

    inbox, out = f"{scratch}/inbox", f"{scratch}/out"
    os.makedirs(inbox)
    after_each = []
    for i, rows in enumerate(arrivals):
        table = pa.table({
            "msg_id": [r[0] for r in rows], "source": ["a"] * len(rows),
            "produced_at": pa.array([at(r[1]) for r in rows], pa.timestamp("us")),
            "ingested_at": pa.array([at(r[2]) for r in rows], pa.timestamp("us")),
            "line": pa.array([r[3] for r in rows], pa.string())})
        pq.write_table(table, f"{inbox}/part-{i}.parquet")
        feed.report_feed_bursts(spark, inbox, out, f"{scratch}/ck")
        after_each.append(_bursts(feed.reported_bursts(spark, out), start))
    first = {(0, "storm", 25, 0), (0, "calm", 10, 0)}
    second = {(1, "storm", 10, 25), (1, "calm", 12, 10)}
    assert after_each == [[], [], sorted(first), sorted(first | second)]
    # Hour 25 still counts hour 1, but not hour 0.
    assert _bursts(feed.reported_bursts(spark, out, ended=True), start) == sorted(
        first | second | {(25, "calm", 10, 12)})


def _bursts(rows, start):
    seconds = int(start.replace(tzinfo=timezone.utc).timestamp())
    return sorted(tuple(r) for r in rows.select(
        ((F.unix_seconds("hour_start") - seconds) / 3600).cast("int"), "word", "cnt", "before_cnt").collect())
