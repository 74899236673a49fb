"""Jobs on small tables whose results were worked out by hand.  All rows are
made up for these tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lexitally.plans.count_files import count_file_validation
from lexitally.plans.profile import file_line_stats, fold_order_differences
from lexitally.plans.requests import deliver_requests, validate_count_requests
from lexitally.plans.shards import rerun_differences
from lexitally.plans.stop_lists import stop_list_audit, stop_list_coverage, wordcount_stop_words_per_list
from lexitally.sources.tables import SCHEMAS, table_path
from lexitally.streaming.feed import feed_quarantine, streaming_source_activity


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(2026, 3, 1, hour, minute)


@pytest.fixture()
def store(spark, scratch):
    """Write tables given as lists of rows; returns their folder."""
    def write(**tables: list[tuple]) -> str:
        for name, rows in tables.items():
            spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(scratch, name))
        return scratch

    return write


def rows_of(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def lines(*texts: str | None, file_id: int = 1) -> list[tuple]:
    return [(100 * file_id + i, file_id, i, text) for i, text in enumerate(texts)]


def test_rerun_differences(spark, store):
    folder = store(shard_counts=[
        (1, 10, "a", 5, at(1)), (1, 10, "b", 2, at(1)), (1, 10, "c", 1, at(1)), (1, 10, "c", 1, at(1)),
        (1, 11, "a", 5, at(2)), (1, 11, "b", 3, at(2)), (1, 11, "d", 4, at(2)),
        (2, 20, "a", 1, at(1)),
        # Equal times: the larger run is the later one; run 29 is too old to matter.
        (3, 29, "x", 9, at(1)), (3, 30, "x", 1, at(2)), (3, 31, "x", 2, at(2))])
    assert rows_of(rerun_differences(spark, folder)) == {
        (1, "b", 2, 3), (1, "c", 1, 0), (1, "d", 0, 4), (3, "x", 1, 2)}


REQUESTS = [
    (1, at(3), "wordcount_cased", ["news"], "/o", None, None),
    (2, at(2), "wordcount_fold_line", ["news"], "/o", True, None),
    (3, at(1), "most_used_word ", ["news"], "/a", None, None),
    (4, at(1), None, ["news"], "/b", None, None),
    (5, at(1), "most_used_word", [], "/c", None, None),
    (6, at(1), "most_used_word", None, "/d", None, None),
    (7, at(1), "most_used_word", ["news", "other"], "/p", None, None),
    (8, at(1), "wordcount_cased", ["news"], "/e", None, "core"),
    (9, at(1), "wordcount_stop_words", ["news"], "/f", None, "missing"),
    (10, at(1), "most_used_word", [None], "/g", None, None),
    (11, at(2), "most_used_word", ["news", "news"], "/p", None, None),
    (12, at(1), "wordcount_stop_words", ["news"], "/q", None, "core"),
]
REQUEST_TABLES = {
    "count_requests": REQUESTS,
    "text_files": [(1, "/n", "news", "none", 1, at(0)), (2, "/u", None, "none", 1, at(0))],
    "stop_lists": [(1, "core", 1, "the")],
}


def test_validate_count_requests(spark, store):
    outcome = {r.request_id: (r.accepted, r.reason)
               for r in validate_count_requests(spark, store(**REQUEST_TABLES)).collect()}
    reasons = {1: "output_exists", 2: None, 3: "unknown_job", 4: "unknown_job", 5: "no_input", 6: "no_input",
               7: "unknown_corpus", 8: "bad_option", 9: "bad_option", 10: "unknown_corpus", 11: None, 12: None}
    assert outcome == {i: (reason is None, reason) for i, reason in reasons.items()}


def test_one_failed_delivery_stops_no_other(spark, store, tmp_path):
    folder = store(**REQUEST_TABLES, text_lines=lines("the cat", "The end"))
    (tmp_path / "file").write_text("in the way of a folder")
    outcomes = {d.request_id: d.status for d in deliver_requests(
        spark, folder, lambda output: f"{tmp_path}/{'file' if output == '/o' else 'results'}{output}")}
    assert outcomes.pop(2) == "failed"
    assert {i for i, status in outcomes.items() if status == "delivered"} == {11, 12}
    assert len(outcomes) == len(REQUESTS) - 1 and "failed" not in outcomes.values()


def test_stop_list_audit(spark, store):
    entries = [("l", 1, "the", "ok"), ("l", 2, None, "null"), ("l", 3, "", "empty"), ("l", 4, "the", "repeated"),
               ("m", 1, "the", "ok"), ("l", 5, " a", "white_space"), ("l", 6, "The", "not_letters"),
               ("l", 7, "a ", "white_space"), ("l", 8, "", "empty")]
    folder = store(stop_lists=[(i, name, no, entry) for i, (name, no, entry, _) in enumerate(entries)])
    assert rows_of(stop_list_audit(spark, folder)) == {
        (i, name, entry, problem) for i, (name, _, entry, problem) in enumerate(entries)}


def test_a_list_of_nulls_is_still_a_list(spark, store):
    folder = store(stop_lists=[(1, "nulls", 1, None), (2, "l", 1, "a"), (3, "l", 2, "a")], text_lines=lines("a b A"))
    assert rows_of(stop_list_coverage(spark, folder)) == {("nulls", 0, 0, 0, 0.0), ("l", 1, 1, 2, 2 / 3)}
    assert rows_of(wordcount_stop_words_per_list(spark, folder)) == {("nulls", "a", 2), ("nulls", "b", 1), ("l", "b", 1)}


def test_count_file_validation(spark, store):
    found = [("/out/one/part-0", "tsv", "a\t1"), ("/out/one/part-0", "tsv", "bad"), ("/out/one/part-1", "tsv", "a\t2"),
             ("/out/one/part-1", "tsv", "b\t3"), ("/out/two/part-0", "json_tsv", '"a"\t5'), ("/out/three/part-0", "tsv", "")]
    folder = store(count_lines=[(i, *row) for i, row in enumerate(found)])
    assert rows_of(count_file_validation(spark, folder)) == {
        ("/out/one", "tsv", 4, 1, 2, 6, 1), ("/out/two", "json_tsv", 1, 0, 1, 5, 0), ("/out/three", "tsv", 1, 1, 0, 0, 0)}


def test_file_line_stats(spark, store):
    folder = store(text_lines=lines("ab cd\r", None, " \t", "", "é1x") + lines(None, file_id=2))
    assert rows_of(file_line_stats(spark, folder)) == {(1, 5, 1, 2, 1, 3, 6), (2, 1, 1, 0, 0, 0, None)}


def test_fold_order_differences(spark, store):
    # KELVIN SIGN and dotted capital I become letters only if the whole line is lowercased.
    folder = store(text_lines=lines("King king", "İx", "plain Plain"))
    assert rows_of(fold_order_differences(spark, folder)) == {("king", 2, 1), ("ing", 0, 1), ("i", 1, 0)}


def test_feed_checks_and_activity(spark, store):
    late = (7, "web", at(10), at(12), "f")
    folder = store(line_feed=[
        (1, "web", at(10), at(10, 1), "a b"), (2, "web", None, at(10), None), (3, "web", at(10), at(10), None),
        (4, "web", at(10, 5), at(10), "c"), (5, "web", at(10), at(10, 31), "d D"), (6, "web", at(10), at(10, 30), "e"),
        late, late, (8, "web", at(10), at(10), " "), (9, None, at(11), at(11), "g")])
    assert rows_of(feed_quarantine(spark, folder)) == {
        (2, "no_time"), (3, "no_text"), (4, "future"), (5, "too_late"), (7, "too_late")}
    activity = streaming_source_activity(spark, folder).withColumn("hour_start", F.hour("hour_start"))
    assert rows_of(activity.select("source", "hour_start", "n_messages", "n_tokens")) == {("web", 10, 7, 7), (None, 11, 1, 1)}
