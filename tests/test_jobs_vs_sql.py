"""Every job with a reference SQL statement gives the same rows as that
statement run by DuckDB over the same tables (the smallest scale and the
table copy with NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import pytest

from lexitally.plans import (
    corpus,
    count_files,
    documents,
    profile,
    requests,
    shards,
    stop_lists,
    wordcount,
)
from lexitally.streaming import feed

TABLES = ["text_files", "text_lines", "stop_lists", "shard_counts", "count_lines",
          "line_feed", "count_requests", "documents"]

JOBS = [
    (wordcount.wordcount_boundary, wordcount.WORDCOUNT_BOUNDARY_SQL),
    (wordcount.wordcount_fold_line, wordcount.WORDCOUNT_FOLD_LINE_SQL),
    (wordcount.wordcount_fold_line_cased, wordcount.WORDCOUNT_FOLD_LINE_CASED_SQL),
    (wordcount.wordcount_stop_words, wordcount.WORDCOUNT_STOP_WORDS_SQL),
    (wordcount.wordcount_stop_words_cased, wordcount.WORDCOUNT_STOP_WORDS_CASED_SQL),
    (wordcount.wordcount_cased, wordcount.WORDCOUNT_CASED_SQL),
    (wordcount.wordcount_fold_token, wordcount.WORDCOUNT_FOLD_TOKEN_SQL),
    (wordcount.most_used_word, wordcount.MOST_USED_WORD_SQL),
    (wordcount.sort_by_word, wordcount.SORT_BY_WORD_SQL),
    (wordcount.sink_counts_tsv, wordcount.SINK_COUNTS_TSV_SQL),
    (wordcount.tokenize_boundary, wordcount.TOKENIZE_BOUNDARY_SQL),
    (wordcount.tokenize_alpha, wordcount.TOKENIZE_ALPHA_SQL),
    (wordcount.strip_lines, wordcount.STRIP_LINES_SQL),
    (documents.wordcount_documents, documents.WORDCOUNT_DOCUMENTS_SQL),
    (documents.wordcount_by_lang, documents.WORDCOUNT_BY_LANG_SQL),
    (documents.merge_by_source, documents.MERGE_BY_SOURCE_SQL),
    (documents.most_used_word_per_lang, documents.MOST_USED_WORD_PER_LANG_SQL),
    (documents.documents_wordcount_boundary, documents.DOCUMENTS_WORDCOUNT_BOUNDARY_SQL),
    (documents.documents_wordcount_cased, documents.DOCUMENTS_WORDCOUNT_CASED_SQL),
    (documents.documents_most_used_word, documents.DOCUMENTS_MOST_USED_WORD_SQL),
    (corpus.wordcount_per_file, corpus.WORDCOUNT_PER_FILE_SQL),
    (corpus.wordcount_per_corpus, corpus.WORDCOUNT_PER_CORPUS_SQL),
    (corpus.most_used_word_per_file, corpus.MOST_USED_WORD_PER_FILE_SQL),
    (corpus.most_used_word_per_corpus, corpus.MOST_USED_WORD_PER_CORPUS_SQL),
    (corpus.most_used_word_per_day, corpus.MOST_USED_WORD_PER_DAY_SQL),
    (corpus.vocabulary_growth, corpus.VOCABULARY_GROWTH_SQL),
    (corpus.relative_frequency_by_corpus, corpus.RELATIVE_FREQUENCY_BY_CORPUS_SQL),
    (corpus.top_words_per_corpus, corpus.TOP_WORDS_PER_CORPUS_SQL),
    (corpus.vocabulary_per_corpus, corpus.VOCABULARY_PER_CORPUS_SQL),
    (corpus.scan_text_lines, corpus.SCAN_TEXT_LINES_SQL),
    (corpus.union_inputs, corpus.UNION_INPUTS_SQL),
    (corpus.daily_new_file_counts, corpus.DAILY_NEW_FILE_COUNTS_SQL),
    (corpus.current_corpus_counts, corpus.CURRENT_CORPUS_COUNTS_SQL),
    (profile.document_frequency, profile.DOCUMENT_FREQUENCY_SQL),
    (profile.hapax_words, profile.HAPAX_WORDS_SQL),
    (profile.word_length_histogram, profile.WORD_LENGTH_HISTOGRAM_SQL),
    (profile.file_line_stats, profile.FILE_LINE_STATS_SQL),
    (profile.case_variants, profile.CASE_VARIANTS_SQL),
    (profile.fold_order_differences, profile.FOLD_ORDER_DIFFERENCES_SQL),
    (profile.token_class_counts, profile.TOKEN_CLASS_COUNTS_SQL),
    (profile.top_k_words, profile.TOP_K_WORDS_SQL),
    (profile.approx_heavy_hitters, profile.APPROX_HEAVY_HITTERS_SQL),
    (profile.duplicate_files, profile.DUPLICATE_FILES_SQL),
    (profile.wordcount_unique_files, profile.WORDCOUNT_UNIQUE_FILES_SQL),
    (stop_lists.load_stop_words, stop_lists.LOAD_STOP_WORDS_SQL),
    (stop_lists.stop_list_audit, stop_lists.STOP_LIST_AUDIT_SQL),
    (stop_lists.stop_list_coverage, stop_lists.STOP_LIST_COVERAGE_SQL),
    (stop_lists.wordcount_stop_words_per_list, stop_lists.WORDCOUNT_STOP_WORDS_PER_LIST_SQL),
    (shards.merge_partial_counts, shards.MERGE_PARTIAL_COUNTS_SQL),
    (shards.rerun_differences, shards.RERUN_DIFFERENCES_SQL),
    (shards.upsert_shard_counts, shards.UPSERT_SHARD_COUNTS_SQL),
    (count_files.read_count_files, count_files.READ_COUNT_FILES_SQL),
    (count_files.merge_count_files, count_files.MERGE_COUNT_FILES_SQL),
    (count_files.count_file_validation, count_files.COUNT_FILE_VALIDATION_SQL),
    (requests.validate_count_requests, requests.VALIDATE_COUNT_REQUESTS_SQL),
    (requests.files_to_counts, requests.FILES_TO_COUNTS_SQL),
    (feed.feed_ingest, feed.FEED_INGEST_SQL),
    (feed.feed_quarantine, feed.FEED_QUARANTINE_SQL),
    (feed.streaming_wordcount, feed.STREAMING_WORDCOUNT_SQL),
    (feed.streaming_windowed_wordcount, feed.STREAMING_WINDOWED_WORDCOUNT_SQL),
    (feed.streaming_most_used_word_per_window, feed.STREAMING_MOST_USED_WORD_PER_WINDOW_SQL),
    (feed.streaming_source_activity, feed.STREAMING_SOURCE_ACTIVITY_SQL),
    (feed.streaming_word_bursts, feed.STREAMING_WORD_BURSTS_SQL),
]


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def _rows(rows):
    normal = [tuple(_value(v) for v in r) for r in rows]
    return sorted(normal, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, tables, job, sql):
    folder, con = tables
    got = _rows(job(spark, folder).collect())
    expected = _rows(con.sql(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected
