"""Jobs that compare vocabularies, neighbours and files: against SQL on the test tables,
and on small tables worked out by hand.  All rows of the latter are made up."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from lexitally.plans import phrases, vocabulary
from lexitally.sources.tables import SCHEMAS, table_path

JOBS = [
    (vocabulary.tf_idf_per_file, vocabulary.TF_IDF_PER_FILE_SQL, 2),
    (vocabulary.corpus_keywords, vocabulary.CORPUS_KEYWORDS_SQL, 2),
    (vocabulary.vocabulary_overlap, vocabulary.VOCABULARY_OVERLAP_SQL, 2),
    (vocabulary.propose_corpus, vocabulary.PROPOSE_CORPUS_SQL, 1),
    (vocabulary.spelling_variants, vocabulary.SPELLING_VARIANTS_SQL, 1),
    (vocabulary.lexical_diversity, vocabulary.LEXICAL_DIVERSITY_SQL, 1),
    (phrases.collocations, phrases.COLLOCATIONS_SQL, 2),
    (phrases.word_index, phrases.WORD_INDEX_SQL, 2),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", JOBS, ids=[job.__name__ for job, *_ in JOBS])
def test_job_matches_sql(spark, data_dir, job, sql, keys, scale):
    folder = f"{data_dir}/{scale}"
    with duckdb.connect() as con:
        for name in ("text_files", "text_lines"):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
        expected = sorted(con.sql(sql).fetchall(), key=lambda r: r[:keys])
    got = sorted((tuple(r) for r in job(spark, folder).collect()), key=lambda r: r[:keys])
    assert len(got) == len(expected) > 0
    for one, two in zip(got, expected):
        assert one == tuple(pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v for v in two)


@pytest.fixture()
def store(spark, scratch):
    """Write files given as ``{file_id: (corpus, lines)}``; returns the tables' folder."""
    def write(files: dict[int, tuple[str | None, list[str | None]]]) -> str:
        day = datetime(2026, 1, 1)
        tables = {"text_files": [(i, f"/{i}", corpus, "none", 1, day) for i, (corpus, _) in files.items()],
                  "text_lines": [(100 * i + n, i, n, line) for i, (_, lines) in files.items() for n, line in enumerate(lines)]}
        for name, rows in tables.items():
            spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(scratch, name))
        return scratch

    return write


def rows_of(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def logs(*values):
    return [round(v, 9) for v in values]


def test_tf_idf(spark, store):
    folder = store({1: ("a", ["Cat dog", None, "cat"]), 2: (None, ["cat"]), 3: ("a", ["", "7"]), 4: ("b", ["dog, eel eel"])})
    rare, common = logs(2 * math.log(3), math.log(1.5))
    assert rows_of(vocabulary.tf_idf_per_file(spark, folder)) == [
        (1, "cat", 2, round(2 * math.log(1.5), 9)), (1, "dog", 1, common), (2, "cat", 1, common),
        (4, "dog", 1, common), (4, "eel", 2, rare)]


def test_corpus_keywords(spark, store):
    folder = store({1: ("a", ["x x x y"]), 2: ("b", ["x y y y"]), 3: (None, ["z"] * 5)})
    score, = logs(2 * (3 * math.log(3 / 2) + math.log(1 / 2)))
    assert rows_of(vocabulary.corpus_keywords(spark, folder)) == [("a", 1, "x", 3, score), ("b", 1, "y", 3, score)]
    assert rows_of(vocabulary.corpus_keywords(spark, folder, k=0)) == []


def test_vocabulary_overlap(spark, store):
    folder = store({1: ("a", ["x y", "X z"]), 2: ("b", ["x w"]), 3: ("c", ["q"]), 4: ("d", ["1 2"]), 5: (None, ["x"])})
    assert rows_of(vocabulary.vocabulary_overlap(spark, folder)) == [("a", "b", 1, 4), ("a", "c", 0, 4), ("b", "c", 0, 3)]


def test_propose_corpus(spark, store):
    known = {1: ("sea", ["ship ship wave"]), 2: ("land", ["tree ship tree hill"]), 3: ("void", ["..."])}
    asked = {4: (None, ["ship new"]), 5: (None, ["tree tree wave"]), 6: (None, ["new"]), 7: (None, [None])}
    # All known files hold 4 different words; "sea" has 3 tokens, "land" 4.
    one, two = logs(math.log(3 / 7), 2 * math.log(3 / 8) + math.log(1 / 8))
    assert rows_of_nulls(vocabulary.propose_corpus(spark, store(known | asked))) == {
        (4, "sea", one), (5, "land", two), (6, None, None), (7, None, None)}


def rows_of_nulls(df):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()}


def test_propose_corpus_by_size_or_not_at_all(spark, store, tmp_path):
    folder = store({1: ("b", ["x y"]), 2: ("a", ["z z"]), 3: ("c", ["z z z"]), 4: (None, ["z"]), 5: (None, ["x"])})
    assert {(i, c) for i, c, _ in rows_of_nulls(vocabulary.propose_corpus(spark, folder))} == {(4, "c"), (5, "b")}
    counts = spark.createDataFrame([(1, "x", 2)], "file_id bigint, word string, cnt bigint")
    files = spark.createDataFrame([(1, None)], "file_id bigint, corpus string")
    assert rows_of_nulls(vocabulary.propose_corpora(counts, files, f"{tmp_path}/new")) == {(1, None, None)}


def test_misspellings(spark, tmp_path):
    counts = {"the": 1000, "then": 300, "teh": 1, "thee": 2, "he": 3, "thx": 10, "thy": 11, "th": 4, "hte": 1, "eht": 1,
              "a": 500, "b": 5, "ab": 1, "ba": 600, "x" * 3000: 200, "x" * 2999: 1}
    table = spark.createDataFrame(list(counts.items()), "word string, cnt bigint")
    got = {r.word: (r.cnt, r.suggestion, r.suggestion_cnt) for r in vocabulary.misspellings(table, f"{tmp_path}/new").collect()}
    meant = {"teh": "the", "thee": "the", "he": "the", "thx": "the", "th": "the", "hte": "the",
             "b": "ba", "ab": "ba", "x" * 2999: "x" * 3000}
    assert got == {word: (counts[word], other, counts[other]) for word, other in meant.items()}


@pytest.fixture()
def plans(monkeypatch):
    """The plans of all tables written as Parquet from here on."""
    found = []
    write = DataFrameWriter.parquet

    def explained(writer, path):
        found.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explained)
    return found


def test_pairs_are_counted_in_small_tasks_and_summed_before_joins(spark, scratch, plans, monkeypatch):
    monkeypatch.setattr(phrases, "PAIR_BYTES", 5)
    lines = [(1, 1, 1, "a b"), (1, 1, 1, "a B"), (2, None, None, "b a b"), (3, 1, 2, None), (4, 1, 3, ""), (5, 1, 4, "one")]
    lifts = phrases.pair_lifts(spark.createDataFrame(lines, SCHEMAS["text_lines"]), scratch)
    assert rows_of(lifts) == [("a", "b", 3, round(4 / 3, 9)), ("b", "a", 1, 4.0)]
    assert "hashpartitioning(line_id" in plans[0] and len(plans) == 3
    assert not any("Join" in plan for plan in plans)


def test_collocations(spark, store):
    folder = store({1: ("a", ["New York, new", "york", None, "a a a"]), 2: (None, ["new-york"])})
    assert rows_of(phrases.collocations(spark, folder)) == [
        ("a", "a", 2, 2.5), ("new", "york", 2, 2.5), ("york", "new", 1, 5.0)]


def test_finding_a_word_reads_a_part_of_the_index(spark, data_dir, scratch):
    lines = spark.read.parquet(table_path(f"{data_dir}/sf0.01", "text_lines"))
    phrases.write_word_index(lines, f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    word = index.where("word > 'm'").orderBy("word").first().word
    found = phrases.find_word(spark, f"{scratch}/index", word.upper())
    rows = {tuple(r) for r in found.collect()}
    assert rows == {tuple(r) for r in index.collect() if r.word == word}
    plan = found._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().head()
    assert re.search(r"EqualTo\(word,", plan.toString())
    assert len(rows) <= plan.metrics().apply("numOutputRows").value() < index.count() / 4


def test_more_text_is_indexed_in_more_ranges(spark, scratch, monkeypatch):
    monkeypatch.setattr(phrases, "RANGE_BYTES", 100)
    lines = spark.createDataFrame([(i, 1, i, f"word{'abcdefgh'[i % 8]} " * 10) for i in range(80)],
                                  "line_id bigint, file_id bigint, line_no bigint, line string")
    phrases.write_word_index(lines, f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    assert index.count() == 80 and len(index.inputFiles()) > 20


def test_index_is_counted_in_sorted_order(spark, scratch, plans):
    """Rows with equal or missing ids are counted together, without a hash table of all rows."""
    lines = [(1, 1, 1, "b A a"), (1, 1, 1, "a"), (2, None, None, "a b"), (2, None, None, "A"), (3, 1, 2, None), (4, 1, 3, "1")]
    phrases.write_word_index(spark.createDataFrame(lines, SCHEMAS["text_lines"]), f"{scratch}/index")
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/index").collect()} == {
        ("a", 1, 1, 1, 3), ("a", 2, None, None, 2), ("b", 1, 1, 1, 1), ("b", 2, None, None, 1)}
    assert "HashAggregate" not in plans[0] and plans[0].count("Sort ") == 1


def phrases_by_counting(lines, least=3, one_in=100):
    """All shared phrases of ``(file_id, line)`` rows, counting every sequence of every length."""
    rows = [(f, [w.lower() for w in re.findall("[a-zA-Z]+", line or "")]) for f, line in lines]
    files = len({f for f, words in rows if words and f is not None})
    found, n = {}, 2
    while True:
        held = {(tuple(w[i:i + n]), f) for f, w in rows if f is not None for i in range(len(w) - n + 1)}
        frequent = {p: c for p, c in Counter(p for p, _ in held).items() if c >= least and c * one_in >= files}
        if not frequent:
            return sorted((" ".join(p), len(p), c) for p, c in found.items())
        for phrase, count in frequent.items():
            for part in (phrase[1:], phrase[:-1]):
                if found.get(part) == count:
                    del found[part]
        found |= frequent
        n += 1


def test_frequent_phrases(spark, store):
    footer = "All rights-reserved, by THE author"
    folder = store({1: ("a", [footer, "to be or not to be", None]), 2: ("a", [f"x {footer} y", "", "to be"]),
                    3: (None, [footer, footer, "be or"]), 4: ("b", ["all rights", "not to be", "to", "be or"])})
    assert rows_of(phrases.frequent_phrases(spark, folder)) == [
        ("all rights", 2, 4), ("all rights reserved by the author", 6, 3), ("be or", 2, 3), ("to be", 2, 3)]


def test_rare_pairs_are_dropped_before_their_files_are_told_apart(spark, scratch):
    lines = spark.createDataFrame([(i, f"set phrase {'abcde'[i]}") for i in range(5)], "file_id bigint, line string")
    assert rows_of(phrases.shared_phrases(lines, scratch)) == [("set phrase", 2, 5)]
    assert {r.phrase for r in spark.read.parquet(f"{scratch}/places1").collect()} == {"set phrase"}


def test_long_phrases_take_few_rounds(spark, scratch):
    words = ["".join("abcdefghij"[int(d)] for d in str(i)) for i in range(10, 50)]
    texts = [" ".join(words), " ".join(words), " ".join([*words[:25], "x", *words[25:]]), " ".join(words[3:30]), "one", None]
    lines = [(i, text) for i, text in enumerate(texts)] + [(None, " ".join(words)), (7, texts[0])]
    table = spark.createDataFrame(lines, "file_id bigint, line string")
    assert rows_of(phrases.shared_phrases(table, scratch)) == phrases_by_counting(lines)
    assert len([path for path in os.listdir(scratch) if path.startswith("places")]) < 12


def test_shared_phrases_read_the_lines_twice(spark, scratch):
    """One scan counts pairs and files with words, the other finds the places."""
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = spark.createDataFrame([(i, "set phrase") for i in range(5)] + [(5, "word"), (6, "12")], "file_id bigint, line string")
    found = phrases.shared_phrases(lines.mapInArrow(seen, lines.schema), scratch)
    assert rows_of(found) == [("set phrase", 2, 5)] and read.value == 2 * 7


def test_frequent_phrases_without_words(spark, store):
    assert rows_of(phrases.frequent_phrases(spark, store({1: ("a", [None, "", "one"])}))) == []


def test_frequent_phrases_match_counting(spark, data_dir):
    folder = f"{data_dir}/odd"
    lines = duckdb.sql(f"SELECT file_id, line FROM read_parquet('{table_path(folder, 'text_lines')}')").fetchall()
    found = rows_of(phrases.frequent_phrases(spark, folder))
    assert found == phrases_by_counting(lines) and len(found) > 20


def test_lexical_diversity(spark, store):
    """Segments of four tokens run on across lines: ``a a b c`` has three different words,
    ``c c c d`` two, and ``e`` is left over.  A short file has no segment."""
    folder = store({1: ("a", ["a A b", None, "c c c", "c d, e"]), 2: ("a", ["one two"]), 3: ("a", ["", "12"])})
    lines = spark.read.parquet(table_path(folder, "text_lines"))
    assert rows_of(vocabulary.diversity(lines, segment=4)) == [(1, 9, 2, 0.625), (2, 2, 0, None)]
