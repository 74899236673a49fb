"""What the words say about files and corpora: which words tell a file or a corpus from
the others, which corpora share words, where a new file belongs and which words are
misspelt.

Counts are taken per ``(file_id, word)`` or word first.  Tables that are joined by word
are stored before: Spark then knows their size, and can split a join at a word that a
large share of the rows holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.text import alpha_tokens, fold_token
from lexitally.operators.counting import count_words
from lexitally.plans.corpus import (
    FILE_TOKENS_SQL,
    by_file_attribute,
    corpus_counts,
    file_counts,
)
from lexitally.plans.wordcount import FOLD_TOKEN, WORDCOUNT_FOLD_TOKEN_SQL, alpha_words, lines_of
from lexitally.session import new_work_dir
from lexitally.sinks.stored import materialize
from lexitally.sources.tables import read_table


def tf_idf(counts: DataFrame, folder: str) -> DataFrame:
    """``file_id, word, cnt, weight`` from counts per file: a word weighs its count
    times the logarithm of how few files hold it.  A word of all files weighs 0.
    ``folder`` receives the intermediate tables."""
    counts = materialize(counts, f"{folder}/counts")
    files = counts.select("file_id").distinct().count()
    held = materialize(counts.groupBy("word").agg(F.count(F.lit(1)).alias("df")), f"{folder}/held")
    return (counts.join(held, "word")
            .select("file_id", "word", "cnt", (F.col("cnt") * F.log(F.lit(float(files)) / F.col("df"))).alias("weight")))


def tf_idf_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weight of every word of every file, for search and comparison."""
    return tf_idf(file_counts(lines_of(spark, tables_dir)), new_work_dir(spark, "tf_idf_per_file"))


def corpus_keywords(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` words that set each corpus apart: those more frequent there than in all
    other corpora together, by how unlikely the difference is (log-likelihood ratio).

    Files without a corpus take no part.
    """
    folder = new_work_dir(spark, "corpus_keywords")
    counts = materialize(corpus_counts(spark, tables_dir).where("corpus IS NOT NULL"), f"{folder}/counts")
    words = materialize(counts.groupBy("word").agg(F.sum("cnt").alias("both")), f"{folder}/words")
    sizes = counts.groupBy("corpus").agg(F.sum("cnt").alias("size"))
    total = float(words.agg(F.coalesce(F.sum("both"), F.lit(0))).first()[0])

    def surprise(found: str, size: str) -> str:
        """How much a count of ``found`` among ``size`` tokens says."""
        return f"IF({found} = 0, 0D, {found} * ln({found} / ({size} * both / {total}D)))"

    score = f"2 * ({surprise('cnt', 'size')} + {surprise('(both - cnt)', f'({total}D - size)')})"
    best = Window.partitionBy("corpus").orderBy(F.desc("score"), "word")
    return (counts.join(words, "word").join(sizes, "corpus")
            .where(f"double(cnt) * ({total}D - size) > double(both - cnt) * size")
            .select("corpus", "word", "cnt", F.expr(score).alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("corpus", "rank", "word", "cnt", "score"))


def vocabulary_overlap(spark: SparkSession, tables_dir: str, lg_entries: int = 16) -> DataFrame:
    """How many words each two corpora share, and how many they have together.

    Each corpus's words are folded into one theta sketch (exact up to about
    2^``lg_entries`` words, then within about 0.4 % of all words of the two).  Only
    sketches leave a task.  There is one row for each pair of corpora, so the join below
    has no key; it sees one row per corpus.
    """
    files = read_table(spark, tables_dir, "text_files").select("file_id", "corpus").where("corpus IS NOT NULL")
    tokens = alpha_words(lines_of(spark, tables_dir).join(files, "file_id"), FOLD_TOKEN, keep=["corpus"])
    sketches = materialize(tokens.groupBy("corpus").agg(F.theta_sketch_agg("word", lg_entries).alias("words")),
                           new_work_dir(spark, "vocabulary_overlap"))
    one, two = (sketches.toDF(f"corpus_{x}", f"words_{x}") for x in "ab")
    shared, together = F.theta_intersection("words_a", "words_b"), F.theta_union("words_a", "words_b", lg_entries)
    return (one.join(two, F.col("corpus_a") < F.col("corpus_b"))
            .select("corpus_a", "corpus_b", F.theta_sketch_estimate(shared).cast("double").alias("n_shared"),
                    F.theta_sketch_estimate(together).cast("double").alias("n_all")))


def propose_corpora(counts: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """``file_id, corpus, score`` for each of ``files`` without a corpus: the corpus whose
    words fit best, by naive Bayes with one added to each count.

    In each corpus, a word that it lacks counts ``ln(1 / (its tokens + all words))``.
    That depends on the file's number of known words alone, so only words that a corpus
    holds need a join.  Of the corpora that share no word with the file, the one with
    the fewest tokens fits best.  So files are never paired with all corpora.
    """
    counts = materialize(counts, f"{folder}/counts")
    known = materialize(by_file_attribute(counts, files.where("corpus IS NOT NULL"), "corpus"), f"{folder}/known")
    words = materialize(known.select("word").distinct(), f"{folder}/words")
    sizes = known.groupBy("corpus").agg(F.sum("cnt").alias("size"))
    vocabulary = words.count()
    smallest = sizes.orderBy("size", "corpus").first()
    asked = files.where("corpus IS NULL").select("file_id")
    if smallest is None:
        return asked.select("file_id", F.lit(None).cast("string").alias("corpus"), F.lit(None).cast("double").alias("score"))
    usable = materialize(counts.join(asked, "file_id", "left_semi").join(words, "word", "left_semi"), f"{folder}/usable")
    length = usable.groupBy("file_id").agg(F.sum("cnt").alias("n"))
    gain = F.sum(F.col("u.cnt") * F.log(F.col("k.cnt") + F.lit(1.0)))
    shared = (usable.alias("u").join(known.alias("k"), "word").groupBy("file_id", "corpus").agg(gain.alias("gain"))
              .join(sizes, "corpus").join(length, "file_id"))
    others = length.select("file_id", "n", F.lit(0.0).alias("gain"), F.lit(smallest.corpus).alias("corpus"),
                           F.lit(smallest["size"]).alias("size"))
    scores = shared.unionByName(others).select(
        "file_id", "corpus", (F.col("gain") - F.col("n") * F.log(F.col("size") + F.lit(float(vocabulary)))).alias("score"))
    best = scores.groupBy("file_id").agg(F.min(F.struct((-F.col("score")).alias("loss"), "corpus")).alias("best"))
    return asked.join(best, "file_id", "left").select("file_id", "best.corpus", (-F.col("best.loss")).alias("score"))


def propose_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A corpus for every file that has none yet, judged by its words."""
    return propose_corpora(file_counts(lines_of(spark, tables_dir)), read_table(spark, tables_dir, "text_files"),
                           new_work_dir(spark, "propose_corpus"))


def misspellings(counts: DataFrame, folder: str, times: int = 100) -> DataFrame:
    """Words one slip away from a word that is at least ``times`` as frequent:
    ``word, cnt, suggestion, suggestion_cnt``, with the most frequent such word.  A slip
    adds, removes or replaces a letter or swaps two neighbours.

    Two such words have a form in common: one of them, or both with one letter left out.
    So they are joined on hashes of these forms, and pairs are then checked.
    """
    counts = materialize(counts, f"{folder}/counts")
    most = counts.agg(F.max("cnt")).first()[0] or 0
    forms = F.expr("explode(array_distinct(transform(sequence(0, length(word)), i -> "
                   "xxhash64(concat(left(word, i - 1), substring(word, i + 1))))))")
    rare, usual = (counts.where(c).select("word", "cnt", forms.alias("form"))
                   for c in (F.col("cnt") * times <= most, F.col("cnt") >= times))
    swapped = ("length(r.word) = length(u.word) AND exists(sequence(1, length(r.word) - 1), i -> r.word = concat("
               "left(u.word, i - 1), substring(u.word, i + 1, 1), substring(u.word, i, 1), substring(u.word, i + 2)))")
    near = f"levenshtein(r.word, u.word, 1) = 1 OR (length(r.word) > 1 AND {swapped})"
    pairs = rare.alias("r").join(usual.alias("u"), "form").where(F.col("u.cnt") >= times * F.col("r.cnt")).where(near)
    best = F.min(F.struct((-F.col("u.cnt")).alias("less"), F.col("u.word").alias("word"))).alias("best")
    return (pairs.groupBy(F.col("r.word").alias("word"), F.col("r.cnt").alias("cnt")).agg(best)
            .select("word", "cnt", F.col("best.word").alias("suggestion"), (-F.col("best.less")).alias("suggestion_cnt")))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare words that are probably misspellings, with the word that was meant."""
    return misspellings(count_words(alpha_words(lines_of(spark, tables_dir), FOLD_TOKEN)),
                        new_work_dir(spark, "spelling_variants"))


def diversity(lines: DataFrame, segment: int = 1_000) -> DataFrame:
    """``file_id, n_tokens, n_segments, diversity``: how many different words a file uses
    in each ``segment`` consecutive tokens, as a share and on average.  Unlike the share
    in the whole file, it doesn't fall with the file's length.

    Left-over tokens at the end form no segment; a file without any has no diversity.
    Lines are put in order in blocks of 16,384 line numbers, so that no task holds a
    whole file.
    """
    rows = lines.select("file_id", F.struct("file_id", F.shiftright("line_no", 14).alias("block")).alias("part"), "line_no",
                        "line_id", F.transform(alpha_tokens("line"), fold_token).alias("words")).where("size(words) > 0")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)

    def before(size: str, part: str, *order: str) -> Column:
        return F.coalesce(F.sum(F.expr(size)).over(earlier.partitionBy(part).orderBy(*order)), F.lit(0))

    parts = rows.groupBy("part", "file_id").agg(F.sum(F.size("words")).alias("n"))
    placed = (rows.withColumn("begin", before("size(words)", "part", "line_no", "line_id"))
              .join(parts.select("part", before("n", "file_id", "part").alias("moved")), "part"))
    found = (placed.select("file_id", (F.col("begin") + F.col("moved")).alias("begin"), F.posexplode("words").alias("at", "word"))
             .select("file_id", F.expr(f"(begin + at) div {segment}").alias("number"), "word").distinct()
             .groupBy("file_id", "number").agg(F.count(F.lit(1)).alias("different")))
    totals = parts.groupBy("file_id").agg(F.sum("n").alias("n_tokens")).withColumn("n_segments", F.expr(f"n_tokens div {segment}"))
    whole = totals["file_id"].eqNullSafe(found["file_id"]) & (found["number"] < totals["n_segments"])
    return (totals.join(found, whole, "left").groupBy(totals["file_id"], "n_tokens", "n_segments")
            .agg((F.avg("different") / segment).alias("diversity")))


def lexical_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How varied the vocabulary of every file is, comparable between short and long files."""
    return diversity(read_table(spark, tables_dir, "text_lines"))


# ---------------------------------------------------------------- reference SQL

LEXICAL_DIVERSITY_SQL = """
WITH r AS (SELECT file_id, line_no, line_id, row_number() OVER () AS r, regexp_extract_all(line, '[a-zA-Z]+') AS w FROM text_lines),
t AS (SELECT file_id, line_no, line_id, r, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM r),
o AS (SELECT file_id, lower(word) AS word, count(*) OVER (PARTITION BY file_id) AS n,
             (row_number() OVER (PARTITION BY file_id ORDER BY line_no NULLS FIRST, line_id NULLS FIRST, r, i) - 1) // 1000 AS s FROM t),
s AS (SELECT file_id, n, s, count(DISTINCT word) AS d FROM o GROUP BY ALL)
SELECT file_id, n::BIGINT AS n_tokens, (n // 1000)::BIGINT AS n_segments, avg(d) FILTER (s < n // 1000) / 1000 AS diversity
FROM s GROUP BY file_id, n
"""

_FILE_COUNTS_SQL = f"SELECT file_id, word, count(*) AS cnt FROM ({FILE_TOKENS_SQL}) GROUP BY file_id, word"

TF_IDF_PER_FILE_SQL = f"""
WITH c AS ({_FILE_COUNTS_SQL}),
d AS (SELECT word, count(*) AS df FROM c GROUP BY word)
SELECT file_id, word, cnt::BIGINT AS cnt, cnt * ln((SELECT count(DISTINCT file_id) FROM c)::DOUBLE / df) AS weight
FROM c JOIN d USING (word)
"""

_CORPUS_COUNTS_SQL = f"""
SELECT corpus, word, count(*) AS n FROM ({FILE_TOKENS_SQL}) JOIN text_files USING (file_id)
WHERE corpus IS NOT NULL GROUP BY corpus, word
"""

CORPUS_KEYWORDS_SQL = f"""
WITH c AS ({_CORPUS_COUNTS_SQL}),
n AS (
  SELECT corpus, word, n::DOUBLE AS a, (sum(n) OVER (PARTITION BY word) - n)::DOUBLE AS b,
         (sum(n) OVER (PARTITION BY corpus))::DOUBLE AS ta, (sum(n) OVER () - sum(n) OVER (PARTITION BY corpus))::DOUBLE AS tb
  FROM c),
s AS (
  SELECT corpus, word, a, 2 * (a * ln(a / (ta * (a + b) / (ta + tb)))
         + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (tb * (a + b) / (ta + tb))) END) AS score
  FROM n WHERE a * tb > b * ta)
SELECT corpus, row_number() OVER (PARTITION BY corpus ORDER BY score DESC, word)::INTEGER AS rank, word,
       a::BIGINT AS cnt, score
FROM s QUALIFY rank <= 20
"""

VOCABULARY_OVERLAP_SQL = f"""
WITH c AS ({_CORPUS_COUNTS_SQL}),
v AS (SELECT corpus, count(*) AS n FROM c GROUP BY corpus),
s AS (SELECT x.corpus AS a, y.corpus AS b, count(*) AS n FROM c x JOIN c y USING (word) WHERE x.corpus < y.corpus GROUP BY 1, 2)
SELECT x.corpus AS corpus_a, y.corpus AS corpus_b, coalesce(s.n, 0)::DOUBLE AS n_shared,
       (x.n + y.n - coalesce(s.n, 0))::DOUBLE AS n_all
FROM v x JOIN v y ON x.corpus < y.corpus LEFT JOIN s ON s.a = x.corpus AND s.b = y.corpus
"""

PROPOSE_CORPUS_SQL = f"""
WITH c AS ({_CORPUS_COUNTS_SQL}),
t AS (SELECT corpus, sum(n) AS size FROM c GROUP BY corpus),
w AS (SELECT DISTINCT word FROM c),
f AS (SELECT file_id, word, cnt FROM ({_FILE_COUNTS_SQL}) JOIN text_files USING (file_id) JOIN w USING (word) WHERE corpus IS NULL),
s AS (
  SELECT f.file_id, t.corpus, sum(cnt * ln((coalesce(n, 0) + 1) / (size + (SELECT count(*) FROM w)))) AS score
  FROM f CROSS JOIN t LEFT JOIN c ON c.word = f.word AND c.corpus = t.corpus GROUP BY f.file_id, t.corpus)
SELECT file_id, s.corpus, score
FROM (SELECT file_id FROM text_files WHERE corpus IS NULL)
LEFT JOIN (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY score DESC, corpus) = 1) s USING (file_id)
"""

SPELLING_VARIANTS_SQL = f"""
WITH c AS ({WORDCOUNT_FOLD_TOKEN_SQL})
SELECT r.word, r.cnt, u.word AS suggestion, u.cnt AS suggestion_cnt
FROM c r JOIN c u ON u.cnt >= 100 * r.cnt AND r.word <> u.word
  AND abs(length(r.word) - length(u.word)) <= 1 AND damerau_levenshtein(r.word, u.word) = 1
QUALIFY row_number() OVER (PARTITION BY r.word ORDER BY u.cnt DESC, u.word) = 1
"""
