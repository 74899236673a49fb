"""Words in their surroundings: which words follow each other more often than by chance,
which word sequences many files share, and an index that finds every line holding a word."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.text import alpha_tokens, fold_token
from lexitally.plans.wordcount import FOLD_TOKEN, alpha_words
from lexitally.session import new_work_dir
from lexitally.sinks.stored import materialize
from lexitally.sources.tables import read_table

# Pages small enough for a lookup to read little more than its own rows.
INDEX_FILES = {"parquet.block.size": str(32 << 20), "parquet.page.row.count.limit": "5000"}
RANGE_BYTES = 16 << 20  # about so much text is indexed by one task
PAIR_BYTES = 16 << 20  # about so much text is cut into pairs by one task
MOST_ADDED = 8  # words added to shared phrases in one round


def neighbours(words: str) -> Column:
    """Every two words that directly follow each other in the array ``words``, with a space between."""
    n = f"greatest(size({words}) - 1, 0)"
    return F.expr(f"zip_with(slice({words}, 1, {n}), slice({words}, 2, {n}), (a, b) -> concat(a, ' ', b))")


def pair_lifts(lines: DataFrame, folder: str) -> DataFrame:
    """``first, second, cnt, lift`` for every two words that directly follow each other
    in a line.  ``lift``: how many times as often as by chance.

    Lines are dealt to tasks by ``line_id``, about ``PAIR_BYTES`` of text to each, so that
    the different pairs of a task fit in memory however large the stored files are.
    The totals of the words are stored in ``folder`` before they are joined, so Spark
    can split the join at a word with which a large share of the pairs begin or end.
    """
    size = lines.agg(F.coalesce(F.sum(F.octet_length("line")), F.lit(0))).first()[0]
    words = (lines.select("line_id", "line").repartition(1 + size // PAIR_BYTES, "line_id")
             .select(F.transform(alpha_tokens("line"), fold_token).alias("words")))
    counts = words.select(F.explode(neighbours("words")).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("cnt"))
    pairs = materialize(counts.select(F.substring_index("pair", " ", 1).alias("first"),
                                      F.substring_index("pair", " ", -1).alias("second"), "cnt"), f"{folder}/pairs")
    sums = {side: materialize(pairs.groupBy(side).agg(F.sum("cnt").alias(f"n_{side}")), f"{folder}/{side}")
            for side in ("first", "second")}
    total = float(sums["first"].agg(F.coalesce(F.sum("n_first"), F.lit(0))).first()[0])
    for side, totals in sums.items():
        pairs = pairs.join(totals, side)
    by_chance = F.col("n_first").cast("double") * F.col("n_second")
    return pairs.select("first", "second", "cnt", (F.col("cnt") * F.lit(total) / by_chance).alias("lift"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of neighbouring words in all lines, with its lift over chance."""
    return pair_lifts(read_table(spark, tables_dir, "text_lines"), new_work_dir(spark, "collocations"))


def shared_phrases(lines: DataFrame, folder: str, least: int = 3, one_in: int = 100) -> DataFrame:
    """``phrase, n_words, n_files``: word sequences within lines that at least ``least``
    files, and at least one in ``one_in`` of the files with words, hold.  A phrase inside
    a longer one that as many files hold is left out.

    A longer phrase can only be frequent where frequent ones overlap, so each round reads
    only the places that the round before kept.  The first rounds, with most places, add
    one and two words to the phrases, later ones up to ``MOST_ADDED``.  Pairs that occur
    less often than that many files are dropped before their files are told apart.
    ``folder`` receives the places and phrases of each round; both are stored before they
    are joined, so Spark can split the join at a phrase that most files hold.
    """
    words = lines.select(F.monotonically_increasing_id().alias("row"), "file_id",
                         F.transform(alpha_tokens("line"), fold_token).alias("words"))
    pairs = neighbours("words")

    # Each line with words also counts its file's id, so one scan finds the pairs and the number of files.
    with_file = F.array_append(pairs, F.col("file_id").cast("string"))
    seen = words.where("size(words) > 0").select(F.explode(with_file).alias("phrase"))
    is_pair = F.col("phrase").contains(" ")
    counts = materialize(seen.where("phrase IS NOT NULL").groupBy("phrase").agg(F.count(F.lit(1)).alias("n"))
                         .where((F.col("n") >= least) | ~is_pair), f"{folder}/counts")
    files = counts.where(~is_pair).count()

    def enough(count: str) -> Column:
        return (F.col(count) >= least) & (F.col(count) * one_in >= files)

    often = materialize(counts.where(is_pair & enough("n")).select("phrase"), f"{folder}/often")
    places = words.where("size(words) > 1").select("row", "file_id", F.posexplode(pairs).alias("at", "phrase"))
    places = materialize(places.join(often, "phrase", "left_semi").withColumn("n_words", F.lit(2)), f"{folder}/places1")
    rounds: list[DataFrame] = []
    longest, added = 2, 1
    while True:
        rounds.append(materialize(
            places.groupBy("phrase", "n_words").agg(F.count_distinct("file_id").alias("n_files"))
            .where(enough("n_files")), f"{folder}/phrases{len(rounds) + 1}"))
        last = F.col("n_words") == longest
        if rounds[-1].where(last).isEmpty():
            break
        kept = places.where(last).join(rounds[-1].where(last), "phrase", "left_semi")
        places = materialize(lengthen(kept, added), f"{folder}/places{len(rounds) + 1}")
        longest, added = longest + added, min(2 * added, MOST_ADDED)
    phrases = reduce(DataFrame.union, rounds).select("phrase", "n_words", "n_files")
    inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', n_words - 1)"),
                              F.expr("substring_index(phrase, ' ', 1 - n_words)")))
    longer = materialize(phrases.where("n_words > 2").select(inner.alias("phrase"), "n_files").distinct(), f"{folder}/inner")
    return phrases.join(longer, ["phrase", "n_files"], "left_anti").select("phrase", "n_words", "n_files")


def lengthen(places: DataFrame, added: int) -> DataFrame:
    """The phrases at ``places`` made longer by 1, 2, ... ``added`` words, as far as the
    places that directly follow in the row are there too."""
    after = Window.partitionBy("row").orderBy("at")
    steps = range(1, added + 1)
    words = [F.substring_index(F.lead("phrase", k).over(after), " ", -1) for k in steps]
    longer = [F.when(F.lead("at", k).over(after) == F.col("at") + k, F.concat_ws(" ", "phrase", *words[:k])) for k in steps]
    return (places.select("row", "file_id", "at", "n_words", F.array(*longer).alias("longer"))
            .select("row", "file_id", "at", "n_words", F.posexplode("longer").alias("i", "phrase")).where("phrase IS NOT NULL")
            .select("row", "file_id", "at", "phrase", F.expr("n_words + i + 1 AS n_words")))


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set phrases, licence texts and footers: what at least 3 files and 1% of them share."""
    return shared_phrases(read_table(spark, tables_dir, "text_lines"), new_work_dir(spark, "frequent_phrases"))


def write_word_index(lines: DataFrame, index: str) -> None:
    """Write a search index of ``lines`` to the new folder ``index``: one row for each
    word of each line, ``word, line_id, file_id, line_no, cnt``.

    Rows are sorted by word within and across files, so that ``find_word`` reads only
    the pages that hold its word.  Ranges are cut by word and line, so a word that most
    lines hold is spread over many files.  There are as many ranges as the text needs,
    so that a task's memory doesn't grow with it.  A task sorts its rows once and
    numbers equal ones; the last number is their count, so it holds no table of counts.
    """
    size = lines.agg(F.coalesce(F.sum(F.octet_length("line")), F.lit(0))).first()[0]
    place = ["word", "line_id", "file_id", "line_no"]
    tokens = alpha_words(lines, FOLD_TOKEN, keep=place[1:]).select(*place)
    same = Window.partitionBy(*place).orderBy(*place)
    (tokens.repartitionByRange(1 + size // RANGE_BYTES, *place)
     .select(*place, F.row_number().over(same).cast("bigint").alias("cnt"), F.lead(F.lit(True)).over(same).alias("more"))
     .where("more IS NULL").drop("more")
     .sortWithinPartitions(*place).write.options(**INDEX_FILES).parquet(index))


def find_word(spark: SparkSession, index: str, word: str) -> DataFrame:
    """All index rows of one word, in any case."""
    return spark.read.parquet(index).where(F.col("word") == F.lit(word.lower()))


def word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the index of all lines and read it back."""
    index = f"{new_work_dir(spark, 'word_index')}/index"
    write_word_index(read_table(spark, tables_dir, "text_lines"), index)
    return spark.read.parquet(index)


# ---------------------------------------------------------------- reference SQL

COLLOCATIONS_SQL = """
WITH t AS (SELECT list_transform(regexp_extract_all(line, '[a-zA-Z]+'), lambda w: lower(w)) AS w FROM text_lines),
p AS (
  SELECT p[1] AS first, p[2] AS second, count(*) AS cnt
  FROM (SELECT unnest(list_zip(w[:len(w) - 1], w[2:])) AS p FROM t WHERE len(w) > 1) GROUP BY 1, 2)
SELECT first, second, cnt::BIGINT AS cnt,
       cnt::DOUBLE * sum(cnt) OVER () / ((sum(cnt) OVER (PARTITION BY first))::DOUBLE * sum(cnt) OVER (PARTITION BY second)) AS lift
FROM p
"""

WORD_INDEX_SQL = """
SELECT lower(t) AS word, line_id, file_id, line_no, count(*)::BIGINT AS cnt
FROM (SELECT line_id, file_id, line_no, unnest(regexp_extract_all(line, '[a-zA-Z]+')) AS t FROM text_lines)
GROUP BY 1, 2, 3, 4
"""
