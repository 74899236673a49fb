"""The word-count jobs over the lines table, and the line-level operators
they are built from.

Token kinds:

* boundary -- word runs and the punctuation or blank stretches between them,
  case kept;
* alpha -- maximal ASCII-letter runs, with three case modes: kept
  (``cased``), the whole line lowercased first (``fold_line``) or each token
  lowercased after it is found (``fold_token``).

Every job reads every line: NULL lines give no tokens, and repeated lines and
copied files count each time.  The plans are scan -> tokenize and explode ->
partial count -> shuffle on word -> final count, with no Python in the path.
Each job's ``*_SQL`` constant states the same result in SQL over the input
tables, for tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import (
    alpha_tokens,
    boundary_tokens,
    fold_line,
    fold_token,
    strip_white_space,
)
from lexitally.operators.counting import (
    count_words,
    drop_empty_tokens,
    explode_tokens,
    remove_stop_words,
)
from lexitally.operators.positions import global_positions
from lexitally.operators.ranking import most_frequent
from lexitally.sinks.text import render_counts, write_lines
from lexitally.sources.stop_words import stop_words_of
from lexitally.sources.tables import read_table

# Case modes of the ASCII-letter tokenizer.
CASED = "cased"
FOLD_LINE = "fold_line"
FOLD_TOKEN = "fold_token"


# ---------------------------------------------------------------- tokens

def boundary_words(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per boundary token of column ``line``: ``*keep, word``."""
    return drop_empty_tokens(explode_tokens(lines, boundary_tokens("line"), keep))


def alpha_words(lines: DataFrame, case: str = FOLD_TOKEN,
                keep: Sequence[str] = ()) -> DataFrame:
    """One row per ASCII-letter token of column ``line``: ``*keep, word``.

    ``case`` is ``cased``, ``fold_line`` (lowercase the line, then find the
    letters: KELVIN SIGN becomes a ``k``) or ``fold_token`` (find the letters,
    then lowercase them: KELVIN SIGN separates).
    """
    if case == FOLD_LINE:
        return explode_tokens(lines, alpha_tokens(fold_line("line")), keep)
    if case == FOLD_TOKEN:
        return explode_tokens(lines, alpha_tokens("line"), keep, word=fold_token("word"))
    if case == CASED:
        return explode_tokens(lines, alpha_tokens("line"), keep)
    raise ValueError(f"unknown case mode {case!r}")


# ---------------------------------------------------------------- jobs over any lines

def count_boundary(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Counts of every word, number and punctuation run, case kept."""
    return count_words(boundary_words(lines, keys), keys)


def count_alpha(lines: DataFrame, case: str = FOLD_TOKEN, keys: Sequence[str] = (),
                stop_words: DataFrame | None = None) -> DataFrame:
    """Counts of ASCII-letter words in case mode ``case``, optionally without
    the words of ``stop_words`` (a table with column ``word``; with ``keys``
    it also carries the key columns, one list per key).  Stop words are
    removed after counting, when each word is one row."""
    counts = count_words(alpha_words(lines, case, keys), keys)
    return counts if stop_words is None else remove_stop_words(counts, stop_words, keys)


def count_fold_line(lines: DataFrame, case_sensitive: bool = False,
                    stop_words: DataFrame | None = None) -> DataFrame:
    """The line-folding job: lowercase each line unless ``case_sensitive``,
    count its ASCII-letter runs, and drop any ``stop_words``."""
    return count_alpha(lines, CASED if case_sensitive else FOLD_LINE, stop_words=stop_words)


def most_used(lines: DataFrame) -> DataFrame:
    """The most frequent token-folded word and its count; ties go to the
    smallest word, and no tokens give no row."""
    return most_frequent(count_alpha(lines, FOLD_TOKEN))


def lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the lines table, ready for tokenizing."""
    return read_table(spark, tables_dir, "text_lines").select("line_id", "file_id", "line")


# ---------------------------------------------------------------- registered jobs

def wordcount_boundary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every word, number and punctuation run of all lines, case kept."""
    return count_boundary(lines_of(spark, tables_dir))


def wordcount_fold_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count ASCII-letter words after lowercasing each whole line."""
    return count_fold_line(lines_of(spark, tables_dir))


def wordcount_fold_line_cased(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line-folding job with the case-sensitive setting on."""
    return count_fold_line(lines_of(spark, tables_dir), case_sensitive=True)


DEFAULT_STOP_LIST = "extended"


def wordcount_stop_words(spark: SparkSession, tables_dir: str,
                         stop_list: str = DEFAULT_STOP_LIST) -> DataFrame:
    """Count line-folded ASCII-letter words, leaving out a stop list's words."""
    return count_fold_line(lines_of(spark, tables_dir),
                           stop_words=stop_words_of(spark, tables_dir, stop_list))


def wordcount_stop_words_cased(spark: SparkSession, tables_dir: str,
                               stop_list: str = DEFAULT_STOP_LIST) -> DataFrame:
    """Count ASCII-letter words, case kept, leaving out a stop list's words."""
    return count_fold_line(lines_of(spark, tables_dir), case_sensitive=True,
                           stop_words=stop_words_of(spark, tables_dir, stop_list))


def wordcount_cased(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count ASCII-letter words, case kept.  (Lines may be stripped first;
    stripping cannot change letter runs, so it is skipped.)"""
    return count_alpha(lines_of(spark, tables_dir), CASED)


def wordcount_fold_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count ASCII-letter words, each lowercased after it is found."""
    return count_alpha(lines_of(spark, tables_dir), FOLD_TOKEN)


def most_used_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single most frequent token-folded word and its count."""
    return most_used(lines_of(spark, tables_dir))


def print_most_used_word(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The most frequent word of all lines as an output line, ``"word"<TAB>count``.
    The line is printed, or written to the new folder ``output`` if one is named."""
    counts = render_counts(most_used(lines_of(spark, tables_dir)), "json_tsv")
    rows = counts.select("line").collect()  # one row at most
    lines = spark.createDataFrame(rows, "line string")
    if output:
        write_lines(lines, output)
    else:
        for row in rows:
            print(row.line)
    return lines


def sort_by_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-folded counts with ``pos``, each word's 1-based place in
    ascending UTF-8 byte order (the order of the output files)."""
    counts = count_alpha(lines_of(spark, tables_dir), FOLD_TOKEN)
    return global_positions(counts, [F.col("word").asc()], "pos").select("pos", "word", "cnt")


def sink_counts_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary counts rendered as ``word<TAB>cnt`` lines."""
    return render_counts(wordcount_boundary(spark, tables_dir), "tsv")


def sink_counts_json_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary counts rendered as lines with a JSON-quoted word."""
    return render_counts(wordcount_boundary(spark, tables_dir), "json_tsv")


def tokenize_boundary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's boundary tokens with their 1-based place in the line."""
    lines = read_table(spark, tables_dir, "text_lines")
    return lines.select("line_id", F.posexplode(boundary_tokens("line")).alias("p", "token")) \
        .select("line_id", (F.col("p") + 1).cast("int").alias("pos"), "token")


def tokenize_alpha(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's ASCII-letter runs, case kept, with their place in the line."""
    lines = read_table(spark, tables_dir, "text_lines")
    return lines.select("line_id", F.posexplode(alpha_tokens("line")).alias("p", "token")) \
        .select("line_id", (F.col("p") + 1).cast("int").alias("pos"), "token")


def strip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line without its leading and trailing white space."""
    lines = read_table(spark, tables_dir, "text_lines")
    return lines.select("line_id", strip_white_space("line").alias("line"))


# ---------------------------------------------------------------- reference SQL

# Patterns as SQL string literals (no escape processing in SQL strings).
_WORD_RUN_SQL = r"'[ \t\x0B\f]*((?:[\p{L}\p{Nd}][\p{L}\p{Nd}\p{Mn}]*|_+)+)[ \t\x0B\f]*'"
_BOUNDARY_SQL = (r"regexp_split_to_array(regexp_replace({col}, " + _WORD_RUN_SQL
                 + r", chr(10) || '\1' || chr(10), 'g'), '[\r\n]')")
# Java lowercases a dotted capital I to 'i' plus U+0307; spell that out.
_FOLD_LINE_SQL = "lower(replace({col}, chr(304), 'i' || chr(775)))"
_ALPHA_SQL = "regexp_extract_all({col}, '[a-zA-Z]+')"


def boundary_sql(col: str = "line") -> str:
    return _BOUNDARY_SQL.replace("{col}", col)


def alpha_sql(col: str = "line", case: str = FOLD_TOKEN) -> str:
    if case == FOLD_LINE:
        return _ALPHA_SQL.replace("{col}", _FOLD_LINE_SQL.replace("{col}", col))
    return _ALPHA_SQL.replace("{col}", col)


def token_word_sql(case: str = FOLD_TOKEN) -> str:
    return "lower(t)" if case == FOLD_TOKEN else "t"


WORDCOUNT_BOUNDARY_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({boundary_sql()}) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""

WORDCOUNT_FOLD_LINE_SQL = f"""
SELECT t AS word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({alpha_sql(case=FOLD_LINE)}) AS t FROM text_lines)
GROUP BY t
"""

WORDCOUNT_CASED_SQL = f"""
SELECT t AS word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({alpha_sql(case=CASED)}) AS t FROM text_lines)
GROUP BY t
"""

WORDCOUNT_FOLD_LINE_CASED_SQL = WORDCOUNT_CASED_SQL

WORDCOUNT_FOLD_TOKEN_SQL = f"""
SELECT lower(t) AS word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({alpha_sql(case=CASED)}) AS t FROM text_lines)
GROUP BY lower(t)
"""

WORDCOUNT_STOP_WORDS_SQL = f"""
SELECT c.word, c.cnt FROM ({WORDCOUNT_FOLD_LINE_SQL}) c
ANTI JOIN (SELECT entry FROM stop_lists WHERE list_name = 'extended' AND entry IS NOT NULL) s
  ON c.word = s.entry
"""

WORDCOUNT_STOP_WORDS_CASED_SQL = f"""
SELECT c.word, c.cnt FROM ({WORDCOUNT_CASED_SQL}) c
ANTI JOIN (SELECT entry FROM stop_lists WHERE list_name = 'extended' AND entry IS NOT NULL) s
  ON c.word = s.entry
"""

MOST_USED_WORD_SQL = f"""
SELECT word, cnt FROM ({WORDCOUNT_FOLD_TOKEN_SQL})
ORDER BY cnt DESC, word ASC
LIMIT 1
"""

SORT_BY_WORD_SQL = f"""
SELECT row_number() OVER (ORDER BY word)::BIGINT AS pos, word, cnt
FROM ({WORDCOUNT_FOLD_TOKEN_SQL})
"""

SINK_COUNTS_TSV_SQL = f"""
SELECT word, word || chr(9) || cnt::VARCHAR AS line FROM ({WORDCOUNT_BOUNDARY_SQL})
"""

TOKENIZE_BOUNDARY_SQL = f"""
SELECT line_id, row_number() OVER (PARTITION BY line_id ORDER BY i)::INTEGER AS pos, token
FROM (
  SELECT line_id, unnest(toks) AS token, unnest(range(1, len(toks) + 1)) AS i
  FROM (SELECT line_id, {boundary_sql()} AS toks FROM text_lines)
)
WHERE token <> ''
"""

TOKENIZE_ALPHA_SQL = f"""
SELECT line_id, i::INTEGER AS pos, token
FROM (
  SELECT line_id, unnest(toks) AS token, unnest(range(1, len(toks) + 1)) AS i
  FROM (SELECT line_id, {alpha_sql(case=CASED)} AS toks FROM text_lines)
)
"""

STRIP_LINES_SQL = r"""
SELECT line_id,
       regexp_replace(line,
         '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
         '', 'g') AS line
FROM text_lines
"""
