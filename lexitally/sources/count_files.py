"""Reading count output files back: ``word<TAB>count`` lines or lines with a
JSON-quoted word, with malformed lines marked rather than dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A line is the word part, its last tab, and the count.  \z anchors at the
# very end: '$' would also accept a count followed by a trailing CR or LF.
_LAST_TAB = r"(?s)^(.*)\t([0-9]+)\z"

# A complete JSON string literal: quotes around unescaped characters other
# than quote, backslash and control characters, or valid escapes.
# Possessive repetitions keep long words from overflowing the stack.
_JSON_STRING = r'^"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"\z'


def _decode_json_string(literal: Column) -> Column:
    return F.from_json(F.concat(F.lit("["), literal, F.lit("]")), "array<string>")[0]


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Parse count lines (``line_id, path, format, line``).

    A leading U+FEFF is dropped and the line is split at its last tab.  The
    count must be ASCII digits within the signed 64-bit range.  For format
    ``tsv`` the word is the text before the tab, verbatim; for ``json_tsv``
    that text must be a complete JSON string literal and the word is its
    decoded value.  The word must not be empty.  Returns ``line_id, path,
    format, line, word, cnt, malformed``; ``word`` and ``cnt`` are NULL for a
    malformed line.
    """
    body = F.regexp_replace(F.col("line"), "^\ufeff", "")
    matched = body.rlike(_LAST_TAB)
    raw_word = F.regexp_extract(body, _LAST_TAB, 1)
    digits = F.regexp_extract(body, _LAST_TAB, 2)
    cnt = F.when(matched, F.expr("try_cast(_digits AS BIGINT)"))
    word = (F.when(F.col("format") == "tsv", F.col("_raw"))
            .when((F.col("format") == "json_tsv") & F.col("_raw").rlike(_JSON_STRING),
                  _decode_json_string(F.col("_raw"))))
    parsed = (lines
              .withColumn("_matched", matched)
              .withColumn("_raw", F.when(F.col("_matched"), raw_word))
              .withColumn("_digits", F.when(F.col("_matched"), digits))
              .withColumn("_cnt", cnt)
              .withColumn("_word", word))
    ok = (F.col("_cnt").isNotNull() & F.col("_word").isNotNull()
          & (F.col("_word") != F.lit("")))
    return parsed.select(
        "line_id", "path", "format", "line",
        F.when(ok, F.col("_word")).alias("word"),
        F.when(ok, F.col("_cnt")).alias("cnt"),
        (~ok).alias("malformed"))
