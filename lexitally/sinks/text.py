"""Writing count tables as text files, one ``word<TAB>count`` line per word.

Lines are written with Spark's plain text writer: nothing is quoted or
escaped, every line ends in LF and the encoding is UTF-8.  (The CSV writer
would quote and trim tokens that hold tabs, quotes or edge spaces.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import json_quote


def tsv_line(word: Column | str = "word", cnt: Column | str = "cnt") -> Column:
    """``word``, one tab, ``cnt`` in decimal.  Split at the last tab to read
    it back: the word itself may hold tabs."""
    w = F.col(word) if isinstance(word, str) else word
    c = F.col(cnt) if isinstance(cnt, str) else cnt
    return F.concat(w, F.lit("\t"), c.cast("string"))


def json_tsv_line(word: Column | str = "word", cnt: Column | str = "cnt") -> Column:
    """The word as a pure-ASCII JSON string, one tab, ``cnt`` in decimal."""
    w = F.col(word) if isinstance(word, str) else word
    c = F.col(cnt) if isinstance(cnt, str) else cnt
    return F.concat(json_quote(w), F.lit("\t"), c.cast("string"))


def render_counts(counts: DataFrame, fmt: str = "tsv") -> DataFrame:
    """``word, line`` for every count row in format ``tsv`` or ``json_tsv``."""
    if fmt == "tsv":
        line = tsv_line()
    elif fmt == "json_tsv":
        line = json_tsv_line()
    else:
        raise ValueError(f"unknown count file format {fmt!r}")
    return counts.select("word", line.alias("line"))


def write_lines(lines: DataFrame, folder: str, order_by: str | None = None) -> None:
    """Write column ``line`` as LF-terminated UTF-8 text files into a new
    folder.

    With ``order_by`` the rows are range-partitioned and sorted on that
    column first, so reading the part files in name order gives the lines in
    ascending UTF-8 byte order of the column.  An existing folder is an error
    and is left untouched.
    """
    if order_by is not None:
        lines = lines.orderBy(F.col(order_by).asc())
    lines.select("line").write.mode("errorifexists").text(folder)


def write_counts(counts: DataFrame, folder: str, fmt: str = "tsv",
                 ordered: bool = True) -> None:
    """Render a count table in ``fmt`` and write it to a new folder, in word
    order unless ``ordered`` is false."""
    write_lines(render_counts(counts, fmt), folder, "word" if ordered else None)
