"""Lines of text: from raw files, and from the file and line tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.sources.tables import read_table


def read_text_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files, folders or globs as lines (column ``line``) without their
    terminators.  Files ending in ``.gz`` or ``.bz2`` are decompressed by
    their suffix.  A path listed twice is read twice: each path is its own
    scan and the scans are concatenated, keeping repeated lines.
    """
    if isinstance(paths, str):
        paths = [paths]
    if not paths:
        raise ValueError("no input paths")
    frames = [spark.read.text(p).withColumnRenamed("value", "line") for p in paths]
    lines = frames[0]
    for frame in frames[1:]:
        lines = lines.unionByName(frame)
    return lines


def scan_text_lines(spark: SparkSession, tables_dir: str, corpus: str = "poetry") -> DataFrame:
    """All lines of the files of one corpus, with each line's file path and
    position: ``file_id, path, line_no, line``.  The corpus filter is pushed
    into the file table's scan; every version and copy of a file is read."""
    files = (read_table(spark, tables_dir, "text_files")
             .where(F.col("corpus") == F.lit(corpus)).select("file_id", "path"))
    lines = read_table(spark, tables_dir, "text_lines")
    return lines.join(files, "file_id").select("file_id", "path", "line_no", "line")


def corpus_lines(spark: SparkSession, tables_dir: str, corpora: Sequence[str]) -> DataFrame:
    """The lines of every file of each named corpus, once per naming.

    A corpus named twice is read twice.  The list of names is a small
    parameter table; it is joined to the files and then to the lines.
    """
    names = spark.createDataFrame([(i, c) for i, c in enumerate(corpora)],
                                  "naming int, corpus string")
    files = read_table(spark, tables_dir, "text_files").select("file_id", "corpus")
    chosen = names.join(files, "corpus").select("naming", "file_id")
    lines = read_table(spark, tables_dir, "text_lines")
    return lines.join(chosen, "file_id")
