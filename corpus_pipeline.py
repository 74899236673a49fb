"""From raw documents to training data: drop low-quality documents, delete lines
that earlier documents hold, keep one document of each group of near-duplicates,
mix the sources to their target weights and encode the text as SentencePiece ids.

Each stage takes the session, the documents that the stage before it kept and the
folder of input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.llm.jaccard import keep_first_of_class
from lexitally.llm.lines import drop_repeated_lines
from lexitally.llm.pieces import encode_pieces, model_bytes
from lexitally.llm.quality import keep_good
from lexitally.llm.sampling import take_mix
from lexitally.llm.workspace import Workspace
from lexitally.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_good(spark, docs, tables_dir)


def repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_repeated_lines(spark, docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_first_of_class(spark, docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return take_mix(spark, docs)


def pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return encode_pieces(docs, model_bytes())


STAGES = [
    ("quality", quality),
    ("repeated lines", repeated_lines),
    ("near-duplicates", near_duplicates),
    ("source mix", source_mix),
    ("pieces", pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to table ``documents``.  Each stage's result is stored, so a
    later failure doesn't repeat it."""
    space = Workspace(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = space.keep(stage(spark, docs, tables_dir), f"stage{number}")
    return docs
