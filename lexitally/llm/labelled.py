"""What the text classifiers share: folds, bounded samples and scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lexitally.llm.words import steps
from lexitally.llm.workspace import free_name


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the fold that no label is learned from: the
    CRC-32 of its id in decimal, modulo ``parts``, is ``part``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def text_sample(documents: DataFrame, ids: DataFrame, most: int) -> pa.Table:
    """At most ``most`` of the rows of ``ids`` with their documents' texts.  The
    choice depends on ``doc_id`` alone, so reruns agree."""
    chosen = (ids.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy("doc_id").toArrow().combine_chunks())


def add_scores(documents: DataFrame, scores: Callable[[pa.Array], np.ndarray],
               keep: list[str] | None = None, name: str = "score") -> DataFrame:
    """The columns ``keep`` of ``documents`` (default: all) and column ``name``, which
    ``scores`` gives for a batch of texts.  It replaces a column of that name."""
    keep = [c for c in keep or documents.columns if c.lower() != name.lower()]
    source = free_name(documents, "_text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, source):
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in keep] + [pa.array(scores(batch[source]), pa.float64())], [*keep, name])

    schema = documents.select(*keep).schema.add(name, DoubleType())
    return documents.select(*keep, F.col("text").alias(source)).mapInArrow(score, schema)
