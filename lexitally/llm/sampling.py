"""Mixing sources to target weights.

Every source gets a share of the mix by its weight, but no more than a set number
of passes over its text.  Whole passes are taken first.  The rest of a source's
share is filled by weighted sampling without replacement: each document draws an
exponential key, scaled by its quality, and the documents with the smallest keys
are taken until the share is used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.workspace import Workspace, free_name, running_total
from lexitally.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_PASSES = 2
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
                   share: float = SHARE, most: float = MOST_PASSES) -> dict[str | None, float]:
    """How much to take from each source: ``share`` of all sizes, split by weight.

    Sources in code-point order (null last) weigh ``weights``, repeating.  A
    source gets at most ``most`` times its size; the excess goes to the others by
    weight until none is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, open_, left = dict.fromkeys(names, 0.0), set(names), share * sum(sizes.values())
    while open_:
        total = sum(weight[s] for s in names if s in open_)
        full = [s for s in names if s in open_ and left * weight[s] / total >= most * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_}
        for s in full:
            targets[s] = float(most * sizes[s])
        open_ -= set(full)
        left = share * sum(sizes.values()) - sum(targets.values())
    return targets


def mix_sources(documents: DataFrame, space: Workspace, seed: int = 0) -> DataFrame:
    """``doc_id, source, size, source_size, target, passes`` for every row:
    ``passes`` says how many times the mix takes the document.

    ``size`` is the number of words (null text: 0).  A document's quality is the
    share of its characters that are letters, so junk is drawn last.  Draws depend
    on ``doc_id``, the text and ``seed`` alone; equal rows are drawn one after the
    other.  At most half a document of a source's target stays open or is exceeded.
    """
    letters = F.length(F.regexp_replace("text", r"[^\p{L}]+", ""))
    quality = F.coalesce((letters + 1) / (F.length("text") + 1), F.lit(1.0))
    draw = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = space.keep(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        (-F.log(draw) / quality).alias("key")), "sizes")
    # One row per source: the mix is defined for a known, short list of sources.
    sizes = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = documents.sparkSession.createDataFrame(
        [(s, sizes[s], t) for s, t in source_targets(sizes).items()],
        "_source string, source_size bigint, target double")
    ordered = running_total(space, sized, ["source", "key", "doc_id"], "size", ["source"])
    rest = F.col("target") - F.floor(F.col("target") / F.greatest("source_size", F.lit(1))) * F.col("source_size")
    # A document is drawn if most of it lies before the end of the source's share.
    return (ordered.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("passes", (F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
                                   + (F.col("before") + F.col("size") / 2 < rest).cast("int")).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "passes", "key"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its source's size and target and how many of its words
    the mix takes, repeats counted."""
    return (mix_sources(read_table(spark, tables_dir, "documents"), Workspace(spark, "source_mix"))
            .selectExpr("doc_id", "size", "source_size", "target", "size * passes AS taken"))


def take_mix(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents of the mix, with their columns unchanged.  A document that the
    mix takes several times has several rows; rows without ``doc_id`` are left out."""
    name = free_name(documents, "_passes")
    passes = (mix_sources(documents, Workspace(spark, "source_mix")).where("passes > 0")
              .groupBy("doc_id").agg(F.max("passes").alias(name)))
    return (documents.join(passes, "doc_id")
            .withColumn(name, F.explode(F.sequence(F.lit(1), F.col(name))))
            .select(*documents.columns))
