"""Finding near-duplicate documents by the word sequences that they share.

A chosen-path join: every document is a set of word 5-grams, and in each run it
enters the buckets of a few of them, sampled by a hash that all documents share.
Buckets that are too large are split again by further sampled 5-grams, unless
their members are already alike.  Small buckets are compared by brute force on
sketches.  Runs repeat until a pair at the threshold is found with the wanted
probability.  What the sketches link is then checked on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.components import connected
from lexitally.llm.words import mix, numbers, split_words, steps
from lexitally.llm.workspace import Workspace
from lexitally.sources.tables import read_table

WORDS = 5
SIMILAR = 0.8
RECALL = 0.998
LEVELS = 3  # times that a large bucket is split again
BRANCHES = 2.5  # 5-grams sampled at each of these
SMALL = 500  # documents compared by brute force in one step
BINS = 128
ALIKE = 0.4  # a bucket whose members are this similar on average isn't split
MARGIN = 0.15  # what a sketch may underrate a similarity by: over four standard errors


def word_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's different 5-grams, ascending, and where each text's
    begin.  A text of fewer words is one sequence; one without words has none."""
    words = split_words(texts)
    hashes, text = words.hashes(), words.text
    last = words.first[1:][text]
    at = np.arange(len(hashes))
    grams = np.zeros(len(hashes), np.uint64)
    for i, factor in enumerate(numbers(WORDS, 31)):
        n = len(hashes) - i
        if n > 0:
            grams[:n] += np.where(at[:n] + i < last[:n], hashes[i:] * factor, np.uint64(0))
    real = (at + WORDS <= last) | (at == words.first[:-1][text])
    grams, text = mix(grams[real]), text[real]
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[fresh], np.searchsorted(text[fresh], np.arange(len(texts) + 1))


def sampled(grams: np.ndarray, text: np.ndarray, size: np.ndarray, seed: int, expected: float
            ) -> tuple[np.ndarray, np.ndarray]:
    """About ``expected`` of each set's members, chosen by hash: what one of two
    similar sets of equal size chooses from their common part, the other does too."""
    draw = mix(grams ^ numbers(1, seed)[0])
    chosen = draw < (np.minimum(expected / np.maximum(size, 1), 1.0) * (2.0 ** 64 - 4096)).astype(np.uint64)[text]
    return draw[chosen].view(np.int64), text[chosen]


def sketches(grams: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """A byte for the smallest member in each of ``BINS`` hash ranges; 0: none."""
    slot = text * BINS + (grams >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(slot, prepend=-1))
    sketch = np.zeros(texts * BINS, np.uint8)
    sketch[slot[first]] = mix(grams[first]) % np.uint64(255) + np.uint64(1)
    return sketch.reshape(texts, BINS)


def runs_needed(recall: float = RECALL) -> int:
    """Runs after which a pair of equal sets' size at the threshold shares a bucket
    with probability ``recall``, even if that bucket was split at every level."""
    common = 2 * SIMILAR / (1 + SIMILAR)
    found = (1 - math.exp(-common / SIMILAR)) * (1 - math.exp(-common * BRANCHES)) ** LEVELS
    return math.ceil(math.log(1 - recall) / math.log(1 - found))


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set in short: its size, two hashes of the whole, a sketch and, for
    each run, the buckets and the members sampled for splitting these.  Every run
    samples anew, so it can find a pair that the others miss."""
    runs = runs_needed()
    for batch in steps(batches):
        n = batch.num_rows
        grams, first = word_sets(batch["text"])
        size = np.diff(first)
        text = np.repeat(np.arange(n), size)
        whole = [np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + s))]) for s in numbers(2, 41)]

        def lists(seed: int, expected: float) -> pa.Array:
            """A list for each run of each text."""
            draws = [sampled(grams, text, size, seed + r, expected) for r in range(runs)]
            found = np.concatenate([d for d, _ in draws])
            owner = np.concatenate([t * runs + r for r, (_, t) in enumerate(draws)])
            order = np.argsort(owner, kind="stable")
            offsets = np.searchsorted(owner[order], np.arange(n * runs + 1)).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, pa.array(found[order]))

        drawn = pa.StructArray.from_arrays(
            [lists(100, 1 / SIMILAR), *(lists(100 * (i + 2), BRANCHES) for i in range(LEVELS))],
            ["buckets", *(f"split{i}" for i in range(LEVELS))])

        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(size, pa.int32()),
             *(pa.array((w[first[1:]] - w[first[:-1]]).view(np.int64)) for w in whole),
             pa.array([s.tobytes() for s in sketches(grams, text, n)], pa.binary()),
             pa.ListArray.from_arrays(np.arange(0, n * runs + 1, runs, dtype=np.int32), drawn)],
            ["doc_id", "size", "one", "two", "sketch", "runs"])


DESCRIBED = ("doc_id bigint, size int, one bigint, two bigint, sketch binary, runs array<struct<buckets: array<bigint>, "
             + ", ".join(f"split{i}: array<bigint>" for i in range(LEVELS)) + ">>")


def sketch_links(one: dict, two: dict) -> np.ndarray:
    """Which pairs of two blocks may be similar, judged by sizes and sketches."""
    a, b = (np.frombuffer(b"".join(x["sketch"]), np.uint8).reshape(-1, BINS) for x in (one, two))
    m, n = (np.array(x["size"], np.int64) for x in (one, two))
    likely = np.minimum(m[:, None], n) >= SIMILAR * np.maximum(m[:, None], n)
    i, j = np.nonzero(likely)
    for start in range(0, len(i), 1 << 16):
        x, y = a[i[start:start + (1 << 16)]], b[j[start:start + (1 << 16)]]
        same, used = ((x == y) & (x > 0)).sum(1), ((x > 0) | (y > 0)).sum(1)
        likely[i[start:start + (1 << 16)], j[start:start + (1 << 16)]] = same >= (SIMILAR - MARGIN) * used
    return likely


def set_links(one: dict, two: dict) -> np.ndarray:
    """Which pairs of two blocks have a Jaccard similarity of at least ``SIMILAR``."""
    sets = [np.frombuffer(x, np.uint64) for x in [*one["grams"], *two["grams"]]]
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    members, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    m, width = len(one["grams"]), 1 << 14
    common = np.zeros((m, len(sets) - m), np.float64)
    for start in range(0, len(members), width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), min(width, len(members) - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held[:m] @ held[m:].T
    return 5 * common >= 4 * (size[:m, None] + size[m:] - common)


def compare_blocks(links: Callable[[dict, dict], np.ndarray]
                   ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For rows that hold two blocks: each document's number of links to the other
    block and the smallest document that it is connected with inside the two."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one, two = (batch[c][row].values.flatten() for c in ("one", "two"))
                names = [f.name for f in batch["one"].type.value_type]
                one, two = (dict(zip(names, (c.to_pylist() for c in x))) for x in (one, two))
                same = bool(batch["same"][row].as_py())
                linked = links(one, two)
                ids = np.array(one["doc_id"]), np.array(two["doc_id"])
                linked &= ids[0][:, None] != ids[1]
                far = np.iinfo(np.int64).max
                roots = [x.copy() for x in ids]
                while True:
                    before = roots[0].sum() + roots[1].sum()
                    roots[0] = np.minimum(roots[0], np.where(linked, roots[1], far).min(1, initial=far))
                    roots[1] = np.minimum(roots[1], np.where(linked, roots[0][:, None], far).min(0, initial=far))
                    if roots[0].sum() + roots[1].sum() == before:
                        break
                sides = [(ids[0], roots[0], linked.sum(1)), (ids[1], roots[1], linked.sum(0))][:1 if same else 2]
                found, root, count = (np.concatenate(x) for x in zip(*sides))
                some = count > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[some], pa.int64()) for x in (found, root, count)], ["a", "b", "n_links"])

    return compare


def linked_in_groups(members: DataFrame, rows: DataFrame, group: str, columns: list[str],
                     links: Callable[[dict, dict], np.ndarray], space: Workspace, name: str) -> DataFrame:
    """Compare all rows that share ``group``, in blocks of about ``SMALL``, so that
    large groups are spread over many tasks.  ``members`` has one light row for each of
    ``rows``.  Returns ``a, b, n_links``."""
    # Stored first, so that Spark can split the join at a very large group.
    parts = space.keep(members.groupBy(group).agg(F.ceil(F.count("*") / SMALL).alias("parts"), F.count("*").alias("n"))
                       .where("n > 1"), f"{name}_parts")
    blocks = space.keep(
        rows.join(parts, group).groupBy(group, F.expr("pmod(xxhash64(doc_id), parts)").alias("part"))
        .agg(F.collect_list(F.struct(*columns)).alias("rows"), F.first("parts").alias("parts")), name)
    alone = blocks.where("parts = 1").select(F.lit(True).alias("same"), F.col("rows").alias("one"), F.col("rows").alias("two"))
    many = blocks.where("parts > 1")
    other = many.select(group, F.col("part").alias("part2"), F.col("rows").alias("two"))
    pairs = (many.join(other, group).where("part <= part2")
             .select((F.col("part") == F.col("part2")).alias("same"), F.col("rows").alias("one"), "two"))
    return alone.union(pairs).mapInArrow(compare_blocks(links), "a bigint, b bigint, n_links bigint")


def leaf_buckets(sets: DataFrame, chosen: DataFrame, space: Workspace) -> DataFrame:
    """``bucket, doc_id`` of all buckets to be searched by brute force, for the sets in
    ``chosen``.  Most buckets hold one document, so only ids are dealt to buckets.

    The hints keep Spark from sending tables that grow with the documents to all tasks.
    """
    rows = (sets.where("size > 0").select("doc_id", F.col("runs.buckets").alias("drawn"))
            .join(chosen.hint("merge"), "doc_id", "left_semi")
            .select("doc_id", F.posexplode("drawn").alias("run", "buckets"))
            .select("doc_id", "run", F.explode("buckets").alias("bucket")))
    leaves = None
    for level in range(LEVELS + 1):
        # Stored first, so that Spark can split the join at a very large bucket.
        shared = space.keep(rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
                            .where("n > 1"), f"shared{level}")
        rows = space.keep(rows.join(shared.select("bucket").hint("merge"), "bucket"), f"level{level}")
        if level == LEVELS:
            leaves = leaves.union(rows.select("bucket", "doc_id"))
            break
        # How often members agree with one of them in four sketch bytes.
        sample = F.concat(*(F.expr(f"substring(sketch, {i}, 1)") for i in (1, 33, 65, 97)))
        large = shared.where(F.col("n") > SMALL)
        sketch = sets.select("doc_id", sample.alias("bytes"))
        first = space.keep(large.join(sketch.toDF("first", "bytes"), "first").select("bucket", F.col("bytes").alias("common")),
                           f"first{level}")
        same = F.expr(" + ".join(f"int(substring(bytes, {i}, 1) = substring(common, {i}, 1))" for i in range(1, 5))) / 4
        alike = (rows.select("bucket", "doc_id").join(first, "bucket").join(sketch, "doc_id").groupBy("bucket")
                 .agg(F.avg(same).alias("alike")).where(F.col("alike") < ALIKE).select("bucket"))
        alike = space.keep(alike, f"open{level}")
        done = rows.join(alike, "bucket", "left_anti").select("bucket", "doc_id")
        leaves = done if leaves is None else leaves.union(done)
        if alike.isEmpty():
            break
        split = sets.select("doc_id", F.col(f"runs.split{level}").alias("split"))
        rows = (space.keep(rows.join(alike, "bucket"), f"split{level}").join(split, "doc_id")
                .select("doc_id", "run", "bucket", F.explode(F.expr("split[run]")).alias("next"))
                .select("doc_id", "run", F.xxhash64("bucket", "next").alias("bucket")))
    return leaves


def similar_documents(documents: DataFrame, space: Workspace) -> DataFrame:
    """``doc_id, class_id, n_links`` for every document.

    Documents are linked if their sets of word 5-grams have a Jaccard similarity of
    0.8 or more, and linked documents belong to one class, named by its smallest
    ``doc_id``.  ``n_links`` counts the different sets that a document's set is linked
    with; documents with equal sets share a class without counting.  A document
    without words is a class of its own.  Rows without ``doc_id`` are left out; rows
    with the same ``doc_id`` and text count once.
    """
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    described = space.keep(texts.mapInArrow(describe, DESCRIBED), "described")
    whole = ["one", "two", "size"]
    first = described.where("size > 0").groupBy(*whole).agg(F.min("doc_id").alias("set_id"))
    members = space.keep(described.select("doc_id", *whole).join(first, whole, "left")
                         .select("doc_id", F.coalesce("set_id", "doc_id").alias("set_id")).distinct(), "members")
    leaves = leaf_buckets(described, members.where("doc_id = set_id").select("doc_id"), space)
    drawn = leaves.join(described.select("doc_id", "size", "sketch").hint("merge"), "doc_id")
    likely = linked_in_groups(leaves, drawn, "bucket", ["doc_id", "size", "sketch"], sketch_links, space, "buckets").select("a", "b")
    groups = connected(likely, space, "likely")
    groups = groups.union(groups.select("root", "root").distinct()).toDF("doc_id", "likely")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            grams, start = word_sets(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["likely"], batch["doc_id"],
                 pa.array([grams[a:b].tobytes() for a, b in zip(start, start[1:])], pa.binary())],
                ["likely", "doc_id", "grams"])

    full = texts.join(groups.hint("merge"), "doc_id").mapInArrow(full_sets, "likely bigint, doc_id bigint, grams binary")
    links = space.keep(linked_in_groups(groups, full, "likely", ["doc_id", "grams"], set_links, space, "full"), "links")
    counts = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("n_links").alias("n_links"))
    roots = connected(links.select("a", "b"), space, "exact").withColumnRenamed("node", "set_id")
    return (members.join(counts, "set_id", "left").join(roots, "set_id", "left")
            .select("doc_id", F.coalesce("root", "set_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near-duplicates and its number of links."""
    return similar_documents(read_table(spark, tables_dir, "documents"), Workspace(spark, "near_duplicates"))


def keep_first_of_class(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest id."""
    later = similar_documents(documents, Workspace(spark, "near_duplicates")).where("doc_id != class_id")
    return documents.join(later.select("doc_id"), "doc_id", "left_anti").select(*documents.columns)
