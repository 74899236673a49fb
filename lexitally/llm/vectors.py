"""Approximate nearest neighbours by largest inner product.

Vectors are indexed by a tree of k-means clusters.  A search keeps the open
branches in a priority queue and always follows the nearest one (best bin first).
How many leaves it visits is calibrated: visits widen until a set of queries with
known answers reaches the wanted recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexitally.llm.workspace import Workspace
from lexitally.sources.tables import read_table

SAMPLE = 20_000  # the tree is fitted on at most so many vectors; every vector is indexed
BRANCHES = 8
LEAF = 4  # a leaf holds at most about so many times the square root of the number of vectors
BLOCK = 1_000  # vectors compared with as many queries in one step
CALIBRATION = 200  # queries with exact answers
RECALL = 0.97
FIRST = 2  # leaves that a query visits in the first round
WIDER = 4  # each later round ends after so many times as many leaves as the one before
USABLE = ("vec_id IS NOT NULL AND embedding IS NOT NULL AND exists(embedding, x -> x != 0) AND "
          "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))")


def matrix(vectors: pa.Array) -> np.ndarray:
    """A list column as a matrix of double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.empty((0, 0))


def distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres ** 2).sum(1) - 2 * rows @ centres.T


@dataclass
class Tree:
    """``centres[n]`` and ``children[n]`` of each inner node; a child below 0 is
    leaf ``-child - 1``.  ``longest``: the greatest length of any vector, by which a
    coordinate is added that makes all equally long, so that the nearest vector is
    the one with the largest inner product."""

    centres: list[np.ndarray]
    children: list[list[int]]
    longest: float
    leaves: int = 1

    def lift(self, rows: np.ndarray) -> np.ndarray:
        rows = rows / self.longest
        return np.hstack([rows, np.sqrt(np.maximum(1 - (rows ** 2).sum(1, keepdims=True), 0))])

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        node = np.full(len(rows), 0 if self.children else -1)
        rows = self.lift(rows)
        while (inner := np.unique(node[node >= 0])).size:
            for n in inner:
                here = np.flatnonzero(node == n)
                node[here] = np.array(self.children[n])[distances(rows[here], self.centres[n]).argmin(1)]
        return -node - 1

    def nearest_leaves(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves in the order in which a search visits them."""
        query = np.append(query / np.linalg.norm(query), 0)
        found, queue = [], [(0.0, 0 if self.children else -1)]
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(-node - 1)
            else:
                for d, child in zip(distances(query[None], self.centres[node])[0], self.children[node]):
                    heapq.heappush(queue, (float(d), child))
        return found


def grow_tree(sample: np.ndarray, total: int, longest: float, rounds: int = 8) -> Tree:
    """Split the sample by k-means until a node stands for few of all ``total`` vectors
    or holds too few different ones.  Leaves grow with the square root of ``total``, as
    their number does: a search then neither visits too many nor compares too much."""
    tree = Tree([], [], longest)
    rows, tree.leaves = tree.lift(sample), 0
    pick = np.random.default_rng(0)
    least = max(2 * BRANCHES, LEAF * len(sample) / max(total, 1) ** 0.5)

    def split(members: np.ndarray) -> int:
        different = np.unique(rows[members], axis=0) if len(members) > least else ()
        if len(different) <= BRANCHES:
            tree.leaves += 1
            return -tree.leaves
        centres = different[pick.choice(len(different), BRANCHES, replace=False)]
        for _ in range(rounds):
            nearest = distances(rows[members], centres).argmin(1)
            centres = np.stack([rows[members[nearest == c]].mean(0) if (nearest == c).any() else centres[c]
                                for c in range(BRANCHES)])
        nearest = distances(rows[members], centres).argmin(1)
        if len(np.unique(nearest)) < 2:
            tree.leaves += 1
            return -tree.leaves
        number = len(tree.centres)
        tree.centres.append(centres)
        tree.children.append([])
        tree.children[number] = [split(members[nearest == c]) for c in range(BRANCHES)]
        return number

    split(np.arange(len(rows)))
    return tree


def best_pairs(queries: tuple[np.ndarray, np.ndarray], block: tuple[np.ndarray, np.ndarray], most: int,
               least: np.ndarray | float = -np.inf) -> pa.RecordBatch:
    """For each query the ``most`` vectors of a block with the largest inner products,
    from ``least`` upwards, ties to the smaller id, without the query's own row."""
    order = np.argsort(block[0], kind="stable")
    ids, rows = block[0][order], block[1][order]
    # Unlike a matrix product, this gives equal vectors exactly equal results.
    scores = np.einsum("ij,kj->ik", queries[1], rows)
    scores[queries[0][:, None] == ids] = -np.inf
    best = np.argsort(-scores, axis=1, kind="stable")[:, :most]
    found = np.take_along_axis(scores, best, 1)
    real = (found > -np.inf) & (found >= np.reshape(least, (-1, 1)))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.broadcast_to(queries[0][:, None], best.shape)[real]), pa.array(ids[best][real]),
         pa.array(found[real])], ["query_id", "vec_id", "score"])


def ranked(pairs: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


PAIRS = "query_id bigint, vec_id bigint, score double"


def nearest_vectors(vectors: DataFrame, queries: DataFrame, space: Workspace, most: int = 20,
                    recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` the ``most``
    nearest rows of ``vectors`` that the search finds, nearest first.

    Both have ``vec_id, embedding``, all of one length.  Rows whose vector is null,
    zero or holds null or non-finite numbers take no part; of rows with the same
    ``vec_id`` one does.  A query is not its own neighbour.
    """
    spark = vectors.sparkSession
    rows, asked = (space.keep(t.select("vec_id", "embedding").where(USABLE).dropDuplicates(["vec_id"]), name)
                   for t, name in ((vectors, "vectors"), (queries, "queries")))
    total, longest = rows.agg(F.count("*"), F.max(F.expr(
        "sqrt(aggregate(embedding, 0D, (s, x) -> s + double(x) * double(x)))"))).first()
    if not total or asked.isEmpty():
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    by_chance = [F.xxhash64("vec_id"), F.col("vec_id")]
    sample = rows.orderBy(*by_chance).limit(SAMPLE).toArrow().combine_chunks()
    tree = grow_tree(matrix(sample["embedding"].combine_chunks()), total, longest)
    trials = asked.orderBy(*by_chance).limit(CALIBRATION).toArrow().combine_chunks()
    tests = trials["vec_id"].to_numpy(), matrix(trials["embedding"].combine_chunks())
    shared = spark.sparkContext.broadcast((tree, tests))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value[0].leaf_of(matrix(batch["embedding"])) if batch.num_rows else np.empty(0, int)
            yield pa.RecordBatch.from_arrays([pa.array(leaf, pa.int32()), *batch.columns], ["leaf", *batch.schema.names])

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK):
                part = batch.slice(a, BLOCK)
                yield best_pairs(shared.value[1], (part["vec_id"].to_numpy(), matrix(part["embedding"])), most)

    index = space.keep(rows.mapInArrow(assign, "leaf int, vec_id bigint, embedding array<float>"), "index")
    truth = ranked(rows.mapInArrow(compare_all, PAIRS), most).join(index.select("vec_id", "leaf"), "vec_id").toArrow()
    home = dict(zip(tests[0].tolist(), ({} for _ in tests[0])))
    for query, leaf in zip(truth["query_id"].to_pylist(), truth["leaf"].to_pylist()):
        home[query][leaf] = home[query].get(leaf, 0) + 1
    gained = np.zeros(tree.leaves)
    for query, vector in zip(tests[0].tolist(), tests[1]):
        gained += [home[query].get(leaf, 0) for leaf in tree.nearest_leaves(vector, tree.leaves)]
    visits = int(np.searchsorted(np.cumsum(gained), recall * gained.sum())) + 1

    # Leaves are visited until they hold enough vectors, too.
    size = np.zeros(tree.leaves, np.int64)
    for leaf, count in index.groupBy("leaf").count().toArrow().to_pandas().itertuples(index=False):
        size[leaf] = count

    def visit(begin: int, end: int):
        """Deal queries to the leaves that they visit from turn ``begin`` to ``end``: a row
        holds up to ``BLOCK`` queries that visit the same leaf."""
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b.slice(a, BLOCK) for b in batches for a in range(0, b.num_rows, BLOCK)):
                orders = [np.array(shared.value[0].nearest_leaves(q, tree.leaves)) for q in matrix(batch["embedding"])]
                needed = [max(visits, int(np.searchsorted(np.cumsum(size[x]), most + 1)) + 1) for x in orders]
                turns = [x[begin:min(end, n)] for x, n in zip(orders, needed)]
                leaf, query = np.concatenate(turns), np.repeat(np.arange(len(turns)), [len(x) for x in turns])
                order = np.argsort(leaf, kind="stable")
                leaves, starts = np.unique(leaf[order], return_index=True)
                asked = pa.StructArray.from_arrays(batch.columns, batch.schema.names).take(pa.array(query[order]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaves, pa.int32()), pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)), pa.int32()), asked)],
                    ["leaf", "asked"])
        return deal

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, two in zip(batch["asked"], batch["rows"]):
                (ids, vectors, least), (row_ids, rows) = one.values.flatten(), two.values.flatten()
                yield best_pairs((ids.to_numpy(), matrix(vectors)), (row_ids.to_numpy(), matrix(rows)), most, least.to_numpy())

    # The rows of each leaf in blocks of about BLOCK, so many tasks compare a large leaf.
    parts = space.keep(index.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("parts")), "parts")
    blocks = space.keep(index.join(parts, "leaf").groupBy("leaf", F.expr("pmod(xxhash64(vec_id), parts)").alias("part"))
                        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("rows")).drop("part"), "blocks")

    # In rounds that widen, so that most leaves return only what can still be among the nearest.
    found = spark.createDataFrame([], f"{PAIRS}, rank int")
    furthest = max(visits, int(np.searchsorted(np.cumsum(np.sort(size)), most + 1)) + 1)
    begin, end = 0, FIRST
    while begin < min(furthest, tree.leaves):
        reached = found.where(F.col("rank") == most).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
        dealt = (asked.join(reached, "vec_id", "left")
                 .select("vec_id", "embedding", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
                 .mapInArrow(visit(begin, end), "leaf int, asked array<struct<vec_id: bigint, embedding: array<float>, least: double>>"))
        pairs = dealt.join(blocks, "leaf").select("asked", "rows").mapInArrow(compare, PAIRS)
        found = space.keep(ranked(found.drop("rank").union(pairs), most), f"found{end}")
        begin, end = end, WIDER * end
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` to each row whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), Workspace(spark, "nearest_vectors"))
