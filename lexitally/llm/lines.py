"""Removing blocks of lines that an earlier document already holds.

Documents that overlap are found through runs of neighbouring lines that are long
enough to be more than chance.  Each run pairs a document with the first one that
holds it.  Longer runs have first holders of their own, so a document also meets an
earlier one that holds the same lines in the same order.  Every pair is aligned as
patience diff does it, and the blocks that both have in common are deleted from the
later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.words import mix, numbers, steps
from lexitally.llm.workspace import Workspace, free_name
from lexitally.sources.tables import read_table

MIN_WORDS = 10
LINES = "doc_id bigint, place int, rank int, line binary, words int, runs array<bigint>"
FACTOR = int(numbers(1, 51)[0])


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0, base ** 1, ...`` modulo 2 ** 64."""
    values = np.full(count, base, np.uint64)
    values[:1] = 1
    return np.multiply.accumulate(values)


def line_runs(keys: np.ndarray, words: np.ndarray, rank: np.ndarray, least: int) -> pa.Array:
    """For each line the hashes of runs that begin with it: the shortest one of
    ``least`` words, those longer by 1, 3, 7, ... lines, and the whole document."""
    n = len(keys)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(keys * powers(FACTOR, n))])
    read = np.concatenate([[0], np.cumsum(words)])
    begin = np.flatnonzero(rank == 0)
    size = np.diff(begin, append=n)
    last = np.repeat(begin + size, size)
    shortest = np.searchsorted(read, read[:-1] + max(least, 1))
    start = np.flatnonzero(shortest <= last)
    whole = start[rank[start] == 0]
    starts, ends, more = [whole], [last[whole]], 0
    while len(start):
        starts.append(start)
        ends.append(shortest[start] + more)
        more = 2 * more + 1
        start = start[shortest[start] + more <= last[start]]
    start, end = np.concatenate(starts), np.concatenate(ends)
    hashes = mix((total[end] - total[start]) * powers(pow(FACTOR, -1, 1 << 64), n)[start])
    order = np.argsort(start, kind="stable")
    offsets = np.searchsorted(start[order], np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(hashes[order].view(np.int64)))


def document_lines(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """One row for each line that isn't blank: its place among all lines of the
    document and its rank among those that aren't blank.  The nth use of a line in a document
    has its own hash, so it is aligned with the nth use elsewhere."""
    for batch in steps(batches):
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            lines = [x.strip() for x in (text or "").split("\n")]
            seen, rank = Counter(), 0
            for place, line in enumerate(lines):
                if line:
                    seen[line] += 1
                    key = blake2b(f"{seen[line]} {line}".encode(), digest_size=16).digest()
                    rows.append((doc_id, place, rank, key, len(line.split())))
                    rank += 1
        columns = list(zip(*rows)) or [()] * 5
        kinds = pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int32()
        _, _, rank, line, words = columns
        runs = line_runs(np.frombuffer(b"".join(line), np.uint64)[::2], np.array(words, np.int64),
                         np.array(rank, np.int64), min_words)
        yield pa.RecordBatch.from_arrays([*(pa.array(c, k) for c, k in zip(columns, kinds)), runs],
                                         ["doc_id", "place", "rank", "line", "words", "runs"])


def patience(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest series of matched ranks that ascends in both documents.  Each
    rank occurs once on either side."""
    tops: list[int] = []
    piles: list[int] = []
    before = []
    pairs = sorted(pairs)
    for i, (_, rank) in enumerate(pairs):
        pile = bisect_left(tops, rank)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [rank]
        piles[pile:pile + 1] = [i]
    series, i = [], piles[-1] if piles else -1
    while i >= 0:
        series.append(pairs[i])
        i = before[i]
    return series[::-1]


def common_blocks(matches: list[tuple[int, int, int, int]], least: int) -> list[int]:
    """The places of the lines to delete.  A match is ``(rank in the document, rank
    in the earlier one, place, words)``; a block is a run of neighbouring lines in
    both and counts from ``least`` words on."""
    known = {m[:2]: m for m in matches}
    gone: list[int] = []
    block: list[int] = []
    words, last = 0, None
    for ranks in [*patience(list(known)), None]:
        if last is None or ranks is None or (ranks[0] - last[0], ranks[1] - last[1]) != (1, 1):
            if words >= least:
                gone += block
            block, words = [], 0
        if ranks:
            block.append(known[ranks][2])
            words += known[ranks][3]
        last = ranks
    return gone


def repeated_lines(documents: DataFrame, space: Workspace, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, gone``: the places (from 0) of the lines of each document that stand
    in a common block with an earlier document; documents without any have no row.

    Rows without ``doc_id`` take no part.  Rows with the same ``doc_id`` are one
    document.  Lines are compared without white space at their ends.
    """
    found = space.keep(
        documents.where("doc_id IS NOT NULL").select("doc_id", "text")
        .mapInArrow(lambda batches: document_lines(batches, min_words), LINES), "found")
    runs = found.select("doc_id", F.explode("runs").alias("run"))
    # Stored, so that Spark can split the join at a run that very many documents hold.
    first = space.keep(runs.groupBy("run").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("latest"))
                       .where("earlier < latest").select("run", "earlier"), "first")
    partners = space.keep(runs.join(first, "run").where("doc_id > earlier")
                          .select("doc_id", "earlier").distinct(), "partners")
    lines = space.keep(found.drop("runs").dropDuplicates(["doc_id", "line"]), "lines")
    space.drop("found", "first")
    # Only lines that a pair has in common travel on, never whole partners.
    other = lines.select(F.col("doc_id").alias("earlier"), "line", F.col("rank").alias("earlier_rank"))
    matches = (lines.join(partners, "doc_id").join(other, ["earlier", "line"])
               .groupBy("doc_id", "earlier")
               .agg(F.collect_list(F.struct("rank", "earlier_rank", "place", "words")).alias("matches")))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone = [common_blocks([tuple(m.values()) for m in found], min_words)
                    for found in batch["matches"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(gone, pa.list_(pa.int32()))], ["doc_id", "gone"])

    return (matches.mapInArrow(align, "doc_id bigint, gone array<int>").where("size(gone) > 0")
            .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone")))


def without_places(text: Column, gone: Column) -> Column:
    """``text`` without the lines at the places ``gone``."""
    def rest(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(places, lambda place: F.get(lines, place)), "\n")

    # The outer array has one element, so the text is split once and not for each line.
    return F.transform(F.array(F.split(text, "\n")), rest)[0]


def remove_repeated_lines(documents: DataFrame, space: Workspace, min_words: int = MIN_WORDS,
                          removed: str = "n_removed") -> DataFrame:
    """``documents`` without the lines that ``repeated_lines`` finds, and with the
    number of lines deleted as column ``removed``, which replaces one of that name.
    A null text stays null."""
    name = free_name(documents, "_gone")
    gone = repeated_lines(documents, space, min_words).withColumnRenamed("gone", name)
    return (documents.join(gone, "doc_id", "left")
            .withColumn("text", F.when(F.col(name).isNull(), F.col("text"))
                        .otherwise(without_places(F.col("text"), F.col(name))))
            .withColumn(removed, F.coalesce(F.size(name), F.lit(0)))
            .select(*(c for c in documents.columns if c.lower() != removed.lower()), removed))


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many lines an earlier document's blocks take away, and the
    text that is left."""
    return (remove_repeated_lines(read_table(spark, tables_dir, "documents"), Workspace(spark, "line_blocks"))
            .select("doc_id", "n_removed", "text"))


def drop_repeated_lines(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents without repeated lines, ``n_chars`` brought up to date.  A
    document of which nothing is left goes."""
    removed = free_name(documents, "n_removed")
    left = remove_repeated_lines(documents, Workspace(spark, "line_blocks"), removed=removed)
    if "n_chars" in documents.columns:
        left = left.withColumn("n_chars", F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars")))
    return left.where(f"{removed} = 0 OR trim(BOTH ' \n\t\r' FROM text) != ''").select(*documents.columns)
