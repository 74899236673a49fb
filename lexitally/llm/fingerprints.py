"""Context-triggered piecewise hashing: fingerprints that stay similar when a
document is edited.

A rolling hash over seven bytes cuts a text into pieces wherever it ends on a
chosen value, so an edit moves only the cuts next to it.  Pieces are between half
and twice the block size long, so text that repeats itself is cut as evenly as any
other.  Each piece gives one character of the signature.  Signatures are compared by edit distance, at block
sizes that both fingerprints share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.words import BYTES, mix, numbers, steps
from lexitally.sources.tables import read_table

ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
WINDOW = 7
LENGTH = 64
SMALLEST = 4
# Documents are compared with the next one in at most about so many blocks.
MOST_BLOCKS = 100_000
FACTORS = numbers(WINDOW, 21)
VALUES = BYTES + numbers(256, 22)


def fingerprint(text: str) -> str:
    """``block:signature:signature at twice the block``.  The block size doubles
    from 4 until 64 blocks hold the text.  A signature covers the whole text and has
    at most 128 characters."""
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(data):
        return f"{SMALLEST}::"
    values = VALUES[data]
    rolling = np.zeros(len(data), np.uint64)
    for i in range(min(WINDOW, len(data))):
        rolling[i:] += values[:len(data) - i] * FACTORS[i]
    rolling = mix(rolling) >> np.uint64(16)
    block = SMALLEST
    while block * LENGTH < len(data):
        block *= 2
    # A piece's hash: its bytes' rolling hashes added up, so order counts.
    total = np.concatenate([[np.uint64(0)], np.cumsum(rolling * FACTORS[0])])

    def signature(size: int) -> str:
        chosen = np.append(np.flatnonzero(rolling % np.uint64(size // 2) == 0) + 1, len(data))
        cuts = [0]
        while cuts[-1] < len(data):
            after = chosen.searchsorted(min(cuts[-1] + size // 2, len(data)))
            cuts.append(min(int(chosen[after]), cuts[-1] + 2 * size))
        pieces = mix(np.diff(total[cuts]))
        return ALPHABET[(pieces % np.uint64(64)).astype(np.int64)].tobytes().decode()

    return f"{block}:{signature(block)}:{signature(2 * block)}"


def common_length(one: str, two: str) -> int:
    """The length of the longest common subsequence, by bits: one step a character."""
    places: dict[str, int] = {}
    for i, c in enumerate(one):
        places[c] = places.get(c, 0) | 1 << i
    full = (1 << len(one)) - 1
    row = full
    for c in two:
        hit = row & places.get(c, 0)
        row = (row + hit | row - hit) & full
    return len(one) - row.bit_count()


def likeness(one: str, two: str) -> float:
    """How alike two fingerprints are, from 0 to 1: at the block sizes that both
    hold, 1 less the edit distance (insertions and deletions) by total length."""
    if one == two:
        return 1.0
    sizes = []
    for mark in (one, two):
        block, small, large = mark.split(":")
        sizes.append({int(block): small, 2 * int(block): large})
    best = 0.0
    for block in sizes[0].keys() & sizes[1].keys():
        a, b = sizes[0][block], sizes[1][block]
        if a and b:
            best = max(best, 2 * common_length(a, b) / (len(a) + len(b)))
    return best


def with_next_text(documents: DataFrame, rows: int = 5_000) -> DataFrame:
    """``doc_id, text, next_text``: every document and the one that follows in order
    of ``doc_id``; after the last comes the first.  Null texts count as
    empty; rows without ``doc_id`` are left out.

    The order is cut into blocks of at most ``rows`` documents (more if there would be
    over ``MOST_BLOCKS`` blocks), and the first of each block is also sent to the block
    before.  So each text moves once, and tasks read their blocks in order.  Rows with
    the same ``doc_id`` follow one another.
    """
    ids = documents.select("doc_id").where("doc_id IS NOT NULL")
    rows = max(rows, ids.count() // MOST_BLOCKS)

    def first_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield batch.slice(min(-seen % rows, batch.num_rows)).take(
                pa.array(range(0, max(batch.num_rows - -seen % rows, 0), rows), pa.int64()))
            seen += batch.num_rows

    # Only the first id of each block reaches the driver.
    first = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(first_ids, "doc_id bigint")
    cuts = np.unique(first.toArrow()["doc_id"].to_numpy())
    shared = documents.sparkSession.sparkContext.broadcast(cuts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = shared.value
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            block = np.searchsorted(cuts, ids, "right") - 1
            first = np.flatnonzero(cuts[block] == ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([block, (block[first] - 1) % len(cuts)])),
                 pa.array(np.concatenate([np.zeros(len(ids), bool), np.ones(len(first), bool)])),
                 *(pa.concat_arrays([batch[c], batch[c].take(pa.array(first))]) for c in ("doc_id", "text"))],
                ["block", "borrowed", "doc_id", "text"])

    return (documents.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(place, "block bigint, borrowed boolean, doc_id bigint, text string")
            .repartition("block").sortWithinPartitions("block", "borrowed", "doc_id"))


def neighbour_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, in which the last half
    is replaced by the beginning of the next document, and how alike the
    document's fingerprint is to its copy's and to the next document's."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous = None
        for batch in steps(batches):
            rows = []
            for block, borrowed, doc_id, text in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                mark = fingerprint(text)
                if previous and previous[0] == block:
                    _, before_id, before, before_mark = previous
                    half = len(before) // 2
                    edited = before[:len(before) - half] + text[:half]
                    edited_mark = fingerprint(edited)
                    rows.append((before_id, len(before), edited, before_mark, edited_mark,
                                 likeness(before_mark, edited_mark), likeness(before_mark, mark)))
                previous = None if borrowed else (block, doc_id, text, mark)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, kinds)], names)

    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return with_next_text(documents).mapInArrow(
        compare, "doc_id bigint, n_chars bigint, edited string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and its edited copy, which is returned as its SHA-256."""
    rows = neighbour_fingerprints(read_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                       "edited_fingerprint", "near_edited", "near_next")
