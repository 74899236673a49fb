"""Token ids in Parquet files made for selective reading.

Each row holds one document: ``doc_id``, ``n_tokens`` and ``ids``.  Ids are
dictionary-encoded (two bytes each for a 49k vocabulary, or less), the two
number columns delta-encoded.  Rows are in ascending order of ``doc_id``, within
and across files, and pages are indexed: a query for some documents reads only
their pages, a query for lengths reads no ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexitally.llm.words import chunks_before_words, steps
from lexitally.llm.workspace import Workspace
from lexitally.sources.tables import read_table

END_ID = 1
WRITER = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}

REMEMBERED = 1_000_000  # words whose ids a Python worker keeps for its next texts
TOGETHER = 500  # words encoded as one text
STEP = 4_000_000  # bytes of text handled at once: words that repeat in them are looked up once

LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
MARKS = np.isin(np.arange(256), list(b".,;:!?"))
SEPARATOR = "\x01"


class WordTokenizer:
    """A tokenizer that encodes each word once and remembers its ids.

    It must treat words, and a letter and the punctuation mark after it, independently.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.seen: dict[bytes, bytes] = {}
        separate = [self._ids([x])[0] for x in ("a", ",", "a", SEPARATOR)]
        if self._ids([f"a, a {SEPARATOR}"])[0] != list(chain(*separate)) or len(separate[-1]) != 1:
            raise ValueError("tokenizers that join neighbouring words or marks are not supported")
        self.separator = separate[-1][0]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[bytes]) -> None:
        """Encode many words in one text, with a separator after each.  Words that
        hold the separator themselves are encoded alone."""
        mark = SEPARATOR.encode()
        alone = [x for x in words if mark in x]
        words = [x for x in words if mark not in x]
        texts = [b"".join(x + b" " + mark + b" " for x in words[i:i + TOGETHER]).decode()
                 for i in range(0, len(words), TOGETHER)]
        ids = np.fromiter(chain.from_iterable(self._ids(texts)), np.int32)
        ends = (4 * np.flatnonzero(ids == self.separator)).tolist()
        ids = ids.tobytes()
        self.seen.update((x, ids[a:b]) for x, a, b in zip(words, [0, *(e + 4 for e in ends)], ends, strict=False))
        self.seen.update((x, np.array(i, np.int32).tobytes()) for x, i in zip(alone, self._ids([x.decode() for x in alone])))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and how many each has."""
        chunks = chunks_before_words(texts, between=(LETTERS, MARKS))
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        words = list(map(bytes.rstrip, chunks.distinct))
        self.learn([x for x in dict.fromkeys(words) if x not in self.seen])
        encoded = list(map(self.seen.__getitem__, words))
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        return chunks.spread(np.frombuffer(b"".join(encoded), np.int32), sizes)


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, with the words that it has met."""
    return WordTokenizer(definition)


def encode_documents(documents: DataFrame, definition: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every document, with ``end_id`` at its end.

    ``definition`` is the JSON of a tokenizer as ``WordTokenizer`` needs it.  A null
    text is encoded as an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        for batch in steps(batches, most=STEP):
            ids, sizes = tokenizer.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype(np.int32)
            offsets = np.concatenate([[0], np.cumsum(sizes + 1)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes + 1, pa.int32()), pa.ListArray.from_arrays(offsets, pa.array(ids))],
                ["doc_id", "n_tokens", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, n_tokens int, ids array<int>")


def write_token_files(documents: DataFrame, definition: str, space: Workspace, name: str = "tokens") -> DataFrame:
    """Encode all documents into token files in the workspace and return the table
    read from them.  Texts are put in order before they are encoded, so each is
    encoded once and shuffled once."""
    ordered = (documents.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    return space.keep(encode_documents(ordered, definition), name, **WRITER)


def token_positions(tokens: DataFrame, space: Workspace) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document in token files: where its
    ids begin in the whole sequence, how many there are and their checksum.

    The files are in order already.  Each task adds up the rows that it reads, and each
    piece of a file is then moved to where the pieces before it end.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            sums = [zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in batch["ids"]]
            sizes = batch["n_tokens"].to_numpy().astype(np.int64)
            ends = total + np.cumsum(sizes)
            total = int(ends[-1]) if len(ends) else total
            yield pa.RecordBatch.from_arrays(
                [batch["piece"], batch["doc_id"], pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                ["piece", "doc_id", "before", "n_tokens", "ids_crc32"])

    piece = F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("piece")
    rows = space.keep(tokens.select(piece, "doc_id", "n_tokens", "ids").mapInArrow(
        add_up, "piece bigint, doc_id bigint, before bigint, n_tokens bigint, ids_crc32 bigint"), "positions")
    earlier = Window.orderBy("low", "high", "piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (rows.groupBy("piece").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                        F.min("before").alias("first"), F.sum("n_tokens").alias("size"))
              .select("piece", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("move")))
    return rows.join(pieces, "piece").select("doc_id", (F.col("before") + F.col("move")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and return for each
    document where its ids begin in the whole sequence, how many there are and
    their CRC-32 (as little-endian unsigned 32-bit integers).

    ``tokenizer`` is the path of the tokenizer's JSON file.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    space = Workspace(spark, "token_files")
    return token_positions(write_token_files(read_table(spark, tables_dir, "documents"), definition, space), space)
