"""SentencePiece encoding and decoding.

A text is cut into the pieces with the highest total log score (unigram
segmentation, found by Viterbi's algorithm).  Pieces are looked up in a
double-array trie, at every position of many words at once.  Characters that no
piece covers become one piece per UTF-8 byte, so any text can be restored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from lexitally.llm.words import chunks_before_words, steps
from lexitally.sources.tables import read_table

MARK = "▁".encode()  # stands for a space inside pieces
ONLY_SPACE = np.arange(256) == 0x20
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
BPE = 2
REMEMBERED = 500_000  # chunks whose ids a task keeps for its next texts


@dataclass
class Trie:
    """A double-array trie: from ``node``, byte ``b`` leads to ``base[node] + b`` if
    ``owner`` of that slot is ``node``.  ``piece``: the piece that ends at a node, or -1."""

    base: np.ndarray
    owner: np.ndarray
    piece: np.ndarray


def build_trie(pieces: dict[bytes, int]) -> Trie:
    """Place the children of each node at the first free slots that fit them."""
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for text, number in pieces.items():
        node = 0
        for byte in text:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][byte]
        ends[node] = number
    size = 4 * len(children) + 4096
    base, owner, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    free = np.ones(size, bool)
    free[0] = False
    waiting, begin, width = [(0, 0)], 1, 1024
    while waiting:
        node, slot = waiting.pop()
        piece[slot] = ends[node]
        if not (keys := list(children[node])):
            continue
        at = begin
        while not (fits := np.logical_and.reduce([free[at + k:at + k + width] for k in keys])).any():
            at += width
        if at > begin:  # this stretch is nearly full
            begin += width // 4
        at += int(fits.argmax())
        base[slot] = at
        for k in keys:
            free[at + k] = False
            owner[at + k] = slot
            waiting.append((children[node][k], at + k))
    return Trie(base, owner, piece)


@dataclass
class PieceModel:
    trie: Trie
    scores: np.ndarray
    texts: list[bytes]
    byte_ids: np.ndarray
    unknown: float
    seen: dict[bytes, bytes] = field(default_factory=dict)

    def segment(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all ``chunks`` in one array, and how many each has."""
        sizes = np.array([len(c) for c in chunks], np.int32)
        data = np.frombuffer(b"".join(chunks) + b"\0", np.uint8)
        stop = np.cumsum(sizes, dtype=np.int32)
        begin = stop - sizes
        end_of = np.repeat(stop, sizes)
        starts = np.flatnonzero((data[:-1] & 0xC0) != 0x80).astype(np.int32)
        # Walk the trie from every character at once; each piece met is an edge.
        char, node, edges, length = np.arange(len(starts), dtype=np.int32), np.zeros(len(starts), np.int32), [], 0
        while len(char):
            at = starts[char] + length
            to = self.trie.base[node] + data[at]
            fits = (at < end_of[starts[char]]) & (self.trie.owner[to] == node)
            char, node, length = char[fits], to[fits], length + 1
            found = self.trie.piece[node] >= 0
            edges.append((char[found], np.full(int(found.sum()), length, np.int32), self.trie.piece[node[found]]))
        if not edges:
            return np.empty(0, np.int32), sizes.astype(np.int64)
        char, size, piece = (np.concatenate(x) for x in zip(*edges))
        width = np.diff(np.append(starts, len(data) - 1))
        bare = np.ones(len(starts), bool)
        bare[char[size == width[char]]] = False
        source = np.concatenate([starts[char], starts[bare]])
        size = np.concatenate([size, width[bare]])
        piece = np.concatenate([piece, np.full(int(bare.sum()), -1, np.int32)])
        # Best way to reach each byte: all chunks advance together, byte by byte.
        offset = source - np.repeat(begin, sizes)[source]
        if sizes.max() < 1 << 16:  # short numbers sort faster
            offset = offset.astype(np.uint16)
        order = np.argsort(offset, kind="stable")
        source, target, piece = source[order], (source + size)[order], piece[order]
        gain = np.where(piece >= 0, self.scores[piece], self.unknown)
        # A chunk's last byte and the next one's first share a place, so ends have their own row.
        owner = np.repeat(np.arange(len(chunks), dtype=np.int32), sizes)[source]
        source, target = source + owner, target + owner
        best = np.full(len(data) + len(chunks), -np.inf)
        best[begin + np.arange(len(chunks))] = 0
        back = np.zeros(len(best), np.int64)
        cuts = np.searchsorted(offset[order], np.arange(int(sizes.max(initial=0)) + 1))
        for a, b in zip(cuts, cuts[1:]):
            total = best[source[a:b]] + gain[a:b]
            better = total > best[target[a:b]]
            best[target[a:b][better]] = total[better]
            back[target[a:b][better]] = np.arange(a, b)[better]
        # Follow the best ways back from every chunk's end.
        chunk = np.flatnonzero(sizes)
        here, first = (stop + np.arange(len(chunks)))[chunk], (begin + np.arange(len(chunks)))[chunk]
        steps_back = []
        while len(chunk):
            edge = back[here]
            steps_back.append((source[edge], chunk, edge))
            here = source[edge]
            more = here > first
            here, first, chunk = here[more], first[more], chunk[more]
        place, chunk, edge = (np.concatenate(x) for x in zip(*steps_back))
        order = np.argsort(place)
        place, chunk, edge = place[order], chunk[order], edge[order]
        known = piece[edge] >= 0
        count = np.where(known, 1, target[edge] - source[edge])
        inside = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        byte = self.byte_ids[data[np.repeat(place - chunk, count) + inside]]
        ids = np.where(np.repeat(known, count), np.repeat(piece[edge], count), byte)
        return ids.astype(np.int32), np.bincount(chunk, count, len(chunks)).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' piece ids, and how many each has.  No piece holds a space
        after another character, so texts are cut there and each different chunk
        is segmented once."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        marked = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, texts, nothing))
        chunks = chunks_before_words(marked, ONLY_SPACE, spaces_follow=False)
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        fresh = [c for c in chunks.distinct if c not in self.seen]
        ids, counts = self.segment([c.replace(b" ", MARK) for c in fresh])
        ends = np.cumsum(4 * counts.astype(np.int64)).tolist()
        ids = ids.tobytes()
        self.seen.update((c, ids[a:b]) for c, a, b in zip(fresh, [0, *ends], ends))
        found = [self.seen[c] for c in chunks.distinct]
        return chunks.spread(np.frombuffer(b"".join(found), np.int32), np.array([len(f) // 4 for f in found], np.int64))

    def decode(self, ids: np.ndarray) -> str:
        """The text of one document's piece ids."""
        text = b"".join(map(self.texts.__getitem__, ids.tolist())).replace(MARK, b" ")
        return text[1:].decode("utf-8", "replace")


def load_model(content: bytes) -> PieceModel:
    """Read a SentencePiece model file.  Byte-pair models hold merge ranks instead
    of log scores; by Zipf's law the piece of rank r gets the score -log(r + 2)."""
    model = model_format.ModelProto.FromString(content)
    kinds = np.array([p.type for p in model.pieces])
    scores = np.array([p.score for p in model.pieces], np.float64)
    if model.trainer_spec.model_type == BPE:
        scores = -np.log(2 - scores) - np.log(np.log(len(scores)))
    texts, words, byte_ids = [], {}, np.zeros(256, np.int64)
    for number, piece in enumerate(model.pieces):
        text = piece.piece.encode()
        if piece.type == BYTE:
            value = int(piece.piece[3:5], 16)
            byte_ids[value] = number
            text = bytes([value])
        elif piece.type in (NORMAL, USER_DEFINED):
            words[text] = number
        else:
            text = b""
        texts.append(text)
    if any("▁" in w.decode().lstrip("▁") for w in words):
        raise ValueError("pieces that span several words are not supported")
    usual = scores[np.isin(kinds, (NORMAL, USER_DEFINED))]
    return PieceModel(build_trie(words), scores, texts, byte_ids, float(usual.min()) - 10)


def encode_pieces(documents: DataFrame, content: bytes) -> DataFrame:
    """``doc_id, ids, decoded`` for every row: the piece ids of its text and the
    text that they decode to: the original, except that a character U+2581, which
    marks spaces, comes back as a space.  ``content``: a model file's bytes.  A null text gives no ids and decodes to an empty text."""
    shared = documents.sparkSession.sparkContext.broadcast(load_model(content))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in steps(batches):
            ids, sizes = model.encode(batch["text"])
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            texts = [model.decode(ids[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.array(texts, pa.string())],
                ["doc_id", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>, decoded string")


def model_bytes(path: str | None = None) -> bytes:
    """The model file at ``path``, by default the one in folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into pieces and decode them again: its piece ids, their
    number and the SHA-256 of the decoded text."""
    return (encode_pieces(read_table(spark, tables_dir, "documents"), model_bytes())
            .select("doc_id", F.size("ids").alias("n_pieces"), "ids", F.sha2("decoded", 256).alias("decoded_sha256")))
