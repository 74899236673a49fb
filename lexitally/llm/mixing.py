"""Scoring text with a language model that mixes predictions bit by bit.

Every word is coded by a few yes-or-no decisions (bits): does it come from the words
that follow the previous one elsewhere, from this document's earlier words, from the
corpus's words, or is it new and spelled out letter by letter?  Several predictors, each
looking at another hashed context, give each bit a probability.  These are combined
in the logistic domain with weights chosen by a gate, and the result is refined by how
often it held before.

How often words and pairs of neighbouring words occur is counted over the whole corpus.
Weights and contexts are learned from the whole corpus too: every task learns online from
its share of the texts, one small step after the other.  What the contexts saw is then
added up, and each weight is averaged over the tasks by how often they used it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.labelled import held_out
from lexitally.llm.words import BYTES, mix, numbers, split_words, steps, text_bytes
from lexitally.llm.workspace import Workspace
from lexitally.sources.tables import read_table

RANGE = 500_000  # words and pairs are counted for about so many tokens at once
STEP = 4_000  # words after which they are adjusted
CELLS = 1 << 14  # cells of each hashed context of a decision
ORDERS = 4  # letters are predicted from the last 0 to 3 letters
SPELLING_CELLS = 1 << 18  # cells of each of these contexts
SPELLED = 5_000  # words spelled at once

AT_ONCE = 4  # blocks that a task receives together
SMALL = {"compression": "zstd"}
BLOCKS = SMALL | {"parquet.block.row.count.limit": str(AT_ONCE)}  # Spark holds a whole row group in memory
PART = 1 << 14  # numbers of a model that are added up together

FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
END = np.uint64(0x9E3779B97F4A7C15)  # the token at the end of each text


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers, all their first bytes first, then all second ones and so on:
    where many numbers are small, this compresses well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


class Mixer:
    """Combines predictions of one kind of bit.  ``weights``: a column for each gate;
    ``held``: how often bits were 0 and 1 where the mix gave about the same result, in
    25 cells for each gate."""

    def __init__(self, inputs: int, gates: int):
        self.weights = np.full((inputs, gates), 1.5 / inputs)
        self.held = np.zeros((2, gates * 25))

    def predict(self, inputs: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The refined probability of a 1, the unrefined one and the cell it falls into."""
        total = np.clip(np.einsum("ij,ij->j", self.weights[:, gate], inputs), -12, 12)
        cell, plain = np.rint(total).astype(np.int64) + (gate * 25 + 12), 1 / (1 + np.exp(-total))
        zeros, ones = self.held[:, cell]
        return (ones + 30 * plain) / (zeros + ones + 30), plain, cell

    def learn(self, inputs: np.ndarray, gate: np.ndarray, plain: np.ndarray, cell: np.ndarray,
              bit: np.ndarray, share: np.ndarray, rate: float = 0.02) -> None:
        """Adjust to bits, each counting by its ``share``.  A bit can lie between 0 and 1."""
        gates = self.weights.shape[1]
        pace = rate / np.sqrt(np.bincount(gate, minlength=gates) + 1)
        for weights, slope in zip(self.weights, inputs * (share * (bit - plain))):
            weights += pace * np.bincount(gate, slope, gates)
        for held, part in zip(self.held, (1 - bit, bit)):
            held += np.bincount(cell, share * part, len(held))

    @property
    def used(self) -> np.ndarray:
        """How many bits each column of weights has learned from."""
        return self.held.sum(0).reshape(-1, 25).sum(1)


@dataclass
class Tokens:
    """The tokens of some texts in order: their words in lower case, and an end for each
    text.  ``text``: which text each belongs to; ``since``: its place there, from 0."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    text: np.ndarray
    since: np.ndarray

    @property
    def before(self) -> np.ndarray:
        """The token before each; a text's first token follows an end."""
        return np.where(self.since == 0, END, np.concatenate([[END], self.word[:-1]]))

    def grams(self) -> np.ndarray:
        """Hashes of all words, then of all pairs of a word and the one before.  Only
        those of words are odd."""
        one, two = numbers(2, 61)
        return np.concatenate([self.word | np.uint64(1), mix(self.before * one + self.word * two) & ~np.uint64(1)])


def tokenize(texts: pa.Array) -> Tokens:
    words = split_words(texts)
    at = words.first[1:]
    words.data = FOLD[words.data]
    first = words.first + np.arange(len(words.first))
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Tokens(words.data, np.insert(words.start, at, 0), np.insert(words.end, at, 0),
                  np.insert(words.hashes(BYTES), at, END), text, np.arange(len(text)) - first[text])


def times_before(text: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each token's text held its word up to there, and in total."""
    both = mix(word + text.astype(np.uint64) * END)
    order = np.argsort(both, kind="stable")
    fresh = np.ones(len(order), bool)
    fresh[1:] = np.diff(both[order]) != 0
    begin = np.flatnonzero(fresh)
    size = np.diff(np.append(begin, len(order)))
    earlier, total = np.empty((2, len(order)), np.int64)
    earlier[order] = np.arange(len(order)) - np.repeat(begin, size)
    total[order] = np.repeat(size, size)
    return earlier, total


# ---------------------------------------------------------------- spelling new words

def letters(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bits that spell words, each word followed by a space: ``cells`` (of each
    context that predicts the bit), ``bit`` and ``word``."""
    size = end - start + 1
    first = np.cumsum(size) - size
    word = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(word)) - first[word]
    letter = np.append(data, np.uint8(32))[np.where(place == size[word] - 1, len(data), start[word] + place)].astype(np.uint64)
    context = np.zeros((ORDERS, len(letter)), np.uint64)
    for k in range(1, ORDERS):
        earlier = np.where(place >= k, np.concatenate([np.zeros(k, np.uint64), letter])[:len(letter)], np.uint64(0))
        context[k] = context[k - 1] * np.uint64(257) + earlier + np.uint64(1)
    shift = np.arange(7, -1, -1, dtype=np.uint64)
    node = (letter[:, None] | np.uint64(256)) >> (shift + np.uint64(1))
    cells = mix((context * np.uint64(ORDERS) + np.arange(ORDERS, dtype=np.uint64)[:, None])[:, :, None] * np.uint64(256) + node)
    cells = (cells % np.uint64(SPELLING_CELLS)).astype(np.int64) + SPELLING_CELLS * np.arange(ORDERS)[:, None, None]
    return cells.reshape(ORDERS, -1), ((letter[:, None] >> shift) & np.uint64(1)).ravel().astype(np.int64), np.repeat(word, 8)


@dataclass
class Speller:
    """``seen``: how often bits were 0 and 1 in each cell."""

    seen: np.ndarray = field(default_factory=lambda: np.zeros((ORDERS * SPELLING_CELLS, 2)))
    mixer: Mixer = field(default_factory=lambda: Mixer(ORDERS, 8))

    def inputs(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each context's prediction, and the gate: how well the longest one is known."""
        seen = self.seen[cells]
        known = np.minimum(np.log2(1 + seen[-1].sum(1)), 7).astype(np.int64)
        return np.log((seen[:, :, 1] + 0.3) / (seen[:, :, 0] + 0.3)), known

    def learn(self, tokens: Tokens, which: np.ndarray) -> None:
        """Predict how these tokens are spelled, and only then count their bits as seen."""
        for a in range(0, len(which), STEP // 4):
            some = which[a:a + STEP // 4]
            cells, bit, _ = letters(tokens.data, tokens.start[some], tokens.end[some])
            inputs, gate = self.inputs(cells)
            _, plain, cell = self.mixer.predict(inputs, gate)
            self.mixer.learn(inputs, gate, plain, cell, bit, np.ones(len(bit)))
            np.add.at(self.seen.reshape(-1), (cells * 2 + bit).ravel(), 1.0)

    def log2(self, tokens: Tokens, which: np.ndarray) -> np.ndarray:
        """The logarithm of the probability of each of these tokens' spellings."""
        result = np.zeros(len(which))
        size = np.cumsum(tokens.end[which] - tokens.start[which] + 1) // (8 * SPELLED)
        for some in np.split(np.arange(len(which)), np.flatnonzero(np.diff(size)) + 1):
            cells, bit, word = letters(tokens.data, tokens.start[which[some]], tokens.end[which[some]])
            one = self.mixer.predict(*self.inputs(cells))[0]
            result[some] = np.bincount(word, np.log2(np.where(bit == 1, one, 1 - one)), len(some))
        return result


# ---------------------------------------------------------------- choosing a word's source

@dataclass
class Model:
    """``mixers``: one for each decision; ``seen``: how often each was answered no and
    yes in the cells of each context; ``inputs``: what follows from that."""

    total: int
    speller: Speller = field(default_factory=Speller)
    mixers: list[Mixer] = field(default_factory=lambda: [Mixer(4, 16) for _ in range(3)])
    seen: np.ndarray = field(default_factory=lambda: np.zeros((3, 2, 4 * CELLS)))
    inputs: np.ndarray = field(default_factory=lambda: np.zeros((3, 4 * CELLS)))

    def sources(self, tokens: Tokens, words: np.ndarray, pairs: np.ndarray, alone: bool
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: its probability in three sources (words that follow the one
        before, this text's words, all words), the cells of its contexts, and its gate.
        ``words`` and ``pairs`` hold how often the token, and it with the one before,
        occur in the corpus.  With ``alone``, occurrences in the same text don't count."""
        earlier, here = times_before(tokens.text, tokens.word)
        first = tokens.since == 0
        if alone:
            words = words - here
            pairs = pairs - times_before(tokens.text, tokens.grams()[len(words):])[1]
        ends = words[tokens.word == END][:1].sum()
        known = np.where(first, ends, np.concatenate([[0], words[:-1]]))
        follows = pairs / np.maximum(known, 1)
        again = earlier / np.maximum(tokens.since, 1)
        found = np.stack([follows, again, words / max(self.total, 1)])

        def lag(values: np.ndarray, k: int) -> np.ndarray:
            return np.where(tokens.since >= k, np.concatenate([np.zeros(k, np.int64), values])[:len(values)], 9)

        def so_far(hits: np.ndarray) -> np.ndarray:
            """The share of hits among the text's earlier tokens, in eighths."""
            total = np.cumsum(hits) - hits
            begin = np.arange(len(hits)) - tokens.since
            return ((total - total[begin]) * 8 // np.maximum(tokens.since, 1)).astype(np.int64)

        surprise = np.where(pairs > 0, 1 + np.minimum(-np.log2(np.maximum(follows, 1e-9)) / 2, 7).astype(np.int64), 0)
        common, age = (np.minimum(np.log2(1 + x), 15).astype(np.int64) for x in (known, tokens.since))
        rate = so_far(pairs > 0)
        contexts = [common * 100 + lag(surprise, 1) * 10 + lag(surprise, 2),
                    (tokens.before % np.uint64(1 << 40)).astype(np.int64),
                    (rate * 16 + common) * 9 + so_far(earlier > 0),
                    ((age * 10 + lag(surprise, 1)) * 10 + lag(np.minimum(earlier, 8), 1)) * 10 + lag(np.minimum(earlier, 8), 2)]
        cells = (mix(np.stack(contexts).astype(np.uint64) * np.uint64(4) + np.arange(4, dtype=np.uint64)[:, None])
                 % np.uint64(CELLS)).astype(np.int64) + CELLS * np.arange(4)[:, None]
        return found, cells, common

    def decide(self, found: np.ndarray, cells: np.ndarray, gate: np.ndarray) -> tuple[list, np.ndarray, np.ndarray]:
        """What each mixer did, the probabilities of the three decisions, and how likely
        each of the four sources is chosen."""
        steps = []
        for mixer, known in zip(self.mixers, self.inputs):
            inputs = known[cells]
            steps.append((inputs, *mixer.predict(inputs, gate)))
        yes = np.stack([s[1] for s in steps])
        left = np.cumprod(np.vstack([np.ones(len(gate)), 1 - yes]), axis=0)
        return steps, yes, np.vstack([left[:3] * yes, left[3:]])

    def learn(self, tokens: Tokens, words: np.ndarray, pairs: np.ndarray) -> None:
        """Learn which source each token comes from, and how the words are spelled that
        the corpus holds once: they are most like new ones."""
        self.speller.learn(tokens, np.flatnonzero((words == 1) & (tokens.word != END)))
        found, cells, gates = self.sources(tokens, words, pairs, alone=True)
        # About five bits a letter will do here: other sources are far likelier or impossible.
        spelled = np.exp2(np.maximum(-5.0 * (tokens.end - tokens.start + 1), -1000))
        found = np.vstack([found, np.where(found[2] <= 0, spelled, 0)])
        for a in range(0, len(gates), STEP):
            now = slice(a, a + STEP)
            steps, yes, chosen = self.decide(found[:, now], cells[:, now], gates[now])
            likely = chosen * found[:, now]
            likely /= np.maximum(likely.sum(0), 1e-300)
            reached = np.cumsum(likely[::-1], axis=0)[::-1]
            at = cells[:, now].ravel()
            for k, (inputs, _, plain, cell) in enumerate(steps):
                bit = likely[k] / np.maximum(reached[k], 1e-300)
                self.mixers[k].learn(inputs, gates[now], plain, cell, bit, reached[k])
                for seen, part in zip(self.seen[k], (reached[k] - likely[k], likely[k])):
                    np.add.at(seen, at, np.tile(part, 4))
                self.inputs[k, at] = self.odds(self.seen[k][:, at])

    @staticmethod
    def odds(seen: np.ndarray) -> np.ndarray:
        return np.log((seen[1] + 0.3) / (seen[0] + 0.3))

    def numbers(self) -> np.ndarray:
        """All that was learned, as numbers to add to those of models that learned from other texts."""
        mixers = [self.speller.mixer, *self.mixers]
        return np.concatenate([x.ravel() for x in (
            self.speller.seen, self.seen, *(m.held for m in mixers), *(m.weights * m.used for m in mixers))])

    def restore(self, numbers: np.ndarray) -> None:
        """Take over the sum of what several models learned."""
        mixers = [self.speller.mixer, *self.mixers]
        sums = [np.empty_like(m.weights) for m in mixers]
        at = 0
        for values in (self.speller.seen, self.seen, *(m.held for m in mixers), *sums):
            values[...] = numbers[at:at + values.size].reshape(values.shape)
            at += values.size
        for mixer, weights in zip(mixers, sums):
            mixer.weights = np.where(mixer.used > 0, weights / np.maximum(mixer.used, 1e-300), mixer.weights)
        self.inputs = self.odds(self.seen.swapaxes(0, 1))

    def log2(self, tokens: Tokens, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """The logarithm of each token's probability, given those before it."""
        found, cells, gates = self.sources(tokens, words, pairs, alone=False)
        result = np.empty(len(gates))
        for a in range(0, len(gates), 5 * STEP):
            now = slice(a, a + 5 * STEP)
            _, _, chosen = self.decide(found[:, now], cells[:, now], gates[now])
            with np.errstate(divide="ignore"):
                result[now] = np.log2((chosen[:3] * found[:, now]).sum(0))
            fresh = a + np.flatnonzero(found[2, now] <= 0)
            spelled = np.log2(chosen[3, fresh - a]) + self.speller.log2(tokens, fresh)
            result[fresh] = np.logaddexp2(result[fresh], spelled)
        return result


# ---------------------------------------------------------------- the corpus

BLOCK = "ids array<bigint>, held array<boolean>, texts array<string>, trained bigint, tokens bigint"
COUNTED = "block bigint, ids array<bigint>, held array<boolean>, texts array<string>, counts binary"
SCORED = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
          "base_score double, score double, bits_per_byte double")


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in blocks of about 2 MB, with their number of tokens, and of those to learn from."""
    for batch in steps(batches):
        sizes = np.diff(split_words(batch["text"]).first) + 1
        learned = ~batch["held"].to_numpy(zero_copy_only=False)
        ends = [0, batch.num_rows]
        yield pa.RecordBatch.from_arrays(
            [*(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), batch[c]) for c in ("doc_id", "held", "text")),
             pa.array([sizes[learned].sum()]), pa.array([sizes.sum()])], ["ids", "held", "texts", "trained", "tokens"])


def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Tokens, np.ndarray]]:
    """Every block with its tokens, and which of these are learned from."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = {c: batch[c][row] for c in batch.schema.names}
            tokens = tokenize(block["texts"].values)
            yield block, tokens, ~block["held"].values.to_numpy(zero_copy_only=False)[tokens.text]


def list_grams(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """Each block's different words and pairs in order, packed by ranges of their hashes,
    and how often they are learned from.  Of each hash, its distance from the one before
    is sent."""
    bounds = np.array([i * 2 ** 64 // ranges for i in range(1, ranges)], np.uint64)
    for block, tokens, learned in opened(batches):
        grams, at = np.unique(tokens.grams(), return_inverse=True)
        n = np.bincount(at, np.tile(learned, 2), len(grams)).astype(np.int64)
        cuts = np.searchsorted(grams, bounds)
        packs = [(i, packed(np.diff(g, prepend=np.uint64(0))), packed(c)) for i, (g, c) in
                 enumerate(zip(np.split(grams, cuts), np.split(n, cuts))) if len(g)]
        part, grams, n = zip(*packs)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int64()), pa.array([block["block"].as_py()] * len(part), pa.int64()),
             pa.array(grams, pa.binary()), pa.array(n, pa.binary())], ["part", "block", "grams", "n"])


def add_up(packs: pa.Table) -> pa.Table:
    """For one range of hashes, how often each pack's words and pairs occur in the whole
    corpus, and (in the first row) how many different words are learned."""
    n = [unpacked(x) for x in packs["n"].to_pylist()]
    grams, at = np.unique(np.concatenate([np.cumsum(unpacked(x)) for x in packs["grams"].to_pylist()]), return_inverse=True)
    total = np.bincount(at, np.concatenate(n), len(grams)).astype(np.int64)
    words = np.zeros(len(packs), np.int64)
    words[0] = np.count_nonzero((total > 0) & (grams & 1 == 1))
    counts = np.split(total[at], np.cumsum([len(x) for x in n])[:-1])
    return pa.table({"block": packs["block"], "part": packs["part"], "words": words,
                     "counts": pa.array([packed(c) for c in counts], pa.binary())})


def attach(block: pa.Table, packs: pa.Table) -> pa.Table:
    """A block with the corpus's counts of its words and pairs, in order."""
    counts = np.concatenate([unpacked(x) for x in packs.sort_by("part")["counts"].to_pylist()])
    return block.append_column("counts", pa.array([packed(counts)], pa.binary()))


def counts_of(block: dict, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """How often each token, and it with the one before, occur in the corpus."""
    _, at = np.unique(tokens.grams(), return_inverse=True)
    counts = unpacked(block["counts"].as_py())[at]
    return counts[:len(tokens.word)], counts[len(tokens.word):]


def learn(batches: Iterator[pa.RecordBatch], total: int) -> Iterator[pa.RecordBatch]:
    """What a model learns from all these blocks, in parts."""
    model = Model(total)
    for block, tokens, learned in opened(batches):
        words, pairs = counts_of(block, tokens)
        kept = Tokens(tokens.data, *(getattr(tokens, c)[learned] for c in ("start", "end", "word", "text", "since")))
        model.learn(kept, words[learned], pairs[learned])
    numbers = model.numbers()
    parts = [numbers[a:a + PART].tobytes() for a in range(0, len(numbers), PART)]
    yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int64()), pa.array(parts, pa.binary())], ["part", "numbers"])


def add_numbers(parts: pa.Table) -> pa.Table:
    """The sum of what all tasks learned, for one part of the model."""
    total = sum(np.frombuffer(x.as_py()) for x in parts["numbers"])
    return pa.table({"part": parts["part"][:1], "numbers": pa.array([total.tobytes()], pa.binary())})


def text_scores(documents: DataFrame, space: Workspace) -> DataFrame:
    """Score each text of ``documents`` (``doc_id, text, held``), learning from those
    that are not ``held``:

    * ``score``: the decimal logarithm of the text's probability, which is that of
      its words and its end (``n_tokens``; ``n_known`` of them occur in learned texts);
    * ``bits_per_byte``: the same in bits for each byte of text; null for empty texts;
    * ``base_score``: what counting words alone gives, with one added to each count.

    Only ASCII letters are lowercased.  A null text counts as an empty one: only its end
    is scored.  Every row is scored, and repeated rows count each time.  If there is
    nothing to learn from, all words are spelled out.
    """
    packed = documents.select("doc_id", "text", "held").mapInArrow(pack, BLOCK)
    blocks = space.keep(packed.withColumn("block", F.monotonically_increasing_id()), "blocks", **BLOCKS)
    total, tokens = blocks.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("trained", "tokens"))).first()
    ranges = 1 + tokens // RANGE
    found = space.keep(blocks.select("block", "held", "texts")
                       .mapInArrow(lambda b: list_grams(b, ranges), "part bigint, block bigint, grams binary, n binary")
                       .groupBy("part").applyInArrow(add_up, "block bigint, part bigint, words bigint, counts binary"),
                       "found", AT_ONCE, **SMALL)
    different = found.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    counted = space.keep(blocks.select("block", "ids", "held", "texts").groupBy("block")
                         .cogroup(found.select("block", "part", "counts").groupBy("block"))
                         .applyInArrow(attach, COUNTED), "counted", AT_ONCE, **BLOCKS)
    space.drop("found", "blocks")

    learned = space.keep(counted.mapInArrow(lambda b: learn(b, total), "part bigint, numbers binary")
                         .groupBy("part").applyInArrow(add_numbers, "part bigint, numbers binary"), "learned", AT_ONCE)
    model = Model(total)
    parts = learned.orderBy("part").toArrow()["numbers"].to_pylist()
    if parts:
        model.restore(np.frombuffer(b"".join(parts)))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, tokens, _ in opened(batches):
            words, pairs = counts_of(block, tokens)
            n = len(block["texts"].values)
            bits = np.bincount(tokens.text, -shared.value.log2(tokens, words, pairs), n)
            base = np.bincount(tokens.text, np.log10((words + 1) / (total + different + 1)), n)
            size = np.diff(text_bytes(block["texts"].values)[1])
            yield pa.RecordBatch.from_arrays(
                [block["ids"].values, block["held"].values, pa.array(np.bincount(tokens.text, minlength=n)),
                 pa.array(np.bincount(tokens.text, words > 0, n).astype(np.int64)), pa.array(np.full(n, total)),
                 pa.array(base), pa.array(-bits * np.log10(2)), pa.array(bits / np.maximum(size, 1), mask=size == 0)],
                [c.split()[0] for c in SCORED.split(", ")])

    scores = space.keep(counted.mapInArrow(score, SCORED), "scores", AT_ONCE)
    space.drop("counted", "learned")
    return scores


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely the language model finds each document.  A seventh of the documents is
    held out: their scores show how well the model predicts new text."""
    documents = read_table(spark, tables_dir, "documents")
    return text_scores(documents.select("doc_id", "text", held_out(7, 2).alias("held")), Workspace(spark, "language_model"))
