"""Sampled segmentations of texts into vocabulary pieces, without repeats, and their decoding.

All ways to cut a text into pieces form a lattice, and a unigram model gives each
way a probability.  Adding Gumbel noise to the log-probabilities and taking the k
highest draws k distinct ways.  The noise is drawn top-down: a set of ways gets the
noise of its best member, so a best-first (A*) search opens only the sets that hold
one of the k.  A set is all ways that share the first pieces of a known way and
leave it at the next one.

Pieces never cross a space or line break, so the lattice is a chain of small ones,
worked out once per distinct word of a block, all words at a time.  Piece
probabilities follow from the ranks in the vocabulary file (Zipf's law); nothing is
fitted.

The noise depends only on the row's id and text, so a row always gets the same
samples.  Rows: null and empty texts have one sample without pieces; texts with
fewer than k ways give them all, with inclusion 1.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from drawlake.llm.hashing import blocks, mix
from drawlake.llm.tables import read, row_key

VOCABULARY = "piece_bpe_32k.model"
SAMPLES = 2
BLOCK_CHARS = 500_000
SPACE = "▁"
WORD = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
SAMPLED = "doc_id long, sample int, log_prob double, log_inclusion double, n_pieces long, ids binary"


class Vocabulary:
    """Pieces with their ids and log-probabilities, as a table of steps from prefix to prefix.

    State 0 is the empty prefix.  The step from a state by a character has the key
    ``state << 21 | character``; the keys are sorted, so many steps are looked up at once.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.byte_ids = np.zeros(256, dtype=np.uint32)
        ranked = {}
        for number in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(number)
            if self.model.is_byte(number):
                self.byte_ids[int(piece[1:-1], 16)] = number
            elif not self.model.is_control(number) and not self.model.is_unknown(number):
                ranked[piece] = (number, min(-self.model.get_score(number), self.model.get_piece_size()))
        total = math.log(sum(1 / (rank + 10) for _, rank in ranked.values()))
        states = {"": 0}
        for piece in ranked:
            for n in range(1, len(piece) + 1):
                states.setdefault(piece[:n], len(states))
        keys = np.array([states[p[:-1]] << 21 | ord(p[-1]) for p in states if p], dtype=np.int64)
        self.next_state = np.argsort(keys) + 1
        self.keys = keys[self.next_state - 1]
        # By state: the id of the piece that the prefix is (-1: none) and its log-probability.
        self.piece = np.array([ranked[p][0] if p in ranked else -1 for p in states])
        self.value = np.array([-math.log(ranked[p][1] + 10) - total if p in ranked else 0.0 for p in states])

    def step(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The states reached from ``states`` by one character each, -1 where no piece goes on so."""
        wanted = states << 21 | characters
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.next_state[at], -1)


def _uniform(key: np.ndarray | int, *numbers: np.ndarray | int) -> np.ndarray:
    """Numbers in (0, 1) that depend on all arguments."""
    total = np.atleast_1d(np.asarray(key, dtype=np.uint64))
    for number in numbers:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + np.asarray(number, dtype=np.uint64) + np.uint64(1))
    return ((total >> np.uint64(33)).astype(float) + 0.5) / (1 << 31)


def _gumbel(uniform: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(uniform))


@dataclass
class Way:
    """One way through the lattice: its edges, its noisy log-probability, and where it left an earlier way."""

    edges: np.ndarray
    noisy: float
    left_at: int
    avoided: list[int]
    others: np.ndarray  # noisy values of the sets that leave this way at each edge


class Block:
    """The lattices of a block's distinct words, and random ways through all its words.

    Each character is a node, or one for each of its UTF-8 bytes if it is no piece
    itself, and each word has an end node.  Edges are sorted by the node they leave;
    ``upto`` is that node plus the share of its edges so far, so one search finds
    the edge that a random number picks.
    """

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        codes, distinct = pd.factorize(np.array(words, dtype=object))
        lengths = np.fromiter(map(len, distinct), dtype=np.int64, count=len(distinct))
        text = np.frombuffer("".join(distinct).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
        word = np.repeat(np.arange(len(distinct)), lengths)
        word_end = np.repeat(np.cumsum(lengths), lengths)

        at, state, edges = np.arange(len(text)), np.zeros(len(text), dtype=np.int64), []
        whole = np.zeros(len(text), dtype=bool)  # characters that are pieces
        length = 0
        while len(at) or not length:
            length += 1
            state = vocabulary.step(state, text[at + length - 1])
            if length == 1:
                whole = (state >= 0) & (vocabulary.piece[state] >= 0)
                at, state = at[whole], state[whole]
            else:
                at, state = at[state >= 0], state[state >= 0]
            held = vocabulary.piece[state] >= 0
            edges.append((at[held], at[held] + length, vocabulary.piece[state[held]], vocabulary.value[state[held]]))
            inside = at + length < word_end[at]
            at, state = at[inside], state[inside]

        width = np.where(whole, 1, 1 + (text >= 0x80) + (text >= 0x800) + (text >= 0x10000))
        before = np.concatenate(([0], np.cumsum(width)))  # nodes before a character, end nodes left out
        begin, end, ids, value = map(np.concatenate, zip(*edges, strict=True))
        spelled = np.flatnonzero(~whole)
        spelling = "".join(map(chr, text[spelled])).encode("utf-8", "surrogatepass")
        byte_node = np.flatnonzero(np.repeat(~whole, width)) + np.repeat(word[spelled], width[spelled])

        node = np.concatenate([before[begin] + word[begin], byte_node])
        order = np.argsort(node, kind="stable")
        self.node = node[order]
        self.to = np.concatenate([before[end] + word[begin], byte_node + 1])[order]
        self.ids = np.concatenate([ids, vocabulary.byte_ids[np.frombuffer(spelling, np.uint8)]])[order].astype(np.uint32)
        last_node = before[np.cumsum(lengths)] + np.arange(len(distinct))
        edge_word = np.concatenate([word[begin], np.repeat(word[spelled], width[spelled])])[order]
        self.last = self.to == last_node[edge_word]  # edges that end their word
        self.log_share = self._shares(
            np.concatenate([value, np.zeros(len(byte_node))])[order], last_node[edge_word] - self.node
        )
        share = np.exp(self.log_share)
        firsts = np.flatnonzero(np.diff(self.node, prepend=-1))
        sizes = np.diff(firsts, append=len(share))
        total = np.cumsum(share)
        within = np.clip(total - np.repeat(total[firsts] - share[firsts], sizes), 0.0, 1.0)
        within[firsts + sizes - 1] = 1.0
        self.upto = self.node + within
        self.start = np.concatenate(([0], last_node + 1))[codes]

    def _shares(self, value: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Log of each edge's share of all ways from its node to the end of the word.

        Nodes are settled by their distance from the end, all words together.
        """
        order = np.argsort(distance, kind="stable")
        nodes, to, value = self.node[order], self.to[order], value[order]
        mass = np.zeros(int(self.to.max(initial=0)) + 1)
        firsts = np.flatnonzero(np.diff(nodes, prepend=-1))
        steps = np.flatnonzero(np.diff(distance[order][firsts], prepend=0))
        bounds = np.append(firsts, len(nodes))
        for low, high in pairwise(np.append(steps, len(firsts)).tolist()):
            a, b = bounds[low], bounds[high]
            value[a:b] += mass[to[a:b]]
            own = firsts[low:high] - a
            top = np.maximum.reduceat(value[a:b], own)
            sizes = np.diff(bounds[low : high + 1])
            summed = top + np.log(np.add.reduceat(np.exp(value[a:b] - np.repeat(top, sizes)), own))
            mass[nodes[firsts[low:high]]] = summed
            value[a:b] -= np.repeat(summed, sizes)
        shares = np.empty_like(value)
        shares[order] = np.minimum(value, 0.0)
        return shares

    def random_ways(self, keys: np.ndarray, places: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray]:
        """Edges of one random way through every word, in order, and how many each word has."""
        at, active, step = self.start.copy(), np.arange(len(self.start)), 0
        owners, edges = [], []
        while len(active):
            chosen = np.searchsorted(self.upto, at[active] + _uniform(keys[active], places[active], sample, step), "right")
            owners.append(active)
            edges.append(chosen)
            at[active] = self.to[chosen]
            active = active[~self.last[chosen]]
            step += 1
        if not owners:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        owner = np.concatenate(owners)
        return np.concatenate(edges)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(self.start))

    def way(self, edges: np.ndarray, noisy: float, left_at: int, avoided: list[int], key: int, sample: int) -> Way:
        """A way and the noisy values of the sets around it, none above its own."""
        share = self.log_share[edges]
        before = np.cumsum(share) - share
        rest = -np.expm1(share[left_at:])
        if avoided:
            left = len(self.siblings(avoided[0])) > len(avoided) + 1
            rest[0] = max(rest[0] - np.exp(self.log_share[avoided]).sum(), 1e-300) if left else 0.0
        with np.errstate(divide="ignore"):
            mass = before[left_at:] + np.log(rest)
        noise = _gumbel(_uniform(key, np.arange(left_at, len(edges)), sample, 1 << 40))
        others = np.full(len(edges), -np.inf)
        others[left_at:] = -np.logaddexp(-noisy, -(mass + noise))
        return Way(edges, noisy, left_at, avoided, others)

    def siblings(self, edge: int) -> range:
        """All edges that leave the same node."""
        node = self.node[edge]
        return range(*np.searchsorted(self.node, [node, node + 1]).tolist())

    def turn(self, avoided: list[int], key: int, sample: int) -> list[int]:
        """Leave the avoided edges' node by another edge, and go on to the end of the word."""
        choices = [e for e in self.siblings(avoided[0]) if e not in avoided]
        shares = np.cumsum(np.exp(self.log_share[choices]))
        draw = _uniform(key, sample, 1 << 41)[0] * shares[-1]
        edges = [choices[min(int(np.searchsorted(shares, draw, "right")), len(choices) - 1)]]
        while not self.last[edges[-1]]:
            draw = self.to[edges[-1]] + _uniform(key, sample, len(edges), 1 << 43)[0]
            edges.append(int(np.searchsorted(self.upto, draw, "right")))
        return edges


def sample_text(
    block: Block, key: int, fresh: list[tuple[np.ndarray, np.ndarray]], samples: int
) -> Iterator[tuple[float, float, np.ndarray]]:
    """The text's samples: log-probability, log of the inclusion probability, piece ids.

    ``fresh`` has a random way through the text for each sample, and how many of its
    edges lie before the end of each word.
    """
    ways = [block.way(fresh[0][0], float(_gumbel(_uniform(key, 1 << 42))[0]), 0, [], key, 0)]
    while True:
        best = max(ways, key=lambda way: way.others.max(initial=-np.inf))
        threshold = float(best.others.max(initial=-np.inf))
        if len(ways) == samples or threshold == -np.inf:
            break
        number, at = len(ways), int(best.others.argmax())
        best.others[at] = -np.inf
        avoided = [int(best.edges[at]), *(best.avoided if at == best.left_at else [])]
        later, upto = fresh[number]
        word = int(block.last[best.edges[:at]].sum())
        path = np.concatenate([best.edges[:at], block.turn(avoided, key, number), later[upto[word] :]])
        ways.append(block.way(path, threshold, at, avoided, key, number))
    for way in ways:
        log_prob = float(block.log_share[way.edges].sum())
        # P(noisy value above the threshold) = 1 - exp(-exp(log_prob - threshold))
        over = min(log_prob - threshold, 30.0)
        included = over if over < -30 else math.log(-math.expm1(-math.exp(over)))
        yield log_prob, included, block.ids[way.edges]


def _sampled(batches: Iterator[pd.DataFrame], path: str, samples: int) -> Iterator[pd.DataFrame]:
    vocabulary = Vocabulary(path)
    for batch in batches:
        texts = batch["text"].tolist()
        keys = batch["row_key"].to_numpy("int64").astype(np.uint64)
        for part in blocks(texts, BLOCK_CHARS):
            words = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts[part]]
            counts = np.array([len(w) for w in words])
            ends = np.cumsum(counts)
            block = Block(list(chain.from_iterable(words)), vocabulary)
            places = np.arange(counts.sum()) - np.repeat(ends - counts, counts)
            drawn = [block.random_ways(np.repeat(keys[part], counts), places, n) for n in range(samples)]
            upto = [np.append(0, np.cumsum(edges)) for _, edges in drawn]
            rows = []
            for doc_id, key, end, count in zip(batch["doc_id"][part], keys[part], ends, counts, strict=True):
                fresh = [
                    (edges[cut[end - count] : cut[end]], cut[end - count + 1 : end + 1] - cut[end - count])
                    for (edges, _), cut in zip(drawn, upto, strict=True)
                ]
                for number, (log_prob, included, ids) in enumerate(sample_text(block, key, fresh, samples)):
                    rows.append((doc_id, number, log_prob, included, len(ids), ids.astype("<u4").tobytes()))
            names = [column.split()[0] for column in SAMPLED.split(", ")]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})


def sample_pieces(docs: DataFrame, vocabulary: str, samples: int = SAMPLES) -> DataFrame:
    """``samples`` distinct segmentations of every text, the noisiest first.

    ``ids`` are packed little-endian unsigned 32-bit piece ids; ``log_inclusion`` is
    the log-probability that a draw of this threshold holds the segmentation.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        row_key(F.col("doc_id"), F.col("text")).alias("row_key"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return texts.mapInPandas(lambda batches: _sampled(batches, vocabulary, samples), SAMPLED)


def decode_pieces(sampled: DataFrame, vocabulary: str) -> DataFrame:
    """The rows with ``text``, the text that their packed ``ids`` spell."""

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = Vocabulary(vocabulary).model
        for batch in batches:
            yield batch.assign(text=[model.decode(np.frombuffer(ids, "<u4").tolist()) for ids in batch["ids"]])

    columns = sampled.drop("text")
    return columns.mapInPandas(decoded, StructType([*columns.schema, StructField("text", StringType())]))


def sample_pieces_query(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled segmentations of every document, with a checksum of the piece ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return sample_pieces(read(spark, folder, "documents"), path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
