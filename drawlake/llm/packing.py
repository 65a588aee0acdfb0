"""Packing of tokenised documents into training sequences by vector bin packing.

A piece of a document takes up tokens, one segment, and loss-bearing tokens of a
sequence, and each of the three is limited.  The open sequence takes the waiting
piece whose needs have the largest dot product with the room left, so pieces that
are heavy where room is plentiful go first.  When nothing fits whole, the best
piece is cut to fill the gap.  Sequences that end short of the token limit (for
want of segments or loss, or the last of a task) are cut at powers of two, which
need no padding.

Each task packs its own rows block by block, hands what it could not fill to its
next block, and numbers its sequences within a range of its own.

Rows: null text counts as empty, and an empty text is its end token alone; rows
sharing a doc_id are separate documents; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.llm.hashing import blocks
from drawlake.llm.tables import read
from drawlake.llm.token_ids import TokenIds

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
BLOCK_CHARS = 4_000_000
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass(frozen=True)
class Piece:
    """Consecutive tokens of one document; those before ``loss_from`` carry no loss."""

    doc_id: int | None
    ids: bytes
    doc_tokens: int
    loss_from: int
    start: int
    end: int

    def needs(self) -> tuple[int, int, int]:
        return self.end - self.start, 1, self.end - max(self.start, min(self.loss_from, self.end))

    def fitting(self, tokens: int, loss: int) -> int:
        """How many leading tokens fit into the room left."""
        return min(self.end - self.start, tokens, max(0, self.loss_from - self.start) + loss)

    def cut(self, length: int) -> tuple[Piece, Piece | None]:
        middle = self.start + length
        return replace(self, end=middle), replace(self, start=middle) if middle < self.end else None


def fill(waiting: list[Piece], limits: Limits, last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences made of the waiting pieces, and the pieces left over.

    The left-over pieces are too few to fill a sequence; with ``last`` there are none.
    """
    limit = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
    needs = np.array([p.needs() for p in waiting], dtype=float).reshape(-1, 3)
    shares = needs / limit
    made: list[list[Piece]] = []
    left = needs[:, 0].sum()
    while left and (last or left >= limits.tokens):
        room, sequence = limit.copy(), []
        while room.min() > 0:
            value = shares @ (room / limit)
            fits = (needs <= room).all(axis=1)
            best = int(np.argmax(np.where(fits, value, -1.0)))
            if not fits[best] or not needs[best, 0]:
                best = int(np.argmax(value))
                if not needs[best, 0]:
                    break
            length = waiting[best].fitting(int(room[0]), int(room[2]))
            if not length:
                break
            placed, rest = waiting[best].cut(length)
            sequence.append(placed)
            room -= placed.needs()
            left -= length
            needs[best] = rest.needs() if rest else 0
            shares[best] = needs[best] / limit
            if rest:
                waiting[best] = rest
        made += [sequence] if not room[0] else at_powers_of_two(sequence)
    return made, [p for p, (tokens, _, _) in zip(waiting, needs, strict=True) if tokens]


def at_powers_of_two(sequence: list[Piece]) -> list[list[Piece]]:
    """The same tokens as sequences whose lengths are falling powers of two."""
    made, queue = [], list(reversed(sequence))
    left = sum(p.end - p.start for p in sequence)
    while left:
        size = 1 << (left.bit_length() - 1)
        left -= size
        made.append([])
        while size:
            piece, rest = queue[-1].cut(min(size, queue[-1].end - queue[-1].start))
            queue[-1:] = [rest] if rest else []
            made[-1].append(piece)
            size -= piece.end - piece.start
    return made


def _rows(sequences: list[list[Piece]], first_id: int) -> pd.DataFrame:
    rows = []
    for number, sequence in enumerate(sequences, first_id):
        offset = 0
        for p in sequence:
            ids, length = p.ids[4 * p.start : 4 * p.end], p.end - p.start
            rows.append((p.doc_id, p.start, length, crc32(ids), p.doc_tokens, number, offset, ids))
            offset += length
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
    return frame.astype({"doc_id": "Int64"})


def _packed(batches: Iterator[pd.DataFrame], vocabulary: str, limits: Limits) -> Iterator[pd.DataFrame]:
    encoder = TokenIds.open(vocabulary)
    number = TaskContext.get().partitionId() << 40
    waiting: list[Piece] = []
    end = np.array([END_ID], dtype="<u4").tobytes()
    for batch in batches:
        texts = batch["text"].tolist()
        for part in blocks(texts, BLOCK_CHARS):
            rows = zip(batch["doc_id"][part], encoder.encode(texts[part]), batch["loss_free_tokens"][part], strict=True)
            for doc_id, ids, loss_free in rows:
                ids += end
                size = len(ids) // 4
                waiting.append(Piece(None if pd.isna(doc_id) else int(doc_id), ids, size, int(loss_free), 0, size))
            made, waiting = fill(waiting, limits, last=False)
            yield _rows(made, number)
            number += len(made)
    made, _ = fill(waiting, limits, last=True)
    yield _rows(made, number)


def pack_documents(
    docs: DataFrame, vocabulary: str, limits: Limits = Limits(), loss_free_tokens: F.Column | None = None
) -> DataFrame:
    """One row per piece of a document: where it lies in which sequence, and its ids.

    ``vocabulary`` is the tokenizer file, readable on every executor.
    ``loss_free_tokens`` gives the leading tokens (a prompt, say) that bear no loss.
    """
    free = F.lit(0) if loss_free_tokens is None else F.coalesce(loss_free_tokens, F.lit(0))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        free.cast("long").alias("loss_free_tokens"),
    )
    return texts.mapInPandas(lambda batches: _packed(batches, vocabulary, limits), PIECES)


def pack_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(
        read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    ).drop("ids")
