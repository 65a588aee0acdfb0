"""How two vocabularies cut the same texts: tokens aligned by the bytes at which they end.

Both vocabularies encode a text with a space in front.  Where a token of one and a token
of the other end at the same byte, the two are linked, and the text is cut into groups:
the tokens since the last such place on either side.  Ids that are linked often, over the
whole corpus, translate each other best.

The work is done on Arrow columns, many texts at a time: token lists are flattened with
their parent indices, running sums of token lengths give each token's end, and a hash join
on (document, end) finds the links.  Every task counts its own pairs of ids; Spark adds
the counts up.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.llm.hashing import blocks
from drawlake.llm.tables import read, written

BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
# How the byte vocabulary's texts are cut before merging, as published with it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_MARK = "▁"

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<int>"
SLICE_ROWS = 512  # documents whose links are counted or scored at once

SCORED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


class Vocabularies:
    """Both encoders, with the bytes and the printed id of every token."""

    opened: dict[tuple[str, str], Vocabularies] = {}

    @classmethod
    def open(cls, ranks_path: str, pieces_path: str) -> Vocabularies:
        """The encoders of two files, read once in each process."""
        key = ranks_path, pieces_path
        if key not in cls.opened:
            cls.opened[key] = cls(*key)
        return cls.opened[key]

    def __init__(self, ranks_path: str, pieces_path: str):
        import sentencepiece
        import tiktoken

        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.bytes_of = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.size_a, self.size_b = max(ranks.values()) + 1, self.pieces.get_piece_size()
        tokens_a = [b""] * self.size_a
        for token, rank in ranks.items():
            tokens_a[rank] = token
        self.tokens_a = pa.array(tokens_a, pa.binary())
        self.tokens_b = pa.array([self._piece_bytes(i) for i in range(self.size_b)], pa.binary())
        # Ids as they are printed: within a group, then at its end, first of one side, then of the other.
        ends = [(self.size_a, ","), (self.size_a, "|"), (self.size_b, ","), (self.size_b, ";")]
        self.printed = pa.array([f"{i}{end}" for size, end in ends for i in range(size)], pa.string())

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        if self.pieces.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return piece.replace(SPACE_MARK, " ").encode()

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """The ids of each text in both vocabularies."""
        ids = [self.bytes_of.encode_to_numpy(f" {text}") for text in texts]
        starts = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(starts, flat), pa.array(self.pieces.encode(texts, num_threads=1), pa.list_(pa.int32()))


def spells(tokens: pa.Array, ids: pa.ListArray, texts: list[bytes]) -> np.ndarray:
    """Whether the joined tokens of each text are its bytes."""
    joined = tokens.take(ids.flatten())
    at = np.frombuffer(joined.buffers()[1], np.int32, len(joined) + 1)[ids.offsets.to_numpy()]
    data = memoryview(joined.buffers()[2] or b"").cast("B")
    return np.array([data[a:b] == text for a, b, text in zip(at[:-1], at[1:], texts, strict=True)], dtype=bool)


def token_ends(tokens: pa.Array, ids: pa.ListArray, side: str) -> pa.Table:
    """Each token's place and the key of its end: the number of its text and the bytes up to its end."""
    length = pc.binary_length(tokens).take(ids.flatten())
    total = pc.cumulative_sum(length.cast(pa.int64())).to_numpy()
    parent = pc.list_parent_indices(ids).to_numpy()
    before = np.concatenate(([0], total))[ids.offsets.to_numpy()]
    return pa.table({"end": (parent << 32) + total - before[parent], side: np.arange(len(total))})


def align(known: Vocabularies, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str], pa.ListArray]:
    """For each text: tokens of both sides, groups, the groups' hash, and the linked pairs of ids.

    A text that either side does not spell exactly counts as one without tokens.
    """
    a, b = known.encode(texts)
    spelled = [f" {text}".encode() for text in texts]
    exact = spells(known.tokens_a, a, spelled) & spells(known.tokens_b, b, spelled) & np.array([t != "" for t in texts])
    if not exact.all():
        nothing = pa.scalar([], pa.list_(pa.int32()))
        a, b = (pc.if_else(pa.array(exact), ids, nothing) for ids in (a, b))
    ids_a, ids_b = a.flatten().to_numpy(), b.flatten().to_numpy()
    starts_a, starts_b = (np.concatenate(([0], np.cumsum(pc.list_value_length(ids).to_numpy()))) for ids in (a, b))
    a, b = pa.ListArray.from_arrays(starts_a.astype(np.int32), ids_a), pa.ListArray.from_arrays(starts_b.astype(np.int32), ids_b)

    links = token_ends(known.tokens_a, a, "a").join(
        token_ends(known.tokens_b, b, "b"), "end", join_type="inner", use_threads=False
    )
    last_a, last_b = np.sort(links["a"].to_numpy()), np.sort(links["b"].to_numpy())
    pairs = ids_a[last_a] * known.size_b + ids_b[last_b]
    first_link = np.searchsorted(last_a, starts_a)

    # Print the groups of all texts in one go: each group's ids of one side, then of the other.
    ends_a, ends_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    ends_a[last_a] = ends_b[last_b] = 1
    group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
    code = np.empty(len(ids_a) + len(ids_b), np.int64)
    code[np.arange(len(ids_a)) + np.concatenate(([0], last_b + 1))[group_a]] = ids_a + known.size_a * ends_a
    code[np.arange(len(ids_b)) + (last_a + 1)[group_b]] = 2 * known.size_a + ids_b + known.size_b * ends_b
    printed = known.printed.take(pa.array(code))
    at = np.frombuffer(printed.buffers()[1], np.int32, len(printed) + 1)[starts_a + starts_b]
    data = memoryview(printed.buffers()[2] or b"")
    digests = [hashlib.sha256(data[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(at[:-1], at[1:], strict=True)]
    return (
        np.diff(starts_a),
        np.diff(starts_b),
        np.diff(first_link),
        digests,
        pa.ListArray.from_arrays(first_link.astype(np.int32), pairs.astype(np.int32)),
    )


def align_tokens(docs: DataFrame, ranks_path: str, pieces_path: str) -> DataFrame:
    """One row for each document: its tokens and groups, and its linked ``pairs`` (first id times the second size, plus second id).

    Null and empty texts have no tokens.  Repeated rows and rows without an id keep a row each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabularies.open(ranks_path, pieces_path)
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            for part in blocks(texts):
                n_a, n_b, n_groups, digests, pairs = align(known, texts[part])
                columns = [batch["doc_id"][part], n_a, n_b, n_groups, digests, pairs]
                names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs"]
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows a few at a time, which bounds the tables made of their links."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """How often each pair of ids is linked in all texts, and whether its second id has no more frequent one.

    Linked tokens end with the same bytes, so one is the end of the other.  The vocabularies
    therefore bound the pairs: at most one for each byte of each token, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pa.table({"pair": pa.array([], pa.int32()), "links": pa.array([], pa.int64())})
        for batch in slices(batches):
            pairs = batch["pairs"].flatten()
            own = pa.table({"pair": pairs, "links": np.ones(len(pairs), np.int64)})
            total = pa.concat_tables([total, own]).group_by("pair", use_threads=False).aggregate([("links", "sum")])
            total = total.rename_columns(["pair", "links"])
        yield from total.to_batches()

    counts = aligned.select("pairs").mapInArrow(count, "pair int, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    second = counts.withColumn("second", F.col("pair") % size_b)
    highest = second.groupBy("second").agg(F.max("links").alias("highest"))
    return second.join(highest, "second").select("pair", "links", (F.col("links") == F.col("highest")).cast("long").alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """For each document: its links, those that are the best of their second id, and the sum of their counts."""
    table = counts.toArrow()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    shared = aligned.sparkSession.sparkContext.broadcast(sink.getvalue().to_pybytes())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = pa.ipc.open_stream(shared.value).read_all()
        for batch in slices(batches):
            pairs = batch["pairs"]
            own = pa.table({"row": pc.list_parent_indices(pairs), "pair": pairs.flatten(), "times": np.ones(len(pairs.flatten()), np.int64)})
            own = own.group_by(["row", "pair"], use_threads=False).aggregate([("times", "sum")])
            found = own.join(counted, "pair", join_type="inner", use_threads=False)
            row, times = found["row"].to_numpy(), found["times_sum"].to_numpy()
            sums = np.zeros((3, len(batch)), np.int64)
            for total, value in zip(sums, (1, found["best"].to_numpy(), found["links"].to_numpy()), strict=True):
                np.add.at(total, row, times * value)
            columns = [batch["doc_id"], batch["n_a"], batch["n_b"], batch["n_groups"], *map(pa.array, sums), batch["groups_sha256"]]
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return aligned.mapInArrow(score, SCORED)


def align_tokens_query(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the piece vocabulary align on every document."""
    ranks_path, pieces_path = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_RANKS, PIECES))
    aligned = written(align_tokens(read(spark, folder, "documents"), ranks_path, pieces_path), "aligned")
    return score_links(aligned, pair_counts(aligned, Vocabularies.open(ranks_path, pieces_path).size_b))
