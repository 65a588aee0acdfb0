"""Removal of word passages that already occur in an earlier document.

Every run of ``width`` words is hashed (Rabin-Karp) and counted across the whole
table: a window is repeated if its word sequence also starts in a document with a
smaller doc_id.  Overlapping repeated windows merge into maximal intervals, and
the words inside them go.

How the counting scales: a map task first settles what it can among its own
documents and sends on only one document per distinct window, so a passage found
in a third of all documents reaches the counting task once per map batch.  The
hashes travel packed, one row per batch and hash range, and each range is sized
to fit a task.  The repeated hashes return packed by range of documents and
are then dealt out to each document.

Windows are equal when their 64-bit hashes are; about n**2 / 2**62 of n windows
are taken for repeated by accident.

Rows: null text has no words.  Windows of rows without a doc_id are neither
removed nor counted.  Rows sharing a doc_id count as one document.  Repeats within
one document stay.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.llm.hashing import blocks, mix, windows, word_hashes
from drawlake.llm.tables import read

WIDTH = 13
WORD = re.compile(r"[^\x20\x09-\x0D]+")
BATCH_WINDOWS = 1_000_000
RANGE_BYTES = 8_000_000

PACKED = "place int, doc_ids binary, counts binary, hashes binary, settled boolean"


def _first_of_runs(*columns: np.ndarray) -> np.ndarray:
    """Marks the rows of sorted columns that differ from the row before."""
    changed = np.ones(len(columns[0]), dtype=bool)
    changed[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return changed


def _split_by_first(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (hash, id) pairs: those with the smallest id of their hash, then the others."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    distinct = _first_of_runs(hashes, ids)
    hashes, ids = hashes[distinct], ids[distinct]
    first = _first_of_runs(hashes)
    return hashes[first], ids[first], hashes[~first], ids[~first]


def _range_of(values: np.ndarray, ranges: int) -> np.ndarray:
    """Which of ``ranges`` equal parts of the 64-bit numbers each value lies in."""
    return ((values >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _pack(hashes: np.ndarray, ids: np.ndarray, place: np.ndarray, settled: bool) -> Iterator[tuple]:
    """One row per place, its hashes in the order of their documents.

    The leading byte of a hash is nearly given by its range, so seven are sent.
    """
    if not len(place):
        return
    order = np.lexsort((ids, place))
    hashes, ids, place = hashes[order], ids[order], place[order]
    cuts = np.flatnonzero(_first_of_runs(place))
    for begin, end in zip(cuts, [*cuts[1:], len(place)], strict=True):
        at = np.flatnonzero(_first_of_runs(ids[begin:end]))
        counts = np.diff(np.append(at, end - begin)).astype("<u4")
        low = hashes[begin:end].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7]
        yield int(place[begin]), ids[begin:end][at].astype("<i8").tobytes(), counts.tobytes(), low.tobytes(), settled


def _packed_frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["place", "doc_ids", "counts", "hashes", "settled"])


def _unpack(row) -> tuple[np.ndarray, np.ndarray]:
    low = np.frombuffer(row.hashes, dtype=np.uint8).reshape(-1, 7)
    hashes = np.zeros((len(low), 8), dtype=np.uint8)
    hashes[:, :7] = low
    return hashes.view("<u8").ravel(), np.repeat(np.frombuffer(row.doc_ids, "<i8"), np.frombuffer(row.counts, "<u4"))


def _packed_windows(batches: Iterator[pd.DataFrame], width: int, ranges: int) -> Iterator[pd.DataFrame]:
    """The windows of one partition's documents, packed by hash range."""

    def packed(found: list) -> pd.DataFrame:
        hashes, ids = (np.concatenate(x) for x in zip(*found, strict=True))
        kept_hashes, kept_ids, repeated, repeated_ids = _split_by_first(hashes, ids)
        kept = _pack(kept_hashes, kept_ids, _range_of(kept_hashes, ranges), False)
        return _packed_frame([*kept, *_pack(repeated, repeated_ids, _range_of(repeated, ranges), True)])

    found, size = [], 0
    for batch in batches:
        texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy("int64")
        for part in blocks(texts):
            words, counts = word_hashes(texts[part])
            hashes, starts = windows(words, counts, width)
            found.append((hashes, np.repeat(ids[part], counts)[starts]))
            size += len(hashes)
            if size >= BATCH_WINDOWS:
                yield packed(found)
                found, size = [], 0
    if size:
        yield packed(found)


def _repeated(rows: pd.DataFrame, ranges: int) -> pd.DataFrame:
    """The windows of one hash range seen in an earlier document, packed by range of documents."""
    settled = [_unpack(r) for r in rows[rows["settled"]].itertuples()]
    hashes, ids = (np.concatenate(x) for x in zip(*(_unpack(r) for r in rows[~rows["settled"]].itertuples()), strict=True))
    _, _, hashes, ids = _split_by_first(hashes, ids)
    hashes, ids = (np.concatenate([x, *(s[i] for s in settled)]) for i, x in enumerate((hashes, ids)))
    return _packed_frame(list(_pack(hashes, ids, _range_of(mix(ids.astype(np.uint64)), ranges), True)))


def _by_document(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for each document of a range, with all its repeated windows."""
    hashes, ids = (np.concatenate(x) for x in zip(*map(_unpack, rows.itertuples()), strict=True))
    order = np.argsort(ids, kind="stable")
    hashes, ids = hashes[order].astype("<u8"), ids[order]
    cuts = np.flatnonzero(_first_of_runs(ids))
    ends = np.append(cuts[1:], len(ids))
    return pd.DataFrame({"doc_id": ids[cuts], "hashes": [hashes[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)]})


def repeated_windows(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document, the hashes of its windows that an earlier document also has.

    Columns: doc_id, hashes (packed 56-bit hashes).
    """
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    texts = texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1
    packed = texts.mapInPandas(lambda batches: _packed_windows(batches, width, ranges), PACKED)
    found = packed.groupBy("place").applyInPandas(lambda rows: _repeated(rows, ranges), PACKED)
    return found.groupBy("place").applyInPandas(_by_document, "doc_id long, hashes binary")


def covered_words(text: str, repeated: np.ndarray, width: int) -> np.ndarray:
    """Marks the words of a text that lie in a repeated window (maximal intervals merged)."""
    words, counts = word_hashes([text])
    hashes, starts = windows(words, counts, width)
    hit = starts[np.isin(hashes & np.uint64((1 << 56) - 1), repeated)]
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(depth, hit, 1)
    np.add.at(depth, hit + width, -1)
    return np.cumsum(depth)[:-1] > 0


def _without_repeats(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        kept, removed, total = [], [], []
        for text, hashes in zip(batch["text"], batch["hashes"], strict=True):
            words = WORD.findall(text or "")
            total.append(len(words))
            if hashes is not None and words:
                covered = covered_words(text, np.frombuffer(hashes, dtype="<u8"), width)
                words = [w for w, gone in zip(words, covered.tolist(), strict=True) if not gone]
            removed.append(total[-1] - len(words))
            kept.append(" ".join(words))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": total, "n_removed": removed, "kept_text": kept})


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Each document without the words covered by repeated windows.

    Columns: doc_id, n_words, n_removed, kept_text (kept words joined by one space).
    """
    found = repeated_windows(docs, width).select(F.col("doc_id").alias("repeated_in"), "hashes")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (
        texts.join(found, F.col("doc_id") == F.col("repeated_in"), "left")
        .select("doc_id", "text", "hashes")
        .mapInPandas(
            lambda batches: _without_repeats(batches, width),
            "doc_id long, n_words long, n_removed long, kept_text string",
        )
    )


def remove_repeated_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are gone."""
    kept = remove_repeated_passages(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
