"""Document fingerprints from closed syncmers, and how alike two fingerprints are.

An anchor is a run of ``ANCHOR_BYTES`` bytes whose smallest inner run of 8 bytes, by hash,
is its first or its last.  Whether a run is an anchor depends on its own bytes alone, so an
edit changes only the anchors that touch it, and the rest keep their order.  A fingerprint
lists the anchors' hashes in text order.  Two fingerprints are compared by the longest series
of anchors that both hold in the same order.

``compare_with_next`` also rewrites each text: the rear half gives way to the start of the
next document.  Documents are dealt into ranges of ``doc_id``, so that neighbours meet after a
single shuffle of the texts; the first document of a range is sent to the range before it too.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.llm.hashing import blocks, mix, range_hashes
from drawlake.llm.tables import read

INNER_BYTES = 8
# An anchor has 64 inner runs, so one place in 32 holds an anchor.
INNER_RUNS = 64
ANCHOR_BYTES = INNER_BYTES + INNER_RUNS - 1
HASH_BYTES = 4  # of each anchor, in the fingerprint

COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def anchors(texts: list[bytes]) -> list[np.ndarray]:
    """The hashes of each text's anchors in order; equal neighbours count once.

    A text without any anchor, mostly a short one, has its own hash as the only one; an empty text has none.
    """
    data = np.frombuffer(b"".join([*texts, bytes(ANCHOR_BYTES)]), np.uint8)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    starts = ends - [len(t) for t in texts]
    inner = mix(np.ndarray(len(data) - INNER_BYTES + 1, "<u8", data, strides=(1,)))
    least = inner
    step = 1
    while step < INNER_RUNS:  # the smallest of 2, 4, 8, ... runs from each place on
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    chosen = np.flatnonzero((inner[: len(least)] == least) | (inner[INNER_RUNS - 1 :] == least))
    owner = np.searchsorted(ends, chosen, side="right")
    inside = owner < len(texts)
    chosen, owner = chosen[inside], owner[inside]
    whole = chosen + ANCHOR_BYTES <= ends[owner]
    chosen, owner = chosen[whole], owner[whole]
    short = np.setdiff1d(np.flatnonzero(ends > starts), owner)
    values = data.astype(np.uint64) + np.uint64(1)
    hashes = range_hashes(values, np.concatenate((chosen, starts[short])), np.concatenate((chosen + ANCHOR_BYTES, ends[short])))
    hashes = (hashes >> np.uint64(32)).astype("<u4")
    owner = np.concatenate((owner, short))
    order = np.argsort(owner, kind="stable")
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return np.split(hashes, np.searchsorted(owner, np.arange(1, len(texts))))


def fingerprint(found: np.ndarray) -> str:
    """Anchors as text."""
    return base64.b64encode(found.tobytes()).decode()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of both texts' anchors that they have in common and in the same order; 1 for two without any."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    if np.array_equal(one, other):
        return 1.0
    order = np.argsort(other, kind="stable")
    sorted_other = other[order]
    first, last = (np.searchsorted(sorted_other, one, side=side) for side in ("left", "right"))
    # The longest series of rising places: the last place of the best series of each length.
    best: list[int] = []
    place = 0
    for a, b in zip(first.tolist(), last.tolist(), strict=True):
        if b > a:
            # Of an anchor that repeats, the first place after the series so far.
            places = order[a:b]
            at = int(np.searchsorted(places, place)) if b - a > 1 else 0
            here = int(places[min(at, b - a - 1)])
            spot = bisect_left(best, here)
            best[spot : spot + 1] = [here]
            place = best[-1] + 1
    return 2 * len(best) / (len(one) + len(other))


def edited(text: str, following: str) -> str:
    """``text`` with its rear half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compared(ids: list, texts: list[str]) -> pd.DataFrame:
    """All but the last text, each compared with its edited form and with the text after it."""
    changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
    spelled = [t.encode() for t in changed]
    own = anchors([t.encode() for t in texts])
    others = anchors(spelled)
    return pd.DataFrame(
        {
            "doc_id": pd.array(ids[:-1], "Int64"),
            "n_chars": [len(t) for t in texts[:-1]],
            "edited_sha256": [hashlib.sha256(t).hexdigest() for t in spelled],
            "fingerprint": [fingerprint(x) for x in own[:-1]],
            "edited_fingerprint": [fingerprint(x) for x in others],
            "near_edited": [likeness(x, y) for x, y in zip(own, others)],
            "near_next": [likeness(x, y) for x, y in zip(own, own[1:])],
        }
    )


def in_neighbourhoods(docs: DataFrame) -> DataFrame:
    """The documents dealt by ranges of ``doc_id``, sorted, each range ending with the document that follows it.

    That last document has ``guest`` set.  After the very last one comes the first.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    # One id for each range reaches the driver: its first document.
    summary = docs.agg(
        F.percentile_approx("doc_id", shares or [0.5], 100 * ranges).alias("ids"), F.min("doc_id").alias("first"),
        F.count_if(F.col("doc_id").isNull()).alias("without"),
    ).first()
    firsts = np.unique(np.array(summary["ids"] if shares and summary["ids"] else [], np.int64))
    first = None if summary["without"] else summary["first"]

    @F.pandas_udf("array<int>")
    def homes(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        numbers = ids.fillna(0).astype("int64").to_numpy()
        own = np.where(known, np.searchsorted(firsts, numbers, side="right"), 0)
        opens = known & (own > 0) & np.isin(numbers, firsts)
        return pd.Series([[a, a - 1] if b else [a] for a, b in zip(own.tolist(), opens.tolist())])

    home = homes("doc_id")
    last = F.when(F.col("doc_id").eqNullSafe(F.lit(first)), F.array(F.lit(len(firsts)))).otherwise(F.array().cast("array<int>"))
    placed = docs.select("doc_id", "text", F.posexplode(F.concat(home, last)).alias("copy", "home"))
    placed = placed.withColumn("guest", F.col("copy") > 0).drop("copy")
    return placed.repartitionById(ranges, "home").sortWithinPartitions("guest", "doc_id", "text")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint, its edited text's, and their likeness, and that to the next document.

    Documents follow each other by ``doc_id``, those without one first, rows with the same id by text.
    A null text counts as empty; other columns are ignored.  A single document follows itself.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, done = [], [], False
        for batch in batches:
            own = int((~batch["guest"]).sum())
            take = own if own == len(batch) else own + 1  # of the guests, only the first follows
            if done:
                continue
            done = take > own
            ids += [None if pd.isna(i) else int(i) for i in batch["doc_id"][:take]]
            texts += batch["text"][:take].tolist()
            start = 0
            for part in blocks(texts[:-1]):
                yield _compared(ids[part.start : part.stop + 1], texts[part.start : part.stop + 1])
                start = part.stop
            ids, texts = ids[start:], texts[start:]

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return in_neighbourhoods(rows).mapInPandas(run, COMPARED)


def fingerprint_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and with the next document."""
    return compare_with_next(read(spark, folder, "documents"))
