"""Near duplicates of documents by order MinHash and banded alignment.

A document is the sequence of its runs of five words (letter case ignored), each
labelled with how often it has occurred before.  Each of several sketches samples
the few labelled runs with the smallest hash and keeps them in text order, so two
documents share a sketch with a probability that follows their edit similarity.
Documents that share a sketch are candidates.

All texts that share a sketch are compared, unless links connect them already.  A
large group is dealt into tiles, twice, and each tile is compared by itself, which
puts near copies into one class.  If a group is not one class by then, its texts are
grouped again by their rarest runs, one of which any two texts similar enough must
share; that parts texts that only have a common passage.  There, texts outside the
largest class are compared with all others.

In a tile, one matrix product counts the runs that the texts share, and only pairs
that share enough are aligned.  A pair is a link if the runs matched in order, within
the band of shifts that the threshold allows, make up at least ``similarity`` of all
runs of both.  Classes are the connected components of the links.

Rows: texts of fewer than five words are one run; null and empty texts have none
and equal each other.  Repeated rows are members of one class.  The smallest doc_id of a class
names it, null only if it has no other.  An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.llm.components import components
from drawlake.llm.hashing import blocks, mix, range_hashes, windows, word_hashes
from drawlake.llm.tables import keep_rows, read, row_key, stored
from drawlake.operators.skew import lookup_join

RUN_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
SAMPLED = 3
# A tile is compared in one task: at most so many texts, holding about so many runs.
TILE_TEXTS = 2048
TILE_RUNS = 1 << 20
COLUMNS_AT_ONCE = 4096
FREQUENCY_PLACES = 1 << 20


def labelled_runs(texts: list[str], width: int = RUN_WORDS) -> Iterator[tuple[int, np.ndarray]]:
    """For each text the hash of all its words, and the hashes of its labelled runs in order."""
    for part in blocks(texts):
        words, counts = word_hashes([t.lower() for t in texts[part]])
        ends = np.cumsum(counts)
        runs, starts = windows(words, counts, width)
        cuts = np.searchsorted(starts, np.append(0, ends))
        whole = range_hashes(words, ends - counts, ends) if len(words) else np.zeros(len(counts), dtype=np.uint64)
        for at, count in enumerate(counts):
            own = runs[cuts[at] : cuts[at + 1]]
            if 0 < count < width:
                own = whole[at : at + 1]
            yield int(whole[at].astype(np.int64)) if count else 0, _label(own)


def _label(runs: np.ndarray) -> np.ndarray:
    """Make repeats distinct: the n-th occurrence of a run gets a hash of its own."""
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if new.all():
        return runs
    at = np.arange(len(runs))
    earlier = at - np.maximum.accumulate(np.where(new, at, 0))
    labelled = np.empty_like(runs)
    labelled[order] = np.where(earlier == 0, ranked, mix(ranked + earlier.astype(np.uint64)))
    return labelled


def sketch(runs: np.ndarray, sketches: int = SKETCHES, sampled: int = SAMPLED) -> np.ndarray:
    """One hash per sketch: its ``sampled`` smallest runs under its own order, in text order."""
    seeds = mix(np.arange(1, sketches + 1, dtype=np.uint64)) | np.uint64(1)
    if len(runs) > sampled:
        ranks = mix(runs)[None, :] * seeds[:, None]
        picked = np.sort(np.argpartition(ranks, sampled - 1, axis=1)[:, :sampled], axis=1)
    else:
        picked = np.broadcast_to(np.arange(len(runs)), (sketches, len(runs)))
    total = seeds.copy()
    for column in picked.T:
        total = mix(total ^ runs[column])
    return total.astype(np.int64)


def alignment_similarity(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> float:
    """Runs matched in order over all runs of both; 0 where it is sure to miss ``similarity``.

    Labelled runs are distinct, so each has one possible partner.  Every unmatched
    run shifts the texts by one place, which bounds the band of useful partners.
    """
    needed = similarity / (1 + similarity) * (len(a) + len(b))
    _, left, right = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(left - right) <= len(a) + len(b) - 2 * needed
    if near.sum() < needed - 1e-9:
        return 0.0
    places = right[near][np.argsort(left[near])]
    matched = len(places)
    if (np.diff(places) < 0).any():
        tails: list[int] = []  # longest increasing chain of partners
        for place in places.tolist():
            at = bisect_left(tails, place)
            tails[at : at + 1] = [place]
        matched = len(tails)
    return matched / (len(a) + len(b) - matched)


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys, sizes, sketches = [], [], []
        for key, runs in labelled_runs(batch.pop("text").tolist()):
            keys.append(key)
            sizes.append(len(runs))
            sketches.append(sketch(runs) if len(runs) else None)
        yield batch.assign(text_key=keys, n_runs=sizes, sketches=sketches)


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        runs = [r.astype("<u8").tobytes() for _, r in labelled_runs(batch["text"].tolist())]
        yield pd.DataFrame({"text_key": batch["text_key"], "runs": runs})


def shared_runs(runs: list[np.ndarray]) -> np.ndarray:
    """How many runs every two of the texts have in common."""
    owners = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
    _, codes, counts = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    common = counts > 1
    used = common[codes]
    owners, columns = owners[used], (np.cumsum(common) - 1)[codes[used]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    shared = np.zeros((len(runs), len(runs)), dtype=np.float32)
    for first in range(0, int(common.sum()), COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(columns, [first, first + COLUMNS_AT_ONCE]))
        held = np.zeros((len(runs), int(columns[part][-1]) - first + 1), dtype=np.float32)
        held[owners[part], columns[part] - first] = 1
        shared += held @ held.T
    return shared


def group_links(
    runs: list[np.ndarray], similarity: float = SIMILARITY, classes: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Links between the texts of a group, by place, that connect all that are similar enough.

    A pair that earlier links connect already is not aligned, nor is one whose texts
    have the same entry in ``classes``.
    """
    sizes = np.array([len(r) for r in runs])
    needed = similarity / (1 + similarity) * (sizes[:, None] + sizes)
    roots = np.arange(len(runs)) if classes is None else np.unique(classes, return_inverse=True)[1]
    if not roots.any() and len(roots) > 1:
        return []
    links = []
    enough = np.triu(shared_runs(runs) >= needed - 1e-3, 1)
    for a, others in enumerate(enough):
        for b in np.flatnonzero(others & (roots != roots[a])).tolist():
            if roots[a] != roots[b] and alignment_similarity(runs[a], runs[b], similarity) >= similarity:
                roots[roots == roots[b]] = roots[a]
                links.append((a, b))
    return links


def _tiles(texts: F.Column, runs: F.Column, tile_texts: int) -> F.Column:
    """How many tiles hold so many texts with so many runs in all."""
    return F.ceil(F.greatest(texts / tile_texts, runs / TILE_RUNS, F.lit(1)))


def sketch_groups(sketched: DataFrame, tile_texts: int = TILE_TEXTS) -> DataFrame:
    """The texts (text_key) of every group that shares a sketch.

    A group is named by sketch_no and sketch; ``tiles`` says into how many tiles it is cut.
    """
    texts = sketched.where("sketches is not null").groupBy("text_key").agg(
        F.first("n_runs").alias("n_runs"), F.first("sketches").alias("sketches")
    )
    keys = stored(texts.select("text_key", "n_runs", F.posexplode("sketches").alias("sketch_no", "sketch")))
    members = F.bit_xor(F.xxhash64("text_key")).alias("members")
    sizes = keys.groupBy("sketch_no", "sketch").agg(F.count("*").alias("size"), F.sum("n_runs").alias("runs"), members)
    # Sketches shared by the same texts need one comparison.
    same = sizes.where("size > 1").groupBy("size", "members")
    chosen = same.agg(F.min(F.struct("sketch_no", "sketch")).alias("first"), F.max("runs").alias("runs"))
    tiles = _tiles(F.col("size"), F.col("runs"), tile_texts).alias("tiles")
    return keys.join(chosen.select("first.*", tiles), ["sketch_no", "sketch"])


def dealt_tiles(groups: DataFrame) -> DataFrame:
    """First comparison: the tiles of each group, which is dealt twice if it has several.

    Classes that the tiles of the first deal keep apart meet in those of the second.
    """
    deals = F.explode(F.when(F.col("tiles") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("other")
    return groups.select("sketch_no", "sketch", "tiles", "text_key", deals).select(
        "sketch_no",
        "sketch",
        F.pmod(F.xxhash64("text_key", "sketch", "other"), F.col("tiles")).alias("tile"),
        F.col("other").cast("long").alias("other"),
        "text_key",
        F.col("text_key").alias("class"),
    )


def _run_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(FREQUENCY_PLACES, dtype=np.int64)
    for batch in batches:
        for runs in batch["runs"]:
            counts += np.bincount(np.frombuffer(runs, "<u8") % FREQUENCY_PLACES, minlength=FREQUENCY_PLACES)
    places = np.flatnonzero(counts)
    yield pd.DataFrame({"place": places, "texts": counts[places]})


def run_frequencies(runs: DataFrame) -> np.ndarray:
    """How often runs occur, counted in a table of fixed size by their hashes."""
    counts = runs.select("runs").mapInPandas(_run_places, "place long, texts long")
    found = counts.groupBy("place").agg(F.sum("texts").alias("texts")).toArrow()
    frequencies = np.zeros(FREQUENCY_PLACES, dtype=np.int64)
    frequencies[found["place"].to_numpy()] = found["texts"].to_numpy()
    return frequencies


def rarest(runs: np.ndarray, frequencies: np.ndarray, similarity: float = SIMILARITY) -> np.ndarray:
    """So many of a text's rarest runs that every text similar enough has one of them among its own."""
    count = len(runs) - int(np.ceil(similarity * len(runs) - 1e-6)) + 1
    return runs[np.lexsort((runs, frequencies[runs % FREQUENCY_PLACES]))[:count]]


def rare_run_groups(runs: DataFrame, similarity: float, tile_texts: int = TILE_TEXTS) -> DataFrame:
    """Groups of texts of several classes with a rare run in common, cut into tiles.

    ``runs`` has text_key, class and runs.  Any two texts of different classes that are
    similar enough are together in a group.
    """
    frequencies = runs.sparkSession.sparkContext.broadcast(run_frequencies(runs))

    def rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [rarest(np.frombuffer(r, "<u8"), frequencies.value, similarity) for r in batch.pop("runs")]
            batch = batch.loc[batch.index.repeat([len(r) for r in own])]
            yield batch.assign(run=np.concatenate(own).astype(np.int64))

    texts = runs.select("text_key", "class", (F.length("runs") / 8).cast("long").alias("n_runs"), "runs")
    held = stored(texts.mapInPandas(rare, "text_key long, class long, n_runs long, run long"))
    classes = held.groupBy("run", "class").agg(
        F.count("*").alias("texts"), F.sum("n_runs").alias("runs"), F.bit_xor(F.xxhash64("text_key")).alias("members")
    )
    groups = classes.groupBy("run").agg(
        F.sum("texts").alias("size"),
        F.sum("runs").alias("runs"),
        F.bit_xor("members").alias("members"),
        F.count("*").alias("classes"),
        F.max(F.struct("texts", "class", "runs")).alias("largest"),
    )
    # Runs shared by the same texts need one comparison.
    chosen = groups.where("classes > 1").groupBy("size", "members").agg(
        F.min(F.struct("run", "runs", "largest")).alias("first")
    )
    all_runs, largest = F.col("first.runs"), F.col("first.largest")
    rest = _tiles(F.col("size") - largest.texts, all_runs - largest.runs, tile_texts)
    return held.join(
        chosen.select(
            "first.run",
            largest.getField("class").alias("largest"),
            _tiles(F.col("size"), all_runs, tile_texts).alias("tiles"),
            rest.alias("rest_tiles"),
        ),
        "run",
    )


def tiles_with_rest(groups: DataFrame) -> DataFrame:
    """Second comparison: the texts outside a group's largest class with all its texts.

    Two texts that are not in one class yet can't both be in the largest, so every
    such pair meets.
    """
    group = [F.lit(-1).alias("sketch_no"), F.col("run").alias("sketch")]
    own, other = (F.pmod(F.xxhash64("text_key", "run"), F.col(t)) for t in ("tiles", "rest_tiles"))
    all_tiles, rest_tiles = (F.explode(F.sequence(F.lit(0), F.col(t) - 1)) for t in ("tiles", "rest_tiles"))
    rest = groups.where("class != largest").select(*group, all_tiles.alias("tile"), other.alias("other"), "text_key", "class")
    every = groups.select(*group, own.alias("tile"), rest_tiles.alias("other"), "text_key", "class")
    return rest.unionByName(every).distinct()


def unsettled(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Texts (text_key, class) of the groups in several tiles that are not one class by now."""
    large = groups.where("tiles > 1").join(roots, F.col("text_key") == F.col("node"), "left")
    large = stored(large.select("sketch_no", "sketch", "text_key", F.coalesce("root", "text_key").alias("class")))
    classes = large.groupBy("sketch_no", "sketch").agg(F.min("class").alias("first"), F.max("class").alias("last"))
    mixed = classes.where("first != last").select("sketch_no", "sketch")
    return large.join(mixed, ["sketch_no", "sketch"], "left_semi").select("text_key", "class").distinct()


def near_links(docs: DataFrame, sketched: DataFrame, similarity: float, tile_texts: int = TILE_TEXTS) -> DataFrame:
    """Pairs (a, b) of text keys that connect all texts similar enough."""
    groups = stored(sketch_groups(sketched, tile_texts))
    # The runs of the texts in some group, computed again from one copy of each.
    copies = sketched.groupBy("text_key").agg(F.min("row_key").alias("row_key"))
    copies = copies.join(groups.select("text_key").distinct(), "text_key")
    texts = docs.select("text", row_key(F.col("doc_id"), F.col("text")).alias("row_key")).join(copies, "row_key")
    one_each = texts.groupBy("text_key").agg(F.first("text").alias("text"))
    runs = stored(one_each.mapInPandas(_runs, "text_key long, runs binary"))

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        keys = group["text_key"].to_numpy()
        links = group_links([np.frombuffer(r, "<u8") for r in group["runs"]], similarity, group["class"].to_numpy())
        return pd.DataFrame([(keys[a], keys[b]) for a, b in links], columns=["a", "b"], dtype="int64")

    def compared(tiles: DataFrame) -> DataFrame:
        together = tiles.join(runs, "text_key").groupBy("sketch_no", "sketch", "tile", "other")
        return stored(together.applyInPandas(linked, "a long, b long"))

    links = compared(dealt_tiles(groups))
    if groups.where("tiles > 1").isEmpty():
        return links
    left = stored(runs.join(unsettled(groups, components(links)), "text_key"))
    return links.unionByName(compared(tiles_with_rest(rare_run_groups(left, similarity, tile_texts))))


def _classified(docs: DataFrame, similarity: float) -> DataFrame:
    """One row per document with its class, decision and row_key."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        row_key(F.col("doc_id"), F.col("text")).alias("row_key"),
        F.monotonically_increasing_id().alias("row_no"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    columns = "doc_id long, row_key long, row_no long, text_key long, n_runs long, sketches array<long>"
    sketched = stored(texts.mapInPandas(_sketched, columns))
    roots = components(near_links(docs, sketched, similarity)).withColumnRenamed("node", "text_key")
    # One text or class may hold a large share of all rows.
    copies = sketched.groupBy("text_key").agg(F.count("*").alias("copies"))
    members = lookup_join(sketched, roots, ["text_key"], copies, "copies", ["row_no"], "left").select(
        "doc_id", "row_key", "row_no", F.coalesce("root", "text_key").alias("root")
    )
    # Rows without an id come last, so they name a class only if it has no other.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_no")).alias("first")
    classes = stored(members.groupBy("root").agg(first, F.count("*").alias("class_size")))
    return lookup_join(members, classes, ["root"], classes, "class_size", ["row_no"]).select(
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (F.col("row_no") == F.col("first.row_no")).alias("kept"),
        "row_key",
    )


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: the class of near duplicates that it belongs to.

    Columns: doc_id, class_id (the smallest doc_id of the class), class_size, kept.
    """
    return _classified(docs, similarity).drop("row_key")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, the one with the smallest doc_id, with all its columns."""
    return keep_rows(docs, _classified(docs, similarity).where("kept"))


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read(spark, folder, "documents"))
