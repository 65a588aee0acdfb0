"""The tree of conversation beginnings: how many conversations share each series of first turns.

Conversations are rebuilt first: some turns at the start come from a base conversation, the
rest from the conversation itself.  The rebuilt texts are never put together.  A series of
turns has a fingerprint, the sum of ``turn * BASE ** place`` modulo 2**64 (in two versions),
and series compose: the fingerprint of a base's head and that of an own tail, moved to its
place by a power of ``BASE``, add up to that of the whole.  Beginnings with the same fingerprint are one
node of the tree.  That they are equal is verified: their last turns refer to one stored turn,
the texts behind such a reference are compared, and so are the nodes above.

What a node sums over all nodes below it comes without walking the tree.  Each node belongs to
its smallest conversation, and sums along that conversation and over a node's members add up to
the whole subtree.

No step needs all turns of a conversation, or all members of a node, in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.llm.hashing import BASE, BASE_INVERSE
from drawlake.llm.tables import read, stored
from drawlake.operators.ordering import in_ranges, running_sums

GROUP = 20  # conversations c - c % GROUP are the bases
MOST_SHARED = 3  # turns that a conversation takes from its base, at most
WORD = r"[^\x20\x09-\x0D]+"
SECOND_BASE = BASE * BASE % 2**64
SECOND_INVERSE = BASE_INVERSE * BASE_INVERSE % 2**64
HALVES = ["low1", "high1", "low2", "high2"]


def shared_turns(conv_id: Column) -> Column:
    """How many first turns a conversation takes from its base."""
    return (F.crc32(conv_id.cast("string").cast("binary")) % (MOST_SHARED + 1)).cast("long")


def _power(base: int, exponents: np.ndarray) -> np.ndarray:
    """base ** exponent modulo 2**64 for many exponents."""
    result, left, factor = np.ones(len(exponents), np.uint64), exponents.astype(np.uint64), base
    while left.any():
        result *= np.where(left & np.uint64(1), np.uint64(factor), np.uint64(1))
        factor, left = factor * factor % 2**64, left >> np.uint64(1)
    return result


def _unsigned(values: pd.Series) -> np.ndarray:
    return values.to_numpy(np.int64).view(np.uint64)


def _whole(rows: pd.DataFrame, kind: str, version: int) -> np.ndarray:
    """A sum modulo 2**64 from the sums of its lower and upper halves."""
    return _unsigned(rows[f"{kind}low{version}"]) + (_unsigned(rows[f"{kind}high{version}"]) << np.uint64(32))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Every turn without its text: conv_id, place (from 1), two hashes, words, and running fingerprint sums.

    Turns are ordered by ``turn``, null first; those with the same ``turn`` by the hash of role and text.
    The sums are kept as sums of 32-bit halves, which cannot overflow.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    turns = conversations.select(
        F.col("conv_id").cast("long"),
        F.col("turn"),
        F.xxhash64(role, text).alias("hash1"),
        F.xxhash64(text, F.lit(1), role).alias("hash2"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    ).where("conv_id IS NOT NULL")
    order = ["turn", "hash1", "hash2"]
    ranged = running_sums(in_ranges(turns, "conv_id", *order), order, {"place": F.lit(1)}, "conv_id")

    def with_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for version, base in ((1, BASE), (2, SECOND_BASE)):
                term = _unsigned(rows[f"hash{version}"]) * _power(base, rows["place"].to_numpy())
                rows[f"tlow{version}"] = (term & np.uint64(0xFFFFFFFF)).astype(np.int64)
                rows[f"thigh{version}"] = (term >> np.uint64(32)).astype(np.int64)
            yield rows.drop(columns="turn")

    kept = "conv_id long, hash1 long, hash2 long, words long, range_no int, place long"
    terms = stored(ranged.mapInPandas(with_terms, f"{kept}, tlow1 long, thigh1 long, tlow2 long, thigh2 long"))
    return running_sums(terms, ["place"], {half: F.col(f"t{half}") for half in HALVES}, "conv_id").drop("range_no")


def rebuilt_beginnings(turns: DataFrame) -> DataFrame:
    """One row for each conversation and number of first turns, from 0: its fingerprint and that of one turn less.

    A conversation takes the turns it shares from its base (fewer if the base has fewer), and its own ones after as many.
    """
    sums = F.struct("place", "hash1", "hash2", "words", *HALVES, *[f"t{half}" for half in HALVES])
    firsts = turns.where(F.col("place") <= MOST_SHARED).groupBy("conv_id").agg(F.sort_array(F.collect_list(sums)).alias("first"))
    bases = firsts.select(F.col("conv_id").alias("base_id"), F.col("first").alias("base"))
    shared = F.col("shared").cast("int")
    plans = (
        firsts.withColumn("shared", shared_turns(F.col("conv_id")))
        .withColumn("base_id", F.col("conv_id") - F.col("conv_id") % GROUP)
        .join(bases, "base_id", "left")
        .select("conv_id", "shared", F.slice(F.coalesce("base", F.array()), 1, shared).alias("head"), F.get("first", shared - 1).alias("skipped"))
    )
    plans = stored(plans)
    zero = F.lit(0).cast("long")
    heads = plans.select("conv_id", F.explode("head").alias("t")).select(
        "conv_id", F.col("t.place").alias("depth"), "t.*", zero.alias("moved"),
        *[zero.alias(f"{kind}{half}") for kind in ("head", "skip") for half in HALVES],
    )
    end = F.get("head", F.size("head") - 1)
    offsets = plans.select(
        "conv_id", "shared", F.size("head").cast("long").alias("taken"),
        *[F.coalesce(end[half], zero).alias(f"head{half}") for half in HALVES],
        *[F.coalesce(F.col("skipped")[half], zero).alias(f"skip{half}") for half in HALVES],
    )
    moved = F.col("shared") - F.col("taken")
    tails = turns.join(offsets, "conv_id").where(F.col("place") > F.col("shared"))
    tails = tails.withColumn("moved", moved).withColumn("depth", F.col("place") - moved)
    rows = heads.select(*sorted(heads.columns)).unionByName(tails.select(*sorted(heads.columns)))

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            out = part[["conv_id", "depth", "hash1", "hash2", "words"]].copy()
            for version, inverse in ((1, BASE_INVERSE), (2, SECOND_INVERSE)):
                back = _power(inverse, part["moved"].to_numpy())
                whole = _whole(part, "head", version) + (_whole(part, "", version) - _whole(part, "skip", version)) * back
                out[f"key{version}"] = whole.view(np.int64)
                out[f"above{version}"] = (whole - _whole(part, "t", version) * back).view(np.int64)
            yield out

    schema = "conv_id long, depth long, hash1 long, hash2 long, words long, key1 long, above1 long, key2 long, above2 long"
    roots = plans.select("conv_id", *[zero.alias(n) for n in ("depth", "hash1", "hash2", "words", "key1", "above1", "key2", "above2")])
    return roots.unionByName(rows.mapInPandas(combine, schema))


def verify_turns(conversations: DataFrame) -> None:
    """Make sure that turns with the same hashes have the same role and text."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    turns = conversations.select(role.alias("role"), text.alias("text"))
    same = turns.groupBy(F.xxhash64("role", "text"), F.xxhash64("text", F.lit(1), "role")).agg(
        *[f(name).alias(f"{f.__name__}_{name}") for name in ("role", "text") for f in (F.min, F.max)]
    )
    if not same.where("min_role != max_role OR min_text != max_text").isEmpty():
        raise RuntimeError("two different turns have the same hashes")


def hashed_ends(beginnings: DataFrame) -> DataFrame:
    """For each node where conversations end: the SHA-256 of their ids, ascending and joined by commas.

    Ranges of the sorted ids are joined first, so the one task that a hash needs reads a row for each range.
    """
    ends = beginnings.groupBy("conv_id").agg(F.max(F.struct("depth", "key1", "key2")).alias("end")).select("conv_id", "end.*")
    ranged = in_ranges(ends.drop("depth"), "key1", "key2", "conv_id")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    parts = ranged.groupBy("key1", "key2", "range_no").agg(ids.alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for part in batches:
            done = []
            for key1, key2, ids in zip(part["key1"], part["key2"], part["ids"], strict=True):
                if (key1, key2) == node:
                    running.update(b",")
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (key1, key2), hashlib.sha256()
                running.update(ids.encode())
            yield pd.DataFrame(done, columns=["key1", "key2", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, running.hexdigest())], columns=["key1", "key2", "ends_sha256"])

    placed = parts.repartition("key1", "key2").sortWithinPartitions("key1", "key2", "range_no")
    return placed.select("key1", "key2", "ids").mapInPandas(digest, "key1 long, key2 long, ends_sha256 string")


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the rebuilt conversations, the empty one included.

    Null roles and texts count as empty, rows without a conv_id are left out, repeated rows are turns of
    their own, and no conversations give no rows.  Other columns are ignored.
    """
    verify_turns(conversations)
    beginnings = stored(rebuilt_beginnings(stored(numbered_turns(conversations))))
    key = ["key1", "key2"]
    alike = ["depth", "hash1", "hash2", "above1", "above2"]
    nodes = beginnings.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("words").alias("words"),
        *[F.min(name).alias(name) for name in alike], F.max(F.struct(*alike)).alias("last"),
    )
    differs = F.struct(*alike) != F.col("last")
    nodes = nodes.withColumn("conv_id", F.when(differs, F.raise_error(F.lit("two different beginnings have the same key"))).otherwise(F.col("conv_id")))
    nodes = stored(nodes.drop("last", "hash1", "hash2"))

    children = nodes.where("depth > 0").groupBy(F.col("above1").alias("key1"), F.col("above2").alias("key2")).agg(F.count("*").alias("n_children"))
    counted = nodes.join(children, key, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    counted = counted.withColumn("leaf", (F.col("n_children") == 0).cast("long")).withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
    counted = counted.withColumn("rise", -F.col("depth"))
    below = running_sums(in_ranges(counted, "conv_id", "rise"), ["rise"], {"leaves_on": F.col("leaf"), "saved_on": F.col("saved")}, "conv_id")
    below = stored(below)

    # What each conversation's own nodes hold, summed over the members of every node.
    owned = stored(counted.groupBy("conv_id").agg(F.sum("leaf").alias("own_leaves"), F.sum("saved").alias("own_saved")))
    sums = beginnings.select("conv_id", *key).join(owned, "conv_id").groupBy(*key).agg(
        F.sum("own_leaves").alias("all_leaves"), F.sum("own_saved").alias("all_saved")
    )
    parents = nodes.select(F.col("key1").alias("above1"), F.col("key2").alias("above2"), F.col("conv_id").alias("parent_conv_id"))
    with_parent = below.join(parents, ["above1", "above2"]).withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))
    found = with_parent.join(owned, "conv_id").join(sums, key).join(hashed_ends(beginnings), key, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("all_leaves") - F.col("own_leaves") + F.col("leaves_on")).alias("n_leaves"),
        (F.col("all_saved") - F.col("own_saved") + F.col("saved_on")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def conversation_tree_query(spark: SparkSession, folder: str) -> DataFrame:
    """The tree of all rebuilt conversations."""
    return conversation_tree(read(spark, folder, "conversations"))
