"""Exact duplicates of texts, with frequent texts split from the rest.

Every text is reduced to the SHA-256 digest of its normalised form.  A
Misra-Gries summary of each partition finds the digests that may be frequent; an
exact count keeps the winners of those, a list whose length the summary bounds,
and a broadcast join answers their rows without moving them.  The other digests,
each with few rows, are grouped by an ordinary shuffle.

Rows: null text counts as empty.  Of equal texts the largest doc_id stays (null
ids are the smallest); of rows equal in both, one stays.  An empty table gives an
empty result, and columns other than doc_id and text play no part.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.llm.tables import keep_rows, read, row_key, stored

COUNTERS = 1000


def text_digest(text: F.Column) -> F.Column:
    """SHA-256 (lower-case hex) of the text with A-Z lower-cased; null counts as empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(lowered.cast("binary"), 256)


def _summarise(batches: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition: at most ``counters`` digests.

    Each stored count is below the true one by at most rows / (counters + 1).
    """
    kept = pd.Series(dtype="int64")
    for batch in batches:
        kept = kept.add(batch["digest"].value_counts(), fill_value=0)
        if len(kept) > counters:
            kept = kept - kept.nlargest(counters + 1).iloc[-1]
            kept = kept[kept > 0]
    yield pd.DataFrame({"digest": kept.index.astype(str), "seen": kept.to_numpy("int64")})


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """A superset of the digests held by more than 2 / (counters + 1) of the rows.

    The partitions' counts sum to at most the number of rows, so at most
    ``counters`` digests pass the filter: the result is safe to broadcast.
    """
    summaries = digests.select("digest").mapInPandas(
        lambda batches: _summarise(batches, counters), "digest string, seen long"
    )
    rows = digests.agg(F.count("*").alias("all_rows"))
    return (
        summaries.groupBy("digest")
        .agg(F.sum("seen").alias("seen"))
        .join(F.broadcast(rows), F.col("seen") > F.col("all_rows") / (counters + 1))
        .select("digest")
    )


def _decided(docs: DataFrame, counters: int) -> DataFrame:
    """One row per document with its decision and its row_key."""
    digests = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            text_digest(F.col("text")).alias("digest"),
            row_key(F.col("doc_id"), F.col("text")).alias("row_key"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    winner = [F.max(F.struct("doc_id", "row_no")).alias("winner"), F.count("*").alias("group_size")]
    candidates = frequent_digests(digests, counters)
    heavy = stored(digests.join(F.broadcast(candidates), "digest").groupBy("digest").agg(*winner))

    frequent = digests.join(F.broadcast(heavy), "digest")
    rest = digests.join(F.broadcast(heavy), "digest", "left_anti")
    # ``rest`` has no frequent digest left, so its groups fit ordinary partitions.
    rare = rest.join(rest.groupBy("digest").agg(*winner), "digest")
    return frequent.unionByName(rare).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_no") == F.col("winner.row_no")).alias("kept"),
        F.col("digest").alias("text_sha256"),
        "row_key",
    )


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per document: its digest, group size, and the document that stays.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    return _decided(docs, counters).drop("row_key")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    return keep_rows(docs, _decided(docs, COUNTERS).where("kept"))


def exact_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate decisions for the whole documents table."""
    return exact_duplicates(read(spark, folder, "documents"))
