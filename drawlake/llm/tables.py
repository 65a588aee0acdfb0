"""What the operators share: reading a table and storing an intermediate result."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.session import ensure_checkpoint_dir
from drawlake.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Several later steps read it without computing it again, and a lost executor
    loses nothing of it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def row_key(doc_id: F.Column, text: F.Column) -> F.Column:
    """64-bit hash of a row's id and text, by which decisions find their rows again."""
    return F.xxhash64(doc_id.cast("long"), text)


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose key is in the ``row_key`` column of ``kept``.

    Rows equal in id and text share a key; one of them is taken.
    """
    rows = docs.select(F.struct("*").alias("doc"), row_key(F.col("doc_id"), F.col("text")).alias("row_key"))
    # The grouping uses the partitions that the join has already made.
    found = rows.join(kept.select("row_key"), "row_key", "left_semi")
    return found.groupBy("row_key").agg(F.first("doc").alias("doc")).select("doc.*")


def held_out(doc_id: F.Column) -> F.Column:
    """Whether a document is kept from all learning: crc32 of its id as text leaves 2 modulo 4."""
    return F.coalesce(F.crc32(doc_id.cast("long").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, doc_id: F.Column, limit: int, kind: str | None = None) -> DataFrame:
    """About ``limit`` of the rows, the same ones every time; all of them if there are no more.

    With ``kind``, the name of a column, about ``limit`` of the rows of each of its values.
    """
    place = F.pmod(F.xxhash64(doc_id), F.lit(1_000_000))
    if kind is None:
        share = min(1.0, limit / max(rows.count(), 1))
        return rows.where(place < round(share * 1_000_000))
    sizes = rows.groupBy(kind).agg(F.count("*").alias("kind_size"))
    return rows.join(F.broadcast(sizes), kind).where(place * F.col("kind_size") < limit * 1_000_000).drop("kind_size")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a new Parquet table in the shared checkpoint folder; later steps read single columns of it."""
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
