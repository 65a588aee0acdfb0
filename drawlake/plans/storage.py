"""Writing tables so that a rerun after a stop leaves exactly one complete copy.

Spark's file commit protocol writes ``_SUCCESS`` only after every task's
output is in place, so a folder without it is an interrupted write and is
rebuilt.  Tables that change over time (upserted snapshots, streaming state)
are written as numbered versions under one root, and a small commit log names
the versions that finished; readers take the newest committed one.  A version
that was being written when a job stopped is simply written again.  All
checks go through the DataFrame reader, so they work on any file system the
session can read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

LOG_SCHEMA = StructType([StructField("version", LongType()), StructField("note", StringType())])


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.format("text").load(f"{path.rstrip('/')}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:010d}"


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def committed(spark: SparkSession, root: str) -> DataFrame:
    """The commit log of a versioned table: one row per finished version."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(_log_path(root)).dropDuplicates(["version"])
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def latest_version(spark: SparkSession, root: str) -> int | None:
    row = committed(spark, root).agg(F.max("version").alias("v")).first()
    return None if row is None else row["v"]


def commit_version(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None,
                   note: str = "") -> None:
    """Write ``df`` as ``version`` of the table at ``root`` and record it in the log.

    Writing the same version again overwrites it, so a replayed step is
    idempotent; the log entry is appended only after the data is in place.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(root, version))
    spark.createDataFrame([(version, note)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(root))


def read_version(spark: SparkSession, root: str, version: int, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(root, version))


def read_latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest committed version of a versioned table, or an empty table."""
    version = latest_version(spark, root)
    if version is None:
        return spark.createDataFrame([], schema)
    return read_version(spark, root, version, schema)
