"""Loading landed draw records and response pages into stored tables, with what is unusable set aside."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from drawlake.operators.clean import DRAW_COLUMNS, draws_from_parsed, rejection_reason, with_parsed_fields
from drawlake.plans.guards import reliable_checkpoint
from drawlake.plans.storage import is_complete
from drawlake.sources.pages import decode_pages, records_of, unusable_of

DRAWS_SCHEMA = StructType(
    [
        StructField("draw_date", TimestampNTZType()),
        StructField("winning_numbers", StringType()),
        StructField("multiplier", DoubleType()),
        StructField("nums", ArrayType(IntegerType())),
        StructField("white", ArrayType(IntegerType())),
        StructField("pb", IntegerType()),
        StructField("year_month", StringType()),
    ]
)


def read_draws_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored draws table, with its declared schema (month partitions pruned by filters)."""
    return spark.read.schema(DRAWS_SCHEMA).parquet(path).select(*DRAW_COLUMNS)


def load_draw_history(raw: DataFrame, table_path: str, quarantine_path: str, refresh: bool = False) -> DataFrame:
    """Clean the landed records into a month-partitioned draws table and a quarantine.

    Without ``refresh`` a complete stored table is read back unchanged; a
    table whose write did not finish is rebuilt.  The quarantine holds every
    dropped record with its texts, fetch_id, row_offset and reason.  The
    parsed records are persisted for the two writes, so the texts are parsed
    once.
    """
    spark = raw.sparkSession
    if refresh or not is_complete(spark, table_path):
        parsed = with_parsed_fields(raw).withColumn("reason", rejection_reason()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejected = parsed.filter("reason IS NOT NULL").select(
                "draw_date", "winning_numbers", "multiplier", "fetch_id", "row_offset", "fetched_at", "reason"
            )
            rejected.write.mode("overwrite").parquet(quarantine_path)
            draws_from_parsed(parsed).write.mode("overwrite").partitionBy("year_month").parquet(table_path)
        finally:
            parsed.unpersist()
    return read_draws_table(spark, table_path)


def load_draw_pages(pages: DataFrame, records_path: str, quarantine_path: str) -> DataFrame:
    """Store the flat records of all usable pages, and the unusable pages beside them; return the records.

    The pages are decoded once, into the checkpoint folder, for both tables.
    """
    decoded = reliable_checkpoint(decode_pages(pages).withColumn("body", F.when(~F.col("usable"), F.col("body"))))
    unusable_of(decoded).write.mode("overwrite").parquet(quarantine_path)
    records_of(decoded).write.mode("overwrite").parquet(records_path)
    return pages.sparkSession.read.parquet(records_path)
