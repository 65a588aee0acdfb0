"""Stored monthly trends that follow the stored draws: only the months that change are worked out again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.operators.clean import count_balls
from drawlake.plans.refresh import read_draws, replace_partitions, start_table, upsert_pages
from drawlake.plans.storage import is_complete


def monthly_trends(counts: DataFrame) -> DataFrame:
    """Ball rows, draws holding the number, all draws and hit rate for each pool, month and number.

    ``counts`` has one row for each pool, draw timestamp and number (``clean.count_balls``).
    """
    month = ["is_powerball", "year_month"]
    numbers = counts.groupBy(*month, "number").agg(F.sum("times").alias("count"), F.count("*").alias("hits"))
    draws = counts.groupBy(*month).agg(F.count_distinct("draw_date").alias("draws"))
    rate = F.lit(100.0) * F.col("hits") / F.col("draws")
    return numbers.join(draws, month).select(*month, "number", "count", "hits", "draws", rate.alias("win_pct"))


def rebuild_trends(spark: SparkSession, root: str, months: list[str] | None = None) -> None:
    """Store the ball counts and trends of some months, or of all, from the draws stored under ``root``.

    A month is replaced whole, so what a corrected draw's old numbers had added is gone.
    """
    draws = read_draws(spark, root)
    if months is not None:
        draws = draws.where(F.col("year_month").isin(months))
    replace_partitions(count_balls(draws), f"{root}/counts", "year_month")
    counts = spark.read.parquet(f"{root}/counts")
    if months is not None:
        counts = counts.where(F.col("year_month").isin(months))
    # The month is text; read back from folder names it could be taken for a date.
    replace_partitions(monthly_trends(counts.withColumn("year_month", F.col("year_month").cast("string"))), f"{root}/trends", "year_month")


def read_trends(spark: SparkSession, root: str) -> DataFrame:
    """The stored trends."""
    columns = ["is_powerball", "year_month", "number", "count", "hits", "draws", "win_pct"]
    return spark.read.parquet(f"{root}/trends").withColumn("year_month", F.col("year_month").cast("string")).select(*columns)


def refresh_monthly_trends(raw: DataFrame, pages: DataFrame, root: str, part: str = "pages") -> DataFrame:
    """Bring newly landed refresh pages into the stored draws and trends; the first call starts both from the history.

    The same ``part`` may be given again and changes nothing.
    """
    spark = raw.sparkSession
    start_table(raw, root)
    if not is_complete(spark, f"{root}/trends"):
        rebuild_trends(spark, root)
    months = upsert_pages(pages, root, part)
    if months:
        rebuild_trends(spark, root, months)
    return read_trends(spark, root)
