"""Parquet readers for the landed tables.

Every reader declares its schema instead of inferring it, so a scan never runs
an extra job and column pruning and filter pushdown reach the Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drawlake import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_draw_records(spark: SparkSession, path: str) -> DataFrame:
    """Landed draw records: one row per JSON record of a fetch run."""
    return spark.read.schema(schemas.DRAW_RECORDS).parquet(path)


def read_draw_pages(spark: SparkSession, path: str) -> DataFrame:
    """Raw response pages of refresh runs: one row per page fetched."""
    return spark.read.schema(schemas.DRAW_PAGES).parquet(path)


def read_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Player tickets as entered: one row per ticket landing."""
    return spark.read.schema(schemas.TICKETS).parquet(path)


def scan_ordered_page(raw: DataFrame, limit: int = 5000, offset: int = 0) -> DataFrame:
    """One page of the raw records, oldest first, numbered from 1 by ``position``.

    Records are ordered by draw_date, winning_numbers and multiplier text (code
    point order, NULL first).  The sort plans as a per-partition top-(offset +
    limit) and a merge, so no task holds more than one page worth of rows.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.window import Window

    order = [F.asc_nulls_first(c) for c in ("draw_date", "winning_numbers", "multiplier")]
    page = raw.select("draw_date", "winning_numbers", "multiplier").orderBy(*order).offset(offset).limit(limit)
    # The numbering window sees at most ``limit`` rows.
    position = (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("long")
    return page.select(position.alias("position"), "draw_date", "winning_numbers", "multiplier")
