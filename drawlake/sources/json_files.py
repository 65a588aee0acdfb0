"""Draw records from JSON files: saved response pages and JSON Lines exports.

A page file holds one JSON array of records, compact or spread over many lines,
and is named by its page id (``17.json``).  A lines file holds one record in each
line and is read in splits, so its size does not matter.  Both follow the rules
for response pages: values stay text, absent keys are NULL, other keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.plans.guards import reliable_checkpoint
from drawlake.sources.pages import array_elements, objects_of

FILE_RECORD_COLUMNS = ["format", "page_id", "draw_date", "winning_numbers", "multiplier"]


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Each page file's id, from its name, and its whole text."""
    page_id = F.regexp_extract("_metadata.file_name", r"^([0-9]+)\.json$", 1).try_cast("bigint")
    files = spark.read.text(path, wholetext=True, pathGlobFilter="*.json")
    return files.select(F.lit("page").alias("format"), page_id.alias("page_id"), F.col("value").alias("text"))


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all lines files, blank ones left out."""
    lines = spark.read.text(path).where(r"value RLIKE '[^ \\t]'")
    return lines.select(F.lit("lines").alias("format"), F.lit(None).cast("bigint").alias("page_id"), F.col("value").alias("text"))


def scan_draws_json(spark: SparkSession, pages_path: str, lines_path: str, quarantine_path: str) -> DataFrame:
    """All records of a folder of page files and a folder of lines files.

    A page file that is not one complete JSON array, and a line that is not one
    object, go to the quarantine with their text; the others are read all the same.
    """
    pages = read_page_files(spark, pages_path).withColumn("elements", array_elements(F.col("text")))
    one = array_elements(F.concat(F.lit("["), F.col("text"), F.lit("]")))
    is_object = (F.size(one) == 1) & F.get(one, 0).startswith("{")
    lines = read_line_files(spark, lines_path).withColumn("elements", F.when(is_object, one))
    broken = F.col("elements").isNull()
    decoded = pages.unionByName(lines).withColumn("text", F.when(broken, F.col("text")))
    # Decoded once for the two tables.
    decoded = reliable_checkpoint(decoded)
    decoded.where(broken).select("format", "page_id", "text").write.mode("overwrite").parquet(quarantine_path)
    return objects_of(decoded, "format", "page_id").select(*FILE_RECORD_COLUMNS)
