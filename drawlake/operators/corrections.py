"""What each refresh run brought: records kept, corrected and rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drawlake.operators.clean import draws_from_parsed, rejection_reason, with_parsed_fields
from drawlake.operators.snapshot import run_times
from drawlake.plans.guards import reliable_checkpoint
from drawlake.sources.pages import ingest_draw_pages


def draw_pages_records_audit(raw: DataFrame, pages: DataFrame) -> DataFrame:
    """One row for each refresh run: its records, and how many were kept, corrected a draw, or were rejected.

    A record corrects a draw when the latest earlier run that holds its timestamp has no record with the
    same numbers in the same order.  That run comes from the runs of each timestamp, in order; whether
    it holds the numbers is an equi-join, so no two records are compared otherwise.
    """
    parsed = reliable_checkpoint(with_parsed_fields(ingest_draw_pages(pages)).withColumn("reason", rejection_reason()))
    content = ["draw_date", "fetch_id", "nums"]
    brought = draws_from_parsed(parsed, "fetch_id").groupBy(*content).agg(F.count("*").alias("records"))
    history = draws_from_parsed(with_parsed_fields(raw), "fetch_id").select(*content)
    held = reliable_checkpoint(history.unionByName(brought.select(*content)).distinct())

    landed = raw.select("fetch_id", "fetched_at").unionByName(pages.select("fetch_id", "fetched_at"))
    # Here a timestamp has one row for each run, whatever the run holds of it.
    runs = held.select("draw_date", "fetch_id").distinct().join(run_times(landed), "fetch_id")
    earlier = F.lag("fetch_id").over(Window.partitionBy("draw_date").orderBy("run_at", "fetch_id"))
    before = runs.withColumn("run_before", earlier).where("run_before IS NOT NULL").select("draw_date", "fetch_id", "run_before")
    again = held.withColumnRenamed("fetch_id", "run_before")
    corrected = brought.join(before, ["draw_date", "fetch_id"]).join(again, ["draw_date", "run_before", "nums"], "left_anti")

    counts = parsed.groupBy("fetch_id").agg(F.count("*").alias("records"), F.count("reason").alias("rejected"))
    corrected = corrected.groupBy("fetch_id").agg(F.sum("records").alias("corrected"))
    found = pages.select("fetch_id").distinct().join(counts, "fetch_id", "left").join(corrected, "fetch_id", "left").fillna(0)
    kept = F.col("records") - F.col("corrected") - F.col("rejected")
    return found.select("fetch_id", "records", kept.alias("kept"), "corrected", "rejected")
