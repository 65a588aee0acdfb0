"""Every version of every draw, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drawlake.operators.clean import draws_from_parsed, with_parsed_fields
from drawlake.operators.snapshot import run_times
from drawlake.plans.guards import reliable_checkpoint
from drawlake.sources.pages import ingest_draw_pages


def draw_version_history(raw: DataFrame, pages: DataFrame) -> DataFrame:
    """One row for each draw timestamp, version and different pair of numbers and multiplier.

    A fetch run starts a version when what it holds of a timestamp differs from what the latest
    earlier run held: another number of pairs, or one that the earlier run lacks.  The current
    version has no ``valid_to``.
    """
    landed = raw.select("fetch_id", "fetched_at").unionByName(pages.select("fetch_id", "fetched_at"))
    content = ["draw_date", "fetch_id", "nums", "multiplier"]
    records = [draws_from_parsed(with_parsed_fields(r), "fetch_id").select(*content) for r in (raw, ingest_draw_pages(pages))]
    held = reliable_checkpoint(records[0].unionByName(records[1]).distinct())

    # From here on a timestamp has one row for each run, whatever the run holds of it.
    in_order = Window.partitionBy("draw_date").orderBy("run_at", "fetch_id")
    runs = held.groupBy("draw_date", "fetch_id").agg(F.count("*").alias("pairs")).join(run_times(landed), "fetch_id")
    runs = runs.withColumns({"run_before": F.lag("fetch_id").over(in_order), "pairs_before": F.lag("pairs").over(in_order)})
    a, b = held.alias("a"), held.alias("b")
    followed = runs.where("run_before IS NOT NULL").select("draw_date", "fetch_id", "run_before").alias("f")
    same = (
        (F.col("b.draw_date") == F.col("f.draw_date"))
        & (F.col("b.fetch_id") == F.col("f.run_before"))
        & (F.col("b.nums") == F.col("a.nums"))
        & F.col("b.multiplier").eqNullSafe(F.col("a.multiplier"))
    )
    again = a.join(followed, (F.col("a.draw_date") == F.col("f.draw_date")) & (F.col("a.fetch_id") == F.col("f.fetch_id"))).join(b, same)
    again = again.groupBy(F.col("f.draw_date").alias("draw_date"), F.col("f.fetch_id").alias("fetch_id")).agg(F.count("*").alias("again"))
    unchanged = (F.col("pairs") == F.col("pairs_before")) & (F.col("pairs") == F.col("again"))
    starts = runs.join(again, ["draw_date", "fetch_id"], "left").where(~F.coalesce(unchanged, F.lit(False)))
    starts = starts.select(
        "draw_date",
        "fetch_id",
        F.row_number().over(in_order).cast("int").alias("version"),
        F.col("run_at").alias("valid_from"),
        F.lead("run_at").over(in_order).alias("valid_to"),
    )
    return held.join(starts, ["draw_date", "fetch_id"]).select(
        "draw_date", "version", "nums", "multiplier", "fetch_id", "valid_from", "valid_to"
    )
