"""Report jobs behind the dashboard pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drawlake.operators.clean import count_balls, explode_numbers
from drawlake.operators.frequency import frequency_heatmap, top_bottom_numbers, top_bottom_trends
from drawlake.operators.hotcold import hot_cold_scores, hottest_coldest, strongest_signals
from drawlake.operators.matching import latest_draw_summary
from drawlake.plans.exports import export_draws_csv, export_long_csv
from drawlake.plans.guards import reliable_checkpoint


def hot_cold_report(balls: DataFrame, pool: str = "white", window: int = 100, k: int = 10,
                    n: int = 60, weight: str | None = None) -> DataFrame:
    """The hot/cold page of one pool and window as one table, one row per number and section.

    ``section`` is 'all' for every score, 'hot' / 'cold' for the k most
    extreme of each sign, and 'strongest' for the n largest absolute scores;
    ``rank`` orders the rows within a section.  The scores are computed once
    and the three slices read the small score table (one row per number).
    """
    scores = reliable_checkpoint(hot_cold_scores(balls, pool, window, weight))
    everything = scores.select(
        F.lit("all").alias("section"),
        F.row_number().over(Window.orderBy(F.desc("score"), F.asc("number"))).cast("int").alias("rank"),
        "number",
        "recent_rate",
        "base_rate",
        "z_score",
        "score",
    )
    extremes = hottest_coldest(scores, k).join(scores.drop("score"), "number").select(
        F.col("side").alias("section"), "rank", "number", "recent_rate", "base_rate", "z_score", "score"
    )
    strongest = strongest_signals(scores, n).select(
        F.lit("strongest").alias("section"), "rank", "number", "recent_rate", "base_rate", "z_score", "score"
    )
    return everything.unionByName(extremes).unionByName(strongest)


def dashboard_refresh(draws: DataFrame, out_dir: str, window: int = 100) -> DataFrame:
    """Refresh every table behind the dashboard and return what was written.

    Writes the latest-draw summary, both CSV exports, both heat maps, the
    top/bottom trends and the hot/cold scores of both pools under
    ``out_dir``.  The trend tables share one stored table of ball counts.
    Returns one row per written table with its row count.
    """
    spark = draws.sparkSession
    base = out_dir.rstrip("/")
    counts = reliable_checkpoint(count_balls(draws))
    written = []
    tables = {
        "latest_draw": latest_draw_summary(draws),
        "heatmap_white": frequency_heatmap(counts, "white", weight="times"),
        "heatmap_bonus": frequency_heatmap(counts, "bonus", weight="times"),
        "top_bottom": top_bottom_numbers(counts, weight="times"),
        "top_bottom_trends": top_bottom_trends(counts, weight="times"),
        "hot_cold_white": hot_cold_scores(counts, "white", window, "times"),
        "hot_cold_bonus": hot_cold_scores(counts, "bonus", window, "times"),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
        written.append((name, spark.read.parquet(f"{base}/{name}").count()))
    written.append(("draws_csv", export_draws_csv(draws, f"{base}/draws_csv").count()))
    written.append(("long_csv", export_long_csv(explode_numbers(draws), f"{base}/long_csv").count()))
    return spark.createDataFrame(written, "table string, rows long")
