"""How the hottest and coldest numbers change from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drawlake.operators.hotcold import walk_forward_hot_cold
from drawlake.plans.guards import reliable_checkpoint


def monthly_scores(balls: DataFrame, window: int = 100, weight: str | None = None) -> DataFrame:
    """The scores of both pools as they stood at the end of each month, each pool on its own."""
    pools = [
        walk_forward_hot_cold(balls, window, pool, weight).select(F.lit(bonus).alias("is_powerball"), "as_of_month", "number", "score")
        for pool, bonus in (("white", False), ("bonus", True))
    ]
    return pools[0].unionByName(pools[1])


def monthly_extremes(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hottest and ``k`` coldest numbers of each pool and month, by ``side``."""
    month = Window.partitionBy("is_powerball", "as_of_month")
    sides = [
        scores.withColumn("rank", F.row_number().over(month.orderBy(*order))).where(F.col("rank") <= k).drop("rank").withColumn("side", F.lit(side))
        for side, order in (
            ("hot", [F.desc("score"), F.asc("number")]),
            ("cold", [F.asc("score"), F.desc("number")]),
        )
    ]
    return sides[0].unionByName(sides[1])


def hot_cold_shift_alerts(balls: DataFrame, window: int = 100, k: int = 10, weight: str | None = None) -> DataFrame:
    """One row for each number that joined or left the hottest or coldest of its pool since the month scored before.

    The first scored month gives none; a number that moves from one side to the other gives two.
    """
    scores = reliable_checkpoint(monthly_scores(balls, window, weight))
    now = reliable_checkpoint(monthly_extremes(scores, k))
    # One row for each pool and month.
    months = scores.select("is_powerball", "as_of_month").distinct()
    pool = Window.partitionBy("is_powerball").orderBy("as_of_month")
    months = months.withColumns({"before": F.lag("as_of_month").over(pool), "next": F.lead("as_of_month").over(pool)})
    place = ["is_powerball", "as_of_month", "side", "number"]
    expected = now.join(months, ["is_powerball", "as_of_month"]).where("next IS NOT NULL")
    expected = expected.select("is_powerball", F.col("next").alias("as_of_month"), "side", "number")
    not_first = months.where("before IS NOT NULL").select("is_powerball", "as_of_month")
    entered = now.join(not_first, ["is_powerball", "as_of_month"]).join(expected, place, "left_anti")
    left = expected.join(now, place, "left_anti").join(scores, ["is_powerball", "as_of_month", "number"])
    changes = entered.withColumn("change", F.lit("entered")).unionByName(left.withColumn("change", F.lit("left")))
    return changes.select(*place, "change", "score")
