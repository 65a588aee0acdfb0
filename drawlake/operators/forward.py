"""Whether hot and cold numbers predict anything about the month after."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drawlake.operators.frequency import win_percentage_all_numbers
from drawlake.operators.shifts import monthly_extremes, monthly_scores
from drawlake.plans.guards import reliable_checkpoint
from drawlake.rules import DEFAULT_RULES, Rules


def hot_cold_forward_test(balls: DataFrame, window: int = 100, k: int = 10, weight: str | None = None,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How often each month's hottest and coldest numbers came up in the pool's next month, beside pure chance.

    A draw that holds a number counts once, however often its rows repeat.
    """
    sides = reliable_checkpoint(monthly_extremes(monthly_scores(balls, window, weight), k))
    rates = reliable_checkpoint(win_percentage_all_numbers(balls))
    # One row for each pool and month.
    months = rates.groupBy("is_powerball", F.col("year_month").alias("as_of_month")).agg(F.first("draws").alias("draws"))
    following = Window.partitionBy("is_powerball").orderBy("as_of_month")
    months = months.select(
        "is_powerball",
        "as_of_month",
        F.lead("as_of_month").over(following).alias("test_month"),
        F.lead("draws").over(following).alias("draws"),
    ).where("test_month IS NOT NULL")
    hits = rates.select("is_powerball", F.col("year_month").alias("test_month"), "number", "hits")
    tested = sides.join(months, ["is_powerball", "as_of_month"]).join(hits, ["is_powerball", "test_month", "number"], "left")
    counted = tested.groupBy("is_powerball", "as_of_month", "side", "test_month").agg(
        F.count("*").cast("int").alias("numbers"), F.first("draws").alias("draws"), F.coalesce(F.sum("hits"), F.lit(0)).alias("hits")
    )
    chance = F.when(F.col("is_powerball"), F.lit(100.0 / rules.bonus_pool)).otherwise(F.lit(100.0 * rules.picks / rules.white_pool))
    share = F.lit(100.0) * F.col("hits") / (F.col("numbers") * F.col("draws"))
    return counted.select("*", share.alias("hit_pct"), chance.alias("chance_pct"))
