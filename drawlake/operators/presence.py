"""Which numbers each draw holds, and what follows from it: streaks, absences and correlations.

A draw is a distinct timestamp and holds a number when any of its rows does, so repeated
rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drawlake.operators.clean import explode_numbers, filter_numbers
from drawlake.operators.ordering import in_ranges, running_sums
from drawlake.plans.guards import reliable_checkpoint
from drawlake.rules import DEFAULT_RULES, Rules


def number_streaks(draws: DataFrame) -> DataFrame:
    """For every number of each pool: its longest run of draws, its longest absence, and the draws since it last came up.

    Draws are numbered across tasks.  Runs are found within ranges of draws; of each range only
    the first and the last run of a number can go on in another, so two rows for each range
    and number meet to join them.
    """
    dates = in_ranges(draws.select("draw_date").distinct(), "draw_date")
    placed = reliable_checkpoint(running_sums(dates, ["draw_date"], {"place": F.lit(1)}))
    number = ["is_powerball", "number"]
    held = explode_numbers(draws).select("draw_date", *number).distinct().join(placed, "draw_date")

    in_range = Window.partitionBy("range_no", *number)
    numbered = held.withColumn("run", F.col("place") - F.row_number().over(in_range.orderBy("place")))
    runs = numbered.groupBy("range_no", *number, "run").agg(
        F.min("place").alias("start"), F.max("place").alias("end"), F.max("draw_date").alias("last_draw_date")
    )
    gap = F.col("start") - F.lag("end").over(in_range.orderBy("start")) - 1
    span = F.struct("start", "end")
    parts = reliable_checkpoint(
        runs.withColumn("gap", gap).groupBy("range_no", *number).agg(
            F.min(span).alias("first_run"),
            F.max(span).alias("last_run"),
            F.max(F.col("end") - F.col("start") + 1).alias("streak"),
            F.max("gap").alias("gap"),
            F.max("last_draw_date").alias("last_draw_date"),
        )
    )

    across = Window.partitionBy(*number).orderBy("start")
    edges = parts.select("range_no", *number, F.explode(F.array_distinct(F.array("first_run", "last_run"))).alias("run"))
    edges = edges.select("range_no", *number, "run.*").withColumns(
        {"before": F.lag("end").over(across), "range_before": F.lag("range_no").over(across)}
    )
    # Between the first and the last run of one range there may be others, whose gaps are known already.
    edges = edges.withColumn("gap", F.when(F.col("range_before") != F.col("range_no"), F.col("start") - F.col("before") - 1))
    begins = F.when(F.col("before") + 1 == F.col("start"), 0).otherwise(1)
    joined = edges.withColumn("run", F.sum(begins).over(across)).groupBy(*number, "run").agg(
        (F.max("end") - F.min("start") + 1).alias("streak"),
        F.max("gap").alias("gap"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    found = joined.unionByName(parts.select(*number, "streak", "gap", "last_draw_date"), allowMissingColumns=True)
    all_draws = placed.agg(F.max("place").alias("draws"))
    found = found.groupBy(*number).agg(
        F.max("streak").alias("longest_streak"), F.max("gap").alias("gap"), F.min("start").alias("start"),
        F.max("end").alias("end"), F.max("last_draw_date").alias("last_draw_date"),
    )
    current = F.col("draws") - F.col("end")
    # One row holds the number of draws.
    return found.crossJoin(F.broadcast(all_draws)).select(
        *number,
        "longest_streak",
        F.greatest(F.lit(0).cast("long"), "gap", F.col("start") - 1, current).alias("longest_gap"),
        current.alias("current_gap"),
        "last_draw_date",
    )


def number_correlation(draws: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How often two white numbers come up together, and the correlation of their presence over all draws.

    All pairs of the pool have a row, and so has any other pair that a draw holds.  A draw's
    pairs come from its own set of numbers: ten, or a few more where draws share a timestamp.
    """
    whites = filter_numbers(explode_numbers(draws), "white")
    sets = reliable_checkpoint(whites.groupBy("draw_date").agg(F.sort_array(F.collect_set("number")).alias("numbers")))
    pair = F.transform("numbers", lambda a: F.transform(F.filter("numbers", lambda b: b > a), lambda b: F.struct(a.alias("number_a"), b.alias("number_b"))))
    together = sets.select(F.inline(F.flatten(pair))).groupBy("number_a", "number_b").agg(F.count("*").alias("draws_together"))
    single = sets.select(F.explode("numbers").alias("number")).groupBy("number").agg(F.count("*").alias("draws"))
    of_a, of_b = (single.select(F.col("number").alias(f"number_{x}"), F.col("draws").alias(x)) for x in "ab")

    # The pool's pairs follow from the rules.
    pool = draws.sparkSession.range(1, rules.white_pool + 1).select(F.col("id").cast("int").alias("number_a"))
    rest = F.sequence(F.col("number_a") + 1, F.lit(rules.white_pool))
    grid = pool.where(F.col("number_a") < rules.white_pool).select("number_a", F.explode(rest).alias("number_b"))
    joined = grid.join(together, ["number_a", "number_b"], "full").join(of_a, "number_a", "left").join(of_b, "number_b", "left")
    joined = joined.crossJoin(F.broadcast(sets.agg(F.count("*").alias("all"))))  # one row
    all_draws, n, a, b = (F.coalesce(x, F.lit(0)).cast("double") for x in ("all", "draws_together", "a", "b"))
    root = F.sqrt(a * (all_draws - a) * b * (all_draws - b))
    return joined.select(
        "number_a",
        "number_b",
        F.coalesce("draws_together", F.lit(0)).cast("long").alias("draws_together"),
        F.when(root > 0, (all_draws * n - a * b) / root).alias("correlation"),
    )
