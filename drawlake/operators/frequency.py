"""Monthly frequencies, hit rates, all-time counts and top/bottom numbers.

Counts are of ball rows (a repeated draw row counts again); hit rates count
distinct draw timestamps on both sides.  ``weight`` names the column of a table
that holds counts of ball rows instead of the rows.  Every aggregation is partial + final,
so a month or a number holding a large share of the rows is combined
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drawlake.operators.clean import ball_rows, pool_filter
from drawlake.plans.guards import bounded_values

# Most columns of the wide frequency matrix; the heat map's cells have no such limit.
MAX_MATRIX_COLUMNS = 10_000


def monthly_number_counts(balls: DataFrame, pool: str = "white", weight: str | None = None) -> DataFrame:
    """Ball rows per month and number of one pool."""
    return (
        balls.filter(pool_filter(pool))
        .groupBy("year_month", "number")
        .agg(ball_rows(weight).alias("count"))
    )


def frequency_heatmap(balls: DataFrame, pool: str = "white", numbers: list[int] | None = None,
                      weight: str | None = None) -> DataFrame:
    """The month x number frequency matrix of one pool, as zero-filled cells.

    The number axis is every number of the pool (or the given list).  The cells,
    each month with each number, are the result itself, so their product is
    formed from the two distinct axes and nothing passes through the driver.
    """
    pool_balls = balls.filter(pool_filter(pool))
    axis = pool_balls.select("number").distinct()
    if numbers is not None:
        axis = balls.sparkSession.createDataFrame([(int(n),) for n in sorted(set(numbers))], "number int")
    cells = pool_balls.select("year_month").distinct().crossJoin(axis)
    counts = monthly_number_counts(pool_balls, "both", weight)
    return cells.join(counts, ["year_month", "number"], "left").select(
        "year_month", "number", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def frequency_matrix(balls: DataFrame, pool: str = "white", numbers: list[int] | None = None,
                     weight: str | None = None) -> DataFrame:
    """The heat map in wide form: one row per month, one column per number, ascending."""
    pool_balls = balls.filter(pool_filter(pool))
    if numbers is None:
        numbers = bounded_values(pool_balls.select("number").distinct(), "number", MAX_MATRIX_COLUMNS)
    wide = pool_balls.groupBy("year_month").pivot("number", sorted(int(n) for n in numbers)).agg(ball_rows(weight))
    return wide.fillna(0).orderBy("year_month")


def monthly_draw_totals(balls: DataFrame, pool: str = "white") -> DataFrame:
    """Distinct draw timestamps per month: the denominator of hit rates."""
    return (
        balls.filter(pool_filter(pool))
        .groupBy("year_month")
        .agg(F.count_distinct("draw_date").alias("draws"))
    )


def _hits_and_draws(balls: DataFrame) -> DataFrame:
    """Per pool, month and number: distinct draws holding it, and the month's distinct draws."""
    # One row per (pool, month, draw, number) first; the map-side combine of
    # this distinct removes repeated rows before they are shuffled.
    per_draw = balls.select("is_powerball", "year_month", "draw_date", "number").distinct()
    hits = per_draw.groupBy("is_powerball", "year_month", "number").agg(F.count(F.lit(1)).alias("hits"))
    totals = (
        balls.groupBy("is_powerball", "year_month")
        .agg(F.count_distinct("draw_date").alias("draws"))
    )
    # totals has one row per pool and month: a small dimension joined by key.
    return hits.join(totals, ["is_powerball", "year_month"])


def win_percentage_all_numbers(balls: DataFrame) -> DataFrame:
    """Monthly hit rate of every drawn number of both pools, with hits and draws."""
    return _hits_and_draws(balls).select(
        "is_powerball",
        "year_month",
        "number",
        "hits",
        "draws",
        (F.lit(100.0) * F.col("hits") / F.col("draws")).alias("win_pct"),
    )


def win_percentage(balls: DataFrame, numbers: list[int], pool: str = "white") -> DataFrame:
    """Monthly hit rate of chosen numbers: distinct draws holding it over the month's distinct draws.

    The denominator is taken over the whole pool before the number filter;
    months where a number never occurs have no row.
    """
    pool_balls = balls.filter(pool_filter(pool))
    totals = monthly_draw_totals(pool_balls, "both")
    hits = (
        pool_balls.filter(F.col("number").isin([int(n) for n in numbers]))
        .groupBy("year_month", "number")
        .agg(F.count_distinct("draw_date").alias("hits"))
    )
    return hits.join(totals, "year_month").select(
        "year_month", "number", (F.lit(100.0) * F.col("hits") / F.col("draws")).alias("win_pct")
    )


def number_frequency(balls: DataFrame, weight: str | None = None) -> DataFrame:
    """All-time ball rows per pool and number."""
    return balls.groupBy("is_powerball", "number").agg(ball_rows(weight).alias("count"))


def top_bottom_numbers(balls: DataFrame, k_white: int = 5, k_bonus: int = 1,
                       weight: str | None = None) -> DataFrame:
    """The k most and k least frequent numbers of each pool.

    Both sides use one order, count descending then number ascending; the
    bottom side is the tail of that order, so the rarest number is last.
    The windows run over the per-number counts, one small partition per pool.
    """
    freq = number_frequency(balls, weight)
    desc_order = Window.partitionBy("is_powerball").orderBy(F.desc("count"), F.asc("number"))
    asc_order = Window.partitionBy("is_powerball").orderBy(F.asc("count"), F.desc("number"))
    k = F.when(F.col("is_powerball"), F.lit(k_bonus)).otherwise(F.lit(k_white))
    ranked = freq.select(
        "is_powerball",
        "number",
        "count",
        F.row_number().over(desc_order).alias("from_top"),
        F.row_number().over(asc_order).alias("from_bottom"),
        F.count(F.lit(1)).over(Window.partitionBy("is_powerball")).alias("observed"),
    ).withColumn("k", k)
    top = ranked.filter(F.col("from_top") <= F.col("k")).select(
        "is_powerball", F.lit("top").alias("side"), F.col("from_top").alias("position"), "number", "count"
    )
    bottom = ranked.filter(F.col("from_bottom") <= F.col("k")).select(
        "is_powerball",
        F.lit("bottom").alias("side"),
        (F.least(F.col("k"), F.col("observed")) - F.col("from_bottom") + 1).cast("int").alias("position"),
        "number",
        "count",
    )
    return top.unionByName(bottom)


def top_bottom_trends(balls: DataFrame, k_white: int = 5, k_bonus: int = 1,
                      weight: str | None = None) -> DataFrame:
    """Monthly hit rates of each pool's top and bottom numbers, labelled by side."""
    chosen = top_bottom_numbers(balls, k_white, k_bonus, weight).select("is_powerball", "side", "number")
    rates = win_percentage_all_numbers(balls).select("is_powerball", "year_month", "number", "win_pct")
    # chosen holds at most 2 * (k_white + k_bonus) rows.
    return rates.join(F.broadcast(chosen), ["is_powerball", "number"]).select(
        "is_powerball", "side", "year_month", "number", "win_pct"
    )


def recent_draws(balls: DataFrame, n: int = 100, pool: str = "white") -> DataFrame:
    """The ``n`` latest distinct draw timestamps, rank 1 the newest.

    The top-n runs per partition before the merge, so at most ``n`` rows per
    partition move; the numbering window sees at most ``n`` rows.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    latest = balls.filter(pool_filter(pool)).select("draw_date").distinct().orderBy(F.desc("draw_date")).limit(n)
    return latest.select(
        F.row_number().over(Window.orderBy(F.desc("draw_date"))).cast("int").alias("rank"), "draw_date"
    )


def recent_number_counts(balls: DataFrame, n: int = 100, pool: str = "white") -> DataFrame:
    """Ball rows of each number within the ``n`` latest draws; 0 for numbers seen only earlier."""
    pool_balls = balls.filter(pool_filter(pool))
    recent = recent_draws(pool_balls, n, "both").select("draw_date")
    # The recent set has at most n rows, so broadcasting it is bounded.
    flagged = pool_balls.join(F.broadcast(recent.withColumn("_recent", F.lit(1))), "draw_date", "left")
    return flagged.groupBy("number").agg(F.count("_recent").alias("recent_count"))
