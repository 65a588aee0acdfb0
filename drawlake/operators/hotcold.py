"""Hot/cold trend scores: each number's rate in the latest W draws against its
all-time rate, as a z-score.

With D distinct draw timestamps in the pool and window W, the recent set is the
W latest distinct timestamps.  For each number occurring in the pool:
``base_rate = total / D`` (recent draws included), ``recent_rate = recent / W``,
``p = clip(base_rate, 1e-9, 1 - 1e-9)``,
``z_score = (recent_rate - base_rate) / sqrt(p (1 - p) / W)`` and
``score = clip(z_score, -6, 6)``.  Numerators count ball rows and denominators
distinct timestamps, so repeated rows can push a rate above 1.  A pool with
fewer than W distinct timestamps has no scores.

Every variant below reduces the ball rows to per-number (and per-timestamp)
counts first; the recent set is bounded by W and is the only broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType
from pyspark.sql.window import Window

from drawlake.operators.clean import ball_rows, pool_filter
from drawlake.operators.frequency import recent_draws
from drawlake.plans.guards import scalar

SCORE_CLIP = 6.0
RATE_FLOOR = 1e-9
DASHBOARD_WINDOWS = list(range(20, 401, 10))

SCORE_COLUMNS = ["number", "recent_rate", "base_rate", "z_score", "score"]
_SCORE_FIELDS = [
    StructField("number", IntegerType()),
    StructField("recent_rate", DoubleType()),
    StructField("base_rate", DoubleType()),
    StructField("z_score", DoubleType()),
    StructField("score", DoubleType()),
]


def score_columns(total: Column, recent: Column, draws: Column, window: Column) -> list[Column]:
    """recent_rate, base_rate, z_score and clipped score from counts."""
    base = total.cast("double") / draws
    rate = recent.cast("double") / window
    p = F.least(F.greatest(base, F.lit(RATE_FLOOR)), F.lit(1 - RATE_FLOOR))
    z = (rate - base) / F.sqrt(p * (F.lit(1.0) - p) / window)
    score = F.least(F.greatest(F.coalesce(z, F.lit(0.0)), F.lit(-SCORE_CLIP)), F.lit(SCORE_CLIP))
    return [rate.alias("recent_rate"), base.alias("base_rate"), z.alias("z_score"), score.alias("score")]


def _check_window(w: int) -> None:
    if w < 1:
        raise ValueError("the hot/cold window must be at least 1 draw")


def hot_cold_window_sweep(
    balls: DataFrame, windows: Iterable[int] = DASHBOARD_WINDOWS, pool: str = "white", weight: str | None = None
) -> DataFrame:
    """Hot/cold scores of one pool for several windows at once, tagged with ``window``.

    One pass serves every window: the largest window's recent set is ranked
    once, ball rows are counted per (number, rank), and each window sums the
    ranks it covers.  Windows larger than the distinct timestamp count give no
    rows.
    """
    windows = sorted({int(w) for w in windows})
    for w in windows:
        _check_window(w)
    schema = StructType([StructField("window", IntegerType())] + _SCORE_FIELDS)
    n_rows = ball_rows(weight)
    pool_balls = balls.filter(pool_filter(pool)).select("draw_date", "number", *([weight] if weight else []))
    spark = balls.sparkSession
    distinct_draws = scalar(pool_balls.agg(F.count_distinct("draw_date").alias("d")), "d") or 0
    windows = [w for w in windows if w <= distinct_draws]
    if not windows:
        return spark.createDataFrame([], schema)

    ranked = recent_draws(pool_balls, max(windows), "both")
    # ranked holds at most max(windows) rows.
    per_rank = (
        pool_balls.join(F.broadcast(ranked), "draw_date")
        .groupBy("number", "rank")
        .agg(n_rows.alias("n"))
    )
    window_list = F.array(*[F.lit(w) for w in windows])
    recent = (
        per_rank.select("number", "n", F.explode(F.filter(window_list, lambda w: w >= F.col("rank"))).alias("window"))
        .groupBy("number", "window")
        .agg(F.sum("n").alias("recent"))
    )
    totals = pool_balls.groupBy("number").agg(n_rows.alias("total"))
    grid = totals.select("number", "total", F.explode(window_list).alias("window"))
    joined = grid.join(recent, ["number", "window"], "left")
    return joined.select(
        F.col("window").cast("int").alias("window"),
        "number",
        *score_columns(
            F.col("total"),
            F.coalesce(F.col("recent"), F.lit(0)),
            F.lit(float(distinct_draws)),
            F.col("window").cast("double"),
        ),
    )


def hot_cold_scores(balls: DataFrame, pool: str = "white", window: int = 100, weight: str | None = None) -> DataFrame:
    """Hot/cold scores of one pool and window, hottest first (ties by number)."""
    _check_window(window)
    return (
        hot_cold_window_sweep(balls, [window], pool, weight)
        .select(*SCORE_COLUMNS)
        .orderBy(F.desc("score"), F.asc("number"))
    )


def hot_cold_both_pools_sweep(balls: DataFrame, windows: Iterable[int] = DASHBOARD_WINDOWS,
                              weight: str | None = None) -> DataFrame:
    """Scores of the white and the bonus pool for several windows, each pool on its own."""
    white, bonus = (
        hot_cold_window_sweep(balls, windows, pool, weight).select(F.lit(flag).alias("is_powerball"), "window", *SCORE_COLUMNS)
        for pool, flag in (("white", False), ("bonus", True))
    )
    return white.unionByName(bonus)


def hot_cold_both_pools(balls: DataFrame, window: int = 100, weight: str | None = None) -> DataFrame:
    """Scores of the white and the bonus pool in one run, each pool on its own."""
    return hot_cold_both_pools_sweep(balls, [window], weight).drop("window")


def hottest_coldest(scores: DataFrame, k: int = 10) -> DataFrame:
    """The k highest scores (side 'hot') and the k lowest (side 'cold'), rank 1 the most extreme."""
    hot = scores.orderBy(F.desc("score"), F.asc("number")).limit(k)
    cold = scores.orderBy(F.asc("score"), F.desc("number")).limit(k)
    hot_rank = F.row_number().over(Window.orderBy(F.desc("score"), F.asc("number")))
    cold_rank = F.row_number().over(Window.orderBy(F.asc("score"), F.desc("number")))
    # Each numbering window sees at most k rows.
    return hot.select(F.lit("hot").alias("side"), hot_rank.cast("int").alias("rank"), "number", "score").unionByName(
        cold.select(F.lit("cold").alias("side"), cold_rank.cast("int").alias("rank"), "number", "score")
    )


def strongest_signals(scores: DataFrame, n: int = 60) -> DataFrame:
    """The n numbers with the largest absolute clipped score, rank 1 the strongest."""
    order = [F.desc(F.abs(F.col("score"))), F.asc("number")]
    top = scores.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *SCORE_COLUMNS)


def walk_forward_hot_cold(balls: DataFrame, window: int = 100, pool: str = "white",
                          weight: str | None = None) -> DataFrame:
    """Scores as they stood at the end of each month, from the draws up to that month.

    Let C(M) be the distinct timestamps up to month M (a running sum over the
    months, since a timestamp lies in exactly one month).  The recent set of M
    is the timestamps with global index in (C(M) - W, C(M)].  Only each month's
    W newest timestamps can ever be recent, so just those are indexed; they
    are matched to months by an equi-join on index buckets of width W (a month
    touches at most two buckets, a bucket holds at most W timestamps).  Totals
    are running sums of monthly counts per number.
    """
    _check_window(window)
    w = window
    pool_balls = balls.filter(pool_filter(pool)).select("draw_date", "year_month", "number", *([weight] if weight else []))

    # One row per month: a dimension bounded by the calendar, numbered in order.
    months = pool_balls.groupBy("year_month").agg(F.count_distinct("draw_date").alias("cnt"))
    months = months.select(
        "year_month",
        F.sum("cnt").over(Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
    )

    # Each month's W newest distinct timestamps (a per-month top-W, which Spark
    # limits map-side), with their global index.
    newest_first = Window.partitionBy("year_month").orderBy(F.desc("draw_date"))
    candidates = (
        pool_balls.select("year_month", "draw_date")
        .distinct()
        .withColumn("r", F.row_number().over(newest_first))
        .filter(F.col("r") <= w)
        .join(months, "year_month")
        .select("draw_date", (F.col("cum") - F.col("r") + 1).alias("idx"))
        .withColumn("bucket", F.floor((F.col("idx") - 1) / w))
    )
    month_buckets = months.select(
        F.col("year_month").alias("as_of_month"),
        "cum",
        F.explode(F.array_distinct(F.array(F.floor((F.col("cum") - w) / w), F.floor((F.col("cum") - 1) / w)))).alias(
            "bucket"
        ),
    )
    recent_pairs = (
        candidates.join(month_buckets, "bucket")
        .filter((F.col("idx") > F.col("cum") - w) & (F.col("idx") <= F.col("cum")))
        .select("draw_date", "as_of_month")
    )
    per_ts = pool_balls.groupBy("draw_date", "number").agg(ball_rows(weight).alias("n"))
    recent = per_ts.join(recent_pairs, "draw_date").groupBy("as_of_month", "number").agg(F.sum("n").alias("recent"))

    # Running totals on the month x number grid, from each number's first month.
    monthly = pool_balls.groupBy("year_month", "number").agg(ball_rows(weight).alias("n"))
    first_seen = monthly.groupBy("number").agg(F.min("year_month").alias("first_month"))
    grid = months.select(F.col("year_month").alias("as_of_month"), F.col("cum").alias("draws")).join(
        first_seen, F.col("as_of_month") >= F.col("first_month")
    )
    running = grid.join(monthly.withColumnRenamed("year_month", "as_of_month"), ["number", "as_of_month"], "left").select(
        "number",
        "as_of_month",
        "draws",
        F.sum(F.coalesce(F.col("n"), F.lit(0)))
        .over(Window.partitionBy("number").orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, 0))
        .alias("total"),
    )
    scored = running.filter(F.col("draws") >= w).join(recent, ["as_of_month", "number"], "left")
    return scored.select(
        "as_of_month",
        "number",
        *score_columns(
            F.col("total"), F.coalesce(F.col("recent"), F.lit(0)), F.col("draws").cast("double"), F.lit(float(w))
        ),
    )
