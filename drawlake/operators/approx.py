"""Approximate versions of the costlier counts, with stated error bounds.

* Distinct counts use sketches that merge map-side, so no exact distinct set is
  ever shuffled: HyperLogLog++ for one large count, theta sketches for the many
  small ones, which they count exactly.
* Heavy-hitter picks use per-partition exact counts that drop every pick
  below a share ``delta`` of its partition before the shuffle, so at most
  ``1 / delta`` picks per partition move and each estimate undercounts by at
  most ``delta`` of all tickets.
* The best-match distribution weighs distinct picks by landed rows, repeats included.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drawlake.operators.backtest import best_patterns, distribution_from_best, draw_window, pick_table
from drawlake.functions.subsets import subset_key
from drawlake.operators.clean import pool_filter
from drawlake.operators.tickets import failed_rule, valid_tickets
from drawlake.plans.guards import reliable_checkpoint
from drawlake.rules import DEFAULT_RULES, Rules

# Relative standard deviation asked of the distinct-count sketch of all picks.
DISTINCT_RSD = 0.005
# Grouped counts use theta sketches of up to 2**14 hashes: exact up to that many
# distinct values, and with a standard error of 0.8% beyond.
GROUP_SKETCH_BITS = 14


def _distinct_draws() -> Column:
    # Hashed first: the sketch takes numbers, and repeated rows have equal hashes.
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.xxhash64("draw_date"), GROUP_SKETCH_BITS))


def approx_distinct_draws_per_month(balls: DataFrame, pool: str = "white") -> DataFrame:
    """Estimated distinct draw timestamps per month."""
    months = balls.filter(pool_filter(pool)).groupBy("year_month")
    return months.agg(_distinct_draws().cast("double").alias("draws_estimate"))


def approx_win_percentage(balls: DataFrame) -> DataFrame:
    """Estimated monthly hit rate of every drawn number of both pools."""
    hits = balls.groupBy("is_powerball", "year_month", "number").agg(_distinct_draws().alias("hits"))
    totals = balls.groupBy("is_powerball", "year_month").agg(_distinct_draws().alias("draws"))
    return hits.join(totals, ["is_powerball", "year_month"]).select(
        "is_powerball",
        "year_month",
        "number",
        (F.lit(100.0) * F.col("hits") / F.col("draws")).alias("win_pct_estimate"),
    )


def approx_distinct_picks(tickets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimated number of distinct picks among the valid tickets.

    A repeated landing holds the same pick, so no ticket de-duplication (and
    no shuffle of tickets) is needed: each task sketches its rows.
    """
    pick = F.xxhash64(F.array_sort("white"), F.col("pb"))
    return (
        tickets.filter(failed_rule(rules).isNull())
        .agg(F.approx_count_distinct(pick, DISTINCT_RSD).cast("double").alias("distinct_picks_estimate"))
    )


def _local_heavy_hitters(delta: float):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            counts = counts.add(batch["key"].value_counts(), fill_value=0)
        kept = counts[counts > delta * rows]
        out = pd.DataFrame({"key": kept.index.astype("int64"), "tickets": kept.values.astype("int64")})
        # The partition's ticket count travels as a row without a key.
        total = pd.DataFrame({"key": pd.array([None], dtype="Int64"), "tickets": [rows]})
        yield pd.concat([out, total], ignore_index=True)

    return summarise


def approx_popular_picks(tickets: DataFrame, share: float = 0.01, delta: float = 0.0005,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Picks held by at least ``share`` of the valid tickets, with estimated counts.

    Each partition counts its picks exactly (vectorised, on an integer pick
    key) and keeps only those above ``delta`` of its rows, so an estimate is
    at most ``delta`` of all valid tickets below the exact count and never
    above it; picks are reported when the estimate reaches ``share``.
    """
    base, bonus_base = rules.white_pool + 1, rules.bonus_pool + 1
    key = subset_key(F.col("white_sorted"), base, rules.picks) * F.lit(bonus_base) + F.col("pb")
    valid = valid_tickets(tickets, rules).select(key.alias("key"))
    local = valid.mapInPandas(_local_heavy_hitters(delta), "key long, tickets long")
    merged = local.groupBy("key").agg(F.sum("tickets").alias("tickets"))
    # Exactly one group has no key: the sum of the partition ticket counts.
    total = F.sum(F.when(F.col("key").isNull(), F.col("tickets"))).over(Window.partitionBy())
    heavy = merged.select("key", "tickets", total.alias("valid")).filter(
        F.col("key").isNotNull() & (F.col("tickets") >= F.lit(share) * F.col("valid"))
    )
    whites = F.col("key") / F.lit(bonus_base)
    digits = [
        F.pmod(F.floor(whites / F.lit(base ** (rules.picks - 1 - i))), F.lit(base)).cast("int")
        for i in range(rules.picks)
    ]
    return heavy.select(
        F.array(*digits).alias("white_sorted"),
        F.pmod(F.col("key"), F.lit(bonus_base)).cast("int").alias("pb"),
        F.col("tickets").cast("double").alias("tickets_estimate"),
    )


def approx_best_match_distribution(tickets: DataFrame, draws: DataFrame, n: int | None = 365,
                                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The best-match distribution from landed rows: each distinct pick is scored once.

    A pick weighs as many tickets as landed rows hold it.  Repeated landings are
    not removed, which saves the shuffle of all tickets; they are few and spread
    over all patterns, so the shares hardly move.
    """
    sound = tickets.filter(failed_rule(rules).isNull()).select(F.array_sort("white").alias("white_sorted"), "pb")
    picks = reliable_checkpoint(pick_table(sound, rules))
    best = best_patterns(picks, draw_window(draws, n), rules)
    return distribution_from_best(best).select(
        "white_matches", "pb_match", F.col("pct").alias("pct_estimate")
    )
