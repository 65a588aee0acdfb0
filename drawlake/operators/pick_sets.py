"""White numbers that players choose together."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.functions.subsets import subset_keys
from drawlake.operators.tickets import pick_counts, valid_tickets
from drawlake.plans.guards import reliable_checkpoint
from drawlake.rules import DEFAULT_RULES, Rules


def frequent_pick_sets(tickets: DataFrame, one_in: int = 200, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every set of two or more whites that at least one in ``one_in`` valid tickets holds.

    Tickets are first reduced to their different picks.  A pick of five has 26 such sets, written as
    integer keys and counted with map-side combination, so popular sets crowd no task.
    ``times_chance`` compares a set's share with that among random picks.
    """
    base, picks = rules.white_pool + 1, rules.picks
    counted = reliable_checkpoint(pick_counts(valid_tickets(tickets, rules)).groupBy("white_sorted").agg(F.sum("tickets").alias("tickets")))
    keys = counted.select("tickets", F.explode(subset_keys(F.col("white_sorted"), base, picks)).alias("key"))
    sets = keys.where(F.col("key") >= base).groupBy("key").agg(F.sum("tickets").alias("tickets"))
    # One row holds the number of valid tickets.
    sets = sets.crossJoin(F.broadcast(counted.agg(F.sum("tickets").alias("all")))).where(F.col("tickets") * one_in >= F.col("all"))
    digits = [(F.floor(F.col("key") / F.lit(base**i)) % base).cast("int") for i in reversed(range(picks))]
    whites = F.filter(F.array(*digits), lambda x: x > 0)
    chance = F.element_at(
        F.array(*[F.lit(math.comb(picks, s) / math.comb(rules.white_pool, s)) for s in range(1, picks + 1)]), F.size("whites")
    )
    share = F.col("tickets") / F.col("all")
    return sets.withColumn("whites", whites).select(
        "whites", "tickets", (F.lit(100.0) * F.col("tickets") / F.col("all")).alias("share_pct"), (share / chance).alias("times_chance")
    )
