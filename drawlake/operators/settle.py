"""Settling tickets: each one against the first draw after it was entered.

Finding that draw is an as-of join.  Tickets and draw timestamps are sorted together in
ranges, where the next draw is the last one seen when reading backwards; the end of a range
looks at the first draw of the ranges after it.  Nothing is compared with all draws, and a
moment at which very many tickets were entered is spread over several ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drawlake.functions.parsing import utc_time
from drawlake.functions.subsets import subset_keys
from drawlake.operators.ordering import in_ranges
from drawlake.operators.skew import lookup_join
from drawlake.plans.guards import reliable_checkpoint
from drawlake.rules import DEFAULT_RULES, NO_PB_LABEL, PB_LABEL, Rules

# A timestamp with more different draws than this is matched by shared subsets instead of draw by draw.
FEW_DRAWS = 16


def with_next_draw(tickets: DataFrame, draws: DataFrame) -> DataFrame:
    """``tickets`` with ``draw_date``: the earliest one strictly after ``entered_at``, NULL if there is none yet."""
    times = draws.select(F.col("draw_date").alias("at")).distinct().withColumn("draw_date", F.col("at"))
    events = tickets.withColumn("at", utc_time(F.col("entered_at"))).unionByName(times, allowMissingColumns=True)
    # At one moment the draw comes first, so that a ticket entered then plays in a later one.
    events = events.withColumn("is_ticket", F.col("draw_date").isNull())
    ranged = in_ranges(events, "at", "is_ticket", "ticket_id")
    backwards = Window.partitionBy("range_no").orderBy(F.desc("at"), F.desc("is_ticket"))
    seen = F.last("draw_date", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    # One row for each range.
    firsts = ranged.groupBy("range_no").agg(F.min("draw_date").alias("first_draw"))
    after = Window.orderBy("range_no").rowsBetween(1, Window.unboundedFollowing)
    later = firsts.select("range_no", F.min("first_draw").over(after).alias("later_draw"))
    found = ranged.withColumn("seen", seen).where("is_ticket").join(F.broadcast(later), "range_no")
    next_draw = F.when(F.col("at").isNotNull(), F.coalesce("seen", "later_draw"))
    return found.select(*tickets.columns, next_draw.alias("draw_date"))


def _drawn(rules: Rules) -> Column:
    """The whites of a draw that a ticket can hold, as a sorted set."""
    return F.array_sort(F.array_distinct(F.filter("white", lambda x: x.between(1, rules.white_pool))))


def best_on_date(tickets: DataFrame, draws: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each ticket's best pattern over all draw rows of its ``draw_date``.

    ``tickets`` has ticket_id, white_sorted, pb and draw_date.  More whites are better, then the bonus.
    """
    rows = reliable_checkpoint(draws.select("draw_date", _drawn(rules).alias("drawn"), F.col("pb").alias("bonus")).distinct())
    crowded = rows.groupBy("draw_date").count().where(F.col("count") > FEW_DRAWS).select("draw_date")
    crowded = reliable_checkpoint(crowded)

    few = rows.join(crowded, "draw_date", "left_anti").groupBy("draw_date")
    few = few.agg(F.collect_list(F.struct("drawn", "bonus")).alias("draws"))
    playing = tickets.groupBy("draw_date").agg(F.count("*").alias("tickets"))
    together = lookup_join(tickets, few, ["draw_date"], playing, "tickets", ["ticket_id"])
    pattern = F.transform(
        "draws",
        lambda d: F.struct(
            F.size(F.array_intersect("white_sorted", d["drawn"])).alias("whites"), (d["bonus"] == F.col("pb")).alias("hit")
        ),
    )
    best = together.select("ticket_id", "draw_date", F.array_max(pattern).alias("best"))
    if not crowded.isEmpty():
        best = best.unionByName(_best_by_subsets(tickets.join(crowded, "draw_date", "left_semi"), rows.join(crowded, "draw_date"), rules))
    return best.select(
        "ticket_id",
        "draw_date",
        F.col("best.whites").cast("int").alias("white_matches"),
        F.when(F.col("best.hit"), F.lit(PB_LABEL)).otherwise(F.lit(NO_PB_LABEL)).alias("pb_match"),
    )


def _best_by_subsets(tickets: DataFrame, rows: DataFrame, rules: Rules) -> DataFrame:
    """The same for crowded timestamps: the largest set of whites that the ticket shares with one of the draws.

    A ticket and a draw have 32 sets each, so the work grows with both and not with their product.
    """
    base, picks = rules.white_pool + 1, rules.picks
    bonus = F.when(F.col("bonus").between(1, rules.bonus_pool), F.col("bonus"))
    held = rows.select("draw_date", F.explode(subset_keys(F.col("drawn"), base, picks)).alias("key"), bonus.alias("bonus"))
    held = held.groupBy("draw_date", "key").agg(F.collect_set("bonus").alias("bonuses"))
    own = tickets.select("ticket_id", "draw_date", "pb", F.explode(subset_keys(F.col("white_sorted"), base, picks)).alias("key"))
    size = sum((F.col("key") >= base**s).cast("int") for s in range(picks))
    best = F.max(F.struct(size.alias("whites"), F.array_contains("bonuses", F.col("pb")).alias("hit")))
    return own.join(held, ["draw_date", "key"]).groupBy("ticket_id", "draw_date").agg(best.alias("best"))


def settle_tickets(valid: DataFrame, draws: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row for each valid ticket: the draw it plays in and its best pattern there; all NULL while it is open.

    ``valid`` has ticket_id, entered_at, white_sorted and pb, one row for each ticket.
    """
    entered = reliable_checkpoint(with_next_draw(valid, draws).drop("entered_at"))
    settled = best_on_date(entered.where("draw_date IS NOT NULL"), draws, rules)
    still_open = entered.where("draw_date IS NULL").select("ticket_id", "draw_date")
    return settled.unionByName(still_open, allowMissingColumns=True)
