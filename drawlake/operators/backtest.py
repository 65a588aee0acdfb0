"""Scoring tickets against draws by match pattern, without forming the pairs.

A pair (ticket, draw row) has a pattern: how many of the ticket's whites occur
among the draw's whites (as sets) and whether the bonus numbers are equal.
Forming every pair is a product of the two tables.  Instead, for each white
subset S let T(S) be the tickets containing S and N(S) the draw rows
containing S.  Then ``A_s = sum over |S| = s of T(S) N(S)`` counts the pairs
weighted by C(j, s), where j is the pair's white matches, and binomial
inversion recovers the exact count of pairs with exactly j matches:

    E_j = sum_{s >= j} (-1)^(s - j) C(s, j) A_s.

Restricting N(S) to draw rows with the ticket's bonus number gives the same
counts for pairs with a bonus hit.  A k-set has 2^k subsets, so the work is
linear in picks and draw rows: 32 keys each for 5 whites.  The empty subset
occurs everywhere, so every pick meets at least one row of counts.

The best pattern alone needs no counts: its white matches are the size of the
largest subset of the pick that any draw row contains, and the bonus is hit when
such a row has the pick's bonus number.  So a subset keeps only a bit for each
bonus number, which is small enough to broadcast the subsets of up to 4 whites.

Tickets are first reduced to distinct picks with their ticket counts, so a
pick held by many tickets is scored once.  Per-ticket results join the pick
results back with ``lookup_join``, which salts the hot picks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drawlake.functions.subsets import subset_key, subset_keys
from drawlake.operators.skew import BROADCAST_ROWS, lookup_join
from drawlake.operators.tickets import distinct_tickets, failed_rule
from drawlake.plans.guards import fits, reliable_checkpoint
from drawlake.rules import DEFAULT_RULES, NO_PB_LABEL, PB_LABEL, Rules

# Subset sizes whose whole key space stays under this many keys are joined
# by broadcast: their lookup table is bounded by the rules, not the data.
SMALL_SUBSET_KEYS = 200_000
# The same for tables that hold a few bits for each key instead of counts.
SMALL_BIT_KEYS = 1_000_000
BITS = 62

PATTERN_TYPE = "array<struct<white_matches:int,pb_match:string,pairs:bigint>>"


def draw_window(draws: DataFrame, n: int | None) -> DataFrame:
    """Cleaned draw rows whose timestamp is among the ``n`` latest distinct ones.

    ``None`` means the whole history.  The latest-``n`` set is a per-partition
    top-n merged into at most ``n`` rows, so broadcasting it is bounded.
    """
    if n is None:
        return draws
    if n < 1:
        raise ValueError("n must be at least 1")
    latest = draws.select("draw_date").distinct().orderBy(F.desc("draw_date")).limit(n)
    return draws.join(F.broadcast(latest), "draw_date")


def _small_size(rules: Rules, most: int) -> int:
    """The largest subset size whose keys, with those of all smaller sizes, are at most ``most``."""
    size, keys = 0, 1
    while size < rules.picks and keys + math.comb(rules.white_pool, size + 1) <= most:
        size += 1
        keys += math.comb(rules.white_pool, size)
    return size


def _draw_subsets(window: DataFrame, rules: Rules) -> DataFrame:
    """The white subsets (key) of each distinct draw, with its bonus number and number of rows (n)."""
    wset = F.array_sort(F.array_distinct(F.filter("white", lambda x: x.between(1, rules.white_pool))))
    shapes = window.groupBy(wset.alias("wset"), "pb").agg(F.count(F.lit(1)).alias("n"))
    return shapes.select(F.explode(subset_keys(F.col("wset"), rules.white_pool + 1, rules.picks)).alias("key"), "pb", "n")


def draw_subset_counts(window: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per white subset (key): draw rows containing it, in total and by bonus number.

    Only numbers a valid ticket can hold (1..white_pool) enter the subsets.
    ``by_pb`` holds one count for each bonus number 1..bonus_pool, in order.
    """
    keys = _draw_subsets(window, rules)
    with_pb = [F.sum(F.when(F.col("pb") == b, F.col("n")).otherwise(0)) for b in range(1, rules.bonus_pool + 1)]
    return keys.groupBy("key").agg(F.sum("n").alias("total"), F.array(*with_pb).alias("by_pb"))


def _inverted(a: list[Column], j: int, k: int) -> Column:
    expr = F.lit(0).cast("long")
    for s in range(j, k + 1):
        term = F.lit(math.comb(s, j)).cast("long") * a[s]
        expr = expr + term if (s - j) % 2 == 0 else expr - term
    return expr


def pick_key(rules: Rules = DEFAULT_RULES) -> F.Column:
    """A valid pick (sorted whites, bonus) as one integer: whites as base-(n+1) digits, then the bonus."""
    return subset_key(F.col("white_sorted"), rules.white_pool + 1, rules.picks) * F.lit(rules.bonus_pool + 1) + F.col("pb")


def pick_table(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct valid picks keyed by ``pick_key``, with their ticket counts.

    A numeric key groups and joins faster than the whites array; the
    aggregation combines map-side, so a pick held by a large share of all
    tickets never reaches one task as raw rows.
    """
    return valid.groupBy(pick_key(rules).alias("pick_key")).agg(
        F.count(F.lit(1)).alias("tickets"), F.first("white_sorted").alias("white_sorted"), F.first("pb").alias("pb")
    )


def _pick_subsets(picks: DataFrame, rules: Rules) -> DataFrame:
    keys = subset_keys(F.col("white_sorted"), rules.white_pool + 1, rules.picks)
    return picks.select("pick_key", "pb", "tickets", F.explode(keys).alias("key"))


def _counted_subsets(picks: DataFrame, window: DataFrame, rules: Rules) -> DataFrame:
    """The subsets (key) of each pick that draw rows contain, with the counts of ``draw_subset_counts``."""
    base = rules.white_pool + 1
    # Without any draw row, the empty subset still counts nothing for every pick.
    nothing = picks.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("key"),
        F.lit(0).cast("long").alias("total"),
        F.array_repeat(F.lit(0).cast("long"), rules.bonus_pool).alias("by_pb"),
    )
    counts = reliable_checkpoint(draw_subset_counts(window, rules).unionByName(nothing))
    subs = _pick_subsets(picks, rules)
    if fits(counts, BROADCAST_ROWS):
        joined = subs.join(F.broadcast(counts), "key")
    else:
        # The small subsets' counts are bounded by their key space.  A large subset is
        # shared by few picks, so its join has no hot key.
        is_small = F.col("key") < base ** _small_size(rules, SMALL_SUBSET_KEYS)
        joined = subs.filter(is_small).join(F.broadcast(counts.filter(is_small)), "key")
        joined = joined.unionByName(subs.filter(~is_small).join(counts.filter(~is_small), "key"))

    return joined


def _patterns(subsets: DataFrame, by: list[str], weight: Column, rules: Rules) -> DataFrame:
    """The pairs of each pattern in groups of ``_counted_subsets``, each pick counted ``weight`` times."""
    k, base = rules.picks, rules.white_pool + 1

    def summed(value: Column, size: int) -> Column:
        of_size = F.col("key").between(base ** (size - 1), base**size - 1) if size else F.col("key") == 0
        return F.coalesce(F.sum(F.when(of_size, value * weight).otherwise(0)), F.lit(0))

    with_bonus = F.get("by_pb", F.col("pb") - 1)
    sums = subsets.groupBy(*by).agg(
        *[summed(F.col("total"), s).alias(f"a{s}") for s in range(k + 1)],
        *[summed(with_bonus, s).alias(f"ap{s}") for s in range(k + 1)],
    )
    a = [F.col(f"a{s}") for s in range(k + 1)]
    ap = [F.col(f"ap{s}") for s in range(k + 1)]
    items = []
    for w in range(k, -1, -1):
        hit = _inverted(ap, w, k)
        items.append(F.struct(F.lit(w).alias("white_matches"), F.lit(PB_LABEL).alias("pb_match"), hit.alias("pairs")))
        items.append(
            F.struct(
                F.lit(w).alias("white_matches"),
                F.lit(NO_PB_LABEL).alias("pb_match"),
                (_inverted(a, w, k) - hit).alias("pairs"),
            )
        )
    return sums.select(*by, F.array(*items).alias("patterns"))


def pick_patterns(picks: DataFrame, window: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each pick, how many window rows give each of the 2 (k + 1) patterns.

    ``picks`` has pick_key, white_sorted (k distinct whites in range), pb and
    tickets.  Returns pick_key, tickets and ``patterns``: an array of
    (white_matches, pb_match, pairs), best pattern first, covering every
    pattern (pairs may be 0).
    """
    return _patterns(_counted_subsets(picks, window, rules), ["pick_key", "tickets"], F.lit(1).cast("long"), rules)


def best_patterns(picks: DataFrame, window: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each pick's best pattern over the window rows: pick_key, tickets, white_matches and pb_match.

    ``picks`` is as for ``pick_patterns``.  Without any row the best is (0, 'No PB').
    """
    k, base = rules.picks, rules.white_pool + 1
    # One bit for each bonus number, in as many integers as the pool needs.
    words = [
        F.bit_or(F.when(F.col("pb").between(first, min(first + BITS, rules.bonus_pool + 1) - 1),
                        F.expr(f"shiftleft(1L, pb - {first})")).otherwise(F.lit(0).cast("long")))
        for first in range(1, rules.bonus_pool + 1, BITS)
    ]
    drawn = reliable_checkpoint(_draw_subsets(window, rules).groupBy("key").agg(F.array(*words).alias("bonuses")))
    # Patterns in order: twice the white matches, and one more for a bonus hit.
    size = sum((F.col("key") >= base**s).cast("int") for s in range(k))
    hit = F.expr(f"shiftright(bonuses[int((pb - 1) div {BITS})], (pb - 1) % {BITS}) & 1").cast("int")
    is_small = F.col("key") < base ** _small_size(rules, SMALL_BIT_KEYS)
    subs = _pick_subsets(picks, rules)
    if fits(drawn, BROADCAST_ROWS):
        joined = subs.join(F.broadcast(drawn), "key")
    else:
        joined = subs.filter(is_small).join(F.broadcast(drawn.filter(is_small)), "key")
        joined = joined.unionByName(subs.filter(~is_small).join(drawn.filter(~is_small), "key"))
    reached = joined.select("pick_key", "tickets", (size * 2 + hit).alias("best"))
    # Without any draw row no subset is found, and the pick itself stands for no match.
    reached = reached.unionByName(picks.select("pick_key", "tickets", F.lit(0).alias("best")))
    best = reached.groupBy("pick_key").agg(F.max("tickets").alias("tickets"), F.max("best").alias("best"))
    return best.select(
        "pick_key",
        "tickets",
        F.expr("int(best div 2)").alias("white_matches"),
        F.when(F.col("best") % 2 == 1, F.lit(PB_LABEL)).otherwise(F.lit(NO_PB_LABEL)).alias("pb_match"),
    )


def _picks(tickets: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Valid tickets (ticket_id, pick_key) and their picks, both checkpointed, since every later step reads them.

    A ticket's numbers travel as its pick key, which is all that is needed to tell them again.
    """
    numbers = tickets.where(failed_rule(rules).isNull()).select("ticket_id", F.array_sort("white").alias("white_sorted"), "pb")
    valid = reliable_checkpoint(distinct_tickets(numbers.select("ticket_id", pick_key(rules).alias("pick_key"))))
    counted = reliable_checkpoint(valid.groupBy("pick_key").agg(F.count(F.lit(1)).alias("tickets")))
    whites, base = F.expr(f"pick_key div {rules.bonus_pool + 1}"), rules.white_pool + 1
    digits = [F.expr(f"int(whites div {base**i}L % {base})") for i in reversed(range(rules.picks))]
    decoded = F.struct(F.array(*digits).alias("white_sorted"), (F.col("pick_key") % (rules.bonus_pool + 1)).cast("int").alias("pb"))
    # Spark does not move work through a generator, so the numbers are worked out once for all subsets.
    picks = counted.withColumn("whites", whites).select("pick_key", "tickets", F.inline(F.array(decoded)))
    return valid, picks


def _per_ticket(valid: DataFrame, picks: DataFrame, pick_results: DataFrame) -> DataFrame:
    # pick_results has one row per pick, so the picks stand in for its size.
    return lookup_join(
        valid.select("ticket_id", "pick_key"), pick_results, ["pick_key"], picks.select("pick_key", "tickets"),
        "tickets", ["ticket_id"], "inner", size_of=picks,
    )


@dataclass(frozen=True)
class ScoredTickets:
    """Valid tickets (ticket_id, pick_key) and the best pattern of each pick."""

    valid: DataFrame
    best: DataFrame


def score_tickets(tickets: DataFrame, draws: DataFrame, n: int | None = 365, rules: Rules = DEFAULT_RULES) -> ScoredTickets:
    """The tickets scored over the latest ``n`` draws, for several results from one pass."""
    valid, picks = _picks(tickets, rules)
    return ScoredTickets(valid, reliable_checkpoint(best_patterns(picks, draw_window(draws, n), rules)))


def backtest_best_match(tickets: DataFrame, draws: DataFrame, n: int | None = 365,
                        rules: Rules = DEFAULT_RULES, scored: ScoredTickets | None = None) -> DataFrame:
    """Each valid ticket's best (white_matches, pb_match) over the latest ``n`` draws (``None``: all).

    ``scored`` is what ``score_tickets`` gave for the same arguments, if it is at hand.
    """
    scored = scored or score_tickets(tickets, draws, n, rules)
    best = scored.best.drop("tickets")
    return _per_ticket(scored.valid, scored.best, best).select("ticket_id", "white_matches", "pb_match")


def ticket_pattern_counts(tickets: DataFrame, draws: DataFrame, n: int | None = 365,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per valid ticket and reached pattern, how many window rows give it."""
    valid, picks = _picks(tickets, rules)
    scored = pick_patterns(picks, draw_window(draws, n), rules).select(
        "pick_key", F.filter("patterns", lambda p: p["pairs"] > 0).alias("patterns")
    )
    return _per_ticket(valid, picks, scored).select("ticket_id", F.explode("patterns").alias("p")).select(
        "ticket_id",
        F.col("p.white_matches").alias("white_matches"),
        F.col("p.pb_match").alias("pb_match"),
        F.col("p.pairs").alias("pairs"),
    )


def _pattern_order() -> list[Column]:
    return [F.desc("white_matches"), F.desc(F.col("pb_match") == F.lit(PB_LABEL))]


def distribution_from_best(best: DataFrame) -> DataFrame:
    """Tickets per best pattern and their share, rounded half to even; best pattern first.

    ``best`` has white_matches, pb_match and a ``tickets`` weight.
    """
    counts = best.groupBy("white_matches", "pb_match").agg(F.sum("tickets").alias("tickets"))
    # At most 2 (k + 1) rows reach this window.
    total = F.sum("tickets").over(Window.partitionBy())
    return counts.select(
        "white_matches",
        "pb_match",
        "tickets",
        F.bround(F.lit(100.0) * F.col("tickets") / total, 2).alias("pct"),
    ).orderBy(*_pattern_order())


def best_match_distribution(tickets: DataFrame, draws: DataFrame, n: int | None = 365,
                            rules: Rules = DEFAULT_RULES, scored: ScoredTickets | None = None) -> DataFrame:
    """How many valid tickets reach each best pattern over the latest draws, with percentages.

    ``scored`` is as for ``backtest_best_match``.
    """
    return distribution_from_best((scored or score_tickets(tickets, draws, n, rules)).best)


def pattern_table(spark, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The 2 (k + 1) patterns with their exact probability and odds, from the rules."""
    rows = [(w, label, weight / rules.combinations) for w, label, weight in rules.patterns()]
    return spark.createDataFrame(rows, "white_matches int, pb_match string, probability double").select(
        "white_matches",
        "pb_match",
        "probability",
        F.when(F.col("probability") > 0, F.lit(1.0) / F.col("probability")).alias("odds_1_in"),
    )


def match_pattern_audit(tickets: DataFrame, draws: DataFrame, n: int | None = 365,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ticket-by-draw pairs in each pattern beside its exact probability, odds and expected count."""
    _, picks = _picks(tickets, rules)
    # The counts add up over all tickets, so no pick needs its own.
    scored = _patterns(_counted_subsets(picks, draw_window(draws, n), rules), [], F.col("tickets"), rules)
    observed = scored.select(F.inline("patterns"))
    table = pattern_table(draws.sparkSession, rules)
    # Both sides have at most 2 (k + 1) rows.
    joined = F.broadcast(table).join(observed, ["white_matches", "pb_match"], "left").withColumn(
        "pairs", F.coalesce(F.col("pairs"), F.lit(0)).cast("long")
    )
    all_pairs = F.sum("pairs").over(Window.partitionBy())
    return joined.select(
        "white_matches",
        "pb_match",
        "pairs",
        "probability",
        "odds_1_in",
        (F.col("probability") * all_pairs).alias("expected_pairs"),
    ).orderBy(*_pattern_order())
