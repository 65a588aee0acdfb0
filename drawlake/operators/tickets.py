"""Ticket validation and pick popularity.

A ticket table may land a ticket more than once; every analysis counts a
ticket_id once.  A *pick* is the sorted whites plus the bonus, so the order of
entry does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drawlake.rules import DEFAULT_RULES, Rules

FIVE_WHITES = "five_whites"
DISTINCT_WHITES = "distinct_whites"
WHITE_RANGE = "white_range"
BONUS_RANGE = "bonus_range"


def failed_rule(rules: Rules = DEFAULT_RULES) -> Column:
    """The first game rule a ticket breaks, or NULL when it keeps them all."""
    white = F.col("white")
    present = F.filter(white, lambda x: x.isNotNull())
    in_range = F.forall(white, lambda x: x.isNotNull() & x.between(1, rules.white_pool))
    return (
        F.when(white.isNull() | (F.size(white) != rules.picks), F.lit(FIVE_WHITES))
        .when(F.size(F.array_distinct(present)) != F.size(present), F.lit(DISTINCT_WHITES))
        .when(~in_range, F.lit(WHITE_RANGE))
        .when(F.col("pb").isNull() | ~F.col("pb").between(1, rules.bonus_pool), F.lit(BONUS_RANGE))
    )


def distinct_tickets(tickets: DataFrame) -> DataFrame:
    """One row per ticket_id; rows sharing a ticket_id are copies of one ticket."""
    return tickets.dropDuplicates(["ticket_id"])


def validate_tickets(tickets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every distinct ticket with its first failed rule, and its sorted whites when valid."""
    checked = distinct_tickets(tickets).withColumn("failed_rule", failed_rule(rules))
    return checked.select(
        "ticket_id",
        F.when(F.col("failed_rule").isNull(), F.array_sort("white")).alias("white_sorted"),
        "pb",
        "failed_rule",
    )


def valid_tickets(tickets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The tickets keeping every rule: ticket_id, white_sorted, pb."""
    return validate_tickets(tickets, rules).filter(F.col("failed_rule").isNull()).drop("failed_rule")


def invalid_tickets(tickets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each distinct invalid ticket once, as stored, with the first rule it fails."""
    checked = distinct_tickets(tickets).withColumn("failed_rule", failed_rule(rules))
    return checked.filter(F.col("failed_rule").isNotNull()).select("ticket_id", "white", "pb", "failed_rule")


def ticket_rejections_by_rule(tickets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How many distinct tickets fail each rule first."""
    return (
        validate_tickets(tickets, rules)
        .filter(F.col("failed_rule").isNotNull())
        .groupBy("failed_rule")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def pick_counts(valid: DataFrame) -> DataFrame:
    """Valid tickets per pick (white_sorted, pb).

    The aggregation combines map-side first, so a pick held by a large share
    of all tickets (a default pick) never reaches one task as raw rows.
    """
    return valid.groupBy("white_sorted", "pb").agg(F.count(F.lit(1)).alias("tickets"))


def popular_picks(tickets: DataFrame, k: int = 20, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ``k`` picks held by the most valid tickets, ranked 1 to ``k``.

    ``orderBy().limit()`` plans as a top-k per partition and a merge of at
    most ``k`` rows per partition, so no task sees more than the counts.
    """
    counts = pick_counts(valid_tickets(tickets, rules))
    top = counts.orderBy(F.desc("tickets"), F.asc("white_sorted"), F.asc("pb")).limit(k)
    # A window over at most k rows, to number them.
    order = Window.orderBy(F.desc("tickets"), F.asc("white_sorted"), F.asc("pb"))
    return top.select(F.row_number().over(order).alias("rank"), "white_sorted", "pb", "tickets")


def shared_picks(tickets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every pick held by two or more valid tickets."""
    return pick_counts(valid_tickets(tickets, rules)).filter(F.col("tickets") >= 2)


def pick_number_popularity(tickets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How many valid tickets choose each number, per pool, and their share."""
    valid = valid_tickets(tickets, rules)
    # Count whites and bonus numbers of each pick once, weighted by its tickets.
    picks = pick_counts(valid)
    balls = F.concat(
        F.transform("white_sorted", lambda x: F.struct(F.lit(False).alias("is_powerball"), x.alias("number"))),
        F.array(F.struct(F.lit(True).alias("is_powerball"), F.col("pb").alias("number"))),
    )
    per_number = (
        picks.select(F.explode(balls).alias("b"), "tickets")
        .groupBy(F.col("b.is_powerball").alias("is_powerball"), F.col("b.number").alias("number"))
        .agg(F.sum("tickets").alias("tickets"))
    )
    # Every valid ticket holds exactly one bonus number, so the bonus rows sum
    # to the valid ticket count; the window runs over the small per-number table.
    total = F.sum(F.when(F.col("is_powerball"), F.col("tickets"))).over(Window.partitionBy())
    return per_number.select(
        "is_powerball", "number", "tickets", (F.lit(100.0) * F.col("tickets") / total).alias("share_pct")
    )


# First failed rule of each distinct ticket, in DuckDB SQL, for tests.
_FAILED_RULE_SQL = """
WITH t AS (SELECT DISTINCT ON (ticket_id) ticket_id, white, pb FROM tickets)
SELECT ticket_id, white, pb,
       CASE
         WHEN white IS NULL OR len(white) <> 5 THEN 'five_whites'
         WHEN len(list_distinct(list_filter(white, lambda x: x IS NOT NULL)))
              <> len(list_filter(white, lambda x: x IS NOT NULL)) THEN 'distinct_whites'
         WHEN NOT list_bool_and(list_transform(white, lambda x: coalesce(x BETWEEN 1 AND 69, false))) THEN 'white_range'
         WHEN pb IS NULL OR pb NOT BETWEEN 1 AND 26 THEN 'bonus_range'
       END AS failed_rule
FROM t
"""

TICKET_REJECTIONS_BY_RULE_SQL = f"""
SELECT failed_rule, count(*)::BIGINT AS tickets
FROM ({_FAILED_RULE_SQL})
WHERE failed_rule IS NOT NULL
GROUP BY failed_rule
"""

SHARED_PICKS_SQL = f"""
SELECT list_sort(white) AS white_sorted, pb, count(*)::BIGINT AS tickets
FROM ({_FAILED_RULE_SQL})
WHERE failed_rule IS NULL
GROUP BY list_sort(white), pb
HAVING count(*) >= 2
"""
