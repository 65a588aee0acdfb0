"""Whole-table ticket jobs: validate and match, or validate and backtest, storing the results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.operators.backtest import backtest_best_match, best_match_distribution, score_tickets
from drawlake.operators.matching import match_exact
from drawlake.operators.settle import settle_tickets
from drawlake.operators.tickets import distinct_tickets, failed_rule, invalid_tickets
from drawlake.plans.guards import reliable_checkpoint
from drawlake.rules import DEFAULT_RULES, Rules


def check_ticket_table(tickets: DataFrame, draws: DataFrame, matches_path: str, quarantine_path: str,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Quarantine invalid tickets with their failed rule and store every exact match of the valid ones."""
    spark = tickets.sparkSession
    invalid_tickets(tickets, rules).write.mode("overwrite").parquet(quarantine_path)
    match_exact(tickets, draws, rules).write.mode("overwrite").parquet(matches_path)
    return spark.read.parquet(matches_path)


def backtest_ticket_table(tickets: DataFrame, draws: DataFrame, best_path: str, distribution_path: str,
                          quarantine_path: str, n: int = 365, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Quarantine invalid tickets, store each valid ticket's best pattern and the pattern distribution."""
    spark = tickets.sparkSession
    invalid_tickets(tickets, rules).write.mode("overwrite").parquet(quarantine_path)
    scored = score_tickets(tickets, draws, n, rules)
    backtest_best_match(tickets, draws, n, rules, scored).write.mode("overwrite").parquet(best_path)
    best_match_distribution(tickets, draws, n, rules, scored).write.mode("overwrite").parquet(distribution_path)
    return spark.read.parquet(best_path)


def settle_ticket_table(tickets: DataFrame, draws: DataFrame, settled_path: str, quarantine_path: str,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Quarantine invalid tickets with their failed rule, and store each valid one with the draw it plays in.

    ``draws`` are the current draws, in which a corrected draw counts only as it is now.
    """
    checked = reliable_checkpoint(distinct_tickets(tickets).withColumn("failed_rule", failed_rule(rules)))
    invalid = checked.where("failed_rule IS NOT NULL").select("ticket_id", "white", "pb", "failed_rule")
    invalid.write.mode("overwrite").parquet(quarantine_path)
    valid = checked.where("failed_rule IS NULL").select("ticket_id", "entered_at", F.array_sort("white").alias("white_sorted"), "pb")
    settle_tickets(valid, draws, rules).write.mode("overwrite").parquet(settled_path)
    return tickets.sparkSession.read.parquet(settled_path)
