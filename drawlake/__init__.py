"""drawlake: Spark-native analytics for draw histories of k-of-n number games.

A draw history is a table of timestamped picks: several numbers from a white
pool plus one bonus number from a second pool.  The package cleans raw landed
records, reshapes them to one row per ball, computes monthly frequencies, hit
rates, hot/cold trend scores, and validates, matches and backtests whole ticket
tables against the history.  Every operator is a DataFrame -> DataFrame
function that Catalyst plans; nothing is collected except bounded scalars.
"""

from drawlake.rules import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
