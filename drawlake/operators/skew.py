"""Joins that stay balanced when a few keys hold a large share of the rows.

A ticket table is dominated by a default pick, and one draw timestamp may hold
a large share of the landed records.  A plain shuffle join sends every row of
such a key to one task.  ``lookup_join`` broadcasts the lookup side when a
size check proves it small; otherwise it salts only the hot keys: their fact
rows are spread over several salt values by a hash of a row id, and their
lookup rows are copied once per salt.  A hot key holds at least a fixed share of all
rows, so there can only be so many, and broadcasting their list is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.plans.guards import fits, scalar

# A lookup side with at most this many rows is broadcast.
BROADCAST_ROWS = 200_000
# A key holding more fact rows than this is spread over several tasks.
ROWS_PER_TASK = 2_000_000
MAX_HOT_KEYS = 10_000
MAX_SALTS = 4096


def hot_keys(weights: DataFrame, keys: list[str], weight: str, rows_per_task: int | None = None) -> DataFrame:
    """Keys with more fact rows than one task should take, with how many salts each needs.

    ``weights`` has one row per key and the number of fact rows holding it.  A task
    should take ``rows_per_task`` rows, or a ``1 / MAX_HOT_KEYS`` share of all rows if
    that is more; fewer than ``MAX_HOT_KEYS`` keys can exceed such a share.
    """
    rows_per_task = ROWS_PER_TASK if rows_per_task is None else rows_per_task
    most = max(rows_per_task, (scalar(weights.agg(F.sum(weight).alias("n")), "n") or 0) / MAX_HOT_KEYS)
    salts = F.least(F.ceil(F.col(weight) / F.lit(most)), F.lit(MAX_SALTS)).cast("int")
    return weights.filter(F.col(weight) > most).select(*keys, salts.alias("_salts"))


def salted_join(facts: DataFrame, lookup: DataFrame, keys: list[str], hot: DataFrame,
                salt_by: list[str], how: str = "inner") -> DataFrame:
    """Shuffle join of ``facts`` and ``lookup`` on ``keys`` with the ``hot`` keys salted."""
    hot_b = F.broadcast(hot)
    salted_facts = facts.join(hot_b, keys, "left").withColumn(
        "_salt",
        F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*salt_by), F.col("_salts").cast("long")).cast("int")
        ),
    ).drop("_salts")
    copied_lookup = lookup.join(hot_b, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    return salted_facts.join(copied_lookup, keys + ["_salt"], how).drop("_salt")


def lookup_join(facts: DataFrame, lookup: DataFrame, keys: list[str], weights: DataFrame | None,
                weight: str, salt_by: list[str], how: str = "inner",
                broadcast_rows: int | None = None, rows_per_task: int | None = None,
                size_of: DataFrame | None = None) -> DataFrame:
    """Join facts to a lookup keyed by ``keys``: broadcast when proven small, else salt hot keys.

    ``weights`` (one row per key with the fact-row count ``weight``) names the
    hot keys; without it the join is a plain shuffle join left to adaptive
    execution.  ``size_of`` is a cheaper table with as many rows as the
    lookup, counted instead of it.
    """
    broadcast_rows = BROADCAST_ROWS if broadcast_rows is None else broadcast_rows
    if fits(lookup if size_of is None else size_of, broadcast_rows):
        return facts.join(F.broadcast(lookup), keys, how)
    if weights is None:
        return facts.join(lookup, keys, how)
    return salted_join(facts, lookup, keys, hot_keys(weights, keys, weight, rows_per_task), salt_by, how)
