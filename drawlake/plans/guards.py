"""Helpers that bound what reaches the driver or a broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame


class TooLargeError(ValueError):
    """A dimension meant to be small is larger than its declared bound."""


def bounded_values(df: DataFrame, column: str, limit: int) -> list:
    """The values of one column of a small dimension, refusing more than ``limit``.

    Reads at most ``limit + 1`` rows, so an unexpectedly large input fails fast
    instead of flooding the driver.
    """
    rows = df.select(column).limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"{column} has more than {limit} distinct values")
    return [r[0] for r in rows]


def fits(df: DataFrame, limit: int) -> bool:
    """Whether ``df`` has at most ``limit`` rows, reading at most ``limit + 1``."""
    return df.limit(limit + 1).count() <= limit


def scalar(df: DataFrame, column: str):
    """The value of ``column`` in a one-row aggregate."""
    row = df.select(column).first()
    return None if row is None else row[0]


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage.

    Lost executors then re-read the files instead of recomputing the plan.
    Without a checkpoint folder (an ad hoc local session) the plan is
    returned unchanged.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        return df
    return df.checkpoint(eager=True)
