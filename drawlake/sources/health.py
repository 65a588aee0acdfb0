"""Checks that landed records carry the fields the analysis needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def source_health_check(raw: DataFrame) -> DataFrame:
    """Row count, per-field presence, and whether any row has both a date and numbers.

    One aggregate pass; empty text counts as present.
    """
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("draw_date").alias("with_draw_date"),
        F.count("winning_numbers").alias("with_winning_numbers"),
        F.count("multiplier").alias("with_multiplier"),
        F.coalesce(
            F.bool_or(F.col("draw_date").isNotNull() & F.col("winning_numbers").isNotNull()), F.lit(False)
        ).alias("has_complete_row"),
    )


# The same check in DuckDB SQL over the landed records, for tests.
SOURCE_HEALTH_CHECK_SQL = """
SELECT count(*)::BIGINT AS rows,
       count(draw_date)::BIGINT AS with_draw_date,
       count(winning_numbers)::BIGINT AS with_winning_numbers,
       count(multiplier)::BIGINT AS with_multiplier,
       coalesce(bool_or(draw_date IS NOT NULL AND winning_numbers IS NOT NULL), false) AS has_complete_row
FROM draw_records
"""
