"""Audits of the landed draw records and of the cleaned draws."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.operators.clean import rejection_reason, with_parsed_fields
from drawlake.rules import DEFAULT_RULES, Rules


def repeated_draw_dates(draws: DataFrame) -> DataFrame:
    """Timestamps held by two or more cleaned rows, with how many distinct number lists they carry."""
    return (
        draws.groupBy("draw_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("nums").alias("versions"))
        .filter(F.col("rows") >= 2)
    )


def draw_range_audit(draws: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cleaned rows breaking the game's rules, with the first issue found."""
    issue = (
        F.when(~F.forall("white", lambda x: x.between(1, rules.white_pool)), F.lit("white_range"))
        .when(F.size(F.array_distinct("white")) != F.size("white"), F.lit("repeated_white"))
        .when(~F.col("pb").between(1, rules.bonus_pool), F.lit("bonus_range"))
    )
    return draws.select("draw_date", "winning_numbers", issue.alias("issue")).filter(F.col("issue").isNotNull())


def record_fetch_audit(raw: DataFrame) -> DataFrame:
    """Per fetch run of the landed records: rows, repeats, kept and dropped rows, draw and fetch time range."""
    parsed = with_parsed_fields(raw).withColumn("kept", rejection_reason().isNull())
    kept_ts = F.when(F.col("kept"), F.col("draw_ts"))
    return parsed.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct("row_offset")).alias("repeated_rows"),
        F.count_if("kept").alias("cleaned_rows"),
        F.count_if(~F.col("kept")).alias("rejected_rows"),
        F.min(kept_ts).alias("first_draw_date"),
        F.max(kept_ts).alias("last_draw_date"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
