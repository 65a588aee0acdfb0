"""Cleaning the landed draw records into draws and one-row-per-ball form.

Nothing is de-duplicated here: a draw is identified only by its timestamp
text, repeated landings are kept, and later operators decide how to count
them.  The whole chain (parse, coerce, filter, reshape) is narrow: it runs in
the scan's stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.functions.parsing import parse_decimal, parse_numbers, parse_utc_timestamp, year_month

DRAW_COLUMNS = ["draw_date", "winning_numbers", "multiplier", "nums", "white", "pb", "year_month"]
BALL_COLUMNS = ["draw_date", "year_month", "number", "is_powerball"]

BAD_DATE = "bad_date"
BAD_NUMBERS = "bad_numbers"
BAD_BOTH = "bad_date_and_numbers"


def parse_draw_numbers(raw: DataFrame) -> DataFrame:
    """Each record's winning_numbers as six integers (``nums``), or NULL."""
    return raw.select(
        "fetch_id", "row_offset", "winning_numbers", parse_numbers(F.col("winning_numbers")).alias("nums")
    )


def coerce_draw_fields(raw: DataFrame) -> DataFrame:
    """Each record's draw_date as a UTC timestamp and multiplier as a number; bad values NULL."""
    return raw.select(
        "fetch_id",
        "row_offset",
        parse_utc_timestamp(F.col("draw_date")).alias("draw_ts"),
        parse_decimal(F.col("multiplier")).alias("multiplier_num"),
    )


def with_parsed_fields(raw: DataFrame) -> DataFrame:
    """The raw record plus ``draw_ts``, ``multiplier_num`` and ``nums``.

    The three parsed values come out of a one-element ``inline``: the
    generator is a barrier the optimizer does not inline through, so each
    text is parsed once per record even though later filters and
    projections use the parsed values several times.
    """
    parsed = F.struct(
        parse_utc_timestamp(F.col("draw_date")).alias("draw_ts"),
        parse_decimal(F.col("multiplier")).alias("multiplier_num"),
        parse_numbers(F.col("winning_numbers")).alias("nums"),
    )
    return raw.select("*", F.inline(F.array(parsed)))


def rejection_reason() -> Column:
    """Why cleaning drops a parsed record, or NULL when it is kept."""
    return (
        F.when(F.col("draw_ts").isNull() & F.col("nums").isNull(), F.lit(BAD_BOTH))
        .when(F.col("draw_ts").isNull(), F.lit(BAD_DATE))
        .when(F.col("nums").isNull(), F.lit(BAD_NUMBERS))
    )


def draws_from_parsed(parsed: DataFrame, *extra: str) -> DataFrame:
    """Keep the parsed records with a timestamp and six numbers, in the draws layout."""
    return parsed.filter(F.col("draw_ts").isNotNull() & F.col("nums").isNotNull()).select(
        F.col("draw_ts").alias("draw_date"),
        "winning_numbers",
        F.col("multiplier_num").alias("multiplier"),
        "nums",
        F.slice("nums", 1, 5).alias("white"),
        F.get("nums", 5).alias("pb"),
        year_month(F.col("draw_ts")).alias("year_month"),
        *extra,
    )


def normalize_draws(raw: DataFrame) -> DataFrame:
    """The cleaned draws table: one row per record with a timestamp and six numbers."""
    return draws_from_parsed(with_parsed_fields(raw))


def rejected_records(raw: DataFrame) -> DataFrame:
    """The records cleaning drops, with their stored texts and the reason."""
    parsed = with_parsed_fields(raw).withColumn("reason", rejection_reason())
    return parsed.filter(F.col("reason").isNotNull()).select(
        "fetch_id", "row_offset", "draw_date", "winning_numbers", "multiplier", "fetched_at", "reason"
    )


def draw_parse_rejections(raw: DataFrame) -> DataFrame:
    """How many records cleaning drops, by reason."""
    return (
        with_parsed_fields(raw)
        .select(rejection_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def explode_numbers(draws: DataFrame) -> DataFrame:
    """The long form: six rows per draw, five whites then the bonus (``is_powerball``).

    One ``posexplode`` over the whites with the bonus appended, so the draws
    are scanned once and the pool tag is the element position.
    """
    balls = F.concat(F.col("white"), F.array(F.col("pb")))
    picks = F.size("white")
    return draws.select("draw_date", "year_month", picks.alias("_k"), F.posexplode(balls).alias("_pos", "number")).select(
        "draw_date", "year_month", "number", (F.col("_pos") == F.col("_k")).alias("is_powerball")
    )


def count_balls(draws: DataFrame) -> DataFrame:
    """How often each number came up at each draw timestamp, per pool, as ``times``.

    The trend operators take this table in place of ball rows, with ``weight="times"``.
    """
    return explode_numbers(draws).groupBy("is_powerball", "year_month", "draw_date", "number").agg(
        F.count(F.lit(1)).alias("times")
    )


def ball_rows(weight: str | None = None) -> Column:
    """The number of ball rows in a group: of the rows themselves, or of counts in a column."""
    return F.sum(weight) if weight else F.count(F.lit(1))


def pool_filter(pool: str) -> Column:
    """Predicate selecting one pool: 'white', 'bonus' or 'both'."""
    if pool == "white":
        return ~F.col("is_powerball")
    if pool == "bonus":
        return F.col("is_powerball")
    if pool == "both":
        return F.lit(True)
    raise ValueError(f"pool must be 'white', 'bonus' or 'both', not {pool!r}")


def filter_numbers(balls: DataFrame, pool: str = "white", numbers: list[int] | None = None) -> DataFrame:
    """Ball rows of one pool, optionally only the listed numbers."""
    cond = pool_filter(pool)
    if numbers is not None:
        cond = cond & F.col("number").isin([int(n) for n in numbers])
    return balls.filter(cond)
