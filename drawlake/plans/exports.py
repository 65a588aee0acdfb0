"""CSV exports of the draws and of the one-row-per-ball long form.

Exports are folders of part files written in parallel, with a header line
and no index column.  Every field is quoted, so texts holding commas, quotes,
tabs or line breaks read back unchanged, and outer white space is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true"}


def _bracketed(col: str) -> Column:
    return F.concat(F.lit("["), F.array_join(F.transform(col, lambda x: x.cast("string")), ", "), F.lit("]"))


def _timestamp_text(col: str) -> Column:
    # A zone-less timestamp's own text; date_format would shift it over clock changes.
    return F.substring(F.col(col).cast("string"), 1, 19)


def _number_text(col: str) -> Column:
    """A double as digits, also from ten million on, where its text has an exponent."""
    value = F.col(col)
    digits = F.when(F.abs(value) >= 1e7, value.try_cast("decimal(38,1)").cast("string"))
    return F.coalesce(digits, value.cast("string"))


def draws_as_text(draws: DataFrame) -> DataFrame:
    """The draws columns as the export prints them."""
    return draws.select(
        _timestamp_text("draw_date").alias("draw_date"),
        "winning_numbers",
        _number_text("multiplier").alias("multiplier"),
        _bracketed("nums").alias("nums"),
        _bracketed("white").alias("white"),
        F.col("pb").cast("string").alias("pb"),
        "year_month",
    )


def balls_as_text(balls: DataFrame) -> DataFrame:
    """The long-form columns as the export prints them (pool flag as True / False)."""
    return balls.select(
        _timestamp_text("draw_date").alias("draw_date"),
        "year_month",
        F.col("number").cast("string").alias("number"),
        F.when(F.col("is_powerball"), F.lit("True")).otherwise(F.lit("False")).alias("is_powerball"),
    )


def _write_and_read(text: DataFrame, path: str) -> DataFrame:
    text.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    schema = StructType([StructField(c, StringType()) for c in text.columns])
    back = text.sparkSession.read.schema(schema).options(**READ_OPTIONS).csv(path)
    # An empty field is a missing value.
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in text.columns])


def export_draws_csv(draws: DataFrame, path: str) -> DataFrame:
    """Write the draws as a CSV folder and return the written rows read back as text."""
    return _write_and_read(draws_as_text(draws), path)


def export_long_csv(balls: DataFrame, path: str) -> DataFrame:
    """Write the long form as a CSV folder and return the written rows read back as text."""
    return _write_and_read(balls_as_text(balls), path)
