"""Declared schemas of the landed tables and of the JSON records in pages."""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DRAW_RECORDS = StructType(
    [
        StructField("draw_date", StringType()),
        StructField("winning_numbers", StringType()),
        StructField("multiplier", StringType()),
        StructField("fetch_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("row_offset", LongType()),
    ]
)

DRAW_PAGES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("fetch_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("page_offset", LongType()),
        StructField("body", StringType()),
    ]
)

TICKETS = StructType(
    [
        StructField("ticket_id", LongType()),
        StructField("entered_at", TimestampType()),
        StructField("white", ArrayType(IntegerType())),
        StructField("pb", IntegerType()),
    ]
)

# One record of a response page.  Values are kept as their JSON text so that a
# number such as 2 reads back as '2' and nothing is coerced before cleaning.
PAGE_RECORD = StructType(
    [
        StructField("draw_date", StringType()),
        StructField("winning_numbers", StringType()),
        StructField("multiplier", StringType()),
    ]
)
