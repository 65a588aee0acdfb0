"""Inputs at the edges: odd time texts, clock changes, very many distinct numbers."""

import datetime as dt

from pyspark.sql import functions as F

from drawlake.functions.parsing import parse_utc_timestamp, year_month
from drawlake.operators import frequency, hotcold
from drawlake.plans.exports import draws_as_text

BALLS = "draw_date timestamp_ntz, year_month string, number int, is_powerball boolean"


def test_time_texts_that_only_look_right_are_missing(spark):
    texts = ["2020-01-04\n", "2020-01-04T16:17:05\n", "2020-01-04T16:17:60", "2020-01-04T16:17:05.5Z", "2020-01-04"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_utc_timestamp(F.col("t"))).collect()
    assert [r[0] for r in rows] == [
        None,
        None,
        None,
        dt.datetime(2020, 1, 4, 16, 17, 5, 500000),
        dt.datetime(2020, 1, 4),
    ]


def test_printed_times_do_not_follow_the_session_clock(spark):
    # 02:30 does not exist on this day in New York, the session's time zone.
    row = (dt.datetime(2020, 3, 8, 2, 30), "1 2 3 4 5 6", 1e7, [1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 5], 6, "2020-03")
    schema = (
        "draw_date timestamp_ntz, winning_numbers string, multiplier double, nums array<int>, white array<int>, "
        "pb int, year_month string"
    )
    draws = spark.createDataFrame([row], schema)
    text = draws_as_text(draws).first()
    assert (text["draw_date"], text["multiplier"]) == ("2020-03-08 02:30:00", "10000000.0")
    assert draws.select(year_month(F.col("draw_date"))).first()[0] == "2020-03"


def test_more_than_ten_thousand_numbers(spark):
    months = ["2020-01", "2020-02"]
    first = spark.range(10_500).select(
        F.lit(dt.datetime(2020, 1, 5)).cast("timestamp_ntz").alias("draw_date"),
        F.lit(months[0]).alias("year_month"),
        F.col("id").cast("int").alias("number"),
        F.lit(False).alias("is_powerball"),
    )
    second = spark.createDataFrame([(dt.datetime(2020, 2, 5), months[1], 7, False)], BALLS)
    balls = first.unionByName(second)
    cells = frequency.frequency_heatmap(balls)
    assert cells.count() == 21_000
    assert cells.agg(F.sum("count")).first()[0] == 10_501
    assert hotcold.walk_forward_hot_cold(balls, window=1).groupBy("as_of_month").count().count() == 2


def test_wide_matrix_has_ascending_columns_and_zeros(spark):
    day = dt.datetime(2020, 1, 5)
    rows = [(day, "2020-01", 10, False), (day, "2020-01", 10, False), (day, "2020-02", 9, False), (day, "2020-02", 3, True)]
    wide = frequency.frequency_matrix(spark.createDataFrame(rows, BALLS))
    assert wide.columns == ["year_month", "9", "10"]
    assert [tuple(r) for r in wide.collect()] == [("2020-01", 0, 2), ("2020-02", 1, 0)]
