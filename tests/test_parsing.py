from datetime import datetime

import pytest
from pyspark.sql import functions as F

from drawlake.functions.parsing import parse_decimal, parse_numbers, parse_utc_timestamp, year_month

NUMBER_CASES = [
    ("05 04 03 02 01 06", [5, 4, 3, 2, 1, 6]),
    ("\t39  03  17  59  09  16 \t", [39, 3, 17, 59, 9, 16]),
    ("18\xa055\xa041\xa056\xa010\xa021", [18, 55, 41, 56, 10, 21]),
    ("1 1 +3 -4 70 39", [1, 1, 3, -4, 70, 39]),
    ("１２ 3 4 5 6 7", [12, 3, 4, 5, 6, 7]),
    ("0000000005 1 2 3 4 5", [5, 1, 2, 3, 4, 5]),
    ("2147483647 -2147483648 0 0 0 0", [2147483647, -2147483648, 0, 0, 0, 0]),
    ("1 2 3 4 5", None),
    ("1 2 3 4 5 6 7", None),
    ("1,2,3,4,5,6", None),
    ("1 2 3 4 5 xx", None),
    ("1 2 3 4 5 6.0", None),
    ("1 2 3 4 O5 6", None),
    ("2147483648 1 2 3 4 5", None),
    ("1_0 2 3 4 5 6", None),
    ("", None),
    (None, None),
]


def test_parse_numbers(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBER_CASES], "t string")
    got = [r[0] for r in df.select(parse_numbers(F.col("t"))).collect()]
    assert got == [e for _, e in NUMBER_CASES]


TIMESTAMP_CASES = [
    ("2020-01-04T16:17:05.000", datetime(2020, 1, 4, 16, 17, 5)),
    ("2020-01-31T23:30:00-05:00", datetime(2020, 2, 1, 4, 30)),
    ("2020-01-04T16:17:05+01:00", datetime(2020, 1, 4, 15, 17, 5)),
    ("2020-01-04T16:17:05Z", datetime(2020, 1, 4, 16, 17, 5)),
    ("2020-01-04 16:17:05", datetime(2020, 1, 4, 16, 17, 5)),
    ("2020-01-04", datetime(2020, 1, 4)),
    ("2020-01-04T16:17", datetime(2020, 1, 4, 16, 17)),
    ("2020-01-04T16:17:05.1234567", datetime(2020, 1, 4, 16, 17, 5, 123456)),
    # A wall-clock time that does not exist in the test session's zone.
    ("2020-03-08T02:30:00.000", datetime(2020, 3, 8, 2, 30)),
    ("2020-02-30T00:00:00.000", None),
    ("2020-01-04T25:00:00", None),
    ("n/a", None),
    ("", None),
    (None, None),
]


def test_parse_utc_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMESTAMP_CASES], "t string")
    got = [r[0] for r in df.select(parse_utc_timestamp(F.col("t"))).collect()]
    assert got == [e for _, e in TIMESTAMP_CASES]


def test_month_follows_the_utc_date(spark):
    df = spark.createDataFrame([("2020-01-31T23:30:00-05:00",)], "t string")
    assert df.select(year_month(parse_utc_timestamp(F.col("t")))).first()[0] == "2020-02"


@pytest.mark.parametrize(
    "text,expected",
    [("2", 2.0), ("2.0", 2.0), (" 2 ", 2.0), ("10", 10.0), ("x", None), ("NaN", None), ("", None), (None, None),
     ("Infinity", None), ("1e999", None), ("2d", None)],
)
def test_parse_decimal(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_decimal(F.col("t"))).first()[0] == expected
