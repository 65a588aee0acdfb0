"""Builders of small landed tables for tests."""

from datetime import datetime, timezone

from drawlake import schemas


def records(spark, rows):
    """draw_records rows from (draw_date, winning_numbers, multiplier[, fetch_id, row_offset])."""
    out = []
    for i, r in enumerate(rows):
        draw_date, numbers, mult = r[:3]
        fetch_id = r[3] if len(r) > 3 else 1
        offset = r[4] if len(r) > 4 else i
        fetched = r[5] if len(r) > 5 else datetime(2026, 1, 1, tzinfo=timezone.utc)
        out.append((draw_date, numbers, mult, fetch_id, fetched, offset))
    return spark.createDataFrame(out, schemas.DRAW_RECORDS)


def tickets(spark, rows):
    """tickets rows from (ticket_id, white, pb)."""
    entered = datetime(2026, 1, 1, tzinfo=timezone.utc)
    return spark.createDataFrame([(t, entered, w, pb) for t, w, pb in rows], schemas.TICKETS)


# The four draws used by the analytics cases (two months).
FOUR_DRAWS = [
    ("2020-01-04T00:00:00.000", "05 04 03 02 01 06", "2"),
    ("2020-01-08T00:00:00.000", "01 02 03 10 11 07", None),
    ("2020-02-01T00:00:00.000", "01 02 03 04 05 06", "3"),
    ("2020-02-05T00:00:00.000", "01 20 21 22 23 06", "10"),
]
