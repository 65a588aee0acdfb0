"""What changed: corrected records of refresh runs, and numbers that joined or left the hottest and coldest."""

import json
import random
from datetime import datetime, timedelta, timezone

from drawlake import schemas
from drawlake.operators.corrections import draw_pages_records_audit
from drawlake.operators.hotcold import hot_cold_scores, hottest_coldest
from drawlake.operators.shifts import hot_cold_shift_alerts
from tests.helpers import records


def _t(day):
    return datetime(2026, 1, day, tzinfo=timezone.utc)


def test_kept_corrected_and_rejected_records(spark):
    # All records are made up for the test: timestamps differ by day, numbers by the first white.
    day = lambda d: f"2020-01-{d:02}T00:00:00.000"
    numbers = lambda n: f"{n:02} 62 63 64 65 06"
    body = lambda *rows: json.dumps([{"draw_date": day(d), "winning_numbers": n, "multiplier": "2"} for d, n in rows])
    raw = records(
        spark,
        [(day(1), numbers(1), "2", 10, 0, _t(1)), (day(2), numbers(2), "2", 10, 1, _t(1)), (day(2), numbers(3), "2", 10, 2, _t(1)),
         (day(3), "xx", "2", 10, 3, _t(1)), (day(4), numbers(4), "5", 11, 0, _t(4))],
    )
    first = body((1, numbers(7)), (2, numbers(3)), (3, numbers(5)), (9, "bad"))
    pages = spark.createDataFrame(
        [
            (1, 20, _t(3), 0, first),
            (2, 20, _t(3), 0, first),  # fetched twice
            (3, 21, _t(5), 0, body((1, "1  62 63 64 65 6"), (1, numbers(7)), (4, "62 04 63 64 65 06"), (4, numbers(4)))),
            (4, 22, _t(6), 0, "<html>"),
            (5, 19, _t(2), 0, body((1, numbers(1)), (4, numbers(8)))),  # before the run that brought the fourth day
        ],
        schemas.DRAW_PAGES,
    )
    found = {r.fetch_id: (r.records, r.kept, r.corrected, r.rejected) for r in draw_pages_records_audit(raw, pages).collect()}
    assert found == {
        20: (8, 4, 2, 2),  # day 1 corrected; day 2 re-sent, day 3 new
        21: (4, 2, 2, 0),  # back to the older numbers, and whites in another order; the others as they were
        22: (0, 0, 0, 0),
        19: (2, 2, 0, 0),
    }


def test_numbers_that_join_or_leave_a_side(spark):
    rng = random.Random(3)
    rows = []
    for month in range(1, 9):
        for day in range(1, 13):
            at = datetime(2024, month, 1) + timedelta(days=day)
            for bonus in (False, True):
                for number in {rng.randint(month, month + 6) for _ in range(3)}:
                    rows.append((at, f"2024-{month:02}", number, bonus))
    balls = spark.createDataFrame(rows, "draw_date timestamp_ntz, year_month string, number int, is_powerball boolean").cache()
    expected = set()
    for bonus in (False, True):
        before = None
        for month in sorted({r[1] for r in rows}):
            scores = hot_cold_scores(balls.where(balls.year_month <= month), "bonus" if bonus else "white", 20)
            score = {r.number: r.score for r in scores.collect()}
            if not score:
                continue
            now = {(r.side, r.number) for r in hottest_coldest(scores, 3).collect()}
            if before is not None:
                expected |= {(bonus, month, side, n, "entered", round(score[n], 9)) for side, n in now - before}
                expected |= {(bonus, month, side, n, "left", round(score[n], 9)) for side, n in before - now}
            before = now
    found = {(*tuple(r)[:5], round(r.score, 9)) for r in hot_cold_shift_alerts(balls, 20, 3).collect()}
    assert found == expected and {r[4] for r in found} == {"entered", "left"}
