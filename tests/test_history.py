"""Draw versions, stored trends, frequent sets and the forward test beside plain versions of the same."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest

from drawlake import schemas
from drawlake.operators.clean import count_balls, explode_numbers
from drawlake.operators.forward import hot_cold_forward_test
from drawlake.operators.hotcold import hot_cold_scores, hottest_coldest
from drawlake.operators.pick_sets import frequent_pick_sets
from drawlake.operators.versions import draw_version_history
from drawlake.plans.trends import refresh_monthly_trends
from tests.helpers import records, tickets


def _t(day):
    return datetime(2026, 1, day, tzinfo=timezone.utc)


def test_versions_of_a_draw(spark):
    # Made up for the test: one timestamp in six runs; the run's number is also its day.
    day, numbers = "2020-01-04T00:00:00.000", lambda n: f"{n:02} 62 63 64 65 06"
    content = {1: [(1, "2"), (2, None)], 2: [(2, None), (1, "2.0"), (1, "2")], 3: [(1, "2")], 4: [(1, None)], 5: [(1, None)], 6: [(1, "2")]}
    raw = records(spark, [(day, numbers(n), m, run, i, _t(run)) for run, rows in content.items() for i, (n, m) in enumerate(rows)])
    found = draw_version_history(raw, spark.createDataFrame([], schemas.DRAW_PAGES)).collect()
    got = sorted((r.version, r.nums[0], r.multiplier or 0, r.fetch_id) for r in found)
    assert got == [(1, 1, 2.0, 1), (1, 2, 0, 1), (2, 1, 2.0, 3), (3, 1, 0, 4), (4, 1, 2.0, 6)]
    spans = {(r.version, r.valid_from, r.valid_to) for r in found}
    starts = {r.version: r.valid_from for r in found}
    assert spans == {(v, starts[v], starts.get(v + 1)) for v in starts}


def test_sets_of_numbers_chosen_together(spark):
    rng = random.Random(2)
    rows = [(i, rng.sample(range(1, 15), 5), 6) for i in range(300)] + [(i, [5, 4, 3, 2, 69], 7) for i in range(300, 330)]
    held = Counter(s for _, white, _ in rows for size in range(2, 6) for s in combinations(sorted(white), size))
    found = {tuple(r.whites): r for r in frequent_pick_sets(tickets(spark, [*rows, rows[0], (999, [1, 1, 2, 3, 4], 6)]), 50).collect()}
    assert {s: r.tickets for s, r in found.items()} == {s: n for s, n in held.items() if n * 50 >= len(rows)}
    pair = found[(2, 69)]
    assert pair.share_pct == pytest.approx(100 * 30 / 330) and pair.times_chance == pytest.approx(30 / 330 * 2346 / 10)


def test_forward_test(spark):
    rng = random.Random(9)
    rows = [
        (datetime(2024, month, 1) + timedelta(days=day), f"2024-{month:02}", rng.sample(range(1, 30), 5), rng.randint(1, 9))
        for month in (1, 2, 3, 5, 6) for day in range(12)
    ]
    rows += rows[-3:]  # repeated rows
    draws = spark.createDataFrame(rows, "draw_date timestamp_ntz, year_month string, white array<int>, pb int")
    balls = explode_numbers(draws).cache()
    expected, months = set(), sorted({r[1] for r in rows})
    for month, test_month in zip(months, months[1:]):
        tested = {at: (set(white), {pb}) for at, label, white, pb in rows if label == test_month}
        for pool in (False, True):
            scores = hot_cold_scores(balls.where(balls.year_month <= month), "bonus" if pool else "white", 20)
            sides = hottest_coldest(scores, 4).collect()
            for side in {r.side for r in sides}:
                numbers = [r.number for r in sides if r.side == side]
                hits = sum(n in held[pool] for held in tested.values() for n in numbers)
                expected.add((pool, month, side, test_month, len(numbers), len(tested), hits))
    found = hot_cold_forward_test(count_balls(draws), 20, 4, "times").collect()
    assert {tuple(r)[:7] for r in found} == expected
    assert all(r.hit_pct == pytest.approx(100 * r.hits / (r.numbers * r.draws)) for r in found)
    assert {round(r.chance_pct, 6) for r in found} == {round(500 / 69, 6), round(100 / 26, 6)}
