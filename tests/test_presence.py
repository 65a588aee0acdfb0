import math
import random
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from drawlake.operators.presence import number_correlation, number_streaks
from drawlake.rules import Rules

START = datetime(2024, 1, 1)
SCHEMA = "draw_date timestamp_ntz, year_month string, white array<int>, pb int"


def _draws(spark, rows):
    table = [(START + timedelta(days=day), "2024-01", white, pb) for day, white, pb in rows]
    return spark.createDataFrame(table, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def history():
    """Few numbers, so that runs of draws cross the ranges; 1 is always drawn, 9 only once, and some draws repeat."""
    rng = random.Random(11)
    rows = [(day, [1, 2 if 20 < day < 70 else 3, *rng.choices(range(3, 8), k=3)], 1 + (day > 40)) for day in range(120)]
    rows[60] = (60, [1, 2, 9, 4, 70], 2)
    return rows + rows[10:20] + [(5, [1, 4, 5, 6, 7], 3)]


def _held(rows, pool):
    held = {}
    for day, white, pb in rows:
        held.setdefault(day, set()).update([pb] if pool else white)
    return [held[day] for day in sorted(held)]


def test_streaks_and_gaps(spark, history):
    expected = set()
    for pool in (False, True):
        held = _held(history, pool)
        for number in set().union(*held):
            text = "".join("x" if number in draw else "." for draw in held)
            streak, gap = (max(map(len, text.replace(other, " ").split()), default=0) for other in (".", "x"))
            last = text.rindex("x")
            expected.add((pool, number, streak, gap, len(text) - 1 - last, START + timedelta(days=last)))
    found = number_streaks(_draws(spark, history))
    assert {tuple(r) for r in found.collect()} == expected
    assert number_streaks(_draws(spark, history).limit(0)).count() == 0


def test_correlation_of_all_pairs(spark, history):
    rules = Rules(white_pool=12)
    held = _held(history, False)
    count = lambda *numbers: sum(draw.issuperset(numbers) for draw in held)
    found = {(r.number_a, r.number_b): (r.draws_together, r.correlation) for r in number_correlation(_draws(spark, history), rules).collect()}
    pool = set(combinations(range(1, 13), 2))
    assert found.keys() == pool | {p for draw in held for p in combinations(sorted(draw), 2)} and (1, 70) in found
    for (a, b), (together, correlation) in found.items():
        n, one, other, both = len(held), count(a), count(b), count(a, b)
        root = math.sqrt(one * (n - one) * other * (n - other))
        assert together == both
        assert correlation is None if not root else correlation == pytest.approx((n * both - one * other) / root)
    nothing = number_correlation(_draws(spark, history).limit(0), rules).collect()
    assert len(nothing) == len(pool) and {(r.draws_together, r.correlation) for r in nothing} == {(0, None)}
