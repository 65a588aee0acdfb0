import random
from datetime import datetime, timedelta, timezone

from drawlake import schemas
from drawlake.operators import settle
from drawlake.plans.ticket_jobs import settle_ticket_table

START = datetime(2025, 10, 30)  # around the end of daylight saving time in the session's zone


def _brute(tickets, draws):
    """Every valid ticket compared with every draw."""
    found = {}
    for ticket_id, entered, white, pb in tickets:
        if not white or len(set(white)) != 5 or not 1 <= min(white) <= max(white) <= 69 or not 1 <= pb <= 26:
            continue
        later = [at for at, _, _ in draws if at > entered]
        at = min(later, default=None)
        patterns = [(len(set(white) & set(w)), b == pb) for day, w, b in draws if day == at]
        best = max(patterns, default=None)
        found[ticket_id] = (at, best and best[0], best and ("PB" if best[1] else "No PB"))
    return found


def test_settled_tickets_match_every_draw_compared(spark, tmp_path):
    rng = random.Random(5)
    pick = lambda: [rng.randint(1, 20) for _ in range(5)]
    draws = [(START + timedelta(hours=7 * rng.randint(0, 40)), pick(), rng.randint(1, 3)) for _ in range(60)]
    crowded = START + timedelta(hours=500)
    draws += [(crowded, pick(), rng.randint(1, 30)) for _ in range(3 * settle.FEW_DRAWS)] + draws[:5]
    moments = [START + timedelta(hours=rng.randint(-5, 505), microseconds=rng.randint(0, 1)) for _ in range(300)]
    moments += [at for at, _, _ in draws[:20]] + [crowded - timedelta(microseconds=1)] * 200 + [crowded]
    tickets = [(i, at, rng.sample(range(1, 21), 5), rng.randint(1, 3)) for i, at in enumerate(moments)]
    tickets += [tickets[3], (900, START, [1, 1, 2, 3, 4], 5), (900, START, [1, 1, 2, 3, 4], 5), (901, START, None, 5)]

    utc = [(i, at.replace(tzinfo=timezone.utc), white, pb) for i, at, white, pb in tickets]
    table = spark.createDataFrame(utc, schemas.TICKETS).repartition(5)
    drawn = spark.createDataFrame(draws, "draw_date timestamp_ntz, white array<int>, pb int")
    settled = settle_ticket_table(table, drawn, str(tmp_path / "settled"), str(tmp_path / "invalid"))
    assert settled.columns == ["ticket_id", "draw_date", "white_matches", "pb_match"]
    rows = settled.collect()
    assert {r.ticket_id: tuple(r)[1:] for r in rows} == _brute(tickets, draws) and len(rows) == len(moments)
    assert any(r.draw_date is None for r in rows)
    invalid = [(r.ticket_id, r.failed_rule) for r in spark.read.parquet(str(tmp_path / "invalid")).collect()]
    assert sorted(invalid) == [(900, "distinct_whites"), (901, "five_whites")]


def test_without_draws_all_tickets_are_open(spark, tmp_path):
    table = spark.createDataFrame([(1, START.replace(tzinfo=timezone.utc), [1, 2, 3, 4, 5], 6)], schemas.TICKETS)
    nothing = spark.createDataFrame([], "draw_date timestamp_ntz, white array<int>, pb int")
    settled = settle_ticket_table(table, nothing, str(tmp_path / "settled"), str(tmp_path / "invalid"))
    assert [tuple(r) for r in settled.collect()] == [(1, None, None, None)]
