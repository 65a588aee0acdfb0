"""Subset-count scoring against brute force over every (ticket, draw row) pair."""

import random
from collections import Counter

import pytest

from drawlake.operators import backtest, clean, skew
from drawlake.rules import DEFAULT_RULES
from tests.helpers import records, tickets


def _random_tables(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(60):
        whites = rng.sample(range(1, 12), 5)
        if i % 11 == 0:
            whites[4] = whites[0]  # a repeated white in a draw
        if i % 13 == 0:
            whites[1] = 70  # a white no ticket can hold
        pb = rng.randint(1, 4) if i % 17 else 39
        text = " ".join(f"{x:02d}" for x in whites + [pb])
        rows.append((f"2020-{1 + i % 6:02d}-{1 + i % 27:02d}T00:00:{i % 3:02d}.000", text, "2"))
    rows += rows[:5]  # repeated landings
    picks = []
    for t in range(150):
        if t % 5 == 0:
            picks.append((t, [1, 2, 3, 4, 5], 1))  # the default pick, many times
        elif t % 23 == 0:
            picks.append((t, [1, 2, 3, 4], 1))  # invalid
        else:
            picks.append((t, rng.sample(range(1, 12), 5), rng.randint(1, 4)))
    picks += picks[:7]  # tickets landed twice
    return clean.normalize_draws(records(spark, rows)), tickets(spark, picks)


def _brute(draws, ticket_df, n):
    rows = draws.select("draw_date", "white", "pb").collect()
    if n is not None:
        latest = sorted({r.draw_date for r in rows}, reverse=True)[:n]
        rows = [r for r in rows if r.draw_date in set(latest)]
    valid = {}
    for t in ticket_df.collect():
        w = t.white
        if w is None or len(w) != 5 or len(set(w)) != 5 or not all(1 <= x <= 69 for x in w):
            continue
        if t.pb is None or not 1 <= t.pb <= 26:
            continue
        valid[t.ticket_id] = (set(w), t.pb)
    audit, best, per_ticket = Counter(), {}, Counter()
    for tid, (w, pb) in valid.items():
        top = (0, 0)
        for r in rows:
            pattern = (len(w & set(r.white)), int(pb == r.pb))
            top = max(top, pattern)
            label = (pattern[0], "PB" if pattern[1] else "No PB")
            audit[label] += 1
            per_ticket[(tid,) + label] += 1
        best[tid] = (top[0], "PB" if top[1] else "No PB")
    return audit, best, per_ticket


@pytest.mark.parametrize("n", [None, 3])
@pytest.mark.parametrize("salted", [False, True])
def test_scores_equal_brute_force(spark, monkeypatch, n, salted):
    if salted:
        # Force the shuffle path with the default pick spread over salts.
        monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(skew, "ROWS_PER_TASK", 3)
    draws, ticket_df = _random_tables(spark, 7)
    audit, best, per_ticket = _brute(draws, ticket_df, n)

    got_audit = {(r.white_matches, r.pb_match): r.pairs for r in backtest.match_pattern_audit(ticket_df, draws, n).collect()}
    assert len(got_audit) == 12
    assert {k: v for k, v in got_audit.items() if v} == dict(audit)

    got_best = {r.ticket_id: (r.white_matches, r.pb_match) for r in backtest.backtest_best_match(ticket_df, draws, n).collect()}
    assert got_best == best

    got_counts = {
        (r.ticket_id, r.white_matches, r.pb_match): r.pairs
        for r in backtest.ticket_pattern_counts(ticket_df, draws, n).collect()
    }
    assert got_counts == dict(per_ticket)


def test_distribution_sums_to_valid_tickets(spark):
    draws, ticket_df = _random_tables(spark, 3)
    _, best, _ = _brute(draws, ticket_df, 365)
    rows = backtest.best_match_distribution(ticket_df, draws, 365).collect()
    assert sum(r.tickets for r in rows) == len(best)
    assert dict(Counter(best.values())) == {(r.white_matches, r.pb_match): r.tickets for r in rows}
    order = [(r.white_matches, r.pb_match == "PB") for r in rows]
    assert order == sorted(order, reverse=True)


def test_no_draws_gives_zero_no_pb(spark):
    draws, ticket_df = _random_tables(spark, 5)
    rows = backtest.backtest_best_match(ticket_df, draws.limit(0), 365).collect()
    assert rows and all((r.white_matches, r.pb_match) == (0, "No PB") for r in rows)


def test_pattern_probabilities():
    weights = [w for _, _, w in DEFAULT_RULES.patterns()]
    # Pattern weights of 5 of 69 plus 1 of 26, w = 5 down to 0, PB then No PB.
    assert weights == [1, 25, 320, 8000, 20160, 504000, 416640, 10416000, 3176880, 79422000, 7624512, 190612800]
    assert sum(weights) == DEFAULT_RULES.combinations == 292201338
