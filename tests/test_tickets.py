from drawlake.operators import approx, tickets as tk
from tests.helpers import tickets


def _table(spark):
    return tickets(
        spark,
        [
            (1, [5, 4, 3, 2, 1], 6),
            (1, [5, 4, 3, 2, 1], 6),  # landed twice
            (2, [1, 2, 3, 4, 5], 6),
            (3, [1, 2, 3, 4], 6),
            (4, None, 6),
            (5, [1, 1, 2, 3, 4], 6),
            (6, [1, None, 2, 3, 4], 6),
            (7, [1, 2, 3, 4, 70], 6),
            (8, [1, 2, 3, 4, 5], 27),
            (9, [1, 2, 3, 4, 5], None),
            (10, [0, 2, 3, 4, 5], 6),
            (11, [9, 8, 7, 6, 5], 1),
        ],
    )


def test_rules_in_order(spark):
    got = {r.ticket_id: (r.failed_rule, r.white_sorted) for r in tk.validate_tickets(_table(spark)).collect()}
    assert got == {
        1: (None, [1, 2, 3, 4, 5]),
        2: (None, [1, 2, 3, 4, 5]),
        3: ("five_whites", None),
        4: ("five_whites", None),
        5: ("distinct_whites", None),
        6: ("white_range", None),
        7: ("white_range", None),
        8: ("bonus_range", None),
        9: ("bonus_range", None),
        10: ("white_range", None),
        11: (None, [5, 6, 7, 8, 9]),
    }


def test_rejections_and_picks(spark):
    t = _table(spark)
    assert {r.failed_rule: r.tickets for r in tk.ticket_rejections_by_rule(t).collect()} == {
        "five_whites": 2, "distinct_whites": 1, "white_range": 3, "bonus_range": 2,
    }
    assert [(r.white_sorted, r.pb, r.tickets) for r in tk.shared_picks(t).collect()] == [([1, 2, 3, 4, 5], 6, 2)]
    top = tk.popular_picks(t, 20).collect()
    assert [(r.rank, r.white_sorted, r.tickets) for r in top] == [(1, [1, 2, 3, 4, 5], 2), (2, [5, 6, 7, 8, 9], 1)]
    shares = {(r.is_powerball, r.number): r.share_pct for r in tk.pick_number_popularity(t).collect()}
    assert shares[(False, 1)] == 100 * 2 / 3
    assert sum(v for (pool, _), v in shares.items() if pool) == 100.0


def test_heavy_hitters_and_distinct_estimates(spark):
    t = _table(spark)
    heavy = {(tuple(r.white_sorted), r.pb): r.tickets_estimate for r in approx.approx_popular_picks(t, 0.4).collect()}
    assert heavy == {((1, 2, 3, 4, 5), 6): 2.0}
    assert approx.approx_distinct_picks(t).first()[0] == 2.0
