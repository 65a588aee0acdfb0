import pytest
from pyspark.sql import functions as F

from drawlake.operators import backtest, clean, frequency, hotcold
from tests.helpers import FOUR_DRAWS, records, tickets


@pytest.fixture()
def draws(spark):
    return clean.normalize_draws(records(spark, FOUR_DRAWS))


@pytest.fixture()
def balls(draws):
    return clean.explode_numbers(draws)


def test_long_form_has_six_rows_per_draw(balls):
    assert balls.count() == 24
    assert balls.filter("is_powerball").count() == 4


def test_heatmap_cells(balls):
    cells = {(r.year_month, r.number): r["count"] for r in frequency.frequency_heatmap(balls, "white").collect()}
    assert len(cells) == 2 * 11
    assert cells[("2020-01", 2)] == 2
    assert cells[("2020-02", 10)] == 0
    assert sum(v for (m, _), v in cells.items() if m == "2020-01") == 5 * 2


def test_win_percentage_is_sparse(balls):
    rows = frequency.win_percentage(balls, [10], "white").collect()
    assert [(r.year_month, r.number, r.win_pct) for r in rows] == [("2020-01", 10, 50.0)]


def test_top_and_bottom(balls):
    rows = frequency.top_bottom_numbers(balls).collect()
    side = {}
    for r in rows:
        side.setdefault((r.is_powerball, r.side), []).append((r.position, r.number))
    assert [n for _, n in sorted(side[(False, "top")])] == [1, 2, 3, 4, 5]
    assert [n for _, n in sorted(side[(False, "bottom")])] == [11, 20, 21, 22, 23]
    assert [n for _, n in sorted(side[(True, "top")])] == [6]
    assert [n for _, n in sorted(side[(True, "bottom")])] == [7]


def test_hot_cold_window_two(balls):
    scores = {r.number: r for r in hotcold.hot_cold_scores(balls, "white", 2).collect()}
    assert scores[1].score == pytest.approx(0.0, abs=1e-6)
    assert scores[2].score == pytest.approx(-0.816497, abs=1e-6)
    assert scores[10].score == pytest.approx(-0.816497, abs=1e-6)
    assert scores[20].score == pytest.approx(0.816497, abs=1e-6)


def test_hot_cold_window_edges(balls):
    assert all(r.score == 0 for r in hotcold.hot_cold_scores(balls, "white", 4).collect())
    assert hotcold.hot_cold_scores(balls, "white", 5).count() == 0
    with pytest.raises(ValueError):
        hotcold.hot_cold_scores(balls, "white", 0)


def test_sweep_agrees_with_single_runs(balls):
    sweep = hotcold.hot_cold_window_sweep(balls, [1, 2, 3, 4, 5])
    for w in (1, 2, 3, 4):
        single = {r.number: r.score for r in hotcold.hot_cold_scores(balls, "white", w).collect()}
        got = {r.number: r.score for r in sweep.filter(F.col("window") == w).collect()}
        assert got == pytest.approx(single)
    assert sweep.filter(F.col("window") == 5).count() == 0


def test_walk_forward_last_month_equals_whole_history(balls):
    walk = hotcold.walk_forward_hot_cold(balls, 2)
    last = {r.number: r.score for r in walk.filter(F.col("as_of_month") == "2020-02").collect()}
    whole = {r.number: r.score for r in hotcold.hot_cold_scores(balls, "white", 2).collect()}
    assert last == pytest.approx(whole)
    jan = {r.number: r.score for r in walk.filter(F.col("as_of_month") == "2020-01").collect()}
    jan_only = {r.number: r.score for r in hotcold.hot_cold_scores(balls.filter("year_month = '2020-01'"), "white", 2).collect()}
    assert jan == pytest.approx(jan_only)


def test_best_match_prefers_white_matches(spark, draws):
    t = tickets(spark, [(1, [1, 2, 10, 40, 41], 6)])
    row = backtest.backtest_best_match(t, draws, None).first()
    assert (row.white_matches, row.pb_match) == (3, "No PB")


def test_duplicated_row_raises_counts_not_rates(spark):
    doubled = clean.explode_numbers(clean.normalize_draws(records(spark, FOUR_DRAWS + [FOUR_DRAWS[0]])))
    once = clean.explode_numbers(clean.normalize_draws(records(spark, FOUR_DRAWS)))
    jan = lambda b: {r.number: r["count"] for r in frequency.monthly_number_counts(b).filter("year_month = '2020-01'").collect()}
    assert jan(doubled)[2] == jan(once)[2] + 1
    rates = lambda b: sorted(tuple(r) for r in frequency.win_percentage_all_numbers(b).collect())
    assert rates(doubled) == rates(once)
