"""Approximate counts against the exact ones, on landed tables."""

import pytest

from drawlake import jobs


@pytest.mark.parametrize(
    ("estimated", "exact", "keys", "estimate", "value"),
    [
        (jobs.approx_win_percentage_job, jobs.win_percentage_all_numbers_job,
         ["is_powerball", "year_month", "number"], "win_pct_estimate", "win_pct"),
        (jobs.approx_distinct_draws_per_month_job, jobs.monthly_draw_totals_job, ["year_month"], "draws_estimate", None),
    ],
)
def test_every_monthly_estimate_is_close(spark, tables_dir, estimated, exact, keys, estimate, value):
    folder = f"{tables_dir}/sf0.01"
    wanted = exact(spark, folder)
    value = value or next(c for c in wanted.columns if c not in keys)
    truth = {tuple(r[k] for k in keys): r[value] for r in wanted.collect()}
    found = {tuple(r[k] for k in keys): r[estimate] for r in estimated(spark, folder).collect()}
    assert found.keys() == truth.keys()
    assert all(abs(found[k] - truth[k]) <= 0.05 * truth[k] for k in truth)


def test_best_match_shares_are_close(spark, tables_dir):
    folder = f"{tables_dir}/sf0.001"
    found = {(r[0], r[1]): r["pct_estimate"] for r in jobs.approx_best_match_distribution_job(spark, folder).collect()}
    exact = {(r[0], r[1]): r["pct"] for r in jobs.best_match_distribution_job(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - pct) <= 0.1 * pct for k, pct in exact.items() if pct >= 1)
