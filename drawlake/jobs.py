"""Ready-to-run jobs over a folder of landed tables.

Each function takes a session and the folder holding ``draw_records``,
``draw_pages`` and ``tickets`` (one Parquet table each) and returns the
result as a DataFrame, with the parameters the dashboard uses.  Jobs that
write tables put them in a fresh folder under the session's checkpoint
folder (``spark.checkpoint.dir``), which a cluster points at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from drawlake.operators import (
    approx,
    audit,
    backtest,
    clean,
    corrections,
    forward,
    frequency,
    hotcold,
    matching,
    pick_sets,
    presence,
    shifts,
    snapshot,
    tickets,
    versions,
)
from drawlake.plans import exports, load, refresh, reports, ticket_jobs, trends
from drawlake.plans.guards import reliable_checkpoint
from drawlake.session import ensure_checkpoint_dir
from drawlake.sources import health, pages
from drawlake.sources.tables import read_draw_pages, read_draw_records, read_tickets, scan_ordered_page, table_path
from drawlake.streaming import jobs as streams


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the session's checkpoint folder.

    A local session without a checkpoint folder gets one in the system's
    temporary folder; a cluster session must name a shared one.
    """
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_draw_records(spark, table_path(folder, "draw_records"))


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_draw_pages(spark, table_path(folder, "draw_pages"))


def _tickets(spark: SparkSession, folder: str) -> DataFrame:
    # Ticket jobs checkpoint their pick counts; make sure there is a place for them.
    ensure_checkpoint_dir(spark)
    return read_tickets(spark, table_path(folder, "tickets"))


def _draws(spark: SparkSession, folder: str) -> DataFrame:
    return clean.normalize_draws(_raw(spark, folder))


def _balls(spark: SparkSession, folder: str) -> DataFrame:
    return clean.explode_numbers(_draws(spark, folder))


def _draws_once(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned draws written once to the checkpoint folder, for jobs that read them in several passes."""
    ensure_checkpoint_dir(spark)
    return reliable_checkpoint(_draws(spark, folder))


def _ball_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ball counts per pool, timestamp and number, stored once for the trend jobs, which read them in several passes."""
    ensure_checkpoint_dir(spark)
    return reliable_checkpoint(clean.count_balls(_draws(spark, folder)))


def _current_draws(spark: SparkSession, folder: str) -> DataFrame:
    """The current draw table, from all landed records and refresh pages."""
    ensure_checkpoint_dir(spark)
    return reliable_checkpoint(snapshot.refresh_draw_snapshot(_raw(spark, folder), _pages(spark, folder)))


# Sources and cleaning.
def scan_ordered_page_job(spark, folder):
    return scan_ordered_page(_raw(spark, folder), limit=5000, offset=200)


def parse_draw_numbers_job(spark, folder):
    return clean.parse_draw_numbers(_raw(spark, folder))


def coerce_draw_fields_job(spark, folder):
    return clean.coerce_draw_fields(_raw(spark, folder))


def normalize_draws_job(spark, folder):
    return _draws(spark, folder)


def explode_numbers_job(spark, folder):
    return _balls(spark, folder)


def filter_numbers_job(spark, folder):
    return clean.filter_numbers(_balls(spark, folder), "white", [1, 23, 70])


def draw_parse_rejections_job(spark, folder):
    return clean.draw_parse_rejections(_raw(spark, folder))


def source_health_check_job(spark, folder):
    return health.source_health_check(_raw(spark, folder))


def ingest_draw_pages_job(spark, folder):
    out = work_dir(spark, "ingest_draw_pages")
    return load.load_draw_pages(_pages(spark, folder), f"{out}/records", f"{out}/quarantine")


def page_fetch_audit_job(spark, folder):
    return pages.page_fetch_audit(_pages(spark, folder))


def record_fetch_audit_job(spark, folder):
    return audit.record_fetch_audit(_raw(spark, folder))


def draw_pages_records_audit_job(spark, folder):
    ensure_checkpoint_dir(spark)
    return corrections.draw_pages_records_audit(_raw(spark, folder), _pages(spark, folder))


def repeated_draw_dates_job(spark, folder):
    return audit.repeated_draw_dates(_draws(spark, folder))


def draw_range_audit_job(spark, folder):
    return audit.draw_range_audit(_draws(spark, folder))


# Frequencies and trends.
def monthly_number_counts_job(spark, folder):
    return frequency.monthly_number_counts(_balls(spark, folder), "white")


def frequency_heatmap_job(spark, folder):
    return frequency.frequency_heatmap(_ball_counts(spark, folder), "white", weight="times")


def frequency_matrix_job(spark, folder):
    """The heat map with one column per white number."""
    return frequency.frequency_matrix(_ball_counts(spark, folder), "white", weight="times")


def monthly_draw_totals_job(spark, folder):
    return frequency.monthly_draw_totals(_balls(spark, folder), "white")


def win_percentage_job(spark, folder):
    return frequency.win_percentage(_balls(spark, folder), [1, 23, 69], "white")


def win_percentage_all_numbers_job(spark, folder):
    return frequency.win_percentage_all_numbers(_balls(spark, folder))


def number_frequency_job(spark, folder):
    return frequency.number_frequency(_balls(spark, folder))


def top_bottom_numbers_job(spark, folder):
    return frequency.top_bottom_numbers(_balls(spark, folder), 5, 1)


def top_bottom_trends_job(spark, folder):
    return frequency.top_bottom_trends(_ball_counts(spark, folder), 5, 1, weight="times")


def recent_draws_job(spark, folder):
    return frequency.recent_draws(_balls(spark, folder), 100, "white")


def recent_number_counts_job(spark, folder):
    return frequency.recent_number_counts(_balls(spark, folder), 100, "white")


def latest_draw_summary_job(spark, folder):
    return matching.latest_draw_summary(_draws(spark, folder))


def hot_cold_scores_job(spark, folder):
    return hotcold.hot_cold_scores(_ball_counts(spark, folder), "white", 100, weight="times")


def hot_cold_both_pools_job(spark, folder):
    return hotcold.hot_cold_both_pools(_ball_counts(spark, folder), 100, weight="times")


def hot_cold_both_pools_sweep_job(spark, folder):
    return hotcold.hot_cold_both_pools_sweep(_ball_counts(spark, folder), hotcold.DASHBOARD_WINDOWS, weight="times")


def hot_cold_window_sweep_job(spark, folder):
    return hotcold.hot_cold_window_sweep(_ball_counts(spark, folder), hotcold.DASHBOARD_WINDOWS, "white", weight="times")


def walk_forward_hot_cold_job(spark, folder):
    return hotcold.walk_forward_hot_cold(_ball_counts(spark, folder), 100, "white", weight="times")


def hottest_coldest_job(spark, folder):
    return hotcold.hottest_coldest(hotcold.hot_cold_scores(_ball_counts(spark, folder), "white", 100, weight="times"), 10)


def strongest_signals_job(spark, folder):
    return hotcold.strongest_signals(hotcold.hot_cold_scores(_ball_counts(spark, folder), "white", 100, weight="times"), 60)


def hot_cold_report_job(spark, folder):
    return reports.hot_cold_report(_ball_counts(spark, folder), "white", 100, 10, 60, weight="times")


def approx_distinct_draws_per_month_job(spark, folder):
    return approx.approx_distinct_draws_per_month(_balls(spark, folder), "white")


def approx_win_percentage_job(spark, folder):
    return approx.approx_win_percentage(_balls(spark, folder))


def number_streaks_job(spark, folder):
    return presence.number_streaks(_draws_once(spark, folder))


def number_correlation_job(spark, folder):
    ensure_checkpoint_dir(spark)
    return presence.number_correlation(_draws(spark, folder))


def hot_cold_shift_alerts_job(spark, folder):
    """On the current draws, corrections included."""
    return shifts.hot_cold_shift_alerts(reliable_checkpoint(clean.count_balls(_current_draws(spark, folder))), 100, 10, "times")


def hot_cold_forward_test_job(spark, folder):
    return forward.hot_cold_forward_test(_ball_counts(spark, folder), 100, 10, "times")


# Tickets.
def validate_tickets_job(spark, folder):
    return tickets.validate_tickets(_tickets(spark, folder))


def ticket_rejections_by_rule_job(spark, folder):
    return tickets.ticket_rejections_by_rule(_tickets(spark, folder))


def popular_picks_job(spark, folder):
    return tickets.popular_picks(_tickets(spark, folder), 20)


def shared_picks_job(spark, folder):
    return tickets.shared_picks(_tickets(spark, folder))


def pick_number_popularity_job(spark, folder):
    return tickets.pick_number_popularity(_tickets(spark, folder))


def frequent_pick_sets_job(spark, folder):
    return pick_sets.frequent_pick_sets(_tickets(spark, folder), 200)


def approx_popular_picks_job(spark, folder):
    return approx.approx_popular_picks(_tickets(spark, folder), 0.01)


def approx_distinct_picks_job(spark, folder):
    return approx.approx_distinct_picks(_tickets(spark, folder))


def match_exact_job(spark, folder):
    return matching.match_exact(_tickets(spark, folder), _draws_once(spark, folder))


def ticket_match_counts_job(spark, folder):
    return matching.ticket_match_counts(_tickets(spark, folder), _draws_once(spark, folder))


def latest_draw_ticket_patterns_job(spark, folder):
    return matching.latest_draw_ticket_patterns(_tickets(spark, folder), _draws_once(spark, folder))


def backtest_best_match_job(spark, folder):
    return backtest.backtest_best_match(_tickets(spark, folder), _draws_once(spark, folder), 365)


def backtest_full_history_job(spark, folder):
    return backtest.backtest_best_match(_tickets(spark, folder), _draws_once(spark, folder), None)


def best_match_distribution_job(spark, folder):
    return backtest.best_match_distribution(_tickets(spark, folder), _draws_once(spark, folder), 365)


def approx_best_match_distribution_job(spark, folder):
    return approx.approx_best_match_distribution(_tickets(spark, folder), _draws_once(spark, folder), 365)


def ticket_pattern_counts_job(spark, folder):
    return backtest.ticket_pattern_counts(_tickets(spark, folder), _draws_once(spark, folder), 365)


def match_pattern_audit_job(spark, folder):
    return backtest.match_pattern_audit(_tickets(spark, folder), _draws_once(spark, folder), 365)


def pattern_audit_full_history_job(spark, folder):
    return backtest.match_pattern_audit(_tickets(spark, folder), _draws_once(spark, folder), None)


# Stored tables and exports.
def load_draw_history_job(spark, folder):
    out = work_dir(spark, "load_draw_history")
    return load.load_draw_history(_raw(spark, folder), f"{out}/draws", f"{out}/quarantine", refresh=True)


def refresh_draw_snapshot_job(spark, folder):
    out = work_dir(spark, "refresh_draw_snapshot")
    return refresh.write_snapshot(_raw(spark, folder), _pages(spark, folder), out)


def refresh_monthly_trends_job(spark, folder):
    return trends.refresh_monthly_trends(
        _raw(spark, folder), _pages(spark, folder), work_dir(spark, "refresh_monthly_trends")
    )


def draw_version_history_job(spark, folder):
    path = work_dir(spark, "draw_version_history")
    versions.draw_version_history(_raw(spark, folder), _pages(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def incremental_draw_refresh_job(spark, folder):
    out = work_dir(spark, "incremental_draw_refresh")
    return refresh.incremental_draw_refresh(_raw(spark, folder), _pages(spark, folder), out)


def export_draws_csv_job(spark, folder):
    return exports.export_draws_csv(_draws(spark, folder), work_dir(spark, "export_draws_csv"))


def export_long_csv_job(spark, folder):
    return exports.export_long_csv(_balls(spark, folder), work_dir(spark, "export_long_csv"))


def check_ticket_table_job(spark, folder):
    out = work_dir(spark, "check_ticket_table")
    return ticket_jobs.check_ticket_table(
        _tickets(spark, folder), _draws(spark, folder), f"{out}/matches", f"{out}/quarantine"
    )


def backtest_ticket_table_job(spark, folder):
    out = work_dir(spark, "backtest_ticket_table")
    return ticket_jobs.backtest_ticket_table(
        _tickets(spark, folder), _draws_once(spark, folder), f"{out}/best", f"{out}/distribution", f"{out}/quarantine"
    )


def settle_tickets_job(spark, folder):
    out = work_dir(spark, "settle_tickets")
    return ticket_jobs.settle_ticket_table(
        _tickets(spark, folder), _current_draws(spark, folder), f"{out}/settled", f"{out}/quarantine"
    )


def dashboard_refresh_job(spark, folder):
    return reports.dashboard_refresh(_draws_once(spark, folder), work_dir(spark, "dashboard_refresh"))


# Streams: each run processes everything landed so far, then stops.
def _stream_dirs(spark, name):
    out = work_dir(spark, name)
    return f"{out}/out", f"{out}/checkpoint"


def stream_clean_draws_job(spark, folder):
    out, cp = _stream_dirs(spark, "stream_clean_draws")
    return streams.stream_clean_draws(spark, table_path(folder, "draw_records"), out, cp)


def stream_page_ingest_job(spark, folder):
    out, cp = _stream_dirs(spark, "stream_page_ingest")
    return streams.stream_page_ingest(spark, table_path(folder, "draw_pages"), out, cp)


def stream_refresh_snapshot_job(spark, folder):
    out, cp = _stream_dirs(spark, "stream_refresh_snapshot")
    return streams.stream_refresh_snapshot(
        spark, table_path(folder, "draw_records"), table_path(folder, "draw_pages"), out, cp
    )


def stream_monthly_counts_job(spark, folder):
    out, cp = _stream_dirs(spark, "stream_monthly_counts")
    return streams.stream_monthly_counts(spark, table_path(folder, "draw_records"), out, cp)


def stream_monthly_draw_totals_job(spark, folder):
    out, cp = _stream_dirs(spark, "stream_monthly_draw_totals")
    return streams.stream_monthly_draw_totals(spark, table_path(folder, "draw_records"), out, cp)


def stream_number_frequency_job(spark, folder):
    out, cp = _stream_dirs(spark, "stream_number_frequency")
    return streams.stream_number_frequency(spark, table_path(folder, "draw_records"), out, cp)


def stream_hot_cold_job(spark, folder):
    out, cp = _stream_dirs(spark, "stream_hot_cold")
    return streams.stream_hot_cold(spark, table_path(folder, "draw_records"), out, cp)


def stream_latest_draw_job(spark, folder):
    out, cp = _stream_dirs(spark, "stream_latest_draw")
    return streams.stream_latest_draw(spark, table_path(folder, "draw_records"), out, cp)


def stream_dedup_tickets_job(spark, folder):
    out, cp = _stream_dirs(spark, "stream_dedup_tickets")
    return streams.stream_dedup_tickets(spark, table_path(folder, "tickets"), out, cp)


def stream_ticket_validation_job(spark, folder):
    out, cp = _stream_dirs(spark, "stream_ticket_validation")
    return streams.stream_ticket_validation(spark, table_path(folder, "tickets"), out, cp)


def stream_ticket_matches_job(spark, folder):
    out, cp = _stream_dirs(spark, "stream_ticket_matches")
    return streams.stream_ticket_matches(spark, table_path(folder, "tickets"), _draws_once(spark, folder), out, cp)
