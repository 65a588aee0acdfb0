"""SQL statements (DuckDB dialect) stating what some queries return.

Each statement reads the landed tables as views named ``draw_records``,
``draw_pages`` and ``tickets``; it lives beside the query's code and the
tests run it beside the Spark query.
"""

from drawlake.operators.tickets import SHARED_PICKS_SQL, TICKET_REJECTIONS_BY_RULE_SQL
from drawlake.sources.health import SOURCE_HEALTH_CHECK_SQL

ORACLE_SQL: dict[str, str] = {
    "source_health_check": SOURCE_HEALTH_CHECK_SQL,
    "ticket_rejections_by_rule": TICKET_REJECTIONS_BY_RULE_SQL,
    "shared_picks": SHARED_PICKS_SQL,
}
