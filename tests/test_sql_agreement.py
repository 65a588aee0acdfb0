"""Queries compared with their DuckDB SQL on the smallest tables and on the odd-rows tables."""

import os

import duckdb
import pytest

from drawlake import jobs
from drawlake.oracles import ORACLE_SQL


def _normal(rows):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, tables_dir, folder, name):
    path = os.path.join(tables_dir, folder)
    con = duckdb.connect()
    for table in ("draw_records", "draw_pages", "tickets"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/{table}.parquet')")
    expected = con.execute(ORACLE_SQL[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, f"{name}_job")(spark, path).collect()]
    assert _normal(got) == _normal(expected)
