from datetime import datetime, timezone

from drawlake import schemas
from drawlake.plans.load import load_draw_pages

AT = datetime(2026, 9, 1, tzinfo=timezone.utc)

# Page bodies made up for the test, with the faults a landing can hold.
BODIES = [
    (1, 0, '[{"draw_date": "2026-09-01T00:00:00.000", "winning_numbers": "01 02 03 04 05 06", "multiplier": 2, ":id": "x"},'
           ' null, {"draw_date": "2026-09-02T00:00:00.000", "multiplier": null}]'),
    (2, 0, '[{"draw_date": "2026-09-01T00:00:00.000", "winning_numbers": "01 02 03 04 05 06", "multiplier": 2, ":id": "x"},'
           ' null, {"draw_date": "2026-09-02T00:00:00.000", "multiplier": null}]'),
    (3, 3, "﻿\n[]"),
    (4, 6, None),
    (5, 6, '[{"draw_date": "2026-09-0'),
    (6, 6, "<html><body>error</body></html>"),
    (7, 6, '{"error": true, "message": "busy"}'),
    (8, 6, '  [{"draw_date": "caf\\u00e9", "winning_numbers": " 1 2 "}]  '),
]


def _pages(spark):
    return spark.createDataFrame([(pid, 9, AT, off, body) for pid, off, body in BODIES], schemas.DRAW_PAGES)


def test_odd_arrays_and_numbers(spark, tmp_path):
    # Bodies made up for the test.
    bodies = [
        '[1, "x", [2], {"draw_date": "a", "multiplier": 2.50}, {"multiplier" : 1e1 }]',
        '[{"draw_date": "a"}] []',
        "[{'draw_date': 'a'}]",
        '[{"draw_date": "a"}], [{"draw_date": "b"}]',
        r'[{"draw_date": "\"multiplier\": 7, ", "other": {"multiplier": 3}}]',
    ]
    landed = spark.createDataFrame([(i, 9, AT, i, body) for i, body in enumerate(bodies)], schemas.DRAW_PAGES)
    records = load_draw_pages(landed, str(tmp_path / "records"), str(tmp_path / "quarantine"))
    got = sorted((r.page_id, r.record_index, r.draw_date, r.multiplier) for r in records.collect())
    assert got == [(0, 3, "a", "2.50"), (0, 4, None, "1e1"), (4, 0, '"multiplier": 7, ', None)]
    assert sorted(r.page_id for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()) == [1, 2, 3]
