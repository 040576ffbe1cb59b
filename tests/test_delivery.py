"""Late deliveries against a direct walk over each file in row order."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
from compare import data_dir

from pitwall.plans.cleaning import cleaned
from pitwall.plans.delivery import late_delivery_report, late_rows
from pitwall.sources.files import read_source


def _walk(path, calendar):
    ids = pq.read_table(path, columns=["raceId"]).column("raceId").to_pylist()
    seen, out = None, Counter()
    for rid in ids:
        if rid not in calendar:
            continue
        date, season = calendar[rid]
        late = seen is not None and date < seen
        out[(season, late)] += 1
        seen = date if seen is None or date > seen else seen
    return out


def test_late_rows_match_a_sequential_walk(spark):
    src = data_dir("sf0.01")
    races = cleaned(spark, src, "races")
    calendar = {}
    for r in races.groupBy("races_raceId").agg({"races_date": "min", "races_year": "min"}).collect():
        if r["min(races_date)"] is not None:
            calendar[r["races_raceId"]] = (r["min(races_date)"], r["min(races_year)"])
    for table in ("results", "pit_stops"):
        got = Counter(
            (r.season, r.late) for r in late_rows(read_source(spark, src, table), races, chunk_rows=700).collect()
        )
        assert got == _walk(f"{src}/{table}.parquet", calendar)


def test_report_counts_add_up(spark):
    src = data_dir("odd")
    report = late_delivery_report(spark, src).collect()
    assert {r.table_name for r in report} >= {"results", "lap_times"}
    assert all(0 <= r.late_rows <= r.rows for r in report)


def test_no_table_is_sent_whole_to_every_task(spark):
    plan = late_delivery_report(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan
