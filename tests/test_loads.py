"""Batch appends, upserts and season partitions survive restarts and repeats."""

from __future__ import annotations

import tempfile
from collections import Counter

from compare import data_dir
from pyspark.sql import functions as F

from pitwall.operators.specs import RESULTS, clean_table
from pitwall.plans import loads
from pitwall.sources.files import read_source


def _root() -> str:
    return tempfile.mkdtemp(prefix="pitwall-test-load-")


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_incremental_load_equals_full_clean_under_any_split(spark):
    raw = read_source(spark, data_dir("odd"), "results").withColumn("_i", F.col("_metadata.row_index"))
    want = _rows(clean_table(raw.drop("_i"), RESULTS))
    parts = [raw.where(F.col("_i") % 3 == k).drop("_i") for k in range(3)]
    root = _root()
    # First delivery stops after two batches; the restart replays batch "1" and adds "2".
    loads.incremental_results_load(spark, root, [("0", parts[0]), ("1", parts[1])])
    got = loads.incremental_results_load(spark, root, [("0", parts[0]), ("1", parts[1]), ("2", parts[2])])
    assert _rows(got) == want
    # A batch rewritten after a stop mid-batch (ledger not updated) gives the same table.
    loads.append_batch(spark, root, "2", parts[2])
    assert _rows(loads.trusted_results(spark, root)) == want


def test_incremental_load_skips_rows_already_loaded(spark):
    raw = read_source(spark, data_dir("sf0.001"), "results")
    root = _root()
    got = loads.incremental_results_load(spark, root, [("a", raw), ("b", raw)])
    assert _rows(got) == _rows(clean_table(raw, RESULTS))


def test_upsert_keeps_last_delivered_version(spark):
    cols = RESULTS.raw_columns
    schema = ", ".join(f"{c} string" for c in cols)

    def row(result_id, points, status, seq):
        values = {"resultId": result_id, "raceId": "1", "driverId": "1", "constructorId": "1",
                  "points": points, "statusId": status}
        return tuple(values.get(c) for c in cols) + (seq,)

    # Made-up deliveries for the test: a later correction of result 1 and a row without an id.
    first = spark.createDataFrame([row("1", "10", "1", 0), row("2", "8", "1", 1), row("1", "10", "1", 2)],
                                  schema + ", seq int")
    correction = spark.createDataFrame([row("1", "0", "2", 0), row(None, "5", "1", 1)], schema + ", seq int")
    root = _root()
    loads.merge_results(spark, root, 1, first, order="seq")
    merged = loads.merge_results(spark, root, 2, correction, order="seq")
    got = {r.res_resultId: (r.res_points, r.res_statusId) for r in merged.collect()}
    assert got == {1: (0.0, 2), 2: (8.0, 1)}
    again = loads.merge_results(spark, root, 2, correction, order="seq")
    assert _rows(again) == _rows(merged)
    older = loads.merge_results(spark, root, 1, first, order="seq")
    assert _rows(older) == _rows(merged)


def test_season_partitions_replace_only_rewritten_seasons(spark):
    from pitwall.plans.cleaning import cleaned

    src = data_dir("odd")
    df = loads.results_with_season(cleaned(spark, src, "results"), cleaned(spark, src, "races"))
    path = f"{_root()}/by_season"
    loads.write_season_partitioned(df, path)
    full = _rows(loads.read_season_partitioned(spark, path))
    assert full == _rows(df)
    season = df.where("season IS NOT NULL").select("season").first()[0]
    loads.write_season_partitioned(df.where(F.col("season") == season).limit(1), path, [season])
    after = loads.read_season_partitioned(spark, path)
    assert after.where(F.col("season") == season).count() == 1
    assert _rows(after.where(F.col("season") != season)) == _rows(df.where(F.col("season") != season))
    assert after.where(F.col("season").isNull()).count() == df.where(F.col("season").isNull()).count()
    one = loads.read_season_partitioned(spark, path, season)
    assert "PartitionFilters: [isnotnull(season" in one._jdf.queryExecution().executedPlan().toString()


def test_upsert_of_whole_table_matches_last_row_per_id(spark):
    from pitwall.operators.specs import spec_projection

    raw = read_source(spark, data_dir("odd"), "results")
    rows = raw.select(*spec_projection(raw, RESULTS), F.col("_metadata.row_index").alias("_i")).collect()
    last = {}
    for r in sorted(rows, key=lambda r: r["_i"]):
        if r["res_resultId"] is not None:
            last[r["res_resultId"]] = tuple(r)[:-1]
    got = loads.merge_results(spark, _root(), 1, raw)
    assert _rows(got) == Counter(last.values())


def test_small_correction_rewrites_only_its_bucket(spark):
    raw = read_source(spark, data_dir("sf0.001"), "results")
    root = _root()
    before = _rows(loads.merge_results(spark, root, 1, raw))
    first = loads._manifest(spark, root)
    one = raw.limit(1).withColumn("points", F.lit("99"))
    after = loads.merge_results(spark, root, 2, one)
    second = loads._manifest(spark, root)
    changed = {b for b in second if second[b] != first.get(b)}
    assert len(changed) == 1
    rid = one.select("resultId").first()[0]
    assert {r.res_points for r in after.where(F.col("res_resultId") == rid).collect()} == {99.0}
    assert sum(after.where(F.col("res_resultId") != rid).groupBy().count().first()) == sum(
        n for row, n in before.items() if row[0] != rid
    )
