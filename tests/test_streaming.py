"""Streaming jobs: restarts resume without loss or repeats; late repeats are dropped."""

from __future__ import annotations

import tempfile
from collections import Counter

from compare import data_dir
from pyspark.sql import functions as F

from pitwall.operators.specs import LAP_TIMES, RESULTS, clean_table
from pitwall.plans.cleaning import cleaned
from pitwall.sources.files import read_source
from pitwall.streaming import feeds
from pitwall.streaming.feeds import circuit_crash_counts, lap_ingest, published, race_positions, read_feed


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _split(spark, table, parts):
    raw = read_source(spark, data_dir("odd"), table).withColumn("_i", F.col("_metadata.row_index"))
    return raw.drop("_i").schema, [raw.where(F.col("_i") % parts == k).drop("_i") for k in range(parts)]


def test_lap_ingest_survives_restart_and_late_repeats(spark):
    schema, parts = _split(spark, "lap_times", 3)
    feed, run = tempfile.mkdtemp(prefix="pitwall-feed-"), tempfile.mkdtemp(prefix="pitwall-run-")
    table, checkpoint = f"{run}/laps", f"{run}/_ck"
    parts[0].write.parquet(f"{feed}/b0")
    lap_ingest(read_feed(spark, feed, "*.parquet", schema), table, checkpoint).awaitTermination()
    # The restarted job sees the rest, plus a late re-delivery of the first batch.
    parts[1].write.parquet(f"{feed}/b1")
    parts[0].write.parquet(f"{feed}/b0_again")
    parts[2].write.parquet(f"{feed}/b2")
    lap_ingest(read_feed(spark, feed, "*.parquet", schema), table, checkpoint).awaitTermination()
    want = clean_table(read_source(spark, data_dir("odd"), "lap_times"), LAP_TIMES)
    assert _rows(spark.read.parquet(table)) == _rows(want)


def test_race_positions_match_batch_definition(spark):
    schema, parts = _split(spark, "lap_times", 2)
    feed, run = tempfile.mkdtemp(prefix="pitwall-feed-"), tempfile.mkdtemp(prefix="pitwall-run-")
    for k, part in enumerate(parts):
        part.write.parquet(f"{feed}/b{k}")
        race_positions(read_feed(spark, feed, "*.parquet", schema), f"{run}/pos", f"{run}/_ck").awaitTermination()
    laps = clean_table(read_source(spark, data_dir("odd"), "lap_times"), LAP_TIMES).where("lapt_lap IS NOT NULL")
    last = laps.groupBy("lapt_raceId", "lapt_driverId").agg(F.max("lapt_lap").alias("last_lap"))
    want = (
        laps.join(last, ["lapt_raceId", "lapt_driverId"])
        .where(F.col("lapt_lap") == F.col("last_lap"))
        .groupBy("lapt_raceId", "lapt_driverId", "last_lap")
        .agg(F.min("lapt_position").alias("position"))
    )
    assert _rows(published(spark, f"{run}/pos", feeds.POSITIONS)) == _rows(want)


def test_circuit_crash_counts_do_not_double_count_on_restart(spark):
    schema, parts = _split(spark, "results", 2)
    feed, run = tempfile.mkdtemp(prefix="pitwall-feed-"), tempfile.mkdtemp(prefix="pitwall-run-")
    src = data_dir("odd")
    statics = [cleaned(spark, src, t) for t in ("races", "status", "circuits")]
    parts[0].write.parquet(f"{feed}/b0")
    circuit_crash_counts(read_feed(spark, feed, "*.parquet", schema), *statics, f"{run}/c", f"{run}/_ck").awaitTermination()
    parts[1].write.parquet(f"{feed}/b1")
    parts[0].write.parquet(f"{feed}/b0_again")
    circuit_crash_counts(read_feed(spark, feed, "*.parquet", schema), *statics, f"{run}/c", f"{run}/_ck").awaitTermination()
    results = clean_table(read_source(spark, src, "results"), RESULTS)
    races, status, circuits = statics
    joined = (
        results.join(races, F.col("res_raceId") == F.col("races_raceId"))
        .join(status, F.col("res_statusId") == F.col("statusId"), "left")
        .join(circuits, F.col("races_circuitId") == F.col("cir_circuitId"), "left")
    )
    want = joined.groupBy("races_circuitId", "cir_name").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("status").isin("Accident", "Collision")).alias("crashes")
    )
    assert _rows(published(spark, f"{run}/c", feeds.CIRCUIT_CRASHES)) == _rows(want)


def test_readers_find_a_whole_table_during_a_micro_batch(spark, tmp_path, monkeypatch):
    path, rows = str(tmp_path / "pos"), lambda *r: spark.createDataFrame(r, feeds.POSITIONS)
    seen = []
    read = lambda: sorted(map(tuple, published(spark, path, feeds.POSITIONS).collect()), key=str)
    real = feeds.VersionedTables.commit
    monkeypatch.setattr(feeds.VersionedTables, "commit", lambda *args: (seen.append(read()), real(*args)))
    publish = feeds._publish(path, "checkpoint", feeds.POSITIONS, ["raceId", "driverId"])
    assert read() == []
    publish(rows((1, 1, 5, 2), (1, 2, 5, 1), (None, 2, 1, None)), 0)
    publish(rows((1, 1, 6, 1)), 1)
    publish(rows((1, 1, 6, 9)), 1)  # the same micro-batch again, after a stop
    after_one = [(1, 1, 5, 2), (1, 2, 5, 1), (None, 2, 1, None)]
    assert seen == [[], after_one]
    assert read() == [(1, 1, 6, 1), *after_one[1:]]
    for lap in range(7, 15):
        publish(rows((1, 1, lap, 1)), lap)
    assert read() == [(1, 1, 14, 1), *after_one[1:]]
    # Old versions of a bucket go, apart from the last few.
    assert max(len(list(tmp_path.glob(f"pos/feed-*/version=*/bucket={b}"))) for b in range(feeds.BUCKETS)) == feeds.KEPT_VERSIONS
    # Another checkpoint starts the table anew.
    feeds._publish(path, "other", feeds.POSITIONS, ["raceId", "driverId"])(rows((3, 3, 1, 1)), 0)
    assert read() == [(3, 3, 1, 1)]


def test_lap_ingest_keeps_no_state_beside_the_table(spark):
    schema, parts = _split(spark, "lap_times", 8)
    feed, run = tempfile.mkdtemp(prefix="pitwall-feed-"), tempfile.mkdtemp(prefix="pitwall-run-")
    parts[0].write.parquet(f"{feed}/b0")
    query = lap_ingest(read_feed(spark, feed, "*.parquet", schema), f"{run}/laps", f"{run}/_ck")
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] > 0 and not query.lastProgress["stateOperators"]
