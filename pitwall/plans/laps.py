"""Lap-time analyses: records, consistency, positions, gaps and feed checks.

Most analyses first reduce the lap table to one row per (race, driver, lap)
-- the smallest lap time and position of its rows -- which collapses exact
repeats with a map-side partial aggregate.  Running figures (cumulative race
time, lap-to-lap position changes, medians) are windows partitioned by (race,
driver): a group never exceeds one car's laps in one race.  Extremes of large
groups (the record of a circuit, the fastest lap of a race) are aggregated
first and joined back on (group, value), so even a circuit holding a large
share of all laps spreads over many join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.casts import to_int
from pitwall.functions.timing import lap_ms
from pitwall.operators.specs import SPECS, spec_projection
from pitwall.plans.cleaning import cleaned, cleaned_sql
from pitwall.sources.files import dealt, partitions_for, read_source

CAR = ["raceId", "driverId"]


def lap_table(laps: DataFrame) -> DataFrame:
    """One row per (race, driver, lap): the smallest lap ms and smallest position of its rows.

    Minimums do not change when exact repeats are removed, so Spark drops the
    cleaning step's deduplication here and the laps are shuffled once.
    """
    return laps.groupBy(
        F.col("lapt_raceId").alias("raceId"), F.col("lapt_driverId").alias("driverId"), F.col("lapt_lap").alias("lap")
    ).agg(F.min(lap_ms("lapt_time")).alias("lap_ms"), F.min("lapt_position").alias("position"))


def fastest_lap_per_race(laps: DataFrame) -> DataFrame:
    """The fastest lap of every race and who set it; ties list every such lap."""
    per_lap = lap_table(laps).where(F.col("lap_ms").isNotNull())
    best = per_lap.groupBy("raceId").agg(F.min("lap_ms").alias("lap_ms"))
    return per_lap.join(best, ["raceId", "lap_ms"], "inner").select("raceId", "driverId", "lap", "lap_ms")


def circuit_lap_record(laps: DataFrame, races: DataFrame) -> DataFrame:
    """The lap record of every circuit, with the race, driver, lap and season that set it."""
    per_lap = lap_table(laps).where(F.col("lap_ms").isNotNull())
    on_circuit = per_lap.join(
        races.where(F.col("races_circuitId").isNotNull()).select(
            F.col("races_raceId").alias("raceId"),
            F.col("races_circuitId").alias("circuitId"),
            F.col("races_year").alias("season"),
        ),
        "raceId",
        "inner",
    )
    record = on_circuit.groupBy("circuitId").agg(F.min("lap_ms").alias("lap_ms"))
    return on_circuit.join(record, ["circuitId", "lap_ms"], "inner").select(
        "circuitId", "raceId", "driverId", "lap", "season", "lap_ms"
    )


def driver_lap_consistency(
    laps: DataFrame, pit_stops: DataFrame, min_laps: int = 5, partitions: int | None = None
) -> DataFrame:
    """Mean and sample standard deviation of each car's lap times, without lap 1 and pit laps.

    Laps and stops are stacked and dealt by car once, into ``partitions`` if
    given; all that follows looks at one car.
    """
    driven = laps.select(
        F.col("lapt_raceId").alias("raceId"), F.col("lapt_driverId").alias("driverId"), F.col("lapt_lap").alias("lap"),
        lap_ms("lapt_time").alias("lap_ms"), F.lit(False).alias("stopped"),
    )
    # A stop without a race or driver belongs to no lap.
    stops = pit_stops.where(F.col("pits_raceId").isNotNull() & F.col("pits_driverId").isNotNull()).select(
        F.col("pits_raceId").alias("raceId"), F.col("pits_driverId").alias("driverId"), F.col("pits_lap").alias("lap"),
        F.lit(None).cast("bigint").alias("lap_ms"), F.lit(True).alias("stopped"),
    )
    stacked = driven.unionByName(stops).where(F.col("lap") > 1)
    used = (
        (stacked.repartition(partitions, *CAR) if partitions else stacked.repartition(*CAR))
        .groupBy(*CAR, "lap")
        .agg(F.min("lap_ms").alias("lap_ms"), F.max("stopped").alias("stopped"))
        .where(F.col("lap_ms").isNotNull() & ~F.col("stopped"))
    )
    return (
        used.groupBy(*CAR)
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.avg("lap_ms").alias("mean_ms"),
            F.stddev_samp("lap_ms").alias("stddev_ms"),
        )
        .where(F.col("laps") >= min_laps)
    )


def laps_led(laps: DataFrame) -> DataFrame:
    """Laps each driver led in each race."""
    return (
        laps.where((F.col("lapt_position") == 1) & F.col("lapt_lap").isNotNull())
        .groupBy(F.col("lapt_raceId").alias("raceId"), F.col("lapt_driverId").alias("driverId"))
        .agg(F.count_distinct("lapt_lap").alias("laps_led"))
    )


def lap_position_changes(laps: DataFrame) -> DataFrame:
    """Places gained and lost on track between consecutive laps, per car and race."""
    positions = lap_table(laps).where(F.col("position").isNotNull() & F.col("lap").isNotNull())
    by_lap = Window.partitionBy(*CAR).orderBy("lap")
    steps = positions.select(
        *CAR,
        F.lag("lap").over(by_lap).alias("prev_lap"),
        F.lag("position").over(by_lap).alias("prev_position"),
        "lap",
        "position",
    ).where(F.col("prev_lap") == F.col("lap") - 1)
    change = F.col("prev_position").cast("bigint") - F.col("position").cast("bigint")
    return steps.groupBy(*CAR).agg(
        F.sum(F.when(change > 0, change).otherwise(0)).cast("bigint").alias("gained"),
        F.sum(F.when(change < 0, -change).otherwise(0)).cast("bigint").alias("lost"),
    )


def cumulative_times(laps: DataFrame) -> DataFrame:
    """Running race time after every lap; NULL once any earlier lap is missing or untimed.

    A lap's smallest time comes first in the order that the running times need
    anyway, so the laps are sorted once and not kept in a hash table as well.
    """
    in_lap = Window.partitionBy(*CAR, "lap").orderBy(F.col("lap_ms").asc_nulls_last())
    per_lap = (
        laps.select(
            F.col("lapt_raceId").alias("raceId"), F.col("lapt_driverId").alias("driverId"),
            F.col("lapt_lap").alias("lap"), lap_ms("lapt_time").alias("lap_ms"),
        )
        .where(F.col("lap") >= 1)
        .withColumn("nth", F.row_number().over(in_lap))
        .where(F.col("nth") == 1)
    )
    to_lap = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = F.count("lap_ms").over(to_lap)
    return per_lap.select(
        *CAR,
        "lap",
        F.when(timed == F.col("lap"), F.sum("lap_ms").over(to_lap)).alias("cum_ms"),
    )


def gap_to_leader(laps: DataFrame) -> DataFrame:
    """Running race time and gap to the leader for every car after every lap.

    The leader's time is a window minimum over the cars of one race lap, a
    group bounded by the field size, so no aggregate-and-join-back is needed.
    """
    cum = cumulative_times(laps).where(F.col("cum_ms").isNotNull())
    lead = F.min("cum_ms").over(Window.partitionBy("raceId", "lap"))
    return cum.select(*CAR, "lap", "cum_ms", (F.col("cum_ms") - lead).alias("gap_ms"))


def race_time_check(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Published race times that differ from the sum of the car's lap times by more than 1 ms a lap.

    Results grow with the laps, so they are merged with them instead of going to
    every task.  They meet by car, which the running times are dealt by already;
    the lap is compared as a range, as an equality would deal all laps again.
    """
    cum = cumulative_times(laps).where(F.col("cum_ms").isNotNull())
    timed = results.where(F.col("res_milliseconds").isNotNull() & F.col("res_laps").isNotNull())
    joined = timed.hint("merge").join(
        cum,
        (F.col("res_raceId") == F.col("raceId"))
        & (F.col("res_driverId") == F.col("driverId"))
        & F.col("lap").between(F.col("res_laps"), F.col("res_laps")),
        "inner",
    )
    diff = F.col("res_milliseconds").cast("bigint") - F.col("cum_ms")
    return (
        joined.where(F.abs(diff) > F.col("res_laps"))
        .select(
            F.col("res_resultId").alias("resultId"),
            F.col("res_raceId").alias("raceId"),
            F.col("res_driverId").alias("driverId"),
            F.col("res_milliseconds").alias("milliseconds"),
            F.col("cum_ms").alias("lap_sum_ms"),
            diff.alias("diff_ms"),
        )
        .distinct()
    )


def lap_time_mismatches(raw_laps: DataFrame) -> DataFrame:
    """Raw lap rows whose time text and millisecond column disagree."""
    ms_type = raw_laps.schema["milliseconds"].dataType
    rows = raw_laps.distinct().select(
        "raceId", "driverId", "lap", "time", "milliseconds",
        lap_ms("time").alias("parsed_ms"),
        to_int("milliseconds", ms_type).alias("ms"),
    )
    disagree = (F.col("parsed_ms").isNull() != F.col("ms").isNull()) | (
        F.col("parsed_ms").isNotNull() & F.col("ms").isNotNull() & (F.col("parsed_ms") != F.col("ms"))
    )
    return rows.where(disagree).select(
        F.col("raceId").cast("bigint"), F.col("driverId").cast("bigint"), F.col("lap").cast("string"),
        "time", F.col("milliseconds").cast("string"), "parsed_ms",
    )


def lap_time_outliers(laps: DataFrame, spread: float = 5.0) -> DataFrame:
    """Laps slower than the car's median by more than ``spread`` median absolute deviations."""
    per_lap = lap_table(laps).where(F.col("lap_ms").isNotNull())
    car = Window.partitionBy(*CAR)
    by_ms = car.orderBy("lap_ms")
    middle = F.ceil(F.col("n") / 2)
    with_med = (
        per_lap.withColumn("n", F.count(F.lit(1)).over(car))
        .withColumn("rn", F.row_number().over(by_ms))
        .withColumn("med", F.max(F.when(F.col("rn") == middle, F.col("lap_ms"))).over(car))
        .withColumn("dev", F.abs(F.col("lap_ms") - F.col("med")))
    )
    by_dev = car.orderBy("dev")
    with_mad = with_med.withColumn("rn_dev", F.row_number().over(by_dev)).withColumn(
        "mad", F.max(F.when(F.col("rn_dev") == middle, F.col("dev"))).over(car)
    )
    return with_mad.where(
        (F.col("mad") > 0) & (F.col("lap_ms") > F.col("med") + F.lit(spread) * F.col("mad"))
    ).select(*CAR, "lap", "lap_ms", F.col("med").alias("med_ms"))


def approx_lap_time_quantiles(laps: DataFrame, races: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile lap time per circuit, from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per task and merges them, so
    a circuit holding a large share of all laps costs no more memory than any
    other; rank error is at most ``laps / accuracy``.  Both quantiles come
    from one sketch.
    """
    timed = laps.select("lapt_raceId", lap_ms("lapt_time").alias("ms")).where(F.col("ms").isNotNull())
    joined = timed.join(
        races.where(F.col("races_circuitId").isNotNull()).select("races_raceId", "races_circuitId"),
        F.col("lapt_raceId") == F.col("races_raceId"),
        "inner",
    )
    sketch = joined.groupBy(F.col("races_circuitId").alias("circuitId")).agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("ms", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("q"),
    )
    return sketch.select("circuitId", "laps", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"))


# Registered entry points over a source folder.

def fastest_lap_per_race_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fastest lap of every race."""
    return fastest_lap_per_race(cleaned(spark, source_dir, "lap_times"))


def circuit_lap_record_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lap record of every circuit."""
    return circuit_lap_record(cleaned(spark, source_dir, "lap_times"), cleaned(spark, source_dir, "races"))


def driver_lap_consistency_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lap-time consistency per car and race."""
    raw = read_source(spark, source_dir, "lap_times")
    laps = raw.select(*spec_projection(raw, SPECS["lap_times"]))
    partitions = partitions_for(raw.count(), spark.sparkContext.defaultParallelism)
    return driver_lap_consistency(laps, cleaned(spark, source_dir, "pit_stops"), partitions=partitions)


def laps_led_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Laps led per car and race."""
    return laps_led(cleaned(spark, source_dir, "lap_times"))


def lap_position_changes_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places gained and lost on track."""
    return lap_position_changes(cleaned(spark, source_dir, "lap_times"))


def laps_by_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned laps with repeats, all laps of a race in one partition.

    For analyses that take one value per lap anyway and then look along a car
    and across a race: they need no further shuffle.  A race's laps are bounded
    by its distance and field, and a partition's by the number of partitions,
    which follows the number of laps.
    """
    raw = read_source(spark, source_dir, "lap_times")
    laps = raw.select(*spec_projection(raw, SPECS["lap_times"]))
    return dealt(laps, "lapt_raceId")


def gap_to_leader_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap to the leader after every lap."""
    return gap_to_leader(laps_by_race(spark, source_dir))


def race_time_check_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published race times against summed lap times.

    Both are dealt by car once, into partitions whose number follows the laps;
    repeated results make no further rows.
    """
    raw_laps, raw_results = (read_source(spark, source_dir, table) for table in ("lap_times", "results"))
    partitions = partitions_for(raw_laps.count(), spark.sparkContext.defaultParallelism)
    laps = raw_laps.select(*spec_projection(raw_laps, SPECS["lap_times"]))
    results = raw_results.select(*spec_projection(raw_results, SPECS["results"]))
    return race_time_check(
        results.repartition(partitions, "res_raceId", "res_driverId"),
        laps.repartition(partitions, "lapt_raceId", "lapt_driverId"),
    )


def lap_time_mismatches_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lap rows whose time text and milliseconds disagree."""
    return lap_time_mismatches(read_source(spark, source_dir, "lap_times"))


def lap_time_outliers_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Abnormally slow laps."""
    return lap_time_outliers(laps_by_race(spark, source_dir))


def approx_lap_time_quantiles_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate lap-time quantiles per circuit."""
    return approx_lap_time_quantiles(cleaned(spark, source_dir, "lap_times"), cleaned(spark, source_dir, "races"))


# Reference SQL (DuckDB dialect) over the source tables.
_LAP_RX = r"^\s*(\d+):(\d{2})\.(\d{3})\s*$"


def lap_ms_sql(col: str) -> str:
    parts = [f"TRY_CAST(regexp_extract({col}, '{_LAP_RX}', {i}) AS BIGINT)" for i in (1, 2, 3)]
    return f"({parts[0]} * 60000 + {parts[1]} * 1000 + {parts[2]})"


_PER_LAP = (
    "(SELECT lapt_raceId AS raceId, lapt_driverId AS driverId, lapt_lap AS lap, "
    f"min({lap_ms_sql('lapt_time')}) AS lap_ms, min(lapt_position) AS position "
    f"FROM {cleaned_sql('lap_times')} l GROUP BY 1, 2, 3)"
)

FASTEST_LAP_PER_RACE_SQL = (
    f"WITH p AS (SELECT * FROM {_PER_LAP} x WHERE lap_ms IS NOT NULL) "
    "SELECT raceId, driverId, lap, lap_ms FROM p "
    "WHERE lap_ms = (SELECT min(lap_ms) FROM p q WHERE q.raceId = p.raceId)"
)

CIRCUIT_LAP_RECORD_SQL = (
    f"WITH p AS (SELECT x.*, ra.races_circuitId AS circuitId, ra.races_year AS season FROM {_PER_LAP} x "
    f"JOIN {cleaned_sql('races')} ra ON ra.races_raceId = x.raceId "
    "WHERE x.lap_ms IS NOT NULL AND ra.races_circuitId IS NOT NULL) "
    "SELECT circuitId, raceId, driverId, lap, season, lap_ms FROM p "
    "WHERE lap_ms = (SELECT min(lap_ms) FROM p q WHERE q.circuitId = p.circuitId)"
)

DRIVER_LAP_CONSISTENCY_SQL = (
    f"SELECT raceId, driverId, count(*) AS laps, avg(lap_ms) AS mean_ms, stddev_samp(lap_ms) AS stddev_ms "
    f"FROM {_PER_LAP} x WHERE lap_ms IS NOT NULL AND lap > 1 AND NOT EXISTS (SELECT 1 FROM "
    f"{cleaned_sql('pit_stops')} ps WHERE ps.pits_raceId = x.raceId AND ps.pits_driverId = x.driverId "
    "AND ps.pits_lap = x.lap) GROUP BY raceId, driverId HAVING count(*) >= 5"
)

LAPS_LED_SQL = (
    "SELECT lapt_raceId AS raceId, lapt_driverId AS driverId, count(DISTINCT lapt_lap) AS laps_led "
    f"FROM {cleaned_sql('lap_times')} l WHERE lapt_position = 1 AND lapt_lap IS NOT NULL GROUP BY 1, 2"
)

LAP_POSITION_CHANGES_SQL = (
    f"WITH p AS (SELECT raceId, driverId, lap, position FROM {_PER_LAP} x "
    "WHERE position IS NOT NULL AND lap IS NOT NULL), "
    "c AS (SELECT a.raceId, a.driverId, CAST(a.position AS BIGINT) - b.position AS change FROM p a "
    "JOIN p b ON b.raceId = a.raceId AND b.driverId = a.driverId AND b.lap = a.lap + 1) "
    "SELECT raceId, driverId, CAST(sum(CASE WHEN change > 0 THEN change ELSE 0 END) AS BIGINT) AS gained, "
    "CAST(sum(CASE WHEN change < 0 THEN -change ELSE 0 END) AS BIGINT) AS lost FROM c GROUP BY 1, 2"
)

_CUM = (
    f"(SELECT raceId, driverId, lap, CASE WHEN count(lap_ms) OVER w = lap THEN sum(lap_ms) OVER w END AS cum_ms "
    f"FROM {_PER_LAP} x WHERE lap >= 1 "
    "WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"
)

GAP_TO_LEADER_SQL = (
    f"WITH c AS (SELECT * FROM {_CUM} y WHERE cum_ms IS NOT NULL) "
    "SELECT raceId, driverId, lap, CAST(cum_ms AS BIGINT) AS cum_ms, "
    "CAST(cum_ms - min(cum_ms) OVER (PARTITION BY raceId, lap) AS BIGINT) AS gap_ms FROM c"
)

RACE_TIME_CHECK_SQL = (
    "SELECT DISTINCT r.res_resultId AS resultId, r.res_raceId AS raceId, r.res_driverId AS driverId, "
    "r.res_milliseconds AS milliseconds, CAST(c.cum_ms AS BIGINT) AS lap_sum_ms, "
    "CAST(r.res_milliseconds - c.cum_ms AS BIGINT) AS diff_ms "
    f"FROM {cleaned_sql('results')} r JOIN {_CUM} c ON c.raceId = r.res_raceId AND c.driverId = r.res_driverId "
    "AND c.lap = r.res_laps WHERE r.res_milliseconds IS NOT NULL AND c.cum_ms IS NOT NULL "
    "AND abs(r.res_milliseconds - c.cum_ms) > r.res_laps"
)

LAP_TIME_MISMATCHES_SQL = (
    f"WITH d AS (SELECT DISTINCT * FROM lap_times), "
    f"p AS (SELECT raceId, driverId, lap, time, milliseconds, {lap_ms_sql('time')} AS parsed_ms, "
    "TRY_CAST(NULLIF(regexp_extract(milliseconds, '^\\s*([+-]?\\d+)(\\.\\d*)?\\s*$', 1), '') AS INTEGER) AS ms "
    "FROM d) SELECT raceId, driverId, lap, time, milliseconds, parsed_ms FROM p "
    "WHERE (parsed_ms IS NULL) <> (ms IS NULL) OR parsed_ms <> ms"
)

LAP_TIME_OUTLIERS_SQL = (
    f"WITH p AS (SELECT * FROM {_PER_LAP} x WHERE lap_ms IS NOT NULL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY lap_ms) AS rn, "
    "count(*) OVER (PARTITION BY raceId, driverId) AS n FROM p), "
    "m AS (SELECT r.*, max(CASE WHEN rn = ceil(n / 2) THEN lap_ms END) OVER (PARTITION BY raceId, driverId) AS med "
    "FROM r), "
    "d AS (SELECT *, abs(lap_ms - med) AS dev, row_number() OVER (PARTITION BY raceId, driverId "
    "ORDER BY abs(lap_ms - med)) AS rn_dev FROM m), "
    "a AS (SELECT *, max(CASE WHEN rn_dev = ceil(n / 2) THEN dev END) OVER (PARTITION BY raceId, driverId) AS mad "
    "FROM d) SELECT raceId, driverId, lap, lap_ms, med AS med_ms FROM a WHERE mad > 0 AND lap_ms > med + 5 * mad"
)
