"""Crash effects: tells crash-prone drivers from dangerous circuits.

A driver's crash rate depends on the circuits raced at, and a circuit's on who
races there.  A logistic model with one effect for each driver and one for
each circuit separates the two; effects are held near zero unless the races
show otherwise.

There may be any number of drivers, but the world has few circuits.  So every
step of the fit solves the drivers' effects where their rows are, and only
sums over circuits come back to choose the next step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.cleaning import cleaned
from pitwall.plans.safety import CRASH_STATUSES
from pitwall.session import checkpoint_root

#: The fit ends when no effect moves further than this in a step.
TOLERANCE = 1e-9
MOST_STEPS = 200


def driver_records(
    results: DataFrame, races: DataFrame, status: DataFrame, crash_statuses: Sequence[str] = CRASH_STATUSES
) -> DataFrame:
    """One row per driver with the entries and crashes at every circuit.

    Results without a known race, status, driver or circuit are left out.
    """
    crashed = F.coalesce(F.col("status").isin(list(crash_statuses)), F.lit(False)).cast("bigint")
    return (
        results.join(races.select("races_raceId", "races_circuitId"), F.col("res_raceId") == F.col("races_raceId"))
        .join(status.select("statusId", "status"), F.col("res_statusId") == F.col("statusId"))
        .where("res_driverId is not null and races_circuitId is not null")
        .groupBy(F.col("res_driverId").alias("driver"), F.col("races_circuitId").alias("circuit"))
        .agg(F.count(F.lit(1)).alias("entries"), F.sum(crashed).alias("crashes"))
        .groupBy("driver")
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("crashes").alias("crashes"),
            F.collect_list(F.struct("circuit", "entries", "crashes")).alias("circuits"),
        )
    )


class _Batch:
    """Entries and crashes of a batch of drivers, and their effects given all others.

    ``effects`` holds the base and then one effect for each of ``circuits``.
    """

    def __init__(self, records: pa.Array, circuits: np.ndarray, effects: np.ndarray):
        self.driver = np.asarray(pc.list_parent_indices(records))
        flat = records.flatten()
        circuit, self.entries, self.crashes = (
            np.asarray(flat.field(name)) for name in ("circuit", "entries", "crashes")
        )
        self.place = np.searchsorted(circuits, circuit) + 1
        self.drivers = np.zeros(len(records))
        fixed = effects[0] + effects[self.place]
        for _ in range(MOST_STEPS):
            chance = 1 / (1 + np.exp(-(fixed + self.drivers[self.driver])))
            self.excess = self.crashes - self.entries * chance
            self.weight = self.entries * chance * (1 - chance)
            slope = self._by_driver(self.excess) - self.drivers
            # Steps of one at most cannot overshoot for good.
            step = np.clip(slope / (self._by_driver(self.weight) + 1), -1, 1)
            if np.abs(step).max(initial=0) < TOLERANCE:
                return
            self.drivers += step
        raise ArithmeticError(f"driver effects did not converge in {MOST_STEPS} steps")

    def _by_driver(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.driver, values, minlength=len(self.drivers))

    def sums(self, size: int) -> np.ndarray:
        """Slope and curvature of the likelihood by base and circuits, in one row.

        The curvature allows for the drivers' effects, which follow every change.
        """
        slope = np.bincount(self.place, self.excess, minlength=size)
        slope[0] = self.excess.sum()
        shared = np.zeros((len(self.drivers), size))
        shared[self.driver, self.place] = self.weight
        shared[:, 0] = self._by_driver(self.weight)
        curve = np.diag(shared.sum(axis=0))
        curve[0, 1:] = curve[1:, 0] = shared[:, 1:].sum(axis=0)
        curve -= (shared / (shared[:, :1] + 1)).T @ shared
        return np.concatenate([slope, curve.ravel()])


def _total_sums(records: DataFrame, circuits: np.ndarray, effects: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = len(effects)

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + size * size)
        for batch in batches:
            total += _Batch(batch.column(0), circuits, effects).sums(size)
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    summed = records.select("circuits").mapInArrow(sums, "place bigint, value double")
    found = summed.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size + size * size)
    total[np.asarray(found.column("place"))] = np.asarray(found.column("value"))
    return total[:size], total[size:].reshape(size, size)


def fit_circuit_effects(records: DataFrame, circuits: np.ndarray, base: float) -> np.ndarray:
    """The base and every circuit's effect at the maximum of the penalised likelihood."""
    effects = np.zeros(len(circuits) + 1)
    effects[0] = base
    held = np.append(0.0, np.ones(len(circuits)))
    for _ in range(MOST_STEPS):
        slope, curve = _total_sums(records, circuits, effects)
        step = np.linalg.solve(curve + np.diag(held), slope - held * effects)
        largest = np.abs(step).max()
        effects += step / max(1.0, largest)
        if largest < TOLERANCE:
            return effects
    raise ArithmeticError(f"circuit effects did not converge in {MOST_STEPS} steps")


def crash_effects(
    results: DataFrame, races: DataFrame, status: DataFrame, crash_statuses: Sequence[str] = CRASH_STATUSES
) -> DataFrame:
    """Odds of a crash: the base, and the factor of every driver and every circuit.

    Returns term (``base``, ``driver`` or ``circuit``), id, entries, crashes and
    odds.  Raises ``ValueError`` if every entry or none ended in a crash, since
    no base odds fit that.
    """
    spark = results.sparkSession
    checkpoint_root(spark)
    records = driver_records(results, races, status, crash_statuses).checkpoint()
    by_circuit = (
        records.select(F.inline("circuits"))
        .groupBy("circuit")
        .agg(F.sum("entries").alias("entries"), F.sum("crashes").alias("crashes"))
        .orderBy("circuit")
        .collect()
    )
    entries, crashes = (sum(row[name] for row in by_circuit) for name in ("entries", "crashes"))
    if crashes in (0, entries):
        raise ValueError(f"{crashes} of {entries} entries ended in a crash; the model needs both outcomes")
    circuits = np.array([row["circuit"] for row in by_circuit])
    effects = fit_circuit_effects(records, circuits, float(np.log(crashes / (entries - crashes))))

    def odds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.exp(_Batch(batch.column(3), circuits, effects).drivers)
            yield pa.record_batch([*batch.columns[:3], pa.array(found)], names=["id", "entries", "crashes", "odds"])

    drivers = records.select("driver", "entries", "crashes", "circuits").mapInArrow(
        odds, "id int, entries bigint, crashes bigint, odds double"
    )
    others = [("base", None, entries, crashes, float(np.exp(effects[0])))] + [
        ("circuit", *row, float(np.exp(effect))) for row, effect in zip(by_circuit, effects[1:], strict=True)
    ]
    return spark.createDataFrame(others, "term string, id int, entries bigint, crashes bigint, odds double").union(
        drivers.select(F.lit("driver").alias("term"), "id", "entries", "crashes", "odds")
    )


def crash_effects_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash effects of all drivers and circuits."""
    return crash_effects(*(cleaned(spark, source_dir, t) for t in ("results", "races", "status")))
