"""Phases of steady field pace in races and sprints."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heappush, heappushpop

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.specs import SPECS, clean_table
from pitwall.plans.cleaning import cleaned
from pitwall.plans.laps import lap_table
from pitwall.sources.files import read_source

#: What a further phase costs, in milliseconds of distance from its pace.
PHASE_COST = 3000


def spreads(paces: Sequence[int]) -> list[int]:
    """Summed distance from their median of the first value, the first two, and so on."""
    low, high, out = [], [], []  # the smaller half (negated) and the larger half
    low_sum = high_sum = 0
    for pace in paces:
        if len(low) > len(high):
            up = -heappushpop(low, -pace)
            low_sum += pace - up
            heappush(high, up)
            high_sum += up
        else:
            down = heappushpop(high, pace)
            high_sum += pace - down
            heappush(low, -down)
            low_sum += down
        out.append(high_sum - low_sum - low[0] * (len(low) - len(high)))
    return out


def cheapest_cuts(paces: Sequence[int], phase_cost: int = PHASE_COST) -> list[int]:
    """Where the phases of the cheapest cutting start, and the end of the last.

    A cutting costs ``phase_cost`` per phase and each pace's distance from its
    phase's median.  Among equally cheap ones that with the fewest phases
    counts, then that whose first differing phase is longer.
    """
    size = len(paces)
    best: list[tuple[int, int, int]] = [(0, 0, size)] * (size + 1)
    for start in reversed(range(size)):
        best[start] = min(
            (phase_cost + spread + best[end][0], 1 + best[end][1], -end)
            for end, spread in enumerate(spreads(paces[start:]), start + 1)
        )
    cuts = [0]
    while cuts[-1] < size:
        cuts.append(-best[cuts[-1]][2])
    return cuts


def race_pace_phases(sessions: dict[str, DataFrame], phase_cost: int = PHASE_COST) -> DataFrame:
    """Every race's laps cut into phases of steady pace, one row per phase.

    ``sessions`` holds cleaned lap times by session name.  A lap's pace is the
    lower median of its drivers' times, so a single slow car does not count.
    Only one number per lap reaches Python, and a race is one array of them.
    """

    @F.pandas_udf("array<int>")
    def cuts(paces: pd.Series) -> pd.Series:
        return paces.map(lambda race: cheapest_cuts(race.tolist(), phase_cost))

    median = lambda c: F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})")
    laps = None
    for session, rows in sessions.items():
        named = lap_table(rows).where("lap IS NOT NULL AND lap_ms IS NOT NULL").select(
            F.lit(session).alias("session"), "raceId", "lap", "lap_ms"
        )
        laps = named if laps is None else laps.unionByName(named)
    races = (
        laps.groupBy("session", "raceId", "lap")
        .agg(median("lap_ms").cast("bigint").alias("pace"))
        .groupBy("session", "raceId")
        .agg(F.array_sort(F.collect_list(F.struct("lap", "pace"))).alias("laps"))
        .withColumn("cuts", cuts(F.col("laps.pace")))
    )
    lower_median = lambda paces: F.get(F.array_sort(paces), F.floor((F.size(paces) - 1) / 2).cast("int"))
    phases = F.transform(
        F.slice("cuts", 2, F.size("cuts") - 1),
        lambda end, at: F.slice("laps", F.get("cuts", at) + 1, end - F.get("cuts", at)),
    )
    return races.select(
        "session", "raceId", lower_median(F.col("laps.pace")).alias("usual"), F.explode(phases).alias("phase")
    ).select(
        "session",
        "raceId",
        F.col("phase")[0]["lap"].alias("first_lap"),
        F.element_at("phase", -1)["lap"].alias("last_lap"),
        lower_median(F.col("phase.pace")).alias("pace_ms"),
        (lower_median(F.col("phase.pace")) / F.col("usual")).alias("slowness"),
    )


def race_pace_phases_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phases of steady pace in all races and sprints."""
    sprints = clean_table(read_source(spark, source_dir, "sprint_laps"), SPECS["lap_times"])
    return race_pace_phases({"race": cleaned(spark, source_dir, "lap_times"), "sprint": sprints})
