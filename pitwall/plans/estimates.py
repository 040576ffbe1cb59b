"""Estimates over the results: approximate counts, a repeatable sample, a crash-risk model."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.specs import DRIVERS
from pitwall.plans.cleaning import cleaned
from pitwall.plans.refined import WIDE_SOURCES, results_enriched
from pitwall.plans.safety import CRASH_STATUSES
from pitwall.session import checkpoint_root


def approx_distinct_drivers_per_season(results: DataFrame, races: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct drivers per season from mergeable HLL sketches.

    Each task builds a small sketch per season and the sketches merge after
    the shuffle, so memory per season is fixed however many rows it holds.
    At ``lg_k`` 12 small counts are exact and large ones within about 2%.
    """
    seasons = races.where(F.col("races_year").isNotNull()).select("races_raceId", "races_year")
    joined = results.where(F.col("res_driverId").isNotNull()).join(
        seasons, F.col("res_raceId") == F.col("races_raceId"), "inner"
    )
    return joined.groupBy(F.col("races_year").alias("season")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("res_driverId", lg_k)).alias("drivers_approx")
    )


def row_draw(columns: Sequence[str], seed: int) -> F.Column:
    """A uniform draw in [0, 1) fixed by a row's content and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def stratified_sample(df: DataFrame, fraction: float, seed: int, identity: Sequence[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the row's identity columns and the seed, so the
    same seed on the same data keeps the same rows whatever the partitioning,
    and every stratum (season, NULL included) is sampled at the same rate
    without a shuffle.
    """
    cols = list(identity) if identity is not None else df.columns
    return df.where(row_draw(cols, seed) < F.lit(fraction))


def stratified_results_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable sample of the enriched results of every season.

    Drivers keep repeated rows, so two enriched rows can be equal in every
    column; equal driver rows are numbered, and the number is part of a row's
    identity, so such rows are drawn independently wherever the data lies.
    """
    distinct = cleaned(spark, source_dir, "drivers").groupBy(*DRIVERS.output_columns).count()
    drivers = distinct.select(
        *DRIVERS.output_columns, F.explode(F.sequence(F.lit(1), F.col("count"))).alias("_driver_row")
    )
    tables = {t: cleaned(spark, source_dir, t) for t in WIDE_SOURCES if t != "drivers"}
    enriched = results_enriched(tables["results"], tables["races"], drivers, tables["status"], tables["circuits"])
    return stratified_sample(enriched, fraction, seed).drop("_driver_row")


# -- crash-risk model ---------------------------------------------------------

TERMS = ("intercept", "grid", "era")


def crash_design(enriched: DataFrame, crash_statuses: Sequence[str] = CRASH_STATUSES) -> DataFrame:
    """Rows of the model compressed to distinct (grid, season, crash) with their counts.

    The likelihood only depends on these, so the fit iterates over a table
    whose size is bounded by the distinct feature values, not by the rows.
    """
    rows = enriched.where(
        F.col("res_grid").isNotNull() & F.col("races_year").isNotNull() & F.col("status").isNotNull()
    )
    return rows.groupBy(
        F.col("res_grid").cast("double").alias("grid"),
        ((F.col("races_year") - 2000) / 10.0).alias("era"),
        F.col("status").isin(list(crash_statuses)).cast("double").alias("y"),
    ).agg(F.count(F.lit(1)).cast("double").alias("w"))


def _moments(design: DataFrame, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eta = F.lit(float(beta[0])) + F.lit(float(beta[1])) * F.col("grid") + F.lit(float(beta[2])) * F.col("era")
    p = 1.0 / (1.0 + F.exp(-eta))
    x = [F.lit(1.0), F.col("grid"), F.col("era")]
    r = F.col("w") * (F.col("y") - p)
    v = F.col("w") * p * (1.0 - p)
    aggs = [F.sum(r * xi).alias(f"g{i}") for i, xi in enumerate(x)]
    aggs += [F.sum(v * x[i] * x[j]).alias(f"h{i}{j}") for i in range(3) for j in range(i, 3)]
    row = design.agg(*aggs).first()
    grad = np.array([row[f"g{i}"] or 0.0 for i in range(3)])
    hess = np.zeros((3, 3))
    for i in range(3):
        for j in range(i, 3):
            hess[i, j] = hess[j, i] = row[f"h{i}{j}"] or 0.0
    return grad, hess


def fit_logistic(design: DataFrame, max_iter: int = 50, tol: float = 1e-10) -> tuple[np.ndarray, np.ndarray]:
    """Unpenalised maximum likelihood by Newton's method; returns coefficients and standard errors.

    Each step is one distributed aggregation of the gradient and the 3x3
    observed information; only those 12 numbers reach the driver.
    """
    beta = np.zeros(3)
    for _ in range(max_iter):
        grad, hess = _moments(design, beta)
        step = np.linalg.solve(hess, grad)
        beta = beta + step
        if np.max(np.abs(step)) < tol:
            break
    else:
        raise ArithmeticError(f"the fit did not converge in {max_iter} steps")
    _, hess = _moments(design, beta)
    return beta, np.sqrt(np.diag(np.linalg.inv(hess)))


def crash_risk_model(spark: SparkSession, enriched: DataFrame, crash_statuses: Sequence[str] = CRASH_STATUSES) -> DataFrame:
    """Logistic regression of crash on grid and era, with standard errors.

    The compressed design is checkpointed to the shared checkpoint folder, so
    the iterations do not recompute the joins and a lost executor costs only
    a re-read.
    """
    checkpoint_root(spark)
    design = crash_design(enriched, crash_statuses).checkpoint(eager=True)
    beta, se = fit_logistic(design)
    return spark.createDataFrame(
        [(t, float(b), float(s)) for t, b, s in zip(TERMS, beta, se)], "term string, coefficient double, std_error double"
    )


def approx_distinct_drivers_per_season_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct drivers per season."""
    return approx_distinct_drivers_per_season(cleaned(spark, source_dir, "results"), cleaned(spark, source_dir, "races"))


def crash_risk_model_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash-risk model over all enriched results."""
    tables = [cleaned(spark, source_dir, t) for t in WIDE_SOURCES]
    return crash_risk_model(spark, results_enriched(*tables))
