"""The command line and the shared run folders."""

from __future__ import annotations

import tempfile

from compare import data_dir

from pitwall.__main__ import main
from pitwall.session import checkpoint_root, new_run_folder


def test_run_writes_a_job_result(spark):
    out = f"{tempfile.mkdtemp(prefix='pitwall-cli-')}/risk"
    main(["run", "pitwall.plans.safety:circuit_accident_risk_from_source", "--source", data_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["races_circuitId", "cir_name", "cir_country", "races", "entries", "crashes", "crash_rate"]
    assert written.count() > 0


def test_refresh_fills_every_zone(spark):
    root = tempfile.mkdtemp(prefix="pitwall-cli-")
    main(["refresh", "--source", data_dir("sf0.001"), "--lake", f"{root}/lake", "--warehouse", f"{root}/wh"])
    assert len(spark.read.parquet(f"{root}/wh").columns) == 32
    assert spark.read.parquet(f"{root}/lake/trusted/results_df").count() > 0


def test_run_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_run_folder(spark, "x"), new_run_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
