"""Files of the clustered lap table, by the statistics that readers skip them with."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from compare import data_dir

from pitwall.plans.cleaning import cleaned
from pitwall.plans.clustering import write_clustered


@pytest.fixture(scope="module")
def ranges(spark, tmp_path_factory):
    """Rows and smallest and largest race and driver of each file, from its footer."""
    path = tmp_path_factory.mktemp("clustered") / "laps"
    write_clustered(cleaned(spark, data_dir("sf0.01"), "lap_times"), str(path))
    files = []
    for file in path.glob("*.parquet"):
        footer = pq.ParquetFile(file).metadata
        groups = [footer.row_group(i) for i in range(footer.num_row_groups)]
        bounds = []
        for column in range(2):
            stats = [g.column(column).statistics for g in groups]
            bounds += [min(s.min for s in stats), max(s.max for s in stats)]
        files.append((footer.num_rows, *bounds))
    return files


def test_files_are_of_like_size(ranges):
    assert len(ranges) == 64
    assert max(r[0] for r in ranges) <= 2 * sum(r[0] for r in ranges) / 64


def test_a_race_and_a_driver_lie_in_few_files(spark, ranges):
    laps = cleaned(spark, data_dir("sf0.01"), "lap_times")
    mean = sum(r[0] for r in ranges) / 64
    for (race,) in laps.select("lapt_raceId").distinct().collect():
        assert sum(r[1] <= race <= r[2] for r in ranges) <= 24
    rows = Counter({r[0]: r[1] for r in laps.groupBy("lapt_driverId").count().collect()})
    for driver, count in rows.items():
        assert sum(r[3] <= driver <= r[4] for r in ranges) <= 24 + count / mean
