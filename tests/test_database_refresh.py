"""Refreshing what a database lists, against recording stand-ins for the database."""

from __future__ import annotations

import pytest
from compare import data_dir

from pitwall.operators.specs import SOURCE_TABLES, SPECS, clean_table
from pitwall.plans import zones
from pitwall.session import new_run_folder
from pitwall.sources import jdbc
from pitwall.sources.files import read_source


class RecordingDatabase(jdbc.FolderDatabase):
    """Serves exported tables and remembers the id columns it was asked to split by."""

    asked: dict = {}

    def read(self, spark, table, column=None, *bounds):
        self.asked[table] = column
        return super().read(spark, table)


def test_refresh_copies_cleans_and_publishes_listed_tables(spark):
    source, lake = data_dir("sf0.001"), new_run_folder(spark, "lake")
    listed = tuple(t.upper() for t in SOURCE_TABLES if t != "pit_stops") + ("region",)
    database, warehouse = RecordingDatabase(source, listed), jdbc.ParquetTable(f"{lake}/warehouse")
    got = {r.table_name: tuple(r[1:]) for r in zones.database_refresh(spark, database, lake, warehouse).collect()}
    assert set(got) == {*SPECS, "region"}
    assert got["pit_stops"] == got["seasons"] == (False, None, None)
    assert got["region"] == (True, read_source(spark, source, "region").count(), None)
    laps = read_source(spark, source, "lap_times")
    assert got["lap_times"] == (True, laps.count(), clean_table(laps, SPECS["lap_times"]).count())
    # The database is asked by its own spelling.
    assert (database.asked["LAP_TIMES"], database.asked["STATUS"]) == ("raceId", None)
    assert "races_year" in warehouse.read(spark).columns


def test_refresh_stops_before_writing_if_an_input_is_unlisted(spark):
    lake = new_run_folder(spark, "lake")
    database = jdbc.FolderDatabase(data_dir("sf0.001"), ("results", "races"))
    with pytest.raises(ValueError, match="drivers"):
        zones.database_refresh(spark, database, lake, jdbc.ParquetTable(f"{lake}/warehouse"))


def test_database_tables_are_split_between_their_smallest_and_largest_id(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(jdbc, "jdbc_read", lambda *args: asked.append(args[4:]))
    for bounds in ((3, 900), (None, None)):
        answer = spark.createDataFrame([bounds], "low int, high int")
        monkeypatch.setattr(jdbc.JdbcDatabase, "lookup", lambda self, spark, query, answer=answer: answer)
        jdbc.JdbcDatabase("jdbc:none:").read(spark, "results", "resultId")
    assert asked[0] == ("resultId", 3, 900, 16)
    assert asked[1][0] is None
