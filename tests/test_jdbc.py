"""What the database reader and writer hand to Spark, recorded by stand-ins: no database is opened."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from pitwall.sources.jdbc import JdbcTable, jdbc_read, jdbc_sink

URL = "jdbc:sqlserver://host:1433;database=dw"
#: Made-up credentials.
LOGIN = {"user": "loader", "password": "made-up"}


@pytest.fixture
def recorded():
    calls = []
    record = lambda *args, **options: calls.append((args, options))
    return calls, SimpleNamespace(write=SimpleNamespace(jdbc=record), read=SimpleNamespace(jdbc=record))


def test_sink_replaces_the_table_in_parallel_batches(recorded):
    calls, frame = recorded
    jdbc_sink(frame, URL, "dbo.results_wide", LOGIN, batchsize=500, num_partitions=12)
    (args, options), = calls
    assert args == (URL, "dbo.results_wide")
    assert options == {"mode": "overwrite", "properties": LOGIN | {"batchsize": "500", "numPartitions": "12"}}
    assert LOGIN["password"] not in args[0] and "batchsize" not in LOGIN


def test_sink_keeps_a_batch_size_of_the_properties(recorded):
    calls, frame = recorded
    JdbcTable(URL, "dbo.results_wide", LOGIN | {"batchsize": "7"}).replace(frame)
    assert calls[0][1]["properties"] == LOGIN | {"batchsize": "7"}


@pytest.mark.parametrize("secret", ["password=x", "PWD=x", "user=a;Password=b"])
def test_credentials_in_the_url_are_refused_before_anything_is_written(recorded, secret):
    calls, frame = recorded
    for use in jdbc_sink, jdbc_read:
        with pytest.raises(ValueError):
            use(frame, f"{URL};{secret}", "t", {})
    assert not calls


def test_reader_splits_by_id_ranges(recorded):
    calls, session = recorded
    jdbc_read(session, URL, "results", LOGIN, "resultId", 1, 900, 8)
    assert calls == [
        ((URL, "results"), {"column": "resultId", "lowerBound": 1, "upperBound": 900, "numPartitions": 8, "properties": LOGIN})
    ]
