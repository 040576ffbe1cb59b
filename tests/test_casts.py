"""Tolerant casts and the missing-marker fill, against hand-picked texts and DuckDB."""

from __future__ import annotations

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall.functions.casts import FLOAT_TEXT, INT_TEXT, fill_marker, to_float, to_int
from pitwall.functions.timing import duration_ms, lap_ms

# Made-up texts for the test, damaged on purpose: (text, int, float, filled).
CASES = [
    ("7", 7, 7.0, "7"),
    (" 7 ", 7, 7.0, " 7 "),
    ("1.5", 1, 1.5, "1.5"),
    ("-1.9", -1, -1.9, "-1.9"),
    ("+7", 7, 7.0, "+7"),
    ("007", 7, 7.0, "007"),
    ("7.", 7, 7.0, "7."),
    ("1e3", None, 1000.0, "1e3"),
    ("2147483648", None, 2147483648.0, "2147483648"),
    ("-2147483648", -2147483648, -2147483648.0, "-2147483648"),
    ("1:27.452", None, None, "1:27.452"),
    ("\\N", None, None, "-1"),
    ("", None, None, ""),
    (None, None, None, None),
    ("n/a", None, None, "n/a"),
    ("NaN", None, None, "NaN"),
    ("inf", None, None, "inf"),
    ("1.5f", None, None, "1.5f"),
]


def test_cast_table(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "s string")
    got = df.select("s", to_int("s").alias("i"), to_float("s").alias("f"), fill_marker("s").alias("m")).collect()
    for row, (text, i, f, m) in zip(got, CASES):
        assert row["s"] == text
        assert row["i"] == i, text
        assert (row["f"] is None and f is None) or row["f"] == pytest.approx(f, rel=1e-6), text
        assert row["m"] == m, text


def test_numeric_input_casts_directly(spark):
    df = spark.createDataFrame([(5,), (2**40,), (None,)], "n bigint")
    got = [r[0] for r in df.select(to_int("n", df.schema["n"].dataType)).collect()]
    assert got == [5, None, None]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=" +-.0123456789eE:N\\a", max_size=12), min_size=1, max_size=30))
def test_casts_never_raise_and_agree_with_duckdb(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [(r[0], r[1]) for r in df.select(to_int("s"), to_float("s")).collect()]
    con = duckdb.connect()
    want = [
        con.execute(
            f"SELECT TRY_CAST(NULLIF(regexp_extract(?, '{INT_TEXT}', 1), '') AS INTEGER), "
            f"TRY_CAST(NULLIF(regexp_extract(?, '{FLOAT_TEXT}', 1), '') AS FLOAT)",
            [t, t],
        ).fetchall()[0]
        for t in texts
    ]
    for (gi, gf), (wi, wf), t in zip(got, want, texts):
        assert gi == wi, t
        assert (gf is None and wf is None) or gf == pytest.approx(wf, rel=1e-6), t


def test_time_texts(spark):
    rows = [("1:27.452",), (" 1:27.452 ",), ("27.452",), ("1:7.452",), ("\\N",), (None,), ("1:05:07.100",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(lap_ms("t"), duration_ms("t")).collect()
    assert [tuple(r) for r in got] == [
        (87452, 87452),
        (87452, 87452),
        (None, 27452),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
    ]
    assert df.select(F.sum(lap_ms("t"))).first()[0] == 2 * 87452
