"""Properties of the building blocks on generated rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.operators.columns import distinct_rows
from pitwall.operators.joins import left_join_lookup

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(keys, st.text(max_size=3)), max_size=25), st.sets(st.integers(0, 6), max_size=6))
def test_left_join_on_unique_keys_keeps_every_fact_row(spark, facts, dim_keys):
    fact = spark.createDataFrame(facts, "f_key int, f_val string")
    dim = spark.createDataFrame([(k, f"d{k}") for k in sorted(dim_keys)], "d_key int, d_val string")
    joined = left_join_lookup(fact, dim, "f_key", "d_key").collect()
    assert len(joined) == len(facts)
    for row in joined:
        matched = row.f_key is not None and row.f_key in dim_keys
        assert (row.d_key is not None) == matched


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(keys, st.one_of(st.none(), st.sampled_from(["a", " a", "a "]))), max_size=30))
def test_distinct_is_idempotent_and_treats_nulls_as_equal(spark, rows):
    df = spark.createDataFrame(rows, "k int, v string")
    once = sorted(map(tuple, distinct_rows(df).collect()), key=repr)
    twice = sorted(map(tuple, distinct_rows(distinct_rows(df)).collect()), key=repr)
    assert once == twice == sorted(set(rows), key=repr)
