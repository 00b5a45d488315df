"""Operators against brute-force versions on small made-up rows, including odd rows."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tatlens.operators import latest_per_key, left_join_spread_nulls, nearest_rank_percentile
from tatlens.operators.joins import left_join_skew_safe, match_flag_join
from tatlens.operators.aggregates import conditional_count_distinct
from tatlens.plans.journey import merge_current
from tests.compare import bag


def test_spread_null_join_equals_plain_left_join(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, None), (4, "b"), (5, "z")], "id int, k string")
    right = spark.createDataFrame([("a", 10), ("a", 11), ("b", 20), (None, 99)], "k string, v int")
    got = left_join_spread_nulls(left, right, "k", "k").select("id", "k", "v")
    want = left.join(right, "k", "left").select("id", "k", "v")
    assert bag(got.collect()) == bag(want.collect())


def test_skew_safe_join_equals_plain_left_join_with_hot_and_null_keys(spark):
    left = spark.createDataFrame([(i, "hot" if i % 3 == 0 else (None if i % 3 == 1 else f"k{i}")) for i in range(60)]
                                 + [(100, "hot"), (101, "none")], "id int, k string")
    right = spark.createDataFrame([("hot", j) for j in range(500)] + [("k2", 1), ("k2", 2), (None, 9), ("zz", 3)],
                                  "k string, v int")
    want = left.join(right, "k", "left").select("id", "k", "v")
    for keys in (None, right.select("k")):
        got = left_join_skew_safe(left, right, "k", "k", keys).select("id", "k", "v")
        assert bag(got.collect()) == bag(want.collect())


def test_latest_per_key_nulls_lowest_and_hot_key(spark):
    rows = [("hot", f"2024-01-{i % 28 + 1:02d}", i) for i in range(3000)] + [("x", None, 1), ("x", "a", 2), (None, "b", 3)]
    df = spark.createDataFrame(rows, "k string, t string, v int")
    got = {r[0]: (r[1], r[2]) for r in latest_per_key(df, "k", ["t", "v"], ["t", "v"]).collect()}
    assert got == {"hot": ("2024-01-28", 2995), "x": ("a", 2), None: ("b", 3)}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-50, 50))),
                min_size=1, max_size=40),
       st.sampled_from([50, 90, 95]))
def test_nearest_rank_matches_brute_force(spark, rows, pct):
    df = spark.createDataFrame(rows, "k string, x int")
    got = {r[0]: (r[1], r[2]) for r in nearest_rank_percentile(df, ["k"], "x", pct, "p", count_name="n").collect()}
    want = {}
    for k in {r[0] for r in rows}:
        xs = sorted(x for kk, x in rows if kk == k and x is not None)
        if xs:
            want[k] = (len(xs), xs[math.ceil(pct * len(xs) / 100) - 1])
    assert got == want


def test_conditional_count_distinct_matches_python(spark):
    rows = [(1, "A", 1), (1, "A", 0), (1, "B", 0), (1, None, 1), (2, None, 1), (3, "C", None)]
    df = spark.createDataFrame(rows, "k int, item string, ok int")
    got = {r[0]: (r[1], r[2]) for r in conditional_count_distinct(df, "k", "item", {"g": F.col("ok") == 1}, "t").collect()}
    assert got == {1: (2, 1), 2: (0, 0), 3: (1, 0)}


def test_current_row_merge_is_order_free_and_idempotent(spark):
    import datetime as dt
    loads = [[("o1", "PLACED", dt.date(2024, 1, 1)), ("o2", "PLACED", None)],
             [("o1", "DELIVERED", dt.date(2024, 1, 3)), ("o2", "PLACED", dt.date(2024, 1, 2))],
             [("o1", "SHIPPED", dt.date(2024, 1, 2))]]
    frames = [spark.createDataFrame(rows, "order_id string, order_status string, dt date") for rows in loads]
    forward, backward = None, None
    for f in frames:
        forward = merge_current(forward, f)
    for f in reversed(frames):
        backward = merge_current(backward, f)
    again = merge_current(forward, frames[0])
    want = {("o1", "DELIVERED", dt.date(2024, 1, 3)), ("o2", "PLACED", dt.date(2024, 1, 2))}
    for df in (forward, backward, again):
        assert {tuple(r) for r in df.collect()} == want


def test_match_flag_join_flags_and_fans_out(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("a",), ("a",), ("c",)], "k string")
    got = sorted((r.k or "", r.hit) for r in match_flag_join(left, right, "k", "k", "hit").collect())
    assert got == [("", 0), ("a", 1), ("a", 1), ("b", 0)]
