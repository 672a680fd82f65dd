"""Core operators against direct Python computations on generated tables with NULLs,
repeated rows and a dominant key."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wagegrid.operators.dedup import keep_singletons
from wagegrid.operators.joins import skew_join
from wagegrid.plans.filing_analytics import lower_median

small_values = st.one_of(st.none(), st.integers(0, 3))
rows = st.lists(st.tuples(small_values, small_values), min_size=0, max_size=60)


@settings(max_examples=12, deadline=None)
@given(rows)
def test_keep_singletons_matches_counter(spark, data):
    df = spark.createDataFrame(data, "a int, b int")
    counts = Counter(data)
    want = sorted((r for r, n in counts.items() if n == 1), key=repr)
    assert sorted((tuple(r) for r in keep_singletons(df).collect()), key=repr) == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(-2**40, 2**40)), min_size=1, max_size=200),
       st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(-2**40, 2**40)), min_size=0, max_size=20))
def test_skew_join_matches_nested_loops(spark, big_rows, small_rows):
    # Key 0 is made dominant so that it is salted.
    big = spark.createDataFrame(big_rows + [(0, i) for i in range(300)], "k int, v long")
    small = spark.createDataFrame(small_rows, "k int, w long")
    got = sorted(tuple(r) for r in skew_join(big, small, ["k"], rows_per_bucket=50)
                 .select("k", "v", "w").collect())
    want = sorted((k, v, w) for k, v in big_rows + [(0, i) for i in range(300)]
                  for k2, w in small_rows if k is not None and k == k2)
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.one_of(st.none(), st.floats(0, 100, width=32))),
                min_size=1, max_size=120))
def test_lower_median_matches_definition(spark, data):
    df = spark.createDataFrame(data, "g string, v double").repartition(4)
    got = dict(lower_median(df, ["g"], "v", "m").collect())
    want = {}
    for g in {g for g, _ in data}:
        vals = sorted(v for h, v in data if h == g and v is not None)
        if vals:
            want[g] = next(v for v in vals if 2 * sum(1 for u in vals if u <= v) >= len(vals))
    assert {k: float(v) for k, v in got.items()} == {k: float(v) for k, v in want.items()}
