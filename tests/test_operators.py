"""Operators on small tables built here, including odd rows (NULLs, repeats)."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from wagegrid.operators import changes, quality
from wagegrid.operators.components import linked_members, min_label_components
from wagegrid.operators.dedup import first_per_key, keep_singletons, last_per_key
from wagegrid.operators.documents import attach, nested_lists
from wagegrid.operators.joins import not_in


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_keep_singletons_drops_every_copy(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, None), (3, "x"), (3, "x"), (3, "x")], "a int, b string")
    assert rows(keep_singletons(df)) == [(2, None)]


def test_singletons_plus_duplicate_groups_equal_distinct_rows(spark, sf001):
    from wagegrid.plans.warehouse import Warehouse

    emp = Warehouse(spark, sf001).employer()
    stats = quality.duplicate_group_stats(emp, "Employer").collect()[0]
    assert keep_singletons(emp).count() + stats["duplicate_groups"] == emp.distinct().count()
    assert stats["total_rows"] - stats["surplus_rows"] == emp.distinct().count()


def test_duplicate_group_stats_example(spark):
    df = spark.createDataFrame([("A",)] * 3 + [("B",)] * 2 + [("C",)], "v string")
    r = quality.duplicate_group_stats(df, "E").collect()[0]
    assert (r["total_rows"], r["duplicate_groups"], r["surplus_rows"]) == (6, 2, 3)


def test_not_in_null_semantics(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    assert rows(not_in(left, "k", spark.createDataFrame([(1,), (None,)], "k int"), "k")) == []
    assert rows(not_in(left, "k", spark.createDataFrame([(1,)], "k int"), "k")) == [(2,)]
    empty = spark.createDataFrame([], "k int")
    assert len(rows(not_in(left, "k", empty, "k"))) == 3


def test_first_and_last_per_key(spark):
    df = spark.createDataFrame([("a", "x", 5, 0), ("a", "x", 1, 1), ("b", "y", None, 2)],
                               "app string, author string, rating int, pos int")
    assert rows(first_per_key(df, ["app", "author"], "pos")) == [("a", "x", 5), ("b", "y", None)]
    assert rows(last_per_key(df, ["app", "author"], "pos")) == [("a", "x", 1), ("b", "y", None)]


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([("1", 10.0), ("2", 20.0)], "id string, v double")
    src = spark.createDataFrame([("2", 21.0), ("3", 30.0)], "id string, v double")
    once = changes.upsert_rows(target, src, ["id"])
    twice = changes.upsert_rows(once, src, ["id"])
    assert rows(once) == rows(twice) == [("1", 10.0), ("2", 21.0), ("3", 30.0)]


def test_update_where_counts_affected_rows(spark):
    df = spark.createDataFrame([("a", 10.0), ("b", 0.0), ("c", None)], "id string, price double")
    obs = Observation("halved")
    out = changes.update_where(df, F.col("price") > 0, {"price": F.col("price") / 2}, obs)
    assert rows(out) == [("a", 5.0), ("b", 0.0), ("c", None)]
    assert obs.get["rows"] == 1


def test_delete_where_keeps_null_predicate(spark):
    df = spark.createDataFrame([("a", 1), ("b", None), ("c", 2)], "id string, v int")
    assert rows(changes.delete_where(df, F.col("v") == 1)) == [("b", None), ("c", 2)]


def test_nested_lists_keep_order_repeats_and_null_items(spark):
    parents = spark.createDataFrame([("p1",), ("p2",)], "id string")
    children = spark.createDataFrame([("p1", "z", 2), ("p1", None, 1), ("p1", "z", 0), ("p9", "q", 0)],
                                     "pid string, v string, _position int")
    lists = nested_lists(children, ["pid"], ["v"], "vals", as_values=True)
    got = dict((r["id"], r["vals"]) for r in attach(parents, lists, ["id"], ["pid"]).collect())
    assert got == {"p1": ["z", None, "z"], "p2": None}


def test_components_match_brute_force(spark):
    # Made-up memberships: items linked through shared groups, plus a lone item.
    pairs = [("d", "g1"), ("b", "g1"), ("b", "g2"), ("a", "g2"), ("x", "g3"), ("y", "g3"),
             ("y", "g4"), ("z", "g4"), ("lone", "g5"), ("c", "g6")]
    df = spark.createDataFrame(pairs, "item string, grp string")
    got = dict(min_label_components(df, "item", "grp").collect())
    assert got == {"a": "a", "b": "a", "d": "a", "x": "x", "y": "x", "z": "x", "lone": "lone", "c": "c"}


def test_only_linked_items_take_part_in_the_rounds(spark):
    # Made-up memberships: two linked items, a repeated lone one, and items whose group or name is NULL.
    df = spark.createDataFrame([("b", "g1"), ("a", "g1"), ("b", "g1"), ("lone", "g2"), ("lone", "g2"), ("n1", None), ("n2", None), (None, "g2")],
                               "item string, grp string")
    assert sorted(tuple(r) for r in linked_members(df).collect()) == [("a", "a"), ("b", "a")]
    got = min_label_components(df, "item", "grp").collect()
    assert len(got) == 6 and dict(got) == {"a": "a", "b": "a", "lone": "lone", "n1": "n1", "n2": "n2", None: None}


def test_rule_counts_lists_every_rule(spark):
    df = spark.createDataFrame([("a",), (None,)], "v string")
    got = dict(quality.rule_counts(df, {"null": F.col("v").isNull(), "never": F.lit(False)}).collect())
    assert got == {"null": 1, "never": 0}


def test_conform_selects_and_casts(spark):
    import pytest

    from wagegrid.operators.schema import conform

    df = spark.createDataFrame([(1, "2", 9)], "a int, b string, count int")
    out = conform(df, "b bigint, a string")
    assert out.columns == ["b", "a"] and out.collect()[0] == (2, "1")
    with pytest.raises(ValueError):
        conform(df, "z string")


def test_skew_join_equals_plain_join(spark):
    from wagegrid.operators.joins import skew_join

    # Made-up rows: key 0 holds half of the big side; NULL keys never match.
    big = spark.range(4000).select(F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id") % 50).alias("k"),
                                   F.col("id").alias("v"))
    big = big.unionByName(spark.createDataFrame([(None, -1)], "k long, v long"))
    small = spark.range(60).select((F.col("id") % 40).alias("k"), F.col("id").alias("w"))
    for how in ("inner", "left"):
        got = skew_join(big, small, ["k"], how, rows_per_bucket=100)
        want = big.join(small, ["k"], how)
        assert rows(got.select("k", "v", "w")) == rows(want.select("k", "v", "w"))
    salted = skew_join(big, small, ["k"], rows_per_bucket=100)
    assert salted.where(F.col("k") == 0).count() == 2000 * 2


def test_cluster_conf_sizes_partitions_in_core_waves():
    from wagegrid.session import cluster_conf

    conf = cluster_conf(100 << 40, 8000)
    parts = int(conf["spark.sql.shuffle.partitions"])
    assert parts % 8000 == 0 and parts * (256 << 20) >= (100 << 40)
    assert int(cluster_conf(1 << 20, 8)["spark.sql.shuffle.partitions"]) == 8


def test_lower_median_spans_range_pieces(spark):
    import numpy as np

    from wagegrid.plans.filing_analytics import lower_median

    # Made-up values: group "big" dominates and is split across range pieces; a NULL group
    # and NULL values are present.
    rng = np.random.default_rng(7)
    data = [("big", float(v)) for v in rng.integers(0, 5000, 20000)]
    data += [("small", float(v)) for v in (5, 1, 3, 3)] + [(None, 2.0), (None, 9.0), ("small", None)]
    df = spark.createDataFrame(data, "g string, v double").repartition(8)
    got = dict(lower_median(df, ["g"], "v", "m").collect())

    def want(vals):
        vals = np.sort(np.array([v for v in vals if v is not None]))
        return float(vals[int(np.ceil(len(vals) / 2)) - 1])

    assert got["big"] == want([v for g, v in data if g == "big"])
    assert got["small"] == 3.0 and got[None] == 2.0


def test_components_follow_a_long_chain(spark):
    # Made-up chain a0 - a1 - ... - a39 through shared groups: converges to one label.
    pairs = [(f"a{i:02d}", f"g{i}") for i in range(40)] + [(f"a{i + 1:02d}", f"g{i}") for i in range(39)]
    got = dict(min_label_components(spark.createDataFrame(pairs, "item string, grp string"), "item", "grp").collect())
    assert set(got.values()) == {"a00"} and len(got) == 40


def test_components_raise_instead_of_returning_unconverged_labels(spark):
    import pytest

    from wagegrid.operators.components import ComponentsDidNotConverge

    pairs = [(f"a{i:02d}", f"g{i}") for i in range(40)] + [(f"a{i + 1:02d}", f"g{i}") for i in range(39)]
    with pytest.raises(ComponentsDidNotConverge):
        min_label_components(spark.createDataFrame(pairs, "item string, grp string"), "item", "grp", max_rounds=1)


def test_repeated_keys_tell_moved_nulls_apart(spark):
    rows = spark.createDataFrame([(1, "a", None), (1, None, "a"), (2, "b", "b"), (2, "b", "b"), (3, "c", "c")],
                                 "k int, x string, y string")
    got = {r["k"]: (r["lines"], r["variants"]) for r in quality.repeated_keys(rows, "k").collect()}
    assert got == {1: (2, 2), 2: (2, 1)}
