"""Vector codes and hard negatives against plain computations over small rows, odd ones included."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wagegrid.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error long, cell int"


def rows(seed=3, n=300, width=16):
    """Random vectors in loose clusters, with equal ones, ties, unusable ones and missing labels."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(9, width))
    out = []
    for i in range(n):
        v = (centres[i % 9] + rng.normal(size=width) * 0.5) / 5
        label = None if i % 41 == 7 else int(rng.integers(0, 4))
        out.append([i * 3, [float(np.float32(x)) for x in v], label])
    for i in range(0, 60, 2):
        out[i + 1][1] = list(out[0][1])
    out[20][1], out[21][1], out[22][1] = None, [None, *out[21][1][1:]], [float("nan"), *out[22][1][1:]]
    out[23][1], out[24][1] = [float("inf"), *out[23][1][1:]], [0.0] * width
    return [(*r, "x", 1, None) for r in out]


def usable(r):
    return r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])


def plain_codes(data, parts, entries, rounds, scale=4096):
    kept = sorted((r for r in data if usable(r)), key=lambda r: r[0])
    vectors = [np.array([math.floor(scale * x) for x in r[1]]).reshape(parts, -1) for r in kept]
    books = [[v[p] for v in vectors[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((int(((part - e) ** 2).sum()), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in vectors:
                members.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            for k, group in members.items():
                books[p][k] = sum(group) // len(group)
    out = {}
    for r, v in zip(kept, vectors):
        found = [nearest(v[p], books[p]) for p in range(parts)]
        out[r[0]] = ("".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found))
    return out, [int(x) for book in books for e in book for x in e]


@pytest.mark.parametrize("parts, entries", [(8, 16), (4, 100), (1, 3)])
def test_vector_codes(spark, parts, entries):
    data = rows()
    coded, books = vector_codes.compress(spark.createDataFrame(data, SCHEMA).repartition(5), parts, entries, 4)
    want, numbers = plain_codes(data, parts, entries, 4)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want
    assert books.ravel().tolist() == numbers


def test_vector_code_digests(spark, tmp_path):
    data = rows()
    spark.createDataFrame(data, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    want, numbers = plain_codes(data, 8, 16, 6)
    labels = {r[0]: r[2] for r in data}
    sums = {}
    for i, (_, error) in want.items():
        sums[labels[i]] = sums.get(labels[i], 0) + error
    digest = hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
    got = vector_codes.run_vector_codes(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in got} == {(i, *w, sums[labels[i]], digest) for i, w in want.items()} and len(got) == len(want)


def test_vector_codes_of_odd_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert vector_codes.compress(nothing)[0].count() == 0
    unusable = spark.createDataFrame([(1, None, 1, None, None, None), (None, [None], None, None, None, None)], SCHEMA)
    assert vector_codes.compress(unusable)[0].count() == 0
    few = spark.createDataFrame([(5, [1.0, 2.0, 3.0], 1, None, None, None), (5, [1.0, 2.0, 3.0], None, None, None, None),
                                 (None, [1.0], 2, None, None, None), (7, [], 2, None, None, None)], SCHEMA)
    coded, books = vector_codes.compress(few, parts=2)
    assert books.shape == (2, 4, 2)
    assert sorted(r.error for r in coded.collect()) == [0] * 4
    assert coded.where(F.col("code") == "0000").count() == 2
    with pytest.raises(Exception, match="too far"):
        vector_codes.compress(spark.createDataFrame([(1, [1e9], 1, None, None, None)], SCHEMA))


def plain_negatives(data, anchors, positives=5, negatives=10, least=30, most=90, scale=256):
    kept = {r[0]: (np.array([math.floor(scale * x) for x in r[1]]), r[2]) for r in data if usable(r) and r[2] is not None}
    out = set()
    for a in filter(anchors, kept):
        vector, label = kept[a]
        order = sorted((-int(v @ vector), i) for i, (v, _) in kept.items() if i != a)
        for p, chosen in [(-s, i) for s, i in order if kept[i][1] == label][:positives]:
            fits = [(-s, i) for s, i in order if kept[i][1] != label and least * p <= 100 * -s <= most * p]
            out |= {(a, chosen, rank + 1, i, p, s) for rank, (s, i) in enumerate(fits[:negatives])}
    return out


@pytest.mark.parametrize("block, regions, leaf", [(40, 6, 10), (16384, 256, 512), (25, 1, 5)])
def test_hard_negatives(spark, monkeypatch, block, regions, leaf):
    data = rows(n=900)
    monkeypatch.setattr(hard_negatives.Tree.__init__, "__defaults__", (None, 4, leaf))
    got = hard_negatives.hard_negatives(spark.createDataFrame(data, SCHEMA).repartition(3), F.col("vec_id") % 12 == 0, block=block, regions=regions)
    want = plain_negatives(data, lambda i: i % 12 == 0)
    found = got.collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 1000


def test_split_tree_leaves_out_far_siblings():
    """In clustered rows most of the tree lies outside the ring of a search."""
    rng = np.random.default_rng(1)
    points = np.floor(256 * (rng.normal(size=(40, 8))[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 8)) * 0.02)).astype(np.int64)
    space = hard_negatives.Space(float(np.sqrt((points ** 2).sum(1).max())))
    splits = hard_negatives.spread(points, space, 30)
    apart = space.between(points, splits)
    low, high = hard_negatives.ranges(apart, apart.argmin(1))
    anchors = points[:200]
    scores = anchors @ points.T
    fifth = np.sort(scores, 1)[:, -5]
    goes = hard_negatives.reached(space.of_score(anchors, anchors @ splits.T), np.zeros(200), space.of_score(anchors, fifth), low, high, space.slack)
    anchor, partner = np.nonzero(scores >= fifth[:, None])
    assert goes[anchor, apart.argmin(1)[partner]].all() and goes.mean() < 0.7


def test_hard_negatives_of_odd_tables(spark):
    every = F.col("vec_id") % 2 == 0
    nothing = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(nothing, every).count() == 0
    alone = spark.createDataFrame([(2, [1.0, 0.0], 1, None, None, None), (None, [1.0, 0.0], 1, None, None, None)], SCHEMA)
    assert hard_negatives.hard_negatives(alone, every).count() == 0
    data = rows(n=60)
    once = {tuple(r) for r in hard_negatives.hard_negatives(spark.createDataFrame(data, SCHEMA), every).collect()}
    twice = hard_negatives.hard_negatives(spark.createDataFrame(data + data, SCHEMA), every).collect()
    assert {tuple(r) for r in twice} == once and len(twice) == len(once) > 0
