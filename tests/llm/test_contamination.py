"""Leaked benchmark items against a plain search, on texts made up for the test."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from wagegrid.llm import contamination

DOCS = "doc_id long, text string, item_id long, row long, code string, spans string"
ITEMS = "item_id long, text string, doc_id long, key string"
VOCABULARY = "the of and river stone light ÜBER straße paper 42 slowly home".split()


def tables():
    rng = random.Random(11)

    def prose(n):
        return "".join(rng.choice(VOCABULARY) + rng.choice([" ", ", ", "-", ".\n", " ", " "]) for _ in range(n))

    items = [prose(n) for n in (10, 9, 3, 2, 1, 12, 40, 64, 65, 130, 700)]
    shared = prose(14)
    items += [prose(20) + shared, shared + prose(5), items[0], None, "", "?!", "Unseen words only stand here and nowhere else at all, ever."]
    docs = [prose(n) for n in (5, 30, 300, 2000)]
    for item in items:
        words = (item or "").split(" ")
        docs.append(prose(20) + (item or "").upper() + " " + prose(20))
        docs.append(prose(3) + " ".join(words[:len(words) * 2 // 3]) + " " + prose(3))
    docs += [items[10][:2000], items[9] * 3, items[6] + " " + items[10], shared, " ".join(shared.split(" ")[:4]), None, "", " .\n", "x" * 30000]
    return [(i * 2, d) for i, d in enumerate(docs)], [(i if i < 15 else 3, t) for i, t in enumerate(items)]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, window=10):
    windows = {}
    for name, text in items:
        w = words(text)
        for at in range(max(len(w) - window, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[at:at + window]), set()).add(name)
    sizes = {len(w) for w in windows}
    out = {}
    for name, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for at in range(len(w) - size + 1):
                held = windows.get(tuple(w[at:at + size]))
                if held:
                    hit |= set(range(at, at + size))
                    found |= held
        out[name] = (len(w), hit, found)
    return out


@pytest.fixture(scope="module")
def made(spark):
    docs, items = tables()
    return (docs, items, spark.createDataFrame([(*d, 1, 1, "x", "x") for d in docs], DOCS).repartition(3),
            spark.createDataFrame([(*i, 7, "x") for i in items], ITEMS).repartition(2))


@pytest.mark.parametrize("window, shingle, piece, most_bits", [(10, 4, 64, 1 << 26), (10, 3, 11, 64), (5, 5, 9, 1 << 12)])
def test_leaked_items(made, window, shingle, piece, most_bits):
    docs, items, doc_table, item_table = made
    want = plain(docs, items, window)
    got = contamination.leaked_items(doc_table, item_table, window, shingle, piece, most_bits).collect()
    assert len(got) == len(docs)
    for r in got:
        n_words, hit, found = want[r.doc_id]
        covered = [i for s in r.spans for i in range(s.begin, s.end)]
        assert (r.n_words, covered, set(r["items"])) == (n_words, sorted(hit), found), r.doc_id
    assert sum(1 for _, hit, _ in want.values() if hit) > 15


def test_leaked_item_digests(spark, made, tmp_path):
    docs, items, doc_table, item_table = made
    doc_table.write.parquet(f"{tmp_path}/documents.parquet")
    item_table.write.parquet(f"{tmp_path}/benchmark.parquet")
    want = {name: (n, len(hit), len(found), hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest(), bool(hit))
            for name, (n, hit, found) in plain(docs, items).items()}
    assert {r[0]: tuple(r)[1:] for r in contamination.run_leaked_items(spark, str(tmp_path)).collect()} == want


def test_leaked_items_of_odd_tables(spark, made):
    docs, items, doc_table, item_table = made
    assert contamination.leaked_items(doc_table.limit(0), item_table).count() == 0
    clean = contamination.leaked_items(doc_table, item_table.limit(0))
    assert clean.count() == len(docs) and clean.where("size(spans) > 0 or size(items) > 0").count() == 0
    twice = doc_table.union(doc_table).union(doc_table.limit(1).select(*[F.lit(None).alias(c) for c in doc_table.columns]))
    nameless = item_table.union(item_table.limit(1).select(F.lit(None), F.lit("the"), F.lit(None), F.lit(None)))
    assert contamination.leaked_items(twice, nameless).count() == 2 * len(docs) + 1
    got = contamination.leaked_items(twice, nameless.where("item_id is null"))
    assert got.where("size(spans) > 0").count() > 0 and got.where("size(items) > 0").count() == 0
