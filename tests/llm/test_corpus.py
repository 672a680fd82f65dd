"""Corpus jobs against plain computations over small rows, odd ones included. All texts are made up."""

import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wagegrid.llm import (
    exact_copies,
    factorization,
    language,
    likelihood,
    mixing,
    near_copies,
    quality,
    repeated_phrases,
    similar_vectors,
    tokens,
    toxicity,
)
from wagegrid.llm.scratch import Scratch
from wagegrid.llm.words import PART

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng, n, vocabulary="the of and river stone light under green paper walks slowly home again".split()):
    return " ".join(rng.choice(vocabulary) + rng.choice(["", "", "s", "ly", "er", str(rng.randrange(50))]) for _ in range(n))


def texts():
    rng = random.Random(5)
    base = [prose(rng, n) for n in (3, 40, 120, 120, 400, 3000)]
    near = base[2].split()
    near[60] = "changed"
    return [*base, base[1], base[1].replace(" ", "  \n"), " ".join(near), base[3] + " " + " ".join(base[4].split()[50:90]),
            None, "", " \t\n", "x", "one two", "one two", "é" * 50, base[5] + " end", "w" * 40000, base[2], base[2]]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, repeated and very long texts, and columns that carry the names of results."""
    rows = [(i * 3 + 1, t, ["en", "fr", None][i % 3], ["a", "b", None][i % 3], len(t or ""), "k", None) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_docs(docs):
    """The same rows, some of them twice, with null ids and nulls in every column."""
    nulls = docs.limit(1).select(*[F.lit(None).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
    return docs.union(docs.where("doc_id < 12")).union(nulls).union(nulls)


def rows_by_id(df):
    return {r[0]: r for r in df.collect()}


@pytest.mark.parametrize("block", [7, 16384])
def test_exact_copies(docs, block):
    groups = {}
    for r in docs.collect():
        groups.setdefault("".join(words(r.text)), []).append(r)
    got = rows_by_id(exact_copies.exact_copies(docs, block))
    assert len(got) == docs.count()
    for text, members in groups.items():
        best = min(members, key=lambda r: (-len(r.text or ""), r.doc_id))
        for r in members:
            g = got[r.doc_id]
            assert (g.keep_id, g.group_size, g.kept) == (best.doc_id, len(members), r.doc_id == best.doc_id)
            assert g.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies_keep_one_of_repeated_rows(odd_docs):
    got = exact_copies.exact_copies(odd_docs)
    assert got.count() == odd_docs.count()
    assert got.where("kept").count() == got.select("text_sha256").distinct().count()


@pytest.mark.parametrize(("block", "few"), [(2, 0), (2, 2), (256, 2)])
def test_near_copies_match_all_pairs(docs, monkeypatch, block, few):
    monkeypatch.setattr(near_copies, "FEW", few)
    sets = {}
    for r in docs.collect():
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(r.text)]
        sets[r.doc_id] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    component = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    got = rows_by_id(near_copies.near_copies(docs, size=4, block=block))
    assert {d: (g.n_shingles, g.component_id, g.kept) for d, g in got.items()} == {
        d: (len(sets[d]), component[d], component[d] == d) for d in sets}


def test_texts_on_one_template_are_not_all_paired(spark):
    """Texts that share seven tenths of their shingles, and one near copy of each tenth text."""
    def compared(n):
        rng = np.random.default_rng(n)
        template = rng.integers(0, 1 << 62, 140)
        sets = [np.sort(np.concatenate([template, rng.integers(0, 1 << 62, 60)])) for _ in range(n)]
        sets += [np.sort(np.concatenate([own[:-1], [7 + i]])) for i, own in enumerate(sets[::10])]
        packed = spark.createDataFrame([(i, own.tobytes()) for i, own in enumerate(sets)], "doc_id long, shingles binary")
        found = spark.createDataFrame([], "item long, component long")
        met = near_copies.rare_buckets(packed, 80, found, 32, Scratch(spark))
        pairs = {tuple(sorted(r.who)) for r in met.groupBy("bucket").agg(F.collect_set("doc_id").alias("who")).collect()}
        assert pairs >= {(10 * i, n + i) for i in range(n // 10)}
        return met.count()

    assert compared(600) < 3 * compared(300)


def test_repeated_phrases_match_all_windows(docs):
    owner, every = {}, {r.doc_id: words(r.text) for r in docs.collect()}
    for d, w in every.items():
        for i in range(len(w) - 12):
            owner[tuple(w[i:i + 13])] = min(d, owner.get(tuple(w[i:i + 13]), d))
    got = rows_by_id(repeated_phrases.without_repeats(docs))
    assert len(got) == len(every)
    for d, w in every.items():
        gone = {k for i in range(len(w) - 12) if owner[tuple(w[i:i + 13])] < d for k in range(i, i + 13)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (got[d].n_words, got[d].n_removed, got[d].kept_text) == (len(w), len(gone), kept)


def test_targets_share_all_words_up_to_their_limits(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), ("d", 20), (None, 470)], "source string, size long")
    targets = {r.source: r for r in mixing.source_targets(sizes).collect()}
    assert targets["a"].target == 30 and targets["d"].target == 60
    assert sum(r.target for r in targets.values()) == pytest.approx(2000)
    assert targets["b"].target / targets["c"].target == pytest.approx(2)
    assert targets["b"].target == pytest.approx(targets[None].target)


def test_mix_comes_near_its_targets_and_is_repeatable(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, "w " * int(rng.expovariate(0.02)), rng.choice("aaaabc")) for i in range(3000)],
                                 "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, stretch=100)
    first = {tuple(r) for r in got.collect()}
    assert first == {tuple(r) for r in mixing.mix_sources(docs.repartition(7), stretch=100).collect()}
    by_source = docs.select("doc_id", "source").join(got, "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken / r.target - 1) < 0.03 for r in by_source.collect())
    assert got.where("taken > 3 * size").isEmpty()


def test_tokens_equal_the_library_and_decode(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    more = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(
        [(1000, "Don't STOP<|endoftext|>now 　ΑΣ İx é ́ 日本 123, ​🙂!!")], "doc_id long, text string"))
    got = rows_by_id(tokens.encode_and_decode(more, tokens.read_tokenizer(path)))
    for r in more.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert got[r.doc_id].ids == ids
        assert got[r.doc_id].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"en": ["th", "ing", "er", "and"], "fr": ["eau", "ion", "ré", "que"], "de": ["ung", "sch", "ein", "ü"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang)
            for i, lang in enumerate(rng.choices(list(parts), k=300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language.learn_languages(docs.where("doc_id < 200"))
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "12 !?"), (903, "日")], "doc_id long, text string")
    got = rows_by_id(language.predict_languages(docs.select("doc_id", "text").union(odd), known))
    assert all(got[i].lang_pred == lang for i, _, lang in rows if i >= 200)
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and got[903].lang_pred in parts


def test_toxicity_needs_the_pair_of_words(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(1200):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        extra = ["zork"] * insult + ["plim"] * group  # made-up insult and group
        text = prose(rng, 20).split() + extra
        rng.shuffle(text)
        rows.append((i, " ".join(text)))
        labels.append((i, int(insult and group)))
    docs, labelled = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    got = rows_by_id(toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labelled.where("doc_id < 800"))))
    right = [(got[i].score >= 0.5) == bool(y) for i, y in labels if i >= 800]
    assert np.mean(right) > 0.97


def test_quality_of_held_out_texts(spark, odd_docs):
    rng = random.Random(4)
    rows = [(i, " ".join(w + "%%" * (i % 4 == 0) for w in prose(rng, 30).split()), 100) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(250)], "doc_id long, quality int")
    machine = quality.train_quality(docs, labels)
    got = rows_by_id(quality.score_quality(docs, machine))
    assert np.mean([(got[i].score >= 0.5) == (i % 4 != 0) for i in range(250, 400)]) > 0.97
    scores = quality.score_quality(odd_docs, machine)
    assert scores.count() == odd_docs.count() and scores.where("score is null or score < 0 or score > 1").isEmpty()


def test_likelihood_prefers_words_that_fit(spark):
    rng = random.Random(6)
    phrase = "red fox runs past blue lake while old man reads long book".split()
    docs = spark.createDataFrame([(i, " ".join(phrase * 20)) for i in range(60)], "doc_id long, text string")
    mixed = phrase * 20
    rng.shuffle(mixed)
    test = spark.createDataFrame([(1, " ".join(phrase * 20)), (2, " ".join(mixed)), (3, None)], "doc_id long, text string")
    got = rows_by_id(likelihood.score_likelihood(test, likelihood.train_network(docs)))
    assert got[1].per_word > got[2].per_word + 0.5
    assert got[3].log_likelihood == 0 and got[3].per_word is None


def test_likelihood_counts_every_word_of_the_corpus(spark):
    """Far more words than the network has tokens; the rarer ones differ by how often the corpus has them."""
    common = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(common)) for i in range(30)] + [(30 + i, "some lantern here" + " some pattern here" * (i < 5)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    test = spark.createDataFrame([(i, f"w1 w2 {w} w4 w5") for i, w in enumerate(["lantern", "pattern", "qxzvern"])], "doc_id long, text string")
    got = rows_by_id(likelihood.score_likelihood(test, likelihood.train_network(docs)))
    assert got[0].log_likelihood - got[1].log_likelihood == pytest.approx(math.log(20 / 5))
    assert got[1].log_likelihood - got[2].log_likelihood == pytest.approx(math.log(5))


@pytest.mark.parametrize("known", [3, 1 << 16])
def test_likelihood_equals_plain_products(spark, docs, monkeypatch, known):
    """Each word masked by itself, with the probabilities of all tokens written out."""
    monkeypatch.setattr(likelihood, "KNOWN", known)
    model = likelihood.train_network(docs)
    net, counts = model.net, model.counts
    often = {r.code: r.n for r in counts.collect()}
    size = len(net.class_bias)

    def softmax(x):
        return np.exp(x - x.max()) / np.exp(x - x.max()).sum()

    got = rows_by_id(likelihood.score_likelihood(docs, model))
    for r in docs.where("length(text) < 3000 or text is null").collect():
        found = likelihood.words_of(pa.array([r.text or ""]), lower=True)
        tokens, total = net.tokens_of(found).tolist(), 0.0
        for i, token in enumerate(tokens):
            sides = [tokens[j] if 0 <= j < len(tokens) else size * size for j in (i - 2, i - 1, i + 1, i + 2)]
            hidden = np.tanh(sum(net.inputs[t] * net.places[k] for k, t in enumerate(sides)))
            classes = softmax(hidden @ net.classes + net.class_bias)
            every = np.concatenate([classes[c] * softmax(hidden @ net.members[c] + net.member_bias[c]) for c in range(size)])
            assert every.sum() == pytest.approx(1, abs=1e-4)
            total += math.log(every[token]) - net.spread[token]
            if token < likelihood.SHARED:
                total += math.log(often.get(int(found.code.view(np.int64)[i]), 1))
        assert (got[r.doc_id].n_words, got[r.doc_id].log_likelihood) == (len(tokens), pytest.approx(total, rel=1e-3, abs=1e-3))


def test_gradient_of_the_network():
    """The slopes agree with small changes of each weight."""
    draw = np.random.default_rng(2)
    net = likelihood.Network(None, None, None, *(draw.normal(0, 0.5, shape) for shape in
                                                 ((10, likelihood.WIDTH), (4, likelihood.WIDTH), (likelihood.WIDTH, 3), (3,), (3, likelihood.WIDTH, 3), (3, 3))))
    around, target = draw.integers(0, 10, (40, 4)), np.sort(draw.integers(0, 9, 40))
    slopes = [None] * 6
    likelihood.log_probabilities(net, around, target, slopes)
    for value, slope in zip(net[3:], slopes):
        at = tuple(draw.integers(0, n) for n in value.shape)
        before, found = value[at], []
        for step in (1e-2, -1e-2):
            value[at] = before + step
            found.append(-likelihood.log_probabilities(net, around, target).mean())
        value[at] = before
        assert slope[at] == pytest.approx((found[0] - found[1]) / 2e-2, abs=2e-4)


def test_vocabulary_grows_with_the_corpus():
    sizes = [likelihood.class_count(10 ** e) ** 2 for e in range(3, 13)]
    assert sizes == sorted(set(sizes)) or sizes[0] == sizes[1]
    assert sizes[-1] > 20 * sizes[3]


def test_training_masks_every_word_once():
    column = pa.array(texts())
    words = likelihood.words_of(column, lower=True)
    turns = [likelihood.masked(words, turn, 3) for turn in range(3)]
    assert all(map(len, turns)) and sorted(np.concatenate(turns)) == list(range(len(words.code)))
    tail = likelihood.words_of(column[5:], lower=True)
    assert set(likelihood.masked(tail, 1, 3) + words.first[5]) == {x for x in turns[1] if x >= words.first[5]}


@pytest.mark.parametrize("tile", [5, 512])
def test_similar_vectors_match_all_pairs(spark, tile):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(30, 20))
    rows = [(i, (base[i % 30] + rng.normal(size=20) * rng.choice([0.05, 0.3])).tolist(), i % 30 % 3) for i in range(150)]
    odd = [(200, None, 1), (201, [0.0] * 20, 1), (202, [float("nan")] * 20, 1), (203, [None] * 20, 1), (204, rows[0][1], None),
           (205, rows[0][1][:10], 0), (206, [], 0), (207, rows[0][1], 0), (208, rows[0][1], 0)]
    usable = rows + odd[-2:]
    unit = np.array([v for _, v, _ in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([x for _, _, x in usable])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    low = near_copies.lowest_reachable(linked)
    got = rows_by_id(similar_vectors.similar_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), tile=tile))
    for k, (i, _, _) in enumerate(usable):
        assert (got[i].n_links, got[i].component_id) == (linked[k].sum() - 1, usable[low[k]][0])
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(200, 207))


@pytest.mark.parametrize("tile", [1, 512])
def test_similar_vectors_follow_chains(spark, tile):
    """Each vector is like the next one only, and the lowest neighbours of all leave out the link in the middle."""
    rows = [(i, [math.cos(math.radians(x)), math.sin(math.radians(x))], 0) for i, x in ((1, 0), (3, 15), (5, 30), (2, 45))]
    got = rows_by_id(similar_vectors.similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), tile=tile))
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {
        1: (1, 1, True), 3: (2, 1, False), 5: (2, 1, False), 2: (1, 1, False)}


def test_similar_vectors_of_repeated_ids_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0), (3, [0.1, 1.0], 0), (None, [1.0, 0.0], 0), (None, None, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted(map(tuple, similar_vectors.similar_vectors(vectors).collect()), key=str)
    assert got == [(1, 2, 1, True), (1, 2, 1, True), (2, 1, 2, True), (3, 1, 2, False), (None, 0, None, True), (None, 0, None, True)]
    assert similar_vectors.similar_vectors(vectors.where("false")).isEmpty()


def test_digests_of_tokens_and_remaining_words(spark, docs, tmp_path):
    """The digest columns against plain computations from the library's own tokens and all windows' owners."""
    from tokenizers import Tokenizer

    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    coded = rows_by_id(tokens.run_token_digests(spark, str(tmp_path), path))
    left = rows_by_id(repeated_phrases.run_without_repeats(spark, str(tmp_path)))
    owner, every = {}, {r.doc_id: r.text for r in docs.collect()}
    for d in sorted(every):
        w = words(every[d])
        for i in range(len(w) - 12):
            owner.setdefault(tuple(w[i:i + 13]), d)
    for d, text in every.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert tuple(coded[d]) == (d, len(ids), sha256(" ".join(map(str, ids))), sha256(tokenizer.decode(ids, skip_special_tokens=False)))
        w = words(text)
        gone = {k for i in range(len(w) - 12) if owner[tuple(w[i:i + 13])] < d for k in range(i, i + 13)}
        assert tuple(left[d]) == (d, len(w), len(gone), sha256(" ".join(x for i, x in enumerate(w) if i not in gone)))


def test_jobs_take_odd_and_empty_tables(odd_docs, tmp_path):
    spark = odd_docs.sparkSession
    model = tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    jobs = [exact_copies.exact_copies, near_copies.near_copies, repeated_phrases.without_repeats, mixing.mix_sources,
            lambda d: tokens.encode_texts(d, model), lambda d: language.predict_languages(d, language.learn_languages(d)),
            lambda d: likelihood.score_likelihood(d, likelihood.train_network(d, rounds=1))]
    for table in (odd_docs, odd_docs.where("false")):
        for job in jobs:
            assert job(table).count() == table.count()


def test_pipeline_stages_take_odd_tables(odd_docs, tmp_path):
    spark = odd_docs.sparkSession
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = odd_docs.where("doc_id is not null").select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).distinct()
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for at, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{at}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{at}")
        if name == "exact copies":
            bare = exact_copies.without_white_space(F.col("text"))
            assert docs.count() == before.select(bare).distinct().count()
        if name != "tokens":
            assert docs.columns == odd_docs.columns
    assert docs.columns == ["doc_id", "ids", "decoded"]


def test_stages_keep_columns_with_any_name(spark, docs, odd_docs):
    """Columns named like the stages' own, and tables without rows."""
    names = ["kept_id", "kept_text", "mixed_id", "mixed_copies", "row", "own_id", "own_text", "dropped_id", "col"]
    for table in (docs, odd_docs):
        named = table.withColumns({n: F.lit(n) for n in names})
        for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_to_weights):
            got = stage(spark, named, "")
            assert got.columns == named.columns
            assert got.count() == stage(spark, table, "").count() == got.where(" and ".join(f"`{n}` = '{n}'" for n in names)).count() > 0
            assert stage(spark, named.limit(0), "").count() == 0


def test_tokenizer_gets_new_words_in_small_groups():
    from tokenizers import Tokenizer, models

    tokenizer = Tokenizer(models.WordLevel({"[UNK]": 0, "w7": 1}, unk_token="[UNK]"))
    asked = []

    class Watched:
        def encode_batch_fast(self, words, **options):
            asked.append(len(words))
            return tokenizer.encode_batch_fast(words, **options)

    table = tokens.WordTable(Watched())
    count = 2 * tokens.WORDS_AT_ONCE + 5
    text = " ".join(f"w{i}" for i in range(count))
    expected = [int(i == 7) for i in range(count)]
    assert table.encode(pa.array([text, None, "w7 w8 new"])).to_pylist() == [expected, [], [1, 0, 0]]
    assert sum(asked) == count + 1 and max(asked) == tokens.WORDS_AT_ONCE
    assert table.encode(pa.array(["w8 w7", text])).to_pylist() == [[0, 1], expected]
    assert sum(asked) == count + 1  # known words are not asked for again


def test_large_batches_are_worked_off_in_parts():
    rng = random.Random(6)
    many = [prose(rng, 8000) for _ in range(40)] + ["", None] + ["short text"] * 5000
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(many)), "text": many, "n_chars": [len(t or "") for t in many]})
    sets = list(near_copies._full_sets(iter([batch]), 5))
    machine = factorization.Machine(np.arange(100), 0.5, np.ones(100, np.float32), np.ones((100, 8), np.float32))
    scored = list(quality._scored(iter([batch]), machine, quality.METADATA))
    for parts in (sets, [part for part, _ in scored]):
        ids = [part.column("doc_id").to_pylist() for part in parts]
        assert sum(ids, []) == list(range(len(many)))
        assert max(sum(len((many[i] or "").encode()) for i in part) for part in ids) <= PART
    assert all(len(score) == part.num_rows <= quality.ROWS for part, score in scored)
    alone = [len(part.column("shingles")[k].as_py()) // 8 for part in sets for k in range(part.num_rows)]
    assert alone == [len({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}) if w else 0 for w in (words((t or "").lower()) for t in many)]
