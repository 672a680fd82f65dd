"""Masked pseudo-likelihood of documents under a small bidirectional network.

A word is masked and predicted from the words on both sides; the sum of the log-probabilities of all words,
each masked in turn, scores a document. The commonest words of the corpus are tokens of their own, the more
of them the larger the corpus is. All others share tokens by their endings, which tell much of a word's part in a
sentence. A token is predicted in two steps, first its class, then the token within it: with as many classes as
tokens in each, a word costs twice the square root of the vocabulary. The probability of a rarer word is that of its token, given both sides, times the word's share of the token's occurrences in the corpus. So
every word of the corpus counts by itself, however many there are: their counts stay a table in Spark, which
the words of the documents are joined with.

Word counts cover all words, and so does training, whose passes together mask each word once. In a pass, each
task follows the gradient over its own words, starting from the same weights, and the tasks' weights are averaged
by the number of words they saw.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.llm.scratch import Scratch
from wagegrid.llm.words import Words, mix, slices, words_of

SHARED = 32  # tokens that rarer words share
SIDE = 2  # words looked at on each side
WIDTH = 16  # numbers that describe a word or a place
ROUNDS = 2  # passes, each from the average of the one before
STEP = 256, 16384  # words of a task's first steps and at most; steps grow with the words it has seen
KNOWN = 1 << 16  # words whose counts the tasks hold; those of all others are joined


def class_count(words: int) -> int:
    """Classes, and tokens in each, for a corpus of so many words: the vocabulary grows with its cube root."""
    return max(8, round(2 * words ** (1 / 6)))


class Network(NamedTuple):
    """``words`` are the sorted codes of words with tokens of their own and ``tokens`` their tokens; ``spread`` is
    the log of the occurrences in each shared token, with one more for all unseen words, and 0 for the others. A
    text's border is one more token, which is only looked at."""

    words: np.ndarray
    tokens: np.ndarray
    spread: np.ndarray
    inputs: np.ndarray
    places: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    members: np.ndarray
    member_bias: np.ndarray

    def tokens_of(self, words: Words) -> np.ndarray:
        shared = _endings(words)
        if not len(self.words):
            return shared
        at = np.minimum(np.searchsorted(self.words, words.code), len(self.words) - 1)
        return np.where(self.words[at] == words.code, self.tokens[at], shared)


class Model(NamedTuple):
    """The network, and how often each word (code, n) occurs that was seen more than once. The commonest words are at hand
    as well: their sorted codes, and the logs of their counts."""

    net: Network
    counts: DataFrame
    known: np.ndarray
    known_logs: np.ndarray


def _endings(words: Words) -> np.ndarray:
    """The shared token of each word, by its last two bytes with A-Z lowered."""
    if not len(words.code):
        return np.zeros(0, np.int64)
    last = words.buffer[words.end - 1].astype(np.uint64)
    other = np.where(words.end - words.start > 1, words.buffer[np.maximum(words.end - 2, 0)], 0).astype(np.uint64)
    last, other = (np.where((b >= 65) & (b <= 90), b + np.uint64(32), b) for b in (last, other))
    return (mix(other * np.uint64(256) + last) % np.uint64(SHARED)).astype(np.int64)


def _around(tokens: np.ndarray, first: np.ndarray, place: np.ndarray, border: int) -> np.ndarray:
    """The tokens on both sides of the words at ``place``, with ``border`` beyond the ends of their text."""
    text = np.searchsorted(first, place, "right") - 1
    begin, end = first[text], first[text + 1]
    out = np.full((len(place), 2 * SIDE), border)
    for k, step in enumerate([*range(-SIDE, 0), *range(1, SIDE + 1)]):
        at = place + step
        inside = (at >= begin) & (at < end)
        out[inside, k] = tokens[at[inside]]
    return out


def _shares(hidden: np.ndarray, outputs: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """The probability of each output (row) for each word (column)."""
    scores = outputs.T @ hidden
    scores += bias[:, None]
    scores -= scores.max(0)
    np.exp(scores, out=scores)
    scores /= scores.sum(0)
    return scores


def log_probabilities(net: Network, around: np.ndarray, target: np.ndarray, slopes: list[np.ndarray] | None = None) -> np.ndarray:
    """The log-probability of each ``target`` token, which come in order, given those ``around`` it. Sets ``slopes``, where
    given, to the gradient of their negative mean."""
    near = net.inputs[around]
    hidden = np.ascontiguousarray(np.tanh(np.einsum("nkw,kw->nw", near, net.places)).T)
    size, every = len(net.class_bias), np.arange(len(target))
    group, member = np.divmod(target, size)
    wrong = _shares(hidden, net.classes, net.class_bias)
    found = wrong[group, every]
    if slopes is not None:
        members, member_bias = np.zeros_like(net.members), np.zeros_like(net.member_bias)
        wrong[group, every] -= 1
        back = net.classes @ wrong
        slopes[2:4] = hidden @ wrong.T, wrong.sum(1)
    cuts = np.searchsorted(group, np.arange(size + 1)).tolist()
    for c, (begin, end) in enumerate(zip(cuts, cuts[1:])):
        if begin == end:
            continue
        own = hidden[:, begin:end]
        inner, at = _shares(own, net.members[c], net.member_bias[c]), (member[begin:end], every[:end - begin])
        found[begin:end] *= inner[at]
        if slopes is not None:
            inner[at] -= 1
            back[:, begin:end] += net.members[c] @ inner
            members[c], member_bias[c] = own @ inner.T, inner.sum(1)
    if slopes is not None:
        back = (back * (1 - hidden ** 2)).T
        slots = (around * WIDTH)[:, :, None] + np.arange(WIDTH)
        slopes[0] = np.bincount(slots.ravel(), (back[:, None] * net.places).ravel(), net.inputs.size).reshape(net.inputs.shape).astype(np.float32)
        slopes[1] = np.einsum("nw,nkw->kw", back, near)
        slopes[4:6] = members, member_bias
        for slope in slopes:
            slope /= len(target)
    return np.log(np.maximum(found, 1e-30))


def _train(net: Network, around: np.ndarray, target: np.ndarray, squares: list[np.ndarray], rate: float) -> None:
    """One step along the gradient of the words' log-probabilities (AdaGrad), in place."""
    slopes: list[np.ndarray] = [None] * 6
    log_probabilities(net, around, target, slopes)
    for value, slope, square in zip(net[3:], slopes, squares):
        square += slope ** 2
        value -= rate * slope / np.sqrt(square + 1e-8)


def count_words(docs: DataFrame) -> DataFrame:
    """(code, token, n): the shared token of each distinct word, and how often it occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch.column("text"), 16 << 20):
                words = words_of(part, lower=True)
                codes, at, n = np.unique(words.code, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(_endings(words)[at]), pa.array(n)],
                                                 ["code", "token", "n"])

    return (docs.select("text").mapInArrow(count, "code long, token long, n long")
            .groupBy("code").agg(F.min("token").alias("token"), F.sum("n").alias("n")))


def train_network(docs: DataFrame, rounds: int = ROUNDS, rate: float = 0.1) -> Model:
    """Trains on all words of ``docs``, dealt out over ``rounds`` passes."""
    counts = Scratch(docs.sparkSession).keep(count_words(docs))
    size = class_count(counts.agg(F.sum("n")).first()[0] or 0)
    count = size * size
    top = counts.orderBy(F.desc("n"), "code").limit(max(KNOWN, count)).toArrow()
    own = top.slice(0, count - SHARED)
    codes, often = own.column("code").to_numpy().view(np.uint64), own.column("n").to_numpy()
    shared = counts.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    seen, tokens = np.ones(count), np.arange(SHARED, SHARED + len(codes))
    seen[shared.column("token").to_numpy()] += shared.column("n").to_numpy()
    np.subtract.at(seen, own.column("token").to_numpy(), often)
    seen[tokens] += often
    spread = np.where(np.arange(count) < SHARED, np.log(seen), 0)
    order, draw = np.argsort(codes), np.random.default_rng(0)
    net = Network(codes[order], tokens[order], spread,
                  draw.normal(0, 0.3, (count + 1, WIDTH)).astype(np.float32), np.ones((2 * SIDE, WIDTH), np.float32),
                  draw.normal(0, 0.05, (WIDTH, size)).astype(np.float32), np.log(seen.reshape(size, size).sum(1) / seen.sum()).astype(np.float32),
                  draw.normal(0, 0.05, (size, WIDTH, size)).astype(np.float32), np.log(seen / seen.sum()).astype(np.float32).reshape(size, size))
    for turn in range(rounds):
        net = _average(docs, net, turn, rounds, rate)
    known = top.column("code").to_numpy().view(np.uint64)
    order = np.argsort(known)
    return Model(net, counts.where("n > 1").select("code", "n"), known[order], np.log(top.column("n").to_numpy()[order]))


def masked(words: Words, turn: int, rounds: int) -> np.ndarray:
    """Positions of the words that pass ``turn`` masks. They depend on the text alone, so each word has its turn once,
    however the texts are cut into batches."""
    first = words.first - words.first[0]
    place = np.arange(len(words.code)) - np.repeat(first[:-1], np.diff(first))
    return np.flatnonzero(mix(words.code + place.astype(np.uint64)) % np.uint64(rounds) == turn)


def _average(docs: DataFrame, net: Network, turn: int, rounds: int, rate: float) -> Network:
    """The weights that the tasks end with, averaged by the words each has seen."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Network(*net[:3], *(v.copy() for v in net[3:]))
        squares, seen = [np.zeros_like(v) for v in own[3:]], 0
        for batch in batches:
            for _, part in slices(batch.column("text")):
                words = words_of(part, lower=True)
                target, first = own.tokens_of(words), words.first - words.first[0]
                chosen, at = masked(words, turn, rounds), 0
                while at < len(chosen):
                    few = chosen[at:at + min(max(STEP[0], seen // 16), STEP[1])]
                    at, seen = at + len(few), seen + len(few)
                    few = few[np.argsort(target[few], kind="stable")]
                    _train(own, _around(target, first, few, len(own.spread)), target[few], squares, rate)
        if seen:
            flat = np.concatenate([v.ravel() for v in own[3:]]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen), pa.array(np.full(len(flat), seen))],
                                             ["at", "sum", "seen"])

    sums = (docs.select("text").mapInArrow(learn, "at long, sum double, seen long")
            .groupBy("at").agg((F.sum("sum") / F.sum("seen")).alias("mean")).toArrow())
    if not sums.num_rows:
        return net
    flat = np.zeros(sums.num_rows, np.float32)
    flat[sums.column("at").to_numpy()] = sums.column("mean").to_numpy()
    ends = np.cumsum([v.size for v in net[3:]])
    return Network(*net[:3], *(part.reshape(v.shape) for part, v in zip(np.split(flat, ends[:-1]), net[3:])))


def _rare_words(codes: np.ndarray, text: np.ndarray, n: int) -> tuple[pa.Array, pa.Array]:
    """The distinct codes of each of ``n`` texts, and how often each occurs there."""
    order = np.lexsort((codes, text))
    codes, text = codes[order], text[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    bounds = pa.array(np.searchsorted(text[begin], np.arange(n + 1)).astype(np.int32))
    return (pa.ListArray.from_arrays(bounds, pa.array(codes[begin].view(np.int64))),
            pa.ListArray.from_arrays(bounds, pa.array(np.diff(begin, append=len(codes)).astype(np.int32))))


def score_likelihood(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_words, log_likelihood, per_word) of each row of ``docs``: the sum over all words of the log-probability
    given both sides, and its mean. A text without words, or null, has sum 0 and no mean."""
    kind, net = docs.schema["doc_id"].dataType.simpleString(), model.net
    known, known_logs = model.known, model.known_logs

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at, part in slices(batch.column("text")):
                words = words_of(part, lower=True)
                first, target = words.first - words.first[0], net.tokens_of(words)
                logs = np.zeros(len(target) + 1)
                for begin in range(0, len(target), 16384):
                    own = begin + np.argsort(target[begin:begin + 16384], kind="stable")
                    logs[own + 1] = log_probabilities(net, _around(target, first, own, len(net.spread)), target[own]) - net.spread[target[own]]
                rare = np.flatnonzero(target < SHARED)
                place = np.minimum(np.searchsorted(known, words.code[rare]), max(len(known) - 1, 0))
                found = known[place] == words.code[rare] if len(known) else np.zeros(len(rare), bool)
                logs[rare[found] + 1] += known_logs[place[found]]
                total, rare = np.cumsum(logs), rare[~found]
                codes, times = _rare_words(words.code[rare], np.searchsorted(first, rare, "right") - 1, len(part))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(part))), batch.column("doc_id").slice(at, len(part)), pa.array(np.diff(first)),
                     pa.array(total[first[1:]] - total[first[:-1]]), codes, times],
                    ["row", "doc_id", "n_words", "given_token", "codes", "times"])
                row += len(part)

    scored = Scratch(docs.sparkSession).keep(docs.select("doc_id", "text").mapInArrow(
        score, f"row long, doc_id {kind}, n_words long, given_token double, codes array<long>, times array<int>"))
    # A word seen once, or never, has the log-count 0 and needs no line.
    shares = (scored.select("row", F.explode(F.arrays_zip("codes", "times")).alias("word"))
              .select("row", F.col("word.codes").alias("code"), F.col("word.times").alias("times"))
              .join(model.counts, "code").groupBy("row").agg(F.sum(F.col("times") * F.log("n")).alias("counted")))
    return (scored.join(shares, "row", "left")
            .select("doc_id", "n_words", (F.col("given_token") + F.coalesce("counted", F.lit(0.0))).alias("log_likelihood"))
            .withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))))


def run_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each document's words follow from their neighbours, as learned from all documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return score_likelihood(docs, train_network(docs))
