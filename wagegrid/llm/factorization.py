"""Factorization machines over hashed terms.

A document is the set of its hashed terms: its words, and whatever else a classifier turns into
terms. Its score is a bias, a weight for each term, and for each pair of terms the product of
their factors. The pairs need no loop: half of the squared sum of the factors less the sum of
their squares is the sum over all pairs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = 1 << 20  # hashed terms


class Machine(NamedTuple):
    """Weights of the terms that the machine knows; others count as absent."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def index(self) -> np.ndarray:
        """For each hashed term its place among the machine's terms, or one past them."""
        out = np.full(SPACE, len(self.terms), np.int32)
        out[self.terms] = np.arange(len(self.terms))
        return out

    def logits(self, has: np.ndarray) -> np.ndarray:
        sums = has @ self.factors
        return self.bias + has @ self.weights + ((sums ** 2).sum(1) - has @ (self.factors ** 2).sum(1)) / 2


def hashed(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(44)).astype(np.int32)


def presence(terms: np.ndarray, first: np.ndarray, index: np.ndarray, known: int) -> np.ndarray:
    """Which known terms each document has; document d's terms are first[d] to first[d + 1]."""
    has = np.zeros((len(first) - 1, known + 1), np.float32)
    has[np.repeat(np.arange(len(first) - 1), np.diff(first)), index[terms]] = 1
    return has[:, :known]


def probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -30, 30)))


def fit(documents: list[np.ndarray], labels: np.ndarray, terms: int = 2048, rank: int = 8, steps: int = 200,
        decay: float = 1e-3, rate: float = 0.05, seed: int = 0) -> Machine:
    """Trains on documents given as arrays of distinct hashed terms. The ``terms`` that tell most about
    the labels are kept; weights then follow the gradient of the log loss (Adam, all documents
    at once). Without both labels, the machine answers with the share of ones."""
    labels = np.asarray(labels, np.float32)
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    bias = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return Machine(np.zeros(0, np.int64), bias, np.zeros(0, np.float32), np.zeros((0, rank), np.float32))
    ones = np.bincount(np.concatenate([d for d, y in zip(documents, labels) if y]), minlength=SPACE)
    zeros = np.bincount(np.concatenate([d for d, y in zip(documents, labels) if not y]), minlength=SPACE)
    n, p = len(labels), labels.sum()
    # Chi-square of term against label; a term seen in one document says nothing of others.
    seen = ones + zeros
    off = ones * float(n) - seen * float(p)
    with np.errstate(divide="ignore", invalid="ignore"):
        worth = np.where((seen > 1) & (seen < n), off ** 2 / (seen * (n - seen.astype(float))), 0)
    chosen = np.sort(np.argsort(-worth, kind="stable")[:terms])
    chosen = chosen[worth[chosen] > 0]

    machine = Machine(chosen, bias, np.zeros(len(chosen), np.float32),
                      np.random.default_rng(seed).normal(0, 0.01, (len(chosen), rank)).astype(np.float32))
    first = np.concatenate([[0], np.cumsum([len(d) for d in documents])])
    has = presence(np.concatenate(documents), first, machine.index(), len(chosen))
    values = [np.array([bias], np.float32), machine.weights, machine.factors]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        now = Machine(chosen, float(values[0][0]), values[1], values[2])
        wrong = ((probability(now.logits(has)) - labels) / n).astype(np.float32)
        each = wrong @ has
        slopes = [wrong.sum(keepdims=True), each + decay * values[1] / 10,
                  (has.T @ (wrong[:, None] * (has @ values[2]))) - each[:, None] * values[2] + decay * values[2]]
        for v, slope, mean, square in zip(values, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            v -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return Machine(chosen, float(values[0][0]), values[1], values[2])


def distinct_terms(terms: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    return [np.unique(terms[a:b]) for a, b in zip(first[:-1], first[1:])]


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document's labels are kept from training: its id's checksum leaves ``fold``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """The documents of about ``most`` labelled rows, chosen by a hash of doc_id, or of all if there are fewer,
    with their label as ``label``. The sample's bound lets Spark send it to the tasks that read texts."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    share = most / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.join(F.broadcast(chosen), "doc_id")


def packed(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.astype(np.int32).tobytes() for a in arrays], pa.binary())


def unpacked(rows: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(r.as_buffer(), np.int32) for r in rows]
