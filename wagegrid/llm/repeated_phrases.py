"""Removal of passages that an earlier document holds.

A phrase is a window of consecutive words. Comparing all windows of a corpus would move several
times its size, so the search narrows in three passes over the texts:

1. Of the short runs of words inside a window, the one with the smallest code is its anchor.
   Equal windows have equal anchors, and neighbouring windows mostly share theirs, so a fifth of the
   words stand for all. Anchors that occur in several documents are kept.
2. Windows at such anchors are compared by the code of all their words. Each window that starts
   in a document with a smaller doc_id is confirmed as a repeat.
3. Each text is read with its confirmed windows, and the words that they cover go.

Both comparisons deal codes to buckets and look at one bucket at a time. What several documents of
one batch share is settled there, and only one of them goes on to the bucket, so a passage that a
third of all documents hold sends one entry for each batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.llm.grouped import groups
from wagegrid.llm.scratch import Scratch
from wagegrid.llm.words import Words, mix, slices, words_of

PHRASE = 13  # words
ANCHOR = 6  # words


def _windows(words: Words, size: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all windows of ``size`` words within a text: position of the first word, and the anchor's code; and the
    text that each belongs to."""
    first = words.first - words.first[0]
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(words.code))
    weights = mix(np.arange(1, anchor + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(len(words.code) - anchor + 1, 0)
    short = np.zeros(n, np.uint64)
    for k in range(anchor):
        short += words.code[k:k + n] * weights[k]
    short = mix(short)
    start = np.flatnonzero(left >= size)
    low = short[start]
    for k in range(1, size - anchor + 1):
        np.minimum(low, short[start + k], out=low)
    return start, low, np.searchsorted(first, start, "right") - 1


def _window_codes(words: Words, start: np.ndarray, size: int) -> np.ndarray:
    total = np.zeros(len(start), np.uint64)
    for k, weight in enumerate(mix(np.arange(100, 100 + size, dtype=np.uint64)) | np.uint64(1)):
        total += words.code[start + k] * weight
    return mix(total)


SHARED = "bucket int, codes binary, docs binary, settled binary"


def _shared(codes: np.ndarray, docs: np.ndarray, buckets: int, all_of_them: bool) -> pa.RecordBatch:
    """Entries (code, doc) of one batch of texts by bucket. Where several documents have a code, the smallest stays
    to be compared; the others are settled as repeats, spread over all buckets. With ``all_of_them``, the
    smallest is one too, and goes both ways."""
    order = np.lexsort((docs, codes))
    codes, docs = codes[order], docs[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (docs[1:] != docs[:-1])
    codes, docs = codes[new], docs[new]
    lowest = np.ones(len(codes), bool)
    lowest[1:] = codes[1:] != codes[:-1]
    settled = ~lowest
    if all_of_them:
        settled[:-1] |= settled[1:] & lowest[:-1]
    both = np.concatenate([np.flatnonzero(lowest), np.flatnonzero(settled)])
    known = np.arange(len(both)) >= lowest.sum()
    codes, docs = codes[both], docs[both]
    place = np.where(known, mix(docs.view(np.uint64) ^ codes), codes) % np.uint64(buckets)
    order = np.lexsort((docs, place))
    place, codes, docs, known = place[order], codes[order], docs[order], known[order]
    used, at = np.unique(place, return_index=True)
    ends = [*at[1:].tolist(), len(place)]

    def cut(values: np.ndarray) -> pa.Array:
        return pa.array([values[a:b].tobytes() for a, b in zip(at, ends)], pa.binary())

    # Document numbers go byte by byte: their upper bytes are mostly alike and shrink to nothing.
    planes = pa.array([docs[a:b].view(np.uint8).reshape(-1, 8).T.tobytes() for a, b in zip(at, ends)], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), cut(codes), planes, cut(known)],
                                      ["bucket", "codes", "docs", "settled"])


def _repeats(batches: Iterator[pa.RecordBatch], all_of_them: bool) -> Iterator[pa.RecordBatch]:
    """(doc_id, code) of each code that a smaller document has as well, or with ``all_of_them`` any other."""
    for bucket in groups(batches, ["bucket"]):
        codes, settled = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in bucket.column(name)])
                          for name, kind in (("codes", np.uint64), ("settled", bool)))
        docs = np.concatenate([np.ascontiguousarray(np.frombuffer(x.as_buffer(), np.uint8).reshape(8, -1).T).view(np.int64).ravel()
                               for x in bucket.column("docs")])
        order = np.lexsort((docs, settled, codes))
        codes, docs, settled = codes[order], docs[order], settled[order]
        same = np.zeros(len(codes), bool)  # the entry before has the code too, in a smaller document
        same[1:] = (codes[1:] == codes[:-1]) & ~settled[1:] & (docs[1:] != docs[:-1])
        first = np.maximum.accumulate(np.where(np.concatenate([[True], codes[1:] != codes[:-1]]), np.arange(len(codes)), 0))
        repeat = settled | (~settled[first] & (docs > docs[first]))
        if all_of_them:
            repeat[first[same]] = True
        yield pa.RecordBatch.from_arrays([pa.array(docs[repeat]), pa.array(codes[repeat].view(np.int64))], ["doc_id", "code"])


def _marked(codes: np.ndarray, owner: np.ndarray, column: pa.Array) -> np.ndarray:
    """Which codes are in their text's list."""
    listed = column.flatten().to_numpy().view(np.uint64)
    text = np.repeat(np.arange(len(column), dtype=np.uint64), column.value_lengths().fill_null(0).to_numpy())
    salt = np.uint64(0x9E3779B97F4A7C15)
    return np.isin(mix(codes + owner.astype(np.uint64) * salt), mix(listed + text * salt))


def without_repeats(docs: DataFrame, phrase: int = PHRASE, anchor: int = ANCHOR, buckets: int | None = None) -> DataFrame:
    """Removes each word covered by a window of ``phrase`` words that also starts in a document with a smaller
    doc_id; windows are judged on the texts as given.

    Returns one row per row of ``docs``: doc_id, n_words, n_removed, and kept_text, the words left joined by one
    space. A null text has no words. Rows without doc_id come before no other and keep all words. Rows with
    the same doc_id do not repeat each other. Other columns of ``docs`` are not read. ``buckets`` (two for each
    shuffle partition unless given) bounds what a task compares at a time."""
    spark = docs.sparkSession
    scratch = Scratch(spark)
    buckets = buckets or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    named = texts.where("doc_id is not null")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column("text")):
                _, low, owner = _windows(words_of(part), phrase, anchor)
                new = np.ones(len(low), bool)  # neighbours share their anchor
                new[1:] = (low[1:] != low[:-1]) | (owner[1:] != owner[:-1])
                yield _shared(low[new], batch.column("doc_id").to_numpy()[at + owner[new]], buckets, True)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column("text")):
                words = words_of(part)
                start, low, owner = _windows(words, phrase, anchor)
                own = _marked(low, owner, batch.column("marks").slice(at, len(part)))
                codes = _window_codes(words, start[own], phrase)
                yield _shared(codes, batch.column("doc_id").to_numpy()[at + owner[own]], buckets, False)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column("text")):
                words = words_of(part)
                first = words.first - words.first[0]
                start, _, owner = _windows(words, phrase, anchor)
                repeated = start[_marked(_window_codes(words, start, phrase), owner, batch.column("marks").slice(at, len(part)))]
                edges = np.zeros(len(words.code) + 1, np.int64)
                np.add.at(edges, repeated, 1)
                np.add.at(edges, repeated + phrase, -1)
                kept = np.cumsum(edges)[:-1] == 0
                left = []
                for a, b in zip(first[:-1], first[1:]):
                    own = np.flatnonzero(kept[a:b]) + a
                    left.append(b" ".join([words.buffer[s:e].tobytes() for s, e in zip(words.start[own], words.end[own])]))
                gone = np.concatenate([[0], np.cumsum(~kept)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(part)), pa.array(np.diff(first)), pa.array(gone[first[1:]] - gone[first[:-1]]),
                     pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    def marks(rows: DataFrame, all_of_them: bool) -> DataFrame:
        found = rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
            lambda batches: _repeats(batches, all_of_them), "doc_id long, code long")
        return scratch.keep(found.groupBy("doc_id").agg(F.collect_list("code").alias("marks")))

    recurring = marks(named.mapInArrow(anchors, SHARED), True)
    confirmed = marks(named.join(recurring, "doc_id").mapInArrow(candidates, SHARED), False)
    scratch.drop(recurring)
    return texts.join(confirmed, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string")


def run_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document when passages that an earlier one holds are removed."""
    return without_repeats(spark.read.parquet(f"{source_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
