"""Language identification with a bit-sliced Bloom filter of letter n-grams.

Each language has a set of n-grams that are typical of it. All sets share one table of slots, and
each slot holds a bitmask with one bit per language. Reading an n-gram's slots and intersecting
their masks gives all languages that contain it at once. The bits are counted per text and
language, corrected for the share of n-grams that a filter that full contains by chance, and the
language with the largest count is the answer.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagegrid.llm.factorization import held_out
from wagegrid.llm.words import mix, slices, text_bytes

LETTERS = 3  # of an n-gram; their code points take 63 bits
SAMPLE = 1000  # documents of a language that its n-grams are learned from
GRAMS = 20_000  # most n-grams of a language
SLOTS, READS = 1 << 18, 3
UNKNOWN = "und"

_folded: list[np.ndarray] = []


class Filter(NamedTuple):
    """Languages, their bitmasks by slot (64 languages a column), and each one's chance hits."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray


def _fold_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    if not _folded:
        letters = [ord(low) if (c := chr(p)).isalpha() and len(low := c.lower()) == 1 else p if c.isalpha() else 0
                   for p in range(sys.maxunicode + 1)]
        _folded.append(np.array(letters, np.uint64))
    return _folded[0]


def _grams(part: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of the texts, the bounds of each text's n-grams, and whether it has a letter. Words are
    padded with one gap on each side, so their first and last letters are told apart."""
    buffer, bounds = text_bytes(part)
    inside = buffer[bounds[0]:bounds[-1]]
    points = np.frombuffer(inside.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((inside & 0xC0) != 0x80)])[bounds - bounds[0]]
    letters = np.insert(_fold_table()[points], starts, 0)  # a gap before each text and after the last
    starts = starts + np.arange(len(starts))
    n = len(letters) - LETTERS + 1
    codes = np.zeros(max(n, 0), np.uint64)
    for k in range(LETTERS if n > 0 else 0):
        codes = (codes << np.uint64(21)) | letters[k:k + n]
    whole = np.ones(len(codes), bool)
    for k in range(1, LETTERS - 1):
        whole &= letters[k:k + len(codes)] > 0  # no gap within the n-gram
    kept = np.concatenate([[0], np.cumsum(whole)])
    any_letter = np.concatenate([[0], np.cumsum(letters > 0)])
    return codes[whole], kept[np.minimum(starts, len(codes))], np.diff(any_letter[starts]) > 0


def _slots(codes: np.ndarray) -> Iterator[np.ndarray]:
    for read in range(READS):
        yield (mix(codes + np.uint64(read * 0x5851F42D4C957F2D)) % np.uint64(SLOTS)).astype(np.int64)


def build_filter(grams: dict[str, np.ndarray]) -> Filter:
    """The filter of each language's n-gram codes."""
    languages = sorted(grams)
    masks = np.zeros((SLOTS, -(-len(languages) // 64)), np.uint64)
    full = np.zeros(len(languages))
    for at, language in enumerate(languages):
        taken = np.zeros(SLOTS, bool)
        for slots in _slots(grams[language]):
            taken[slots] = True
        masks[taken, at // 64] |= np.uint64(1 << at % 64)
        full[at] = taken.mean()
    return Filter(languages, masks, full ** READS)


def learn_languages(docs: DataFrame, sample: int = SAMPLE, most: int = GRAMS) -> Filter:
    """Learns the filter from the text and non-null lang of ``docs``: of each language, from up to about
    ``sample`` documents chosen by a hash of doc_id, the ``most`` commonest n-grams that are at least half as
    frequent in it as in any other language."""
    known = docs.where(F.col("lang").isNotNull())
    shares = {r["lang"]: min(1.0, sample / r["count"]) for r in known.groupBy("lang").count().collect()}
    if not shares:
        return build_filter({})
    limit = F.create_map(*(F.lit(x) for lang, share in shares.items() for x in (lang, int(share * (1 << 30)))))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < limit[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column("text")):
                codes, first, _ = _grams(part)
                names, which = np.unique(batch.column("lang").slice(at, len(part)).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                owner = np.repeat(which, np.diff(first))
                for k, name in enumerate(names):
                    found, n = np.unique(codes[owner == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)],
                                                     ["lang", "gram", "n"])

    counts = chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    rates = (counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
             .withColumn("rate", F.col("n") / F.sum("n").over(Window.partitionBy("lang"))))
    typical = rates.withColumn("highest", F.max("rate").over(Window.partitionBy("gram"))).where("n > 1 and 2 * rate >= highest")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    table = typical.withColumn("rank", rank).where(F.col("rank") <= most).select("lang", "gram").toArrow()
    names, codes = np.array(table.column("lang").to_pylist(), object), table.column("gram").to_numpy().view(np.uint64)
    return build_filter({lang: codes[names == lang] for lang in shares})


def _predict(batches: Iterator[pa.RecordBatch], known: Filter) -> Iterator[pa.RecordBatch]:
    names = np.array([*known.languages, UNKNOWN], object)
    for batch in batches:
        for at, part in slices(batch.column("text")):
            codes, first, has_letter = _grams(part)
            masks = None
            for slots in _slots(codes):
                masks = known.masks[slots] if masks is None else masks & known.masks[slots]
            n = np.diff(first)
            hits = np.zeros((len(part), len(known.languages)))
            for k in range(len(known.languages)):
                bit = (masks[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1)
                sums = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
                hits[:, k] = sums[first[1:]] - sums[first[:-1]]
            true = np.maximum((hits - n[:, None] * known.chance) / (1 - known.chance), 0)
            best = true.argmax(1) if known.languages else np.zeros(len(part), int)
            score = true.max(1, initial=0) / np.maximum(true.sum(1), 1e-9)
            best[~has_letter], score[~has_letter] = len(known.languages), 0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(part)), pa.array(names[best], pa.string()),
                                              pa.array(np.clip(score, 0, 1))], ["doc_id", "lang_pred", "score"])


def predict_languages(docs: DataFrame, known: Filter) -> DataFrame:
    """(doc_id, lang_pred, score) of each row of ``docs``, from the whole text alone. ``score`` is the answer's share
    of the counts of all languages. A text that is null or has no letter is ``und`` with score 0, as is every text
    where no language was learned; letters without a typical n-gram give the first language with score 0."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _predict(batches, known), f"doc_id {kind}, lang_pred string, score double")


def run_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    apart = held_out(F.col("doc_id"), 5, 0)
    known = learn_languages(docs.where(~apart))
    return predict_languages(docs, known).select("doc_id", apart.alias("held_out"), "lang_pred", "score")
