"""Search of documents for passages of benchmark items, by a prefix-filtered set join.

An item counts as leaked where a window of its words occurs in a document. A window is compared as the set of
its shingles, short runs of words. Since a document must hold all of them, one necessary shingle is enough to find it:

1. One pass over the texts notes which shingles of the items each document holds. A bit filter of bounded
   size passes nearly no others, and only texts that hold some are written on.
2. Shingles are ordered by the number of documents that hold them. The rarest of each window is its prefix;
   a window with a shingle that no document holds is out.
3. Documents and windows join on prefixes. Length and position bound the pairs: as many words must stand
   before and after the shingle in the document as in the window.
4. What is left is compared word by word, over every window of the item.

Items travel in pieces of bounded length that overlap by a window, so a match in a long item moves only its
surroundings, and a piece that many items share moves once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagegrid.llm.scratch import Scratch
from wagegrid.llm.words import Words, mix, slices, words_of

WINDOW = 10  # words
SHINGLE = 4  # words
PIECE = 64  # words
MOST_BITS = 1 << 26  # of the filter, 8 MB
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # in lower-cased UTF-8


def _runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code, text and position in it of every run of ``size`` words within a text."""
    first = words.first - words.first[0]
    n = max(len(words.code) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for k, weight in enumerate(mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)):
        total += words.code[k:k + n] * weight
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))[:n]
    at = np.arange(n) - first[owner]
    inside = at + size <= np.diff(first)[owner]
    return mix(total[inside]), owner[inside], at[inside]


def _pieces(items: DataFrame, window: int, length: int) -> DataFrame:
    """(item_id, piece) with the words of each item in overlapping pieces; every window lies within one of them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                words = WORD.findall((text or "").encode().lower())
                for at in range(0, max(len(words) - window, 0) + 1, length - window + 1):
                    if words:
                        rows.append(i)
                        out.append(b" ".join(words[at:at + length]).decode())
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(rows, pa.int64())), pa.array(out, pa.string())],
                                             ["item_id", "piece"])

    return items.select("item_id", "text").mapInArrow(cut, items.select("item_id").schema.add("piece", "string"))


def _shingles(pieces: DataFrame, size: int) -> DataFrame:
    """(key, n, size, at, code) of each piece's shingles: its number of words, and each run's length, position and code."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = words_of(batch.column("piece"), lower=True, terms=True)
            count = np.diff(words.first)
            for s in range(1, size + 1):
                code, owner, at = _runs(words, s)
                own = np.minimum(count, size)[owner] == s
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(owner[own])), pa.array(count[owner[own]]), pa.array(np.full(own.sum(), s)),
                     pa.array(at[own]), pa.array(code[own].view(np.int64))], ["key", "n", "size", "at", "code"])

    return pieces.mapInArrow(find, "key binary, n long, size long, at long, code long")


def _bit_filter(codes: DataFrame, most_bits: int) -> np.ndarray:
    """A bit filter with two bits for each code, 64 bits a number. It has 32 bits for each code up to ``most_bits``; beyond, it
    lets more others pass, which the join then drops."""
    count = codes.count()
    slots = min(max(1 << (32 * count).bit_length(), 1 << 12), most_bits) // 64
    bits = codes.select(F.explode(F.array("code", F.shiftrightunsigned("code", 32))).alias("c")).select(
        F.shiftrightunsigned("c", 6).bitwiseAND(F.lit(slots - 1)).alias("slot"),
        F.expr("shiftleft(1L, cast(c & 63 as int))").alias("bit"))
    found = bits.groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(slots, np.uint64)
    out[found.column("slot").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return out


def _passes(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    last, low = np.uint64(len(bits) - 1), np.uint64(63)
    out = np.ones(len(codes), bool)
    for c in (codes, codes >> np.uint64(32)):
        out &= (bits[c >> np.uint64(6) & last] >> (c & low) & np.uint64(1)).astype(bool)
    return out


def _found(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The runs of words of each text that windows of its pieces cover, and the pieces with such windows."""
    for batch in batches:
        spans, keys = [], []
        for text, pieces in zip(batch.column("text"), batch.column("pieces")):
            wanted: dict[int, dict[bytes, set[bytes]]] = {}
            for piece in pieces.as_py():
                words = piece["piece"].encode().split(b" ")
                size = min(window, len(words))
                of_size = wanted.setdefault(size, {})
                for at in range(len(words) - size + 1):
                    of_size.setdefault(b" ".join(words[at:at + size]), set()).add(piece["key"])
            words = WORD.findall(text.as_py().encode().lower())
            runs, seen = [], set()
            for size, windows in wanted.items():
                for at in range(len(words) - size + 1):
                    held = windows.get(b" ".join(words[at:at + size]))
                    if held:
                        runs.append((at, at + size))
                        seen |= held
            merged: list[list[int]] = []
            for begin, end in sorted(runs):
                if merged and begin <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([begin, end])
            spans.append([{"begin": b, "end": e} for b, e in merged])
            keys.append(sorted(seen))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
             pa.array(keys, pa.list_(pa.binary()))], ["row", "spans", "keys"])


def leaked_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE, piece: int = PIECE,
                 most_bits: int = MOST_BITS) -> DataFrame:
    """Finds windows of ``window`` words of the ``items`` (item_id, text) in the texts of ``docs`` (doc_id, text). Words are runs of
    ASCII letters, digits and other characters beyond ASCII; A-Z count as a-z. An item with fewer words is one window.

    Returns one row per row of ``docs``: doc_id, n_words, spans (begin and end of each run of words that windows cover, from 0,
    end excluded) and items (distinct item_ids with windows in the text). Null and empty texts have no words, and
    items without words no windows. Items without item_id cover words but are not listed. Rows with the same id are kept
    apart in ``docs`` and taken together in ``items``. Other columns are not read."""
    scratch = Scratch(docs.sparkSession)
    of_items = scratch.keep(_pieces(items, window, piece).withColumn("key", F.unhex(F.sha2("piece", 256))))
    pieces = scratch.keep(of_items.groupBy("key").agg(F.first("piece").alias("piece")))
    shingles = scratch.keep(_shingles(pieces, shingle))
    bits = _bit_filter(shingles.select("code").distinct(), most_bits)
    sizes = sorted(r[0] for r in shingles.select("size").distinct().collect())  # at most ``shingle`` numbers

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in slices(batch.column("text")):
                words = words_of(texts, lower=True, terms=True)
                count = np.diff(words.first)
                held = []
                for size in sizes:
                    code, owner, at = _runs(words, size)
                    own = _passes(code, bits)
                    held.append((code[own], owner[own], at[own], count[owner[own]] - at[own] - size))
                code, owner, before, after = (np.concatenate(c) for c in zip(*held)) if held else [np.zeros(0, np.int64)] * 4
                order = np.lexsort((before, code, owner))
                code, owner, before, after = code[order], owner[order], before[order], after[order]
                new = np.ones(len(code) + 1, bool)
                new[1:-1] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
                once, last = new[:-1], new[1:]  # most words follow the first occurrence, most precede the last
                ends = np.searchsorted(owner[once], np.arange(len(texts) + 1)).astype(np.int32)
                notes = pa.StructArray.from_arrays([pa.array(code[once].view(np.int64)), pa.array(before[last]), pa.array(after[once])],
                                                   ["code", "before", "after"])
                some = pa.array(np.arange(len(texts)), mask=np.diff(ends) == 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, len(texts)), pa.array(count),
                     texts.take(some), pa.ListArray.from_arrays(pa.array(ends), notes)],
                    ["doc_id", "n_words", "text", "notes"])

    noted_schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(
        "n_words long, text string, notes array<struct<code:long,before:long,after:long>>").fields])
    noted = scratch.keep(docs.select("doc_id", "text").mapInArrow(note, noted_schema).withColumn("row", F.monotonically_increasing_id()))
    notes = noted.where("text is not null").select("row", F.inline("notes"))

    rarity = notes.groupBy("code").agg(F.count("*").alias("docs"))
    in_window = Window.partitionBy("key").orderBy("at").rowsBetween(0, max(window - shingle, 0))
    prefixes = scratch.keep(
        shingles.join(rarity, "code", "left").select("key", "n", "size", "at", "code", F.coalesce("docs", F.lit(0)).alias("docs"))
        .withColumn("rarest", F.min(F.struct("docs", "code", F.col("at").alias("place"))).over(in_window))
        .where((F.col("at") + F.least("n", F.lit(window)) <= F.col("n")) & (F.col("rarest.docs") > 0))
        .select("key", F.col("rarest.code").alias("code"), (F.col("rarest.place") - F.col("at")).alias("least_before"),
                (F.least("n", F.lit(window)) - F.col("size") - F.col("rarest.place") + F.col("at")).alias("least_after"))
        .distinct())
    pairs = scratch.keep(notes.join(prefixes, "code").where("before >= least_before and after >= least_after")
                         .select("row", "key").distinct())
    compared = pairs.join(pieces, "key").groupBy("row").agg(F.collect_list(F.struct("key", "piece")).alias("pieces"))
    found = scratch.keep(noted.select("row", "text").join(compared, "row").select("row", "text", "pieces").mapInArrow(
        lambda batches: _found(batches, window), "row long, spans array<struct<begin:long,end:long>>, keys array<binary>"))
    leaked = (found.select("row", F.explode("keys").alias("key")).join(of_items.select("key", "item_id").distinct(), "key")
              .groupBy("row").agg(F.collect_set("item_id").alias("items")))
    return (noted.select("row", "doc_id", "n_words").join(found.select("row", "spans"), "row", "left").join(leaked, "row", "left")
            .select("doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans"), F.coalesce("items", F.array()).alias("items")))


def run_leaked_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = leaked_items(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
