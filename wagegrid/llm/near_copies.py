"""Near-duplicate documents by circulant MinHash with exact verification.

1. One pass over the texts gives each document a code of its whole shingle set and the keys of
   its signature's bands. Documents with equal sets become one class.
2. Classes that share a band key form a bucket. Most near copies meet in several buckets with
   the same members; one of those is compared.
3. The classes in buckets are read again for their full shingle sets, and the true similarity of
   all pairs in a bucket is computed from them in blocks of bounded size.
4. Links become components. A large bucket is compared in several blocks. Where it still holds more
   than one component, the few members outside its main component are compared with all members.
   Where they are many, the bucket holds texts on a common template that are too different to be
   linked, and is split further: sets as alike as asked must share one of their rarest shingles, so
   only members that do are compared. No pair of a bucket stays unknown, and neither a template nor
   a large family of near copies causes all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.llm.grouped import groups
from wagegrid.llm.linked import components
from wagegrid.llm.scratch import Scratch
from wagegrid.llm.signatures import band_keys, signature
from wagegrid.llm.words import PART, mix, releasing, shingles, slices, words_of

BANDS, ROWS = 26, 5  # finds a pair of similarity 0.8 but for 3 in 100,000, a closer one more surely
BLOCK = 256  # members of a bucket compared at a time
FEW = 2  # blocks of members outside the main component that are compared with a whole bucket


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle codes of each text."""
    for _, part in slices(column, PART):
        codes, first = shingles(words_of(part, lower=True), size)
        for begin, end in zip(first[:-1], first[1:]):
            own = np.sort(codes[begin:end])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def _sketches(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, codes, keys = [], [], []
        for own in _sets(batch.column("text"), size):
            counts.append(len(own))
            codes.append((int(mix(own).sum(dtype=np.uint64)), int(mix(~own).sum(dtype=np.uint64))))
            keys.append(band_keys(signature(own, bands * rows), bands) if len(own) else np.zeros(0, np.int64))
        both = np.array(codes, np.uint64).reshape(-1, 2).view(np.int64)
        offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(both[:, 0]), pa.array(both[:, 1]),
             pa.ListArray.from_arrays(offsets, np.concatenate([*keys, np.zeros(0, np.int64)]))],
            ["doc_id", "n_shingles", "code", "other_code", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, part in slices(batch.column("text"), PART):  # the sets take more room than the texts
            packed = [own.tobytes() for own in _sets(part, size)]
            ids = batch.column("doc_id").slice(at, len(part)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, pa.array(packed, pa.binary())], ["doc_id", "shingles"])


def linked_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Square table of which sets have 100 * intersection >= percent * union, from the full sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    codes = np.concatenate(sets)
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    new = np.concatenate([[True], codes[1:] != codes[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1  # a shingle of one set only is in no intersection
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, (1 << 22) // len(sets))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        begin, end = np.searchsorted(column, [at, at + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[begin:end], column[begin:end] - at] = 1
        common += has @ has.T
    sizes = np.array([len(s) for s in sets], np.float64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def lowest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each item of a square table of links, the first item reachable from it."""
    to = np.full(len(linked), -1)
    for item in range(len(linked)):
        if to[item] < 0:
            new = np.zeros(len(linked), bool)
            new[item] = True
            while new.any():
                to[new] = item
                new = linked[new].any(axis=0) & (to < 0)
    return to


def _block_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each member of a block to the first member reachable from it."""
    for block in groups(batches, ["bucket", "part", "chunk"]):
        ids = block.column("doc_id").to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in block.column("shingles")]
        to = ids[lowest_reachable(linked_pairs(sets, percent))]
        apart = to != ids
        if apart.any():
            yield pa.RecordBatch.from_arrays([pa.array(ids[apart]), pa.array(to[apart])], ["a", "b"])


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS,
                block: int = BLOCK) -> DataFrame:
    """Groups documents whose sets of ``size``-word shingles (A-Z lowered) are alike.

    Two documents are linked when 100 * intersection >= ``percent`` * union. Returns one row per row
    of ``docs``: doc_id, n_shingles, component_id (smallest doc_id reachable by links) and kept
    (whether that is its own). A text with fewer words has one shingle of them all; one without words,
    or null, has none and is linked with nothing, as is a row without doc_id, which is kept. Rows
    with the same doc_id belong together. Other columns of ``docs`` are not read."""
    scratch = Scratch(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    sketches = scratch.keep(texts.mapInArrow(
        lambda batches: releasing(_sketches(batches, size, bands, rows)),
        "doc_id long, n_shingles long, code long, other_code long, bands array<long>"))
    same = ["n_shingles", "code", "other_code"]
    classes = scratch.keep(sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                           .agg(F.min(F.struct("doc_id", "bands")).alias("first"), F.count("*").alias("copies"))
                           .select(*same, "copies", "first.*"))

    banded = classes.select("doc_id", F.explode("bands").alias("bucket"))
    met = (banded.groupBy("bucket").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
           .where("members > 1").groupBy("members", "who").agg(F.min("bucket").alias("bucket")))
    buckets = scratch.keep(met.select("bucket", F.ceil(F.col("members") / block).alias("parts")))
    members = scratch.keep(banded.join(buckets, "bucket").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "bucket"), F.col("parts"))))
    # Merge joins at every size: the lists of doc_ids grow with the corpus, so none is sent to all tasks.
    sets = scratch.keep(texts.join(members.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
                        .mapInArrow(lambda batches: releasing(_full_sets(batches, size)), "doc_id long, shingles binary"))

    def compare(rows: DataFrame) -> DataFrame:
        keys = ["bucket", "part", "chunk"]
        return scratch.keep(rows.join(sets.hint("merge"), "doc_id").repartition(*keys).sortWithinPartitions(*keys, "doc_id")
                            .mapInArrow(lambda batches: releasing(_block_links(batches, percent)), "a long, b long"))

    links = compare(members.select("bucket", "part", F.lit(0).alias("chunk"), "doc_id"))
    found = components(links, scratch)
    placed = _outside_main(members.where("parts > 1"), found, block, scratch)
    crowded = placed.where(F.col("chunks") > FEW).select("doc_id").distinct()
    crowded = scratch.keep(sets.join(crowded.hint("merge"), "doc_id", "left_semi"))
    rest = [_with_all(placed.where(F.col("chunks") <= FEW))]
    if not crowded.isEmpty():
        rest.append(_with_all(_outside_main(rare_buckets(crowded, percent, found, block, scratch), found, block, scratch)))
    rest = scratch.keep(reduce(DataFrame.union, rest))
    if not rest.isEmpty():
        found = components(links.union(compare(rest)), scratch)

    known = (classes.join(found.withColumnRenamed("item", "doc_id"), "doc_id", "left")
             .where("copies > 1 or component is not null")
             .select(*same, F.coalesce("component", "doc_id").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketches.select("doc_id", *same).join(scratch.keep(known), same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _mixed(members: DataFrame, found: DataFrame) -> DataFrame:
    """The buckets whose members belong to more than one component."""
    component = F.coalesce("component", "doc_id")
    return (members.join(found.withColumnRenamed("item", "doc_id"), "doc_id", "left")
            .groupBy("bucket").agg(F.min(component).alias("low"), F.max(component).alias("high"))
            .where("low < high").select("bucket"))


def rare_buckets(sets: DataFrame, percent: int, found: DataFrame, block: int, scratch: Scratch) -> DataFrame:
    """Members of buckets (bucket, parts, part, doc_id) in which all pairs of ``sets`` with
    100 * intersection >= ``percent`` * union meet, unless they are in one component already.

    With all shingles in one order, the rarest first, such a pair shares one of the first
    n - ceil(n * percent / 100) + 1 of either set. Shingles of one set only come before all others and are never sent on."""
    listed = sets.mapInArrow(lambda batches: releasing(_listed(batches)), "doc_id long, n long, shingles array<long>")
    each = listed.select("doc_id", "n", F.explode("shingles").alias("bucket"))
    common = scratch.keep(each.groupBy("bucket").agg(F.count("*").alias("holders")).where("holders > 1"))
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    shared = (each.join(common.hint("merge"), "bucket").groupBy("doc_id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("holders", "bucket"))).alias("order"))
              .withColumn("left", first - (F.col("n") - F.size("order"))).where("left > 0"))
    rare = scratch.keep(shared.select("doc_id", F.explode(F.slice("order", F.lit(1), F.col("left").cast("int"))["bucket"]).alias("bucket")))
    met = (rare.join(_mixed(rare, found), "bucket").groupBy("bucket")
           .agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
           .groupBy("members", "who").agg(F.min("bucket").alias("bucket")))
    buckets = scratch.keep(met.select("bucket", F.ceil(F.col("members") / block).alias("parts")))
    return scratch.keep(rare.join(buckets, "bucket").withColumn("part", F.pmod(F.xxhash64("doc_id", "bucket"), F.col("parts"))))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed shingle sets as lists."""
    for batch in batches:
        sets = [np.frombuffer(s.as_buffer(), np.int64) for s in batch.column("shingles")]
        sizes = np.array([len(s) for s in sets], np.int64)
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
                                         np.concatenate([*sets, np.zeros(0, np.int64)]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), lists], ["doc_id", "n", "shingles"])


def _outside_main(members: DataFrame, found: DataFrame, block: int, scratch: Scratch) -> DataFrame:
    """The members of buckets that hold more than one component, with the bucket's main component and
    the number of blocks (chunks) that the members outside it make."""
    placed = scratch.keep(members.join(found.withColumnRenamed("item", "doc_id"), "doc_id", "left")
                          .withColumn("component", F.coalesce("component", "doc_id")))
    main = (placed.groupBy("bucket", "component").count().groupBy("bucket")
            .agg(F.max(F.struct("count", "component")).alias("main"), F.sum("count").alias("all"))
            .select("bucket", F.col("main.component").alias("main"),
                    F.ceil((F.col("all") - F.col("main.count")) / block).alias("chunks")).where("chunks > 0"))
    return scratch.keep(placed.join(scratch.keep(main), "bucket"))


def _with_all(placed: DataFrame) -> DataFrame:
    """Blocks that bring each member outside its bucket's main component together with every member."""
    every = placed.select("bucket", "part", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), "doc_id")
    outside = placed.where("component != main").select(
        "bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.pmod(F.xxhash64("doc_id"), F.col("chunks")).alias("chunk"), "doc_id")
    return every.union(outside).distinct()


def run_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that agree in four fifths of their runs of four words."""
    return near_copies(spark.read.parquet(f"{source_dir}/documents.parquet"), size=4)
