"""Short codes for vectors: every part of a vector becomes the number of the nearest codebook entry.

The entries near a part are found by slicing and intersecting. Along each dimension the entries are
sorted, and a bitmask for every prefix of that order says which entries are in it. Two prefixes differ in
the entries between two bounds. The distance to one entry, the nearest along the widest dimension, is the
initial radius; no entry further away than that along any dimension can be nearer. So each dimension gives
the mask of its slice, all masks are ANDed, and only the entries left are measured.

Codebooks are learned from all vectors: each round every task sums the parts of each entry, and only those
sums (parts x entries x width of a part) reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.llm.whole_numbers import complete, scaled
from wagegrid.llm.scratch import Scratch

LIMIT = 1 << 26  # largest component whose squared distances still fit 64 bits


class Codebook:
    """The entries for one part of the vectors, arranged for finding the nearest."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, width = entries.shape
        order = np.argsort(entries, 0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, 0)
        self.widest = int(np.argmax(np.ptp(entries, 0)))
        self.pilot = order[:, self.widest]
        bits = np.zeros((count, -(-count // 64)), np.uint64)
        bits[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        self.prefixes = np.zeros((width, count + 1, bits.shape[1]), np.uint64)
        for d in range(width):
            np.bitwise_or.accumulate(bits[order[:, d]], 0, out=self.prefixes[d, 1:])

    def within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Per part the mask of the entries at most ``radius`` away along every dimension."""
        masks = np.full((len(parts), self.prefixes.shape[2]), ~np.uint64(0))
        for d in range(parts.shape[1]):
            low = np.searchsorted(self.sorted[:, d], parts[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], parts[:, d] + radius, "right")
            masks &= self.prefixes[d, high] ^ self.prefixes[d, low]
        return masks

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the entry nearest to each part, the lower number of equally near ones."""
        last = len(self.entries) - 1
        pilot = self.pilot[np.minimum(np.searchsorted(self.sorted[:, self.widest], parts[:, self.widest]), last)]
        bound = ((parts - self.entries[pilot]) ** 2).sum(1)
        masks = self.within(parts, np.ceil(np.sqrt(bound)).astype(np.int64) + 1)
        found, distance = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        for k, entry in enumerate(self.entries):
            near = np.flatnonzero(masks[:, k // 64] >> np.uint64(k % 64) & np.uint64(1))
            apart = ((parts[near] - entry) ** 2).sum(1)
            closer = apart < distance[near]
            found[near[closer]], distance[near[closer]] = k, apart[closer]
        return found, distance


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
             scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Learns codebooks from all ``vectors`` (vec_id, embedding, label) and codes each vector with them.

    Components become floor(scale * x). The codebook of each part starts with that part of the ``entries`` (up to
    256) smallest vec_ids. In each round every part goes to its nearest entry, and each entry becomes the rounded-down
    mean of its parts; an entry without parts stays.

    Returns the coded rows, vec_id, label, code (two hex digits for each part) and error (squared distances of all parts
    to their entries), and the codebooks as numbers by part, entry and position. Vectors that are null or hold null or
    non-finite numbers are left out. Shorter vectors count as ending in zeros, and so do all where the longest cannot be
    cut into equal parts. Rows with the same vec_id are coded each; those without one come last in the order of ids.
    Without any usable vector there are no rows and no entries. Other columns are not read."""
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries, to fit two hex digits")
    scratch = Scratch(vectors.sparkSession)
    usable = scratch.keep(vectors.where(complete("embedding")).select("vec_id", "label", "embedding"))
    width = -(-max(usable.agg(F.max(F.size("embedding"))).first()[0] or 0, 1) // parts)
    coded_schema = usable.select("vec_id", "label").schema.add("code", "string").add("error", "long")

    def cut(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return scaled(column, parts * width, scale, LIMIT).reshape(-1, parts, width)

    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow()
    books = cut(first.column("embedding")).transpose(1, 0, 2)
    if not books.shape[1]:
        return vectors.sparkSession.createDataFrame([], coded_schema), books

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [Codebook(book) for book in books]
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            rows = cut(batch.column("embedding"))
            for p, finder in enumerate(finders):
                found, _ = finder.nearest(rows[:, p])
                count[p] += np.bincount(found, minlength=len(finder.entries))
                for k in np.unique(found):
                    total[p, k] += rows[found == k, p].sum(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel()), pa.array(np.repeat(count.ravel(), width))], ["at", "sum", "n"])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [Codebook(book) for book in books]
        for batch in batches:
            rows = cut(batch.column("embedding"))
            codes, error = np.zeros((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
            for p, finder in enumerate(finders):
                codes[:, p], apart = finder.nearest(rows[:, p])
                error += apart
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"),
                                              pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(error)],
                                             ["vec_id", "label", "code", "error"])

    for _ in range(rounds):
        rows = (usable.select("embedding").mapInArrow(sums, "at long, sum long, n long")
                .groupBy("at").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n")).where("n > 0").toArrow())
        at, total, n = (rows.column(c).to_numpy() for c in ("at", "sum", "n"))
        learned = books.flatten()
        learned[at] = total // n
        books = learned.reshape(books.shape)
    return scratch.keep(usable.mapInArrow(code, coded_schema)), books


def run_vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each embedding's code, with the errors of its own code and of all codes of its label."""
    coded, books = compress(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    of_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(of_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
