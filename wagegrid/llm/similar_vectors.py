"""Near-duplicate embeddings by PCA-ordered comparison in tiles.

All vectors are turned to the principal axes of the table, so the first dimensions hold most of
each vector. Vectors of one label are cut into tiles of bounded size along the first axis; two
vectors that are too far apart on it cannot be alike, so only neighbouring stretches meet. Within a
pair of tiles the leading dimensions are multiplied first. By the Cauchy-Schwarz inequality the
rest can add no more than the product of the lengths that are left, so most pairs stop there; the
others go on with the next dimensions, and what passes all is checked on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.llm.grouped import groups
from wagegrid.llm.linked import components
from wagegrid.llm.scratch import Scratch

TILE = 512  # vectors
STEP = 16  # dimensions multiplied at a time
SLACK = 1e-9  # more than rounding adds to a product


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows, in double precision; shorter ones end in zeros."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = rows.value_lengths().to_numpy()
    out = np.zeros((len(rows), width))
    out[np.arange(width) < sizes[:, None]] = rows.flatten().to_numpy()
    return out


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The axes of all ``vectors`` (vector, unit length aside), by falling variance. Each task sends the sums of
    products of its vectors; only their total, width x width numbers, reaches the driver."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column("vector"), width)
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["at", "sum"])

    sums = vectors.select("vector").mapInArrow(products, "at long, sum double").groupBy("at").agg(F.sum("sum").alias("sum")).toArrow()
    total = np.zeros(width * width)
    total[sums.column("at").to_numpy()] = sums.column("sum").to_numpy()
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def alike(left: np.ndarray, right: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of rows with cosine >= ``least``."""
    left, right = (rows / np.linalg.norm(rows, axis=1, keepdims=True) for rows in (left, right))
    a, b = left @ axes, right @ axes
    rest_a, rest_b = (np.sqrt(np.maximum(np.cumsum((rows ** 2)[:, ::-1], 1)[:, ::-1], 0)) for rows in (a, b))
    width = a.shape[1]
    sums = a[:, :STEP] @ b[:, :STEP].T
    bound = np.outer(rest_a[:, STEP], rest_b[:, STEP]) if STEP < width else 0
    i, j = np.nonzero(sums + bound >= least - SLACK)
    sums = sums[i, j]
    for at in range(STEP, width, STEP):
        sums = sums + np.einsum("ij,ij->i", a[i, at:at + STEP], b[j, at:at + STEP])
        end = at + STEP
        open_ = sums + (rest_a[i, end] * rest_b[j, end] if end < width else 0) >= least - SLACK
        i, j, sums = i[open_], j[open_], sums[open_]
    exact = np.einsum("ij,ij->i", left[i], right[j]) >= least
    return i[exact], j[exact]


def lowest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` items, the lowest one reachable over the links between ``i`` and ``j``, given in both directions."""
    to = np.arange(n)
    while True:
        new = to.copy()
        np.minimum.at(new, i, to[j])
        np.minimum.at(new, to[i], to[j])
        new = new[new]
        if (new == to).all():
            return to
        to = new


def _tile_links(batches: Iterator[pa.RecordBatch], axes: np.ndarray, least: float) -> Iterator[pa.RecordBatch]:
    """For each vector with links in a pair of tiles: their number, and the first vector reachable over links in the pair."""
    for pair in groups(batches, ["label", "size", "cell", "part", "other_cell", "other_part"]):
        ids = pair.column("vec_id").to_numpy()
        rows, first = _matrix(pair.column("vector"), len(axes)), pair.column("is_first").to_numpy()
        same = pair.column("cell")[0] == pair.column("other_cell")[0] and pair.column("part")[0] == pair.column("other_part")[0]
        left = np.flatnonzero(first)
        right = left if same else np.flatnonzero(~first)
        if not len(left) or not len(right):
            continue
        i, j = alike(rows[left], rows[right], axes, least)
        i, j = left[i], right[j]
        if same:
            i, j = i[i != j], j[i != j]
        else:
            i, j = np.concatenate([i, j]), np.concatenate([j, i])
        if len(i):
            items, place = np.unique(ids, return_inverse=True)
            n = np.bincount(place[i], minlength=len(items))
            low, linked = items[lowest_linked(len(items), place[i], place[j])], n > 0
            yield pa.RecordBatch.from_arrays([pa.array(items[linked]), pa.array(low[linked]), pa.array(n[linked])], ["a", "b", "n"])


def similar_vectors(vectors: DataFrame, least: float = 0.93, tile: int = TILE) -> DataFrame:
    """Groups the vectors of each label (vec_id, embedding, label) that have a cosine of ``least`` or more.

    Returns one row per row of ``vectors``: vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id reachable by links) and kept (whether that is its own). Vectors without label or vec_id, that are null,
    empty or zero or hold null or non-finite numbers, and vectors of different lengths link with nothing. Rows with the
    same vec_id share one result: links of them all, those between two of them included."""
    scratch = Scratch(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
                            & F.exists("embedding", lambda x: x != 0))
              .select(F.col("vec_id").cast("long"), F.col("label"), F.size("embedding").alias("size"),
                      F.col("embedding").cast("array<double>").alias("vector")))
    width = usable.agg(F.max("size")).first()[0]
    if width is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"),
                              F.lit(True).alias("kept"))
    axes = principal_axes(usable, width)

    # On any axis, unit vectors of that cosine differ by at most the length of their difference.
    first_axis = F.array(*(F.lit(float(x)) for x in axes[:, 0]))
    dot = F.aggregate(F.zip_with("vector", first_axis, lambda x, y: F.coalesce(x, F.lit(0.0)) * y), F.lit(0.0), lambda s, x: s + x)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    stretch = max(float(np.sqrt(2 - 2 * least)), 1e-6) * (1 + 1e-9)
    placed = usable.withColumn("cell", F.floor(dot / norm / stretch).cast("int"))
    cell = ["label", "size", "cell"]
    counts = scratch.keep(placed.groupBy(*cell).agg(F.ceil(F.count("*") / tile).cast("int").alias("parts")))
    after = counts.withColumn("cell", F.col("cell") - 1).withColumnRenamed("parts", "next_parts")
    before = counts.withColumn("cell", F.col("cell") + 1).withColumnRenamed("parts", "last_parts")
    around = scratch.keep(counts.join(after, cell, "left").join(before, cell, "left").na.fill(0))

    def tiles(parts: str, make) -> F.Column:
        return F.when(F.col(parts) > 0, F.transform(F.sequence(F.lit(0), F.col(parts) - 1), make)).otherwise(F.array())

    def pair(cell_, part, other_cell, other_part, is_first):
        return F.struct(cell_.alias("cell"), part.alias("part"), other_cell.alias("other_cell"), other_part.alias("other_part"),
                        is_first.alias("is_first"))

    own, here = F.col("own"), F.col("cell")
    met = F.concat(
        tiles("parts", lambda p: pair(here, F.least(own, p), here, F.greatest(own, p), own <= p)),
        tiles("next_parts", lambda p: pair(here, own, here + 1, p, F.lit(True))),
        tiles("last_parts", lambda p: pair(here - 1, p, here, own, F.lit(False))))
    keys = ["label", "size", "cell", "part", "other_cell", "other_part"]
    dealt = (placed.join(around, cell).withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
             .select("vec_id", "label", "size", "vector", F.explode(met).alias("met"))
             .select("vec_id", "label", "size", "vector", "met.*"))
    found = scratch.keep(dealt.repartition(*keys).sortWithinPartitions(*keys)
                         .mapInArrow(lambda batches: _tile_links(batches, axes, least), "a long, b long, n long"))
    groups_ = components(found, scratch).withColumnRenamed("item", "a")
    linked = scratch.keep(found.groupBy("a").agg(F.sum("n").alias("n_links")).join(groups_, "a", "left"))
    component = F.coalesce("component", F.col("vec_id").cast("long"))
    return (vectors.select("vec_id").join(linked, F.col("vec_id") == F.col("a"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))


def run_similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings of one label that point the same way."""
    return similar_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
