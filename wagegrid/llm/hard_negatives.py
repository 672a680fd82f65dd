"""Hard negatives: rows of another label that score nearly as high against an anchor as its own positives.

Scores are inner products. With one more component that brings every row to the same length, a higher score is a
shorter distance, and a window of scores is a ring around the anchor. The rows stand in a multiway hyperplane tree:
each split point takes the rows nearest to it, and keeps the range of distances from itself to the rows of every
sibling. A sibling is left out where, by the triangle inequality, none of its range can meet the ring. The rows of the
leaves that remain are compared exactly.

The top of the tree, up to ``REGIONS`` split points taken from a bounded sample, deals the rows to tasks; its ranges are
those of all rows. Large regions are cut into blocks of bounded size. Each task grows the lower part of the tree over
its block, keeps it in memory, and lets the anchors that may have partners there stream past.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagegrid.llm.scratch import Scratch
from wagegrid.llm.whole_numbers import complete, scaled

BLOCK = 16384  # rows that a task holds at a time
REGIONS = 256  # split points at the top
SAMPLE = 4096  # rows that the top is chosen from, and that give anchors their first bounds
FANOUT = 8  # split points below
LEAF = 512  # rows
LIMIT = 1 << 20  # largest component whose scores and ties fit 64 bits
NONE = np.iinfo(np.int64).min
FAR = 1 << 46  # beyond every score


def _scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)  # exact below 2 ** 53


class Space:
    """Distances between rows, and between anchors and rows, when all rows have ``length`` with their additional component."""

    def __init__(self, length: float):
        self.length = length
        self.slack = 1e-6 * length + 1e-6  # more than rounding adds

    def _height(self, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.length ** 2 - (rows.astype(np.float64) ** 2).sum(1), 0))

    def between(self, rows: np.ndarray, splits: np.ndarray) -> np.ndarray:
        products = _scores(rows, splits) + np.outer(self._height(rows), self._height(splits))
        return np.sqrt(np.maximum(2 * self.length ** 2 - 2 * products, 0))

    def of_score(self, anchors: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Distance from each anchor to a row with that score."""
        own = (anchors.astype(np.float64) ** 2).sum(1).reshape(-1, *[1] * (scores.ndim - 1))
        return np.sqrt(np.maximum(own + self.length ** 2 - 2.0 * scores, 0))


def spread(rows: np.ndarray, space: Space, count: int) -> np.ndarray:
    """Up to ``count`` different rows that lie far apart: each next one is the farthest from those before."""
    chosen = [0]
    nearest = space.between(rows, rows[:1])[:, 0]
    while len(chosen) < count and nearest.max() > 2 * np.sqrt(space.slack * max(space.length, 1)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, space.between(rows, rows[chosen[-1:]])[:, 0])
    return rows[chosen]


def ranges(apart: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest distance from each split point (row) to the rows of each (column). Empty sides have no range."""
    count = apart.shape[1]
    low, high = np.full((count, count), np.inf), np.full((count, count), -np.inf)
    for j in np.unique(side):
        low[:, j], high[:, j] = apart[side == j].min(0), apart[side == j].max(0)
    return low, high


def reached(to_splits: np.ndarray, near: np.ndarray, far: np.ndarray, low: np.ndarray, high: np.ndarray, slack: float) -> np.ndarray:
    """Which sides may hold a row whose distance from each anchor lies in its ring from ``near`` to ``far``."""
    near, far = near[:, None] - slack, far[:, None] + slack
    out = np.ones(to_splits.shape, bool)
    for d, least, most in zip(to_splits.T[:, :, None], low, high):
        out &= (np.maximum(np.maximum(least, d - far), near - d) <= np.minimum(most, d + far) + slack)
    return out


class Tree:
    """The lower part of the tree over the rows of one block, in the order of their ids."""

    def __init__(self, rows: np.ndarray, space: Space, places: np.ndarray | None = None, fanout: int = FANOUT, leaf: int = LEAF):
        self.rows, self.space = rows, space
        self.places = np.arange(len(rows)) if places is None else places
        self.children: list[Tree | None] = []
        if len(self.places) <= leaf:
            return
        here = rows[self.places]
        splits = spread(here[::max(1, len(here) // 1024)], space, fanout)
        apart = space.between(here, splits)
        side = apart.argmin(1)
        if len(np.unique(side)) > 1:  # equal rows cannot be split
            self.splits = splits
            self.low, self.high = ranges(apart, side)
            self.children = [Tree(rows, space, self.places[side == j], fanout, leaf) if (side == j).any() else None for j in range(len(splits))]

    def leaves(self, search: Search, asked: np.ndarray) -> None:
        """Shows ``search`` every leaf that its queries ``asked`` may have partners in."""
        if not self.children:
            step = max(1, (1 << 21) // len(self.places))
            for at in range(0, len(asked), step):
                search.compare(asked[at:at + step], self.places)
            return
        anchors = search.anchors[search.of[asked]]
        to_splits = self.space.of_score(anchors, _scores(anchors, self.splits))
        for j in np.argsort(np.median(to_splits, 0)):  # near ones first: they narrow the rings
            if self.children[j] is not None:
                near, far = search.ring(asked)
                own = reached(to_splits, near, far, self.low[:, [j]], self.high[:, [j]], self.space.slack)[:, 0]
                if own.any():
                    self.children[j].leaves(search, asked[own])


class Search:
    """The best ``k`` partners of each query in one block. A query is an anchor (``of``) with the scores ``low`` to ``high``."""

    def __init__(self, block: Block, anchors: pa.Table, of: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, k: int):
        self.block, self.of, self.low, self.high, self.same_label = block, of, low, high, same_label
        self.anchors = scaled(anchors.column("vector"), block.rows.shape[1], 1, LIMIT)
        self.ids, self.labels = (anchors.column(c).to_numpy() for c in ("vec_id", "label"))
        self.best = np.full((len(of), k), NONE)
        if len(of):
            block.tree.leaves(self, np.arange(len(of)))

    def ring(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        least = self.best[asked].min(1)
        low = np.where(least == NONE, self.low[asked], np.maximum(self.low[asked], least // self.block.size))
        anchors = self.anchors[self.of[asked]]
        return self.block.tree.space.of_score(anchors, self.high[asked]), self.block.tree.space.of_score(anchors, low)

    def compare(self, asked: np.ndarray, places: np.ndarray) -> None:
        block, of = self.block, self.of[asked]
        anchors, back = np.unique(of, return_inverse=True)
        scores = _scores(self.anchors[anchors], block.rows[places])[back]
        fits = (scores >= self.low[asked, None]) & (scores <= self.high[asked, None])
        equal = self.labels[of][:, None] == block.labels[places]
        fits &= equal & (self.ids[of][:, None] != block.ids[places]) if self.same_label else ~equal
        keys = np.where(fits, scores * block.size + (block.size - 1 - places), NONE)  # of equal scores the smaller id is higher
        some = np.flatnonzero((keys > self.best[asked].min(1)[:, None]).any(1))
        k = self.best.shape[1]
        self.best[asked[some]] = np.partition(np.concatenate([self.best[asked[some]], keys[some]], 1), -k, 1)[:, -k:]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, partner's id and score of everything found."""
        query, at = np.nonzero(self.best != NONE)
        keys = self.best[query, at]
        return query, self.block.ids[self.block.size - 1 - keys % self.block.size], keys // self.block.size


class Block:
    """The rows that a task holds, with their tree."""

    def __init__(self, rows: pa.Table, width: int, space: Space):
        rows = rows.sort_by("vec_id")
        self.rows = scaled(rows.column("vector"), width, 1, LIMIT)
        self.ids, self.labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
        self.size = len(self.ids)
        self.tree = Tree(self.rows, space)


def meetings(batches: Iterator[pa.RecordBatch], width: int, space: Space) -> Iterator[tuple[Block, pa.Table]]:
    """Each cell's block with its anchors, one batch of anchors at a time. The rows of a cell come before its anchors."""
    cell, held, block = None, [], None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        cells, asks = batch.column("cell").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero((cells[1:] != cells[:-1]) | (asks[1:] != asks[:-1])) + 1).tolist(), len(cells)]
        for begin, end in zip(cuts, cuts[1:]):
            if begin == end:
                continue
            if cells[begin] != cell:
                cell, held, block = cells[begin], [], None
            if not asks[begin]:
                held.append(table.slice(begin, end - begin))
            elif held:
                block = block or Block(pa.concat_tables(held), width, space)
                yield block, table.slice(begin, end - begin)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                   scale: int = 256, block: int = BLOCK, regions: int = REGIONS) -> DataFrame:
    """Mines negatives among all ``vectors`` (vec_id, embedding, label) for the rows that ``anchors`` holds for.

    Components become floor(scale * x), and a score is the inner product. An anchor's positives are the ``positives``
    other rows of its label with the highest scores. For each of them, the negatives are the ``negatives`` highest rows of
    other labels that score ``least`` to ``most`` percent of what the positive does. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score. Rows without vec_id or label,
    whose vector is null or holds null or non-finite numbers take no part. Shorter vectors count as ending in zeros. Of
    rows with the same vec_id, the one with the smallest label and then vector counts. Other columns are not read."""
    scratch = Scratch(vectors.sparkSession)
    rows = scratch.keep(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & complete("embedding"))
        .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), anchors.alias("anchor"),
                F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
        .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*"))
    n, width, length = rows.agg(F.count("*"), F.max(F.size("vector")),
                                F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()
    if not n or not width:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                        "positive_score long, negative_score long")
    space = Space(length)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    pilots = scaled(sample.column("vector"), width, 1, LIMIT)
    pilot_ids, pilot_labels = (sample.column(c).to_numpy() for c in ("vec_id", "label"))
    splits = spread(pilots, space, min(regions, -(-n // block)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region = space.between(scaled(batch.column("vector"), width, 1, LIMIT), splits).argmin(1)
            yield batch.append_column("region", pa.array(region))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full((len(splits),) * 2, np.inf), np.full((len(splits),) * 2, -np.inf)
        for batch in batches:
            apart = space.between(scaled(batch.column("vector"), width, 1, LIMIT), splits)
            low_, high_ = ranges(apart, batch.column("region").to_numpy())
            low, high = np.minimum(low, low_), np.maximum(high, high_)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(low.size)), pa.array(low.ravel()), pa.array(high.ravel())], ["at", "low", "high"])

    placed = scratch.keep(rows.mapInArrow(place, StructType([*rows.schema.fields]).add("region", "long")))
    scratch.drop(rows)
    measured = (placed.mapInArrow(measure, "at long, low double, high double").groupBy("at")
                .agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("at").toArrow())
    low, high = (measured.column(c).to_numpy().reshape(len(splits), -1) for c in ("low", "high"))
    sizes = placed.groupBy("region").count().toArrow()  # one row for each split point
    blocks = np.zeros(len(splits), np.int64)
    blocks[sizes.column("region").to_numpy()] = -(-sizes.column("count").to_numpy() // block)
    first = np.cumsum(blocks) - blocks  # number of each region's first cell

    at = F.col("region").cast("int") + 1
    cell = (F.element_at(F.lit(first.tolist()), at) + F.pmod(F.xxhash64("vec_id"), F.element_at(F.lit(blocks.tolist()), at))).cast("int")
    stored = placed.select("vec_id", "label", "vector", cell.alias("cell"), F.lit(False).alias("asks"))
    window_type = "array<struct<id:long,score:long>>"

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A copy of each anchor for every cell that may hold partners of it: positives, or negatives where it has some."""
        for batch in batches:
            own = scaled(batch.column("vector"), width, 1, LIMIT)
            to_splits = space.of_score(own, _scores(own, splits))
            goes = np.zeros(to_splits.shape, bool)
            lists = batch.column("positives")
            if lists.null_count:
                scores = np.where((batch.column("label").to_numpy()[:, None] == pilot_labels)
                                  & (batch.column("vec_id").to_numpy()[:, None] != pilot_ids), _scores(own, pilots), -FAR)
                bound = np.sort(np.concatenate([np.full((len(own), positives), -FAR), scores], 1), 1)[:, -positives]
                goes = reached(to_splits, np.zeros(len(own)), space.of_score(own, bound), low, high, space.slack)
            else:
                of, floor, ceiling = _score_windows(lists, least, most)
                near, far = space.of_score(own[of], ceiling), space.of_score(own[of], floor)
                np.logical_or.at(goes, of, reached(to_splits[of], near, far, low, high, space.slack) & (floor <= ceiling)[:, None])
            anchor, region = np.nonzero(goes)
            copies = blocks[region]
            cells = np.repeat(first[region] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
            yield batch.take(pa.array(np.repeat(anchor, copies))).append_column("cell", pa.array(cells.astype(np.int32)))

    def meet(asking: DataFrame, find, schema: str) -> DataFrame:
        copies = asking.mapInArrow(visit, StructType([*asking.schema.fields]).add("cell", "integer")).withColumn("asks", F.lit(True))
        return (stored.withColumn("positives", F.lit(None).cast(window_type)).unionByName(copies)
                .repartition("cell").sortWithinPartitions("cell", "asks").mapInArrow(find, schema))

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, asking in meetings(batches, width, space):
            every = np.arange(len(asking))
            query, ids, scores = Search(held, asking, every, np.full(len(every), -FAR), np.full(len(every), FAR), True, positives).found()
            yield pa.RecordBatch.from_arrays([pa.array(asking.column("vec_id").to_numpy()[query]), pa.array(ids), pa.array(scores)],
                                             ["vec_id", "id", "score"])

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, asking in meetings(batches, width, space):
            lists = asking.column("positives").combine_chunks()
            of, floor, ceiling = _score_windows(lists, least, most)
            query, ids, scores = Search(held, asking, of, floor, ceiling, False, negatives).found()
            chosen = lists.flatten().take(pa.array(query))
            yield pa.RecordBatch.from_arrays(
                [pa.array(asking.column("vec_id").to_numpy()[of[query]]), chosen.field("id"), pa.array(ids), chosen.field("score"), pa.array(scores)],
                ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    asking = placed.where("anchor").select("vec_id", "label", "vector", F.lit(None).cast(window_type).alias("positives"))
    best = Window.partitionBy("vec_id").orderBy(F.desc("score"), "id")
    chosen = (meet(asking, find_positives, "vec_id long, id long, score long").withColumn("rank", F.row_number().over(best))
              .where(F.col("rank") <= positives).groupBy("vec_id").agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    known = scratch.keep(asking.drop("positives").join(chosen, "vec_id"))
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = meet(known, find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return (found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _score_windows(positives: pa.ListArray, least: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every positive its anchor, and the lowest and highest score of its negatives."""
    scores = positives.flatten().field("score").to_numpy()
    of = np.repeat(np.arange(len(positives)), positives.value_lengths().to_numpy())
    return of, -(-least * scores // 100), most * scores // 100


def run_hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding. Some labels are moved on by one, so that near neighbours differ in theirs."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
