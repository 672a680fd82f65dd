"""Physical layout for lookups and joins (what an index does in a database).

* ``write_bucketed`` saves a table hash-bucketed and sorted by its key: two tables bucketed
  the same way on the join key join without any shuffle, and lookups by key read one bucket.
* ``cluster_by_range`` orders rows by columns across and within files, so Parquet min/max
  statistics let range and equality filters skip most row groups. With a further column after the one looked
  up, a value that a third of all rows carry spreads over several files, which buckets cannot do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_bucketed(df: DataFrame, table: str, keys: Sequence[str], buckets: int,
                   mode: str = "overwrite", path: str | None = None) -> None:
    writer = df.write.mode(mode).format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def cluster_by_range(df: DataFrame, *columns: str, partitions: int | None = None) -> DataFrame:
    out = df.repartitionByRange(partitions, *columns) if partitions else df.repartitionByRange(*columns)
    return out.sortWithinPartitions(*columns)
