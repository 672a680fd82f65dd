"""Join patterns the reports need beyond a plain ``DataFrame.join``.

* ``not_in`` -- SQL ``NOT IN (subquery)`` semantics (one NULL on the right empties the
  result) as a shuffled anti-join plus two EXISTS guards. Spark plans a literal ``NOT IN`` as
  a null-aware broadcast anti-join, or a nested-loop join when the right side is too big to
  broadcast; this form stays a hash/sort-merge anti-join at any size.
* ``skew_join`` -- an equi-join that spreads keys with very many rows over several tasks;
  ``hot_keys`` finds these keys, once for several joins.
* ``repeat_rows`` -- turn counted rows back into single rows, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Rows of ``left`` whose ``left_col`` is NOT IN ``right.right_col``, with SQL NULL rules."""
    values = right.select(F.col(right_col).alias("_v"))
    right_has_null = values.where(F.col("_v").isNull()).exists()
    right_nonempty = values.exists()
    kept = left.join(values.where(F.col("_v").isNotNull()).distinct(),
                     left[left_col] == F.col("_v"), "left_anti")
    return kept.where(~right_has_null & (F.col(left_col).isNotNull() | ~right_nonempty))


ROWS_PER_BUCKET_CONF = "wagegrid.skew.rowsPerBucket"


def hot_keys(df: DataFrame, on: Sequence[str], rows_per_bucket: int | None = None) -> DataFrame:
    """The keys of ``df`` that hold more than ``rows_per_bucket`` rows (see ``skew_join``), with the number of
    ``_buckets`` to spread each over. At most one key per ``rows_per_bucket`` rows is hot: 100,000 keys of 100 billion rows."""
    if rows_per_bucket is None:
        rows_per_bucket = int(df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, "1000000"))
    counts = df.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > rows_per_bucket).select(*on, F.ceil(F.col("_n") / rows_per_bucket).alias("_buckets"))


def skew_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
              rows_per_bucket: int | None = None, key_source: DataFrame | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Equi-join on ``on`` that spreads hot keys of ``big`` over several tasks.

    A key is hot when it holds more than ``rows_per_bucket`` rows (by default the session
    setting ``wagegrid.skew.rowsPerBucket``, or 1,000,000). Its rows get a salt below
    ``ceil(rows / rows_per_bucket)`` and the ``small`` rows of that key are copied once per salt,
    so each ``big`` row still meets every matching ``small`` row exactly once. The plan is the same
    at every size. The salt is a hash of the row's content, so a retried task reproduces its
    shuffle output; rows of ``big`` should therefore differ. Where many are identical, count them
    first and bring them back with ``repeat_rows``. ``how`` is ``inner`` or ``left`` (``big`` on the left).

    ``key_source`` is where key frequencies are counted, by default ``big`` itself. Passing
    the cheaper table ``big`` was derived from (for example the rows before de-duplication)
    avoids computing ``big`` twice: its counts can only overestimate, which at worst splits
    a key that did not need it. ``hot`` gives the result of ``hot_keys`` where it is known already,
    so nothing is counted here; it holds each key once.
    """
    keys = list(on)
    if hot is None:
        hot = hot_keys(key_source if key_source is not None else big, keys, rows_per_bucket)
    hot = F.broadcast(hot)
    content = F.xxhash64(*big.columns)
    unmatched = reduce(or_, [F.col(k).isNull() for k in keys])  # only a left join keeps these rows
    salt = F.when(unmatched, content).otherwise(F.pmod(content, F.coalesce("_buckets", F.lit(1))))
    copies = F.sequence(F.lit(0).cast("bigint"), F.coalesce("_buckets", F.lit(1)) - 1)
    big_salted = big.join(hot, keys, "left").withColumn("_salt", salt).drop("_buckets")
    small_salted = small.join(hot, keys, "left").withColumn("_salt", F.explode(copies)).drop("_buckets")
    return big_salted.join(small_salted, [*keys, "_salt"], how).drop("_salt")


def repeat_rows(counted: DataFrame, copies: str) -> DataFrame:
    """Each row as often as its column ``copies`` says, without that column.

    A row with n copies is first repeated about sqrt(n) times, these are dealt to all tasks, and
    each is repeated again, so no task writes all copies of a row."""
    partitions = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = F.ceil(F.sqrt(copies))
    blocks = (counted.where(F.col(copies) > 0)
              .withColumn("_block", F.explode(F.sequence(F.lit(1).cast("bigint"), F.ceil(F.col(copies) / size)))))
    last = F.least(size, F.col(copies) - (F.col("_block") - 1) * size)
    return (blocks.repartition(partitions, *blocks.columns)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), last)))
            .drop("_copy", "_block", copies))
