"""Intermediate tables in the checkpoint folder that the whole cluster shares."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from wagegrid.session import checkpoint_root


class Scratch:
    """A new folder below the session's checkpoint folder, holding the written steps of one job.

    A written step is read back as a table: a lost executor costs no earlier work, and
    Spark knows the step's size. Steps that nothing reads any more can be dropped; the folder
    goes when the Python process ends."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/steps-{uuid.uuid4().hex}"
        self._paths: dict[int, str] = {}
        self._count = 0
        atexit.register(self._delete, self.folder)

    def keep(self, df: DataFrame) -> DataFrame:
        self._count += 1
        path = f"{self.folder}/{self._count}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(out)] = path
        return out

    def drop(self, *steps: DataFrame) -> None:
        """Deletes steps that this object wrote."""
        for step in steps:
            self._delete(self._paths.pop(id(step)))

    def _delete(self, path: str) -> None:
        context = self.spark.sparkContext
        if context._jsc is None:  # the session has ended before the process
            return
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)
