"""Filing lines as a stream.

The source is the filing table's folder (or file), read as a file stream with the declared
schema: every new Parquet file that lands there is a new batch of lines. Progress and
operator state live in a checkpoint kept next to the job's output (in the same store), so a
job stopped at any point and started again resumes where it left off, and progress can
never refer to another output folder:

* ``ingest_applications`` appends the Application rows of each batch to a Parquet file sink,
  whose commit log makes each batch's files visible exactly once;
* ``status_counts`` keeps running counts per (year, status) in state and republishes the
  whole result table after every batch (an atomic snapshot swap, so readers never see a
  half-written result);
* ``distinct_lines`` drops any line equal to one already emitted, keeping the set of seen
  lines in a state store on disk.

``trigger(availableNow=True)`` processes everything available and stops, which suits
scheduled runs; a long-running deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.plans.warehouse import model_application
from wagegrid.sources.inputs import input_path, schema_of
from wagegrid.sources.store import TableStore

NAMESPACE = "filing_streams"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def filing_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 64) -> DataFrame:
    """New filing lines as a stream. A table stored as a folder of files is streamed as that
    folder; a table stored as one file is streamed from its folder, filtered to that file.
    Each micro-batch takes up to ``files_per_batch`` new files, so a backlog of thousands of
    files is worked off in a few large batches while progress is still saved per batch."""
    path = input_path(source_dir, "lca_filings")
    reader = (spark.readStream.schema(schema_of("lca_filings"))
              .option("maxFilesPerTrigger", files_per_batch))
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())


def _checkpoint(store: TableStore, name: str) -> str:
    """A stream's progress lives next to its output, in the same store: the two always
    describe the same lines, so a fresh output folder never meets old progress."""
    return f"{store.root}/_stream_checkpoints/{name}"


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the Application rows of streamed lines exactly once; returns the table."""
    store = TableStore.for_source(spark, NAMESPACE, source_dir)
    out = f"{store.root}/application"
    rows = model_application(filing_stream(spark, source_dir))
    _run(rows.writeStream.format("parquet").option("path", out).outputMode("append"),
         _checkpoint(store, "ingest_applications"))
    return spark.read.schema(rows.schema).parquet(out)


def status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running line counts per (disclosure_year, case_status); returns the latest result."""
    store = TableStore.for_source(spark, NAMESPACE, source_dir)
    counts = (filing_stream(spark, source_dir)
              .groupBy("disclosure_year", "case_status")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.count_if(F.col("case_status") == "CERTIFIED").alias("certified_lines")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.publish({"status_counts": batch}, run_id=f"batch_{batch_id:012d}")

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish),
         _checkpoint(store, "status_counts"))
    return store.table("status_counts").select("disclosure_year", "case_status", "lines", "certified_lines")


def distinct_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct whole line once, however late its repeats arrive; returns the table."""
    store = TableStore.for_source(spark, NAMESPACE, source_dir)
    out = f"{store.root}/distinct_lines"
    lines = filing_stream(spark, source_dir)
    before = spark.conf.get(STATE_STORE)
    # Every line seen stays in the state, so it is kept on disk rather than in executor memory.
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        _run(lines.dropDuplicates().writeStream.format("parquet").option("path", out).outputMode("append"),
             _checkpoint(store, "distinct_lines"))
    finally:
        spark.conf.set(STATE_STORE, before)
    return spark.read.schema(lines.schema).parquet(out)


# ------------------------------------------------------------------------- runners
def run_filings_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_applications(spark, source_dir)


def run_stream_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_counts(spark, source_dir)


def run_stream_distinct_filings(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_lines(spark, source_dir)


STREAM_STATUS_COUNTS_SQL = """
SELECT disclosure_year, case_status, count(*) AS lines,
       count(*) FILTER (WHERE case_status = 'CERTIFIED') AS certified_lines
FROM lca_filings GROUP BY disclosure_year, case_status"""

STREAM_DISTINCT_FILINGS_SQL = "SELECT DISTINCT * FROM lca_filings"
