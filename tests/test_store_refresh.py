"""Snapshot store publishing and the resumable warehouse refresh."""

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from wagegrid.plans import refresh
from wagegrid.sources import catalog
from wagegrid.sources.store import ConcurrentPublishError, TableStore, entry_folders


def test_publish_is_versioned_and_all_or_none(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    a = spark.range(3).withColumn("v", F.lit("a"))
    b = spark.range(5).withColumn("v", F.lit("b"))
    store.publish({"a": a, "b": b})
    assert store.versions() == [0]
    assert store.table("a").count() == 3 and store.entry("b")["rows"] == 5
    # A failing write publishes nothing: the manifest keeps the previous snapshots.
    broken = spark.range(4).withColumn("v", F.expr("raise_error('stop')"))
    with pytest.raises(Exception):
        store.publish({"a": spark.range(7), "b": broken})
    assert store.versions() == [0] and store.table("a").count() == 3
    store.publish({"a": spark.range(7)})
    assert store.table("a").count() == 7 and store.table("b").count() == 5


def test_commit_refuses_an_existing_version(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.commit({"x": {"path": "p"}})
    # Made-up race for the test: another writer already created version 1.
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(store.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{store.root}/_log/{1:020d}.json")).close()
    store_versions = store.versions

    def stale_versions():
        return [0]

    store.versions = stale_versions
    with pytest.raises(ConcurrentPublishError):
        store.commit({"y": {"path": "q"}})
    store.versions = store_versions


def test_writers_at_the_same_time_lose_no_table(spark):
    root = tempfile.mkdtemp(prefix="store-")
    names = [f"t{k}" for k in range(12)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda n: TableStore(spark, root).publish_one(spark.range(3), n).count(), names))
    assert set(TableStore(spark, root).manifest()) == set(names)


def test_refresh_resumes_and_reruns_identically(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="visa-"))
    # A run stopped after the Employer model, in the middle of writing the next step (its
    # partial folder is left behind); the restart skips the finished steps.
    run = refresh.Refresh(spark, sf001, store)
    assert run.run(until="model_employer") is None
    os.makedirs(os.path.join(store.root, "model_application", run.run_id, "_temporary"))
    resumed = refresh.Refresh(spark, sf001, store)
    assert resumed.run_id == run.run_id and resumed.finished("model_employer")
    assert not resumed.finished("curate_employer")
    first = {r["output"]: r["row_count"] for r in resumed.run().collect()}
    assert store.entry("stage_filings")["run"] == run.run_id
    assert first["stage_filings"] == spark.read.parquet(f"{sf001}/lca_filings.parquet").count()
    second = {r["output"]: r["row_count"] for r in refresh.refresh_warehouse(spark, sf001, store).collect()}
    assert first == second
    assert len(first) == 17
    assert spark.table("v_prevailing_wage").count() == 100
    assert spark.sql("SELECT count(*) AS n FROM curate_employer").collect()[0]["n"] == first["curate_employer"]
    assert spark.catalog.databaseExists("wagegrid_visa")
    assert os.path.isdir(store.root)


def test_refresh_starts_afresh_when_its_input_changed(spark):
    source, store = tempfile.mkdtemp(prefix="raw-"), TableStore(spark, tempfile.mkdtemp(prefix="visa-"))
    for name in refresh.SOURCES:
        spark.range(1).write.parquet(f"{source}/{name}.parquet")
    first = refresh.Refresh(spark, source, store).run_id
    assert refresh.Refresh(spark, source, store).run_id == first
    spark.range(2).write.mode("append").parquet(f"{source}/lca_filings.parquet")
    assert refresh.Refresh(spark, source, store).run_id != first


def test_report_views_outlive_the_session_and_replaced_files_go(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="visa-"))
    refresh.refresh_warehouse(spark, sf001, store)
    names = [f"{refresh.CATALOG_NAMESPACE}.{view}" for view in refresh.VIEWS]
    later = spark.newSession()
    first = {n: later.table(n).count() for n in names}
    assert first["wagegrid_visa.v_prevailing_wage"] == 100
    old = {f for e in store.manifest().values() for f in entry_folders(e)}
    with store.reading() as table:
        held = table("curate_employer")
        refresh.refresh_warehouse(spark, sf001, store)
        assert held.count() == store.entry("curate_employer")["rows"]  # the old version is still whole
        assert all(os.path.isdir(f) for f in old)
    assert {n: later.table(n).count() for n in names} == first
    refresh.refresh_warehouse(spark, sf001, store)
    assert store.superseded() == [] and not any(os.path.exists(f) for f in old)
    assert {n: later.table(n).count() for n in names} == first


def test_only_folders_of_the_named_run_are_removed(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    a = store.publish({"t": spark.range(3)}, "a")["t"]["path"]
    b = store.publish({"t": spark.range(4)}, "b")["t"]["path"]
    store.publish({"t": spark.range(5)}, "c")
    assert store.retire(["a", "c"]) == ["c"] and os.path.isdir(b) and not os.path.exists(a)
    assert store.superseded() == [b] and store.table("t").count() == 5


def test_tables_grow_by_parts(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    one = store.write_part(spark.range(3), "t", "a")
    store.commit({"t": one})
    store.commit({"t": store.write_part(spark.range(3, 7), "t", "b", store.entry("t"))})
    assert store.entry("t")["rows"] == 7 and store.table("t").count() == 7
    catalog.publish_views(spark, store, "wagegrid_parts")
    assert spark.newSession().table("wagegrid_parts.t").count() == 7
    assert store.retire(["a", "b"]) == ["a", "b"] and store.table("t").count() == 7


def _bytes_below(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder.removeprefix("file:")) for name in names)


def test_json_copies_take_little_more_room_than_their_table(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    rows = spark.range(20000).selectExpr("id AS identifying_number", "concat('WORKSITE ', id % 97) AS worksite_description")
    entry = store.publish({"sites": rows}, json_copies=["sites"])["sites"]
    assert _bytes_below(entry["json_copy"]) < 3 * _bytes_below(entry["path"])
    assert spark.read.json(entry["json_copy"]).exceptAll(store.table("sites")).isEmpty()
    assert spark.read.json(entry["json_copy"]).count() == 20000


def test_partitioned_tables_are_written_whole_without_changing_the_session(spark):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    rows = spark.range(3000).selectExpr("id", "CAST(id % 70 AS int) AS year")  # more partitions than files open at once
    table = store.publish_one(rows, "lines", partition_by=["year"])
    assert sorted(map(tuple, table.collect())) == [(i, i % 70) for i in range(3000)]
    assert spark.conf.get(setting) == before
