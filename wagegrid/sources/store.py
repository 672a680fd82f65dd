"""Snapshot table store: atomic publish of one or several tables.

Plain Parquet folders cannot be updated in place, and Spark refuses to overwrite a table
that the same plan reads. The store therefore never rewrites data:

* every write goes to a new snapshot folder ``<root>/<table>/<run_id>_<attempt>`` (Spark's
  commit protocol makes that folder appear whole or not at all);
* publishing appends one manifest version ``<root>/_log/<n>.json`` naming the current
  snapshot of every table. The version file is created under a temporary name and renamed
  to a name that does not exist yet, which is atomic on HDFS-like and local file systems,
  so a set of tables (an app with its children, the whole warehouse) becomes visible
  together or not at all, and a stopped job leaves the previous version readable;
* readers open the snapshot the newest manifest version names.

A table can grow by parts: ``write_part`` adds a folder to those that the table already has, so
old rows are neither read nor written again.

Row counts are gathered with ``DataFrame.observe`` during the write itself, so publishing
costs no extra pass.

Replaced snapshots go with ``retire``. It deletes only what the same process wrote, and nothing that a
reader still holds: ``reading`` pins one version with a small lease file for as long as it is read.
``superseded`` lists what is left over from other processes.
"""

from __future__ import annotations

import hashlib
import json
import random
import time
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wagegrid.session import new_run_id, warehouse_root


LEASE_HOURS = 48  # a reader that ended without giving its version back stops holding it after this time
COPY_ROWS = 1_000_000  # most rows in one file of a JSON copy
MOST_OPEN_FILES = 50  # partitions that a task writes at the same time; rows of further ones are sorted

# Folders that this process wrote, with the run that wrote them; only these are ever deleted.
_written: dict[str, str] = {}


def entry_folders(entry: Mapping) -> list[str]:
    """All folders that a manifest entry needs."""
    folders = entry.get("parts") or [entry["path"]] if "path" in entry else []
    return folders + [entry[k] for k in ("json_copy",) if k in entry]


@contextmanager
def _open_writers(spark: SparkSession, files: int) -> Iterator[None]:
    """Let each task of a partitioned write keep up to ``files`` files open. Otherwise it first sorts its
    rows by partition, and on large tables spills all of them to disk for that."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    if files <= int(before):
        yield
        return
    spark.conf.set(name, str(files))
    try:
        yield
    finally:
        spark.conf.set(name, before)


class ConcurrentPublishError(RuntimeError):
    """Another writer published the same manifest version first."""


class TableStore:
    """A folder of snapshot tables with an append-only manifest log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._hconf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(self._hconf)

    @classmethod
    def in_warehouse(cls, spark: SparkSession, namespace: str) -> "TableStore":
        """The store ``<warehouse>/wagegrid/<namespace>``; see ``session.warehouse_root``."""
        return cls(spark, f"{warehouse_root(spark)}/wagegrid/{namespace}")

    @classmethod
    def for_source(cls, spark: SparkSession, namespace: str, source_dir: str) -> "TableStore":
        """The store of ``namespace`` built from the raw tables in ``source_dir``: each input
        folder gets its own warehouse, so loads from different inputs never merge."""
        digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
        return cls(spark, f"{warehouse_root(spark)}/wagegrid/{namespace}/src_{digest}")

    # ----------------------------------------------------------------- manifest log
    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _log_dir(self) -> str:
        return f"{self.root}/_log"

    def versions(self) -> list[int]:
        log = self._path(self._log_dir())
        if not self._fs.exists(log):
            return []
        out = []
        for status in self._fs.listStatus(log):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                out.append(int(name[:-5]))
        return sorted(out)

    def manifest(self, version: int | None = None) -> dict:
        """Table -> entry map of the given (default newest) manifest version."""
        versions = self.versions()
        if not versions:
            return {}
        v = versions[-1] if version is None else version
        stream = self._fs.open(self._path(f"{self._log_dir()}/{v:020d}.json"))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def commit(self, updates: Mapping[str, dict], drops: Sequence[str] = (), attempts: int = 50) -> int:
        """Publish ``updates`` (table -> entry) and remove ``drops`` in one new version.

        When another publish takes the version first, the changes are merged into what it
        published and tried again, so jobs that publish at the same time lose no table."""
        self._fs.mkdirs(self._path(self._log_dir()))
        for _ in range(attempts):
            versions = self.versions()
            current = self.manifest(versions[-1]) if versions else {}
            current.update(updates)
            for name in drops:
                current.pop(name, None)
            nxt = (versions[-1] + 1) if versions else 0
            if self._create_version(nxt, json.dumps(current, sort_keys=True)):
                return nxt
            time.sleep(random.uniform(0, 0.05))
        raise ConcurrentPublishError(f"manifest version {nxt} of {self.root} already exists")

    def _create_version(self, version: int, text: str) -> bool:
        """Write one manifest version; False if it exists already."""
        tmp = self._path(f"{self._log_dir()}/.tmp-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if self._fs.rename(tmp, self._path(f"{self._log_dir()}/{version:020d}.json")):
            return True
        self._fs.delete(tmp, False)
        return False

    # ----------------------------------------------------------------- tables
    def has(self, name: str) -> bool:
        return name in self.manifest()

    def entry(self, name: str) -> dict:
        m = self.manifest()
        if name not in m:
            raise KeyError(f"table {name!r} is not published in {self.root}")
        return m[name]

    def table(self, name: str) -> DataFrame:
        """The published snapshot of ``name``."""
        return self.snapshot(self.entry(name))

    def snapshot(self, e: dict) -> DataFrame:
        """The snapshot of one manifest entry."""
        reader = self.spark.read
        if e.get("partition_by"):
            reader = reader.option("basePath", e["path"])
        return reader.parquet(*(e.get("parts") or [e["path"]]))

    def write_snapshot(self, df: DataFrame, name: str, run_id: str,
                       partition_by: Sequence[str] = ()) -> dict:
        """Write ``df`` as a new snapshot of ``name``; returns its (unpublished) entry. Each
        attempt writes its own folder, so a run resumed after a stop in the middle of a write
        (or a retried streaming batch) never meets its own partial output."""
        path = f"{self.root}/{name}/{run_id}_{uuid.uuid4().hex[:8]}"
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:6]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        _written[path] = run_id
        with _open_writers(self.spark, MOST_OPEN_FILES if partition_by else 0):
            writer.parquet(path, compression="zstd")
        return {"path": path, "run": run_id, "rows": int(obs.get["rows"]),
                "partition_by": list(partition_by)}

    def write_part(self, df: DataFrame, name: str, run_id: str, earlier: Mapping | None = None) -> dict:
        """Write ``df`` as a further part of the table that ``earlier`` describes (a new table without
        it); returns the entry of the grown table, not published yet."""
        part = self.write_snapshot(df, name, run_id)
        parts = (earlier.get("parts") or [earlier["path"]] if earlier else []) + [part["path"]]
        return {**part, "path": parts[0], "parts": parts, "rows": part["rows"] + (earlier["rows"] if earlier else 0)}

    def publish(self, frames: Mapping[str, DataFrame], run_id: str | None = None,
                partition_by: Mapping[str, Sequence[str]] | None = None,
                extra: Mapping[str, dict] | None = None,
                json_copies: Sequence[str] = ()) -> dict[str, dict]:
        """Write every frame, then publish all of them in one manifest version.

        Tables named in ``json_copies`` are also written as JSON lines into a run folder
        (see ``write_run_copy``), read back from their written snapshot and before the
        commit, so a published table always has its complete copy."""
        run_id = run_id or new_run_id()
        partition_by = partition_by or {}
        entries = {name: self.write_snapshot(df, name, run_id, partition_by.get(name, ()))
                   for name, df in frames.items()}
        for name in json_copies:
            written = self.spark.read.parquet(entries[name]["path"])
            entries[name]["json_copy"] = self.write_run_copy(written, name, run_id)
        for name, meta in (extra or {}).items():
            entries.setdefault(name, {}).update(meta)
        self.commit(entries)
        return entries

    def publish_one(self, df: DataFrame, name: str, run_id: str | None = None,
                    partition_by: Sequence[str] = ()) -> DataFrame:
        """Publish one table and return the snapshot just written."""
        return self.snapshot(self.publish({name: df}, run_id, {name: partition_by})[name])

    def drop(self, *names: str) -> None:
        """Remove tables from the published set. Their folders go with ``retire``."""
        self.commit({}, drops=names)

    # ----------------------------------------------------------------- readers and retention
    def _lease_dir(self) -> str:
        return f"{self._log_dir()}/readers"

    @contextmanager
    def reading(self) -> Iterator[Callable[[str], DataFrame]]:
        """Hold the newest version: gives a function from table name to DataFrame whose tables stay
        the same, and stay on disk, until the block ends, whatever is published meanwhile."""
        self._fs.mkdirs(self._path(self._lease_dir()))
        while True:
            version = self.versions()[-1]
            lease = self._path(f"{self._lease_dir()}/{version}-{uuid.uuid4().hex}")
            self._fs.create(lease, False).close()
            if self.versions()[-1] == version:  # nothing can have retired it before the lease was seen
                break
            self._fs.delete(lease, False)
        tables = self.manifest(version)
        try:
            yield lambda name: self.snapshot(tables[name])
        finally:
            self._fs.delete(lease, False)

    def _held(self) -> set[str]:
        """Folders of the newest version and of all versions that readers hold."""
        versions = set(self.versions()[-1:])
        leases = self._path(self._lease_dir())
        if self._fs.exists(leases):
            oldest = (time.time() - LEASE_HOURS * 3600) * 1000
            versions |= {int(s.getPath().getName().split("-")[0]) for s in self._fs.listStatus(leases)
                         if s.getModificationTime() > oldest}
        return {f for v in versions for e in self.manifest(v).values() for f in entry_folders(e)}

    def retire(self, runs: Collection[str]) -> list[str]:
        """Delete the folders that these runs wrote in this process and that neither the newest version
        nor a reader needs. Returns the runs that still have folders, for a later call."""
        held = self._held()
        own = [p for p, run in _written.items() if run in runs and p.startswith(f"{self.root}/")]
        for path in own:
            if path not in held:
                self._fs.delete(self._path(path), True)
                del _written[path]
        return sorted({_written[p] for p in own if p in _written})

    def superseded(self) -> list[str]:
        """Folders that earlier versions name and nothing needs any more, for an operator to remove."""
        named = {f for v in self.versions() for e in self.manifest(v).values() for f in entry_folders(e)}
        return sorted(p for p in named - self._held() if self._fs.exists(self._path(p)))

    def write_run_copy(self, df: DataFrame, name: str, run_id: str) -> str:
        """Also write rows as JSON lines into ``<root>/runs/<name>/<run_id>_<attempt>`` (a run
        folder named by start time), for hand inspection or downstream text loaders.

        The files are gzipped: every line repeats the column names, so plain text takes many times the
        room of the table itself. A gzip file is read by one task, so none holds more than ``COPY_ROWS`` rows."""
        path = f"{self.root}/runs/{name}/{run_id}_{uuid.uuid4().hex[:8]}"
        _written[path] = run_id
        df.write.mode("errorifexists").option("maxRecordsPerFile", COPY_ROWS).json(path, compression="gzip")
        return path
