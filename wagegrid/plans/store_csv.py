"""Loads the marketplace's CSV exports into one typed table each."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid.session import new_run_id
from wagegrid.sources.csv import column_profile, read_records
from wagegrid.sources.store import TableStore


def load_store_csv(store: TableStore, exports: Mapping[str, Sequence[str]]) -> DataFrame:
    """Loads the ``exports`` (table -> its files or folders), publishes all typed tables and their damaged records
    together, replacing those of an earlier load, and returns how each column was read: table_name, column_name,
    type, filled, longest. Records are parsed once, into a text table that typing and profile read."""
    run_id = new_run_id()
    entries, profiles = {}, []
    for name, paths in exports.items():
        good, damaged = read_records(store.spark, paths)
        records = store.snapshot(store.write_snapshot(good, f"{name}_records", run_id))
        profile = column_profile(records).select(F.lit(name).alias("table_name"), "*").collect()  # one row for each column
        typed = records.select([F.col(r["column_name"]).cast(r["type"]).alias(r["column_name"]) for r in profile])
        entries[name] = store.write_snapshot(typed, name, run_id)
        entries[f"{name}_quarantine"] = store.write_snapshot(damaged, f"{name}_quarantine", run_id)
        profiles.append(store.spark.createDataFrame(profile))
    store.commit(entries)
    store.retire([run_id])  # the text tables
    return reduce(DataFrame.unionByName, profiles)
