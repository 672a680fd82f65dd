"""Laws the jobs promise: staging partitions its input exactly, reruns replace instead of
append, curated tables are mirrored as JSON lines, and streams pick up new files after a
restart without losing or repeating lines."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_connect
from wagegrid.plans import refresh, warehouse_sql
from wagegrid.streaming import filings as filing_streams


@pytest.mark.parametrize("name,source", [("stage_filings", "lca_filings"),
                                         ("stage_petitions", "employer_petitions"),
                                         ("stage_wage_survey", "oes_estimates")])
def test_staged_plus_quarantined_equals_input(spark, odd, name, source):
    run = getattr(refresh, f"run_{name}")
    staged = run(spark, odd).count()
    store = refresh.warehouse_store(spark, odd)
    quarantined = store.table(f"{name}_quarantine")
    total = spark.read.parquet(f"{odd}/{source}.parquet").count()
    assert staged + quarantined.count() == total
    assert quarantined.where(F.col("reason").isNull()).isEmpty()
    assert run(spark, odd).count() == staged


def test_curated_tables_are_mirrored_as_json_lines(spark, sf001):
    out = refresh.run_curate_employer(spark, sf001)
    store = refresh.warehouse_store(spark, sf001)
    entry = store.entry("curate_employer")
    copy = spark.read.json(entry["json_copy"])
    assert copy.count() == out.count()
    assert entry["json_copy"].split("/")[-1].startswith(entry["run"]) and entry["run"][:4].isdigit()


def test_stream_ingest_picks_up_new_files_exactly_once(spark, sf001):
    # The filing table is split into four files that arrive in two rounds.
    staging = os.path.join(tempfile.mkdtemp(prefix="arrivals-"), "files")
    spark.read.parquet(f"{sf001}/lca_filings.parquet").repartition(4).write.parquet(staging)
    parts = sorted(glob.glob(os.path.join(staging, "part-*.parquet")))
    source = tempfile.mkdtemp(prefix="stream-src-")
    table = os.path.join(source, "lca_filings.parquet")
    os.makedirs(table)
    for p in parts[:2]:
        shutil.copy(p, table)
    first = filing_streams.run_filings_stream_ingest(spark, source).count()
    for p in parts[2:]:
        shutil.copy(p, table)
    final = filing_streams.run_filings_stream_ingest(spark, source)
    assert first < final.count()
    assert_same(final, duck_connect(source), warehouse_sql.MODEL_APPLICATION_SQL, min_rows=1)
    counts = filing_streams.run_stream_status_counts(spark, source)
    assert_same(counts, duck_connect(source), filing_streams.STREAM_STATUS_COUNTS_SQL, min_rows=1)
