"""Expected wages against the earlier median, and key checks of a published warehouse with faults put in for the test."""

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from wagegrid.plans import expected_wages, published_checks, refresh
from wagegrid.sources.inputs import read_input
from wagegrid.sources.store import TableStore


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expected_wages_beat_the_usual_wage(spark, folder):
    source = data_dir(folder)
    scored = expected_wages.run_expected_wages(spark, source)
    filings = read_input(spark, source, "lca_filings").where("disclosure_year = 2018 and case_status = 'CERTIFIED' and prevailing_wage > 5000")
    columns = ["case_number", "prevailing_wage"]
    assert scored.select(columns).exceptAll(filings.select(columns)).isEmpty() and scored.count() == filings.count()
    assert scored.where("expected_wage is null or expected_wage <= 0").isEmpty()
    entry = TableStore.for_source(spark, "models", source).entry("expected_wages")
    assert entry["median_error"] < 0.9 * entry["median_error_to_beat"]


def test_expected_wages_depend_on_earlier_lines_only(spark, sf001):
    filings = read_input(spark, sf001, "lca_filings")
    wages = {r[0] for r in expected_wages.expected_wages(filings).select("expected_wage").collect()}
    doubled = filings.withColumn("prevailing_wage", F.col("prevailing_wage") * F.when(F.col("disclosure_year") == 2018, 2).otherwise(1))
    assert {r[0] for r in expected_wages.expected_wages(doubled).select("expected_wage").collect()} == wages
    latest = filings.where("disclosure_year = 2018")
    assert expected_wages.expected_wages(latest).where("expected_wage is not null").isEmpty()
    assert expected_wages.expected_wages(filings.limit(0)).count() == 0


def test_published_keys(spark, sf001):
    found = {(r["table_name"], r["check_name"]): r for r in published_checks.run_verify_warehouse(spark, sf001).collect()}
    assert len(found) == 6 and all(r["failures"] == 0 and r["row_count"] > 0 for r in found.values())
    store = refresh.warehouse_store(spark, sf001)
    before = store.versions()
    published_checks.run_verify_warehouse(spark, sf001)
    assert store.versions() == before  # the published tables are still current

    broken = TableStore(spark, f"{store.root}_broken")
    tables = {n: store.table(n) for n in published_checks.PRIMARY_KEYS}
    one = tables["curate_employer"].limit(1)
    tables["curate_employer"] = tables["curate_employer"].union(one)
    tables["curate_occupation"] = tables["curate_occupation"].withColumn("employer_id", F.when(F.col("job_id") % 2 == 0, F.col("employer_id")))
    broken.publish(tables)
    found = {(r["table_name"], r["check_name"]): r["failures"] for r in published_checks.verify_warehouse(broken).collect()}
    odd_jobs = store.table("curate_occupation").where("job_id % 2 != 0").count()
    assert found == {("curate_employer", "primary key"): 2, ("curate_application", "primary key"): 0, ("curate_occupation", "primary key"): 0,
                     ("curate_ownership", "primary key"): 0, ("curate_application", "foreign key"): 0, ("curate_occupation", "foreign key"): odd_jobs}


def test_key_checks_count_null_repeated_and_foreign_ids(spark):
    """Made-up tables: ids that are NULL, repeated, or known as another table's key only."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="keys-"))
    store.publish({
        "curate_employer": spark.createDataFrame([(1,), (2,), (2,), (None,)], "employer_id long"),
        "curate_application": spark.createDataFrame([(7, 1), (7, 2), (8, None), (None, 9)], "case_id long, employer_id long"),
        "curate_occupation": spark.createDataFrame([(1, 7), (2, 1)], "job_id long, employer_id long"),
        "curate_ownership": spark.createDataFrame([], "ownership_id long")})
    assert {tuple(r) for r in published_checks.verify_warehouse(store).collect()} == {
        ("curate_employer", "primary key", "employer_id", 4, 3), ("curate_application", "primary key", "case_id", 4, 3),
        ("curate_occupation", "primary key", "job_id", 2, 0), ("curate_ownership", "primary key", "ownership_id", 0, 0),
        ("curate_application", "foreign key", "employer_id", 4, 2), ("curate_occupation", "foreign key", "employer_id", 2, 1)}
