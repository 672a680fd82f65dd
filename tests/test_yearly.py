"""Adding a year to the curated warehouse gives what a full rebuild gives."""

import tempfile

import pytest

from compare import assert_same, duck_connect, spark_rows
from conftest import data_dir
from wagegrid.plans import visa_reports, yearly
from wagegrid.plans.warehouse import Warehouse
from wagegrid.sources.inputs import read_input
from wagegrid.sources.store import TableStore, entry_folders


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_match_full_rebuilds(spark, folder):
    source = data_dir(folder)
    first = yearly.run_yearly_refresh_changes(spark, source)
    assert_same(first, duck_connect(source), yearly.YEARLY_REFRESH_CHANGES_SQL, min_rows=5)
    assert spark_rows(yearly.run_yearly_refresh_changes(spark, source)) == spark_rows(first)


def test_histories_give_the_curated_rows(spark, sf001):
    """Year by year, repeats across years included, the histories hold the singletons of all lines."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="years-"))
    filings = read_input(spark, sf001, "lca_filings")
    yearly.add_filings(store, filings.where("disclosure_year < 2016"), read_input(spark, sf001, "oes_estimates"))
    for year in (2016, 2017, 2018):
        yearly.add_filings(store, filings.where(f"disclosure_year = {year}"))
    yearly.add_filings(store, filings.where("disclosure_year = 2018 and case_status = 'DENIED'"))  # made-up repeats
    assert len(store.entry("employer_history")["parts"]) == 5
    again = Warehouse(spark, sf001)
    again.filings = lambda: filings.union(filings.where("disclosure_year = 2018 and case_status = 'DENIED'"))
    for name, want in [("employer_history", again.single_employer()), ("application_history", again.single_application())]:
        assert spark_rows(yearly.singletons(store.table(name))) == spark_rows(want)


def test_replaced_reports_go_and_views_stay(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="years-"))
    yearly.yearly_refresh_changes(store, read_input(spark, sf001, "lca_filings"), read_input(spark, sf001, "oes_estimates"))
    assert store.superseded() == []
    view = visa_reports.VIEW_NAMES["processing_time"]
    assert not store._fs.exists(store._path(entry_folders(store.manifest(0)[view])[0]))
    later = spark.newSession().table(f"{yearly.CATALOG_NAMESPACE}.{view}")
    assert spark_rows(later) == spark_rows(visa_reports.run_processing_time(spark, sf001))
