"""Every query with a fixed result, checked against its reference SQL run by DuckDB over the
same tables (the scaled tables and the odd-rows copy with NULLs and repeats)."""

import pytest

from compare import assert_same, duck_connect
from conftest import data_dir
from wagegrid.plans import (
    app_store,
    filing_analytics,
    lodging,
    petitions,
    refresh,
    survey,
    visa_reports,
    warehouse_checks,
    warehouse_sql,
)
from wagegrid.sources import staging
from wagegrid.streaming import filings as filing_streams

CASES = {
    "stage_filings": (refresh.run_stage_filings, staging.STAGE_FILINGS_SQL),
    "stage_petitions": (refresh.run_stage_petitions, staging.STAGE_PETITIONS_SQL),
    "stage_wage_survey": (refresh.run_stage_wage_survey, staging.STAGE_WAGE_SURVEY_SQL),
    "model_employer": (refresh.run_model_employer, warehouse_sql.MODEL_EMPLOYER_SQL),
    "model_application": (refresh.run_model_application, warehouse_sql.MODEL_APPLICATION_SQL),
    "model_occupation": (refresh.run_model_occupation, warehouse_sql.MODEL_OCCUPATION_SQL),
    "model_ownership": (refresh.run_model_ownership, warehouse_sql.MODEL_OWNERSHIP_SQL),
    "processing_time": (visa_reports.run_processing_time, warehouse_sql.PROCESSING_TIME_SQL),
    "processing_time_detail": (visa_reports.run_processing_time_detail, warehouse_sql.PROCESSING_TIME_DETAIL_SQL),
    "ownership_demand": (visa_reports.run_ownership_demand, warehouse_sql.OWNERSHIP_DEMAND_SQL),
    "top_wages": (visa_reports.run_top_wages, warehouse_sql.TOP_WAGES_SQL),
    "avg_employment": (visa_reports.run_avg_employment, warehouse_sql.AVG_EMPLOYMENT_SQL),
    "below_market_jobs": (visa_reports.run_below_market_jobs, warehouse_sql.BELOW_MARKET_JOBS_SQL),
    "above_average_wages": (visa_reports.run_above_average_wages, warehouse_sql.ABOVE_AVERAGE_WAGES_SQL),
    "compliant_employers": (visa_reports.run_compliant_employers, warehouse_sql.COMPLIANT_EMPLOYERS_SQL),
    "ownership_wage_totals": (visa_reports.run_ownership_wage_totals, warehouse_sql.OWNERSHIP_WAGE_TOTALS_SQL),
    "normalize_soc_codes": (filing_analytics.run_normalize_soc_codes, warehouse_sql.NORMALIZE_SOC_CODES_SQL),
    "normalize_soc_lenient": (filing_analytics.run_normalize_soc_lenient, warehouse_sql.NORMALIZE_SOC_LENIENT_SQL),
    "parse_filing_dates": (filing_analytics.run_parse_filing_dates, warehouse_sql.PARSE_FILING_DATES_SQL),
    "wage_vs_survey": (filing_analytics.run_wage_vs_survey, warehouse_sql.WAGE_VS_SURVEY_SQL),
    "top_employers_by_year": (filing_analytics.run_top_employers_by_year, warehouse_sql.TOP_EMPLOYERS_BY_YEAR_SQL),
    "worksite_state_demand": (filing_analytics.run_worksite_state_demand, warehouse_sql.WORKSITE_STATE_DEMAND_SQL),
    "wage_level_mix": (filing_analytics.run_wage_level_mix, warehouse_sql.WAGE_LEVEL_MIX_SQL),
    "late_filings": (filing_analytics.run_late_filings, warehouse_sql.LATE_FILINGS_SQL),
    "employer_wage_premium": (filing_analytics.run_employer_wage_premium, warehouse_sql.EMPLOYER_WAGE_PREMIUM_SQL),
    "occupation_title_drift": (filing_analytics.run_occupation_title_drift, warehouse_sql.OCCUPATION_TITLE_DRIFT_SQL),
    "check_duplicate_groups": (warehouse_checks.run_check_duplicate_groups, warehouse_sql.CHECK_DUPLICATE_GROUPS_SQL),
    "check_case_number_key": (warehouse_checks.run_check_case_number_key, warehouse_sql.CHECK_CASE_NUMBER_KEY_SQL),
    "check_candidate_key": (warehouse_checks.run_check_candidate_key, warehouse_sql.CHECK_CANDIDATE_KEY_SQL),
    "check_lost_filings": (warehouse_checks.run_check_lost_filings, warehouse_sql.CHECK_LOST_FILINGS_SQL),
    "check_code_format": (warehouse_checks.run_check_code_format, warehouse_sql.CHECK_CODE_FORMAT_SQL),
    "change_audit": (warehouse_checks.run_change_audit, warehouse_sql.CHANGE_AUDIT_SQL),
    "filings_stream_ingest": (filing_streams.run_filings_stream_ingest, warehouse_sql.MODEL_APPLICATION_SQL),
    "stream_status_counts": (filing_streams.run_stream_status_counts, filing_streams.STREAM_STATUS_COUNTS_SQL),
    "stream_distinct_filings": (filing_streams.run_stream_distinct_filings, filing_streams.STREAM_DISTINCT_FILINGS_SQL),
}
for mod in (petitions, survey, app_store, lodging):
    for const in dir(mod):
        if const.endswith("_SQL") and not const.startswith("_"):
            name = const[:-4].lower()
            CASES[name] = (getattr(mod, "run_" + name), getattr(mod, const))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    source = data_dir(folder)
    run, sql = CASES[name]
    assert_same(run(spark, source), duck_connect(source), sql)


def test_certified_job_titles_equals_plain_join(spark, sf001):
    """The eager-aggregation count equals counting the rows of the three-way join."""
    from wagegrid.plans.warehouse import Warehouse

    w = Warehouse(spark, sf001)
    got = visa_reports.certified_job_titles(w.curated_occupation(), w.curated_employer(),
                                            w.curated_application(), threshold=10)
    n = assert_same(got, duck_connect(sf001), warehouse_sql.certified_job_titles_sql(10))
    assert n > 0
    by_name = visa_reports.certified_job_titles(w.single_occupation(), w.single_employer(), w.single_application(),
                                                threshold=10, by=visa_reports.BY_NAME)
    assert_same(by_name, duck_connect(sf001), warehouse_sql.certified_job_titles_sql(10))


def test_avg_employment_literal_join_option(spark, sf001):
    """The historical variant matches the occupation's city against the employer's name."""
    from wagegrid.plans.warehouse import Warehouse

    w = Warehouse(spark, sf001)
    got = visa_reports.avg_employment(w.ownership(), w.occupation(), w.employer(), city_to_name=True)
    sql = warehouse_sql.AVG_EMPLOYMENT_SQL.replace(
        "c.employer_city = e.employer_city", "c.employer_city = e.employer_name")
    assert_same(got, duck_connect(sf001), sql)


def test_distinct_curation_keeps_one_copy(spark, sf001):
    from wagegrid.plans.warehouse import Warehouse, curate_employer

    emp = Warehouse(spark, sf001).employer()
    distinct = curate_employer(emp, dedup="distinct")
    assert distinct.count() == emp.distinct().count()
    assert distinct.select("employer_id").distinct().count() == distinct.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,id_cols", [("curate_employer", ["employer_id"]),
                                          ("curate_application", ["case_id", "employer_id"]),
                                          ("curate_occupation", ["job_id", "employer_id"]),
                                          ("curate_ownership", ["ownership_id"])])
def test_curated_tables_match_without_ids(spark, name, id_cols, folder):
    """Ids are content hashes whose values are open; every other column must match."""
    source = data_dir(folder)
    got = getattr(refresh, f"run_{name}")(spark, source)
    cols = [c for c in got.columns if c not in id_cols]
    sql = warehouse_sql.with_warehouse(f"SELECT {', '.join(cols)} FROM {name}")
    assert_same(got.select(*cols), duck_connect(source), sql, min_rows=1)


def test_curated_ids_are_unique(spark, sf001):
    for name, key in [("curate_employer", "employer_id"), ("curate_ownership", "ownership_id"),
                      ("curate_occupation", "job_id")]:
        df = getattr(refresh, f"run_{name}")(spark, sf001)
        assert df.select(key).distinct().count() == df.count()
