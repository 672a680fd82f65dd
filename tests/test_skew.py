"""Results stay exact when one employer holds a third of all filing lines.

The test builds a skewed copy of the filings: a made-up employer ("HOT EMPLOYER INC" in
HOTVILLE) added on half again as many lines as the table has, all with one address except a
single line, so the hot key survives curation with one employer row and a third of all
applications. Broadcast joins are switched off and the skew thresholds lowered, so adaptive
execution has to split the hot partition; every result must still match DuckDB."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_connect
from wagegrid.plans import filing_analytics, refresh, visa_reports, warehouse_sql
from wagegrid.plans.warehouse import Warehouse, curate_application
from wagegrid.sources.store import TableStore


@pytest.fixture(scope="module")
def skewed_source(spark, sf001):
    folder = tempfile.mkdtemp(prefix="skewed-")
    filings = spark.read.parquet(f"{sf001}/lca_filings.parquet")
    n = filings.count()
    hot = (filings.limit(n // 2)
           .withColumn("_i", F.monotonically_increasing_id())
           .withColumns({
               "employer_name": F.lit("HOT EMPLOYER INC"),
               "employer_city": F.lit("HOTVILLE"),
               "employer_address": F.when(F.col("_i") == 0, F.lit("1 UNIQUE WAY")).otherwise(F.lit("9 SAME ST")),
               "employer_postal_code": F.lit("00001"),
               "employer_state": F.lit("TX"),
               "case_number": F.concat(F.lit("HOT-"), F.col("_i").cast("string"))})
           .drop("_i"))
    filings.unionByName(hot).repartition(4).write.parquet(os.path.join(folder, "lca_filings.parquet"))
    for name in ("oes_estimates", "employer_petitions"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture()
def skew_settings(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "wagegrid.skew.rowsPerBucket": "500",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k in settings:
        spark.conf.unset(k)


def test_hot_key_holds_a_third(spark, skewed_source):
    f = spark.read.parquet(f"{skewed_source}/lca_filings.parquet")
    hot = f.where(F.col("employer_name") == "HOT EMPLOYER INC").count()
    assert hot * 3 >= f.count()


@pytest.mark.parametrize("name,run,sql", [
    ("processing_time", visa_reports.run_processing_time, warehouse_sql.PROCESSING_TIME_SQL),
    ("processing_time_detail", visa_reports.run_processing_time_detail, warehouse_sql.PROCESSING_TIME_DETAIL_SQL),
    ("ownership_demand", visa_reports.run_ownership_demand, warehouse_sql.OWNERSHIP_DEMAND_SQL),
    ("top_wages", visa_reports.run_top_wages, warehouse_sql.TOP_WAGES_SQL),
    ("top_employers_by_year", filing_analytics.run_top_employers_by_year, warehouse_sql.TOP_EMPLOYERS_BY_YEAR_SQL),
    ("worksite_state_demand", filing_analytics.run_worksite_state_demand, warehouse_sql.WORKSITE_STATE_DEMAND_SQL),
])
def test_reports_exact_under_skew(spark, skewed_source, skew_settings, name, run, sql):
    assert_same(run(spark, skewed_source), duck_connect(skewed_source), sql, min_rows=1)


def test_certified_titles_exact_under_skew(spark, skewed_source, skew_settings):
    w = Warehouse(spark, skewed_source)
    got = visa_reports.certified_job_titles(w.curated_occupation(), w.curated_employer(),
                                            w.curated_application(), threshold=1000)
    assert_same(got, duck_connect(skewed_source), warehouse_sql.certified_job_titles_sql(1000), min_rows=1)


def test_hot_key_is_spread_over_tasks(spark, skewed_source, skew_settings):
    """The hot employer's applications reach the employer join in many salt buckets."""
    from wagegrid.operators.joins import skew_join

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    w = Warehouse(spark, skewed_source)
    apps = w.application().where(F.col("employer_name") == "HOT EMPLOYER INC")
    lookup = w.curated_employer().select("employer_id", "employer_name", "employer_city")
    joined = skew_join(apps.withColumn("_task", F.spark_partition_id()), lookup,
                       ["employer_name", "employer_city"])
    per_task = joined.groupBy(F.spark_partition_id().alias("p")).count().collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(per_task) > 1
    assert max(r["count"] for r in per_task) < apps.count()


def test_refresh_counts_hot_employers_once_and_stays_exact(spark, skewed_source, skew_settings):
    store = TableStore(spark, tempfile.mkdtemp(prefix="visa-"))
    run = refresh.Refresh(spark, skewed_source, store)
    run.run()
    hot = {r["employer_name"]: r["_buckets"] for r in run.hot_employers().collect()}
    assert hot["HOT EMPLOYER INC"] > 1
    plan = curate_application(store.table("model_application"), store.table("curate_employer"), hot=run.hot_employers())
    scans = [x for x in plan._jdf.queryExecution().sparkPlan().toString().splitlines() if "FileScan" in x]
    assert sum("/model_application/" in x for x in scans) == 1  # the keys are not counted again
    con = duck_connect(skewed_source)
    assert_same(store.table("v_date_diff_by_case_status_raw"), con, warehouse_sql.PROCESSING_TIME_DETAIL_SQL, min_rows=1)
    assert_same(store.table("v_ownership_count"), con, warehouse_sql.OWNERSHIP_DEMAND_SQL, min_rows=1)


def test_identical_lines_of_one_employer_are_spread_and_exact(spark):
    """Made-up petitions: 20,000 identical lines of one employer meet four lines of the next year."""
    from wagegrid.plans.petitions import industry_changes

    same = spark.range(20_000).select(F.lit("HOT EMPLOYER INC").alias("employer"), F.lit(2017).alias("fiscal_year"),
                                      F.lit("54").alias("naics"))
    others = spark.createDataFrame(
        [("HOT EMPLOYER INC", 2018, "51"), ("HOT EMPLOYER INC", 2018, "51"), ("HOT EMPLOYER INC", 2018, "62"),
         ("HOT EMPLOYER INC", 2018, "54"), ("HOT EMPLOYER INC", 2018, None), (None, 2017, "11"), (None, 2018, "12"),
         ("SMALL LLC", 2017, "23"), ("SMALL LLC", 2018, "31")], "employer string, fiscal_year int, naics string")
    pairs = industry_changes(same.unionByName(others))
    found = {tuple(r)[:3]: r["count"] for r in pairs.groupBy("employer", "NAICS17", "NAICS18").count().collect()}
    assert found == {("HOT EMPLOYER INC", "54", "51"): 40_000, ("HOT EMPLOYER INC", "54", "62"): 20_000,
                     ("SMALL LLC", "23", "31"): 1}
    per_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) > 1 and max(per_task) < 30_000


def test_popular_code_counts_identical_wages(spark):
    """Made-up filings: a third of the lines of one code repeat one wage; means and shares count each line."""
    filings = spark.createDataFrame(
        [(2018, 60_000.0, "15-1132")] * 300 + [(2018, 90_000.0, "15-1132")] * 100 + [(2018, 50_000.0, "11-1011")],
        "disclosure_year int, prevailing_wage double, soc_code string")
    survey = spark.createDataFrame([("national", 2018, "15-1132", 70_000.0)],
                                   "file_family string, survey_year int, occ_code string, a_median double")
    got = {r["soc_code"]: tuple(r)[2:] for r in filing_analytics.wage_vs_survey(filings, survey).collect()}
    assert got == {"15-1132": (400, 67_500.0, 70_000.0, 0.75), "11-1011": (1, 50_000.0, None, None)}
