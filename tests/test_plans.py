"""Jobs without a single fixed result: checked against brute-force computations, exact
round trips and invariants."""

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from wagegrid.functions import clean_soc_code
from wagegrid.plans import app_store, denial_risk, employer_identity, filing_analytics, samples, warehouse_checks
from wagegrid.plans.warehouse import EMPLOYER_COLUMNS, OCCUPATION_COLUMNS, Warehouse
from wagegrid.streaming import filings as filing_streams


def test_approx_distinct_employers_within_five_percent(spark, sf001):
    got = {r[0]: r[1] for r in filing_analytics.run_approx_distinct_employers(spark, sf001).collect()}
    exact = dict(duckdb.sql(f"select disclosure_year, count(distinct employer_name) from "
                            f"'{sf001}/lca_filings.parquet' group by 1").fetchall())
    assert got.keys() == exact.keys()
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


def test_approx_wage_quantiles_within_rank_error(spark, sf001):
    import numpy as np

    got = filing_analytics.run_approx_wage_quantiles(spark, sf001).toPandas().set_index("soc_code")
    raw = spark.read.parquet(f"{sf001}/lca_filings.parquet")
    lines = (raw.where("prevailing_wage > 5000").select(F.col("prevailing_wage").alias("wage"), clean_soc_code("soc_code").alias("soc_code"))
             .where("soc_code is not null").toPandas())
    for code, grp in lines.groupby("soc_code"):
        v = np.sort(grp["wage"].to_numpy())
        n = len(v)
        assert got.loc[code, "lines"] == n
        for q, col in [(0.5, "approx_median"), (0.9, "approx_p90")]:
            lo = v[max(0, int(np.ceil((q - 0.01) * n)) - 1)]
            hi = v[min(n - 1, int(np.ceil((q + 0.01) * n)) - 1)]
            assert lo <= got.loc[code, col] <= hi, (code, q)


def test_samples_are_singletons_of_their_input(spark, sf001):
    emp = Warehouse(spark, sf001).employer()
    sample = samples.run_sample_employers(spark, sf001)
    assert sample.count() == 100 and sample.distinct().count() == 100
    singles = emp.groupBy(*EMPLOYER_COLUMNS).count().where("count = 1").drop("count")
    assert sample.select(*EMPLOYER_COLUMNS).exceptAll(singles).isEmpty()
    occ = samples.run_sample_occupation(spark, sf001)
    assert occ.count() == 50 and occ.columns == OCCUPATION_COLUMNS
    repaired = samples.run_repair_codes(spark, sf001)
    assert repaired.count() == 200


def test_streams_survive_restarts(spark, odd):
    first = filing_streams.run_stream_distinct_filings(spark, odd).count()
    again = filing_streams.run_stream_distinct_filings(spark, odd).count()
    exact = duckdb.sql(f"select count(*) from (select distinct * from '{odd}/lca_filings.parquet')").fetchall()[0][0]
    assert first == again == exact
    ingest = filing_streams.run_filings_stream_ingest(spark, odd).count()
    assert filing_streams.run_filings_stream_ingest(spark, odd).count() == ingest


def test_denial_scores_deterministic_and_bounded(spark, sf001):
    filings = spark.read.parquet(f"{sf001}/lca_filings.parquet")
    a, auc = denial_risk.denial_risk_scores(filings)
    b, _ = denial_risk.denial_risk_scores(filings)
    assert 0.0 <= auc <= 1.0
    assert a.where((F.col("score") < 0) | (F.col("score") > 1)).isEmpty()
    assert a.exceptAll(b).isEmpty()
    n_cases = filings.where("disclosure_year = 2018 and case_status in ('CERTIFIED', 'DENIED')") \
        .select("case_number").distinct().count()
    assert a.count() == n_cases


def test_identity_clusters_link_shared_tax_ids(spark):
    # Made-up employers: two spellings share a tax id and ZIP, a third shares an address.
    fil = spark.createDataFrame(
        [("Acme Corp ", "1 MAIN ST", "10001"), ("ACME  CORPORATION", "1 MAIN ST", "10001"),
         ("Other LLC", None, "10001")],
        "employer_name string, employer_address string, employer_postal_code string")
    pet = spark.createDataFrame(
        [("ACME CORP", "1234", "10001"), ("Acme Holdings", "1234", "10001"), ("Solo", None, "1")],
        "employer string, tax_id string, zip_code string")
    got = {r[0]: (r[1], r[2]) for r in employer_identity.employer_identity_clusters(fil, pet).collect()}
    assert got == {"ACME CORP": ("ACME CORP", 3), "ACME CORPORATION": ("ACME CORP", 3),
                   "ACME HOLDINGS": ("ACME CORP", 3), "OTHER LLC": ("OTHER LLC", 1), "SOLO": ("SOLO", 1)}


def test_identity_reads_each_table_once(spark, sf001):
    filings, petitions = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("lca_filings", "employer_petitions"))
    plan = employer_identity.name_memberships(filings, petitions)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 2


def test_app_documents_round_trip(spark, sf001):
    """Exploding the nested reviews restores every matched review line, in order."""
    docs = app_store.run_build_app_documents(spark, sf001)
    exploded = docs.select("id", F.posexplode("reviews").alias("i", "r")).select(
        F.col("id").alias("app_id"), "r.author", "r.rating", F.col("r.posted_on").alias("posted_at"))
    raw = spark.read.parquet(f"{sf001}/app_reviews.parquet")
    apps = spark.read.parquet(f"{sf001}/apps.parquet").select(F.col("id").alias("app_id"))
    matched = raw.join(apps, "app_id", "left_semi").select("app_id", "author", "rating", "posted_at")
    assert exploded.exceptAll(matched).isEmpty() and matched.exceptAll(exploded).isEmpty()
    assert docs.count() == apps.count()


def test_app_store_load_is_idempotent(spark, sf001):
    a = app_store.run_load_app_store(spark, sf001)
    b = app_store.run_load_app_store(spark, sf001)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


PLAN_QUERIES = ["processing_time", "certified_job_titles", "avg_employment", "below_market_jobs",
                "wage_vs_survey", "worksite_state_demand", "busy_cities", "graph_build"]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plans_have_no_python_or_cartesian_nodes(spark, name):
    from wagegrid.plans import filing_analytics as fa, lodging, petitions, visa_reports as vr

    runners = {"processing_time": vr.run_processing_time, "certified_job_titles": vr.run_certified_job_titles,
               "avg_employment": vr.run_avg_employment, "below_market_jobs": vr.run_below_market_jobs,
               "wage_vs_survey": fa.run_wage_vs_survey, "worksite_state_demand": fa.run_worksite_state_demand,
               "busy_cities": petitions.run_busy_cities,
               "graph_build": lambda s, d: lodging.graph_edges(lodging._graph(s, d))}
    plan = runners[name](spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def _union_find_clusters(filings, petitions):
    import re

    def key(s):
        return re.sub(r"\s+", " ", s.upper()).strip(" ")

    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = {}
    for r in filings:
        if r["employer_name"] is None:
            continue
        k = key(r["employer_name"])
        parent.setdefault(k, k)
        if r["employer_address"] is not None and r["employer_postal_code"] is not None:
            groups.setdefault(("a", r["employer_address"], r["employer_postal_code"]), []).append(k)
    for r in petitions:
        if r["employer"] is None:
            continue
        k = key(r["employer"])
        parent.setdefault(k, k)
        if r["tax_id"] is not None and r["zip_code"] is not None:
            groups.setdefault(("t", r["tax_id"], r["zip_code"]), []).append(k)
    for members in groups.values():
        for m in members[1:]:
            union(members[0], m)
    comps = {}
    for k in parent:
        comps.setdefault(find(k), []).append(k)
    return {k: (min(v), len(v)) for v in comps.values() for k in v}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, folder):
    source = data_dir(folder)
    filings = spark.read.parquet(f"{source}/lca_filings.parquet").select(
        "employer_name", "employer_address", "employer_postal_code").collect()
    petitions = spark.read.parquet(f"{source}/employer_petitions.parquet").select(
        "employer", "tax_id", "zip_code").collect()
    got = {r[0]: (r[1], r[2]) for r in employer_identity.run_employer_identity_clusters(spark, source).collect()}
    assert got == _union_find_clusters(filings, petitions)


def test_category_and_plan_documents_round_trip(spark, sf001):
    cats = app_store.run_build_category_documents(spark, sf001)
    links = spark.read.parquet(f"{sf001}/app_categories.parquet")
    known = links.join(spark.read.parquet(f"{sf001}/categories.parquet").select(F.col("id").alias("category_id")),
                       "category_id", "left_semi")
    exploded = cats.select(F.col("id").alias("category_id"), F.explode("app_id").alias("app_id"))
    assert exploded.exceptAll(known.select("category_id", "app_id")).isEmpty()
    assert known.select("category_id", "app_id").exceptAll(exploded).isEmpty()
    plans = app_store.run_build_plan_documents(spark, sf001)
    features = spark.read.parquet(f"{sf001}/plan_features.parquet")
    matched = features.join(plans.select(F.col("id").alias("pricing_plan_id"), "app_id"),
                            ["pricing_plan_id", "app_id"], "left_semi").select("pricing_plan_id", "app_id", "feature")
    back = plans.select(F.col("id").alias("pricing_plan_id"), "app_id", F.explode("features").alias("feature"))
    assert back.exceptAll(matched).isEmpty() and matched.exceptAll(back).isEmpty()
    assert plans.count() == spark.read.parquet(f"{sf001}/pricing_plans.parquet").count()


def test_review_changes_match_a_direct_computation(spark, odd):
    import pandas as pd

    raw = spark.read.parquet(f"{odd}/app_reviews.parquet").toPandas()
    raw["pos"] = range(len(raw))
    loaded = raw.sort_values("pos").drop_duplicates(["app_id", "author"], keep="first")
    lines_by_author = raw.groupby("author").size().reset_index(name="n").sort_values(["n", "author"],
                                                                                   ascending=[False, True])
    authors = list(lines_by_author["author"][:2])
    lines_by_app = raw.groupby("app_id").size().reset_index(name="n").sort_values(["n", "app_id"],
                                                                                ascending=[False, True])
    app = lines_by_app["app_id"].iloc[0]
    kept = loaded[~loaded["author"].isin(authors)][["app_id", "author", "rating", "posted_at"]]
    new = pd.DataFrame({"app_id": [app] * len(authors), "author": authors, "rating": [5] * len(authors),
                        "posted_at": ["2019-9-30"] * len(authors)})
    want = pd.concat([kept, new])
    want = sorted(tuple(r) for r in want[want["app_id"] == app].itertuples(index=False))
    got = sorted(tuple(r) for r in app_store.run_review_changes(spark, odd).collect())
    assert [(a, b, int(c), d) for a, b, c, d in got] == [(a, b, int(c), d) for a, b, c, d in want]


def test_insert_and_cascade_counts(spark, sf001):
    tables = ["apps", "app_categories", "key_benefits", "pricing_plans", "plan_features"]
    before = {t: spark.read.parquet(f"{sf001}/{t}.parquet").count() for t in tables}
    inserted = {r["table_name"]: (r["rows_inserted"], r["rows_after"])
                for r in app_store.run_insert_app_with_children(spark, sf001).collect()}
    assert inserted == {t: (1, before[t] + 1) for t in tables}
    app_id = spark.read.parquet(f"{sf001}/apps.parquet").agg(F.min("id")).collect()[0][0]
    removed = {r["table_name"]: (r["rows_deleted"], r["rows_after"])
               for r in app_store.run_delete_app_cascade(spark, sf001).collect()}
    for t in tables:
        col = "id" if t == "apps" else "app_id"
        n = spark.read.parquet(f"{sf001}/{t}.parquet").where(F.col(col) == app_id).count()
        assert removed[t] == (n, before[t] - n)


def test_table_inventory_counts(spark, odd):
    got = {r["table_name"]: (r["row_count"], r["column_count"])
           for r in warehouse_checks.run_table_inventory(spark, odd).collect()}
    for name, (rows, cols) in got.items():
        df = spark.read.parquet(f"{odd}/{name}.parquet")
        assert (rows, cols) == (df.count(), len(df.columns))
    assert len(got) == 12


def test_halved_prices_report_rows_changed(spark, odd):
    from wagegrid.sources.store import TableStore

    out = app_store.run_halve_plan_prices(spark, odd)
    raw = spark.read.parquet(f"{odd}/pricing_plans.parquet")
    entry = TableStore.for_source(spark, app_store.NAMESPACE, odd).entry("pricing_plans_halved")
    assert entry["affected_rows"] == raw.where(F.col("price") > 0).count()
    assert out.count() == raw.count()


def test_medians_do_not_depend_on_shuffle_reuse(spark):
    """Wages of one hot and several small groups, each median with and without reuse of shuffles."""
    from wagegrid.plans.filing_analytics import lower_median

    rows = spark.range(5000).select((F.col("id") % 7 * (F.col("id") % 3 != 0).cast("int")).alias("g"),
                                    (F.hash("id") % 1000).cast("double").alias("v"))
    groups = {}
    for r in rows.collect():
        groups.setdefault(r["g"], []).append(r["v"])
    want = {g: sorted(v)[(len(v) - 1) // 2] for g, v in groups.items()}
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            assert {r["g"]: r["m"] for r in lower_median(rows, ["g"], "v", "m").collect()} == want
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")


def test_white_space_around_names_does_not_split_an_employer(spark):
    from wagegrid.plans.employer_identity import name_key
    from wagegrid.plans.filing_analytics import title_key

    df = spark.createDataFrame([("\tAcme  Inc",), ("Acme Inc \n",), (" ACME\tinc",)], "n string")
    assert [tuple(r) for r in df.select(name_key("n"), title_key("n")).distinct().collect()] == [("ACME INC", "ACME INC")]


def test_review_changes_of_an_empty_table(spark):
    from wagegrid.plans.app_store import LOADED_REVIEW_COLUMNS, review_changes

    reviews = spark.createDataFrame([], "app_id string, author string, rating bigint, posted_at string")
    changed, app_id = review_changes(reviews.select(*LOADED_REVIEW_COLUMNS), reviews)
    assert app_id is None and changed.count() == 0
