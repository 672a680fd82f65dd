"""Reports by employer cluster, occupation and case, and over shared reviewers and stored documents, against
reference SQL; busy reviewers and reuse of the stored clusters."""

import pytest

from compare import assert_same, duck_connect
from conftest import data_dir
from wagegrid.plans import case_histories, employer_reports, film_stock, lodging_similar, market, occupations, sector_demand
from wagegrid.sources.store import TableStore

CASES = {
    "recover_occupation_codes": occupations, "requested_occupation_pay": occupations, "case_histories": case_histories,
    "similar_listings": lodging_similar, "category_market_report": market, "employer_cluster_reports": employer_reports,
    "film_stock_use": film_stock, "sector_visa_demand": sector_demand, "approvals_per_filing": employer_reports, "occupation_sponsors": employer_reports,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    source, con = data_dir(folder), duck_connect(data_dir(folder))
    got = getattr(CASES[name], f"run_{name}")(spark, source)
    if CASES[name] is employer_reports:
        clusters = employer_reports.stored_clusters(spark, source).toArrow()
        con.register("employer_clusters", clusters)
    assert_same(got, con, getattr(CASES[name], f"{name.upper()}_SQL"), min_rows=1)


def test_clusters_are_computed_once(spark, sf001):
    store = TableStore.for_source(spark, employer_reports.NAMESPACE, sf001)
    employer_reports.stored_clusters(spark, sf001)
    before = store.versions()
    employer_reports.stored_clusters(spark, sf001)
    assert store.versions() == before


@pytest.mark.parametrize("busy", [1, 3, 40, 1000])
def test_similar_listings_with_busy_reviewers(spark, busy):
    """Two reviewers know a third of all listings, others a few; some listings have the same reviewers."""
    listings = spark.range(150).withColumnRenamed("id", "listing_id")
    rows = [(i, r, 1) for i in range(0, 150, 3) for r in (1, 2)[: 1 + i % 2]]
    rows += [(i, 10 + (i * 7 + k * k) % 40, 1) for i in range(150) for k in range(i % 5)] + [(999, 1, 1), (3, 1, 1), (4, None, 1)]
    reviews = spark.createDataFrame(rows, "listing_id long, reviewer_id long, review_id long")
    con = duck_connect("")
    con.register("listings", listings.toArrow())
    con.register("m", reviews.where("reviewer_id is not null").toArrow())
    con.execute("CREATE VIEW listing_reviews AS SELECT * FROM m")
    sql = lodging_similar.SIMILAR_LISTINGS_SQL.replace("WITH m AS", "WITH own AS").replace("FROM m ", "FROM own ").replace("JOIN m ", "JOIN own ")
    assert_same(lodging_similar.similar_listings(listings, reviews, busy=busy), con, sql, min_rows=200)
