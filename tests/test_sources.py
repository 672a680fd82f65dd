"""CSV loads, layouts and catalog helpers, with small files written here."""

import os
import tempfile

from pyspark.sql import functions as F

from wagegrid.sources import catalog, layout, staging
from wagegrid.sources.csv import column_profile, read_records
from wagegrid.sources.inputs import read_input
from wagegrid.sources.store import TableStore


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "part.csv")
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_csv_records_over_several_lines(spark):
    # Made-up exports: columns in another order, texts over lines, doubled quotes, two damaged records each.
    one = _write('id,name,price,on,note\n1," a ""b""\n,c ",2,true,\n2,x,-3.5,FALSE,""\n9,x,1,true,,extra\n8,"cut off, inside\nquotes')
    two = _write('note,on,price,name,id\n,,,,007\n,true,1.,"only, one",-4\n,true,1,x,5,y,z\n,true,1,x,"6')
    good, bad = read_records(spark, [one, two])
    assert sorted(tuple(r) for r in good.collect()) == [("-4", "only, one", "1.", "true", None), ("007", None, None, None, None),
                                                        ("1", ' a "b"\n,c ', "2", "true", None), ("2", "x", "-3.5", "FALSE", None)]
    assert sorted(r["reason"][:7] for r in bad.collect()) == ["cut off"] * 2 + ["number "] * 2
    assert {tuple(r) for r in column_profile(good).collect()} == {
        ("id", "bigint", 4, 3), ("name", "string", 3, 10), ("price", "double", 3, 4), ("on", "boolean", 3, 5), ("note", "string", 0, 0)}
    wide = spark.createDataFrame([("9" * 19, "1", "x"), ("1", "1e5", "true")], "a string, b string, c string")
    assert [r["type"] for r in column_profile(wide).collect()] == ["double", "string", "string"]


def test_bucketed_tables_join_without_shuffle(spark, sf001):
    apps = spark.read.parquet(f"{sf001}/apps.parquet")
    plans = spark.read.parquet(f"{sf001}/pricing_plans.parquet")
    layout.write_bucketed(apps.withColumnRenamed("id", "app_id"), "bucketed_apps", ["app_id"], 4)
    layout.write_bucketed(plans, "bucketed_plans", ["app_id"], 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("bucketed_apps").join(spark.table("bucketed_plans"), "app_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert joined.count() == plans.join(apps.select(F.col("id").alias("app_id")), "app_id").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_register_published_tables_for_sql(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="catalog-"))
    store.publish({"numbers": spark.range(5)})
    assert catalog.register_tables(spark, store) == ["numbers"]
    assert spark.sql("SELECT sum(id) AS s FROM numbers").collect()[0]["s"] == 10


def test_nested_documents_round_trip_through_json(spark, sf001):
    from wagegrid.plans import app_store
    from wagegrid.sources.documents import read_documents, write_documents

    docs = app_store.app_documents(
        app_store._read(spark, sf001, "apps"), app_store._read(spark, sf001, "key_benefits", True),
        app_store._read(spark, sf001, "app_categories", True), app_store._read(spark, sf001, "app_reviews", True))
    path = os.path.join(tempfile.mkdtemp(prefix="docs-"), "apps")
    write_documents(docs, path)
    back = read_documents(spark, path, docs.schema)
    assert back.exceptAll(docs).isEmpty() and docs.exceptAll(back).isEmpty()


def test_schemaless_documents_filter_on_fields_some_lack(spark):
    from wagegrid.sources.documents import field, read_schemaless_documents

    # Made-up product documents with different field sets.
    path = _write(
        '{"_id": "a", "brands": "Hana\'s", "product_name": "Plum Drops", "packaging": "Plastic"}\n'
        '{"_id": "b", "brands": "Hana\'s", "last_modified_t": 1601856001}\n'
        '{"_id": "c", "product_name": null, "nutrition": {"sugar": 12.5}}\n')
    docs = read_schemaless_documents(spark, path)
    named = docs.where(field("doc", "product_name").isNotNull()).select("_id").collect()
    assert [r[0] for r in named] == ["a"]
    recent = docs.where(field("doc", "last_modified_t", "bigint") >= 1601856000).select("_id").collect()
    assert [r[0] for r in recent] == ["b"]
    sugar = docs.select(field("doc", "nutrition.sugar", "double").alias("s")).where("s IS NOT NULL").collect()
    assert sugar[0]["s"] == 12.5


def test_load_create_and_drop_tables(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="catalog-"))
    catalog.load_tables(spark, sf001, ["apps", "categories"], store)
    assert store.table("categories").count() == spark.read.parquet(f"{sf001}/categories.parquet").count()
    assert store.entry("apps")["run"] == store.entry("categories")["run"]
    created = catalog.create_tables(spark, store, {"apps": "id string", "watchlist": "app_id string, added date"})
    assert created == ["watchlist"] and store.table("watchlist").count() == 0
    assert [f.simpleString() for f in store.table("watchlist").schema.fields] == ["app_id:string", "added:date"]
    store.drop("watchlist")
    assert not store.has("watchlist") and store.has("apps")


def test_bad_lines_are_looked_for_by_the_scan(spark):
    """Made-up survey lines with a NULL or unknown value in each checked column."""
    folder = tempfile.mkdtemp(prefix="survey-")
    lines = [(2014, "national", "11-1011"), (None, "owner", "11-1011"), (2008, None, None), (2014, None, "11-1011"), (2014, "states", "11-1011"),
             (2014, "sector", None), (2014, "sector", "11-1011")]
    spark.createDataFrame(lines, "survey_year int, file_family string, occ_code string").write.parquet(f"{folder}/oes_estimates.parquet")
    valid, bad = staging.stage_wage_survey(read_input(spark, folder, "oes_estimates"))
    assert valid.count() == 2 and "reason" not in valid.columns
    assert sorted(r["reason"] for r in bad.collect()) == [
        "missing occ_code", "missing survey_year", "survey_year outside 2009-2019", "unknown file_family", "unknown file_family"]
    plan = bad._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [Or(" in plan and "LessThan(survey_year,2009)" in plan
