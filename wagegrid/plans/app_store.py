"""The app-marketplace catalogue: keyed tables loaded by upsert, review merges, document
nesting, catalogue queries, and multi-table changes that publish all-or-none.

"Table order" below is the order of lines in the raw input, carried by the scan's
``_position`` column (file, row index), never by a driver-side loop.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wagegrid.operators import changes
from wagegrid.operators.dedup import first_per_key, last_per_key
from wagegrid.operators.documents import attach, nested_lists
from wagegrid.operators.quality import orphans
from wagegrid.sources.inputs import POSITION, read_input
from wagegrid.sources.layout import cluster_by_range
from wagegrid.sources.store import TableStore
from wagegrid.session import new_run_id

LOG = logging.getLogger("wagegrid")

NAMESPACE = "app_store"

# Key of each keyed table.
TABLE_KEYS = {
    "apps": ["id"],
    "categories": ["id"],
    "pricing_plans": ["id"],
    "app_categories": ["app_id", "category_id"],
    "key_benefits": ["app_id", "title"],
    "plan_features": ["pricing_plan_id", "app_id", "feature"],
    "reviews": ["app_id", "author"],
}
LOADED_REVIEW_COLUMNS = ["app_id", "author", "rating", "posted_at"]
CHILD_TABLES = ["app_categories", "key_benefits", "pricing_plans", "plan_features"]


def _read(spark: SparkSession, source_dir: str, name: str, position: bool = False) -> DataFrame:
    return read_input(spark, source_dir, name, with_position=position)


# ------------------------------------------------------------------------- loading
def first_reviews(reviews: DataFrame) -> DataFrame:
    """One review per (app, author): the earliest line in table order."""
    return first_per_key(reviews.select(*LOADED_REVIEW_COLUMNS, POSITION), TABLE_KEYS["reviews"], POSITION)


def keyed(df: DataFrame, name: str) -> DataFrame:
    """A raw table reduced to one row per key: the last line in table order, as later lines
    overwrite earlier ones."""
    cols = [c for c in df.columns if c != POSITION]
    return last_per_key(df, TABLE_KEYS[name], POSITION).select(*cols)


def load_app_store(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """Upsert the seven marketplace tables into ``store`` by key, publish them together, and
    return the loaded reviews table. Loading the same input again yields the same tables."""
    frames = {}
    for name in ["apps", "categories", "pricing_plans", "app_categories", "key_benefits", "plan_features"]:
        frames[name] = keyed(_read(spark, source_dir, name, position=True), name)
    frames["reviews"] = first_reviews(_read(spark, source_dir, "app_reviews", position=True))
    current = store.manifest()
    merged = {}
    for name, src in frames.items():
        if name in current:
            merged[name] = changes.upsert_rows(store.table(name).select(*src.columns), src, TABLE_KEYS[name])
        else:
            merged[name] = src
    return store.snapshot(store.publish(merged)["reviews"]).select(*LOADED_REVIEW_COLUMNS)


def upsert_reviews(reviews: DataFrame) -> DataFrame:
    """Apply review lines in table order as upserts by (app, author): the last line wins."""
    return last_per_key(reviews, TABLE_KEYS["reviews"], POSITION).select(
        "app_id", "author", "rating", "posted_at", "body", "helpful_count")


def app_rating_check(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each app's listed rating and review count next to what its loaded reviews show."""
    per_app = (first_reviews(reviews).groupBy("app_id")
               .agg(F.count(F.lit(1)).alias("reviewers"), F.avg("rating").alias("mean_rating")))
    joined = apps.join(per_app, apps["id"] == per_app["app_id"], "left")
    reviewers = F.coalesce(F.col("reviewers"), F.lit(0)).cast("bigint")
    return joined.select("id", F.col("rating").alias("listed_rating"),
                         F.col("reviews_count").alias("listed_count"), reviewers.alias("reviewers"),
                         "mean_rating", (F.col("reviews_count") - reviewers).alias("count_gap"))


# ------------------------------------------------------------------------- documents
def app_documents(apps: DataFrame, key_benefits: DataFrame, app_categories: DataFrame,
                  reviews: DataFrame) -> DataFrame:
    """One document per app: its columns plus key benefits, all reviews (repeats kept) and
    category ids, each in child table order; NULL where the app has none."""
    kb = nested_lists(key_benefits, ["app_id"],
                      [F.col("title").alias("benefit title"), "description"], "key_ben")
    rv = nested_lists(reviews, ["app_id"],
                      ["author", "rating", F.col("posted_at").alias("posted_on")], "reviews")
    cat = nested_lists(app_categories, ["app_id"], ["category_id"], "category_id", as_values=True)
    doc = attach(apps, kb, ["id"], ["app_id"])
    doc = attach(doc, rv, ["id"], ["app_id"])
    return attach(doc, cat, ["id"], ["app_id"])


def category_documents(categories: DataFrame, app_categories: DataFrame) -> DataFrame:
    """One document per category with the ids of its apps in link order."""
    lists = nested_lists(app_categories, ["category_id"], ["app_id"], "app_id", as_values=True)
    return attach(categories.select("id", F.col("title").alias("cat_title")), lists, ["id"], ["category_id"])


def plan_documents(pricing_plans: DataFrame, plan_features: DataFrame) -> DataFrame:
    """One document per pricing plan with the features listed for that plan and its app."""
    lists = nested_lists(plan_features, ["pricing_plan_id", "app_id"], ["feature"], "features", as_values=True)
    plans = pricing_plans.select("id", "app_id", "title", "price")
    cond = (plans["id"] == lists["pricing_plan_id"]) & (plans["app_id"] == lists["app_id"])
    return plans.join(lists, cond, "left").select(plans["id"], plans["app_id"], "title", "price", "features")


def publish_documents(store: TableStore, collection: str, docs: DataFrame) -> DataFrame:
    """Publish the documents as the whole collection, so those of removed parents go."""
    return store.publish_one(docs, f"{collection}_documents")


# ------------------------------------------------------------------------- catalogue queries
def most_reviewed_apps(apps: DataFrame, limit: int = 10) -> DataFrame:
    return (apps.orderBy(F.col("reviews_count").desc_nulls_last(), "id").limit(limit)
            .select("id", "title", "developer", "rating", "reviews_count"))


def top_apps_in_category(categories: DataFrame, app_categories: DataFrame, apps: DataFrame,
                         title: str = "Trust and security", limit: int = 5) -> DataFrame:
    """The best-rated apps of the first category (table order) carrying ``title``."""
    first_id = (categories.where(F.col("title") == title)
                .select(F.min_by("id", POSITION)).scalar())
    linked = app_categories.where(F.col("category_id") == first_id).select(F.col("app_id").alias("id"))
    return (apps.join(linked, "id", "left_semi")
            .orderBy(F.col("rating").desc_nulls_last(), "id").limit(limit)
            .select("id", "url", "title", "developer", "rating"))


def cheapest_premium_apps(pricing_plans: DataFrame, apps: DataFrame, plan_title: str = "Premium Plan",
                          min_price: float = 12.99, limit: int = 10) -> DataFrame:
    """The apps behind the ``limit`` cheapest plans titled ``plan_title`` priced at least
    ``min_price``; an app with two such plans appears twice."""
    plans = (pricing_plans.where((F.col("title") == plan_title) & (F.col("price") >= min_price))
             .orderBy("price", "id").limit(limit).select("app_id"))
    return (plans.join(apps, plans["app_id"] == apps["id"])
            .select("id", "title", "developer", "rating", "reviews_count"))


def check_review_orphans(apps: DataFrame, reviews: DataFrame, app_categories: DataFrame,
                         key_benefits: DataFrame, pricing_plans: DataFrame,
                         plan_features: DataFrame, categories: DataFrame) -> DataFrame:
    """Child rows whose parent does not exist, per (child table, column, missing value)."""
    parts = [orphans(reviews, "app_reviews", "app_id", apps, "id"),
             orphans(app_categories, "app_categories", "app_id", apps, "id"),
             orphans(key_benefits, "key_benefits", "app_id", apps, "id"),
             orphans(pricing_plans, "pricing_plans", "app_id", apps, "id"),
             orphans(plan_features, "plan_features", "app_id", apps, "id"),
             orphans(plan_features, "plan_features", "pricing_plan_id", pricing_plans, "id"),
             orphans(app_categories, "app_categories", "category_id", categories, "id")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------------- table changes
def halve_plan_prices(pricing_plans: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Halve every positive price in one bulk update (0 and NULL stay)."""
    return changes.update_where(pricing_plans, F.col("price") > 0, {"price": F.col("price") / 2},
                                observation)


def review_changes(loaded: DataFrame, raw_reviews: DataFrame, authors=None, new_rows=None,
                   app_id: str | None = None) -> tuple[DataFrame, str]:
    """Delete the reviews of ``authors``, upsert ``new_rows``; returns the changed table and
    the app whose reviews the caller lists.

    Defaults: the two authors with the most review lines, the app with the most review
    lines, and one 5-star review dated '2019-9-30' by each of those authors for that app."""
    spark = loaded.sparkSession
    if authors is None:
        top = (raw_reviews.groupBy("author").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), "author").limit(2).collect())
        authors = [r["author"] for r in top]
    if app_id is None:
        most = raw_reviews.groupBy("app_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "app_id").first()
        app_id = most["app_id"] if most else None
    if new_rows is None:
        new_rows = spark.createDataFrame([(app_id, a, 5, "2019-9-30") for a in authors],
                                         "app_id string, author string, rating bigint, posted_at string")
    kept = changes.delete_where(loaded, F.col("author").isin(*authors))
    return changes.upsert_rows(kept, new_rows, TABLE_KEYS["reviews"]), app_id


@dataclass
class NewApp:
    """The rows ``insert_app_with_children`` adds; all name the same new app id."""
    app: dict
    category_id: str
    benefit: dict
    plan: dict
    feature: str


def default_new_app(categories: DataFrame) -> NewApp:
    """A sample app linked to the first category (by id)."""
    cat = categories.select(F.min("id")).scalar()
    app_id = "00000000-0000-4000-8000-00000000a001"
    return NewApp(
        app={"id": app_id, "url": "https://apps.example.com/ledger-sync", "title": "Ledger Sync",
             "developer": "Example Tools", "developer_link": "https://apps.example.com/developer",
             "icon": "https://apps.example.com/ledger-sync.png", "rating": 0.0, "reviews_count": 0},
        category_id=cat,
        benefit={"title": "Syncs nightly", "description": "Keeps ledgers in step"},
        plan={"id": "00000000-0000-4000-8000-00000000b001", "title": "Basic", "price": 9.99},
        feature="Nightly sync")


def insert_app_with_children(tables: dict[str, DataFrame], categories: DataFrame,
                             new: NewApp) -> tuple[dict[str, DataFrame], bool]:
    """Add one app with its category link, benefit, plan and plan feature, or nothing:
    applies only if the app id and plan id are absent and the category exists."""
    spark = categories.sparkSession
    app_id, plan_id = new.app["id"], new.plan["id"]
    app_absent = tables["apps"].where(F.col("id") == app_id).isEmpty()
    plan_absent = tables["pricing_plans"].where(F.col("id") == plan_id).isEmpty()
    category_exists = not categories.where(F.col("id") == new.category_id).isEmpty()
    if not (app_absent and plan_absent and category_exists):
        return dict(tables), False

    def row(name: str, values: dict) -> DataFrame:
        schema = tables[name].schema
        return spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema)

    out = dict(tables)
    out["apps"] = changes.insert_rows(tables["apps"], row("apps", new.app))
    out["app_categories"] = changes.insert_rows(
        tables["app_categories"], row("app_categories", {"app_id": app_id, "category_id": new.category_id}))
    out["key_benefits"] = changes.insert_rows(
        tables["key_benefits"], row("key_benefits", {"app_id": app_id, **new.benefit}))
    out["pricing_plans"] = changes.insert_rows(
        tables["pricing_plans"], row("pricing_plans", {"app_id": app_id, **new.plan}))
    out["plan_features"] = changes.insert_rows(
        tables["plan_features"], row("plan_features", {"pricing_plan_id": plan_id, "app_id": app_id,
                                                       "feature": new.feature}))
    return out, True


def delete_app_cascade(tables: dict[str, DataFrame], app_id: str) -> dict[str, DataFrame]:
    """Remove the app and every row of the four child tables that names it."""
    out = {"apps": changes.delete_where(tables["apps"], F.col("id") == app_id)}
    for name in CHILD_TABLES:
        out[name] = changes.delete_where(tables[name], F.col("app_id") == app_id)
    return out


def change_report(before: dict, after: dict, names, column: str) -> DataFrame:
    """Per table: rows changed (|after - before|) and rows after; one job for all counts."""
    parts = []
    for name in names:
        both = (before[name].select(F.lit(1).alias("b"), F.lit(0).alias("a"))
                .unionByName(after[name].select(F.lit(0).alias("b"), F.lit(1).alias("a"))))
        counts = both.agg(F.coalesce(F.sum("b"), F.lit(0)).alias("b"),
                          F.coalesce(F.sum("a"), F.lit(0)).alias("a"))
        parts.append(counts.select(F.lit(name).alias("table_name"),
                                   F.abs(F.col("a") - F.col("b")).cast("bigint").alias(column),
                                   F.col("a").cast("bigint").alias("rows_after")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------------- runners
def _store(spark: SparkSession, source_dir: str) -> TableStore:
    return TableStore.for_source(spark, NAMESPACE, source_dir)


def run_load_app_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_app_store(spark, source_dir, _store(spark, source_dir))


def run_upsert_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    merged = upsert_reviews(_read(spark, source_dir, "app_reviews", position=True))
    return _store(spark, source_dir).publish_one(merged, "merged_reviews")


def run_app_rating_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return app_rating_check(_read(spark, source_dir, "apps"), _read(spark, source_dir, "app_reviews", True))


def run_build_app_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = app_documents(_read(spark, source_dir, "apps"), _read(spark, source_dir, "key_benefits", True),
                         _read(spark, source_dir, "app_categories", True),
                         _read(spark, source_dir, "app_reviews", True))
    return publish_documents(_store(spark, source_dir), "apps", docs)


def run_build_category_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = category_documents(_read(spark, source_dir, "categories"),
                              _read(spark, source_dir, "app_categories", True))
    return publish_documents(_store(spark, source_dir), "categories", docs)


def run_build_plan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = plan_documents(_read(spark, source_dir, "pricing_plans"),
                          _read(spark, source_dir, "plan_features", True))
    return publish_documents(_store(spark, source_dir), "pricing_plans", docs)


def run_most_reviewed_apps(spark: SparkSession, source_dir: str) -> DataFrame:
    return most_reviewed_apps(_read(spark, source_dir, "apps"))


def run_top_apps_in_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_apps_in_category(_read(spark, source_dir, "categories", True),
                                _read(spark, source_dir, "app_categories"), _read(spark, source_dir, "apps"))


def run_cheapest_premium_apps(spark: SparkSession, source_dir: str) -> DataFrame:
    return cheapest_premium_apps(_read(spark, source_dir, "pricing_plans"), _read(spark, source_dir, "apps"))


def run_check_review_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    def r(name: str) -> DataFrame:
        return _read(spark, source_dir, name)

    return check_review_orphans(r("apps"), r("app_reviews"), r("app_categories"), r("key_benefits"),
                                r("pricing_plans"), r("plan_features"), r("categories"))


def run_halve_plan_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    obs = Observation("halved_prices")
    store = _store(spark, source_dir)
    updated = halve_plan_prices(_read(spark, source_dir, "pricing_plans"), obs)
    run_id = new_run_id()
    entry = store.write_snapshot(updated, "pricing_plans_halved", run_id)
    entry["affected_rows"] = int(obs.get["rows"])
    store.commit({"pricing_plans_halved": entry})
    LOG.info("halve_plan_prices: %d rows changed", entry["affected_rows"])
    return store.snapshot(entry)


def run_review_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, source_dir)
    loaded = first_reviews(_read(spark, source_dir, "app_reviews", True))
    changed, app_id = review_changes(loaded, _read(spark, source_dir, "app_reviews"))
    # Laid out for lookups by app, so listing one app's reviews reads few row groups.
    return store.publish_one(cluster_by_range(changed, "app_id", "author"), "changed_reviews").where(F.col("app_id") == app_id)


def _base_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {n: _read(spark, source_dir, n) for n in ["apps", *CHILD_TABLES]}


def run_insert_app_with_children(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, source_dir)
    base = _base_tables(spark, source_dir)
    categories = _read(spark, source_dir, "categories")
    after, applied = insert_app_with_children(base, categories, default_new_app(categories))
    names = ["apps", "app_categories", "key_benefits", "pricing_plans", "plan_features"]
    if applied:
        entries = store.publish({f"inserted_{n}": after[n] for n in names})
        after = {n: store.snapshot(entries[f"inserted_{n}"]) for n in names}
    return change_report(base, after, names, "rows_inserted")


def run_delete_app_cascade(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, source_dir)
    base = _base_tables(spark, source_dir)
    app_id = base["apps"].select(F.min("id")).scalar()
    after = delete_app_cascade(base, app_id)
    names = ["apps", *CHILD_TABLES]
    entries = store.publish({f"cascaded_{n}": after[n] for n in names})
    after = {n: store.snapshot(entries[f"cascaded_{n}"]) for n in names}
    return change_report(base, after, names, "rows_deleted")


# ------------------------------------------------------------------------- reference SQL
# Table order in DuckDB: the row number of an unordered scan, which keeps insertion order.
LOAD_APP_STORE_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS pos FROM app_reviews)
SELECT app_id, author, rating, posted_at FROM r
QUALIFY row_number() OVER (PARTITION BY app_id, author ORDER BY pos) = 1"""

UPSERT_REVIEWS_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS pos FROM app_reviews)
SELECT app_id, author, rating, posted_at, body, helpful_count FROM r
QUALIFY row_number() OVER (PARTITION BY app_id, author ORDER BY pos DESC) = 1"""

APP_RATING_CHECK_SQL = """
WITH n AS (SELECT *, row_number() OVER () AS pos FROM app_reviews),
     r AS (SELECT app_id, author, arg_min(rating, pos) AS rating FROM n GROUP BY app_id, author),
     p AS (SELECT app_id, count(*) AS reviewers, avg(rating) AS mean_rating FROM r GROUP BY app_id)
SELECT a.id, a.rating AS listed_rating, a.reviews_count AS listed_count,
       CAST(coalesce(p.reviewers, 0) AS BIGINT) AS reviewers, p.mean_rating,
       CAST(a.reviews_count - coalesce(p.reviewers, 0) AS BIGINT) AS count_gap
FROM apps a LEFT JOIN p ON p.app_id = a.id"""

MOST_REVIEWED_APPS_SQL = """
SELECT id, title, developer, rating, reviews_count FROM apps
ORDER BY reviews_count DESC NULLS LAST, id LIMIT 10"""

TOP_APPS_IN_CATEGORY_SQL = """
SELECT id, url, title, developer, rating FROM apps
WHERE id IN (SELECT app_id FROM app_categories WHERE category_id =
             (SELECT arg_min(id, pos) FROM (SELECT *, row_number() OVER () AS pos FROM categories)
              WHERE title = 'Trust and security'))
ORDER BY rating DESC NULLS LAST, id LIMIT 5"""

CHEAPEST_PREMIUM_APPS_SQL = """
SELECT a.id, a.title, a.developer, a.rating, a.reviews_count
FROM (SELECT app_id FROM pricing_plans WHERE title = 'Premium Plan' AND price >= 12.99
      ORDER BY price, id LIMIT 10) p
JOIN apps a ON a.id = p.app_id"""

CHECK_REVIEW_ORPHANS_SQL = """
SELECT 'app_reviews' AS child_table, 'app_id' AS "column", app_id AS missing_value, count(*) AS orphan_rows
  FROM app_reviews WHERE app_id IS NOT NULL AND app_id NOT IN (SELECT id FROM apps WHERE id IS NOT NULL) GROUP BY app_id
UNION ALL SELECT 'app_categories', 'app_id', app_id, count(*)
  FROM app_categories WHERE app_id IS NOT NULL AND app_id NOT IN (SELECT id FROM apps WHERE id IS NOT NULL) GROUP BY app_id
UNION ALL SELECT 'key_benefits', 'app_id', app_id, count(*)
  FROM key_benefits WHERE app_id IS NOT NULL AND app_id NOT IN (SELECT id FROM apps WHERE id IS NOT NULL) GROUP BY app_id
UNION ALL SELECT 'pricing_plans', 'app_id', app_id, count(*)
  FROM pricing_plans WHERE app_id IS NOT NULL AND app_id NOT IN (SELECT id FROM apps WHERE id IS NOT NULL) GROUP BY app_id
UNION ALL SELECT 'plan_features', 'app_id', app_id, count(*)
  FROM plan_features WHERE app_id IS NOT NULL AND app_id NOT IN (SELECT id FROM apps WHERE id IS NOT NULL) GROUP BY app_id
UNION ALL SELECT 'plan_features', 'pricing_plan_id', pricing_plan_id, count(*)
  FROM plan_features WHERE pricing_plan_id IS NOT NULL
   AND pricing_plan_id NOT IN (SELECT id FROM pricing_plans WHERE id IS NOT NULL) GROUP BY pricing_plan_id
UNION ALL SELECT 'app_categories', 'category_id', category_id, count(*)
  FROM app_categories WHERE category_id IS NOT NULL
   AND category_id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL) GROUP BY category_id"""

HALVE_PLAN_PRICES_SQL = """
SELECT id, app_id, title, CASE WHEN price > 0 THEN price / 2 ELSE price END AS price FROM pricing_plans"""
