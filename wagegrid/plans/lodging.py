"""The lodging property graph built from the listing and listing-review tables, and the
queries over it.

Labels: Listing, Host, Neighborhood, Amenity, Review, User. Edge types: HOSTS (host ->
listing), IN_NEIGHBORHOOD (listing -> neighborhood), HAS (listing -> amenity), WROTE
(user -> review), REVIEWS (review -> listing). Reviews of unknown listings make no node.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.operators import graph as G
from wagegrid.operators.joins import skew_join
from wagegrid.sources.inputs import read_input
from wagegrid.sources.store import TableStore

NAMESPACE = "lodging_graph"
EDGE_TYPES = ["HOSTS", "IN_NEIGHBORHOOD", "HAS", "WROTE", "REVIEWS"]
NODE_KEYS = {"Listing": "listing_id", "Host": "host_id", "User": "user_id", "Review": "review_id",
             "Amenity": "name", "Neighborhood": "neighborhood_id"}
# Which endpoint of each edge type is a Listing.
LISTING_ENDPOINTS = {"HOSTS": ("dst",), "IN_NEIGHBORHOOD": ("src",), "HAS": ("src",), "REVIEWS": ("dst",)}


@dataclass
class LodgingGraph:
    nodes: dict[str, DataFrame]
    edges: dict[str, DataFrame]


def build_graph(listings: DataFrame, reviews: DataFrame) -> LodgingGraph:
    """Node tables with their properties and edge tables (src, dst) per type."""
    listing = listings.select("listing_id", "name", "property_type", "price", "bedrooms",
                              "availability_365", "host_id", "neighborhood_id", "neighborhood_name",
                              "host_location")
    host = (listings.where(F.col("host_id").isNotNull()).groupBy("host_id")
            .agg(F.min("host_location").alias("location")))
    hood = (listings.where(F.col("neighborhood_id").isNotNull()).groupBy("neighborhood_id")
            .agg(F.min("neighborhood_name").alias("name")))
    has = (listings.select(F.col("listing_id").alias("src"), F.explode("amenities").alias("dst"))
           .where(F.col("dst").isNotNull()).distinct())
    amenity = has.select(F.col("dst").alias("name")).distinct()
    review = reviews.join(listings.select("listing_id"), "listing_id", "left_semi")
    user = (review.groupBy(F.col("reviewer_id").alias("user_id"))
            .agg(F.min("reviewer_name").alias("name")))
    nodes = {
        "Listing": listing.drop("host_id", "neighborhood_id", "neighborhood_name", "host_location"),
        "Host": host, "Neighborhood": hood, "Amenity": amenity,
        "Review": review.select("review_id", "listing_id", "reviewer_id", "reviewer_name", "date"),
        "User": user,
    }
    edges = {
        "HOSTS": listing.where(F.col("host_id").isNotNull())
                        .select(F.col("host_id").alias("src"), F.col("listing_id").alias("dst")),
        "IN_NEIGHBORHOOD": listing.where(F.col("neighborhood_id").isNotNull())
                                  .select(F.col("listing_id").alias("src"), F.col("neighborhood_id").alias("dst")),
        "HAS": has,
        "WROTE": review.select(F.col("reviewer_id").alias("src"), F.col("review_id").alias("dst")),
        "REVIEWS": review.select(F.col("review_id").alias("src"), F.col("listing_id").alias("dst")),
    }
    return LodgingGraph(nodes, edges)


def publish_graph(store: TableStore, g: LodgingGraph) -> None:
    """Write one table per label and per edge type, replacing the earlier graph at once."""
    frames = {f"node_{k}": v for k, v in g.nodes.items()}
    frames.update({f"edge_{k}": v for k, v in g.edges.items()})
    store.publish(frames)


def graph_edges(g: LodgingGraph) -> DataFrame:
    return G.edge_list({rel: g.edges[rel] for rel in EDGE_TYPES})


def graph_node_counts(g: LodgingGraph) -> DataFrame:
    return G.node_counts(g.nodes, NODE_KEYS)


def graph_check_unique(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    listing_props = [c for c in listings.columns if c != "listing_id"]
    parts = [G.property_variants(listings, "Host", "host_id", ["host_location"]),
             G.property_variants(listings, "Neighborhood", "neighborhood_id", ["neighborhood_name"]),
             G.property_variants(reviews, "User", "reviewer_id", ["reviewer_name"]),
             G.property_variants(listings, "Listing", "listing_id", listing_props)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def graph_detach_delete(g: LodgingGraph, remove: str | DataFrame = "unavailable") -> tuple[LodgingGraph, DataFrame]:
    """Remove Listing nodes (default: availability_365 = 0; 'all' removes every node) and
    every edge touching them. Returns the reduced graph and edge counts per type."""
    if isinstance(remove, str) and remove == "all":
        after = {rel: e.limit(0) for rel, e in g.edges.items()}
        nodes = {label: n.limit(0) for label, n in g.nodes.items()}
    else:
        removed = (g.nodes["Listing"].where(F.col("availability_365") == 0)
                   if isinstance(remove, str) else remove)
        gone = removed.select(F.col("listing_id").alias("id"))
        after = G.detach_delete(g.edges, gone, LISTING_ENDPOINTS)
        nodes = dict(g.nodes)
        nodes["Listing"] = g.nodes["Listing"].join(gone, F.col("listing_id") == F.col("id"), "left_anti")
    parts = []
    for rel in EDGE_TYPES:
        before = g.edges[rel].distinct().select(F.lit(1).alias("b"), F.lit(0).alias("a"))
        kept = after[rel].distinct().select(F.lit(0).alias("b"), F.lit(1).alias("a"))
        parts.append(before.unionByName(kept).agg(
            F.lit(rel).alias("rel"),
            F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("edges_before"),
            F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("edges_after")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return LodgingGraph(nodes, after), report


def hosts_in_location(listings: DataFrame, location: str = "Austin, Texas, United States") -> DataFrame:
    return (listings.where((F.col("host_location") == location) & F.col("host_id").isNotNull())
            .agg(F.count_distinct("host_id").cast("bigint").alias("hosts")))


def _listing_columns(df: DataFrame) -> DataFrame:
    return df.select("name", "property_type", "price", "availability_365")


def host_listings(g: LodgingGraph, host_id=None, limit: int = 10) -> DataFrame:
    """One host's listings (default: the host with most listings, ties to smallest id)."""
    hosts = g.edges["HOSTS"]
    if host_id is None:
        host_id = (hosts.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
                   .orderBy(F.col("n").desc(), "src").limit(1).select("src").scalar())
    listed = hosts.where(F.col("src") == host_id).select(F.col("dst").alias("listing_id")).distinct()
    rows = g.nodes["Listing"].join(listed, "listing_id")
    return _listing_columns(rows.orderBy(F.col("price").asc_nulls_last(), "listing_id").limit(limit))


def listing_reviewers(g: LodgingGraph, listing_id=None, limit: int = 10) -> DataFrame:
    """Paths User -WROTE-> Review -REVIEWS-> listing (default: the most reviewed listing)."""
    reviews_edge = g.edges["REVIEWS"]
    if listing_id is None:
        listing_id = (reviews_edge.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
                      .orderBy(F.col("n").desc(), "dst").limit(1).select("dst").scalar())
    on_listing = reviews_edge.where(F.col("dst") == listing_id).select(F.col("src").alias("review_id"))
    wrote = g.edges["WROTE"].select(F.col("src").alias("user_id"), F.col("dst").alias("review_id"))
    names = g.nodes["Review"].select("review_id", F.col("reviewer_name").alias("name"))
    paths = wrote.join(on_listing, "review_id").join(names, "review_id")
    return (paths.orderBy(F.col("name").asc_nulls_last(), "user_id", "review_id").limit(limit)
            .select("user_id", "name"))


def amenity_reviewers(g: LodgingGraph, words=("Washer", "Dryer"), limit: int = 10) -> DataFrame:
    """Paths User -> Review -> Listing -HAS-> Amenity whose single name contains every word."""
    cond = F.lit(True)
    for w in words:
        cond = cond & F.col("dst").contains(w)
    has = g.edges["HAS"].where(cond).select(F.col("src").alias("listing_id"), F.col("dst").alias("amenity"))
    # A review's node names its writer and its listing, so its two edges need no join.
    reviews = g.nodes["Review"].select("review_id", "listing_id", F.col("reviewer_id").alias("user_id"),
                                       F.col("reviewer_name").alias("name"))
    paths = skew_join(reviews, has, ["listing_id"])
    return (paths.orderBy(F.col("name").asc_nulls_last(), "user_id", "review_id", "amenity").limit(limit)
            .select("user_id", "name"))


def neighborhood_listings(listings: DataFrame, name: str = "Clarksville", bedrooms: int = 3,
                          limit: int = 5) -> DataFrame:
    rows = listings.where((F.col("bedrooms") == bedrooms) & F.col("neighborhood_id").isNotNull()
                          & (F.col("neighborhood_name") == name))
    return _listing_columns(rows.orderBy(F.col("price").asc_nulls_last(), "listing_id").limit(limit))


def top_amenities(g: LodgingGraph, limit: int = 5) -> DataFrame:
    return (g.edges["HAS"].groupBy(F.col("dst").alias("name"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("freq"))
            .orderBy(F.col("freq").desc(), "name").limit(limit))


def top_neighborhoods(g: LodgingGraph, limit: int = 5) -> DataFrame:
    counts = (g.edges["IN_NEIGHBORHOOD"].groupBy(F.col("dst").alias("neighborhood_id"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("listing_num")))
    return (counts.join(g.nodes["Neighborhood"], "neighborhood_id")
            .orderBy(F.col("listing_num").desc(), "neighborhood_id").limit(limit)
            .select("name", "neighborhood_id", "listing_num"))


# ------------------------------------------------------------------------- runners
def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, source_dir, "listings"), read_input(spark, source_dir, "listing_reviews")


def _graph(spark: SparkSession, source_dir: str) -> LodgingGraph:
    return build_graph(*_inputs(spark, source_dir))


def run_graph_build(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore.for_source(spark, NAMESPACE, source_dir)
    publish_graph(store, _graph(spark, source_dir))
    published = LodgingGraph({k: store.table(f"node_{k}") for k in NODE_KEYS},
                             {k: store.table(f"edge_{k}") for k in EDGE_TYPES})
    return graph_edges(published)


def run_graph_node_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return graph_node_counts(_graph(spark, source_dir))


def run_graph_check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return graph_check_unique(*_inputs(spark, source_dir))


def run_graph_detach_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    reduced, report = graph_detach_delete(_graph(spark, source_dir))
    store = TableStore.for_source(spark, NAMESPACE, source_dir)
    frames = {f"reduced_node_{k}": v for k, v in reduced.nodes.items()}
    frames.update({f"reduced_edge_{k}": v for k, v in reduced.edges.items()})
    store.publish(frames)
    return report


def run_hosts_in_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return hosts_in_location(read_input(spark, source_dir, "listings"))


def run_host_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return host_listings(_graph(spark, source_dir))


def run_listing_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing_reviewers(_graph(spark, source_dir))


def run_amenity_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    return amenity_reviewers(_graph(spark, source_dir))


def run_neighborhood_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return neighborhood_listings(read_input(spark, source_dir, "listings"))


def run_top_amenities(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_amenities(_graph(spark, source_dir))


def run_top_neighborhoods(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_neighborhoods(_graph(spark, source_dir))


# ------------------------------------------------------------------------- reference SQL
_EDGES_SQL = """
WITH r AS (SELECT * FROM listing_reviews WHERE listing_id IN (SELECT listing_id FROM listings)),
edges AS (
  SELECT 'HOSTS' AS rel, CAST(host_id AS VARCHAR) AS src, CAST(listing_id AS VARCHAR) AS dst FROM listings WHERE host_id IS NOT NULL
  UNION ALL SELECT 'IN_NEIGHBORHOOD', CAST(listing_id AS VARCHAR), neighborhood_id FROM listings WHERE neighborhood_id IS NOT NULL
  UNION ALL SELECT 'HAS', CAST(listing_id AS VARCHAR), a FROM (SELECT listing_id, unnest(amenities) AS a FROM listings) WHERE a IS NOT NULL
  UNION ALL SELECT 'WROTE', CAST(reviewer_id AS VARCHAR), CAST(review_id AS VARCHAR) FROM r
  UNION ALL SELECT 'REVIEWS', CAST(review_id AS VARCHAR), CAST(listing_id AS VARCHAR) FROM r)
"""

GRAPH_BUILD_SQL = _EDGES_SQL + "SELECT DISTINCT rel, src, dst FROM edges"

GRAPH_NODE_COUNTS_SQL = """
WITH r AS (SELECT * FROM listing_reviews WHERE listing_id IN (SELECT listing_id FROM listings)),
c AS (
  SELECT 'Listing' AS label, count(DISTINCT listing_id) AS nodes FROM listings
  UNION ALL SELECT 'Host', count(DISTINCT host_id) FROM listings
  UNION ALL SELECT 'User', count(DISTINCT reviewer_id) FROM r
  UNION ALL SELECT 'Review', count(DISTINCT review_id) FROM r
  UNION ALL SELECT 'Amenity', count(DISTINCT a) FROM (SELECT unnest(amenities) AS a FROM listings)
  UNION ALL SELECT 'Neighborhood', count(DISTINCT neighborhood_id) FROM listings)
SELECT label, CAST(nodes AS BIGINT) AS nodes FROM c
UNION ALL SELECT 'all', CAST(sum(nodes) AS BIGINT) FROM c"""

GRAPH_CHECK_UNIQUE_SQL = """
SELECT 'Host' AS label, CAST(host_id AS VARCHAR) AS node_key, count(*) AS variants
  FROM (SELECT DISTINCT host_id, host_location FROM listings WHERE host_id IS NOT NULL) GROUP BY host_id HAVING count(*) > 1
UNION ALL SELECT 'Neighborhood', neighborhood_id, count(*)
  FROM (SELECT DISTINCT neighborhood_id, neighborhood_name FROM listings WHERE neighborhood_id IS NOT NULL)
  GROUP BY neighborhood_id HAVING count(*) > 1
UNION ALL SELECT 'User', CAST(reviewer_id AS VARCHAR), count(*)
  FROM (SELECT DISTINCT reviewer_id, reviewer_name FROM listing_reviews WHERE reviewer_id IS NOT NULL)
  GROUP BY reviewer_id HAVING count(*) > 1
UNION ALL SELECT 'Listing', CAST(listing_id AS VARCHAR), count(*)
  FROM (SELECT DISTINCT * FROM listings) GROUP BY listing_id HAVING count(*) > 1"""

GRAPH_DETACH_DELETE_SQL = _EDGES_SQL + """,
gone AS (SELECT CAST(listing_id AS VARCHAR) AS id FROM listings WHERE availability_365 = 0),
d AS (SELECT DISTINCT rel, src, dst FROM edges)
SELECT rel, count(*) AS edges_before,
       count(*) FILTER (WHERE NOT ((rel IN ('HOSTS', 'REVIEWS') AND dst IN (SELECT id FROM gone))
                               OR (rel IN ('IN_NEIGHBORHOOD', 'HAS') AND src IN (SELECT id FROM gone))))
         AS edges_after
FROM d GROUP BY rel"""

HOSTS_IN_LOCATION_SQL = """
SELECT CAST(count(DISTINCT host_id) AS BIGINT) AS hosts FROM listings
WHERE host_location = 'Austin, Texas, United States'"""

HOST_LISTINGS_SQL = """
SELECT name, property_type, price, availability_365 FROM listings
WHERE host_id = (SELECT host_id FROM listings WHERE host_id IS NOT NULL GROUP BY host_id
                 ORDER BY count(*) DESC, host_id LIMIT 1)
ORDER BY price ASC NULLS LAST, listing_id LIMIT 10"""

LISTING_REVIEWERS_SQL = """
WITH r AS (SELECT * FROM listing_reviews WHERE listing_id IN (SELECT listing_id FROM listings))
SELECT reviewer_id AS user_id, reviewer_name AS name FROM r
WHERE listing_id = (SELECT listing_id FROM r GROUP BY listing_id ORDER BY count(*) DESC, listing_id LIMIT 1)
ORDER BY name ASC NULLS LAST, user_id, review_id LIMIT 10"""

AMENITY_REVIEWERS_SQL = """
WITH h AS (SELECT DISTINCT listing_id, a FROM (SELECT listing_id, unnest(amenities) AS a FROM listings)
           WHERE contains(a, 'Washer') AND contains(a, 'Dryer'))
SELECT r.reviewer_id AS user_id, r.reviewer_name AS name
FROM listing_reviews r JOIN h ON h.listing_id = r.listing_id
ORDER BY name ASC NULLS LAST, user_id, r.review_id, h.a LIMIT 10"""

NEIGHBORHOOD_LISTINGS_SQL = """
SELECT name, property_type, price, availability_365 FROM listings
WHERE bedrooms = 3 AND neighborhood_id IS NOT NULL AND neighborhood_name = 'Clarksville'
ORDER BY price ASC NULLS LAST, listing_id LIMIT 5"""

TOP_AMENITIES_SQL = """
SELECT a AS name, CAST(count(DISTINCT listing_id) AS BIGINT) AS freq
FROM (SELECT listing_id, unnest(amenities) AS a FROM listings) WHERE a IS NOT NULL
GROUP BY a ORDER BY freq DESC, name LIMIT 5"""

TOP_NEIGHBORHOODS_SQL = """
SELECT min(neighborhood_name) AS name, neighborhood_id, CAST(count(*) AS BIGINT) AS listing_num
FROM listings WHERE neighborhood_id IS NOT NULL
GROUP BY neighborhood_id ORDER BY listing_num DESC, neighborhood_id LIMIT 5"""
