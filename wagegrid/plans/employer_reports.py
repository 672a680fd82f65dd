"""Reports by employer identity instead of exact name.

The clusters of ``employer_identity`` are a shared dimension: they are computed once for the given input
files, published, and read by every report until a file changes. Lines are summed per employer name before they
meet the clusters, so a name that holds a third of all lines sends a few rows to the join. Facts of different
tables are summed to the same keys first and then stacked, never joined line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagegrid.functions import clean_soc_code, parse_date_text
from wagegrid.operators.dedup import distinct_lines
from wagegrid.plans.employer_identity import employer_identity_clusters, name_key
from wagegrid.plans.filing_analytics import lower_median
from wagegrid.plans.warehouse import MODEL_YEARS, filed_wage
from wagegrid.plans.warehouse_sql import clean_soc_sql, date_text_sql
from wagegrid.session import new_run_id
from wagegrid.sources.inputs import input_version, read_input
from wagegrid.sources.store import TableStore

NAMESPACE = "employers"
CLUSTERS = "employer_clusters"
SOURCES = ("lca_filings", "employer_petitions")


def stored_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published cluster of every name key, computed anew only when the input files changed."""
    store = TableStore.for_source(spark, NAMESPACE, source_dir)
    version = input_version(spark, source_dir, SOURCES)
    entry = store.manifest().get(CLUSTERS)
    if not entry or entry["input"] != version:
        entry = store.write_snapshot(employer_identity_clusters(*(read_input(spark, source_dir, n) for n in SOURCES)), CLUSTERS, new_run_id())
        entry["input"] = version
        store.commit({CLUSTERS: entry})
    return store.snapshot(entry)


def _clustered(per_name: DataFrame, name: str, clusters: DataFrame) -> DataFrame:
    """Rows summed per name with the ``cluster_id`` of the name's key. Rows without a name have none and go."""
    return per_name.withColumn("employer_key", name_key(name)).join(clusters.select("employer_key", "cluster_id"), "employer_key").drop("employer_key")


def employer_cluster_reports(filings: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per cluster: spellings, distinct filing lines, certified ones, mean days to a decision, highest wage, and
    whether any line reports H-1B dependency or a willful violation."""
    submitted, decided = parse_date_text("case_submitted"), parse_date_text("decision_date")
    status = F.col("case_status")
    days = F.when(status.contains("CERTIFIED") | (status == "DENIED"), F.abs(F.datediff(decided, submitted)))
    lines = distinct_lines(filings.where(F.col("disclosure_year").between(*MODEL_YEARS)), "employer_name", (status == "CERTIFIED").alias("certified"),
                           days.alias("days"), filed_wage().alias("wage"), "h_1b_dependent", "willful_violator")
    per_name = lines.groupBy("employer_name").agg(
        F.count(F.lit(1)).alias("filings"), F.count_if("certified").alias("certified"), F.sum("days").alias("days"), F.count("days").alias("dated"),
        F.max("wage").alias("wage"), *[F.max(F.coalesce(c, F.lit(False))).alias(c) for c in ("h_1b_dependent", "willful_violator")])
    return _clustered(per_name, "employer_name", clusters).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("names"), F.sum("filings").alias("filings"), F.sum("certified").alias("certified"),
        F.try_divide(F.sum("days"), F.sum("dated")).alias("mean_days"), F.max("wage").alias("top_wage"),
        F.max("h_1b_dependent").alias("h_1b_dependent"), F.max("willful_violator").alias("willful_violator"))


def approvals_per_filing(filings: DataFrame, petitions: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per cluster and year: certified H-1B filings, approved initial petitions and their ratio, with 0 for the
    side that is missing. Lines equal in every column count once."""
    certified = distinct_lines(filings.where(F.col("disclosure_year").between(*MODEL_YEARS) & (F.col("visa_class") == "H-1B") & (F.col("case_status") == "CERTIFIED")),
                               "employer_name", F.col("disclosure_year").alias("year"))
    approved = distinct_lines(petitions.where(F.col("fiscal_year").between(*MODEL_YEARS)), "employer", F.col("fiscal_year").alias("year"), "initial_approval")
    zero = F.lit(0).cast("bigint")
    facts = [_clustered(certified.groupBy("employer_name", "year").agg(F.count(F.lit(1)).alias("certified_filings"), zero.alias("initial_approvals")),
                        "employer_name", clusters),
             _clustered(approved.groupBy("employer", "year").agg(zero.alias("certified_filings"), F.coalesce(F.sum("initial_approval"), zero).alias("initial_approvals")),
                        "employer", clusters)]
    columns = ["cluster_id", "year", "certified_filings", "initial_approvals"]
    totals = facts[0].select(columns).unionByName(facts[1].select(columns)).groupBy("cluster_id", "year").agg(*[F.sum(c).alias(c) for c in columns[2:]])
    return totals.withColumn("approvals_per_filing", F.try_divide("initial_approvals", "certified_filings"))


def occupation_sponsors(filings: DataFrame, clusters: DataFrame, k: int = 10) -> DataFrame:
    """Per cleaned occupation code, the ``k`` clusters with the most certified H-1B lines: their share, the years
    they did so, their denied lines and the median wage of the certified ones."""
    lines = distinct_lines(filings.where(F.col("visa_class") == "H-1B"), "employer_name", "disclosure_year", "case_status", "prevailing_wage", "soc_code")
    counted = (lines.where(F.col("case_status").isin("CERTIFIED", "DENIED")).withColumn("soc_code", clean_soc_code("soc_code")).where(F.col("soc_code").isNotNull())
               .groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("n")))
    facts = _clustered(counted, "employer_name", clusters)
    certified = F.when(F.col("case_status") == "CERTIFIED", F.col("n")).otherwise(0)
    keys = ["soc_code", "cluster_id"]
    sponsors = facts.groupBy(*keys).agg(
        F.sum(certified).alias("certified"), F.sum(F.col("n") - certified).alias("denied"),
        F.size(F.collect_set(F.when(certified > 0, F.col("disclosure_year")))).cast("bigint").alias("years")).where("certified > 0")
    total = sponsors.groupBy("soc_code").agg(F.sum("certified").alias("total"))
    order = Window.partitionBy("soc_code").orderBy(F.desc("certified"), "cluster_id")
    best = sponsors.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(total, "soc_code")
    wages = facts.where(F.col("case_status") == "CERTIFIED").join(best.select(*keys), keys, "left_semi")
    return best.join(lower_median(wages, keys, "prevailing_wage", "median_wage", "n"), keys, "left").select(
        "soc_code", "rank", "cluster_id", "certified", (F.col("certified") / F.col("total")).alias("share"), "years", "denied", "median_wage")


# ------------------------------------------------------------------------- runners
def run_employer_cluster_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return employer_cluster_reports(read_input(spark, source_dir, "lca_filings"), stored_clusters(spark, source_dir))


def run_approvals_per_filing(spark: SparkSession, source_dir: str) -> DataFrame:
    return approvals_per_filing(*(read_input(spark, source_dir, n) for n in SOURCES), stored_clusters(spark, source_dir))


def run_occupation_sponsors(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupation_sponsors(read_input(spark, source_dir, "lca_filings"), stored_clusters(spark, source_dir))


# ------------------------------------------------------------------------- reference SQL
# For DuckDB, with the clusters as a table ``employer_clusters`` beside the raw ones.
_KEY = r"trim(regexp_replace(upper({}), '\s+', ' ', 'g'))"
_DATES = f"{date_text_sql('case_submitted')} AS submitted, {date_text_sql('decision_date')} AS decided"

EMPLOYER_CLUSTER_REPORTS_SQL = f"""
WITH l AS (SELECT *, {_DATES} FROM (SELECT DISTINCT * FROM lca_filings WHERE disclosure_year BETWEEN 2014 AND 2018))
SELECT c.cluster_id, count(DISTINCT employer_name) AS names, count(*) AS filings, count(*) FILTER (case_status = 'CERTIFIED') AS certified,
       CAST(avg(abs(date_diff('day', submitted, decided))) FILTER (contains(case_status, 'CERTIFIED') OR case_status = 'DENIED') AS DOUBLE) AS mean_days,
       max(CASE WHEN disclosure_year = 2014 THEN ceil(prevailing_wage) ELSE prevailing_wage END) AS top_wage,
       coalesce(bool_or(h_1b_dependent), false) AS h_1b_dependent, coalesce(bool_or(willful_violator), false) AS willful_violator
FROM l JOIN employer_clusters c ON c.employer_key = {_KEY.format('l.employer_name')} GROUP BY 1"""

APPROVALS_PER_FILING_SQL = f"""
WITH f AS (SELECT c.cluster_id, disclosure_year AS year, count(*) AS n FROM (SELECT DISTINCT * FROM lca_filings) l
           JOIN employer_clusters c ON c.employer_key = {_KEY.format('l.employer_name')}
           WHERE visa_class = 'H-1B' AND case_status = 'CERTIFIED' AND disclosure_year BETWEEN 2014 AND 2018 GROUP BY 1, 2),
p AS (SELECT c.cluster_id, fiscal_year AS year, CAST(sum(coalesce(initial_approval, 0)) AS BIGINT) AS n FROM (SELECT DISTINCT * FROM employer_petitions) l
      JOIN employer_clusters c ON c.employer_key = {_KEY.format('l.employer')} WHERE fiscal_year BETWEEN 2014 AND 2018 GROUP BY 1, 2)
SELECT cluster_id, year, coalesce(f.n, 0) AS certified_filings, coalesce(p.n, 0) AS initial_approvals,
       CASE WHEN f.n > 0 THEN CAST(coalesce(p.n, 0) AS DOUBLE) / f.n END AS approvals_per_filing
FROM f FULL JOIN p USING (cluster_id, year)"""

OCCUPATION_SPONSORS_SQL = f"""
WITH l AS (SELECT {clean_soc_sql('soc_code')} AS soc_code, c.cluster_id, disclosure_year, case_status, prevailing_wage
           FROM (SELECT DISTINCT * FROM lca_filings WHERE visa_class = 'H-1B') l JOIN employer_clusters c ON c.employer_key = {_KEY.format('l.employer_name')}),
s AS (SELECT soc_code, cluster_id, count(*) FILTER (case_status = 'CERTIFIED') AS certified, count(*) FILTER (case_status = 'DENIED') AS denied,
             count(DISTINCT disclosure_year) FILTER (case_status = 'CERTIFIED') AS years,
             quantile_disc(prevailing_wage, 0.5) FILTER (case_status = 'CERTIFIED') AS median_wage
      FROM l WHERE soc_code IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY soc_code ORDER BY certified DESC, cluster_id) AS rank,
             certified / sum(certified) OVER (PARTITION BY soc_code) AS share FROM s WHERE certified > 0)
SELECT soc_code, CAST(rank AS INT) AS rank, cluster_id, certified, CAST(share AS DOUBLE) AS share, years, denied, median_wage FROM r WHERE rank <= 10"""
