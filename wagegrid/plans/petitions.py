"""Reports over the yearly employer petition lines (employer, place, year).

Lines of two fiscal years are paired on the exact employer text. An employer with several
branch lines a year gives several pairs. Top-k reports first keep, per employer, only the k
best lines of each year (a window with a rank filter, which Spark evaluates with a partial
per-task limit before the shuffle), so the pairing never multiplies more than k x k lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagegrid.operators.joins import repeat_rows
from wagegrid.sources.inputs import read_input


def _year(petitions: DataFrame, year: int) -> DataFrame:
    return petitions.where(F.col("fiscal_year") == year)


def _best_per_employer(df: DataFrame, value: str, k: int) -> DataFrame:
    w = Window.partitionBy("employer").orderBy(F.col(value).desc())
    return df.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= k).drop("_rk")


def top_approvals(petitions: DataFrame, year_a: int = 2009, year_b: int = 2019,
                  minimum: int = 50, limit: int = 10) -> DataFrame:
    """Pairs of ``year_a`` and ``year_b`` lines of the same employer whose initial approvals
    sum above ``minimum``; the ``limit`` largest sums, one row per pair."""
    a = _year(petitions, year_a).where(F.col("initial_approval").isNotNull()) \
        .select("employer", F.col("initial_approval").alias("a"))
    b = _year(petitions, year_b).where(F.col("initial_approval").isNotNull()) \
        .select("employer", F.col("initial_approval").alias("b"))
    pairs = _best_per_employer(a, "a", limit).join(_best_per_employer(b, "b", limit), "employer")
    return (pairs.select("employer", (F.col("a") + F.col("b")).alias("initial_approval_sum"))
            .where(F.col("initial_approval_sum") > minimum)
            .orderBy(F.col("initial_approval_sum").desc(), "employer")
            .limit(limit))


def top_denials(petitions: DataFrame, year_a: int = 2009, year_b: int = 2010,
                limit: int = 10) -> DataFrame:
    """Distinct (employer, denials in year_a, denials in year_b) rows of paired lines, the
    ``limit`` with the largest combined denials (NULL sums last). Pairing the distinct
    values of each side yields distinct rows directly."""
    a = _year(petitions, year_a).select("employer", F.col("initial_denials").alias("denials_09")).distinct()
    b = _year(petitions, year_b).select("employer", F.col("initial_denials").alias("denials_10")).distinct()
    total = F.col("denials_09") + F.col("denials_10")
    return (a.join(b, "employer")
            .orderBy(total.desc_nulls_last(), "employer", F.col("denials_09").desc_nulls_last(),
                     F.col("denials_10").desc_nulls_last())
            .limit(limit)
            .select("employer", "denials_09", "denials_10"))


def city_approvals(petitions: DataFrame, city: str = "MARLBOROUGH", year_a: int = 2015,
                   year_b: int = 2019) -> DataFrame:
    """Continuing approvals of ``year_a`` lines in ``city`` with the same employer's
    ``year_b`` lines; each distinct row once."""
    a = (_year(petitions, year_a).where(F.col("city") == city)
         .select("employer", "city", F.col("continuing_approval").alias("continuing_approval15"))
         .distinct())
    b = (_year(petitions, year_b)
         .select("employer", F.col("continuing_approval").alias("continuing_approval19")).distinct())
    return a.join(b, "employer").select("employer", "city", "continuing_approval15",
                                        "continuing_approval19").distinct()


def busy_cities(petitions: DataFrame, year_a: int = 2009, year_b: int = 2019,
                min_count: int = 10, min_approvals: int = 100) -> DataFrame:
    """Pairs grouped by (year_a city, year_b continuing approvals), keeping groups with more
    than ``min_count`` pairs with a city or more than ``min_approvals`` approvals. Each side
    is counted per employer first, so the pairs are never built."""
    a = (_year(petitions, year_a).groupBy("employer", "city")
         .agg(F.count(F.lit(1)).alias("n_a")))
    b = (_year(petitions, year_b).groupBy("employer", "continuing_approval")
         .agg(F.count(F.lit(1)).alias("n_b")))
    grouped = (a.join(b, "employer")
               .groupBy("city", F.col("continuing_approval").alias("continuing_approval19"))
               .agg(F.sum(F.when(F.col("city").isNotNull(), F.col("n_a") * F.col("n_b"))
                          .otherwise(0)).cast("bigint").alias("count09")))
    return (grouped.where((F.col("count09") > min_count)
                          | (F.col("continuing_approval19") > min_approvals))
            .select("city", "count09", "continuing_approval19"))


def industry_changes(petitions: DataFrame, year_a: int = 2017, year_b: int = 2018) -> DataFrame:
    """Pairs of the same employer whose industry codes are both set and differ (exact text),
    one row per pair.

    Lines are counted per employer and code before they are paired, so an employer with very
    many lines brings only its distinct codes to the join."""
    def codes(year: int, name: str) -> DataFrame:
        return (_year(petitions, year).where(F.col("naics").isNotNull())
                .groupBy("employer", F.col("naics").alias(name)).agg(F.count(F.lit(1)).alias(f"_{name}")))

    pairs = codes(year_a, "NAICS17").join(codes(year_b, "NAICS18"), "employer").where("NAICS17 != NAICS18")
    return repeat_rows(pairs.select("employer", "NAICS17", "NAICS18", (F.col("_NAICS17") * F.col("_NAICS18")).alias("_pairs")),
                       "_pairs")


def petition_trends(petitions: DataFrame) -> DataFrame:
    """Yearly line count, distinct employers, approval and denial sums and the initial
    denial rate."""
    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    agg = petitions.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("employer").alias("employers"),
        total("initial_approval").alias("initial_approvals"),
        total("initial_denials").alias("initial_denials"),
        total("continuing_approval").alias("continuing_approvals"),
        total("continuing_denials").alias("continuing_denials"))
    decided = F.col("initial_approvals") + F.col("initial_denials")
    return agg.withColumn(
        "initial_denial_rate",
        F.when(decided != 0, F.col("initial_denials").cast("double") / decided.cast("double")))


# ------------------------------------------------------------------------- runners
def _petitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "employer_petitions")


def run_top_approvals(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_approvals(_petitions(spark, source_dir))


def run_top_denials(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_denials(_petitions(spark, source_dir))


def run_city_approvals(spark: SparkSession, source_dir: str) -> DataFrame:
    return city_approvals(_petitions(spark, source_dir))


def run_busy_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return busy_cities(_petitions(spark, source_dir))


def run_industry_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return industry_changes(_petitions(spark, source_dir))


def run_petition_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return petition_trends(_petitions(spark, source_dir))


# ------------------------------------------------------------------------- reference SQL
TOP_APPROVALS_SQL = """
SELECT a.employer, a.initial_approval + b.initial_approval AS initial_approval_sum
FROM employer_petitions a JOIN employer_petitions b ON a.employer = b.employer
WHERE a.fiscal_year = 2009 AND b.fiscal_year = 2019
  AND a.initial_approval + b.initial_approval > 50
ORDER BY initial_approval_sum DESC, a.employer LIMIT 10"""

TOP_DENIALS_SQL = """
SELECT employer, denials_09, denials_10 FROM (
  SELECT DISTINCT a.employer, a.initial_denials AS denials_09, b.initial_denials AS denials_10
  FROM employer_petitions a JOIN employer_petitions b ON a.employer = b.employer
  WHERE a.fiscal_year = 2009 AND b.fiscal_year = 2010)
ORDER BY denials_09 + denials_10 DESC NULLS LAST, employer, denials_09 DESC NULLS LAST,
         denials_10 DESC NULLS LAST
LIMIT 10"""

CITY_APPROVALS_SQL = """
SELECT DISTINCT a.employer, a.city, a.continuing_approval AS continuing_approval15,
       b.continuing_approval AS continuing_approval19
FROM employer_petitions a JOIN employer_petitions b ON a.employer = b.employer
WHERE a.fiscal_year = 2015 AND b.fiscal_year = 2019 AND a.city = 'MARLBOROUGH'"""

BUSY_CITIES_SQL = """
SELECT a.city, count(a.city) AS count09, b.continuing_approval AS continuing_approval19
FROM employer_petitions a JOIN employer_petitions b ON a.employer = b.employer
WHERE a.fiscal_year = 2009 AND b.fiscal_year = 2019
GROUP BY a.city, b.continuing_approval
HAVING count(a.city) > 10 OR b.continuing_approval > 100"""

INDUSTRY_CHANGES_SQL = """
SELECT a.employer, a.naics AS NAICS17, b.naics AS NAICS18
FROM employer_petitions a JOIN employer_petitions b ON a.employer = b.employer
WHERE a.fiscal_year = 2017 AND b.fiscal_year = 2018 AND a.naics != b.naics"""

PETITION_TRENDS_SQL = """
SELECT fiscal_year, count(*) AS lines, count(DISTINCT employer) AS employers,
       CAST(coalesce(sum(initial_approval), 0) AS BIGINT) AS initial_approvals,
       CAST(coalesce(sum(initial_denials), 0) AS BIGINT) AS initial_denials,
       CAST(coalesce(sum(continuing_approval), 0) AS BIGINT) AS continuing_approvals,
       CAST(coalesce(sum(continuing_denials), 0) AS BIGINT) AS continuing_denials,
       CASE WHEN coalesce(sum(initial_approval), 0) + coalesce(sum(initial_denials), 0) != 0
            THEN CAST(coalesce(sum(initial_denials), 0) AS DOUBLE)
                 / CAST(coalesce(sum(initial_approval), 0) + coalesce(sum(initial_denials), 0) AS DOUBLE)
       END AS initial_denial_rate
FROM employer_petitions GROUP BY fiscal_year"""
