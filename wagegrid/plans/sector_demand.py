"""Visa petitions of each industry sector against its jobs in the wage survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.operators.dedup import distinct_lines
from wagegrid.sources.inputs import read_input


def sector_visa_demand(petitions: DataFrame, survey: DataFrame) -> DataFrame:
    """Per year and sector: approvals, denials, jobs and approvals per 1000 jobs. Sectors are the survey's; one named by a
    range of codes, such as 31-33, covers each of them. Codes that no sector covers stand for themselves."""
    lines = survey.where("file_family = 'sector' and o_group = 'major' and naics is not null").select(
        F.col("survey_year").alias("year"), F.trim("naics").alias("sector"), F.replace("occ_code", F.lit("-"), F.lit("")).alias("code"), "tot_emp")
    jobs = lines.groupBy("year", "sector", "code").agg(F.max("tot_emp").alias("jobs")).groupBy("year", "sector").agg(F.sum("jobs").alias("jobs"))
    low, high = (F.split("sector", "-")[i].try_cast("int") for i in (0, 1))
    single = F.array("sector")
    covered = F.when(F.col("sector").rlike(r"\A[0-9]+-[0-9]+\z") & (low <= high), F.concat(single, F.sequence(low, high).cast("array<string>"))).otherwise(single)
    codes = (jobs.select("sector").distinct().select("sector", F.explode(covered).alias("naics"))
             .groupBy("naics").agg(F.min_by("sector", F.struct(F.col("sector") != F.col("naics"), "sector")).alias("sector")))

    n = {c: F.coalesce(c, F.lit(0)) for c in ("initial_approval", "continuing_approval", "initial_denials", "continuing_denials")}
    filed = (distinct_lines(petitions, F.col("fiscal_year").alias("year"), F.trim("naics").alias("naics"), (n["initial_approval"] + n["continuing_approval"]).alias("a"),
                            (n["initial_denials"] + n["continuing_denials"]).alias("d"))
             .groupBy("year", "naics").agg(F.sum("a").alias("approvals"), F.sum("d").alias("denials")).join(codes, "naics", "left")
             .select("year", F.coalesce("sector", "naics").alias("sector"), "approvals", "denials", F.lit(None).cast("bigint").alias("jobs")))
    none = F.lit(0).cast("bigint")
    return (filed.unionByName(jobs.select("year", "sector", none.alias("approvals"), none.alias("denials"), "jobs"))
            .groupBy("year", "sector").agg(*[F.sum(c).alias(c) for c in ("approvals", "denials", "jobs")])
            .withColumn("approvals_per_1000_jobs", F.try_divide(F.col("approvals") * 1000, F.col("jobs"))))


def run_sector_visa_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return sector_visa_demand(read_input(spark, source_dir, "employer_petitions"), read_input(spark, source_dir, "oes_estimates"))


SECTOR_VISA_DEMAND_SQL = """
WITH j AS (SELECT survey_year AS year, sector, CAST(sum(m) AS BIGINT) AS jobs FROM (
             SELECT survey_year, trim(naics) AS sector, replace(occ_code, '-', ''), max(tot_emp) AS m FROM oes_estimates
             WHERE file_family = 'sector' AND o_group = 'major' AND naics IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1, 2),
s AS (SELECT DISTINCT sector FROM j),
p AS (SELECT fiscal_year AS year, trim(naics) AS naics, coalesce(initial_approval, 0) + coalesce(continuing_approval, 0) AS a,
             coalesce(initial_denials, 0) + coalesce(continuing_denials, 0) AS d FROM (SELECT DISTINCT * FROM employer_petitions)),
q AS (SELECT year, coalesce(s.sector, naics) AS sector, CAST(sum(a) AS BIGINT) AS a, CAST(sum(d) AS BIGINT) AS d FROM p
      LEFT JOIN s ON s.sector = naics OR (contains(s.sector, '-') AND TRY_CAST(naics AS INT) BETWEEN TRY_CAST(split_part(s.sector, '-', 1) AS INT) AND TRY_CAST(split_part(s.sector, '-', 2) AS INT))
      GROUP BY 1, 2)
SELECT coalesce(q.year, j.year) AS year, coalesce(q.sector, j.sector) AS sector, coalesce(a, 0) AS approvals, coalesce(d, 0) AS denials, jobs,
       CASE WHEN jobs > 0 THEN 1000.0 * coalesce(a, 0) / jobs END AS approvals_per_1000_jobs
FROM q FULL JOIN j ON q.year = j.year AND q.sector = j.sector"""
