"""Occupation codes of filings: recovering missing ones, and the pay of requested occupations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.functions import clean_soc_code
from wagegrid.operators.dedup import distinct_lines
from wagegrid.plans.warehouse import MODEL_YEARS
from wagegrid.plans.warehouse_sql import clean_soc_sql
from wagegrid.sources.inputs import read_input


def plain_title(column: str) -> Column:
    """A title in upper case without spaces at its ends, inner runs of spaces made one."""
    return F.trim(F.regexp_replace(F.upper(column), " +", " "))


def recover_occupation_codes(filings: DataFrame) -> DataFrame:
    """The likely code of lines whose own is missing or unusable: the code on most well-coded lines with the same
    title (ties to the smaller), with the share of those lines that agree. One row per raw code and title."""
    lines = (filings.groupBy("soc_code", "soc_title").agg(F.count(F.lit(1)).alias("lines"))
             .select("soc_code", plain_title("soc_title").alias("title"), "lines", clean_soc_code("soc_code").alias("code"))
             .withColumn("coded", F.coalesce(F.col("code").rlike(r"\A[0-9]{2}-[0-9]{4}\z"), F.lit(False))))
    votes = lines.where("coded and title != ''").groupBy("title", "code").agg(F.sum("lines").alias("votes"))
    likely = votes.groupBy(F.col("title").alias("known_title")).agg(
        F.min(F.struct((-F.col("votes")).alias("votes"), "code")).alias("best"), F.sum("votes").alias("total"))
    uncoded = lines.where("not coded").groupBy("soc_code", "title").agg(F.sum("lines").alias("lines"))
    return uncoded.join(likely, F.col("title") == F.col("known_title"), "left").select(
        F.col("soc_code").alias("raw_code"), "title", "lines", F.col("best.code").alias("recovered_code"),
        (-F.col("best.votes") / F.col("total")).alias("agreement"))


def requested_occupation_pay(filings: DataFrame, survey: DataFrame) -> DataFrame:
    """Per year, occupations with more certified filings for their jobs than the year's average against all others:
    their number, jobs, filings and mean wage weighted by jobs."""
    year, code = F.col("survey_year"), F.col("soc_code")
    jobs = (survey.where(year.between(*MODEL_YEARS) & (F.col("file_family") == "national") & (F.col("o_group") == "detailed"))
            .select("survey_year", clean_soc_code("occ_code").alias("soc_code"), "tot_emp", "a_mean").where(code.isNotNull())
            .groupBy("survey_year", "soc_code").agg(F.max("tot_emp").alias("jobs"), F.max("a_mean").alias("wage")).where("jobs > 0 and wage > 0"))
    filed = (distinct_lines(filings.where(F.col("disclosure_year").between(*MODEL_YEARS) & (F.col("case_status") == "CERTIFIED")),
                            F.col("disclosure_year").alias("survey_year"), "soc_code")
             .groupBy("survey_year", "soc_code").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("survey_year", clean_soc_code("soc_code").alias("soc_code")).agg(F.sum("n").alias("filings")))
    kept = jobs.join(filed, ["survey_year", "soc_code"], "left").na.fill(0, ["filings"])
    average = kept.groupBy("survey_year").agg(F.sum("filings").alias("all_filings"), F.sum("jobs").alias("all_jobs"))
    # Cross-multiplied, so that equal shares compare equal.
    requested = F.col("filings").cast("decimal(38,0)") * F.col("all_jobs") > F.col("all_filings").cast("decimal(38,0)") * F.col("jobs")
    return kept.join(average, "survey_year").groupBy("survey_year", requested.alias("requested")).agg(
        F.count(F.lit(1)).alias("occupations"), F.sum("jobs").alias("jobs"), F.sum("filings").alias("filings"),
        (F.sum(F.col("wage") * F.col("jobs")) / F.sum("jobs")).alias("mean_wage"))


def run_recover_occupation_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return recover_occupation_codes(read_input(spark, source_dir, "lca_filings"))


def run_requested_occupation_pay(spark: SparkSession, source_dir: str) -> DataFrame:
    return requested_occupation_pay(read_input(spark, source_dir, "lca_filings"), read_input(spark, source_dir, "oes_estimates"))


# ------------------------------------------------------------------------- reference SQL
RECOVER_OCCUPATION_CODES_SQL = f"""
WITH l AS (SELECT soc_code, trim(regexp_replace(upper(soc_title), ' +', ' ', 'g')) AS title, {clean_soc_sql('soc_code')} AS code FROM lca_filings),
v AS (SELECT title, code, count(*) AS n FROM l WHERE regexp_full_match(code, '[0-9]{{2}}-[0-9]{{4}}') AND title <> '' GROUP BY 1, 2),
b AS (SELECT *, n / sum(n) OVER (PARTITION BY title) AS agreement, row_number() OVER (PARTITION BY title ORDER BY n DESC, code) AS rank FROM v)
SELECT l.soc_code AS raw_code, l.title, count(*) AS lines, min(b.code) AS recovered_code, CAST(min(agreement) AS DOUBLE) AS agreement
FROM l LEFT JOIN b ON b.title = l.title AND b.rank = 1
WHERE NOT coalesce(regexp_full_match(l.code, '[0-9]{{2}}-[0-9]{{4}}'), false) GROUP BY 1, 2"""

REQUESTED_OCCUPATION_PAY_SQL = f"""
WITH j AS (SELECT survey_year, {clean_soc_sql('occ_code')} AS code, max(tot_emp) AS jobs, max(a_mean) AS wage FROM oes_estimates
           WHERE survey_year BETWEEN 2014 AND 2018 AND file_family = 'national' AND o_group = 'detailed' GROUP BY 1, 2),
f AS (SELECT disclosure_year, {clean_soc_sql('soc_code')} AS code, count(*) AS n FROM (SELECT DISTINCT * FROM lca_filings) WHERE case_status = 'CERTIFIED' GROUP BY 1, 2),
k AS (SELECT survey_year, jobs, wage, coalesce(n, 0) AS filings FROM j LEFT JOIN f ON disclosure_year = survey_year AND f.code = j.code
      WHERE j.code IS NOT NULL AND jobs > 0 AND wage > 0),
a AS (SELECT *, filings * sum(jobs) OVER (PARTITION BY survey_year) > jobs * sum(filings) OVER (PARTITION BY survey_year) AS requested FROM k)
SELECT survey_year, requested, count(*) AS occupations, CAST(sum(jobs) AS BIGINT) AS jobs, CAST(sum(filings) AS BIGINT) AS filings,
       CAST(sum(wage * jobs) AS DOUBLE) / CAST(sum(jobs) AS DOUBLE) AS mean_wage FROM a GROUP BY 1, 2"""
