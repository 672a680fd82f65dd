"""Visa cases followed through the yearly disclosure files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagegrid.functions import parse_date_text
from wagegrid.operators.dedup import distinct_lines
from wagegrid.plans.warehouse_sql import date_text_sql
from wagegrid.sources.inputs import read_input

ORDER = ["disclosure_year", "decision_date", "case_status", "employer_name", "prevailing_wage"]


def case_histories(filings: DataFrame) -> DataFrame:
    """One row per case number: the statuses it went through and its last version. Versions are the distinct lines,
    in order of file, decision date, status, employer and wage. Only changes of status are gathered, so a case
    number on very many lines stays small."""
    versions = distinct_lines(filings, "case_number", "disclosure_year", parse_date_text("decision_date").alias("decision_date"),
                              "case_status", "employer_name", "prevailing_wage")
    before = F.lag("case_status").over(Window.partitionBy("case_number").orderBy(*ORDER))
    first = F.row_number().over(Window.partitionBy("case_number").orderBy(*ORDER)) == 1
    at = F.struct(*ORDER)
    steps = versions.withColumn("_changed", first | ~before.eqNullSafe(F.col("case_status")))
    names = steps.select("case_number", "employer_name").distinct().groupBy("case_number").agg(F.count("employer_name").alias("employers"))
    cases = steps.groupBy("case_number").agg(
        F.count(F.lit(1)).alias("versions"), F.array_sort(F.collect_list(F.when(F.col("_changed"), at))).alias("_steps"),
        F.min("disclosure_year").alias("first_year"), F.max(at).alias("_last"))
    return cases.join(names, "case_number").select(
        "case_number", "versions", "employers", F.transform("_steps", lambda s: s["case_status"]).alias("status_path"), "first_year",
        *[F.col(f"_last.{c}").alias(c) for c in ("disclosure_year", "case_status", "decision_date", "employer_name", "prevailing_wage")])


def run_case_histories(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_histories(read_input(spark, source_dir, "lca_filings"))


CASE_HISTORIES_SQL = f"""
WITH v AS (SELECT case_number, disclosure_year, {date_text_sql('decision_date')} AS decided, case_status, employer_name, prevailing_wage
           FROM (SELECT DISTINCT * FROM lca_filings)),
o AS (SELECT *, row_number() OVER w AS place, lag(case_status) OVER w AS before FROM v
      WINDOW w AS (PARTITION BY case_number ORDER BY disclosure_year NULLS FIRST, decided NULLS FIRST, case_status NULLS FIRST,
                   employer_name NULLS FIRST, prevailing_wage NULLS FIRST))
SELECT case_number, count(*) AS versions, count(DISTINCT employer_name) AS employers,
       list(case_status ORDER BY place) FILTER (place = 1 OR before IS DISTINCT FROM case_status) AS status_path, min(disclosure_year) AS first_year,
       arg_max(disclosure_year, place) AS disclosure_year, arg_max(case_status, place) AS case_status, max(decided) FILTER (place = n) AS decision_date,
       arg_max(employer_name, place) AS employer_name, max(prevailing_wage) FILTER (place = n) AS prevailing_wage
FROM (SELECT *, count(*) OVER (PARTITION BY case_number) AS n FROM o) GROUP BY case_number"""
