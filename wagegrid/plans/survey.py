"""Reports over the yearly wage-survey lines (national, owner and sector files)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.sources.inputs import read_input

GOVERNMENT_OWNER = "Federal, State, and Local government"
LISTED_ARTS_TITLES = ("Actors", "Dancers", "Choreographers", "Craft Artists")
AGRICULTURE = "Agriculture, Forestry, Fishing and Hunting"
PRIVATE_OWNER = "Private"


def _lines(survey: DataFrame, year: int, family: str) -> DataFrame:
    return survey.where((F.col("survey_year") == year) & (F.col("file_family") == family))


def sector_occupations(survey: DataFrame, year: int = 2011, limit: int = 10) -> DataFrame:
    """Per industry sector, the number of (sector line, national line) pairs with the same
    occupation title; the ``limit`` largest. Both sides are counted per title first."""
    nat = (_lines(survey, year, "national").groupBy("occ_title")
           .agg(F.count("occ_code").alias("n_nat")))
    sec = (_lines(survey, year, "sector").groupBy("occ_title", "naics_title")
           .agg(F.count(F.lit(1)).alias("n_sec")))
    return (sec.join(nat, "occ_title").groupBy("naics_title")
            .agg(F.sum(F.col("n_sec") * F.col("n_nat")).cast("bigint").alias("occ_count"))
            .orderBy(F.col("occ_count").desc(), F.col("naics_title").asc_nulls_last())
            .limit(limit))


def government_occupations(survey: DataFrame, year: int = 2018,
                           owner: str = GOVERNMENT_OWNER) -> DataFrame:
    """Owner lines of ``owner`` paired with national lines of the same title."""
    o = _lines(survey, year, "owner").where(F.col("ownership") == owner).select("occ_title", "ownership")
    n = _lines(survey, year, "national").select("occ_title", "tot_emp")
    return o.join(n, "occ_title").select("occ_title", "ownership", "tot_emp")


def listed_occupation_pay(survey: DataFrame, year: int = 2013,
                          titles: Sequence[str] = LISTED_ARTS_TITLES, min_employment: int = 1000,
                          limit: int = 20) -> DataFrame:
    """Owner lines of the listed titles whose national line employs over ``min_employment``,
    ranked by national hourly mean (NULL last)."""
    o = (_lines(survey, year, "owner").where(F.col("occ_title").isin(*titles))
         .select("occ_code", "occ_title", "ownership"))
    n = (_lines(survey, year, "national").where(F.col("tot_emp") > min_employment)
         .select("occ_code", "tot_emp", "h_mean"))
    return (o.join(n, "occ_code")
            .select("occ_title", "ownership", "tot_emp", "h_mean")
            .orderBy(F.col("h_mean").desc_nulls_last(), "occ_title",
                     F.col("ownership").asc_nulls_last(), "tot_emp")
            .limit(limit))


def minor_groups(survey: DataFrame, year: int = 2014, exclude: str = AGRICULTURE) -> DataFrame:
    """National minor-group lines paired with every sector line of the same group outside
    ``exclude``. All pairs are the result; the equi-join on the group lets adaptive
    execution broadcast the smaller side or split the single hot key across tasks."""
    n = (_lines(survey, year, "national").where(F.col("o_group") == "minor")
         .select("o_group", "tot_emp", "emp_prse", "a_mean"))
    s = (_lines(survey, year, "sector").where(F.col("naics_title") != exclude)
         .select("o_group", "naics_title"))
    return n.join(s, "o_group").select(F.col("o_group").alias("group"), "naics_title",
                                       "tot_emp", "emp_prse", "a_mean")


def occupation_owners(survey: DataFrame, year: int = 2018, title: str = "Physicists",
                      excluded_owners: Sequence[str] = (PRIVATE_OWNER, GOVERNMENT_OWNER)) -> DataFrame:
    """Distinct (owner, title, sector) of ``title`` owner lines outside the excluded owners,
    paired with sector lines of the same occupation group."""
    o = (_lines(survey, year, "owner")
         .where((F.col("occ_title") == title) & ~F.col("ownership").isin(*excluded_owners))
         .select("o_group", "ownership", "occ_title").distinct())
    s = _lines(survey, year, "sector").select("o_group", "naics_title").distinct()
    return o.join(s, "o_group").select("ownership", "occ_title", "naics_title").distinct()


def occupation_wage_trend(survey: DataFrame) -> DataFrame:
    """Per national occupation code and year: the annual mean wage (largest of the year's
    lines), the previous year's, and the percent change."""
    yearly = (survey.where(F.col("file_family") == "national")
              .groupBy("occ_code", "survey_year").agg(F.max("a_mean").alias("a_mean")))
    prev = yearly.select("occ_code", (F.col("survey_year") + 1).alias("survey_year"),
                         F.col("a_mean").alias("prev_a_mean"))
    out = yearly.join(prev, ["occ_code", "survey_year"], "left")
    change = F.when(F.col("prev_a_mean") != 0,
                    (F.col("a_mean") - F.col("prev_a_mean")).cast("double")
                    / F.col("prev_a_mean").cast("double") * 100.0)
    return out.select("occ_code", "survey_year", "a_mean", "prev_a_mean", change.alias("change_pct"))


# ------------------------------------------------------------------------- runners
def _survey(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "oes_estimates")


def run_sector_occupations(spark: SparkSession, source_dir: str) -> DataFrame:
    return sector_occupations(_survey(spark, source_dir))


def run_government_occupations(spark: SparkSession, source_dir: str) -> DataFrame:
    return government_occupations(_survey(spark, source_dir))


def run_listed_occupation_pay(spark: SparkSession, source_dir: str) -> DataFrame:
    return listed_occupation_pay(_survey(spark, source_dir))


def run_minor_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return minor_groups(_survey(spark, source_dir))


def run_occupation_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupation_owners(_survey(spark, source_dir))


def run_occupation_wage_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupation_wage_trend(_survey(spark, source_dir))


# ------------------------------------------------------------------------- reference SQL
SECTOR_OCCUPATIONS_SQL = """
SELECT s.naics_title, count(n.occ_code) AS occ_count
FROM oes_estimates s JOIN oes_estimates n ON s.occ_title = n.occ_title
WHERE s.survey_year = 2011 AND s.file_family = 'sector'
  AND n.survey_year = 2011 AND n.file_family = 'national'
GROUP BY s.naics_title ORDER BY occ_count DESC, s.naics_title ASC NULLS LAST LIMIT 10"""

GOVERNMENT_OCCUPATIONS_SQL = """
SELECT o.occ_title, o.ownership, n.tot_emp
FROM oes_estimates o JOIN oes_estimates n ON o.occ_title = n.occ_title
WHERE o.survey_year = 2018 AND o.file_family = 'owner'
  AND o.ownership = 'Federal, State, and Local government'
  AND n.survey_year = 2018 AND n.file_family = 'national'"""

LISTED_OCCUPATION_PAY_SQL = """
SELECT o.occ_title, o.ownership, n.tot_emp, n.h_mean
FROM oes_estimates o JOIN oes_estimates n ON o.occ_code = n.occ_code
WHERE o.survey_year = 2013 AND o.file_family = 'owner'
  AND n.survey_year = 2013 AND n.file_family = 'national'
  AND n.tot_emp > 1000 AND o.occ_title IN ('Actors', 'Dancers', 'Choreographers', 'Craft Artists')
ORDER BY n.h_mean DESC NULLS LAST, o.occ_title, o.ownership ASC NULLS LAST, n.tot_emp ASC NULLS FIRST
LIMIT 20"""

MINOR_GROUPS_SQL = """
SELECT n.o_group AS "group", s.naics_title, n.tot_emp, n.emp_prse, n.a_mean
FROM oes_estimates s JOIN oes_estimates n ON s.o_group = n.o_group
WHERE s.survey_year = 2014 AND s.file_family = 'sector'
  AND n.survey_year = 2014 AND n.file_family = 'national'
  AND n.o_group = 'minor' AND s.naics_title != 'Agriculture, Forestry, Fishing and Hunting'"""

OCCUPATION_OWNERS_SQL = """
SELECT DISTINCT o.ownership, o.occ_title, s.naics_title
FROM oes_estimates o JOIN oes_estimates s ON o.o_group = s.o_group
WHERE o.survey_year = 2018 AND o.file_family = 'owner' AND o.occ_title = 'Physicists'
  AND o.ownership NOT IN ('Private', 'Federal, State, and Local government')
  AND s.survey_year = 2018 AND s.file_family = 'sector'"""

OCCUPATION_WAGE_TREND_SQL = """
WITH y AS (SELECT occ_code, survey_year, max(a_mean) AS a_mean FROM oes_estimates
           WHERE file_family = 'national' GROUP BY occ_code, survey_year)
SELECT y.occ_code, y.survey_year, y.a_mean, p.a_mean AS prev_a_mean,
       CASE WHEN p.a_mean != 0 THEN CAST(y.a_mean - p.a_mean AS DOUBLE) / CAST(p.a_mean AS DOUBLE) * 100.0 END
         AS change_pct
FROM y LEFT JOIN y p ON p.occ_code = y.occ_code AND p.survey_year = y.survey_year - 1"""
