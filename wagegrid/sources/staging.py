"""Staging loads: raw lines under a declared schema, validated, with bad lines set aside.

Every line gets the first failing rule as its quarantine reason (or none). Valid lines go to
the staging table, partitioned by year so later jobs prune whole years at the scan; invalid
lines go to a quarantine table with the same columns plus ``reason``. Both are published
together, so staged rows plus quarantined rows always equal the input, and a rerun replaces
both instead of appending.

The quarantine is usually empty or small. Its rules are also given to the scan as a plain filter on
the raw columns, so files and row groups whose statistics rule out a bad line are not read a second time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILING_YEARS = (2014, 2018)
PETITION_YEARS = (2009, 2019)
SURVEY_YEARS = (2009, 2019)
SURVEY_FAMILIES = ("national", "owner", "sector")


def quarantine_reason(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition flags the row, else NULL."""
    expr = None
    for reason, bad in rules:
        flagged = F.coalesce(bad, F.lit(True))
        expr = F.when(flagged, F.lit(reason)) if expr is None else expr.when(flagged, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def split_valid(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(valid rows with the input columns, quarantined rows with an added ``reason``).

    Each line that breaks a rule must make some condition true, not only NULL: a rule on a column
    that can be NULL says what NULL means, itself or through another rule."""
    reason = quarantine_reason(rules)
    bad = df.where(reduce(or_, [flagged for _, flagged in rules]))
    return df.where(reason.isNull()), bad.withColumn("reason", reason)


def _year_rules(col: str, years: tuple[int, int]) -> list[tuple[str, Column]]:
    lo, hi = years
    return [(f"missing {col}", F.col(col).isNull()),
            (f"{col} outside {lo}-{hi}", ~F.col(col).between(lo, hi))]


def filing_rules() -> list[tuple[str, Column]]:
    return [("missing case_number", F.col("case_number").isNull()),
            ("missing case_status", F.col("case_status").isNull()),
            *_year_rules("disclosure_year", FILING_YEARS)]


def petition_rules() -> list[tuple[str, Column]]:
    return [*_year_rules("fiscal_year", PETITION_YEARS),
            ("missing employer", F.col("employer").isNull())]


def survey_rules() -> list[tuple[str, Column]]:
    return [*_year_rules("survey_year", SURVEY_YEARS),
            ("unknown file_family", F.col("file_family").isNull() | ~F.col("file_family").isin(*SURVEY_FAMILIES)),
            ("missing occ_code", F.col("occ_code").isNull())]


def stage_filings(filings: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_valid(filings, filing_rules())


def stage_petitions(petitions: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_valid(petitions, petition_rules())


def stage_wage_survey(survey: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid survey lines with ``o_group`` renamed ``grp``; columns a year's layout lacks
    are NULL in the input already."""
    valid, bad = split_valid(survey, survey_rules())
    return valid.withColumnRenamed("o_group", "grp"), bad.withColumnRenamed("o_group", "grp")


# Partition columns of each staging table.
STAGE_PARTITIONS = {
    "stage_filings": ["disclosure_year"],
    "stage_petitions": ["fiscal_year"],
    "stage_wage_survey": ["survey_year", "file_family"],
}


# Reference SQL (DuckDB) for the staged rows of each load.
STAGE_FILINGS_SQL = """
SELECT * FROM lca_filings WHERE case_number IS NOT NULL AND case_status IS NOT NULL
  AND disclosure_year BETWEEN 2014 AND 2018"""

STAGE_PETITIONS_SQL = """
SELECT * FROM employer_petitions WHERE fiscal_year BETWEEN 2009 AND 2019 AND employer IS NOT NULL"""

STAGE_WAGE_SURVEY_SQL = """
SELECT * RENAME (o_group AS grp) FROM oes_estimates
WHERE survey_year BETWEEN 2009 AND 2019 AND file_family IN ('national', 'owner', 'sector')
  AND occ_code IS NOT NULL"""
