"""Quality checks of the visa and wage warehouse and the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.functions import clean_soc_code
from wagegrid.operators import quality as Q
from wagegrid.plans.warehouse import (
    APPLICATION_COLUMNS,
    EMPLOYER_COLUMNS,
    OCCUPATION_COLUMNS,
    OWNERSHIP_COLUMNS,
    Warehouse,
    plausible_occupations,
)
from wagegrid.sources.inputs import INPUT_DDL, input_path, read_input

INVENTORY_TABLES = (
    "lca_filings", "employer_petitions", "oes_estimates", "apps", "categories",
    "app_categories", "key_benefits", "pricing_plans", "plan_features", "app_reviews",
    "listings", "listing_reviews",
)


def check_duplicate_groups(employers: DataFrame, applications: DataFrame,
                           occupations: DataFrame, ownership: DataFrame) -> DataFrame:
    """Duplicate groups and surplus rows of each modeled table, one row per entity."""
    parts = [Q.duplicate_group_stats(employers, "Employer", EMPLOYER_COLUMNS),
             Q.duplicate_group_stats(applications, "Application", APPLICATION_COLUMNS),
             Q.duplicate_group_stats(occupations, "Occupation", OCCUPATION_COLUMNS),
             Q.duplicate_group_stats(ownership, "Ownership", OWNERSHIP_COLUMNS)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_case_number_key(filings: DataFrame) -> DataFrame:
    """Case numbers on more than one line, with how many distinct whole lines they carry."""
    return Q.repeated_keys(filings, "case_number")


def check_candidate_key(employers: DataFrame) -> DataFrame:
    """Does (employer_name, employer_city) identify modeled employer rows?"""
    return Q.candidate_key_stats(employers.select(*EMPLOYER_COLUMNS), ["employer_name", "employer_city"])


def check_lost_filings(applications: DataFrame, occupations: DataFrame,
                       curated_employers: DataFrame) -> DataFrame:
    """Modeled rows that find no curated employer by name and city (the rows curation drops)."""
    keys = ["employer_name", "employer_city"]
    return (Q.lost_rows(applications, curated_employers, keys, "Application")
            .unionByName(Q.lost_rows(occupations, curated_employers, keys, "Occupation")))


def code_format_rules() -> dict:
    c = F.col("soc_code")
    return {
        "null": c.isNull(),
        "has_dot": c.contains("."),
        "has_slash": c.contains("/"),
        "no_dash": c.isNotNull() & ~c.contains("-"),
        "length_not_7": c.isNotNull() & (F.length(c) != 7),
        "clean_null": c.isNotNull() & clean_soc_code(c).isNull(),
    }


def check_code_format(occupations: DataFrame) -> DataFrame:
    """Rows flagged by each occupation-code format rule, all rules in one pass."""
    return Q.rule_counts(occupations, code_format_rules())


def change_audit(occupations: DataFrame) -> DataFrame:
    """Raw codes that the cleaning changes, with the new value and affected row count."""
    rows = plausible_occupations(occupations)
    return Q.value_changes(rows, F.col("soc_code"), clean_soc_code("soc_code"))


def table_inventory(spark: SparkSession, source_dir: str, names=INVENTORY_TABLES) -> DataFrame:
    """Row and column counts and column lists of the raw input tables, as each is stored."""
    return Q.table_inventory({n: spark.read.parquet(input_path(source_dir, n)) for n in names if n in INPUT_DDL})


# ------------------------------------------------------------------------- runners
def run_check_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return check_duplicate_groups(w.employer(), w.application(), w.occupation(), w.ownership())


def run_check_case_number_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_case_number_key(read_input(spark, source_dir, "lca_filings"))


def run_check_candidate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_candidate_key(Warehouse(spark, source_dir).employer())


def run_check_lost_filings(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return check_lost_filings(w.application(), w.occupation(), w.curated_employer())


def run_check_code_format(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_code_format(Warehouse(spark, source_dir).occupation())


def run_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_audit(Warehouse(spark, source_dir).occupation())


def run_table_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_inventory(spark, source_dir)
