"""Declared schemas of the raw input tables and a reader that applies them.

Every raw table is one Parquet dataset ``<source_dir>/<name>.parquet`` (a file or a folder of
files). Reading with a declared schema fixes the column types the jobs rely on, and lets
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Column lists of the raw inputs, as Spark DDL, in table order.
FILINGS_DDL = (
    "case_number string, disclosure_year int, case_status string, case_submitted string, "
    "decision_date string, visa_class string, employer_name string, employer_address string, "
    "employer_city string, employer_state string, employer_postal_code string, "
    "employer_country string, employer_province string, h_1b_dependent boolean, "
    "willful_violator boolean, job_title string, employment_start_date string, "
    "employment_end_date string, soc_code string, soc_title string, prevailing_wage double, "
    "pw_wage_level string, pw_wage_source string, pw_wage_source_year bigint, "
    "pw_wage_source_other string, worksite_city string, worksite_county string, "
    "worksite_state string, worksite_postal_code string"
)
PETITIONS_DDL = (
    "fiscal_year int, employer string, initial_approval bigint, initial_denials bigint, "
    "continuing_approval bigint, continuing_denials bigint, naics string, tax_id string, "
    "state string, city string, zip_code string"
)
SURVEY_DDL = (
    "survey_year int, file_family string, area bigint, area_title string, naics string, "
    "naics_title string, ownership string, own_code bigint, occ_code string, occ_title string, "
    "o_group string, tot_emp bigint, emp_prse double, pct_total double, pct_rpt bigint, "
    "h_mean double, a_mean bigint, mean_prse double, h_pct10 double, h_pct25 double, "
    "h_median double, h_pct75 double, h_pct90 double, a_pct10 bigint, a_pct25 bigint, "
    "a_median bigint, a_pct75 bigint, a_pct90 bigint, annual boolean, hourly boolean"
)
APPS_DDL = ("id string, url string, title string, developer string, developer_link string, "
            "icon string, rating double, reviews_count bigint")
CATEGORIES_DDL = "id string, title string"
APP_CATEGORIES_DDL = "app_id string, category_id string"
KEY_BENEFITS_DDL = "app_id string, title string, description string"
PRICING_PLANS_DDL = "id string, app_id string, title string, price double"
PLAN_FEATURES_DDL = "pricing_plan_id string, app_id string, feature string"
APP_REVIEWS_DDL = ("app_id string, author string, rating bigint, posted_at string, body string, "
                   "helpful_count bigint")
LISTINGS_DDL = (
    "listing_id bigint, name string, property_type string, price double, bedrooms bigint, "
    "availability_365 bigint, host_id bigint, host_location string, neighborhood_id string, "
    "neighborhood_name string, amenities array<string>"
)
LISTING_REVIEWS_DDL = ("review_id bigint, listing_id bigint, date string, reviewer_id bigint, "
                       "reviewer_name string, comments string")

INPUT_DDL = {
    "lca_filings": FILINGS_DDL,
    "employer_petitions": PETITIONS_DDL,
    "oes_estimates": SURVEY_DDL,
    "apps": APPS_DDL,
    "categories": CATEGORIES_DDL,
    "app_categories": APP_CATEGORIES_DDL,
    "key_benefits": KEY_BENEFITS_DDL,
    "pricing_plans": PRICING_PLANS_DDL,
    "plan_features": PLAN_FEATURES_DDL,
    "app_reviews": APP_REVIEWS_DDL,
    "listings": LISTINGS_DDL,
    "listing_reviews": LISTING_REVIEWS_DDL,
}

# Name of the row-position column added by ``read_input(..., with_position=True)``.
POSITION = "_position"


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(INPUT_DDL[name])


def input_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def input_version(spark: SparkSession, source_dir: str, names: Sequence[str]) -> str:
    """Digest of the names, sizes and times of the files behind raw tables: it changes when they do."""
    context = spark.sparkContext
    files = []
    for name in names:
        path = context._jvm.org.apache.hadoop.fs.Path(input_path(source_dir, name))
        found = path.getFileSystem(context._jsc.hadoopConfiguration()).listFiles(path, True)
        while found.hasNext():
            status = found.next()
            files.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(files)).encode()).hexdigest()


def read_input(spark: SparkSession, source_dir: str, name: str,
               with_position: bool = False) -> DataFrame:
    """Read raw table ``name`` from ``source_dir`` with its declared schema.

    ``with_position`` adds ``_position``, a struct (file path, row index in file) whose
    ordering is the table order. Jobs that keep "the first line" or "the last line" per key,
    or keep child order inside a document, order by it; it comes from the Parquet scan's
    metadata, so it costs no shuffle and survives any later repartitioning.
    """
    reader = spark.read
    if name in INPUT_DDL:
        reader = reader.schema(schema_of(name))
    df = reader.parquet(input_path(source_dir, name))
    if with_position:
        df = df.withColumn(POSITION, table_position())
    return df


def table_position() -> Column:
    """Position of a scanned Parquet row: (file path, row index within the file)."""
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))
