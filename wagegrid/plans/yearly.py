"""Yearly upkeep of the curated warehouse: a new year's filings join it without a rebuild.

The curated tables hold the rows that occur exactly once among all filing lines, so a new line can add a
row or take one away. What decides is whether its content occurred before. For each table the store therefore
keeps a history that only grows: one part for each batch of filings, with its distinct rows, how many lines each
had, and whether an earlier part has the row too. Adding a year reads the keys of older parts (16 bytes a row) and
writes one new part. A row is curated when it came once and never again.

Each batch publishes its histories and both reports in one version, so the version before stays readable until
the new one is complete; what changed between the two is published beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.functions import clean_soc_code, content_key
from wagegrid.plans import visa_reports as R
from wagegrid.plans import warehouse as W
from wagegrid.plans.warehouse_sql import OWNERSHIP_DEMAND_SQL, PROCESSING_TIME_SQL
from wagegrid.session import new_run_id
from wagegrid.sources import catalog
from wagegrid.sources.inputs import read_input
from wagegrid.sources.store import TableStore

NAMESPACE = "visa_years"
CATALOG_NAMESPACE = "wagegrid_visa_years"
NEWEST_YEAR = 2018
KEY = ["_key", "_second"]

# History -> its rows from filing lines, and the columns that tell rows apart.
HISTORIES = {
    "employer_history": (W.model_employer, W.EMPLOYER_COLUMNS),
    "application_history": (W.model_application, W.APPLICATION_COLUMNS),
    "occupation_history": (lambda filings: W.plausible_occupations(W.model_occupation(filings)), W.OCCUPATION_COLUMNS),
}
# Report -> (group column, value column).
REPORTS = {"processing_time": ("CASE_STATUS", "DateDiff_avg"), "ownership_demand": ("ownership", "count")}


def history_part(rows: DataFrame, columns: list[str], earlier: DataFrame | None) -> DataFrame:
    """The distinct ``rows`` with their key (128 bits of content hash), the number of lines, and whether
    ``earlier`` parts have them too."""
    keyed = rows.select(content_key(*columns).alias(KEY[0]), F.xxhash64(F.lit("row"), *columns).alias(KEY[1]), F.struct(*columns).alias("_row"))
    part = keyed.groupBy(*KEY).agg(F.first("_row").alias("_row"), F.count(F.lit(1)).alias("_lines"))
    if earlier is None:
        return part.select(*KEY, "_lines", F.lit(False).alias("_again"), "_row.*")
    known = earlier.where(~F.col("_again")).select(*KEY, F.lit(True).alias("_known"))
    return part.join(known, KEY, "left").select(*KEY, "_lines", F.col("_known").isNotNull().alias("_again"), "_row.*")


def singletons(history: DataFrame) -> DataFrame:
    """The rows that all parts of a history together have exactly once."""
    again = history.where("_again").select(*KEY)
    return history.where("_lines = 1 and not _again").join(again, KEY, "left_anti").drop(*KEY, "_lines", "_again")


def add_filings(store: TableStore, filings: DataFrame, survey: DataFrame | None = None) -> tuple[int, str]:
    """Adds filing lines to the histories and publishes both reports anew. With the wage ``survey``, starts
    afresh instead of adding. Returns the published version and the run that wrote it."""
    run_id = new_run_id()
    before = store.manifest() if survey is None else {}
    entries = {}
    for name, (model, columns) in HISTORIES.items():
        earlier = before.get(name)
        part = history_part(model(filings), columns, store.snapshot(earlier) if earlier else None)
        entries[name] = store.write_part(part, name, run_id, earlier)
    if survey is not None:
        entries["curate_ownership"] = store.write_snapshot(W.curate_ownership(W.model_ownership(survey)), "curate_ownership", run_id)

    employers, applications, occupations = (singletons(store.snapshot(entries[name])) for name in HISTORIES)
    ownership = store.snapshot(entries.get("curate_ownership") or before["curate_ownership"])
    reports = {
        "processing_time": R.processing_time(applications.withColumnRenamed("DECESION_DATE", "DECISION_DATE"), employers, R.BY_NAME),
        "ownership_demand": R.ownership_demand(ownership, occupations.withColumn("soc_code", clean_soc_code("soc_code")), employers, R.BY_NAME),
    }
    views = [R.VIEW_NAMES[report] for report in reports]
    for view, df in zip(views, reports.values()):
        entries[view] = store.write_snapshot(df, view, run_id)
    version = store.commit(entries)
    catalog.publish_views(store.spark, store, CATALOG_NAMESPACE, views)
    return version, run_id


def report_changes(store: TableStore, old: int, new: int) -> DataFrame:
    """Each group of both reports with its value in two published versions, NULL where one lacks it."""
    tables = [store.manifest(v) for v in (old, new)]
    parts = []
    for report, (group, value) in REPORTS.items():
        a, b = (store.snapshot(t[R.VIEW_NAMES[report]]).select(F.col(group).alias(f"{side}_key"), F.col(value).cast("double").alias(f"{side}_value"),
                                                              F.lit(True).alias(side)) for t, side in zip(tables, ("old", "new")))
        key = F.when(F.col("new").isNotNull(), F.col("new_key")).otherwise(F.col("old_key"))
        parts.append(a.join(b, F.col("old_key").eqNullSafe(F.col("new_key")), "full")
                     .select(F.lit(report).alias("report"), key.alias("group_key"), "old_value", "new_value"))
    return parts[0].unionByName(parts[1])


def yearly_refresh_changes(store: TableStore, filings: DataFrame, survey: DataFrame, newest: int = NEWEST_YEAR) -> DataFrame:
    """Publishes the warehouse without the ``newest`` year, adds that year, and returns how each report group
    changed. The replaced reports are removed once the comparison is written."""
    old, first_run = add_filings(store, filings.where(F.col("disclosure_year") < newest), survey)
    new, _ = add_filings(store, filings.where(F.col("disclosure_year") == newest))
    changes = store.publish_one(report_changes(store, old, new), "report_changes")
    store.retire([first_run])
    return changes


def run_yearly_refresh_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return yearly_refresh_changes(TableStore.for_source(spark, NAMESPACE, source_dir), read_input(spark, source_dir, "lca_filings"),
                                  read_input(spark, source_dir, "oes_estimates"))


# ------------------------------------------------------------------------- reference SQL
def _of_years(report_sql: str, last: int) -> str:
    return f"""SELECT * FROM (WITH lca_filings AS (SELECT * FROM main.lca_filings WHERE disclosure_year <= {last})
        SELECT * FROM ({report_sql}))"""


YEARLY_REFRESH_CHANGES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{report}' AS report, CASE WHEN b.there THEN b.{group} ELSE a.{group} END AS group_key,
       CAST(a.{value} AS DOUBLE) AS old_value, CAST(b.{value} AS DOUBLE) AS new_value
FROM (SELECT *, true AS there FROM ({_of_years(sql, NEWEST_YEAR - 1)})) a
FULL JOIN (SELECT *, true AS there FROM ({_of_years(sql, NEWEST_YEAR)})) b ON a.{group} IS NOT DISTINCT FROM b.{group}"""
    for (report, (group, value)), sql in zip(REPORTS.items(), (PROCESSING_TIME_SQL, OWNERSHIP_DEMAND_SQL)))
