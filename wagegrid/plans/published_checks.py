"""Key checks of the published warehouse, run on the stored tables before reports read them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.plans import refresh
from wagegrid.sources.store import TableStore

PRIMARY_KEYS = {"curate_employer": "employer_id", "curate_application": "case_id", "curate_occupation": "job_id", "curate_ownership": "ownership_id"}
FOREIGN_KEYS = {"curate_application": "employer_id", "curate_occupation": "employer_id"}


def _finding(table: str, check: str, column: str, per_value: DataFrame, failed: F.Column) -> DataFrame:
    return per_value.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), "row_count", "failures")


def verify_warehouse(store: TableStore) -> DataFrame:
    """Per key of the published tables, the rows and how many break it: NULL or repeated primary keys (all
    copies count), and NULL foreign keys or ones that no employer has. Rows are counted per key value first, so a
    key on very many rows is one row in the join."""
    def per_value(table: str, column: str) -> DataFrame:
        return store.table(table).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))

    found = [_finding(t, "primary key", c, per_value(t, c), F.col("value").isNull() | (F.col("n") > 1)) for t, c in PRIMARY_KEYS.items()]
    parents = store.table("curate_employer").select(F.col("employer_id").alias("value"), F.lit(True).alias("there")).distinct()
    found += [_finding(t, "foreign key", c, per_value(t, c).join(parents, "value", "left"), F.col("there").isNull()) for t, c in FOREIGN_KEYS.items()]
    return reduce(DataFrame.unionByName, found)


def run_verify_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks the warehouse as the refresh published it, refreshing it first if its input has changed since."""
    return verify_warehouse(refresh.current_warehouse(spark, source_dir))
