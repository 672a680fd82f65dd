"""The wage a certified filing should carry, learned from earlier years.

A robust regression that backs off from wide to narrow groups: the logarithm of the wage starts at the median of
all lines and is then corrected by occupation title, occupation code, wage level and worksite state in turn. Each
correction is the median of what is left in the group, drawn towards zero where the group has few lines, so
a new or rare value keeps what the wider groups say. Medians ignore hourly wages filed as yearly ones.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.functions import clean_soc_code
from wagegrid.plans.filing_analytics import lower_median
from wagegrid.plans.occupations import plain_title
from wagegrid.plans.warehouse import MIN_PLAUSIBLE_WAGE
from wagegrid.session import checkpoint_root, new_run_id
from wagegrid.sources.inputs import read_input
from wagegrid.sources.store import TableStore

LOG = logging.getLogger(__name__)
YEARS = (2014, 2017)
LATEST_YEAR = 2018
FEW = 50  # lines at which a group's correction counts half
TRAITS = ("title", "code", "level", "state")


def _usable(filings: DataFrame, first: int, last: int) -> DataFrame:
    return filings.where((F.col("case_status") == "CERTIFIED") & (F.col("prevailing_wage") > MIN_PLAUSIBLE_WAGE)
                         & F.col("disclosure_year").between(first, last)).select(
        "case_number", "prevailing_wage", plain_title("soc_title").alias("title"), clean_soc_code("soc_code").alias("code"),
        F.col("pw_wage_level").alias("level"), F.col("worksite_state").alias("state"))


def _corrected(lines: DataFrame, corrections: DataFrame, trait: str) -> DataFrame:
    """Adds the group's correction to ``expected``; a value without one keeps it."""
    joined = lines.join(corrections, lines[trait].eqNullSafe(corrections["_value"]), "left")
    return joined.withColumn("expected", F.col("expected") + F.coalesce("_correction", F.lit(0.0))).drop("_value", "_correction")


def expected_wages(filings: DataFrame) -> DataFrame:
    """One row per certified line of the latest year with a plausible wage: case_number, prevailing_wage and
    expected_wage (NULL only without any earlier line)."""
    checkpoint_root(filings.sparkSession)
    # Lines with the same traits and wage are one row from here on.
    learned = (_usable(filings, *YEARS).groupBy(*TRAITS, F.log("prevailing_wage").alias("wage")).agg(F.count(F.lit(1)).alias("n")).checkpoint())
    start = lower_median(learned.withColumn("all", F.lit(1)), ["all"], "wage", "m", "n").first()
    lines = _usable(filings, LATEST_YEAR, LATEST_YEAR).withColumn("expected", F.lit(start["m"] if start else None).cast("double"))
    learned = learned.withColumn("expected", F.lit(start["m"] if start else None).cast("double"))
    for trait in TRAITS:
        left = learned.withColumn("left", F.col("wage") - F.col("expected"))
        sizes = left.groupBy(F.col(trait).alias("_value")).agg(F.sum("n").alias("_lines"))
        medians = lower_median(left, [trait], "left", "_median", "n")
        corrections = (sizes.join(medians, F.col("_value").eqNullSafe(F.col(trait)))
                       .select("_value", (F.col("_median") * F.col("_lines") / (F.col("_lines") + FEW)).alias("_correction")).checkpoint())
        lines, learned = _corrected(lines, corrections, trait), _corrected(learned, corrections, trait)
    return lines.select("case_number", "prevailing_wage", F.exp("expected").alias("expected_wage"))


def median_errors(scored: DataFrame, filings: DataFrame) -> tuple[float | None, float | None]:
    """Median relative error of the expected wages, and of expecting the median earlier wage for every line."""
    usual = lower_median(_usable(filings, *YEARS).withColumn("all", F.lit(1)), ["all"], "prevailing_wage", "m").first()
    wage = F.col("prevailing_wage")
    errors = scored.select(F.explode(F.array(F.struct(F.lit("own").alias("kind"), (F.abs(F.col("expected_wage") - wage) / wage).alias("error")),
                                             F.struct(F.lit("usual").alias("kind"), (F.abs(F.lit(usual["m"] if usual else None) - wage) / wage).alias("error"))))
                           .alias("e")).select("e.*")
    found = {r["kind"]: r["m"] for r in lower_median(errors, ["kind"], "error", "m").collect()}
    return found.get("own"), found.get("usual")


def run_expected_wages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the expected wages with their median error and the one to beat."""
    store = TableStore.for_source(spark, "models", source_dir)
    filings = read_input(spark, source_dir, "lca_filings")
    entry = store.write_snapshot(expected_wages(filings), "expected_wages", new_run_id())
    scored = store.snapshot(entry)
    entry["median_error"], entry["median_error_to_beat"] = median_errors(scored, filings)
    store.commit({"expected_wages": entry})
    LOG.info("expected_wages: median error %s, to beat %s", entry["median_error"], entry["median_error_to_beat"])
    return scored
