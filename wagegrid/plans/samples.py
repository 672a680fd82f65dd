"""Trial runs: small samples pushed through the curation steps before a full run, to check
the rules by eye. Each writes every stage to its own output (the taps are read back from
the written tables, never recomputed) and the final rows as JSON lines in a run folder.
A sample's limit is the feature here: it picks any n qualifying rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.functions import read_ymd_text, repair_short_soc_code, rewrite_date_text, sample_soc_code
from wagegrid.operators.dedup import keep_singletons
from wagegrid.plans.warehouse import (
    APPLICATION_COLUMNS,
    EMPLOYER_COLUMNS,
    OCCUPATION_COLUMNS,
    OWNERSHIP_COLUMNS,
    Warehouse,
)
from wagegrid.session import new_run_id
from wagegrid.sources.store import TableStore

NAMESPACE = "trial_runs"


def sample_singletons(df: DataFrame, columns, n: int = 100) -> DataFrame:
    """Any ``n`` rows that have no exact copy over ``columns``."""
    return keep_singletons(df, columns).limit(n)


def sample_occupation_stages(occupations: DataFrame, n: int = 50) -> dict[str, DataFrame]:
    """The first trial run's stages: plausible singletons, then dates rewritten and read,
    then codes rewritten by the early rule."""
    plausible = occupations.where((F.col("prevailing_wage_YR") > 5000) & (F.length("soc_code") > 5))
    singles = keep_singletons(plausible, OCCUPATION_COLUMNS).limit(n)
    return {"sample_occupation_singletons": singles, **sample_occupation_stages_from(singles)}


def repair_codes(occupations: DataFrame, n: int = 200) -> DataFrame:
    """Any ``n`` rows with an undashed code whose length is not 7, codes repaired."""
    c = F.col("soc_code")
    picked = occupations.where(c.isNotNull() & (F.length(c) != 7) & ~c.contains("-")).limit(n)
    return picked.withColumn("soc_code", repair_short_soc_code("soc_code"))


def _publish_sample(spark: SparkSession, source_dir: str, frames: dict[str, DataFrame], final: str) -> DataFrame:
    """Write the first stage, derive later stages from the written rows, write them too."""
    store = TableStore.for_source(spark, NAMESPACE, source_dir)
    return store.snapshot(store.publish(frames, new_run_id(), json_copies=[final])[final])


def run_sample_employers(spark: SparkSession, source_dir: str) -> DataFrame:
    sample = sample_singletons(Warehouse(spark, source_dir).employer(), EMPLOYER_COLUMNS, 100)
    return _publish_sample(spark, source_dir, {"sample_employers": sample}, "sample_employers")


def run_sample_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    sample = sample_singletons(Warehouse(spark, source_dir).application(), APPLICATION_COLUMNS, 100)
    return _publish_sample(spark, source_dir, {"sample_applications": sample}, "sample_applications")


def run_sample_ownership(spark: SparkSession, source_dir: str) -> DataFrame:
    sample = sample_singletons(Warehouse(spark, source_dir).ownership(), OWNERSHIP_COLUMNS, 100)
    return _publish_sample(spark, source_dir, {"sample_ownership": sample}, "sample_ownership")


def run_sample_occupation(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore.for_source(spark, NAMESPACE, source_dir)
    run_id = new_run_id()
    stages = sample_occupation_stages(Warehouse(spark, source_dir).occupation())
    # The sample is drawn once and written; later stages read the written sample, so every
    # tap shows the same rows.
    drawn = store.publish_one(stages["sample_occupation_singletons"], "sample_occupation_singletons", run_id)
    entries = store.publish(sample_occupation_stages_from(drawn), run_id, json_copies=["sample_occupation"])
    return store.snapshot(entries["sample_occupation"]).select(*OCCUPATION_COLUMNS)


def sample_occupation_stages_from(singles: DataFrame) -> dict[str, DataFrame]:
    dated = singles.withColumns({
        "employment_start_date": read_ymd_text(rewrite_date_text("employment_start_date")),
        "employment_end_date": read_ymd_text(rewrite_date_text("employment_end_date"))})
    return {"sample_occupation_dates": dated,
            "sample_occupation": dated.withColumn("soc_code", sample_soc_code("soc_code"))}


def run_repair_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    repaired = repair_codes(Warehouse(spark, source_dir).occupation())
    return _publish_sample(spark, source_dir, {"repair_codes": repaired}, "repair_codes")
