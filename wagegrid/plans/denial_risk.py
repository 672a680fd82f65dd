"""Denial risk: learn from earlier disclosure years which filings are denied, then score the
latest year's decided filings.

The model is a Spark ML pipeline (feature hashing of categorical columns plus numeric
features, then logistic regression), trained and applied as distributed jobs; nothing is
collected to the driver but the model's coefficients. Features never include the case
status or decision date. Training is deterministic for a given input, so equal input gives
equal scores.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.functions import clean_soc_code, parse_date_text
from wagegrid.session import new_run_id, warehouse_root
from wagegrid.sources.inputs import read_input
from wagegrid.sources.store import TableStore

LOG = logging.getLogger("wagegrid")

TRAIN_YEARS = (2014, 2017)
SCORE_YEAR = 2018
DECIDED = ("CERTIFIED", "DENIED")
CATEGORICAL = ["visa_class", "employer_state", "worksite_state", "pw_wage_level", "pw_wage_source",
               "soc_major", "employer_key", "h_1b_dependent_s", "willful_violator_s"]
NUMERIC = ["log_wage", "hourly_like", "lead_days", "employment_days", "title_length"]


def features(filings: DataFrame) -> DataFrame:
    """Model inputs of each line; the label is 1 for DENIED."""
    wage = F.col("prevailing_wage")
    submitted = parse_date_text("case_submitted")
    start = parse_date_text("employment_start_date")
    end = parse_date_text("employment_end_date")
    return filings.select(
        "case_number", "disclosure_year",
        (F.col("case_status") == "DENIED").cast("int").alias("label"),
        "visa_class", "employer_state", "worksite_state", "pw_wage_level", "pw_wage_source",
        F.substring(clean_soc_code("soc_code"), 1, 2).alias("soc_major"),
        F.upper(F.trim("employer_name")).alias("employer_key"),
        F.col("h_1b_dependent").cast("string").alias("h_1b_dependent_s"),
        F.col("willful_violator").cast("string").alias("willful_violator_s"),
        F.coalesce(F.log1p(F.greatest(wage, F.lit(0.0))), F.lit(0.0)).alias("log_wage"),
        F.when(wage < 1000, 1.0).otherwise(0.0).alias("hourly_like"),
        F.coalesce(F.datediff(start, submitted).cast("double"), F.lit(0.0)).alias("lead_days"),
        F.coalesce(F.datediff(end, start).cast("double"), F.lit(0.0)).alias("employment_days"),
        F.coalesce(F.length("job_title").cast("double"), F.lit(0.0)).alias("title_length"))


def _decided(filings: DataFrame) -> DataFrame:
    return filings.where(F.col("case_status").isin(*DECIDED))


def train(filings: DataFrame, reg: float = 0.01) -> PipelineModel:
    lo, hi = TRAIN_YEARS
    rows = features(_decided(filings).where(F.col("disclosure_year").between(lo, hi)))
    hasher = FeatureHasher(inputCols=CATEGORICAL + NUMERIC, outputCol="features",
                           categoricalCols=CATEGORICAL, numFeatures=1 << 18)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                            elasticNetParam=0.0, maxIter=50, standardization=True)
    return Pipeline(stages=[hasher, lr]).fit(rows)


def score(model: PipelineModel, filings: DataFrame) -> DataFrame:
    """One row per distinct scored case number: label (1 if any line is DENIED) and the
    highest denial probability among its lines."""
    rows = features(_decided(filings).where(F.col("disclosure_year") == SCORE_YEAR))
    scored = model.transform(rows).select(
        "case_number", "label", vector_to_array("probability")[1].alias("p"))
    return scored.groupBy("case_number").agg(F.max("label").cast("int").alias("label"),
                                             F.max("p").alias("score"))


def roc_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of score against label (a distributed evaluation)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.select(F.col("score").cast("double"), F.col("label").cast("double")))


def denial_risk_scores(filings: DataFrame, model_dir: str | None = None) -> tuple[DataFrame, float]:
    """Train, save the model under ``model_dir`` (default: a new folder in the warehouse),
    and score with the saved model. The reloaded model carries only its coefficients, so
    scoring tasks never capture the training summary or the session."""
    spark = filings.sparkSession
    path = model_dir or f"{warehouse_root(spark)}/wagegrid/models/denial_risk/{new_run_id()}"
    train(filings).write().save(path)
    scored = score(PipelineModel.load(path), filings)
    return scored, roc_auc(scored)


def run_denial_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores the latest year and publishes them with the ROC area in the table's entry."""
    store = TableStore.for_source(spark, "models", source_dir)
    run_id = new_run_id()
    scored, auc = denial_risk_scores(read_input(spark, source_dir, "lca_filings"),
                                     f"{store.root}/denial_risk_model/{run_id}")
    entry = store.write_snapshot(scored, "denial_risk_scores", run_id)
    entry["roc_auc"] = auc
    store.commit({"denial_risk_scores": entry})
    LOG.info("denial_risk_scores: ROC area on %s lines = %.4f", SCORE_YEAR, auc)
    return store.snapshot(entry)
