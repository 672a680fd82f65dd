"""How much each trait of a visa petition changes its odds of denial, other traits equal.

Petitions are counted per combination of traits and outcome before the fit, so the logistic regression sees as many
rows as there are combinations, weighted, however many petitions stand behind them.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagegrid.operators.dedup import distinct_lines
from wagegrid.session import checkpoint_root
from wagegrid.sources.inputs import read_input

TRAITS = ("petition_type", "naics", "state", "fiscal_year")


def _values(facts: DataFrame) -> DataFrame:
    """(trait, value, petitions, denied) of all values of all traits."""
    return reduce(DataFrame.unionByName, [facts.groupBy(F.lit(t).alias("trait"), F.col(t).alias("value")).agg(
        F.sum("n").cast("bigint").alias("petitions"), F.sum(F.col("n") * F.col("denied")).alias("denied")) for t in TRAITS])


def _estimable(facts: DataFrame) -> DataFrame:
    """The facts without values that are never or always denied. Their odds have no finite maximum, and the
    others are estimated as if their petitions were not there. Leaving some out can lay bare more."""
    while True:
        rate = F.col("denied") / F.col("petitions")
        one_sided = _values(facts).where(rate.isin(0.0, 1.0)).select("trait", F.col("value").alias("_value")).checkpoint()
        if one_sided.isEmpty():
            return facts
        for t in TRAITS:
            facts = facts.join(one_sided.where(F.col("trait") == t), F.col(t).eqNullSafe(F.col("_value")), "left_anti")
        facts = facts.checkpoint()


def _fitted_ratios(facts: DataFrame, values: DataFrame) -> DataFrame:
    """(trait, place, odds_ratio) against the value in place 0 of each trait."""
    spark = facts.sparkSession
    schema = "trait string, place int, odds_ratio double"
    # One row for each value of a trait: industries, states and years, not petitions.
    left = values.join(_values(facts).select(F.col("trait").alias("_trait"), F.col("value").alias("_value")),
                       (F.col("trait") == F.col("_trait")) & F.col("value").eqNullSafe(F.col("_value")), "left_semi")
    numbered = left.withColumn("number", F.row_number().over(Window.partitionBy("trait").orderBy(F.desc("place"))) - 1).checkpoint()
    places: dict[str, list[int]] = {t: [] for t in TRAITS}
    for r in numbered.orderBy("number").select("trait", "place").collect():
        places[r["trait"]].append(r["place"])
    free = [t for t in TRAITS if len(places[t]) > 1]
    if not free:
        return spark.createDataFrame([], schema)
    coded = facts
    for t in free:  # the encoder leaves out the last number, which is the most frequent value
        number = numbered.where(F.col("trait") == t).select(F.col("value").alias("_value"), F.col("number").cast("double").alias(f"{t}_number"))
        coded = coded.join(number, F.col(t).eqNullSafe(F.col("_value"))).drop("_value")
    encoder = OneHotEncoder(inputCols=[f"{t}_number" for t in free], outputCols=[f"{t}_code" for t in free])
    features = VectorAssembler(inputCols=encoder.getOutputCols(), outputCol="features").transform(encoder.fit(coded).transform(coded))
    fitted = LogisticRegression(labelCol="denied", weightCol="n", regParam=0.0, maxIter=1000, tol=1e-14).fit(
        features.select("features", "denied", "n"))
    compared = [(t, p) for t in free for p in places[t][:-1]]
    return spark.createDataFrame([(t, p, math.exp(c)) for (t, p), c in zip(compared, fitted.coefficients.toArray().tolist()) if places[t][-1] == 0], schema)


def denial_factors(petitions: DataFrame) -> DataFrame:
    """Per trait and value: petitions, share denied, and odds ratio against the trait's most frequent value by an
    unpenalised logistic regression on all traits. A ratio without a finite maximum is NULL."""
    checkpoint_root(petitions.sparkSession)
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("initial_approval", "initial_denials", "continuing_approval", "continuing_denials")]
    lines = distinct_lines(petitions, F.trim("naics").alias("naics"), F.trim("state").alias("state"), F.col("fiscal_year").cast("string").alias("fiscal_year"), *counts)
    outcomes = F.inline(F.array(*[F.struct(F.lit(kind.capitalize()).alias("petition_type"), F.lit(float(denied)).alias("denied"), F.col(f"{kind}_{column}").alias("n"))
                                  for kind in ("initial", "continuing") for denied, column in ((0, "approval"), (1, "denials"))]))
    facts = (lines.select("naics", "state", "fiscal_year", outcomes).where("n > 0")
             .groupBy(*TRAITS, "denied").agg(F.sum("n").cast("double").alias("n")).checkpoint())
    order = Window.partitionBy("trait").orderBy(F.desc("petitions"), F.col("value").asc_nulls_last())
    values = _values(facts).withColumn("place", F.row_number().over(order) - 1).checkpoint()
    ratios = _fitted_ratios(_estimable(facts), values)
    return values.join(ratios, ["trait", "place"], "left").select(
        "trait", "value", "petitions", (F.col("denied") / F.col("petitions")).alias("denial_rate"),
        F.when(F.col("place") == 0, F.lit(1.0)).otherwise(F.col("odds_ratio")).alias("odds_ratio"))


def run_denial_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    return denial_factors(read_input(spark, source_dir, "employer_petitions"))
