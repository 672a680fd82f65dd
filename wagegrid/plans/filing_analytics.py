"""Analytics over raw filing lines: code and date mappings, wage comparisons, demand by
state, top employers per year and approximate (sketch-based) summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagegrid.functions import clean_soc_code, lenient_soc_code, parse_date_text
from wagegrid.plans.warehouse import filed_wage
from wagegrid.session import checkpoint_root
from wagegrid.sources.inputs import read_input

DATE_TEXT_COLUMNS = ("case_submitted", "decision_date", "employment_start_date", "employment_end_date")


def soc_code_map(filings: DataFrame) -> DataFrame:
    """Every distinct raw occupation code (NULL included) and its cleaned form."""
    return (filings.select(F.col("soc_code").alias("raw_code")).distinct()
            .select("raw_code", clean_soc_code("raw_code").alias("clean_code")))


def soc_code_lenient_map(filings: DataFrame) -> DataFrame:
    """Every distinct raw occupation code and its form under the lenient rule."""
    return (filings.select(F.col("soc_code").alias("raw_code")).distinct()
            .select("raw_code", lenient_soc_code("raw_code").alias("lenient_code")))


def date_text_map(filings: DataFrame) -> DataFrame:
    """Every distinct non-NULL date text of the four date columns and the date it reads as."""
    texts = filings.select(F.explode(F.array(*DATE_TEXT_COLUMNS)).alias("raw_text"))
    return (texts.where(F.col("raw_text").isNotNull()).distinct()
            .select("raw_text", parse_date_text("raw_text").alias("parsed")))


def _plausible_coded_lines(filings: DataFrame, floor: float = 5000, wage: Column | None = None) -> DataFrame:
    return (filings.select("disclosure_year", (filed_wage() if wage is None else wage).alias("wage"),
                           clean_soc_code("soc_code").alias("soc_code"))
            .where((F.col("wage") > floor) & F.col("soc_code").isNotNull()))


def wage_vs_survey(filings: DataFrame, survey: DataFrame) -> DataFrame:
    """Per disclosure year and cleaned code: filing count, mean wage, the national survey
    median of the same year (largest if several) and the share of filings below it. Filings are
    counted per wage before the join, so a popular code brings only its distinct wages."""
    medians = (survey.where(F.col("file_family") == "national")
               .groupBy(F.col("survey_year").alias("disclosure_year"), F.col("occ_code").alias("soc_code"))
               .agg(F.max("a_median").alias("survey_median")))
    wages = (_plausible_coded_lines(filings).groupBy("disclosure_year", "soc_code", "wage")
             .agg(F.count(F.lit(1)).alias("n"))
             .join(medians, ["disclosure_year", "soc_code"], "left"))
    below = F.when(F.col("wage") < F.col("survey_median"), F.col("n")).otherwise(0)
    return wages.groupBy("disclosure_year", "soc_code").agg(
        F.sum("n").alias("filings"),
        (F.sum(F.col("wage") * F.col("n")) / F.sum("n")).alias("mean_wage"),
        F.max("survey_median").alias("survey_median"),
        F.when(F.max("survey_median").isNotNull(), F.sum(below) / F.sum("n")).alias("below_median_share"))


def top_employers_by_year(filings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` employer names with the most lines per disclosure year (ties by name).
    Spark applies the rank filter as a partial per-task limit before the window shuffle."""
    counts = filings.groupBy("disclosure_year", "employer_name").agg(F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("disclosure_year").orderBy(F.col("lines").desc(), F.col("employer_name").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("disclosure_year", "rank", "employer_name", "lines"))


def lower_median(df: DataFrame, keys: list[str], value: str, out: str, lines: str | None = None) -> DataFrame:
    """Exact lower median per group: the smallest value with at least half of the group's
    non-NULL values at or below it. A row counts ``lines`` times where that column is given.

    Fully distributed, so no group ever sits in one task: values are counted per
    (group, value); the counts are range-partitioned on (group, value), which splits even a
    group holding a third of all rows over many tasks; running counts are taken inside each
    (group, range piece); and each piece is shifted by the total of the group's earlier
    pieces, a table of at most (groups x partitions) rows. The ranged counts are checkpointed: the
    piece numbers would differ if Spark dealt them again for the second use."""
    checkpoint_root(df.sparkSession)
    counted = (df.where(F.col(value).isNotNull()).groupBy(*keys, value)
               .agg((F.sum(lines) if lines else F.count(F.lit(1))).alias("_n")))
    ranged = counted.repartitionByRange(*keys, value).withColumn("_piece", F.spark_partition_id()).checkpoint()
    w_local = (Window.partitionBy(*keys, "_piece").orderBy(value)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_run", F.sum("_n").over(w_local))
    pieces = local.groupBy(*keys, "_piece").agg(F.sum("_n").alias("_size"))
    w_before = (Window.partitionBy(*keys).orderBy("_piece")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (pieces.withColumn("_offset", F.coalesce(F.sum("_size").over(w_before), F.lit(0)))
               .withColumn("_total", F.sum("_size").over(Window.partitionBy(*keys)))
               .select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_piece").alias("_o_piece"),
                       "_offset", "_total"))
    cond = [local[k].eqNullSafe(offsets[f"_o_{k}"]) for k in keys] + [local["_piece"] == offsets["_o_piece"]]
    placed = local.join(offsets, cond)
    return (placed.where((F.col("_run") + F.col("_offset")) * 2 >= F.col("_total"))
            .groupBy(*keys).agg(F.min(value).alias(out)))


def worksite_state_demand(filings: DataFrame, status: str = "CERTIFIED") -> DataFrame:
    """Per disclosure year and worksite state: certified lines and their exact median wage."""
    certified = filings.where(F.col("case_status") == status)
    keys = ["disclosure_year", "worksite_state"]
    counts = certified.groupBy(*keys).agg(F.count(F.lit(1)).alias("certified_lines"))
    medians = lower_median(certified, keys, "prevailing_wage", "median_wage").select(
        *[F.col(k).alias("_m_" + k) for k in keys], "median_wage")
    cond = [counts[k].eqNullSafe(medians["_m_" + k]) for k in keys]
    return counts.join(medians, cond, "left").select(*keys, "certified_lines", "median_wage")


def approx_distinct_employers(filings: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct employer names per year, and exact line counts.
    The sketch merges map-side, so no task ever holds the set of names."""
    return filings.groupBy("disclosure_year").agg(
        F.approx_count_distinct("employer_name", rsd=relative_error).cast("double").alias("approx_employers"),
        F.count(F.lit(1)).alias("exact_lines"))


def approx_wage_quantiles(filings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of filed wages per cleaned code from a mergeable quantile
    sketch (Greenwald-Khanna), rank error 1 / ``accuracy``; exact line counts.
    Wages are taken as filed, with cents."""
    lines = _plausible_coded_lines(filings, wage=F.col("prevailing_wage"))
    q = F.percentile_approx("wage", [0.5, 0.9], accuracy)
    return (lines.groupBy("soc_code")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("soc_code", "lines", F.col("_q")[0].alias("approx_median"),
                    F.col("_q")[1].alias("approx_p90")))


def wage_level_mix(filings: DataFrame) -> DataFrame:
    """Share of filing lines per wage level (NULL a level) within each disclosure year and
    cleaned occupation code, for lines whose code cleans to a value."""
    coded = filings.select("disclosure_year", clean_soc_code("soc_code").alias("soc_code"), "pw_wage_level") \
        .where(F.col("soc_code").isNotNull())
    counts = coded.groupBy("disclosure_year", "soc_code", "pw_wage_level").agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy("disclosure_year", "soc_code"))
    return counts.withColumn("share", F.col("lines").cast("double") / total.cast("double"))


def fiscal_year(d: F.Column) -> F.Column:
    """Federal fiscal year of a date: October to December count toward the next year."""
    return F.year(d) + F.when(F.month(d) >= 10, 1).otherwise(0)


def late_filings(filings: DataFrame) -> DataFrame:
    """Per disclosure year and status: lines, lines with a readable submission date, and
    lines submitted in an earlier fiscal year than the file that discloses them."""
    submitted = parse_date_text("case_submitted")
    late = submitted.isNotNull() & (fiscal_year(submitted) < F.col("disclosure_year"))
    counted = filings.groupBy("disclosure_year", "case_status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(submitted).alias("dated_lines"),
        F.count_if(late).alias("late_lines"))
    return counted.withColumn(
        "late_share", F.when(F.col("dated_lines") > 0,
                             F.col("late_lines").cast("double") / F.col("dated_lines").cast("double")))


def _national_medians(survey: DataFrame) -> DataFrame:
    return (survey.where(F.col("file_family") == "national")
            .groupBy(F.col("survey_year").alias("disclosure_year"), F.col("occ_code").alias("soc_code"))
            .agg(F.max("a_median").alias("survey_median")))


def employer_wage_premium(filings: DataFrame, survey: DataFrame) -> DataFrame:
    """Per employer name and disclosure year: plausible coded lines, how many have a survey
    median for their code and year, how many file below it, and the mean ratio of filed wage
    to that median (NULL without medians). Flags employers that file below market."""
    lines = (filings.select("disclosure_year", "employer_name", filed_wage().alias("wage"),
                            clean_soc_code("soc_code").alias("soc_code"))
             .where((F.col("wage") > 5000) & F.col("soc_code").isNotNull()))
    joined = lines.join(_national_medians(survey), ["disclosure_year", "soc_code"], "left")
    has_median = F.col("survey_median").isNotNull() & (F.col("survey_median") > 0)
    return joined.groupBy("employer_name", "disclosure_year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(has_median).alias("lines_with_median"),
        F.count_if(has_median & (F.col("wage") < F.col("survey_median"))).alias("below_median_lines"),
        F.avg(F.when(has_median, F.col("wage") / F.col("survey_median"))).alias("mean_wage_to_median"))


def title_key(c: str) -> F.Column:
    return F.trim(F.regexp_replace(F.upper(F.col(c)), r"\s+", " "))


def occupation_title_drift(filings: DataFrame) -> DataFrame:
    """Cleaned occupation codes whose typed titles vary: lines, exact title variants,
    variants after normalizing case and spaces, and the most used normalized title (ties to
    the smallest). Only codes with more than one exact variant are listed."""
    coded = (filings.select(clean_soc_code("soc_code").alias("soc_code"), "soc_title")
             .where(F.col("soc_code").isNotNull() & F.col("soc_title").isNotNull()))
    per_title = coded.groupBy("soc_code", "soc_title").agg(F.count(F.lit(1)).alias("n"))
    per_key = (per_title.groupBy("soc_code", title_key("soc_title").alias("title"))
               .agg(F.sum("n").alias("n")))
    top = per_key.groupBy("soc_code").agg(
        F.min_by("title", F.struct((-F.col("n")).alias("neg"), F.col("title").alias("t"))).alias("top_title"),
        F.count(F.lit(1)).alias("normalized_titles"))
    variants = per_title.groupBy("soc_code").agg(F.sum("n").alias("lines"),
                                                 F.count(F.lit(1)).alias("title_variants"))
    return (variants.join(top, "soc_code").where(F.col("title_variants") > 1)
            .select("soc_code", "lines", "title_variants", "normalized_titles", "top_title"))


# ------------------------------------------------------------------------- runners
def _filings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "lca_filings")


def run_normalize_soc_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return soc_code_map(_filings(spark, source_dir))


def run_normalize_soc_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    return soc_code_lenient_map(_filings(spark, source_dir))


def run_parse_filing_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return date_text_map(_filings(spark, source_dir))


def run_wage_vs_survey(spark: SparkSession, source_dir: str) -> DataFrame:
    return wage_vs_survey(_filings(spark, source_dir), read_input(spark, source_dir, "oes_estimates"))


def run_top_employers_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_employers_by_year(_filings(spark, source_dir))


def run_worksite_state_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return worksite_state_demand(_filings(spark, source_dir))


def run_approx_distinct_employers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_employers(_filings(spark, source_dir))


def run_approx_wage_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_wage_quantiles(_filings(spark, source_dir))


def run_wage_level_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return wage_level_mix(_filings(spark, source_dir))


def run_late_filings(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_filings(_filings(spark, source_dir))


def run_employer_wage_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    return employer_wage_premium(_filings(spark, source_dir), read_input(spark, source_dir, "oes_estimates"))


def run_occupation_title_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupation_title_drift(_filings(spark, source_dir))
