"""Reports over the visa and wage warehouse.

Several reports count rows of a three-way join whose size can reach billions of rows
(an employer with many occupations times many applications). Those are written as eager
aggregation (Yan and Larson, VLDB 1995): each side is first counted per join key, then
the small count tables are joined and the products summed. The result is identical to
counting the joined rows, while no shuffle ever carries more rows than the inputs, and a key
holding a large share of the rows collapses to one partial row per task before it moves.

The curated tables tie filings to employers by id. The same reports also take filings and
employers that are not tied yet, with name and city as their key ``by``: an id stands for one employer
row, so the counts are equal, and no filing needs to be joined or given ids first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagegrid.operators.joins import not_in
from wagegrid.plans.warehouse import Warehouse

CERTIFIED_LIKE = "CERTIFIED"
DENIED = "DENIED"
BY_ID = ("employer_id",)
BY_NAME = ("employer_name", "employer_city")


def _decided(applications: DataFrame) -> DataFrame:
    status = F.col("CASE_STATUS")
    return applications.where(status.contains(CERTIFIED_LIKE) | (status == DENIED))


def _lines(ownership: DataFrame) -> F.Column:
    """How many Ownership rows each row stands for (see ``warehouse.count_ownership``)."""
    return F.col("lines") if "lines" in ownership.columns else F.lit(1).cast("bigint")


def _day_count() -> F.Column:
    return F.abs(F.datediff(F.col("DECISION_DATE"), F.col("CASE_SUBMITTED")))


def processing_time(curated_applications: DataFrame, curated_employers: DataFrame, by: tuple[str, ...] = BY_ID) -> DataFrame:
    """Mean absolute days from submission to decision per case status (certified-like or
    denied), over applications joined to their curated employer.

    Applications are summed per employer key and status before the join, and employers are
    counted per key, so the join moves one row per employer and status."""
    per_key = (_decided(curated_applications)
               .groupBy(*by, "CASE_STATUS")
               .agg(F.count(F.lit(1)).alias("n"), F.sum(_day_count()).alias("days")))
    employers = curated_employers.groupBy(*by).agg(F.count(F.lit(1)).alias("m"))
    joined = per_key.join(employers, list(by))
    return (joined.groupBy("CASE_STATUS")
            .agg((F.sum(F.col("days") * F.col("m")).cast("double")
                  / F.sum(F.col("n") * F.col("m")).cast("double")).alias("DateDiff_avg")))


def processing_time_detail(named_applications: DataFrame) -> DataFrame:
    """Per decided curated case: employer name, status, both dates and absolute days."""
    return _decided(named_applications).select("employer_name", "CASE_STATUS", "CASE_SUBMITTED", "DECISION_DATE",
                                               _day_count().cast("bigint").alias("DateDiff"))


def certified_job_titles(curated_occupations: DataFrame, curated_employers: DataFrame,
                         curated_applications: DataFrame,
                         threshold: int = 1_000_000_000, by: tuple[str, ...] = BY_ID) -> DataFrame:
    """Per job title, the number of (occupation, CERTIFIED application) pairs that share a
    curated employer, kept above ``threshold`` and sorted by count descending.

    Computed as sum over employers of (occupations with the title) x (certified
    applications) x (employer rows with that key); the pairs themselves are never built."""
    occ = (curated_occupations.groupBy(*by, "job_title")
           .agg(F.count(F.lit(1)).alias("n_occ")))
    apps = (curated_applications.where(F.col("CASE_STATUS") == "CERTIFIED")
            .groupBy(*by).agg(F.count(F.lit(1)).alias("n_app")))
    emp = curated_employers.groupBy(*by).agg(F.count(F.lit(1)).alias("n_emp"))
    pairs = (apps.join(emp, list(by))
             .select(*by, (F.col("n_app") * F.col("n_emp")).alias("w")))
    joined = occ.join(pairs, list(by))
    counted = joined.groupBy("job_title").agg(
        F.sum(F.when(F.col("job_title").isNotNull(), F.col("n_occ") * F.col("w")).otherwise(0))
        .cast("bigint").alias("count"))
    return counted.where(F.col("count") > threshold).orderBy(F.col("count").desc(), "job_title")


def ownership_demand(curated_ownership: DataFrame, curated_occupations: DataFrame,
                     curated_employers: DataFrame, by: tuple[str, ...] = BY_ID) -> DataFrame:
    """Per ownership, the number of (ownership, occupation, H-1B dependent employer) joined
    rows, matching cleaned occupation codes to survey codes. Eager aggregation as above."""
    dependent = (curated_employers.where(F.col("h_1b_dependent"))
                 .groupBy(*by).agg(F.count(F.lit(1)).alias("n_emp")))
    occ = (curated_occupations.where(F.col("soc_code").isNotNull())
           .groupBy(*by, "soc_code").agg(F.count(F.lit(1)).alias("n_occ")))
    per_code = (occ.join(dependent, list(by))
                .groupBy("soc_code")
                .agg(F.sum(F.col("n_occ") * F.col("n_emp")).alias("n_jobs")))
    owners = (curated_ownership.groupBy("occ_code", "ownership")
              .agg(F.count(F.lit(1)).alias("n_own")))
    joined = owners.join(per_code, owners["occ_code"] == per_code["soc_code"])
    return joined.groupBy("ownership").agg(
        F.sum(F.when(F.col("ownership").isNotNull(), F.col("n_own") * F.col("n_jobs")).otherwise(0))
        .cast("bigint").alias("count"))


def top_wages(curated_employers: DataFrame, curated_occupations: DataFrame,
              limit: int = 20, by: tuple[str, ...] = BY_ID) -> DataFrame:
    """The highest filed wages at H-1B dependent curated employers (NULL wages last).

    Only an employer's own ``limit`` best occupation rows can reach the overall top, so
    occupations are first cut to that many per employer key (a rank filter that Spark applies
    per task before the shuffle); the join then sees at most ``limit`` rows per employer,
    however many filings one employer holds."""
    order = [F.col("prevailing_wage_YR").desc_nulls_last(), F.col("soc_title").asc_nulls_first()]
    per_employer = Window.partitionBy(*by).orderBy(*order)
    best = (curated_occupations.select(*by, "soc_title", "prevailing_wage_YR")
            .withColumn("_rank", F.row_number().over(per_employer))
            .where(F.col("_rank") <= limit).drop("_rank"))
    joined = (curated_employers.where(F.col("h_1b_dependent"))
              .select(*dict.fromkeys([*by, "employer_name"]))
              .join(best, list(by)))
    return (joined.select("employer_name", "soc_title", "prevailing_wage_YR")
            .orderBy(F.col("prevailing_wage_YR").desc_nulls_last(), "employer_name", "soc_title")
            .limit(limit))


def avg_employment(ownership: DataFrame, occupations: DataFrame, employers: DataFrame,
                   min_employment: int = 100_000, city_to_name: bool = False) -> DataFrame:
    """Mean national employment (over ``min_employment``) per occupation title and
    non-violating employer, over Ownership x Occupation x Employer joined rows (occupation
    code to code, employer name and city to name and city). Each joined row counts once.

    The join can reach billions of rows, so every side is first counted per join key and
    the mean is rebuilt from weighted sums, exactly."""
    own = (ownership.where(F.col("tot_emp") > min_employment)
           .groupBy("occ_code", "occ_title")
           .agg(F.sum(_lines(ownership)).alias("n_own"),
                F.sum((F.col("tot_emp") * _lines(ownership)).cast("decimal(38,0)")).alias("emp_sum")))
    occ = (occupations.groupBy("soc_code", "employer_name", "employer_city")
           .agg(F.count(F.lit(1)).alias("n_occ")))
    emp = employers.where(F.col("willful_violator") == F.lit(False))
    if city_to_name:
        # The employer's name stands in for the city key; its own name stays the group key.
        emp = emp.withColumn("employer_city", F.col("employer_name"))
    emp = emp.groupBy("employer_name", "employer_city").agg(F.count(F.lit(1)).alias("n_emp"))
    per_code = (occ.join(emp, ["employer_name", "employer_city"])
                .groupBy("soc_code", "employer_name")
                .agg(F.sum(F.col("n_occ") * F.col("n_emp")).cast("decimal(38,0)").alias("w")))
    joined = own.join(per_code, own["occ_code"] == per_code["soc_code"])
    return (joined.groupBy("occ_title", "employer_name")
            .agg((F.sum(F.col("emp_sum") * F.col("w")).cast("double")
                  / F.sum(F.col("n_own") * F.col("w")).cast("double")).alias("avg_total_employment")))


def below_market_jobs(ownership: DataFrame, occupations: DataFrame,
                      min_employment: int = 1_000_000) -> DataFrame:
    """Per (ownership, occupation title), joined filings of large non-minor occupations whose
    survey annual mean exceeds the filed wage. Filings are first counted per (code, wage),
    so the range condition is evaluated once per distinct wage, not per filing."""
    own = (ownership.where((F.col("tot_emp") > min_employment) & (F.col("grp") != "minor"))
           .groupBy("occ_code", "a_mean", "ownership", "occ_title")
           .agg(F.sum(_lines(ownership)).alias("n_own")))
    occ = (occupations.where(F.col("prevailing_wage_YR").isNotNull())
           .groupBy("soc_code", "prevailing_wage_YR").agg(F.count(F.lit(1)).alias("n_occ")))
    joined = own.join(occ, (own["occ_code"] == occ["soc_code"])
                      & (own["a_mean"] > occ["prevailing_wage_YR"]))
    return joined.groupBy("ownership", "occ_title").agg(
        F.sum(F.when(F.col("occ_title").isNotNull(), F.col("n_own") * F.col("n_occ")).otherwise(0))
        .cast("bigint").alias("occ_title_count"))


def above_average_wages(occupations: DataFrame, floor: float = 100_000, limit: int = 20) -> DataFrame:
    """Distinct (job title, wage) pairs paid above the mean of wages over ``floor``."""
    wage = F.col("prevailing_wage_YR")
    mean_high = occupations.where(wage > floor).select(F.avg(wage)).scalar()
    return (occupations.where(wage > mean_high)
            .select("job_title", "prevailing_wage_YR").distinct()
            .orderBy(wage.desc(), F.col("job_title").asc_nulls_last())
            .limit(limit))


def compliant_employers(employers: DataFrame, city: str = "AUSTIN", limit: int = 20) -> DataFrame:
    """H-1B dependent employers in ``city`` whose name never appears on a willful-violator
    row (SQL NOT IN semantics), distinct, the last ``limit`` by name."""
    violators = employers.where(F.col("willful_violator")).select("employer_name")
    candidates = employers.where(F.col("h_1b_dependent") & (F.col("employer_city") == city))
    kept = not_in(candidates, "employer_name", violators, "employer_name")
    return (kept.select("employer_name", "employer_city", "h_1b_dependent").distinct()
            .orderBy(F.col("employer_name").desc()).limit(limit))


def ownership_wage_totals(ownership: DataFrame, occupations: DataFrame, limit: int = 20) -> DataFrame:
    """Owners whose summed survey annual means are below the total of all filed wages."""
    total = occupations.select(F.sum("prevailing_wage_YR")).scalar()
    sums = ownership.groupBy("ownership").agg(
        F.sum(F.col("a_mean") * _lines(ownership)).alias("sum_of_annual_wage_mean"))
    return (sums.where(F.col("sum_of_annual_wage_mean") < total)
            .orderBy(F.col("sum_of_annual_wage_mean").desc(), F.col("ownership").asc_nulls_last())
            .limit(limit))


# ------------------------------------------------------------------------- runners
# Reports that back a published view register it under the view's name as they run.
VIEW_NAMES = {
    "avg_employment": "v_Highet_Avg_Tot_Emp",
    "below_market_jobs": "v_More_Emp_Occ",
    "processing_time": "v_date_diff_by_case_status",
    "processing_time_detail": "v_date_diff_by_case_status_raw",
    "ownership_demand": "v_ownership_count",
    "top_wages": "v_prevailing_wage",
}


def _published(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(VIEW_NAMES[name])
    return df


def run_processing_time(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return _published("processing_time", processing_time(w.single_application(), w.single_employer(), BY_NAME))


def run_processing_time_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published("processing_time_detail",
                      processing_time_detail(Warehouse(spark, source_dir).named_application()))


def run_certified_job_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return certified_job_titles(w.single_occupation(), w.single_employer(), w.single_application(), by=BY_NAME)


def run_ownership_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return _published("ownership_demand",
                      ownership_demand(w.curated_ownership(), w.single_occupation(), w.single_employer(), BY_NAME))


def run_top_wages(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    employers, occupations = w.single_employer(), w.single_occupation()
    top_wages(employers, occupations, 100, BY_NAME).createOrReplaceTempView(VIEW_NAMES["top_wages"])
    return top_wages(employers, occupations, by=BY_NAME)


def run_avg_employment(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return _published("avg_employment", avg_employment(w.ownership_counts(), w.occupation(), w.employer()))


def run_below_market_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return _published("below_market_jobs", below_market_jobs(w.ownership_counts(), w.occupation()))


def run_above_average_wages(spark: SparkSession, source_dir: str) -> DataFrame:
    return above_average_wages(Warehouse(spark, source_dir).occupation())


def run_compliant_employers(spark: SparkSession, source_dir: str) -> DataFrame:
    return compliant_employers(Warehouse(spark, source_dir).employer())


def run_ownership_wage_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return ownership_wage_totals(w.ownership_counts(), w.occupation())
