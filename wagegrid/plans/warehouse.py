"""The visa and wage warehouse: modeled tables built from raw filings and survey lines, and
curated tables (singletons with content-derived ids).

Dependency order: Employer is curated first; Application and Occupation swap the employer's
natural key (name, city) for its curated id; Ownership is independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.functions import clean_soc_code, content_key, parse_date_text
from wagegrid.operators.dedup import distinct_rows, keep_singletons
from wagegrid.operators.joins import skew_join
from wagegrid.session import checkpoint_root
from wagegrid.sources.inputs import read_input

MODEL_YEARS = (2014, 2018)

EMPLOYER_COLUMNS = [
    "employer_name", "employer_address", "employer_city", "employer_state",
    "employer_postal_code", "employer_country", "employer_province", "h_1b_dependent",
    "willful_violator",
]
EMPLOYER_KEY = ["employer_name", "employer_city"]  # ties filings to curated employers
APPLICATION_COLUMNS = [
    "CASE_NUMBER", "CASE_STATUS", "CASE_SUBMITTED", "DECESION_DATE", "VISA_CLASS",
    "employer_name", "employer_city",
]
OCCUPATION_COLUMNS = [
    "job_title", "employer_name", "employer_city", "employment_start_date",
    "employment_end_date", "soc_code", "soc_title", "prevailing_wage_YR", "pw_wage_level",
    "pw_wage_source", "pw_wage_source_year", "pw_wage_source_other", "worksite_city",
    "worksite_country", "worksite_state", "worksite_postal_code",
]
# Occupation columns after soc_code: kept through curation.
OCCUPATION_TAIL = OCCUPATION_COLUMNS[OCCUPATION_COLUMNS.index("soc_code") + 1:]
OWNERSHIP_COLUMNS = [
    "occ_code", "occ_title", "ownership", "naics_title", "grp", "tot_emp", "emp_prse",
    "h_mean", "a_mean", "mean_prse", "a_pct10", "a_pct25", "a_median", "a_pct75", "a_pct90",
]
CURATED_APPLICATION_COLUMNS = [
    "case_id", "employer_id", "CASE_NUMBER", "CASE_STATUS", "CASE_SUBMITTED", "DECISION_DATE",
    "VISA_CLASS",
]
CURATED_OCCUPATION_COLUMNS = ["job_id", "job_title", "employer_id", "soc_code", *OCCUPATION_TAIL]

# Declared types of the curated tables, in column order.
CURATED_DDL = {
    "curate_employer": "employer_id bigint, employer_name string, employer_address string, employer_city string, employer_state string, "
                       "employer_postal_code string, employer_country string, employer_province string, h_1b_dependent boolean, willful_violator boolean",
    "curate_application": "case_id bigint, employer_id bigint, CASE_NUMBER string, CASE_STATUS string, CASE_SUBMITTED date, DECISION_DATE date, "
                          "VISA_CLASS string",
    "curate_occupation": "job_id bigint, job_title string, employer_id bigint, soc_code string, soc_title string, prevailing_wage_YR double, "
                         "pw_wage_level string, pw_wage_source string, pw_wage_source_year bigint, pw_wage_source_other string, worksite_city string, "
                         "worksite_country string, worksite_state string, worksite_postal_code string",
    "curate_ownership": "ownership_id bigint, occ_code string, occ_title string, ownership string, naics_title string, grp string, tot_emp bigint, "
                        "emp_prse double, h_mean double, a_mean bigint, mean_prse double, a_pct10 bigint, a_pct25 bigint, a_median bigint, "
                        "a_pct75 bigint, a_pct90 bigint",
}

# The plausibility filter of the Occupation curation.
MIN_PLAUSIBLE_WAGE = 5000
PLAUSIBLE_CODE_LENGTHS = (6, 7, 9, 10)


def _modeled_years(filings: DataFrame) -> DataFrame:
    lo, hi = MODEL_YEARS
    return filings.where(F.col("disclosure_year").between(lo, hi))


# ------------------------------------------------------------------------- modeled tables
def model_employer(filings: DataFrame) -> DataFrame:
    """Employer columns of every 2014-2018 filing line, one row per line, values as filed."""
    return _modeled_years(filings).select(*EMPLOYER_COLUMNS)


def model_application(filings: DataFrame) -> DataFrame:
    """Case columns of each 2014-2018 filing line whose submission and decision dates both
    read as dates (see ``functions.parse_date_text``). A decision before submission stays."""
    return (_modeled_years(filings)
            .select(F.col("case_number").alias("CASE_NUMBER"),
                    F.col("case_status").alias("CASE_STATUS"),
                    parse_date_text("case_submitted").alias("CASE_SUBMITTED"),
                    parse_date_text("decision_date").alias("DECESION_DATE"),
                    F.col("visa_class").alias("VISA_CLASS"),
                    "employer_name", "employer_city")
            .where(F.col("CASE_SUBMITTED").isNotNull() & F.col("DECESION_DATE").isNotNull()))


def filed_wage() -> F.Column:
    """The modeled yearly wage: 2014 lines are rounded up, other years kept as filed."""
    return (F.when(F.col("disclosure_year") == 2014, F.ceil("prevailing_wage").cast("double"))
            .otherwise(F.col("prevailing_wage")))


def model_occupation(filings: DataFrame) -> DataFrame:
    """Job, wage and worksite columns of every 2014-2018 filing line, raw text kept."""
    return _modeled_years(filings).select(
        "job_title", "employer_name", "employer_city", "employment_start_date",
        "employment_end_date", "soc_code", "soc_title",
        filed_wage().alias("prevailing_wage_YR"),
        "pw_wage_level", "pw_wage_source", "pw_wage_source_year", "pw_wage_source_other",
        "worksite_city", F.col("worksite_county").alias("worksite_country"),
        "worksite_state", "worksite_postal_code")


def _survey_families(survey: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """National, owner and sector lines of the modeled years."""
    lo, hi = MODEL_YEARS
    years = survey.where(F.col("survey_year").between(lo, hi))
    nat = years.where(F.col("file_family") == "national").select(
        "survey_year", "occ_code", "occ_title", F.col("o_group").alias("grp"), "tot_emp",
        "emp_prse", "h_mean", "a_mean", "mean_prse", "a_pct10", "a_pct25", "a_median",
        "a_pct75", "a_pct90")
    own = years.where(F.col("file_family") == "owner").select("survey_year", "occ_code", "ownership")
    sec = years.where(F.col("file_family") == "sector").select("survey_year", "occ_code", "naics_title")
    return nat, own, sec


def model_ownership(survey: DataFrame) -> DataFrame:
    """Per survey year 2014-2018, every national line joined to every owner line and every
    sector line with the same occupation code (exact text). Measures come from the national
    line, so each owner and sector repeats national figures."""
    nat, own, sec = _survey_families(survey)
    keys = ["survey_year", "occ_code"]
    return nat.join(own, keys).join(sec, keys).select(*OWNERSHIP_COLUMNS)


def count_ownership(survey: DataFrame) -> DataFrame:
    """The modeled Ownership without its sector titles, with the number of its rows in ``lines``.
    Owner and sector lines are counted before the join, which then never builds their pairs."""
    nat, own, sec = _survey_families(survey)
    keys = ["survey_year", "occ_code"]
    owners = own.groupBy(*keys, "ownership").agg(F.count(F.lit(1)).alias("_owners"))
    sectors = sec.groupBy(*keys).agg(F.count(F.lit(1)).alias("_sectors"))
    return nat.join(owners, keys).join(sectors, keys).select(
        *[c for c in OWNERSHIP_COLUMNS if c != "naics_title"], (F.col("_owners") * F.col("_sectors")).alias("lines"))


# ------------------------------------------------------------------------- curated tables
def _dedup(df: DataFrame, columns, mode: str) -> DataFrame:
    """``singletons`` drops every copy of a repeated row (the curation's rule); ``distinct``
    keeps one copy, so an employer that files twice with the same details is not lost."""
    if mode == "singletons":
        return keep_singletons(df, columns)
    if mode == "distinct":
        return distinct_rows(df, columns)
    raise ValueError(f"unknown dedup mode {mode!r}")


def curate_employer(employers: DataFrame, dedup: str = "singletons") -> DataFrame:
    """Employer rows without an exact copy, each with a content-derived ``employer_id``."""
    singles = _dedup(employers, EMPLOYER_COLUMNS, dedup)
    return singles.select(content_key(*EMPLOYER_COLUMNS).alias("employer_id"), *EMPLOYER_COLUMNS)


def _employer_lookup(curated_employers: DataFrame) -> DataFrame:
    return curated_employers.select("employer_id", "employer_name", "employer_city")


def curate_application(applications: DataFrame, curated_employers: DataFrame, dedup: str = "singletons",
                       key_source: DataFrame | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Singleton case rows, joined to every curated employer with equal name and city.
    ``key_source`` (e.g. the raw filing lines) is where the join counts employer keys to find
    hot ones; it defaults to ``applications``. ``hot`` gives these keys where they are known."""
    return (named_application(applications, curated_employers, dedup, key_source, hot)
            .select(*CURATED_APPLICATION_COLUMNS))


def named_application(applications: DataFrame, curated_employers: DataFrame, dedup: str = "singletons",
                      key_source: DataFrame | None = None, hot: DataFrame | None = None) -> DataFrame:
    """The curated Application with the employer's name beside its id."""
    singles = _dedup(applications, APPLICATION_COLUMNS, dedup)
    source = key_source if key_source is not None else applications
    joined = skew_join(singles, _employer_lookup(curated_employers), EMPLOYER_KEY, key_source=source.select(*EMPLOYER_KEY), hot=hot)
    joined = joined.withColumnRenamed("DECESION_DATE", "DECISION_DATE")
    case_id = content_key("employer_id", "CASE_NUMBER", "CASE_STATUS", "CASE_SUBMITTED",
                          "DECISION_DATE", "VISA_CLASS")
    return joined.select(case_id.alias("case_id"), *CURATED_APPLICATION_COLUMNS[1:], "employer_name")


def plausible_occupations(occupations: DataFrame) -> DataFrame:
    """Rows the Occupation curation accepts: wage above the floor, code of a known length."""
    return occupations.where((F.col("prevailing_wage_YR") > MIN_PLAUSIBLE_WAGE)
                             & F.length("soc_code").isin(*PLAUSIBLE_CODE_LENGTHS))


def curate_occupation(occupations: DataFrame, curated_employers: DataFrame, dedup: str = "singletons",
                      key_source: DataFrame | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Plausible rows, employer ids resolved, singletons over the joined columns, content
    ``job_id`` over the raw values, then the occupation code cleaned (possibly to NULL).

    Copies are dropped before the employer join rather than after it: a joined row is an
    exact copy of another exactly when its occupation row is, because the curated employers
    matching one name and city carry distinct ids. Dropping first shrinks the data that
    reaches the (skew-prone) join and shuffles each row once instead of twice."""
    plausible = plausible_occupations(occupations)
    singles = _dedup(plausible, OCCUPATION_COLUMNS, dedup)
    source = key_source if key_source is not None else plausible
    joined = skew_join(singles, _employer_lookup(curated_employers), EMPLOYER_KEY, key_source=source.select(*EMPLOYER_KEY), hot=hot)
    hashed = ["job_title", "employer_id", "employer_name", "employer_city",
              "employment_start_date", "employment_end_date", "soc_code", *OCCUPATION_TAIL]
    return joined.select(content_key(*hashed).alias("job_id"), "job_title", "employer_id",
                         clean_soc_code("soc_code").alias("soc_code"), *OCCUPATION_TAIL)


def curate_ownership(ownership: DataFrame, dedup: str = "singletons") -> DataFrame:
    """Ownership rows without an exact copy, each with a content-derived ``ownership_id``."""
    singles = _dedup(ownership, OWNERSHIP_COLUMNS, dedup)
    return singles.select(content_key(*OWNERSHIP_COLUMNS).alias("ownership_id"), *OWNERSHIP_COLUMNS)


# ------------------------------------------------------------------------- lazy chain
class Warehouse:
    """The modeled and curated tables as lazy DataFrames over the raw inputs in
    ``source_dir``. Used by single reports; the full rebuild (``plans.refresh``) reads each
    step from its published snapshot instead.

    The curated Employer table feeds the Application and Occupation curation and most
    reports, so it is computed once per chain and checkpointed into the shared checkpoint
    folder; without that, every consumer would rescan and regroup the filings."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._curated_employer: DataFrame | None = None

    def filings(self) -> DataFrame:
        return read_input(self.spark, self.source_dir, "lca_filings")

    def survey(self) -> DataFrame:
        return read_input(self.spark, self.source_dir, "oes_estimates")

    def employer(self) -> DataFrame:
        return model_employer(self.filings())

    def application(self) -> DataFrame:
        return model_application(self.filings())

    def occupation(self) -> DataFrame:
        return model_occupation(self.filings())

    def ownership(self) -> DataFrame:
        return model_ownership(self.survey())

    def ownership_counts(self) -> DataFrame:
        return count_ownership(self.survey())

    # Rows without an exact copy, with employers under their name and city.
    def single_employer(self) -> DataFrame:
        return keep_singletons(self.employer(), EMPLOYER_COLUMNS)

    def single_application(self) -> DataFrame:
        return keep_singletons(self.application(), APPLICATION_COLUMNS).withColumnRenamed("DECESION_DATE", "DECISION_DATE")

    def single_occupation(self) -> DataFrame:
        singles = keep_singletons(plausible_occupations(self.occupation()), OCCUPATION_COLUMNS)
        return singles.withColumn("soc_code", clean_soc_code("soc_code"))

    def curated_employer(self) -> DataFrame:
        if self._curated_employer is None:
            checkpoint_root(self.spark)
            self._curated_employer = curate_employer(self.employer()).checkpoint(eager=True)
        return self._curated_employer

    def employer_keys(self) -> DataFrame:
        """Employer keys of the modeled filing lines, read straight from the scan: the cheap
        place to count how often each key occurs."""
        return _modeled_years(self.filings()).select("employer_name", "employer_city")

    def curated_application(self) -> DataFrame:
        return curate_application(self.application(), self.curated_employer(), key_source=self.employer_keys())

    def named_application(self) -> DataFrame:
        return named_application(self.application(), self.curated_employer(), key_source=self.employer_keys())

    def curated_occupation(self) -> DataFrame:
        return curate_occupation(self.occupation(), self.curated_employer(), key_source=self.employer_keys())

    def curated_ownership(self) -> DataFrame:
        return curate_ownership(self.ownership())


# ------------------------------------------------------------------------- runners
# The publishing runners of the modeled and curated tables live in ``plans.refresh``.
def run_curate_employer_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    return curate_employer(Warehouse(spark, source_dir).employer(), dedup="distinct")
