"""Reference SQL (DuckDB dialect) for the warehouse tables and visa reports.

Used by the test suite to cross-check the Spark jobs against an independent engine over
the same raw tables, registered as views under their own names. Curated ids are content
hashes in both engines (xxHash64 in Spark, MD5 of the row's JSON here); the reports only
join on them, so their results do not depend on the hash.
"""

from __future__ import annotations


def date_text_sql(col: str) -> str:
    """DuckDB expression reading a raw date text in the three accepted layouts."""
    t = f"trim({col})"

    def mk(y: str, m: str, d: str) -> str:
        return f"try(make_date({y}::INTEGER, {m}::INTEGER, {d}::INTEGER))"

    def part(delim: str, i: int) -> str:
        return f"split_part({t}, '{delim}', {i})"

    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN {mk(part('-', 1), part('-', 2), part('-', 3))} "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}\\.[0-9]{{1,2}}\\.[0-9]{{1,2}}') "
        f"THEN {mk(part('.', 1), part('.', 2), part('.', 3))} "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN {mk(part('/', 3), part('/', 1), part('/', 2))} END"
    )


def clean_soc_sql(c: str) -> str:
    """DuckDB expression of the final occupation-code cleaning rule."""
    dotless = f"replace({c}, '.', '')"
    return (
        f"CASE WHEN contains({c}, '-') THEN CASE WHEN length({c}) = 6 THEN NULL ELSE substr({c}, 1, 7) END "
        f"WHEN contains({c}, '.') THEN CASE WHEN length({dotless}) = 6 OR length({dotless}) > 7 "
        f"THEN substr({dotless}, 1, 2) || '-' || substr({dotless}, 3, 4) END "
        f"WHEN length({c}) = 7 AND contains({c}, '/') THEN replace({c}, '/', '-') "
        f"WHEN length({c}) = 6 THEN substr({c}, 1, 2) || '-' || substr({c}, 3, 4) END"
    )


def _key(cols: str) -> str:
    names = [c.strip() for c in cols.split(",")]
    return "md5(to_json(struct_pack(" + ", ".join(f"{n} := {n}" for n in names) + ")))"


_EMP = ("employer_name, employer_address, employer_city, employer_state, employer_postal_code, "
        "employer_country, employer_province, h_1b_dependent, willful_violator")
_APP = "CASE_NUMBER, CASE_STATUS, CASE_SUBMITTED, DECESION_DATE, VISA_CLASS, employer_name, employer_city"
_OCC_TAIL = ("soc_title, prevailing_wage_YR, pw_wage_level, pw_wage_source, pw_wage_source_year, "
             "pw_wage_source_other, worksite_city, worksite_country, worksite_state, worksite_postal_code")
_OWN = ("occ_code, occ_title, ownership, naics_title, grp, tot_emp, emp_prse, h_mean, a_mean, "
        "mean_prse, a_pct10, a_pct25, a_median, a_pct75, a_pct90")
_OCC_HASHED = ("job_title, employer_id, employer_name, employer_city, employment_start_date, "
               "employment_end_date, soc_code, " + _OCC_TAIL)

# Common table expressions: the four modeled and four curated tables.
WAREHOUSE_CTES_SQL = f"""
model_employer AS (
  SELECT {_EMP} FROM lca_filings WHERE disclosure_year BETWEEN 2014 AND 2018),
model_application AS (
  SELECT * FROM (
    SELECT case_number AS CASE_NUMBER, case_status AS CASE_STATUS,
           {date_text_sql('case_submitted')} AS CASE_SUBMITTED,
           {date_text_sql('decision_date')} AS DECESION_DATE,
           visa_class AS VISA_CLASS, employer_name, employer_city
    FROM lca_filings WHERE disclosure_year BETWEEN 2014 AND 2018)
  WHERE CASE_SUBMITTED IS NOT NULL AND DECESION_DATE IS NOT NULL),
model_occupation AS (
  SELECT job_title, employer_name, employer_city, employment_start_date, employment_end_date,
         soc_code, soc_title,
         CASE WHEN disclosure_year = 2014 THEN CAST(ceil(prevailing_wage) AS DOUBLE)
              ELSE prevailing_wage END AS prevailing_wage_YR,
         pw_wage_level, pw_wage_source, pw_wage_source_year, pw_wage_source_other,
         worksite_city, worksite_county AS worksite_country, worksite_state, worksite_postal_code
  FROM lca_filings WHERE disclosure_year BETWEEN 2014 AND 2018),
model_ownership AS (
  SELECT n.occ_code, n.occ_title, o.ownership, s.naics_title, n.o_group AS grp, n.tot_emp,
         n.emp_prse, n.h_mean, n.a_mean, n.mean_prse, n.a_pct10, n.a_pct25, n.a_median,
         n.a_pct75, n.a_pct90
  FROM oes_estimates n
  JOIN oes_estimates o ON o.survey_year = n.survey_year AND o.occ_code = n.occ_code
  JOIN oes_estimates s ON s.survey_year = n.survey_year AND s.occ_code = n.occ_code
  WHERE n.survey_year BETWEEN 2014 AND 2018 AND n.file_family = 'national'
    AND o.file_family = 'owner' AND s.file_family = 'sector'),
curate_employer AS (
  SELECT {_key(_EMP)} AS employer_id, {_EMP}
  FROM (SELECT {_EMP} FROM model_employer GROUP BY ALL HAVING count(*) = 1)),
curate_application AS (
  SELECT {_key('employer_id, CASE_NUMBER, CASE_STATUS, CASE_SUBMITTED, DECISION_DATE, VISA_CLASS')} AS case_id,
         employer_id, CASE_NUMBER, CASE_STATUS, CASE_SUBMITTED, DECISION_DATE, VISA_CLASS
  FROM (SELECT e.employer_id, a.CASE_NUMBER, a.CASE_STATUS, a.CASE_SUBMITTED,
               a.DECESION_DATE AS DECISION_DATE, a.VISA_CLASS
        FROM (SELECT {_APP} FROM model_application GROUP BY ALL HAVING count(*) = 1) a
        JOIN curate_employer e ON a.employer_name = e.employer_name AND a.employer_city = e.employer_city)),
curate_occupation AS (
  SELECT {_key(_OCC_HASHED)} AS job_id, job_title, employer_id, {clean_soc_sql('soc_code')} AS soc_code,
         {_OCC_TAIL}
  FROM (SELECT {_OCC_HASHED} FROM (
          SELECT o.*, e.employer_id FROM model_occupation o
          JOIN curate_employer e ON o.employer_name = e.employer_name AND o.employer_city = e.employer_city
          WHERE o.prevailing_wage_YR > 5000 AND length(o.soc_code) IN (6, 7, 9, 10))
        GROUP BY ALL HAVING count(*) = 1)),
curate_ownership AS (
  SELECT {_key(_OWN)} AS ownership_id, {_OWN}
  FROM (SELECT {_OWN} FROM model_ownership GROUP BY ALL HAVING count(*) = 1))
"""


def with_warehouse(select_sql: str) -> str:
    return "WITH " + WAREHOUSE_CTES_SQL + select_sql


MODEL_EMPLOYER_SQL = with_warehouse("SELECT * FROM model_employer")
MODEL_APPLICATION_SQL = with_warehouse("SELECT * FROM model_application")
MODEL_OCCUPATION_SQL = with_warehouse("SELECT * FROM model_occupation")
MODEL_OWNERSHIP_SQL = with_warehouse("SELECT * FROM model_ownership")

PROCESSING_TIME_SQL = with_warehouse("""
SELECT a.CASE_STATUS,
       CAST(sum(abs(date_diff('day', a.CASE_SUBMITTED, a.DECISION_DATE))) AS DOUBLE)
         / CAST(count(*) AS DOUBLE) AS DateDiff_avg
FROM curate_application a JOIN curate_employer e ON a.employer_id = e.employer_id
WHERE contains(a.CASE_STATUS, 'CERTIFIED') OR a.CASE_STATUS = 'DENIED'
GROUP BY a.CASE_STATUS""")

PROCESSING_TIME_DETAIL_SQL = with_warehouse("""
SELECT e.employer_name, a.CASE_STATUS, a.CASE_SUBMITTED, a.DECISION_DATE,
       CAST(abs(date_diff('day', a.CASE_SUBMITTED, a.DECISION_DATE)) AS BIGINT) AS DateDiff
FROM curate_application a JOIN curate_employer e ON a.employer_id = e.employer_id
WHERE contains(a.CASE_STATUS, 'CERTIFIED') OR a.CASE_STATUS = 'DENIED'""")


def certified_job_titles_sql(threshold: int = 1_000_000_000) -> str:
    return with_warehouse(f"""
SELECT o.job_title, CAST(count(o.job_title) AS BIGINT) AS count
FROM curate_occupation o
JOIN curate_employer e ON o.employer_id = e.employer_id
JOIN curate_application a ON a.employer_id = e.employer_id
WHERE a.CASE_STATUS = 'CERTIFIED'
GROUP BY o.job_title HAVING count(o.job_title) > {threshold}
ORDER BY count DESC""")


CERTIFIED_JOB_TITLES_SQL = certified_job_titles_sql()

OWNERSHIP_DEMAND_SQL = with_warehouse("""
SELECT w.ownership, CAST(count(w.ownership) AS BIGINT) AS count
FROM curate_ownership w
JOIN curate_occupation o ON o.soc_code = w.occ_code
JOIN curate_employer e ON e.employer_id = o.employer_id
WHERE e.h_1b_dependent = true
GROUP BY w.ownership""")

TOP_WAGES_SQL = with_warehouse("""
SELECT e.employer_name, o.soc_title, o.prevailing_wage_YR
FROM curate_employer e JOIN curate_occupation o ON e.employer_id = o.employer_id
WHERE e.h_1b_dependent = true
ORDER BY o.prevailing_wage_YR DESC NULLS LAST, e.employer_name ASC NULLS FIRST, o.soc_title ASC NULLS FIRST
LIMIT 20""")

AVG_EMPLOYMENT_SQL = with_warehouse("""
SELECT o.occ_title, e.employer_name,
       CAST(sum(o.tot_emp) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_total_employment
FROM model_ownership o
JOIN model_occupation c ON o.occ_code = c.soc_code
JOIN model_employer e ON c.employer_name = e.employer_name AND c.employer_city = e.employer_city
WHERE o.tot_emp > 100000 AND e.willful_violator = false
GROUP BY o.occ_title, e.employer_name""")

BELOW_MARKET_JOBS_SQL = with_warehouse("""
SELECT o.ownership, o.occ_title, CAST(count(o.occ_title) AS BIGINT) AS occ_title_count
FROM model_ownership o JOIN model_occupation c ON o.occ_code = c.soc_code
WHERE o.tot_emp > 1000000 AND o.grp != 'minor' AND o.a_mean > c.prevailing_wage_YR
GROUP BY o.ownership, o.occ_title""")

ABOVE_AVERAGE_WAGES_SQL = with_warehouse("""
SELECT DISTINCT job_title, prevailing_wage_YR FROM model_occupation
WHERE prevailing_wage_YR > (SELECT avg(prevailing_wage_YR) FROM model_occupation
                            WHERE prevailing_wage_YR > 100000)
ORDER BY prevailing_wage_YR DESC, job_title ASC NULLS LAST LIMIT 20""")

COMPLIANT_EMPLOYERS_SQL = with_warehouse("""
SELECT DISTINCT employer_name, employer_city, h_1b_dependent FROM model_employer
WHERE h_1b_dependent = true AND employer_city = 'AUSTIN'
  AND employer_name NOT IN (SELECT employer_name FROM model_employer WHERE willful_violator = true)
ORDER BY employer_name DESC LIMIT 20""")

OWNERSHIP_WAGE_TOTALS_SQL = with_warehouse("""
SELECT ownership, CAST(sum(a_mean) AS BIGINT) AS sum_of_annual_wage_mean FROM model_ownership
GROUP BY ownership
HAVING sum(a_mean) < (SELECT sum(prevailing_wage_YR) FROM model_occupation)
ORDER BY sum_of_annual_wage_mean DESC, ownership ASC NULLS LAST LIMIT 20""")

# ---------------------------------------------------------------------- filing analytics
NORMALIZE_SOC_CODES_SQL = f"""
SELECT raw_code, {clean_soc_sql('raw_code')} AS clean_code
FROM (SELECT DISTINCT soc_code AS raw_code FROM lca_filings)"""

NORMALIZE_SOC_LENIENT_SQL = """
WITH s1 AS (
  SELECT raw_code,
         CASE WHEN contains(raw_code, '.') THEN
                CASE WHEN contains(replace(raw_code, '.', ''), '-') THEN substr(replace(raw_code, '.', ''), 1, 7)
                     ELSE replace(raw_code, '.', '') END
              ELSE raw_code END AS c
  FROM (SELECT DISTINCT soc_code AS raw_code FROM lca_filings))
SELECT raw_code,
       CASE WHEN NOT contains(c, '-') AND length(c) IN (6, 8, 9, 10)
            THEN substr(c, 1, 2) || '-' || substr(c, 3, 4) ELSE c END AS lenient_code
FROM s1"""

PARSE_FILING_DATES_SQL = f"""
SELECT raw_text, {date_text_sql('raw_text')} AS parsed FROM (
  SELECT case_submitted AS raw_text FROM lca_filings UNION
  SELECT decision_date FROM lca_filings UNION
  SELECT employment_start_date FROM lca_filings UNION
  SELECT employment_end_date FROM lca_filings)
WHERE raw_text IS NOT NULL"""

_CODED_LINES = f"""
lines AS (
  SELECT * FROM (
    SELECT disclosure_year,
           CASE WHEN disclosure_year = 2014 THEN CAST(ceil(prevailing_wage) AS DOUBLE)
                ELSE prevailing_wage END AS wage,
           {clean_soc_sql('soc_code')} AS soc_code
    FROM lca_filings)
  WHERE wage > 5000 AND soc_code IS NOT NULL)"""

WAGE_VS_SURVEY_SQL = f"""
WITH {_CODED_LINES},
med AS (SELECT survey_year, occ_code, max(a_median) AS survey_median FROM oes_estimates
        WHERE file_family = 'national' GROUP BY survey_year, occ_code)
SELECT l.disclosure_year, l.soc_code, count(*) AS filings, avg(l.wage) AS mean_wage,
       max(m.survey_median) AS survey_median,
       CASE WHEN max(m.survey_median) IS NOT NULL
            THEN avg(CASE WHEN l.wage < m.survey_median THEN 1.0 ELSE 0.0 END) END AS below_median_share
FROM lines l LEFT JOIN med m ON m.survey_year = l.disclosure_year AND m.occ_code = l.soc_code
GROUP BY l.disclosure_year, l.soc_code"""

TOP_EMPLOYERS_BY_YEAR_SQL = """
SELECT disclosure_year, CAST(rank AS INTEGER) AS rank, employer_name, lines FROM (
  SELECT disclosure_year, employer_name, count(*) AS lines,
         row_number() OVER (PARTITION BY disclosure_year ORDER BY count(*) DESC, employer_name ASC NULLS LAST) AS rank
  FROM lca_filings GROUP BY disclosure_year, employer_name)
WHERE rank <= 10"""

WORKSITE_STATE_DEMAND_SQL = """
SELECT disclosure_year, worksite_state, count(*) AS certified_lines,
       quantile_disc(prevailing_wage, 0.5) AS median_wage
FROM lca_filings WHERE case_status = 'CERTIFIED'
GROUP BY disclosure_year, worksite_state"""

# ---------------------------------------------------------------------- quality checks
def _dup_stats(entity: str, table: str) -> str:
    return f"""
SELECT '{entity}' AS entity, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_groups,
       CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL)"""


CHECK_DUPLICATE_GROUPS_SQL = with_warehouse(
    " UNION ALL ".join(_dup_stats(e, t) for e, t in [
        ("Employer", "model_employer"), ("Application", "model_application"),
        ("Occupation", "model_occupation"), ("Ownership", "model_ownership")]))

CHECK_CASE_NUMBER_KEY_SQL = """
SELECT case_number, CAST(sum(n) AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS variants
FROM (SELECT *, count(*) AS n FROM lca_filings GROUP BY ALL)
GROUP BY case_number HAVING sum(n) > 1 OR case_number IS NULL"""

CHECK_CANDIDATE_KEY_SQL = with_warehouse("""
SELECT CAST(coalesce(sum(r), 0) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE employer_name IS NOT NULL AND employer_city IS NOT NULL AND v > 1) AS BIGINT)
         AS ambiguous_keys
FROM (SELECT employer_name, employer_city, sum(n) AS r, count(*) AS v
      FROM (SELECT *, count(*) AS n FROM model_employer GROUP BY ALL)
      GROUP BY employer_name, employer_city)""")


def _lost(entity: str, table: str) -> str:
    return f"""
SELECT '{entity}' AS entity, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT hit) AS BIGINT) AS lost,
       CAST(count(*) FILTER (WHERE NOT hit AND (employer_name IS NULL OR employer_city IS NULL)) AS BIGINT)
         AS lost_with_null_key
FROM (SELECT t.employer_name, t.employer_city,
             EXISTS (SELECT 1 FROM curate_employer e WHERE e.employer_name = t.employer_name
                     AND e.employer_city = t.employer_city) AS hit
      FROM {table} t)"""


CHECK_LOST_FILINGS_SQL = with_warehouse(
    _lost("Application", "model_application") + " UNION ALL " + _lost("Occupation", "model_occupation"))

CHECK_CODE_FORMAT_SQL = with_warehouse(f"""
SELECT 'null' AS rule, CAST(count(*) FILTER (WHERE soc_code IS NULL) AS BIGINT) AS rows FROM model_occupation
UNION ALL SELECT 'has_dot', count(*) FILTER (WHERE contains(soc_code, '.')) FROM model_occupation
UNION ALL SELECT 'has_slash', count(*) FILTER (WHERE contains(soc_code, '/')) FROM model_occupation
UNION ALL SELECT 'no_dash', count(*) FILTER (WHERE soc_code IS NOT NULL AND NOT contains(soc_code, '-')) FROM model_occupation
UNION ALL SELECT 'length_not_7', count(*) FILTER (WHERE soc_code IS NOT NULL AND length(soc_code) != 7) FROM model_occupation
UNION ALL SELECT 'clean_null', count(*) FILTER (WHERE soc_code IS NOT NULL AND ({clean_soc_sql('soc_code')}) IS NULL)
  FROM model_occupation""")

CHANGE_AUDIT_SQL = with_warehouse(f"""
SELECT old_code, new_code, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT soc_code AS old_code, {clean_soc_sql('soc_code')} AS new_code FROM model_occupation
  WHERE prevailing_wage_YR > 5000 AND length(soc_code) IN (6, 7, 9, 10))
WHERE old_code IS DISTINCT FROM new_code GROUP BY old_code, new_code""")

WAGE_LEVEL_MIX_SQL = f"""
WITH c AS (SELECT disclosure_year, {clean_soc_sql('soc_code')} AS soc_code, pw_wage_level FROM lca_filings),
g AS (SELECT disclosure_year, soc_code, pw_wage_level, count(*) AS lines FROM c WHERE soc_code IS NOT NULL
      GROUP BY disclosure_year, soc_code, pw_wage_level)
SELECT disclosure_year, soc_code, pw_wage_level, lines,
       CAST(lines AS DOUBLE) / CAST(sum(lines) OVER (PARTITION BY disclosure_year, soc_code) AS DOUBLE) AS share
FROM g"""

LATE_FILINGS_SQL = f"""
WITH d AS (SELECT disclosure_year, case_status, {date_text_sql('case_submitted')} AS submitted FROM lca_filings)
SELECT disclosure_year, case_status, count(*) AS lines, count(submitted) AS dated_lines,
       count(*) FILTER (WHERE submitted IS NOT NULL
                        AND year(submitted) + CASE WHEN month(submitted) >= 10 THEN 1 ELSE 0 END < disclosure_year)
         AS late_lines,
       CASE WHEN count(submitted) > 0 THEN
         CAST(count(*) FILTER (WHERE submitted IS NOT NULL
                               AND year(submitted) + CASE WHEN month(submitted) >= 10 THEN 1 ELSE 0 END < disclosure_year)
              AS DOUBLE) / CAST(count(submitted) AS DOUBLE) END AS late_share
FROM d GROUP BY disclosure_year, case_status"""

EMPLOYER_WAGE_PREMIUM_SQL = f"""
WITH l AS (
  SELECT * FROM (
    SELECT disclosure_year, employer_name,
           CASE WHEN disclosure_year = 2014 THEN CAST(ceil(prevailing_wage) AS DOUBLE) ELSE prevailing_wage END AS wage,
           {clean_soc_sql('soc_code')} AS soc_code
    FROM lca_filings)
  WHERE wage > 5000 AND soc_code IS NOT NULL),
m AS (SELECT survey_year, occ_code, max(a_median) AS survey_median FROM oes_estimates
      WHERE file_family = 'national' GROUP BY survey_year, occ_code)
SELECT l.employer_name, l.disclosure_year, count(*) AS lines,
       count(*) FILTER (WHERE m.survey_median > 0) AS lines_with_median,
       count(*) FILTER (WHERE m.survey_median > 0 AND l.wage < m.survey_median) AS below_median_lines,
       avg(CASE WHEN m.survey_median > 0 THEN l.wage / m.survey_median END) AS mean_wage_to_median
FROM l LEFT JOIN m ON m.survey_year = l.disclosure_year AND m.occ_code = l.soc_code
GROUP BY l.employer_name, l.disclosure_year"""

OCCUPATION_TITLE_DRIFT_SQL = f"""
WITH c AS (SELECT {clean_soc_sql('soc_code')} AS soc_code, soc_title FROM lca_filings),
t AS (SELECT soc_code, soc_title, count(*) AS n FROM c WHERE soc_code IS NOT NULL AND soc_title IS NOT NULL
      GROUP BY soc_code, soc_title),
k AS (SELECT soc_code, regexp_replace(trim(upper(soc_title)), '\\s+', ' ', 'g') AS title, sum(n) AS n
      FROM t GROUP BY 1, 2),
top AS (SELECT soc_code, count(*) AS normalized_titles,
               arg_min(title, (-n, title)) AS top_title FROM k GROUP BY soc_code),
v AS (SELECT soc_code, sum(n) AS lines, count(*) AS title_variants FROM t GROUP BY soc_code)
SELECT v.soc_code, CAST(v.lines AS BIGINT) AS lines, v.title_variants, top.normalized_titles, top.top_title
FROM v JOIN top ON v.soc_code = top.soc_code WHERE v.title_variants > 1"""
