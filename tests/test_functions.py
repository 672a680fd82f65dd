"""Column rules: occupation codes, date texts and content keys."""

import datetime

import pytest
from pyspark.sql import functions as F

from wagegrid.functions import (
    clean_soc_code,
    content_key,
    lenient_soc_code,
    parse_date_text,
    read_ymd_text,
    repair_short_soc_code,
    rewrite_date_text,
    sample_soc_code,
)

# Input, final rule, first trial rule, lenient rule, short-code repair rule (None = NULL).
SOC_CASES = [
    ("15-1121", "15-1121", "15-1121", "15-1121", "15-1121"),
    ("151121", "15-1121", "151121", "15-1121", "15-1121"),
    ("23-1011.00", "23-1011", "23--101", "23-1011", "23-1011.00"),
    ("11.1111", "11-1111", "111111", "11-1111", "11-1111"),
    ("12.3456.00", "12-3456", "12345600", "12-3456", "12.3456.00"),
    ("15/1121", "15-1121", "15/1121", "15/1121", "15/1121"),
    ("13.111", None, "13111", "13111", "13111"),
    ("1-1132", None, "1--1132", "1-1132", "1--1132"),
    ("19-104", None, "19--104", "19-104", "19--104"),
    ("2911123", None, "2911123", "2911123", "2911123"),
    ("ABCDEF", "AB-CDEF", "ABCDEF", "AB-CDEF", "AB-CDEF"),
    ("12345600", None, "12345600", "12-3456", "12-3456"),
    ("30", None, "30", "30", "30"),
    ("N/A", None, "N/A", "N/A", "N/A"),
    (None, None, None, None, None),
]


def test_soc_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in SOC_CASES], "code string")
    rows = df.select("code", clean_soc_code("code"), sample_soc_code("code"),
                     lenient_soc_code("code"), repair_short_soc_code("code")).collect()
    got = {r[0]: tuple(r[1:]) for r in rows}
    for case in SOC_CASES:
        assert got[case[0]] == case[1:], case


DATE_CASES = [
    ("2015.03.15", datetime.date(2015, 3, 15)),
    ("2015.3.5", datetime.date(2015, 3, 5)),
    ("03/15/2015", datetime.date(2015, 3, 15)),
    ("3/5/2015", datetime.date(2015, 3, 5)),
    ("2005-1-2", datetime.date(2005, 1, 2)),
    (" 2015-03-15 ", datetime.date(2015, 3, 15)),
    ("03-15-2015", None),
    ("03.15.2015", None),
    ("2015/03/15", None),
    ("2015.02.30", None),
    ("3/5/15", None),
    ("00/00/0000", None),
    ("TBD", None),
    ("", None),
    ("2015-03-15 junk", None),
    (None, None),
]


def test_parse_date_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    got = dict(df.select("t", parse_date_text("t")).collect())
    for text, want in DATE_CASES:
        assert got[text] == want, text


def test_rewrite_date_text(spark):
    # Text rewrite of the first trial run, then a strict year-month-day read.
    cases = [("2015.03.15", "2015-03-15", datetime.date(2015, 3, 15)),
             ("3/5/2015", "2015-3-5", datetime.date(2015, 3, 5)),
             ("03.15.2015", "03-15-2015", None),
             ("2015/03/15", "15-2015-03", None),
             ("3/5/15", "15-3-5", None),
             ("2005-1-2", "2005-1-2", datetime.date(2005, 1, 2))]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    rows = df.select("t", rewrite_date_text("t").alias("r"), read_ymd_text(rewrite_date_text("t"))).collect()
    got = {r[0]: (r[1], r[2]) for r in rows}
    for text, rewritten, parsed in cases:
        assert got[text] == (rewritten, parsed), text


def test_content_key_distinguishes_null_positions(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None), ("a", "")], "x string, y string")
    keys = [r[0] for r in df.select(content_key("x", "y")).collect()]
    assert keys[0] == keys[2]
    assert len({keys[0], keys[1], keys[3]}) == 3


def test_content_key_is_stable_across_partitionings(spark, sf001):
    from wagegrid.plans.warehouse import EMPLOYER_COLUMNS, Warehouse

    emp = Warehouse(spark, sf001).employer()
    a = emp.select(content_key(*EMPLOYER_COLUMNS).alias("k"), *EMPLOYER_COLUMNS)
    b = emp.repartition(13).select(content_key(*EMPLOYER_COLUMNS).alias("k"), *EMPLOYER_COLUMNS)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("col", ["soc_code"])
def test_rules_stay_in_jvm(spark, col):
    df = spark.createDataFrame([("151121",)], f"{col} string")
    plan = df.select(clean_soc_code(col), parse_date_text(F.lit("2015-1-2")))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
