"""The code and date rules checked against plain-Python statements of the same rules on
many generated strings, including odd ones (empty, spaces, repeated separators)."""

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wagegrid.functions import (
    clean_soc_code,
    lenient_soc_code,
    parse_date_text,
    repair_short_soc_code,
    sample_soc_code,
)


def hyphen(s):
    return s[:2] + "-" + s[2:6]


def final_rule(c):
    if c is None:
        return None
    if "-" in c:
        return None if len(c) == 6 else c[:7]
    if "." in c:
        d = c.replace(".", "")
        return hyphen(d) if len(d) == 6 or len(d) > 7 else None
    if len(c) == 7 and "/" in c:
        return c.replace("/", "-")
    return hyphen(c) if len(c) == 6 else None


def lenient_rule(c):
    if c is None:
        return None
    if "." in c:
        c = c.replace(".", "")
        if "-" in c:
            c = c[:7]
    return hyphen(c) if "-" not in c and len(c) in (6, 8, 9, 10) else c


def sample_rule(c):
    if c is None:
        return None
    d = c.replace(".", "")
    return hyphen(d) if "-" in d and len(d) in (6, 8, 9, 10) else d


def repair_rule(c):
    if c is None:
        return None
    if len(c) > 8:
        return c
    d = c.replace(".", "")
    return hyphen(d) if len(d) in (6, 8) else d


def date_rule(t):
    if t is None:
        return None
    t = t.strip(" ")
    for pattern, order in ((r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"), (r"(\d{4})\.(\d{1,2})\.(\d{1,2})", "ymd"),
                           (r"(\d{1,2})/(\d{1,2})/(\d{4})", "mdy")):
        m = re.fullmatch(pattern, t, flags=re.ASCII)
        if m:
            a, b, c = (int(x) for x in m.groups())
            y, mo, d = (a, b, c) if order == "ymd" else (c, a, b)
            try:
                return datetime.date(y, mo, d)
            except ValueError:
                return None
    return None


codes = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.-/ Ab", max_size=12)), min_size=1, max_size=300)
dates = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789-./ ", max_size=12),
                           st.builds(lambda y, m, d, sep: f"{y}{sep}{m}{sep}{d}",
                                     st.integers(1, 2999), st.integers(0, 13), st.integers(0, 32),
                                     st.sampled_from(["-", "."])),
                           st.builds(lambda y, m, d: f"{m}/{d}/{y}",
                                     st.integers(1000, 2999), st.integers(0, 13), st.integers(0, 32))),
                 min_size=1, max_size=300)


@settings(max_examples=15, deadline=None)
@given(codes)
def test_code_rules_match_their_statements(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    rows = df.select("c", clean_soc_code("c"), lenient_soc_code("c"), sample_soc_code("c"),
                     repair_short_soc_code("c")).collect()
    for r in rows:
        c = r[0]
        assert (r[1], r[2], r[3], r[4]) == (final_rule(c), lenient_rule(c), sample_rule(c), repair_rule(c)), c


@settings(max_examples=15, deadline=None)
@given(dates)
def test_date_reader_matches_its_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    for r in df.select("t", parse_date_text(F.col("t"))).collect():
        assert r[1] == date_rule(r[0]), r[0]
