"""Loads of raw survey lines and product documents, against plain Python readings of the same rows."""

import csv
import json
from collections import Counter

import pytest

from compare import assert_same, duck_connect
from conftest import data_dir
from wagegrid.plans import product_documents, rental_sales, survey_files


def test_survey_lines_by_their_own_headers(spark):
    # Made up for the test: layouts that drift, and lines that cannot be read.
    lines = [
        ("national_2012.csv", 1, "occ_code,occ_title,group,tot_emp,h_mean"),
        ("national_2012.csv", 2, '11-1011,"Chiefs, ""top"" ones",major," 1,234 ",12.5'),
        ("national_2012.csv", 3, "11-1012,Short "),
        ("national_2012.csv", 4, "11-1013,A,b,1,2,"),
        ("national_2012.csv", 5, '11-1014,"open,b,1,2'),
        ("national_2012.csv", 6, ",No code,b,1,2"),
        ("national_2012.csv", 7, "11-1015,A,b,12m340m,2"),
        ("owner_2019.csv", 1, "O_GROUP,OCC_CODE,A_MEAN,ANNUAL"),
        ("owner_2019.csv", 2, "minor,11-2000,**,TRUE"),
        ("owner_2019.csv", 2, "minor,11-2000,**,TRUE"),
        ("notes.csv", 1, "occ_code"),
        ("sector_2010.csv", 2, "11-1011"),
    ]
    rows, aside = survey_files.load_survey_csv(spark.createDataFrame(lines, "file_name string, line_number bigint, line string"))
    got = sorted((r.survey_year, r.file_family, r.occ_code, r.occ_title, r.grp, r.tot_emp, r.h_mean, r.a_mean, r.annual)
                 for r in rows.collect() if r.line_number != 3)
    assert got == [(2012, "national", "11-1011", 'Chiefs, "top" ones', "major", 1234, 12.5, None, None),
                   (2019, "owner", "11-2000", None, "minor", None, None, None, True),
                   (2019, "owner", "11-2000", None, "minor", None, None, None, True)]
    assert [r.occ_title for r in rows.where("line_number = 3").collect()] == ["Short "]
    assert {(r.file_name, r.line_number): r.reason for r in aside.collect()} == {
        ("national_2012.csv", 4): "too many fields", ("national_2012.csv", 5): "unclosed quote",
        ("national_2012.csv", 6): "no occ_code", ("national_2012.csv", 7): "bad tot_emp",
        ("notes.csv", 1): "not a survey file", ("sector_2010.csv", 2): "no single header"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survey_load_keeps_every_line(spark, folder):
    lines = spark.read.parquet(f"{data_dir(folder)}/survey_csv_lines.parquet")
    rows, aside = survey_files.load_survey_csv(lines)
    table = survey_files.run_load_survey_csv(spark, data_dir(folder))
    headers = lines.where("line_number = 1").count() - aside.where("line_number = 1").count()
    assert table.count() + aside.count() + headers == lines.count()
    text = {(r.file_name, r.line_number): r.line for r in lines.collect()}
    names = {f: [n.lower() for n in next(csv.reader([t]))] for (f, n), t in text.items() if n == 1}
    for r in table.collect():
        fields = dict(zip(names[r.file_name], next(csv.reader([text[r.file_name, r.line_number]]))))
        assert r.occ_title == (fields.get("occ_title") or None) and r.occ_code == fields["occ_code"]
        figure = fields.get("tot_emp", "").replace(",", "").strip()
        assert r.tot_emp == (int(figure) if figure not in survey_files.MISSING else None)


def _object(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_products_and_their_profile(spark, folder):
    products = spark.read.parquet(f"{data_dir(folder)}/products.parquet")
    documents = [(r.product_id, _object(r.document)) for r in products.collect()]
    readable = [(i, d) for i, d in documents if d is not None]

    def whole(value):
        text = str(value) if type(value) in (int, str) else ""
        return int(text) if text.lstrip("-").isdigit() else None

    own = {*product_documents.TEXT_FIELDS, product_documents.TIME_FIELD}
    want = Counter((i, None if d.get("code") is None else str(d["code"]), d.get("brands"), whole(d.get("last_modified_t")),
                    tuple(sorted(set(d) - own))) for i, d in readable)
    table = product_documents.run_load_products(spark, data_dir(folder))
    assert Counter((r.product_id, r.code, r.brands, r.last_modified_t, tuple(r.other_fields)) for r in table.collect()) == want
    assert product_documents.load_products(products)[1].count() == len(documents) - len(readable)

    kinds = {str: "text", int: "number", float: "number", bool: "boolean", dict: "object", list: "list", type(None): "null"}
    seen = Counter()

    def walk(value, above):
        for name, inner in value.items():
            seen[above + name, kinds[type(inner)]] += 1
            if isinstance(inner, dict):
                walk(inner, f"{above}{name}.")

    for _, document in readable:
        walk(document, "")
    profile = product_documents.run_product_field_profile(spark, data_dir(folder)).collect()
    assert {(r.path, r.kind): r.documents for r in profile} == seen and len(profile) == len(seen)
    assert all(abs(r.share - r.documents / len(readable)) < 1e-12 for r in profile)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["sales_by_film_category", "sales_by_store"])
def test_rental_sales(spark, name, folder):
    got = getattr(rental_sales, f"run_{name}")(spark, data_dir(folder))
    assert_same(got, duck_connect(data_dir(folder)), getattr(rental_sales, f"{name.upper()}_SQL"), min_rows=1)
