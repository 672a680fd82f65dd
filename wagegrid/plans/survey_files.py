"""Load of the wage survey's raw CSV lines.

The survey comes as one file per family and year. Layouts drift: columns are renamed, added and
left out, so each line is bound to the header of its own file. A line that cannot be read is set
aside with the reason, never dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagegrid.plans.refresh import warehouse_store
from wagegrid.sources.inputs import SURVEY_DDL, read_input

FILE_NAME = r"^(national|owner|sector)_([0-9]{4})\.csv$"
# One field after its comma: quoted up to the closing quote, or everything up to the next comma.
FIELD = r'\G,("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
MISSING = ("", "*", "**", "~", "#")
NUMBER = {"bigint": r"^[+-]?[0-9]+$", "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"}


def _fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))


def _unquoted(field: Column) -> Column:
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).otherwise(field)


def _typed(text: Column, kind: str) -> tuple[Column, Column]:
    """The value of a field, and whether it holds something that isn't of the type."""
    if kind == "string":
        return F.when(~text.isin(*MISSING), text), F.lit(False)
    plain = F.trim(text)
    plain = F.when(~plain.isin(*MISSING), plain)
    value = plain.try_cast(kind)
    if kind in NUMBER:
        digits = F.replace(plain, F.lit(","), F.lit(""))
        value = F.when(digits.rlike(NUMBER[kind]), digits.try_cast(kind))
    return value, plain.isNotNull() & value.isNull()


def load_survey_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, lines set aside with a ``reason``) of ``lines`` (file_name, line_number, line).

    Line 1 of a file is its header. Missing fields and the survey's markers for withheld figures are
    NULL; numbers may have thousands commas. Set aside are lines of files with another name or
    without exactly one header, with an unclosed quote, more fields than the header, no occupation
    code, or a value of the wrong type. Rows, lines set aside and headers make up the input."""
    headers = (lines.where(F.col("line_number") == 1).groupBy("file_name")
               .agg(F.count(F.lit(1)).alias("_headers"), F.min("line").alias("_header"))
               .select("file_name", "_headers", F.transform(
                   _fields(F.col("_header")), lambda f: F.lower(F.trim(_unquoted(f)))).alias("_names")))
    known = F.coalesce(F.col("file_name").rlike(FILE_NAME), F.lit(False))
    one_header = F.coalesce(F.col("_headers") == 1, F.lit(False))
    split = (lines.join(headers, "file_name", "left")
             .where(~(known & one_header & F.coalesce(F.col("line_number") == 1, F.lit(False))))
             .withColumn("_raw", _fields(F.col("line"))))
    unclosed = F.exists("_raw", lambda f: f.startswith('"') & ~f.rlike(r'^"(?:[^"]++|"")*+"\z'))
    texts = split.withColumn("_fields", F.transform("_raw", _unquoted))

    def field(*names: str) -> Column:
        return F.coalesce(*[F.get("_fields", (F.array_position("_names", n) - 1).cast("int")) for n in names])

    values, wrong = [], []
    for column in StructType.fromDDL(SURVEY_DDL).fields[2:]:
        name = "grp" if column.name == "o_group" else column.name
        value, bad = _typed(field(*(("group", "o_group") if name == "grp" else (name,))), column.dataType.simpleString())
        values.append(value.alias(name))
        wrong.append(F.when(bad, F.lit(f"bad {name}")))
    reason = F.coalesce(
        F.when(~known, F.lit("not a survey file")), F.when(~one_header, F.lit("no single header")),
        F.when(F.col("line").isNull(), F.lit("no text")), F.when(unclosed, F.lit("unclosed quote")),
        F.when(F.size("_raw") > F.size("_names"), F.lit("too many fields")),
        F.when(_typed(field("occ_code"), "string")[0].isNull(), F.lit("no occ_code")), *wrong)
    read = texts.select("file_name", "line_number", "line", reason.alias("reason"),
                        F.regexp_extract("file_name", FILE_NAME, 2).try_cast("int").alias("survey_year"),
                        F.regexp_extract("file_name", FILE_NAME, 1).alias("file_family"), *values)
    return (read.where("reason is null").drop("reason", "line"),
            read.where("reason is not null").select("file_name", "line_number", "line", "reason"))


def run_load_survey_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the typed lines, partitioned by year and family, and those set aside."""
    rows, aside = load_survey_csv(read_input(spark, source_dir, "survey_csv_lines"))
    store = warehouse_store(spark, source_dir)
    entries = store.publish({"survey_csv": rows, "survey_csv_quarantine": aside},
                            partition_by={"survey_csv": ["survey_year", "file_family"]})
    return store.snapshot(entries["survey_csv"]).select(*rows.columns)
