"""Header CSV files whose quoted texts run over several lines, loaded with types inferred from the data.

Files of one table may order their columns differently: each folder or file is bound by its own header and
aligned by name. Everything is read as text first, and damaged records are set aside with a reason. The type of a
column then comes from all its values in all files, not from a sample: the first of bigint, double, boolean and
string that every value fits.

A record ends outside quotes only, so one file is read by one task; exports should consist of many files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spaces at the ends of a text are data; a doubled quote inside quotes is one.
CSV_FORM = {"header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
DAMAGED = "_damaged"


def read_records(spark: SparkSession, paths: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(good records, damaged ones) of one table's exports, all columns as text and empty fields NULL. A damaged
    record comes with its file, text and reason: another number of fields than the header, or cut off inside quotes."""
    good, bad = [], []
    for path in paths:
        reader = spark.read.options(**CSV_FORM, recursiveFileLookup=True)
        columns = reader.csv(path).columns
        schema = StructType.fromDDL(", ".join(f"`{c}` string" for c in [*columns, DAMAGED]))
        file = F.col("_metadata.file_path").alias("_file")
        records = (reader.schema(schema).options(enforceSchema=False, columnNameOfCorruptRecord=DAMAGED).csv(path)
                   .select("*", file, F.monotonically_increasing_id().alias("_at")))
        # An odd number of quotes means that the file ends inside some: its last record is cut off.
        quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
        cut = (spark.read.option("recursiveFileLookup", True).text(path).select(file, quotes.alias("quotes"))
               .groupBy("_file").agg((F.sum("quotes") % 2 == 1).alias("_cut")))
        last = records.groupBy("_file").agg(F.max("_at").alias("_last")).join(cut, "_file").where("_cut").select(F.col("_file").alias("_cut_file"), "_last")
        reason = (F.when(F.col("_last").isNotNull(), F.lit("cut off inside quotes"))
                  .when(F.col(DAMAGED).isNotNull(), F.lit("number of fields differs from the header")))
        checked = records.join(last, (F.col("_file") == F.col("_cut_file")) & (F.col("_at") == F.col("_last")), "left").select(
            *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns], F.col("_file").alias("file"), F.col(DAMAGED).alias("record"), reason.alias("reason"))
        good.append(checked.where("reason is null").select(columns))
        bad.append(checked.where("reason is not null").select("file", F.coalesce("record", F.to_json(F.struct(*columns))).alias("record"), "reason"))
    return reduce(DataFrame.unionByName, good), reduce(DataFrame.unionByName, bad)


def _fits(column: str) -> dict[str, Column]:
    text = F.col(column)
    return {"bigint": text.rlike(r"\A-?[0-9]+\z") & text.try_cast("bigint").isNotNull(),
            "double": text.rlike(r"\A-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"),
            "boolean": F.lower(text).isin("true", "false")}


def column_profile(records: DataFrame) -> DataFrame:
    """(column_name, type, filled, longest) of every text column, from all its values in one pass."""
    numbered = list(enumerate(records.columns))
    counts = records.agg(*[e for i, c in numbered for e in (
        F.count(c).alias(f"{i}_filled"), F.coalesce(F.max(F.length(c)), F.lit(0)).cast("bigint").alias(f"{i}_longest"),
        *[F.count_if(fit).alias(f"{i}_{kind}") for kind, fit in _fits(c).items()])])

    def kind(i: int) -> Column:
        filled = F.col(f"{i}_filled")
        chosen = F.when(filled == 0, F.lit("string"))
        for name in ("bigint", "double", "boolean"):
            chosen = chosen.when(F.col(f"{i}_{name}") == filled, F.lit(name))
        return chosen.otherwise(F.lit("string"))

    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), kind(i).alias("type"), F.col(f"{i}_filled").alias("filled"), F.col(f"{i}_longest").alias("longest"))
        for i, c in numbered])).alias("c")).select("c.*")
