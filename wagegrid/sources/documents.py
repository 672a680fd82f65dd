"""Document collections stored as JSON lines.

* ``read_documents`` reads documents under a declared schema: listed fields become typed
  columns (nested lists and records included), a field a document lacks reads as NULL, so
  "missing" and "null" filter alike.
* ``read_schemaless_documents`` keeps every document whole as a VARIANT value next to its id,
  for collections whose documents carry different fields; ``field`` reads one path from it
  with a type, giving NULL where a document lacks the field or holds another type.
* ``write_documents`` writes a DataFrame of documents as JSON lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_documents(spark: SparkSession, path: str, ddl: str | StructType) -> DataFrame:
    schema = StructType.fromDDL(ddl) if isinstance(ddl, str) else ddl
    return spark.read.schema(schema).json(path)


def read_schemaless_documents(spark: SparkSession, path: str, id_field: str = "_id") -> DataFrame:
    """(id, doc) per JSON line, ``doc`` a VARIANT holding the whole document."""
    docs = spark.read.text(path).select(F.parse_json("value").alias("doc"))
    return docs.select(F.try_variant_get("doc", f"$.{id_field}", "string").alias(id_field), "doc")


def field(doc: Column | str, path: str, type_name: str = "string") -> Column:
    """One field of a VARIANT document (``$.a.b`` style path without the ``$.``)."""
    col = F.col(doc) if isinstance(doc, str) else doc
    return F.try_variant_get(col, f"$.{path}", type_name)


def write_documents(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).json(path)
