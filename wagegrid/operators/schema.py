"""Conforming a DataFrame to a declared output schema before it is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, ddl: str | StructType) -> DataFrame:
    """Select exactly the declared columns, in order, cast to the declared types; helper
    columns (such as counts) are dropped. A missing column is an error, not a NULL."""
    schema = StructType.fromDDL(ddl) if isinstance(ddl, str) else ddl
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the declared schema: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
