"""Data-quality checks. Each returns a DataFrame of findings rather than printing, so checks
can be saved, compared between runs and gated on in a pipeline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagegrid.functions.keys import content_key


def duplicate_group_stats(df: DataFrame, entity: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: total rows, groups of identical rows occurring more than once, and surplus
    rows beyond the first of each such group (A x3, B x2, C gives 2 groups, 3 surplus)."""
    cols = list(columns or df.columns)
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.lit(entity).alias("entity"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_groups"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n") - 1)), F.lit(0)).cast("bigint").alias("surplus_rows"))


def _variants(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key and distinct whole row. Rows are told apart by 128 bits of content hash, so the
    shuffle carries the keys and two numbers instead of every column."""
    hashes = [content_key(*df.columns).alias("_hash"), F.xxhash64(F.lit("row"), *df.columns).alias("_second")]
    return df.select(*keys, *hashes).groupBy(*keys, "_hash", "_second").agg(F.count(F.lit(1)).alias("_n"))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys on more than one row (and the NULL key if present), with the number of lines and
    of distinct whole rows among them (1 means exact copies)."""
    per_key = _variants(df, [key]).groupBy(key).agg(F.sum("_n").cast("bigint").alias("lines"),
                                       F.count(F.lit(1)).cast("bigint").alias("variants"))
    return per_key.where((F.col("lines") > 1) | F.col(key).isNull())


def candidate_key_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total rows, distinct key tuples (NULL parts count as values) and the non-NULL key
    tuples that appear with more than one distinct full row."""
    keys = list(keys)
    per_key = _variants(df, keys).groupBy(*keys).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    non_null = F.lit(True)
    for k in keys:
        non_null = non_null & F.col(k).isNotNull()
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.count_if(non_null & (F.col("_variants") > 1)).cast("bigint").alias("ambiguous_keys"))


def lost_rows(child: DataFrame, parent: DataFrame, keys: Sequence[str], entity: str) -> DataFrame:
    """Rows of ``child`` with no ``parent`` row of equal key (NULL never matches): one row
    with the child's row count, lost rows and lost rows with a NULL key part."""
    keys = list(keys)
    parent_keys = parent.select(*keys).where(
        F.lit(True) if not keys else _all_not_null(keys)).distinct().withColumn("_hit", F.lit(True))
    # Counted per key first: a key on a third of all rows is one row in the join.
    flagged = child.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).join(parent_keys, keys, "left")
    lost = F.col("_hit").isNull()

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0)).cast("bigint")

    return flagged.agg(F.lit(entity).alias("entity"), rows(F.lit(True)).alias("rows"), rows(lost).alias("lost"),
                       rows(lost & ~_all_not_null(keys)).alias("lost_with_null_key"))


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per named rule with the number of rows it flags, computed in one pass."""
    names = list(rules)
    agg = df.agg(*[F.count_if(rules[n]).cast("bigint").alias(f"_r{i}") for i, n in enumerate(names)])
    stacked = ", ".join(f"'{n}', _r{i}" for i, n in enumerate(names))
    return agg.selectExpr(f"stack({len(names)}, {stacked}) AS (rule, rows)")


def orphans(child: DataFrame, child_table: str, column: str, parent: DataFrame,
            parent_column: str) -> DataFrame:
    """Child values (non-NULL) that match no parent value, with the child rows carrying each."""
    parent_values = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    missing = (child.where(F.col(column).isNotNull()).groupBy(column)
               .agg(F.count(F.lit(1)).cast("bigint").alias("orphan_rows"))
               .join(parent_values, column, "left_anti"))
    return missing.select(F.lit(child_table).alias("child_table"), F.lit(column).alias("column"),
                          F.col(column).alias("missing_value"), "orphan_rows")


def value_changes(df: DataFrame, old: Column, new: Column) -> DataFrame:
    """Distinct (old, new) value pairs where ``new`` differs from ``old`` (NULL differs from
    any text), with the number of rows of each."""
    pairs = df.select(old.alias("old_code"), new.alias("new_code"))
    return (pairs.where(~F.col("old_code").eqNullSafe(F.col("new_code")))
            .groupBy("old_code", "new_code").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count, column count and column list ('name type, ...') of each table; the counts
    of all tables run as one job."""
    parts = []
    for name, df in tables.items():
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
        parts.append(df.agg(F.lit(name).alias("table_name"),
                            F.count(F.lit(1)).cast("bigint").alias("row_count"),
                            F.lit(len(df.columns)).cast("int").alias("column_count"),
                            F.lit(cols).alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
