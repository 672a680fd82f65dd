"""Nesting child tables into parent documents.

Each child table is grouped by its parent key on its own (a partial aggregation that
shuffles children once) and the resulting lists are left-joined to the parents, instead of
scanning the children once per parent. Lists keep child table order through a position
column sorted inside each list, and keep repeats. A parent without children of a kind gets
NULL for that field rather than an empty list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagegrid.sources.inputs import POSITION


def nested_lists(children: DataFrame, parent_keys: Sequence[str], fields: Sequence[Column | str],
                 name: str, position: str = POSITION, as_values: bool = False) -> DataFrame:
    """Per parent key: ``name`` = the children's ``fields`` as an ordered list of structs
    (or of plain values when ``as_values`` and one field). NULL items are kept."""
    cols = [F.col(f) if isinstance(f, str) else f for f in fields]
    items = F.array_sort(F.collect_list(F.struct(F.col(position).alias("_pos"), *cols)))
    grouped = children.groupBy(*parent_keys).agg(items.alias("_items"))
    if as_values:
        field = grouped.schema["_items"].dataType.elementType.fields[1].name
        lst = F.transform("_items", lambda x: x[field])
    else:
        names = [f.name for f in grouped.schema["_items"].dataType.elementType.fields[1:]]
        lst = F.transform("_items", lambda x: F.struct(*[x[n].alias(n) for n in names]))
    return grouped.select(*parent_keys, lst.alias(name))


def attach(parents: DataFrame, lists: DataFrame, parent_keys: Sequence[str],
           list_keys: Sequence[str]) -> DataFrame:
    """Left-join per-parent lists onto the parents (no match leaves the field NULL)."""
    cond = [parents[p] == lists[c] for p, c in zip(parent_keys, list_keys)]
    extra = [c for c in lists.columns if c not in list_keys]
    return parents.join(lists, cond, "left").select(*[parents[c] for c in parents.columns],
                                                    *[lists[c] for c in extra])
