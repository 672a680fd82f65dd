"""Connected components of a membership graph, by iterative min-label propagation.

Input: (item, group) memberships. Two items are connected when they share a group, and
components are closed over chains of such links. All item pairs within a group would be
quadratic in a large group, so each item is linked to the smallest item of its group only.
Most groups have a single item and link nothing; they and their items take no part in the
rounds, whose cost grows with the links and not with the memberships.

Each round works on the links, where a smallest item and all items linked to it form one group:

  1. each group takes the smallest label among its items     (one aggregation)
  2. each item takes the smallest label among its groups     (one join + aggregation)
  3. each item jumps to the label of its label               (one join; pointer jumping)

Labels start as the smallest item that an item is linked to, so at convergence every item carries
the smallest item of its component. Aggregations combine map-side, so a group holding a third of all
memberships costs one partial row per task. Rounds stop when no label changes. Each round's
labels are written with ``DataFrame.checkpoint()`` into ``spark.checkpoint.dir``, which cuts
the lineage and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid.session import checkpoint_root


class ComponentsDidNotConverge(RuntimeError):
    """Labels were still changing after the allowed number of rounds."""


def min_label_components(memberships: DataFrame, item: str = "item", group: str = "group",
                         max_rounds: int | None = None) -> DataFrame:
    """Returns (item, label) with label = the smallest item of the item's component. An item whose only
    group is NULL stands alone. Repeated memberships change nothing but the cost.

    Rounds continue until no label changes. Pointer jumping makes the number of rounds grow
    with the logarithm of a component's diameter, not with its size. ``max_rounds`` only
    guards against runaway jobs: reaching it raises instead of returning labels that have
    not converged."""
    checkpoint_root(memberships.sparkSession)
    members = memberships.select(F.col(item).alias("item"), F.col(group).alias("grp")).checkpoint()
    edges = linked_members(members).checkpoint()
    labels = edges.groupBy("item").agg(F.min("grp").alias("label"))
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise ComponentsDidNotConverge(f"labels still changing after {max_rounds} rounds")
        group_min = (edges.join(labels, "item").groupBy("grp").agg(F.min("label").alias("g_label")))
        item_min = (edges.join(group_min, "grp").groupBy("item").agg(F.min("g_label").alias("n_label")))
        stepped = (labels.join(item_min, "item", "left")
                   .select("item", F.least("label", F.coalesce("n_label", "label")).alias("label")))
        jumped = (stepped.alias("a")
                  .join(stepped.alias("b"), F.col("a.label") == F.col("b.item"), "left")
                  .select(F.col("a.item").alias("item"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        jumped = jumped.checkpoint()
        changed = (jumped.alias("n").join(labels.alias("o"), "item")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    return (members.select("item").distinct().join(labels, "item", "left")
            .select("item", F.coalesce("label", "item").alias("label")).checkpoint())


def linked_members(members: DataFrame) -> DataFrame:
    """Memberships of all items that share a group with another one, in groups named by their smallest item."""
    smallest = members.groupBy("grp").agg(F.min("item").alias("first"))
    return (members.join(smallest, "grp").where(F.col("item") != F.col("first"))
            .select(F.explode(F.array("item", "first")).alias("item"), F.col("first").alias("grp")).distinct())
