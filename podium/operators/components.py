"""Connected components by alternating star contraction.

Edges are kept as (node, parent) rows with parent < node. Each round does two
steps, and both only need the smallest parent of each node:

    small step: hang a node and its other parents below its smallest parent
    large step: hang a node below the parent of its parent

Every step keeps components whole, and what is left at the end is one star per
component. Long chains halve each round, so the number of rounds grows with the
logarithm of the largest component. Rounds are checkpointed: the plan stays
short, and a lost executor only costs the current round.

Groups of linked members are never expanded into pairs: each member is linked
to the smallest of its group, found by a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import ensure_checkpoint_dir


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected `edges` that is not its component's smallest node.

    `edges` has two columns of one orderable type. Loops, repeated edges and
    edges with a null end add nothing.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    links = (edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
             .distinct().checkpoint())
    while True:
        smallest = links.groupBy("node").agg(F.min("parent").alias("least"))
        pair = lambda node: F.struct(F.col(node).alias("node"), F.col("least").alias("parent"),
                                     (F.col("parent") != F.col("least")).alias("moved"))
        small = (links.join(smallest, "node").select(F.explode(F.array(pair("node"), pair("parent"))).alias("e"))
                 .select("e.*").where("node != parent")
                 .groupBy("node", "parent").agg(F.max("moved").alias("moved")))
        above = small.groupBy(F.col("node").alias("parent")).agg(F.min("parent").alias("above"))
        large = (small.join(above, "parent", "left")
                 .select("node", F.coalesce("above", "parent").alias("parent"),
                         (F.col("moved") | F.col("above").isNotNull()).alias("moved"))
                 .groupBy("node", "parent").agg(F.max("moved").alias("moved"))).checkpoint()
        if large.where("moved").isEmpty():
            return large.select("node", F.col("parent").alias("root"))
        links = large.select("node", "parent")


def component_labels(memberships: DataFrame, member: str, group_cols: list[str]) -> DataFrame:
    """(member, label): the smallest member id of each member's component.

    Members that share a group are linked. `member` must be an orderable id
    column; `group_cols` identify a group.
    """
    ensure_checkpoint_dir(memberships.sparkSession)
    rows = memberships.select(member, *group_cols).distinct().checkpoint()
    first = rows.groupBy(*group_cols).agg(F.min(member).alias("_first"))
    roots = component_roots(rows.join(first, group_cols).select(member, "_first"))
    return (rows.select(member).distinct().join(roots.withColumnRenamed("node", member), member, "left")
            .select(member, F.coalesce("root", member).alias("label")))


def components_with_size(memberships: DataFrame, member: str, group_cols: list[str],
                         label_col: str, size_col: str) -> DataFrame:
    """(member, label_col, size_col): each member's component label and component size."""
    labels = component_labels(memberships, member, group_cols)
    sizes = labels.groupBy("label").agg(F.count("*").alias(size_col))
    return (labels.join(sizes, "label")
            .select(member, F.col("label").alias(label_col), size_col))
