"""Connected components of a bipartite graph of nodes and shared values.

Nodes (e.g. reports) are linked when they share a value (e.g. a phone
number).  The component label of a node is the smallest node id reachable
from it.  In each round a node is offered the smallest label among the nodes
it shares a value with.  It takes the offer and passes it on to the node that
its own label names, so whole trees of labels are joined at once; then every
node adopts its label's label.  The number of rounds therefore grows with the
logarithm of a chain's length:

* every step is a grouped minimum or an equi-join, so a value shared by a
  third of all nodes is reduced by partial aggregation before the shuffle
  and never forms a list or a pair per node;
* no pair of nodes is ever emitted, so the work per round is linear in the
  number of (node, value) links;
* each round's labels are checkpointed to the shared checkpoint folder, which
  cuts the lineage and lets a lost executor be recovered from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipwright.session import cut_lineage


def _round(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """`node, label, old` after one round of offers and one jump."""
    smallest = edges.join(labels, "node").groupBy("value").agg(F.min("label").alias("offer"))
    offers = edges.join(smallest, "value").groupBy("node").agg(F.min("offer").alias("offer"))
    offers = labels.join(offers, "node").where("offer < label")
    passed_on = offers.select(F.col("label").alias("node"), "offer")
    taken = (
        offers.select("node", "offer").unionByName(passed_on)
        .groupBy("node").agg(F.min("offer").alias("offer"))
    )
    stepped = labels.join(taken, "node", "left").select(
        "node", F.col("label").alias("old"), F.least("label", "offer").alias("label")
    )
    target = stepped.select(F.col("node").alias("label"), F.col("label").alias("jump"))
    return stepped.join(target, "label", "left").select(
        "node", F.least("label", "jump").alias("label"), "old"
    )


def component_labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    `nodes` has one column `node`; `links` has `node` and `value`.  Links to
    nodes missing from `nodes` are ignored; duplicate links are harmless.
    Returns `node, label`.
    """
    ids = nodes.select("node").where(F.col("node").isNotNull()).distinct()
    edges = cut_lineage(
        links.select("node", "value")
        .where(F.col("node").isNotNull() & F.col("value").isNotNull())
        .distinct()
        .join(ids, "node", "left_semi")
    )
    labels = cut_lineage(ids.select("node", F.col("node").alias("label")))
    changed = True
    while changed:
        stepped = cut_lineage(_round(labels, edges))
        labels = stepped.select("node", "label")
        changed = bool(stepped.where("label <> old").head(1))
    return labels


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """`node, label, size`: each node's component label and component size."""
    labels = component_labels(nodes, links)
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select("node", "label", "size")
