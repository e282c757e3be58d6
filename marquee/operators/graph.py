"""Connected components of an id-to-key bipartite graph.

Ids that share a key are linked; components are found by propagating the
smallest id label: each round every key takes the least label of its ids,
every id the least label of its keys, and then the label of its label
(pointer jumping).  A round is a few equi-joins and two ``min`` aggregations
with map-side partial steps, so a key shared by very many ids still sends one
partial minimum per task.  The loop runs until no label changes, with no
round limit; pointer jumping keeps the number of rounds small even for long
chains.  Labels are checkpointed to reliable storage every round, so lineage
and recovery cost stay flat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, id_col: str = "id", key_col: str = "key") -> DataFrame:
    """(id, component) for every id of ``edges``; component is its least linked id.

    ``edges`` holds distinct (id, key) pairs.  Requires a checkpoint directory
    (see ``marquee.session.work_root``).
    """
    links = edges.select(F.col(id_col).alias("id"), F.col(key_col).alias("key")).distinct()
    links = links.checkpoint()
    labels = links.select("id").distinct().withColumn("label", F.col("id")).checkpoint()
    while True:
        key_labels = (links.join(labels, "id").groupBy("key")
                      .agg(F.min("label").alias("key_label")))
        proposed = (links.join(key_labels, "key").groupBy("id")
                    .agg(F.min("key_label").alias("proposed")))
        stepped = (labels.join(proposed, "id", "left")
                   .select("id", F.col("label").alias("old"),
                           F.least("label", F.coalesce("proposed", "label")).alias("label")))
        # pointer jumping: an id also takes the label of its label, which lies
        # in the same component, so long chains settle in few rounds
        of_label = stepped.select(F.col("id").alias("label"), F.col("label").alias("jump"))
        updated = (stepped.join(of_label, "label", "left")
                   .select("id", F.least("label", F.coalesce("jump", "label")).alias("label"), "old")
                   .withColumn("moved", F.col("label") < F.col("old"))
                   .checkpoint())
        changed = updated.where("moved").limit(1).count()
        labels = updated.select("id", "label")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
