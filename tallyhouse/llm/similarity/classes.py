"""Near-duplicate clusters, each identified by its smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tallyhouse.primitives.components import connected_components
from tallyhouse.primitives.joins import lookup_join
from tallyhouse.primitives.scratch import checkpoint


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each connected component of the (``low``, ``high``) edges."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    labelled = checkpoint(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return checkpoint(
        lookup_join(labelled, component_ids, "component").drop("component")
    )
