"""Connected components for arbitrarily large graphs, using iterative graph contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from foldwright.runtime.workspace import materialize, working_tables

# A star graph contracts within two steps under a fixed ranking; reseeding the ranking breaks up
# long paths that happen to contract slowly.
STEPS_PER_RANKING = 3


def _labels(edges_df: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node that has the lowest seeded hash among itself and its neighbours."""

    def rank_node(node_column: str):
        return struct(
            xxhash64(node_column, lit(seed)).alias("draw"),
            col(node_column).alias("node"),
        )

    return (
        edges_df.select(
            explode(array("left", "right")).alias("node"),
            least(rank_node("left"), rank_node("right")).alias("first"),
        )
        .groupBy("node")
        .agg(min_by("first.node", "first.draw").alias("label"))
    )


def _contract_edges(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Merge nodes that share a label and return the distinct edges, excluding self-loops."""
    return (
        edges_df.join(labels_df.toDF("left", "one"), "left")
        .join(labels_df.toDF("right", "other"), "right")
        .filter("one <> other")
        .select(
            least("one", "other").alias("left"), greatest("one", "other").alias("right")
        )
        .distinct()
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of the (``left``, ``right``) edges to its component's representative, ``label``.

    Each step merges every node into a neighbour, roughly halving the graph, so a path of a
    million nodes takes about twenty steps. Neighbourhoods are partially aggregated before the
    shuffle, and all joins are between materialized tables, so adaptive query execution can split
    partitions skewed by high-degree nodes. No component is ever collected in one place.
    """
    with working_tables(edges_df.sparkSession) as store:
        edges_df, labels_by_step = store(edges_df.select("left", "right")), []
        for step in count():
            labels_by_step.append(store(_labels(edges_df, step // STEPS_PER_RANKING)))
            edges_df = store(_contract_edges(edges_df, labels_by_step[-1]))
            if edges_df.isEmpty():
                break
        labels_df = labels_by_step.pop()
        for step_labels_df in reversed(labels_by_step):
            joined_df = step_labels_df.join(
                labels_df.toDF("label", "final"), "label", "left"
            )
            labels_df = joined_df.select(
                "node", coalesce("final", "label").alias("label")
            )
        return materialize(labels_df)
