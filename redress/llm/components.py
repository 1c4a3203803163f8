"""Connected components of a graph stored as an edge list.

Each task first contracts its edges into stars. Overlapping stars from different tasks are merged in
a logarithmic number of passes by the large-star and small-star steps of Kiveris et al. (2014).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.llm.kernels.arrays import union_sets
from redress.operators.partitioning import skew_aware_join
from redress.sources.workspace import checkpoint

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``item`` that has an edge to another with its component's minimum as ``root``.

    ``edges_df`` has non-null long columns ``item`` and ``root``. Edges are undirected.
    """
    edges_df = edges_df.select("item", "root").filter("item != root")
    while True:
        stars_df = checkpoint(_contract_edges(checkpoint(edges_df), edges_per_task))
        if _are_disjoint_stars(stars_df):
            return stars_df.unionByName(
                stars_df.select(F.col("root").alias("item"), "root").distinct()
            )
        edges_df = _small_star(checkpoint(_large_star(stars_df)))


def _contract_edges(edges_df: DataFrame, edges_per_task: int) -> DataFrame:
    def to_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(buffer)
        items, endpoints = np.unique(
            [batch["item"], batch["root"]], return_inverse=True
        )
        roots = items[union_sets(np.arange(len(items)), *endpoints.reshape(2, -1))]
        return pa.record_batch(
            {"item": items[items != roots], "root": roots[items != roots]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += len(batch)
            if n_buffered >= edges_per_task:
                yield to_stars(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield to_stars(buffer)

    n_tasks = edges_df.count() // edges_per_task + 1
    return edges_df.coalesce(n_tasks).mapInArrow(
        contract_partition, "item long, root long"
    )


def _are_disjoint_stars(stars_df: DataFrame) -> bool:
    """Check that no item has two roots and no root has a root of its own."""
    roles_df = stars_df.selectExpr(
        "stack(2, item, 1, 0, root, 0, 1) AS (node, as_item, as_root)"
    )
    counts_df = roles_df.groupBy("node").agg(
        (F.sum("as_item") + F.max("as_root")).alias("uses")
    )
    return counts_df.agg(F.count_if(F.col("uses") > 1)).first()[0] == 0


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    min_neighbour = F.least("item", F.min("root")).alias("least")
    node_stats_df = checkpoint(
        edges_df.groupBy("item").agg(min_neighbour, F.count("*").alias("degree"))
    )
    return skew_aware_join(edges_df, node_stats_df, ["item"], "degree")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_df = edges_df.selectExpr(
        "stack(2, item, root, root, item) AS (item, root)"
    )
    larger_neighbours_df = _with_min_neighbour(symmetric_df).filter("root > item")
    return larger_neighbours_df.selectExpr("root AS item", "least AS root").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    relink_exprs = "if(root = least, item, root) AS item", "least AS root"
    return _with_min_neighbour(edges_df).selectExpr(*relink_exprs).distinct()
