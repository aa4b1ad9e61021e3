"""Connected components of a graph represented as an edge list."""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.scratch import materialize, materialize_with_metrics

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each node's `component`, given edges between the string columns `node` and `other`.

    A component is identified by one of its nodes. Each iteration contracts the graph: tasks merge
    the nodes connected by their local edges, and only edges between the merged nodes carry over to
    the next iteration. Priorities are reseeded each time, so the number of iterations grows with
    the logarithm of the component size rather than with its diameter.
    """
    components = None
    for seed in count():
        local_roots, metrics = materialize_with_metrics(
            _find_local_roots(edges, seed, edges_per_chunk),
            n_chunks=F.count_if("opens_chunk"),
        )
        if metrics["n_chunks"] <= 1:
            return _remap_components(
                components, local_roots.select("node", F.col("root").alias("component"))
            )

        best_root = F.min_by("root", "priority").alias("component")
        mapping = materialize(local_roots.groupBy("node").agg(best_root))
        components = materialize(_remap_components(components, mapping))
        edges = (
            local_roots.join(mapping, "node")
            .join(mapping.toDF("root", "other"), "root")
            .select(F.col("component").alias("node"), "other")
            .where(F.col("node") != F.col("other"))
            .distinct()
        )


def _remap_components(components: DataFrame | None, mapping: DataFrame) -> DataFrame:
    """Reassign each node to the component that its current one was merged into."""
    if components is None:
        return mapping
    joined = components.join(mapping.toDF("component", "onward"), "component", "left")
    return joined.select("node", F.coalesce("onward", "component").alias("component"))


def _find_local_roots(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Within each chunk of edges, map each node to the reachable node with the lowest priority value."""

    def find_chunk_roots(chunk: pd.DataFrame) -> pd.DataFrame:
        # Assign node IDs in priority order, so that the lowest ID in a component is its root.
        priorities = np.concatenate([chunk["node_priority"], chunk["other_priority"]])
        order = np.argsort(priorities, kind="stable")
        node_ids, nodes = pd.factorize(
            np.concatenate([chunk["node"], chunk["other"]])[order]
        )
        endpoints = np.empty_like(node_ids)
        endpoints[order] = node_ids
        node_priorities = np.empty(len(nodes), dtype=np.int64)
        node_priorities[endpoints] = priorities

        # Union-find: link each root to its lowest adjacent root, then compress the paths.
        root = np.arange(len(nodes))
        left, right = np.split(endpoints, 2)
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
            left, right = root[left], root[right]
        return pd.DataFrame(
            {
                "node": nodes,
                "root": nodes[root],
                "priority": node_priorities[root],
                "opens_chunk": np.arange(len(nodes)) == 0,
            }
        )

    def process_partition(batches):
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_chunk:
                yield find_chunk_roots(pd.concat(buffer))
                buffer = []
        if buffer:
            yield find_chunk_roots(pd.concat(buffer))

    forward = F.struct("node", "other")
    backward = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    # Rebalancing co-locates a node's edges but still lets Spark split those of a high-degree node.
    neighbours = edges.select(F.inline(F.array(forward, backward))).hint(
        "rebalance", "node"
    )
    priorities = {
        f"{column}_priority": F.xxhash64(F.lit(seed), column)
        for column in ("node", "other")
    }
    return neighbours.withColumns(priorities).mapInPandas(
        process_partition,
        "node string, root string, priority long, opens_chunk boolean",
    )
