"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in a component's size, regardless of its diameter. Between iterations,
each task also contracts a bounded subset of the edges locally, which avoids most iterations.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.operators.skew import group_summary
from wattlake.session import ROWS_PER_TASK, materialize, register_module_by_value

register_module_by_value(__name__)

BATCHES_PER_CONTRACTION = 100


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node in its component. Node IDs start at 0."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite each bounded group of edges so that nodes point to the smallest node in their local component."""
    for group in batched(batches, BATCHES_PER_CONTRACTION):
        links = pa.Table.from_batches(group)
        nodes = pc.unique(
            pa.chunked_array(links["high"].chunks + links["low"].chunks)
        ).sort()
        labels = local_connected_components(
            len(nodes),
            *(
                pc.index_in(links[endpoint], nodes).to_numpy()
                for endpoint in ("high", "low")
            ),
        )
        non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
        yield pa.record_batch(
            {"high": nodes.take(non_roots), "low": nodes.take(labels[non_roots])}
        )


def _contracted(links: DataFrame) -> DataFrame:
    """Contract edges in bounded partitions, repeating while the result fits in half as many partitions.

    Partitions are sized by row count. A wide shuffle or small file splits would leave each with too
    few edges to contract.
    """
    links = materialize(links.filter("high != low").distinct())
    n_tasks = math.inf
    while (
        n_tasks > 1
        and 0
        < (required_tasks := math.ceil(links.count() / ROWS_PER_TASK))
        <= n_tasks / 2
    ):
        n_tasks = required_tasks
        links = materialize(
            links.repartition(n_tasks).mapInArrow(_contract, links.schema)
        )
    return links


def _min_neighbours(links: DataFrame, join_key: str) -> DataFrame:
    """Return each node's smallest neighbour."""
    return group_summary(links, ["high"], parent=F.min("low")).toDF(join_key, "parent")


def _large_star(links: DataFrame) -> DataFrame:
    return links.join(_min_neighbours(links, "low"), "low", "left").select(
        "high", F.coalesce("parent", "low").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    endpoints = F.explode(F.array("high", "low")).alias("high")
    return links.join(_min_neighbours(links, "high"), "high").select(
        endpoints, F.col("parent").alias("low")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf attached to exactly one root."""
    endpoints = links.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("n_links")
    )
    return degrees.filter("end = 0 and n_links > 1").isEmpty()


def contract_to_stars(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return an edge from each node (``high``) to the smallest node in its component (``low``), without self-loops."""
    links = _contracted(
        edges.select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
    )
    while not _is_star_forest(links):
        links = _contracted(_small_star(_large_star(links)))
    return links


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label each ``node`` of an undirected graph with ``component``, the smallest node reachable from it.

    An edge with a null endpoint only adds its other endpoint as a node.
    """
    nodes = edges.select(F.explode(F.array_compact(F.array(src, dst))).alias("high"))
    candidate_labels = contract_to_stars(edges, src, dst).unionByName(
        nodes.withColumn("low", F.col("high"))
    )
    return candidate_labels.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("component")
    )
