"""Distributed connected components for graphs of any size.

The graph is stored as ``(node, root)`` pairs with ``root < node``. Each iteration points every pair at
its root's own root (path compression), repartitions by node and runs union-find within each
partition. Pairs are never grouped by root, so a giant component stays distributed across the cluster.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmeter.llm.joins import salted_join
from fieldmeter.llm.tasks import map_partitions
from fieldmeter.workspace import stage_with_metrics

PAIRS_PER_TASK = 1_000_000

_PAIRS = "node long, root long"
_BATCHES_AT_ONCE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node, where the root is the smallest node in its component.

    ``edges`` has two non-null integer columns. The tasks that produce the edges reduce them to a
    forest, so a dense subgraph is never written or shuffled in full.
    """
    pairs, metrics = _stage_with_checksum(
        map_partitions(edges, _merge_in_chunks, _PAIRS)
    )
    while metrics["n_rows"]:
        n_partitions = -(-metrics["n_rows"] // PAIRS_PER_TASK)
        repartitioned = _compress_paths(pairs, metrics["n_rows"]).repartition(
            n_partitions, "node"
        )
        prev_metrics = metrics
        pairs, metrics = _stage_with_checksum(
            map_partitions(repartitioned, _merge, _PAIRS)
        )
        if metrics == prev_metrics:
            break
    return pairs


def _stage_with_checksum(pairs: DataFrame) -> tuple[DataFrame, dict]:
    return stage_with_metrics(
        pairs, checksum=F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    )


def _compress_paths(pairs: DataFrame, n_pairs: int) -> DataFrame:
    parents = (
        pairs.groupBy("node")
        .agg(F.min("root").alias("above"))
        .withColumnRenamed("node", "root")
    )
    joined = salted_join(
        pairs, parents, "root", n_rows=n_pairs, spread_by="node", how="left"
    )
    return joined.select("node", F.coalesce("above", "root").alias("root"))


def _merge_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_AT_ONCE):
        yield from _merge(iter(chunk))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on the edges, pairing each non-root node with the smallest node in its local component."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1, dtype=np.int64), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
    )
