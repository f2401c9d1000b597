"""Connected components and PageRank as iterative joins, materialized to shared storage after every iteration."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from quizcrate.operators.joins import skew_join, union_all
from quizcrate.runtime import (
    cached,
    checkpoint,
    materialize,
    ship_package,
    estimate_task_count,
)

EDGES_PER_CONTRACTION = 1_000_000
EDGES_PER_SALT_BUCKET = 100_000


def group_by_shared_value(
    pairs: DataFrame, member_col: str, value_col: str
) -> DataFrame:
    """Return ``(member_col, group_id)`` for members that are transitively connected through shared values.

    ``group_id`` is the group's smallest member. That member is omitted, as are members that share no value.
    Each member is linked only to the smallest member with the same value, so a frequent value adds just one
    edge per member.
    """
    min_members = pairs.groupBy(value_col).agg(F.min(member_col).alias("low"))
    edges = skew_join(pairs, min_members, value_col).select(
        col(member_col).alias("high"), "low"
    )
    return connected_components(edges).toDF(member_col, "group_id")


def connected_components(
    edges: DataFrame, edges_per_contraction: int = EDGES_PER_CONTRACTION
) -> DataFrame:
    """Return ``(node, root)`` for every node of a two-column edge list except the smallest in each component.

    Uses the alternating large-star, small-star algorithm (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014), whose iteration count is logarithmic in the length of the longest path.
    Each partition's subgraph is contracted locally before every iteration, which eliminates most iterations.
    """
    ship_package(edges.sparkSession)
    edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    edges = edges.filter("high > low")
    while True:
        contracted = edges.hint("rebalance", "high").mapInArrow(
            partial(_contract_partition, edges_per_contraction), edges.schema
        )
        # A checkpoint would keep the plan's size estimate, which each self-join squares until planning stalls.
        edges = materialize(contracted)
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_parent"), count("*").alias("degree")
    )
    return degrees.filter("has_parent = 1 AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined = skew_join(edges, min_neighbours, "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    child = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        skew_join(edges, min_neighbours, "high")
        .select(child, "least")
        .toDF("high", "low")
        .distinct()
    )


def _contract_partition(
    most_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star graphs, in chunks of at most ``most_edges`` edges."""
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while buffer.num_rows >= most_edges:
            yield _contract_edges(buffer[:most_edges])
            buffer = buffer[most_edges:]
    if buffer:
        yield _contract_edges(buffer)


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node of its component in ``edges``."""
    nodes = pc.unique(
        pa.chunked_array(edges["high"].chunks + edges["low"].chunks)
    ).sort()
    high, low = (
        pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("high", "low")
    )
    root = np.arange(len(nodes))
    while (roots_differ := root[high] != root[low]).any():
        high, low = high[roots_differ], low[roots_differ]
        np.minimum.at(
            root, np.maximum(root[high], root[low]), np.minimum(root[high], root[low])
        )
        while (root != root[root]).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"high": nodes.take(non_roots), "low": nodes.take(root[non_roots])}
    )


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    edges_per_lane: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute weighted PageRank over ``(source, target, weight)`` edges and return ``(node, score)``.

    Initial scores are uniform, and dangling nodes (those with no outgoing edges) redistribute their score to
    all nodes. ``edges`` is read several times.

    The teleport and dangling mass of an iteration is the same for every node, so the scores are a weighted sum
    of power series terms: term 0 is 1 on every node, and each later term is the previous one propagated along
    the edges. The coefficients depend only on the terms' totals, so no iteration needs a global aggregation or
    a row for an unreached node.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, double(weight), 1, target, 0D, 0) AS (node, weight, degree)"
    )
    nodes = checkpoint(
        endpoints.groupBy("node")
        .agg(F.sum("weight").alias("out_weight"), F.sum("degree").alias("degree"))
        .selectExpr("*", f"int(ceil(degree / {edges_per_lane:d})) AS lanes")
    )
    n_nodes, n_edges = nodes.selectExpr("count(*)", "sum(degree)").first()
    if not n_nodes:
        return nodes.selectExpr("node", "0D AS score")

    # Partition and cache the edges once, so only the terms are shuffled. The edges of a node with high out-degree
    # are salted across several buckets, and its amount is replicated to each. Use at least two partitions,
    # because the planner would reshuffle a single one.
    partitioning = (
        max(min(estimate_task_count(edges.sparkSession), n_edges // edges_per_lane), 2),
        "node",
        "lane",
    )
    terms = [nodes.selectExpr("node", "lanes", "1D AS amount")]
    with cached(
        _build_salted_transitions(edges, nodes)
        .repartition(*partitioning)
        .sortWithinPartitions("node", "lane")
    ) as transitions:
        for _ in range(iterations):
            replicated = terms[-1].selectExpr(
                "node", "posexplode(array_repeat(amount, lanes)) AS (lane, amount)"
            )
            contributions = transitions.join(
                replicated.repartition(*partitioning).hint("merge"), ["node", "lane"]
            )
            next_term = contributions.groupBy("target", "target_lanes").agg(
                expr("sum(amount * share)")
            )
            terms.append(checkpoint(next_term.toDF("node", "lanes", "amount")))

    all_terms = union_all(
        term.selectExpr("node", "amount", f"{k} AS k") for k, term in enumerate(terms)
    )
    totals = dict(all_terms.groupBy("k").sum("amount").collect())
    coeffs = [1 / n_nodes]
    for _ in range(iterations):
        propagated_mass = sum(
            coeff * totals.get(k + 1, 0) for k, coeff in enumerate(coeffs)
        )
        coeffs = [
            (1 - damping * propagated_mass) / n_nodes,
            *[damping * coeff for coeff in coeffs],
        ]
    return all_terms.groupBy("node").agg(
        F.sum(lit(coeffs)[col("k")] * col("amount")).alias("score")
    )


def _build_salted_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each edge with its salt, its transition probability, and its target's salt bucket count."""
    sources = nodes.selectExpr("node AS source", "out_weight", "lanes")
    targets = nodes.selectExpr("node AS target", "lanes AS target_lanes")
    return skew_join(skew_join(edges, sources, "source"), targets, "target").selectExpr(
        "source AS node",
        "pmod(hash(target), lanes) AS lane",
        "target",
        "target_lanes",
        "weight / out_weight AS share",
    )
