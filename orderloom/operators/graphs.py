"""Connected components and pointer chain resolution, with iteration counts logarithmic in the path length."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    when,
    xxhash64,
)

from orderloom.functions.numbers import coalesce_zero
from orderloom.operators.duplicates import filter_duplicate_candidates
from orderloom.operators.joins import semi_join, is_hot_key, anti_join, lookup_join
from orderloom.sources.scratch import materialise_to_parquet

# No task holds more than two chunks in memory at a time.
EDGES_PER_CHUNK = 250_000

Batches = Iterator[pa.RecordBatch]


def edges_by_shared_token(node_tokens: DataFrame) -> DataFrame:
    """Build edges connecting all nodes that share a token, given (`node`, `token`) rows.

    Each node is linked only to the token's minimum node, so the edge count stays linear rather than
    quadratic, even for a token shared by millions of nodes.
    """
    candidates = materialise_to_parquet(
        filter_duplicate_candidates(node_tokens, ["token"]).distinct()
    )
    token_stats = candidates.groupBy(xxhash64("token"), "token").agg(
        F.min("node").alias("parent"), count("*").alias("all")
    )
    token_parents = token_stats.where(col("all") > 1).select("token", "parent")
    return lookup_join(
        candidates, token_parents, ["token"], hot=is_hot_key(candidates, "token")
    ).select("node", "parent")


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` with its `root`, the minimum node in its component, given (`node`, `parent`) edges.

    Root nodes are omitted. Uses the alternating algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Before each iteration, every task contracts its local edges and leaf
    nodes are pruned. An iteration therefore only processes the unresolved edges, and one long chain
    does not cause converged components to be reprocessed.
    """
    oriented = edges.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    contracted = _contract_chunks(
        oriented.where(col("node") != col("parent")).distinct(), edges_per_chunk
    )
    degrees = (
        contracted.select(explode(F.array("node", "parent")).alias("node"))
        .groupBy("node")
        .count()
    )
    is_hub = is_hot_key(contracted, "node")
    unresolved = materialise_to_parquet(
        semi_join(contracted, degrees.where(col("count") > 1).select("node"), is_hub)
    )
    unresolved_count = unresolved.count()
    if not unresolved_count:
        return contracted.toDF("node", "root")
    if unresolved_count <= edges_per_chunk:
        core_components = _contract_chunks(unresolved.coalesce(1), edges_per_chunk)
    else:
        core_components = connected_components(
            _small_star(_large_star(unresolved), is_hub), edges_per_chunk
        )
    leaves = anti_join(contracted, core_components.select("node"), is_hub)
    leaves_with_root = lookup_join(
        leaves,
        core_components.toDF("parent", "root"),
        ["parent"],
        "left",
        is_hot_key(contracted, "parent"),
    )
    return materialise_to_parquet(
        leaves_with_root.select("node", coalesce("root", "parent").alias("root")).union(
            core_components
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum parent, if it has one."""
    min_neighbours = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    joined = lookup_join(
        edges, min_neighbours, ["parent"], "left", is_hot_key(edges, "parent")
    )
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame, is_hub: Column) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return lookup_join(edges, min_neighbours, ["node"], hot=is_hub).select(
        child.alias("node"), col("least").alias("parent")
    )


def _contract_chunks(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Contract each chunk of a partition's edges into star graphs with the same connected components.

    The helpers are nested so that they are pickled by value and executors do not need this package installed.
    """

    def contract_to_stars(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoint_cols = pa.Table.from_batches(chunk).columns
        nodes = pc.unique(
            pa.chunked_array(
                [array for column in endpoint_cols for array in column.chunks]
            )
        ).sort()
        src, dst = (pc.index_in(column, nodes).to_numpy() for column in endpoint_cols)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        children = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            {"node": nodes.take(children), "parent": nodes.take(root[children])}
        )

    def contract_partition(batches: Batches) -> Batches:
        chunk, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_chunk):
                chunk.append(batch.slice(start, edges_per_chunk))
                size += chunk[-1].num_rows
                if size >= edges_per_chunk:
                    yield contract_to_stars(chunk)
                    chunk, size = [], 0
        if chunk:
            yield contract_to_stars(chunk)

    return materialise_to_parquet(edges.mapInArrow(contract_partition, edges.schema))


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve each `node` to the final `target` of its chain and the number of `hops` to reach it.

    The input must be acyclic, with one `target` per `node`. Each iteration self-joins the paths,
    doubling their length (pointer jumping).
    """
    paths = materialise_to_parquet(
        pointers.select("node", "target", lit(1).alias("hops"), lit(True).alias("grew"))
    )
    while not paths.where("grew").isEmpty():
        next_paths = paths.select(
            col("node").alias("target"),
            col("target").alias("end"),
            col("hops").alias("more"),
        )
        extended_paths = lookup_join(paths, next_paths, ["target"], "left").select(
            "node",
            coalesce("end", "target").alias("target"),
            (col("hops") + coalesce_zero("more")).alias("hops"),
            isnotnull("end").alias("grew"),
        )
        paths = materialise_to_parquet(extended_paths)
    return paths.drop("grew")
