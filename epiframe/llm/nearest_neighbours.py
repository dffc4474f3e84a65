"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so clusters and heavily duplicated vectors are spread
across all shards. The index is a regular table that can be persisted and searched repeatedly. Every query block
searches every shard, and the per-shard top results are merged by exact score.

Vectors that are null, empty or all zero, contain a null or non-finite component, or have a null id are dropped. Rows
that share an id are deduplicated by keeping the lexicographically smallest vector. Only vectors of the same dimension
are compared. Other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from epiframe.llm.arrays import (
    GOLDEN_GAMMA,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from epiframe.llm.hnsw import Graph
from epiframe.operators.skew import broadcast_if_small
from epiframe.sources.workspace import materialize

_INDEX_SCHEMA = """
    dimension int, shard long, node long, level long, vec_ids array<long>, vector array<double>, neighbours array<int>
"""
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_COMPONENTS_PER_BATCH = 2**21
_QUERIES_PER_BATCH = 256

# Returns candidate nodes from a shard's graph for a batch of queries, padded with -1.
_SearchFunction = Callable[[Graph, np.ndarray], np.ndarray]


def build_index(
    vectors: DataFrame,
    num_links: int = 20,
    beam_width: int = 64,
    shard_rows: int = 10_000,
) -> DataFrame:
    """Build a sharded HNSW index. Identical vectors in a shard share one node so duplicates cannot trap a search.

    The index has one row per ``dimension``, ``shard`` and ``node``, containing the node's ``vec_ids``, ``vector``,
    top ``level``, and ``neighbours`` from all levels flattened into one array.

    Args:
        vectors: DataFrame with ``vec_id`` and ``embedding`` columns.
        num_links: Number of neighbours assigned to a new node on each level. Must be at least 2.
        beam_width: Beam width used to search for a new node's neighbours.
        shard_rows: Average rows per shard. Larger shards need more memory per task but make searches cheaper.
    """

    def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids = rows["vec_id"].to_numpy()
        distinct = np.unique_all(
            _to_matrix(rows).view(f"V{8 * key[0].as_py()}").ravel()
        )
        uniform_draws = (
            mix64(ids[distinct.indices].view(np.uint64) + GOLDEN_GAMMA) + 1.0
        ) / 2.0**64
        order = np.argsort(uniform_draws)
        levels = (-np.log(uniform_draws[order]) / np.log(num_links)).astype(np.int64)
        node_vectors = rows["vector"].take(distinct.indices[order])
        graph = Graph.build(
            _scale_to_float32(_to_matrix(rows)[distinct.indices[order]]),
            levels,
            num_links,
            beam_width,
        )

        order_by_node = np.argsort(
            np.argsort(order)[distinct.inverse_indices], kind="stable"
        )
        columns = {
            "dimension": pa.repeat(key[0], len(order)),
            "shard": pa.repeat(key[1], len(order)),
            "node": np.arange(len(order)),
            "level": levels,
            "vec_ids": list_array(
                ids[order_by_node], lengths_to_offsets(distinct.counts[order])
            ),
            "vector": node_vectors,
            "neighbours": _flatten_neighbours(graph, levels, num_links),
        }
        return pa.table(columns)

    sharded = _partition_vectors(vectors, shard_rows, "shard")
    return (
        _repartition_by_keys(sharded, "dimension", "shard")
        .groupBy("dimension", "shard")
        .applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = 128,
    block_rows: int = 20_000,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product of the original vectors. Ties are broken by the smaller ``vec_id``,
    and the row with the query's own id is never returned.

    Args:
        index: Persisted output of ``build_index``.
        queries: DataFrame with ``vec_id`` and ``embedding`` columns.
        k: Maximum number of neighbours per query.
        beam_width: Beam width used to search each shard. A wider beam is slower but improves recall.
        block_rows: Average number of queries that a task runs against a shard.
    """
    search_width = max(beam_width, 2 * k)
    return _search(
        index,
        queries,
        k,
        block_rows,
        search_width,
        lambda graph, query_vectors: graph.search(query_vectors, search_width),
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int, beam_width: int = 128
) -> float:
    """Compute the recall@k of ``search_index`` against a brute-force search."""

    def search_brute_force(graph: Graph, query_vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-query_vectors @ graph.vectors.T, axis=1)[:, : 4 * k]

    ground_truth = _search(
        index, queries, k, 20_000, max(4 * k, 128), search_brute_force
    ).select("query_id", "vec_id")
    joined = ground_truth.join(
        search_index(index, queries, k, beam_width), ["query_id", "vec_id"], "left"
    )
    return joined.agg(
        coalesce(avg(col("rank").isNotNull().cast("int")), lit(1.0))
    ).first()[0]


def _search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int,
    search_width: int,
    search_fn: _SearchFunction,
) -> DataFrame:
    query_blocks = _partition_vectors(queries, block_rows, "block")
    tile_keys = ["dimension", "shard", "block"]
    nodes = _repartition_by_keys(
        _replicate_across_groups(index, "block", query_blocks), *tile_keys
    ).groupBy(*tile_keys)
    probes = _repartition_by_keys(
        _replicate_across_groups(query_blocks, "shard", index), *tile_keys
    ).groupBy(*tile_keys)

    def search_tile(nodes: pa.Table, probes: pa.Table) -> pa.Table:
        if not len(nodes) or not len(probes):
            return _RESULT_SCHEMA.empty_table()
        shard = _Shard(nodes.sort_by("node"))
        batch_size = min(
            _COMPONENTS_PER_BATCH // (search_width * shard.vectors.shape[1]) + 1,
            _QUERIES_PER_BATCH,
        )
        return pa.concat_tables(
            [
                shard.nearest(probes[i : i + batch_size], k, search_fn)
                for i in range(0, len(probes), batch_size)
            ]
        )

    candidates = nodes.cogroup(probes).applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _partition_vectors(
    vectors: DataFrame, rows_per_group: int, group_col: str
) -> DataFrame:
    """Return valid vectors, deduplicated by id, with their ``dimension`` and hash group within it (``group_col``)."""
    vector = col("vector")
    is_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    valid_vectors = (
        vectors.select(
            col("vec_id").cast("long"),
            col("embedding").cast("array<double>").alias("vector"),
        )
        .filter(
            col("vec_id").isNotNull()
            & is_finite
            & exists(vector, lambda component: component != 0)
        )
        .groupBy("vec_id")
        .agg(F.min(vector).alias("vector"))
    )
    materialized = materialize(valid_vectors.withColumn("dimension", size(vector)))
    group_counts = materialize(
        materialized.groupBy("dimension").agg(
            ceil(count("*") / rows_per_group).alias("groups")
        )
    )
    with_group_counts = materialized.join(broadcast_if_small(group_counts), "dimension")
    return with_group_counts.withColumn(
        group_col, pmod(xxhash64("vec_id"), "groups")
    ).drop("groups")


def _replicate_across_groups(
    df: DataFrame, group_col: str, other_df: DataFrame
) -> DataFrame:
    """Replicate each row for every ``group_col`` value from 0 to the maximum in ``other_df`` for its dimension."""
    max_group_ids = materialize(
        other_df.groupBy("dimension").agg(F.max(group_col).alias("last"))
    )
    group_ids = explode(sequence(lit(0), "last")).alias(group_col)
    return df.join(broadcast_if_small(max_group_ids), "dimension").select(
        *df.columns, group_ids
    )


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so Spark does not coalesce these small but compute-heavy partitions."""
    return df.repartition(
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale vectors, globally or individually, so that their float32 products neither overflow nor all underflow."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _level_indices(
    offsets: np.ndarray, level: int, num_nodes: int, num_links: int
) -> np.ndarray:
    """Return indices into the flat neighbour array for the first ``num_nodes`` nodes on one level."""
    return offsets[:num_nodes, None] + (
        np.arange(num_links) + (level + 1) * num_links
        if level
        else np.arange(2 * num_links)
    )


def _flatten_neighbours(graph: Graph, levels: np.ndarray, num_links: int) -> pa.Array:
    offsets = lengths_to_offsets((levels + 2) * num_links)
    flat_neighbours = np.empty(offsets[-1], np.int32)
    for level, layer in enumerate(graph.layers):
        flat_neighbours[_level_indices(offsets, level, len(layer), num_links)] = layer
    return list_array(flat_neighbours, offsets)


class _Shard:
    """An in-memory index shard, deserialised from its rows sorted by node."""

    def __init__(self, nodes: pa.Table) -> None:
        self.vectors = _to_matrix(nodes)
        ids = nodes["vec_ids"].combine_chunks()
        levels = nodes["level"].to_numpy()
        self._ids = ids.flatten().to_numpy()
        self._id_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        flat_neighbours = nodes["neighbours"].combine_chunks().flatten().to_numpy()
        num_links = len(flat_neighbours) // int(np.sum(levels + 2))
        offsets = lengths_to_offsets((levels + 2) * num_links)
        layer_indices = (
            _level_indices(offsets, level, np.sum(levels >= level), num_links)
            for level in range(levels[0] + 1)
        )
        self._graph = Graph(
            _scale_to_float32(self.vectors),
            [flat_neighbours[indices] for indices in layer_indices],
        )

    def nearest(
        self, queries: pa.Table, k: int, search_fn: _SearchFunction
    ) -> pa.Table:
        """Rerank each query's candidates by exact score and return the top ``k`` rows."""
        query_vectors = _to_matrix(queries)
        query_ids = queries["vec_id"].to_numpy()
        candidates = search_fn(self._graph, _scale_to_float32(query_vectors, axis=1))
        query_indices = np.nonzero(candidates >= 0)[0]
        nodes = candidates[candidates >= 0]
        scores = (self.vectors[nodes] * query_vectors[query_indices]).sum(axis=1)

        # A node's ids are sorted ascending, so ids after the first k + 1 cannot win a tie.
        id_counts = np.minimum(np.diff(self._id_offsets)[nodes], k + 1)
        query_indices = np.repeat(query_indices, id_counts)
        scores = np.repeat(scores, id_counts)
        ids = self._ids[concat_ranges(self._id_offsets[nodes], id_counts)]
        order = np.lexsort((ids, -scores, query_indices))
        order = order[ids[order] != query_ids[query_indices[order]]]
        top_k = order[concat_ranges(0, np.bincount(query_indices[order])) < k]
        return pa.table(
            [query_ids[query_indices[top_k]], ids[top_k], scores[top_k]],
            schema=_RESULT_SCHEMA,
        )
