from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from epiframe.llm.nearest_neighbours import build_index, measure_recall, search_index
from epiframe.llm.queries import nearest_neighbours
from epiframe.sources.workspace import materialize
from tests.llm.support import read_sample_rows
from tests.support.comparison import rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall_against_numpy(results: list[tuple], vectors: np.ndarray, k: int) -> float:
    """Validate ranks and scores for query IDs divisible by 20, and return recall@k against an exact search."""
    query_ids = range(0, len(vectors), 20)
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in results] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in results], rel=1e-12
    )
    ground_truth = set()
    for query_id in query_ids:
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        ground_truth |= {
            (query_id, neighbour_id)
            for neighbour_id in ranked_ids[ranked_ids != query_id][:k]
        }
    return len(ground_truth & {(row[0], row[2]) for row in results}) / len(ground_truth)


def test_recall_on_sample_embeddings(spark, large_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_sample_rows(large_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert (
        recall_against_numpy(rows(nearest_neighbours(spark, large_dir)), vectors, 20)
        > 0.97
    )


def test_recall_across_shards_and_blocks_with_clusters_duplicates_and_varying_norms(
    table,
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, 24))[rng.integers(12, size=3000)] + 0.3 * rng.normal(
        size=(3000, 24)
    )
    vectors *= rng.lognormal(0, 0.3, (3000, 1))
    vectors[rng.random(3000) < 1 / 3] = 3 * vectors[1]
    vectors_df = table(VECTOR_SCHEMA, *enumerate(vectors.tolist()))
    index_df = materialize(build_index(vectors_df, shard_rows=1000))
    queries_df = vectors_df.filter(col("vec_id") % 20 == 0)

    assert rows(index_df.select(explode("vec_ids"))) == [
        (vec_id,) for vec_id in range(3000)
    ]
    recall = recall_against_numpy(
        rows(search_index(index_df, queries_df, 10, block_rows=80)), vectors, 10
    )
    assert recall > 0.95 and measure_recall(index_df, queries_df, 10) == pytest.approx(
        recall
    )


def test_handles_edge_case_rows_and_ties(table):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [2, 5]),
        (2, [2, -5]),
        (3, [1, 0]),
        (4, [-1e200, 0]),
        (5, [1, 2, 3]),
    ]
    invalid_rows = [
        (6, None),
        (7, []),
        (8, [0, 0]),
        (9, [1, None]),
        (10, [nan, 1]),
        (11, [inf, 1]),
        (None, [9, 9]),
    ]
    vectors_df = table(VECTOR_SCHEMA, *valid_rows, *invalid_rows).withColumn(
        "vector", lit("clash")
    )
    neighbours_df = search_index(
        materialize(build_index(vectors_df)),
        vectors_df.filter("vec_id = 0 OR vec_id >= 5"),
        k=20,
    )
    assert rows(neighbours_df) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 1.0),
        (0, 4, 4, -1e200),
    ]


def test_empty_index_or_queries_return_no_neighbours(table):
    empty_df = table(VECTOR_SCHEMA)
    vectors_df = table(VECTOR_SCHEMA, (1, [1.0]), (2, [2.0]))
    assert search_index(build_index(empty_df), vectors_df, k=3).collect() == []
    assert search_index(build_index(vectors_df), empty_df, k=3).collect() == []
