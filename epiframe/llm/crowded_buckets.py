"""Prune oversized LSH buckets containing documents from different clusters, without losing any matching pair.

Thousands of pages can hash to one bucket when they share a long template but differ too much to be near duplicates.
Pairwise comparison takes quadratic time, whereas counting shingles takes linear time. A shingle is *shared* if it also
occurs in a document from another cluster, and *own* if it is exclusive to one cluster. For two documents from different
clusters, the intersection contains only shared shingles, while the union includes the exclusive shingles of both. This
gives an upper bound on their Jaccard similarity:

    shared(a) / (shared(a) + own(a) + own(b)).

A document whose bound is below the threshold even with the bucket's minimum own(b) has no cross-cluster match there.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from epiframe.llm.batches import map_slices
from epiframe.llm.jaccard import JaccardThreshold
from epiframe.llm.joins import join_group_summaries, bloom_prefilter, salt_bitmask
from epiframe.llm.shingles import bags_to_occurrence_sets, build_shingle_bags
from epiframe.sources.workspace import materialize


def filter_candidate_members(
    members: DataFrame,
    texts: DataFrame,
    threshold: JaccardThreshold,
    shingle_words: int,
) -> DataFrame:
    """Return the members that could match another cluster in their bucket, each with the bucket's ``centre``.

    The centre is the member with the fewest cluster-exclusive shingles, and so the most likely match for the others.

    Args:
        members: Materialized ``bucket`` and ``doc_id`` pairs, with each document's current cluster in ``group``.
        texts: ``doc_id`` and ``text`` for at least the documents in ``members``.
        threshold: Minimum Jaccard similarity for a match.
        shingle_words: Number of words per shingle.
    """
    clusters = members.select("doc_id", "group").distinct()
    clustered_texts = materialize(
        bloom_prefilter(texts, members.select("doc_id"))
        .join(clusters, "doc_id")
        .distinct()
    )
    shingle_counts = materialize(
        members.join(_count_shingles(clustered_texts, shingle_words), "doc_id")
    )

    centres = shingle_counts.groupBy("bucket").agg(
        F.min(struct("own", "doc_id")).alias("least"), salt_bitmask("doc_id")
    )
    with_centres = join_group_summaries(
        shingle_counts, centres, ["bucket"], spread_by="doc_id"
    )
    is_candidate = threshold.is_met(
        col("shared"), 2 * col("shared") + col("own") + col("least.own")
    )
    return with_centres.filter(is_candidate).select(
        *members.columns, col("least.doc_id").alias("centre")
    )


def _count_shingles(clustered_texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count ``shared`` and ``own`` shingles for each document with at least one shared shingle.

    If a document has several texts, use the maximum ``shared`` and minimum ``own`` so that the upper bound still holds.
    """

    def explode_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        bags = build_shingle_bags(batch["text"], shingle_words)
        with_sizes = batch.drop_columns("text").append_column(
            "size", pa.array(bags.totals)
        )
        shingles = pa.array(
            np.concatenate(bags_to_occurrence_sets(bags)).view(np.int64)
        )
        return with_sizes.take(
            np.repeat(np.arange(len(batch)), bags.totals)
        ).append_column("shingle", shingles)

    versions = clustered_texts.select(
        "doc_id", "group", xxhash64("text").alias("version"), "text"
    )
    shingles = map_slices(
        versions,
        explode_shingles,
        "doc_id long, group long, version long, size long, shingle long",
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("many"), salt_bitmask("doc_id")
    )
    shared = materialize(shingle_stats.filter("many").drop("many"))
    return (
        join_group_summaries(
            bloom_prefilter(shingles, shared.select("shingle")),
            shared,
            ["shingle"],
            spread_by="doc_id",
        )
        .groupBy("doc_id", "version", "size")
        .count()
        .groupBy("doc_id")
        .agg(
            F.max("count").alias("shared"),
            F.min(col("size") - col("count")).alias("own"),
        )
    )
