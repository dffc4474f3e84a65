"""Near-duplicate document clustering with BagMinHash, LSH banding and exact verification.

Two documents share an edge if their signatures collide in a band and the weighted Jaccard similarity of their bags of
word shingles meets the threshold. Clusters are the connected components of this graph. The result is identical to
verifying every pair in every LSH bucket, but most comparisons are skipped:

1. Documents with identical bags are linked immediately, and only the one with the smallest id is compared further.
2. Each bucket's members are compared with its leader (smallest id). This links most duplicates in linear time.
3. Buckets that still have many members outside their largest cluster are pruned of members that provably match no
   other cluster. The rest are compared with the most central member; see ``crowded_buckets``. This handles documents
   that share a template in linear time.
4. If a bucket still spans several clusters, the members outside its largest cluster are compared with all members.

Comparisons run in tiles of bounded size regardless of bucket size, and each tile emits at most one edge per member.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from epiframe.llm.arrays import list_array, mix64, struct_array
from epiframe.llm.bag_minhash import compute_signatures
from epiframe.llm.batches import select_document_texts, slices, with_text_fields
from epiframe.llm.crowded_buckets import filter_candidate_members
from epiframe.llm.jaccard import JaccardThreshold
from epiframe.llm.joins import (
    join_group_summaries,
    bloom_prefilter,
    salt_bitmask,
    bloom_anti_join,
)
from epiframe.llm.shingles import (
    cluster_similar_sets,
    bags_to_occurrence_sets,
    build_shingle_bags,
)
from epiframe.operators.graph import connected_components
from epiframe.sources.workspace import materialize

# A document counts as one load unit in a block, plus one for every this many shingles.
_SHINGLES_PER_LOAD_UNIT = 2000
# Connected components converges in fewer iterations when each task processes many edges.
_EDGES_PER_TASK = 1_000_000
# With at most this many blocks outside its largest cluster, a bucket is cheaper to compare directly than to prune.
_MAX_SMALL_BUCKET_BLOCKS = 2
_MEMBER_COLUMNS = ["bucket", "doc_id", "places"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for near-duplicate detection.

    Attributes:
        threshold: Minimum weighted Jaccard similarity for two documents to match.
        shingle_words: Number of words per shingle.
        bands: Number of LSH bands. With the defaults, a pair with similarity 0.8 collides with probability 0.99995.
        band_rows: Number of signature components per band.
        block_size: Number of load units on each side of a tile. Does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    block_size: int = 1000


DEFAULT_SIMILARITY = SimilarityConfig()


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the cluster) and ``is_duplicate`` for each input row.

    Case and punctuation are ignored. A text shorter than one shingle matches only texts with the same words, and a
    text with no words matches only exact duplicates. Null text is treated as empty. A row with a null id gets a null
    ``class_id`` and is never a duplicate. Rows that share an id are treated as one document that can match on any of
    its texts, and each produces an output row. Other columns are ignored, and empty input produces empty output.
    The input is scanned several times.
    """
    clusters = documents.select("doc_id").join(
        _find_duplicates(documents, config), "doc_id", "left"
    )
    is_duplicate = col("class_id").isNotNull().alias("is_duplicate")
    return clusters.select(
        "doc_id", coalesce("class_id", "doc_id").alias("class_id"), is_duplicate
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the rows with the smallest id in each cluster, preserving all columns; see ``cluster_near_duplicates``."""
    return bloom_anti_join(
        documents, materialize(_find_duplicates(documents, config).select("doc_id"))
    )


def _find_duplicates(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for every document whose id is not the smallest in its cluster."""
    texts = select_document_texts(documents)
    collisions = _find_bucket_collisions(
        materialize(_compute_fingerprints(texts, config))
    )
    exact_duplicates = collisions.filter("copy_of IS NOT NULL").select(
        "doc_id", "copy_of"
    )
    band_members = collisions.filter("copy_of IS NULL").select(
        "doc_id", "places", inline("bands")
    )

    def verify_and_merge(
        tile_assignments: DataFrame, known_edges: DataFrame
    ) -> DataFrame:
        return _compute_components(
            _find_verified_edges(tile_assignments, texts, config).union(known_edges)
        )

    components = verify_and_merge(
        _build_leader_tiles(band_members, config), exact_duplicates
    )
    mixed_members = _find_mixed_bucket_members(
        band_members.filter("members > 2"), components
    )

    is_crowded = _block_count("outside_load", config) > _MAX_SMALL_BUCKET_BLOCKS
    if not mixed_members.filter(is_crowded).isEmpty():
        threshold = JaccardThreshold(config.threshold)
        candidates = materialize(
            filter_candidate_members(
                mixed_members.filter(is_crowded), texts, threshold, config.shingle_words
            )
        )
        with_leaders = candidates.withColumnsRenamed(
            {"centre": "leader", "whole_load": "load"}
        )
        components = verify_and_merge(
            _build_leader_tiles(with_leaders, config), components
        )
        mixed_members = _find_mixed_bucket_members(
            mixed_members.filter(~is_crowded)
            .select(_MEMBER_COLUMNS)
            .union(candidates.select(_MEMBER_COLUMNS)),
            components,
        )

    if not mixed_members.isEmpty():
        components = verify_and_merge(
            materialize(_build_mixed_bucket_tiles(mixed_members, config)), components
        )

    cluster_ids = components.groupBy("component").agg(
        F.min("node").alias("class_id"), salt_bitmask("node")
    )
    clusters = join_group_summaries(
        components, cluster_ids, ["component"], spread_by="node"
    )
    return clusters.filter("node != class_id").select(
        col("node").alias("doc_id"), "class_id"
    )


def _compute_fingerprints(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's load units (``places``), shingle bag ``digest`` and LSH ``band_keys``."""
    num_bands = config.bands
    band_rows = config.band_rows

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, config.shingle_words)
        digests = np.add.reduceat(
            mix64(mix64(bags.elements) + bags.weights.view(np.uint64)),
            bags.offsets[:-1],
        )
        band_keys = (
            mix64(compute_signatures(bags, num_bands * band_rows))
            .reshape(-1, band_rows)
            .sum(axis=1)
        )
        return struct_array(
            digest=digests.view(np.int64),
            places=1 + bags.totals // _SHINGLES_PER_LOAD_UNIT,
            band_keys=list_array(
                band_keys.view(np.int64), num_bands * np.arange(len(texts) + 1)
            ),
        )

    fields = {"digest": "long", "places": "long", "band_keys": "array<long>"}
    return with_text_fields(texts, fingerprint_batch, fields).drop("text")


def _find_bucket_collisions(fingerprints: DataFrame) -> DataFrame:
    """Find documents that share a bucket with a document that has a smaller id.

    ``copy_of`` is the earliest preceding document with an identical bag, if any. ``bands`` lists the collisions, each
    with its ``bucket`` and that bucket's ``leader``, number of ``members`` and total ``load``. Identical bags collide
    in an extra bucket keyed by the digest and the first band.
    """
    buckets = posexplode(array_prepend("band_keys", col("digest"))).alias(
        "number", "bucket"
    )
    first_band = when(col("number") == 0, get("band_keys", 0)).otherwise(0)
    entries = (
        fingerprints.select("*", buckets)
        .withColumn("first_band", first_band)
        .drop("band_keys")
    )
    aggregates = (
        F.min("doc_id").alias("leader"),
        count("*").alias("members"),
        F.sum("places").alias("load"),
    )
    join_keys = ["bucket", "first_band"]
    bucket_stats = materialize(
        entries.groupBy(join_keys)
        .agg(*aggregates, salt_bitmask("doc_id"))
        .filter("members > 1")
    )
    members = join_group_summaries(
        bloom_prefilter(entries, bucket_stats.select("bucket")),
        bucket_stats,
        join_keys,
        spread_by="doc_id",
    )

    is_band = col("number") > 0
    copy_of = F.max(when(~is_band, col("leader"))).alias("copy_of")
    bands = collect_set(
        when(is_band, struct("bucket", "leader", "members", "load"))
    ).alias("bands")
    return materialize(
        members.filter("doc_id != leader")
        .groupBy("doc_id", "digest", "places")
        .agg(copy_of, bands)
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    materialized = materialize(edges)
    return connected_components(
        materialized.coalesce(materialized.count() // _EDGES_PER_TASK + 1)
    )


def _block_count(load_col: str, config: SimilarityConfig) -> Column:
    return ceil(col(load_col) / config.block_size)


def _block_id(load_col: str, config: SimilarityConfig) -> Column:
    return pmod(xxhash64("doc_id"), _block_count(load_col, config))


def _build_leader_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign documents to tiles that each compare a bucket leader (the probe) with one block of the other members."""
    pairs = members.groupBy("leader", "doc_id").agg(F.max("load").alias("load"))
    tiled_pairs = pairs.withColumn(
        "tile", xxhash64("leader", _block_id("load", config))
    )
    return tiled_pairs.selectExpr(
        "tile", "stack(2, leader, true, doc_id, false) AS (doc_id, is_probe)"
    )


def _find_mixed_bucket_members(
    bucket_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets that span several clusters, with each member's cluster as ``group``.

    Each row also has its bucket's largest cluster (``largest_group``), total load (``whole_load``) and load outside
    the largest cluster (``outside_load``).
    """
    labelled = bucket_members.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    members = materialize(
        labelled.select(
            *_MEMBER_COLUMNS, coalesce("component", "doc_id").alias("group")
        )
    )
    cluster_loads = members.groupBy("bucket", "group").agg(
        F.sum("places").alias("load"), salt_bitmask("doc_id")
    )
    bucket_stats = cluster_loads.groupBy("bucket").agg(
        F.max(struct("load", "group"))["group"].alias("largest_group"),
        F.sum("load").alias("whole_load"),
        (F.sum("load") - F.max("load")).alias("outside_load"),
        bit_or("salts").alias("salts"),
    )
    return materialize(
        join_group_summaries(
            members,
            bucket_stats.filter("outside_load > 0"),
            ["bucket"],
            spread_by="doc_id",
        )
    )


def _build_mixed_bucket_tiles(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign documents to tiles that compare each probe block with each member block of a mixed bucket.

    The probes are the members outside the bucket's largest cluster.
    """

    def all_block_ids(load_col: str) -> Column:
        return sequence(lit(0).cast("long"), _block_count(load_col, config) - 1)

    def assign_tile(probe_block: Column, block: Column, is_probe: bool) -> Column:
        return struct(
            xxhash64("bucket", probe_block, block).alias("tile"),
            lit(is_probe).alias("is_probe"),
        )

    doc_probe_block = _block_id("outside_load", config)
    doc_block = _block_id("whole_load", config)
    as_member = transform(
        all_block_ids("outside_load"),
        lambda probe_block: assign_tile(probe_block, doc_block, False),
    )
    as_probe = transform(
        all_block_ids("whole_load"),
        lambda block: assign_tile(doc_probe_block, block, True),
    )
    assignments = when(col("group") == col("largest_group"), as_member).otherwise(
        concat(as_member, as_probe)
    )
    return members.select("doc_id", inline(assignments))


def _find_verified_edges(
    tile_assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return id pairs that span the components formed by each tile's verified probe matches.

    Texts are prefiltered to avoid shuffling documents that are not assigned to a tile.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in batched(_iter_tile_edges(batches, config), 10_000):
            yield pa.record_batch(
                list(np.array(edges, np.int64).T), ["doc_id", "other"]
            )

    tile_texts = bloom_prefilter(texts, tile_assignments.select("doc_id"))
    tiles = (
        tile_assignments.groupBy("tile", "doc_id")
        .agg(F.max("is_probe").alias("is_probe"))
        .join(tile_texts, "doc_id")
    )
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_partition, "doc_id long, other long")
    )


def _iter_tile_edges(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    threshold = JaccardThreshold(config.threshold)
    for _, tile_rows in groupby(
        _iter_tile_shingle_sets(batches, config.shingle_words), key=itemgetter(0)
    ):
        _, doc_ids, is_probe, shingle_sets = zip(*tile_rows)
        labels = cluster_similar_sets(shingle_sets, np.flatnonzero(is_probe), threshold)
        yield from (
            (doc_id, doc_ids[label])
            for doc_id, label in zip(doc_ids, labels)
            if doc_id != doc_ids[label]
        )


def _iter_tile_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[int, int, bool, np.ndarray]]:
    for batch in batches:
        for rows in (batch[row_slice] for row_slice in slices(batch["text"])):
            shingle_sets = bags_to_occurrence_sets(
                build_shingle_bags(rows["text"], shingle_words)
            )
            yield from zip(
                *(rows[name].to_pylist() for name in ("tile", "doc_id", "is_probe")),
                shingle_sets,
            )
