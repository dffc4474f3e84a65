"""Remove lines that are near-duplicates of an earlier line in the corpus, using an exact set-similarity join.

1. A first scan counts words in a fixed-size sketch to order them by frequency. The order affects only performance.
2. A second scan adds each line to the posting lists of its rarest words. Tasks apply the length, positional and sketch
   filters within each list; see ``prefix_join``.
3. Any earlier match makes a line a duplicate, so only its best candidate is verified at first. This resolves a cluster
   of near-duplicates of any size with one comparison per line.
4. Unresolved lines are verified against all their candidates, so there are no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
)

from epiframe.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    concat_ranges,
    run_start_mask,
)
from epiframe.llm.batches import (
    limit_arrow_batch_bytes,
    sanitize_text,
    select_document_texts,
    map_slices,
    slices,
    apply_text_udf,
)
from epiframe.llm.jaccard import JaccardThreshold
from epiframe.llm.joins import bloom_prefilter, release_shuffle_files
from epiframe.llm.prefix_join import (
    CANDIDATE_POSTING_SCHEMA,
    POSTING,
    PrefixJoin,
    frequency_levels,
)
from epiframe.llm.words import Words, distinct_per_segment
from epiframe.sources.workspace import materialize

# A line id packs the checksum of the document text into the high 32 bits and the zero-based line number into the low 32.
_LINE_KEY = ["doc_id", "line"]
_EARLIER_KEY = ["earlier_doc_id", "earlier_line"]

_COUNT_SKETCH_CELLS = 2**22
_CELLS_PER_ROW = 2**12
_WORDS_PER_BUCKET = 400_000
_POSTING_SLICE_BYTES = 2**23


def deduplicate_lines(
    documents: DataFrame, threshold: float = 0.8, list_size: int = 50_000
) -> DataFrame:
    """Remove near-duplicate lines from ``text``, and add the original ``lines`` count and the ``removed_lines`` count.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. A line is removed if the Jaccard
    similarity between its word set and that of any earlier line, including a removed one, meets the threshold.

    Lines without words are always kept. Null texts stay null and have zero lines, and rows with a null id are not
    compared. Duplicate rows get the same result and are not deduplicated against each other; different texts with the
    same id are ordered by checksum. Other columns pass through unless overwritten. Empty input returns no rows.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns. Scanned several times, so it should be materialized.
        threshold: Minimum Jaccard similarity for a match.
        list_size: Target shard size when splitting a frequent word's posting list. Does not affect the result.
    """
    rewritten = _rewrite_documents(
        documents.drop("lines", "removed_lines"), threshold, list_size
    )
    return rewritten.select("row.*", "lines", "removed_lines")


def drop_repeated_lines(
    documents: DataFrame, threshold: float = 0.8, list_size: int = 50_000
) -> DataFrame:
    """Like ``deduplicate_lines``, but add no columns and drop rows whose text becomes blank."""
    rewritten = _rewrite_documents(documents, threshold, list_size)
    return rewritten.filter(
        (col("removed_lines") == 0) | col("row.text").rlike(r"\S")
    ).select("row.*")


def _rewrite_documents(
    documents: DataFrame, threshold: float, list_size: int
) -> DataFrame:
    """Return each ``row`` as a struct with deduplicated text, plus its ``lines`` and ``removed_lines`` counts."""
    duplicates = (
        _find_duplicate_lines(
            select_document_texts(documents),
            PrefixJoin(JaccardThreshold(threshold), list_size),
        )
        .groupBy("doc_id", shiftright("line", 32).alias("checksum"))
        .agg(
            collect_set(col("line").bitwiseAND(2**32 - 1).cast("int")).alias("removed")
        )
    )
    release_shuffle_files(documents.sparkSession)

    keyed_docs = documents.select(
        struct("*").alias("row"), "doc_id", _checksum().alias("checksum")
    )
    joined = keyed_docs.join(duplicates, ["doc_id", "checksum"], "left").withColumn(
        "lines", split("row.text", "\n")
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    return joined.select(
        col("row").withField("text", coalesce(text, "row.text")).alias("row"),
        coalesce(array_size("lines"), lit(0)).alias("lines"),
        coalesce(array_size("removed"), lit(0)).alias("removed_lines"),
    )


def _find_duplicate_lines(texts: DataFrame, join: PrefixJoin) -> DataFrame:
    """Return the ``doc_id`` and ``line`` of every line with an earlier match. A line may appear more than once."""
    candidates = materialize(_search_posting_buckets(texts, join))
    exact_duplicates = candidates.filter("is_copy").select(*_LINE_KEY)
    postings = candidates.filter("NOT is_copy")

    relative_distance = col("distance") / (col("size") + col("earlier_size"))
    best_candidates = (
        postings.dropna(subset="distance")
        .groupBy(*_LINE_KEY, "size")
        .agg(
            F.min(struct(relative_distance, *_EARLIER_KEY, "earlier_size")).alias(
                "best"
            )
        )
        .select(
            *_LINE_KEY,
            "size",
            *(f"best.{name}" for name in (*_EARLIER_KEY, "earlier_size")),
        )
    )
    initial_matches = _verify_candidates(best_candidates, texts, join.threshold)

    unresolved = postings.filter("distance IS NOT NULL OR parts > 1").join(
        initial_matches, _LINE_KEY, "left_anti"
    )
    remaining_matches = _verify_candidates(
        _generate_candidate_pairs(unresolved, postings, join.threshold),
        texts,
        join.threshold,
    )
    return exact_duplicates.union(initial_matches).union(remaining_matches)


def _checksum() -> Column:
    return shiftright(crc32(sanitize_text()), 1)


def _compute_frequency_levels(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Hash words into sketch cells and return each cell's frequency level and the total word count."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNT_SKETCH_CELLS, np.uint32)
        for batch in batches:
            for rows in slices(batch["text"]):
                np.add.at(
                    counts,
                    Words(batch["text"][rows]).hashes.view(np.int64)
                    & (_COUNT_SKETCH_CELLS - 1),
                    np.uint32(1),
                )
        cells = np.flatnonzero(counts)
        pairs = np.column_stack([cells % _CELLS_PER_ROW, counts[cells]]).astype(
            np.uint32
        )
        starts = np.flatnonzero(run_start_mask(cells // _CELLS_PER_ROW))
        packed = binary_array(pairs.ravel(), 2 * np.append(starts, len(cells)))
        yield pa.record_batch(
            {"row": cells[starts] // _CELLS_PER_ROW, "counts": packed}
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_CELLS_PER_ROW)
        for batch in batches:
            cells, counts = (
                get_bytes_and_offsets(batch["counts"])[0]
                .view(np.uint32)
                .reshape(-1, 2)
                .T
            )
            totals += np.bincount(cells, counts, _CELLS_PER_ROW)
        levels = frequency_levels(totals).tobytes()
        yield pa.record_batch(
            {"row": batch["row"][:1], "levels": [levels], "words": [int(totals.sum())]}
        )

    limit_arrow_batch_bytes(texts.sparkSession)
    partial_counts = texts.select("text").mapInArrow(
        count_words, "row long, counts binary"
    )
    rows = (
        partial_counts.groupBy("row")
        .applyInArrow(merge_counts, "row long, levels binary, words long")
        .toArrow()
    )
    levels = np.zeros((_COUNT_SKETCH_CELLS // _CELLS_PER_ROW, _CELLS_PER_ROW), np.uint8)
    levels[rows["row"].to_numpy()] = get_bytes_and_offsets(
        rows["levels"].combine_chunks()
    )[0].reshape(-1, _CELLS_PER_ROW)
    return levels.ravel(), int(rows["words"].to_numpy().sum())


def _search_posting_buckets(texts: DataFrame, join: PrefixJoin) -> DataFrame:
    """Bucket postings by list id and search each bucket for candidates. The bucket count scales with the corpus."""
    levels, num_words = _compute_frequency_levels(texts)
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * (
        num_words // (num_partitions * _WORDS_PER_BUCKET) + 1
    )

    def build_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_lines = pc.split_pattern(batch["text"], "\n")
        lines = doc_lines.flatten()
        line_counts = doc_lines.value_lengths().to_numpy()
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), line_counts)
        line_ids = concat_ranges(batch["checksum"].to_numpy() << 32, line_counts)
        postings = np.concatenate(
            [
                join.postings(lines[rows], doc_ids[rows], line_ids[rows], levels)
                for rows in slices(lines)
            ]
        )
        return _serialize_postings(
            postings, (join.list_ids(postings) % num_buckets).astype(np.int32)
        )

    with_checksum = texts.withColumn("checksum", _checksum())
    packed = map_slices(
        with_checksum, build_postings, "bucket int, data binary", _POSTING_SLICE_BYTES
    ).repartitionById(num_partitions, "bucket")
    return packed.groupBy("bucket").applyInArrow(
        lambda table: join.contested(_deserialize_postings(table)),
        CANDIDATE_POSTING_SCHEMA,
    )


def _serialize_postings(postings: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize postings to one row per bucket, transposing the bytes (byte shuffle) to improve compression."""
    order = np.argsort(buckets)
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    posting_bytes = (
        postings.view(np.uint8).reshape(-1, POSTING.itemsize).take(order, axis=0)
    )
    data = [chunk.T.tobytes() for chunk in np.split(posting_bytes, starts)[1:]]
    return pa.record_batch(
        {"bucket": buckets[order[starts]], "data": pa.array(data, pa.binary())}
    )


def _deserialize_postings(table: pa.Table) -> np.ndarray:
    chunks = [
        np.frombuffer(data, np.uint8).reshape(POSTING.itemsize, -1).T
        for data in table["data"].to_pylist()
    ]
    return np.ascontiguousarray(np.concatenate(chunks)).view(POSTING).ravel()


def _generate_candidate_pairs(
    probes: DataFrame, postings: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Pair each probe line with every earlier line that passes the filters, across all shards of its posting lists."""
    posting_cols = [*_LINE_KEY, "size", "position", "low_sketch", "high_sketch"]
    later = probes.select(
        *posting_cols,
        "token",
        explode(sequence(lit(0), col("parts") - 1)).alias("part"),
    )
    earlier = postings.select(
        "token", "part", *(col(name).alias(f"earlier_{name}") for name in posting_cols)
    )
    total_size = col("size") + col("earlier_size")
    distance = expr(
        "bit_count(low_sketch ^ earlier_low_sketch) + bit_count(high_sketch ^ earlier_high_sketch)"
    )
    max_overlap = least(
        expr("size - position"),
        expr("earlier_size - earlier_position"),
        shiftright(total_size - distance, 1),
    )
    is_earlier = expr(
        "earlier_doc_id < doc_id OR earlier_doc_id = doc_id AND earlier_line < line"
    )
    pairs = later.join(earlier, ["token", "part"]).filter(
        is_earlier & threshold.is_met(max_overlap, total_size)
    )
    return pairs.select(*_LINE_KEY, "size", *_EARLIER_KEY, "earlier_size").distinct()


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the keys of lines that match at least one candidate. Only the text of candidate lines is shuffled."""
    pairs = materialize(candidates)
    if pairs.isEmpty():
        return pairs.select(*_LINE_KEY)
    line_keys = pairs.select(*_LINE_KEY).union(pairs.select(*_EARLIER_KEY))
    exploded_lines = (
        bloom_prefilter(texts, line_keys.select("doc_id"))
        .withColumn("checksum", _checksum())
        .select(
            "doc_id",
            "checksum",
            posexplode(split("text", "\n")).alias("number", "text"),
        )
        .select(
            "doc_id", (shiftleft("checksum", 32) + col("number")).alias("line"), "text"
        )
    )
    lines = materialize(
        bloom_prefilter(exploded_lines, line_keys).dropDuplicates(_LINE_KEY)
    )
    text_pairs = pairs.join(lines, _LINE_KEY).join(
        lines.toDF(*_EARLIER_KEY, "earlier_text"), _EARLIER_KEY
    )
    total_size = col("size") + col("earlier_size")
    overlap = total_size - apply_text_udf(
        _distinct_word_counts, "long", concat_ws(" ", "text", "earlier_text")
    )
    return materialize(
        text_pairs.filter(threshold.is_met(overlap, total_size))
        .select(*_LINE_KEY)
        .distinct()
    )


def _distinct_word_counts(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    return pa.array(np.diff(distinct_per_segment(words.hashes, words.offsets)[2]))
