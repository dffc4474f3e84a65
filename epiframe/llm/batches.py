"""Apply vectorised functions to text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from epiframe.llm.arrays import lengths_to_offsets

# The byte limit keeps intermediate arrays in the CPU cache. The row limit comes from ``words.distinct_per_segment``.
SLICE_BYTES = 2**20
SLICE_ROWS = 2**16

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

type TextFunction = Callable[[pa.Array], pa.Array]


def sanitize_text(text: Column | str = "text") -> Column:
    """Sanitize text for UDFs by replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and the sanitized ``text``, dropping rows with a null ID."""
    return documents.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).dropna(subset="doc_id")


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless already configured, since an executor holds several copies of each batch."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes``. An oversized text gets its own slice and is never split."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + SLICE_ROWS)
        yield slice(start, end)
        start = end


def apply_text_udf(
    func: TextFunction,
    return_type: str,
    text: Column | str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to each slice as an Arrow UDF. It must return one value of SQL type ``return_type`` per text."""
    limit_arrow_batch_bytes(SparkSession.active())

    @arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slices(texts, max_bytes):
                yield func(texts[row_slice])

    return text_udf(sanitize_text(text))


def with_text_fields(
    documents: DataFrame,
    func: TextFunction,
    fields: dict[str, str],
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a struct-returning function to ``text`` and add its fields as columns, replacing any of the same name."""
    struct = apply_text_udf(
        func, ", ".join(map(" ".join, fields.items())), max_bytes=max_bytes
    )
    return documents.withColumns({name: struct[name] for name in fields})


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of a DataFrame with a ``text`` column. It may return any number of rows."""
    limit_arrow_batch_bytes(df.sparkSession)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"], max_bytes):
                yield func(batch[row_slice])

    return df.withColumn("text", sanitize_text()).mapInArrow(map_batches, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], TextFunction]
) -> TextFunction:
    """Return a function that is built lazily on each Python worker and cached for later tasks of the same job."""
    # A worker caches a broadcast value for as long as its tasks reference that broadcast.
    cache = spark.sparkContext.broadcast([])

    def call_cached(texts: pa.Array) -> pa.Array:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0](texts)

    return call_cached
