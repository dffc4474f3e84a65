"""Join helpers that filter a corpus by key without shuffling all of its text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

# Maximum Bloom filter size in 64-bit words. Keeps the broadcast table under 40 MB regardless of the number of keys.
_BLOOM_FILTER_WORDS = 2**19


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, plus some false positives. All ``keys_df`` columns form the key.

    Use this to shrink a table before a join. Many millions of keys saturate the filter, raising the false positive rate.
    """
    return _flag_bloom_matches(df, keys_df).filter("likely").select("row.*")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``. Only Bloom filter hits are shuffled for the exact anti join.

    Both inputs are scanned more than once, so they should be materialized.
    """
    flagged = _flag_bloom_matches(df, keys_df)
    false_positives = (
        flagged.filter("likely")
        .select("row.*")
        .join(keys_df, keys_df.columns, "left_anti")
    )
    return flagged.filter(~col("likely")).select("row.*").unionByName(false_positives)


def salt_bitmask(spread_by: str) -> Column:
    """Aggregate the salt values used by a group into a ``salts`` bitmask; see ``join_group_summaries``."""
    return bit_or(
        call_function("shiftleft", lit(1).cast("long"), _salt(spread_by))
    ).alias("salts")


def join_group_summaries(
    df: DataFrame, summaries: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Join each row to its group summary with salting to avoid skew. ``summaries`` must include ``salt_bitmask``.

    Each group is split across up to 64 salt values, and its summary is replicated only for those in use.
    """
    salts = F.filter(
        sequence(lit(0), lit(63)), lambda salt: bit_get("salts", salt) == 1
    )
    salted_summaries = summaries.withColumn("salt", explode(salts)).drop("salts")
    return (
        df.withColumn("salt", _salt(spread_by))
        .join(salted_summaries, [*join_keys, "salt"])
        .drop("salt")
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the ``doc_id``, ``label`` and ``text`` of up to ``max_rows`` labelled documents, sampled by id hash.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns. For duplicate ids, the text that sorts last is used.
        labels: DataFrame with two columns, ``doc_id`` and a label. Labels other than 0 and 1 are ignored, and a
            document with both is labelled 1.
        max_rows: Maximum sample size, which also bounds the size of the broadcast.
    """
    parsed_labels = labels.toDF("doc_id", "label").withColumn(
        "label", col("label").try_cast("int")
    )
    sampled_labels = (
        parsed_labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    examples = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark deletes unused shuffle files now, rather than at its next periodic cleanup."""
    spark._jvm.System.gc()


def _salt(spread_by: str) -> Column:
    return F.hash(spread_by).bitwiseAND(63)


def _flag_bloom_matches(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Flag Bloom filter hits as ``likely``, nesting the input columns in a ``row`` struct to avoid name collisions."""
    word_index, mask = _bloom_word_and_mask(
        [col(name).cast(dtype) for name, dtype in keys_df.dtypes]
    )
    bloom_filter = keys_df.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("set_bits")
    )
    probes = df.select(
        struct("*").alias("row"), word_index.alias("word"), mask.alias("bits")
    )
    might_contain = col("set_bits").bitwiseAND(col("bits")).eqNullSafe(col("bits"))
    return probes.join(broadcast(bloom_filter), "word", "left").select(
        "row", might_contain.alias("likely")
    )


def _bloom_word_and_mask(key_cols: Sequence[Column]) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and its two-bit mask within that word."""
    key_hash = xxhash64(*key_cols)
    one = lit(1).cast("long")
    first_bit, second_bit = (
        call_function(
            "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (48, 56)
    )
    return pmod(key_hash, lit(_BLOOM_FILTER_WORDS)), first_bit.bitwiseOR(second_bit)
