"""URL allow and block rules on host and path, applied as a sort-merge range join.

Host labels are reversed, so ``www.example.com`` and ``/en/`` give the sort key ``com.example.www?/en/``. Each rule
then covers one interval of the sorted keys, those prefixed by its own key, and any two intervals are either nested
or disjoint. A page gets one key for each parent domain within the depth range of the rule hosts. Rules and pages are
sorted together, and a single sweep with a stack of open intervals finds the longest prefix match for every key.

Neither side is broadcast, so the blocklist can be as large as the pages table. Page keys are salted with a hash of
the page id, so even a single hot host or URL can be split across tasks.
"""

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    translate,
    xxhash64,
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SAMPLED_KEYS_PER_RANGE = 30


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    runs from the host to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule matches its host and all subdomains when its path is a prefix of the page's. The longest rule wins; ties go
    to the longer host, then to ``block``. Duplicate pages and null ids are preserved, extra columns are ignored, and
    empty input gives empty output.

    Args:
        pages: ``page_id`` and ``url``.
        rules: ``host``, ``path`` and ``verdict``. A null path counts as empty. Rules missing a host or verdict are ignored.
        default: The verdict for pages that match no rule. Their ``rule`` is null.
    """
    intervals = _build_rule_intervals(rules)
    min_depth, max_depth = intervals.agg(F.min("depth"), F.max("depth")).first()
    depths = range(min_depth or 1, (max_depth or 1) + 1)
    page_keys = _build_page_keys(pages, depths)
    matches = _partition_by_key_range(intervals, page_keys).mapInArrow(
        _sweep_rule_intervals, _sweep_output_schema(page_keys)
    )

    precedence = struct(
        length("rule"), "depth", col("verdict") == "block", "rule", "verdict"
    )
    best_matches = matches.groupBy("page_id", "host", "path").agg(
        F.max(precedence).alias("best"),
        count_if(col("depth") == depths[0]).alias("copies"),
    )
    return best_matches.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "page_id",
        "host",
        "path",
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _reversed_labels(host: Column) -> Column:
    return reverse(split(host, r"\."))


def _url_sort_key(labels: Column, path: Column) -> Column:
    return concat(array_join(labels, "."), lit("?"), path)


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    labels = _reversed_labels(host)
    return rules.filter(
        (host != "") & col("verdict").isNotNull() & ~concat(host, path).rlike("[?#]")
    ).select(
        _url_sort_key(labels, path).alias("key"),
        size(labels).alias("depth"),
        concat(host, path).alias("rule"),
        "verdict",
    )


def _build_page_keys(pages: DataFrame, depths: range) -> DataFrame:
    """Explode each page into one keyed row per depth that its host reaches, always including the first depth."""
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", _lower_ascii(host).alias("host"), path.alias("path")
    )
    labels = _reversed_labels(col("host"))
    max_depth = greatest(lit(depths[0]), least(size(labels), lit(depths[-1])))
    key = concat(
        _url_sort_key(F.slice(labels, 1, col("depth")), col("path")),
        lit("#"),
        F.hex(F.hash("page_id")),
    )
    return parsed.withColumn(
        "depth", explode(sequence(lit(depths[0]), max_depth))
    ).withColumn("key", key)


def _partition_by_key_range(intervals: DataFrame, page_keys: DataFrame) -> DataFrame:
    """Partition rules and page keys into sorted ranges of similar size, copying each rule to every range it overlaps."""
    combined = intervals.unionByName(page_keys, allowMissingColumns=True)
    num_partitions = int(combined.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = (
        combined.select("key")
        .orderBy(xxhash64("key"))
        .limit(4 * num_partitions * _SAMPLED_KEYS_PER_RANGE)
    )
    boundaries = sorted(sample.toArrow()["key"].to_pylist())[
        _SAMPLED_KEYS_PER_RANGE::_SAMPLED_KEYS_PER_RANGE
    ]

    def find_overlapping_ranges(key: str, is_rule: bool) -> list[int]:
        first = last = bisect_right(boundaries, key)
        while is_rule and last < len(boundaries) and boundaries[last].startswith(key):
            last += 1
        return list(range(first, last + 1))

    @arrow_udf("array<int>")
    def assign_key_ranges(keys: pa.Array, rule_mask: pa.Array) -> pa.Array:
        return pa.array(
            map(find_overlapping_ranges, keys.to_pylist(), rule_mask.to_pylist()),
            pa.list_(pa.int32()),
        )

    with_ranges = combined.withColumn(
        "key_range", explode(assign_key_ranges("key", col("rule").isNotNull()))
    )
    return with_ranges.repartition("key_range").sortWithinPartitions(
        "key_range", "key", col("verdict") == "block", "verdict"
    )


def _sweep_output_schema(page_keys: DataFrame) -> str:
    return f"page_id {dict(page_keys.dtypes)['page_id']}, host string, path string, depth int, rule string, verdict string"


def _sweep_rule_intervals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match each page key to the rule with the longest matching prefix, in one pass over the sorted batches."""
    rule_stack = [("", None, None)]
    for batch in batches:
        rules, verdicts = [], []
        for key, rule, verdict in zip(
            *(batch[name].to_pylist() for name in ("key", "rule", "verdict"))
        ):
            while not key.startswith(rule_stack[-1][0]):
                rule_stack.pop()
            if rule is None:
                rules.append(rule_stack[-1][1])
                verdicts.append(rule_stack[-1][2])
            elif key == rule_stack[-1][0]:
                rule_stack[-1] = key, rule, verdict
            else:
                rule_stack.append((key, rule, verdict))
        pages = batch.filter(batch["rule"].is_null()).select(
            ["page_id", "host", "path", "depth"]
        )
        dtype = batch["rule"].type
        yield pages.append_column("rule", pa.array(rules, dtype)).append_column(
            "verdict", pa.array(verdicts, dtype)
        )
