"""Test the aggregation, join, union and ordering operators."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import asc_nulls_last, col, desc, greatest, lit, md5, nullif

from epiframe.operators.aggregation import count_by, count_tables_by
from epiframe.operators.ordering import (
    quantile_bucket,
    top_n_per_group,
    with_global_row_number,
    with_running_total,
)
from epiframe.operators.panel import join_outcomes
from epiframe.operators.skew import salted_lookup_join
from epiframe.operators.unions import union_by_name, union_strict, union_widening
from tests.support.comparison import rows


def test_count_by_matches_on_raw_and_preaggregated_input(table):
    df = table(
        "sex string, state string", ("F", "AC"), ("F", "SP"), ("F", "SP"), (None, "AC")
    )
    preaggregated_df = count_by(df, ["sex", "state"])
    assert (
        rows(count_by(df, ["sex"]))
        == rows(count_by(preaggregated_df, ["sex"]))
        == [("F", 3), (None, 1)]
    )


def test_count_tables_by_preserves_all_keys(table):
    sources = {
        "a": table("key string", ("x",), (None,)),
        "b": table("key string, b int", ("y", 5), (None, 2)),
    }
    counts = count_tables_by(sources, ["key"], including=table("key string", ("z",)))
    assert rows(counts) == [("x", 1, 0), ("y", 0, 5), ("z", 0, 0), (None, 1, 2)]


def test_join_outcomes_is_null_safe_and_fills_only_counts(table):
    doses = table("month int, doses int", (5, 10), (6, 20), (None, 30))
    admissions = table("month int, admissions int", (6, 2), (7, 3), (None, 4))
    panel = join_outcomes(doses, admissions, keys=["month"])
    assert panel.columns == ["month", "doses", "admissions"]
    assert rows(panel) == [(5, 10, 0), (6, 20, 2), (None, 30, 4)]


def test_join_outcomes_adds_source_suffix_to_conflicting_columns(table):
    counts = table("month int, n int", (5, 1))
    assert join_outcomes(counts, counts, counts, keys=["month"]).columns == [
        "month",
        "n",
        "n_sih",
        "n_sim",
    ]


def test_union_strict_allows_reordered_columns_but_rejects_type_mismatch(table):
    df = table("a int, b string", (1, "x"))
    assert rows(union_strict([df, table("b string, a int", ("x", 1))])) == [
        (1, "x"),
        (1, "x"),
    ]
    with pytest.raises(ValueError, match="Cannot stack"):
        union_strict([df, table("a bigint, b string", (1, "x"))])


def test_union_by_name_fills_missing_columns_with_null(table):
    assert rows(
        union_by_name([table("a int, b int", (1, 2)), table("a int", (3,))])
    ) == [(1, 2), (3, None)]


def test_union_widening_casts_numbers_to_string_only_when_required(table):
    result = union_widening(
        [
            table("code int, n smallint", (1, 1)),
            table("code string, n bigint", ("x", 2**40)),
        ]
    )
    assert rows(result) == [("1", 1), ("x", 2**40)]


def test_top_n_overall_and_per_group(table):
    scores = table("team string, score int", ("a", 3), ("a", 1), ("a", 2), ("b", 9))
    assert rows(top_n_per_group(scores, [desc("score")], 2)) == [
        ("a", 3, 2),
        ("b", 9, 1),
    ]
    assert rows(top_n_per_group(scores, ["score"], 1, within=["team"])) == [
        ("a", 1, 1),
        ("b", 9, 1),
    ]


def test_quantile_bucket_distributes_remainder_evenly(spark):
    bucketed_df = spark.range(7).withColumn("group", quantile_bucket(5, ["id"]))
    assert [bucket for _, bucket in rows(bucketed_df)] == [0, 0, 1, 2, 2, 3, 4]


def test_row_numbers_across_partitions_match_global_sort(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    key_with_duplicates_and_nulls = nullif(col("id") % 400, lit(7))
    names = spark.range(500).select(
        md5(key_with_duplicates_and_nulls.cast("string")).alias("name")
    )
    numbered = rows(with_global_row_number(names, [asc_nulls_last("name")]))
    assert [pos for _, pos in numbered] == list(range(1, 501))


def test_running_totals_span_blocks_and_preserve_null_groups(table):
    amounts = [5, 1, 4, 2, 3]
    records = [
        (group, index // 2, index, amount)
        for group in ("a", None)
        for index, amount in enumerate(amounts)
    ]
    df = table("g string, block int, place int, n int", *records)
    totals = with_running_total(df, col("n"), "block", ["place"], ["g"])
    assert [row[-2:] for row in rows(totals)] == [
        (running_total, 15) for running_total in accumulate(amounts)
    ] * 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, table, how):
    skewed_df = spark.range(3000).select(
        nullif(greatest("id", lit(2996)), lit(2999)).alias("key"), "id"
    )
    lookup = table(
        "key bigint, name string",
        (2996, "dominant"),
        (2997, "rare"),
        (7, "unused"),
        (None, "null"),
    )
    assert rows(salted_lookup_join(skewed_df, lookup, "key", "id", how)) == rows(
        skewed_df.join(lookup, "key", how)
    )
