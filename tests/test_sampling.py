import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, greatest, lit, nullif

from epiframe import Study
from epiframe.operators import sampling
from epiframe.operators.sampling import stratified_sample
from epiframe.plans.records import stratified_dose_sample
from epiframe.sources.workspace import materialize
from tests.support.comparison import connect_duckdb, rows


@pytest.mark.parametrize("folder", ["large_dir", "dirty_dir", "empty_dir"])
def test_sample_has_exact_size_and_is_representative(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sample_df = stratified_dose_sample(spark, data_dir)
    columns = ", ".join(sample_df.columns[:-1])
    doses = (
        connect_duckdb(data_dir, "campaign_doses")
        .sql(f"SELECT {columns} FROM campaign_doses")
        .fetchall()
    )
    sampled_rows = sample_df.collect()

    stratum_sizes = Counter(row[:2] for row in doses)
    assert Counter(row[:2] for row in sampled_rows) == {
        stratum: math.ceil(n / 100) for stratum, n in stratum_sizes.items()
    }
    assert Counter(row[:-1] for row in sampled_rows) <= Counter(doses)
    assert all(
        row.weight == stratum_sizes[row[:2]] / math.ceil(stratum_sizes[row[:2]] / 100)
        for row in sampled_rows
    )
    for predicate in (
        lambda row: row[5] == "F",
        lambda row: row[2] is not None and row[2] < date(2025, 7, 1),
    ):
        error = sum(row.weight for row in sampled_rows if predicate(row)) - sum(
            map(predicate, doses)
        )
        assert abs(error) * math.sqrt(len(sampled_rows)) <= 2.5 * len(doses)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(2000).withColumn("stratum", nullif(col("id") % 3, lit(0)))
    sampled_rows = rows(stratified_sample(df, ["stratum"]))
    assert rows(stratified_sample(df.repartition(5), ["stratum"])) == sampled_rows
    assert rows(stratified_sample(df, ["stratum"], seed=1)) != sampled_rows


def test_heavily_duplicated_row_is_sampled_proportionally(spark):
    df = spark.range(75_000).select(
        lit("all").alias("stratum"), greatest("id", lit(49_999)).alias("value")
    )
    sample_df = stratified_sample(df, ["stratum"], one_in=2)
    assert tuple(
        sample_df.agg(count("*"), count_if(col("value") == 49_999)).first()
    ) == (37_500, 25_000)


def test_duplicate_and_unique_rows_have_equal_inclusion_probability(spark):
    df = spark.range(4000).select(
        col("id").alias("stratum"), explode(lit(list("aabc"))).alias("value")
    )
    sample_counts = dict(
        stratified_sample(df, ["stratum"]).groupBy("value").count().collect()
    )
    assert sample_counts == pytest.approx({"a": 2000, "b": 1000, "c": 1000}, abs=120)


def test_duplicate_rows_are_not_sampled_in_clusters(spark):
    df = spark.range(200_000).select(
        lit("all").alias("stratum"), (col("id") % 5000).alias("value")
    )
    sample_df = stratified_sample(df, ["stratum"])
    assert sample_df.count() == 2000 and sample_df.distinct().count() > 1500


def test_only_counts_and_sampled_blocks_are_shuffled(
    spark, large_dir, monkeypatch, capsys
):
    materialized_dfs = []
    monkeypatch.setattr(
        sampling,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    sample_df = stratified_dose_sample(spark, large_dir)
    _, candidates_df = materialized_dfs
    candidates_df.explain()
    plan = capsys.readouterr().out

    assert plan.count(" Exchange ") == 1 and plan.index(" Exchange ") < plan.index(
        "BroadcastHashJoin"
    )
    assert (
        candidates_df.agg(F.sum("copies")).first()[0]
        < 0.02 * Study(spark, large_dir).doses().count()
    )
    assert not any("doses.parquet" in file for file in sample_df.inputFiles())
