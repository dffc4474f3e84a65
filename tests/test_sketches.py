"""Tests that approximate reports match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from epiframe.jobs.summaries import approx_people_vaccinated
from epiframe.plans.quality import approx_delay_percentiles, approx_frequent_lots
from epiframe.reports.sketches import estimate_people, frequent_lots
from tests.support.comparison import connect_duckdb, rows
from tests.support.tables import dose


@pytest.fixture(params=["large_dir", "dirty_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_people_estimates_are_within_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir, "campaign_doses").sql("""
        SELECT ['state_period', 'state', 'period', 'country'][grouping(state, period) + 1], state, period,
               count(*), count(DISTINCT co_paciente)
        FROM campaign_doses WHERE state IS NOT NULL AND period IS NOT NULL AND co_paciente IS NOT NULL
        GROUP BY CUBE (state, period) HAVING count(*) > 0""")
    estimates = {
        row[:4]: row.people
        for row in approx_people_vaccinated(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:4]: row[4] for row in exact.fetchall()}, rel=0.04
    )


def test_stored_sketches_merge_across_subset_of_states(spark, data, output):
    visits = [(1, "AC"), (1, "AM"), (2, "AM"), (3, "SP")]
    approx_people_vaccinated(
        spark,
        data(doses=[dose(co_paciente=p, sg_uf_paciente=s) for p, s in visits]),
        output,
    )
    north_sketches_df = spark.read.parquet(f"{output}/people_sketches").filter(
        col("state").isin("AC", "AM")
    )
    assert rows(
        estimate_people(north_sketches_df).filter("level = 'country'"),
        "doses",
        "people",
    ) == [(3, 2)]


def test_delay_percentiles_are_within_rank_error_bound(spark, data_dir):
    exact = connect_duckdb(data_dir, "campaign_doses").sql("""
        SELECT source_state, list_sort(list((epoch_us(dt_entrada_rnds) - epoch_us(dose_date)) // 1000000))
        FROM campaign_doses WHERE dt_entrada_rnds >= dose_date GROUP BY ALL""")
    delays_by_state = dict(exact.fetchall())
    result = approx_delay_percentiles(spark, data_dir).collect()
    assert {row.source_state: row.doses for row in result} == {
        state: len(delays) for state, delays in delays_by_state.items()
    }
    for row in result:
        delays = delays_by_state[row.source_state]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in delays
            assert bisect_left(delays, estimate) <= (quantile + 0.001) * len(delays)
            assert bisect_right(delays, estimate) >= (quantile - 0.001) * len(delays)


def test_frequent_lots_are_found_with_bounded_overcount(spark, data_dir):
    exact = connect_duckdb(data_dir, "campaign_doses").sql(
        "SELECT upper(trim(co_lote_vacina, ' ')) AS lot, count(*) FROM campaign_doses WHERE lot <> '' GROUP BY ALL"
    )
    counts = dict(exact.fetchall())
    total = sum(counts.values())
    result = approx_frequent_lots(spark, data_dir).collect()
    assert {row.lot for row in result} >= {
        lot for lot, count in counts.items() if count >= 0.005 * total
    }
    assert all(
        row.total_doses == total and 0 <= row.doses - counts[row.lot] <= 0.001 * total
        for row in result
    )


def test_lot_exactly_at_threshold_is_found_among_many_rare_lots(spark):
    row_id = col("id")
    lot = (
        when(row_id % 200 == 0, "on")
        .when(row_id % 256 == 1, "below")
        .otherwise(row_id.cast("string"))
    )
    assert rows(
        frequent_lots(spark.range(400_000, numPartitions=5).select(lot.alias("lot"))),
        "lot",
    ) == [("ON",)]
