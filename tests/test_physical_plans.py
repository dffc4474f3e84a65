"""Test Spark's physical plans for the properties needed to scale on a large cluster."""

import re

import pytest

from epiframe import Selection, Study
from epiframe.operators.preparation import with_region
from epiframe.plans import discover_plans
from epiframe.sources.schemas import DOSES
from tests.support.tables import dose, write_partitioned_table

# These plans trigger Spark actions during construction, and each iteration is planned separately.
ITERATIVE_PLANS = {
    "admission_rate_model",
    "campaign_profile_clusters",
    "dose_replacement_chains",
    "hospital_death_risk",
    "low_coverage_clusters",
    "vaccination_catchments",
}


@pytest.fixture
def explain(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def shuffled_bytes(plan) -> int:
    """Return the total uncompressed bytes shuffled by the Exchange nodes of an executed plan."""
    node_bytes = (
        plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    )
    return node_bytes + sum(
        shuffled_bytes(plan.children().apply(index))
        for index in range(plan.children().size())
    )


@pytest.mark.parametrize("name", sorted(set(discover_plans()) - ITERATIVE_PLANS))
def test_plans_avoid_cartesian_joins_and_python_udfs(spark, dirty_dir, explain, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Pandas",
        explain(discover_plans()[name](spark, dirty_dir)),
    )


def test_dose_count_prunes_columns_and_pushes_down_date_filter(
    spark, dirty_dir, explain
):
    plan = explain(discover_plans()["doses_by_state"](spark, dirty_dir))
    assert (
        "ReadSchema: struct<dt_vacina:string,ds_vacina:string,sg_uf_paciente:string>"
        in plan
    )
    assert (
        "GreaterThanOrEqual(dt_vacina,2025-05-01), LessThanOrEqual(dt_vacina,2026-05-31)"
        in plan
    )


def test_preparation_has_no_shuffle_and_panel_shuffles_once(spark, dirty_dir, explain):
    study = Study(spark, dirty_dir)
    assert " Exchange " not in explain(study.prepared_doses())
    panel_plan = explain(study.panel())
    assert panel_plan.count(" Exchange ") == 1
    assert "StringStartsWith(sp_cidpri,J10)" in panel_plan


def test_lookup_is_broadcast_only_when_small(spark, dirty_dir, explain, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    study = Study(spark, dirty_dir)
    assert "BroadcastHashJoin" in explain(with_region(study.doses(), study.states()))
    large_lookup = spark.range(10**8).selectExpr(
        "string(id) AS state", "'Norte' AS region"
    )
    assert "Broadcast" not in explain(with_region(study.doses(), large_lookup))


@pytest.mark.parametrize(("day", "copies"), [("2025-05-15", 1), ("2025-01-15", 0)])
def test_revisions_shuffle_vaccine_name_once_and_only_within_period(
    spark, data, settings, day, copies
):
    settings({"spark.sql.adaptive.enabled": "false"})
    # Use a synthetic vaccine name long enough to dominate the row size.
    name, n_records = "Influenza".ljust(2000, "x"), 50
    doses = [
        dose(co_documento=i, dt_vacina=day, ds_vacina=name) for i in range(n_records)
    ]
    revisions = discover_plans()["dose_count_revisions"](spark, data(doses=doses))
    revisions.collect()
    assert (
        shuffled_bytes(revisions._jdf.queryExecution().executedPlan())
        // (n_records * len(name))
        == copies
    )


def test_selection_lists_only_matching_partitions(spark, tmp_path):
    write_partitioned_table(tmp_path, DOSES, [dose(), dose(uf="SP"), dose(ano="2026")])
    (file,) = (
        Study(spark, str(tmp_path), selection=Selection([2025], ["SP"]))
        .doses()
        .inputFiles()
    )
    assert "ano=2025/mes=05/uf=SP" in file


@pytest.mark.parametrize(
    ("name", "operator"),
    [
        ("preview_doses", "TakeOrderedAndProject"),
        ("lowest_municipalities", "TakeOrderedAndProject"),
        ("top_priority_groups", "10, Partial"),
    ],
)
def test_top_n_limit_is_applied_before_shuffle(
    spark, dirty_dir, explain, name, operator
):
    assert operator in explain(discover_plans()[name](spark, dirty_dir))
