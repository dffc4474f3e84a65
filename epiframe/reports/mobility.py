"""Flows from place of residence to vaccination site, and the catchments and clusters derived from them."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from epiframe.functions.ratios import to_decimal, share_of_total
from epiframe.operators.aggregation import count_by, join_counts
from epiframe.operators.graph import connected_components, find_roots
from epiframe.operators.ordering import top_n_per_group
from epiframe.sources.workspace import materialize


def cross_state_flows(doses: DataFrame) -> DataFrame:
    """Count doses by state of residence (including null) and source state, with their share of each state's total."""
    return count_by(doses, ["state", "source_state"]).withColumns(
        {
            "share_of_residents": share_of_total("doses", "state"),
            "share_of_source": share_of_total("doses", "source_state"),
        }
    )


def vaccination_catchments(doses: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Assign every municipality to a catchment centre based on where its residents are vaccinated.

    A municipality's parent is its residents' top external destination by doses, if that destination has a larger
    population. Population strictly increases from child to parent, so the graph is acyclic and each root is a centre.
    """
    populations = municipalities.select(
        "municipality", coalesce("population", lit(0)).alias("population")
    )
    flows = (
        _count_municipality_flows(
            doses.filter(col("municipality") != col("site_municipality"))
        )
        .join(populations, "municipality")
        .join(
            populations.toDF("site_municipality", "site_population"),
            "site_municipality",
        )
    )
    top_destinations = top_n_per_group(
        flows, [desc("doses"), "site_municipality"], 1, within=["municipality"]
    )
    parents = top_destinations.filter(
        col("site_population") > col("population")
    ).select("municipality", col("site_municipality").alias("parent"))
    forest = materialize(
        populations.select("municipality").join(parents, "municipality", "left")
    )
    centres = find_roots(forest).withColumnsRenamed(
        {"node": "municipality", "root": "centre"}
    )
    catchment_size = count("*").over(Window.partitionBy("centre"))
    return forest.join(centres, "municipality").withColumn(
        "catchment_size", catchment_size
    )


def low_coverage_clusters(
    doses: DataFrame,
    municipalities: DataFrame,
    threshold_ratio: Decimal = Decimal("0.8"),
    min_flow_share: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Cluster low-coverage municipalities into connected components of the vaccination flow graph.

    Args:
        doses: The campaign's doses.
        municipalities: All municipalities; unpopulated ones are ignored.
        threshold_ratio: Coverage is low if doses per resident are below this multiple of the overall rate.
        min_flow_share: Two low-coverage municipalities are connected if one administered at least this share of the
            doses received by the other's residents.
    """
    flows = materialize(_count_municipality_flows(doses))
    populated = municipalities.filter(col("population") > 0).select(
        "municipality", "population"
    )
    total_doses, total_pop = (
        F.sum(name).over(Window.partitionBy()) for name in ("doses", "population")
    )
    is_low = (
        to_decimal(col("doses")) * total_pop
        < to_decimal(total_doses) * col("population") * threshold_ratio
    )
    totals = join_counts(populated, count_by(flows, ["municipality"]), ["municipality"])
    low_coverage = materialize(totals.withColumn("is_low", is_low).filter("is_low"))

    edges = (
        flows.join(
            low_coverage.select("municipality", col("doses").alias("resident_doses")),
            "municipality",
        )
        .join(
            low_coverage.select(col("municipality").alias("site_municipality")),
            "site_municipality",
            "left_semi",
        )
        .filter(col("doses") >= to_decimal(col("resident_doses")) * min_flow_share)
        .select("municipality", "site_municipality")
    )
    components = connected_components(edges).withColumnRenamed("node", "municipality")
    cluster_window = Window.partitionBy(coalesce("component", "municipality"))
    return low_coverage.join(components, "municipality", "left").select(
        "municipality",
        "doses",
        F.min("municipality").over(cluster_window).alias("cluster_id"),
        count("*").over(cluster_window).alias("cluster_size"),
        F.sum("population").over(cluster_window).alias("cluster_population"),
    )


def _count_municipality_flows(doses: DataFrame) -> DataFrame:
    return count_by(doses, ["municipality", "site_municipality"])
