"""Test that iterative graph algorithms do not collect their DataFrames to the driver."""

from shelfwise.operators.components import connected_components
from tests.support.stages import recorded_stages


def test_large_graph_vertices_are_not_collected_to_driver(spark):
    edges_df = spark.range(0, 200_000, 2).selectExpr("id", "id + 1 AS other_id")
    with recorded_stages(spark) as stages:
        components_df = connected_components(edges_df)
    assert components_df.filter("component = id - id % 2").count() == 200_000
    assert 0 < sum(stage.resultSize() for stage in stages) < 1_000_000
