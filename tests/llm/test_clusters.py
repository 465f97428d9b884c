from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from starmart.llm import clusters
from starmart.operators.components import connected_components
from tests.support.spark import collect_sorted


def test_small_graph_is_repartitioned_and_local_components_are_merged(
    spark, monkeypatch
):
    partition_counts = []

    def connected_components_spy(star_edges):
        partition_counts.append(
            star_edges.select(spark_partition_id()).distinct().count()
        )
        return connected_components(star_edges)

    monkeypatch.setattr(clusters, "connected_components", connected_components_spy)
    chain_edges = (
        spark.range(0, 4000, numPartitions=1)
        .filter("id % 20 > 0")
        .selectExpr("id - 1 AS low", "id AS high")
    )
    assert collect_sorted(clusters.find_components(chain_edges)) == [
        (node, node - node % 20) for node in range(4000) if node % 20
    ]
    assert partition_counts == [spark.sparkContext.defaultParallelism]
