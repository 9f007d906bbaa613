"""Ids that two quads share fail every job that needs them apart, and hubs do
not keep a join in one task."""

import pytest
from pyspark.sql import functions as F

from conftest import quads
from quadframe.operators import encode, entities, graph

PAIR = [(1, "ex:g", "ex:a", "ex:p", "ex:o"), (1, "ex:g", "ex:b", "ex:p", "ex:o")]


@pytest.fixture()
def one_id(monkeypatch):
    """Gives every quad the same id."""
    for module in (encode, entities):
        monkeypatch.setattr(module, "quad_id", lambda: F.lit(7).cast("bigint"))


@pytest.mark.parametrize("job", [encode.with_quad_ids, encode.encode, entities.to_entities])
def test_shared_ids_fail_whatever_is_read(spark, one_id, job):
    found = job(quads(spark, PAIR))
    with pytest.raises(Exception, match="collision"):
        found.count()
    with pytest.raises(Exception, match="collision"):
        found.select(found.columns[-1]).collect()
    assert job(quads(spark, PAIR[:1] * 2)).count() == 1


def test_two_upserts_with_one_id_fail(spark, one_id):
    decided = quads(spark, PAIR).withColumn("op", F.lit("add"))
    with pytest.raises(Exception, match="collision"):
        entities.change_actions(quads(spark, []), decided).count()
    assert entities.change_actions(quads(spark, []), decided.limit(1)).count() == 1


def test_missing_ends_of_edges_with_a_hub(spark):
    nodes = spark.createDataFrame([(n,) for n in [0, 0, *range(1, 50)]], "node_id BIGINT")
    edges = [(i, 0, i % 60) for i in range(3000)] + [(9000, 77, 1), (9001, 77, 78)]
    found = graph.dangling_edges(nodes, spark.createDataFrame(edges, "edge_id BIGINT, src BIGINT, dst BIGINT"))
    want = {i: "dst" for i in range(3000) if i % 60 > 49} | {9000: "src", 9001: "both"}
    assert {r["edge_id"]: r["missing"] for r in found.collect()} == want and found.count() == len(want)
    hub = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k) for k in hub}
    try:
        for k, v in hub.items():
            spark.conf.set(k, v)
        many = edges * 20
        split = graph.dangling_edges(nodes, spark.createDataFrame(many, "edge_id BIGINT, src BIGINT, dst BIGINT").repartition(8))
        split.collect()
        assert "skew=true" in split._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
