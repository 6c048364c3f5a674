import random

from feedsift.operators.components import connected_components


def labels(spark, edges, **how):
    table = spark.createDataFrame(edges, "a bigint, b bigint")
    return {r["node"]: r["label"] for r in connected_components(table, **how).collect()}


def test_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(300)]
    random.Random(5).shuffle(chain)
    assert labels(spark, chain) == dict.fromkeys(range(301), 0)


def test_many_tasks_give_the_same_components(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)]
    edges += [(200 + 2 * i, 201 + 2 * i) for i in range(10)] + [(7, 7), (300, 300), (5, 4)]
    rng.shuffle(edges)
    found = labels(spark, edges, edges_per_task=30)
    assert found == labels(spark, edges)
    assert {found[i] for i in range(61)} == {0}
    assert {found[i] for i in range(100, 140)} == {100}
    assert found[300] == 300 and found[203] == 202


def test_missing_ends_and_no_edges(spark):
    assert labels(spark, [(None, 1), (2, None)]) == {}
    assert labels(spark, []) == {}
