"""Connected components: long chains, odd links and empty tables."""

import random

from shelfwatch.operators import groups
from shelfwatch.operators.components import connected_components


def test_long_chain_is_one_component(spark):
    nodes = list(range(1000))
    random.Random(1).shuffle(nodes)
    links = spark.createDataFrame(list(zip(nodes, nodes[1:])), "x long, y long")
    found = connected_components(links, "x", "y").collect()
    assert sorted(r.node for r in found) == list(range(1, 1000))
    assert {r.component for r in found} == {0}


def test_odd_links(spark):
    links = [("b", "a"), ("a", "b"), ("b", "a"), ("c", "c"), (None, "d"), ("e", None), ("z", "y"), ("x", "z")]
    found = connected_components(spark.createDataFrame(links, "x string, y string"), "x", "y").collect()
    assert sorted(map(tuple, found)) == [("b", "a"), ("y", "x"), ("z", "x")]
    assert connected_components(spark.createDataFrame([], "x long, y long"), "x", "y").count() == 0


def test_products_chained_by_shared_parts_form_one_group(spark):
    ids = [f"{n:04d}" for n in range(1000)]
    held = [(ids[n], f"part{k}") for n in range(1000) for k in (n, n + 1)]
    products = spark.createDataFrame([(x,) for x in [*ids, "alone"]], "product_id string")
    edges = spark.createDataFrame(held, "product_id string, part_number string")
    found = {r.product_id: r.group_id for r in groups.components(products, edges).collect()}
    assert found == {x: "0000" for x in ids} | {"alone": "alone"}
