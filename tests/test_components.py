from tagstream.operators.components import connected_components


def test_components_name_every_node_by_its_smallest(spark):
    edges = [(5, 4), (4, 3), (3, 9), (20, 21), (21, 20), (7, 7), (None, 3), *((100, i) for i in range(101, 160))]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {3: 3, 4: 3, 5: 3, 9: 3, 20: 20, 21: 20, **{i: 100 for i in range(100, 160)}}
