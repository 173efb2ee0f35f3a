"""Connected components of graphs whose shape is hard in one way each."""

from patrimonia.llm.components import components


def roots(spark, edges):
    found = components(spark.createDataFrame(edges, "a long, b long").repartition(3)).collect()
    assert len({r.node for r in found}) == len(found)
    return {r.node: r.root for r in found}


def test_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    small_centre = [(200, i) for i in range(201, 260)]
    large_centre = [(i, 399) for i in range(300, 340)]
    bridge = [(i, j) for i in (500, 510) for j in range(i + 1, i + 5)] + [(504, 514)]
    got = roots(spark, chain + small_centre + large_centre + bridge + [(700, 701), (701, 700), (700, 700)])
    want = {i: 100 for i in range(100, 161)} | {i: 200 for i in range(200, 260)}
    want |= {i: 300 for i in [*range(300, 340), 399]}
    want |= {i: 500 for i in [*range(500, 505), *range(510, 515)]} | {700: 700, 701: 700}
    assert got == want


def test_no_edges(spark):
    assert roots(spark, []) == {}
