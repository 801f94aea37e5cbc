"""Connected components against a union-find on random graphs."""

import random

from tallyframe.llm.components import connected_components


def test_equals_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(3000), rng.randrange(3000)) for _ in range(1400)] + [(i, i + 1) for i in range(5000, 5200)] + [(7, 7)]
    label = {x: x for edge in edges for x in edge}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        label[b] = a
    linked = {x for a, b in edges if a != b for x in (a, b)}
    rows = spark.createDataFrame([*edges, (None, 1)], "a long, b long")
    assert {r.node: r.component for r in connected_components(rows).collect()} == {x: root(x) for x in linked}
    assert connected_components(rows.limit(0)).count() == 0
