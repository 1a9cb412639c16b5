import random

import pytest

from tablescrub.operators.components import connected_components


def components_by_search(links):
    around = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            around.setdefault(a, set()).add(b)
            around.setdefault(b, set()).add(a)
    label = {}
    for start in sorted(around):
        todo = [start] if start not in label else []
        while todo:
            node = todo.pop()
            if node not in label:
                label[node] = start
                todo += around[node]
    return label


def random_links(seed):
    rng = random.Random(seed)
    return [(rng.randrange(120), rng.randrange(120)) for _ in range(90)]


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(3, 3), (None, 4), (5, None)],
        [(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (80, 70)],
        [(0, i) for i in range(1, 30)] + [(40, 29)],
        random_links(1),
    ],
)
def test_components_equal_graph_search(spark, links):
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    rows = [(r.node, r.component) for r in got.collect()]
    assert len(rows) == len({n for n, _ in rows})
    assert dict(rows) == components_by_search(links)
