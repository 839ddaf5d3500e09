"""Connected components against a plain spread of the smallest id."""

from __future__ import annotations

import random

from schoolgrid.operators.components import connected_components


def groups_of(nodes, linked):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_cycles(spark):
    draw = random.Random(5)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(203, 201), (201, 202), (202, 203), (300, 300)]
    draw.shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: r for n, r in groups_of({x for p in links for x in p}, links).items() if n != 300}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
