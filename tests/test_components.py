"""Connected components on small made-up graphs."""

from __future__ import annotations

import random

from donorscore.operators import components


def smallest_reachable(links):
    label = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def graph():
    """Chains, a star around its largest node, a sparse random part, a repeated link and a node linked with itself."""
    random.seed(3)
    name = lambda part, k: f"{part}{k:03d}"
    links = [(name("a", k), name("a", k + 1)) for k in range(300)]
    mixed = random.sample(range(300), 300)
    links += [(name("b", x), name("b", y)) for x, y in zip(mixed, mixed[1:])]
    links += [(name("c", 999), name("c", k)) for k in range(50)]
    links += [(name("d", random.randrange(300)), name("d", random.randrange(300))) for _ in range(250)]
    return links + links[:5] + [("self", "self")]


def test_every_node_gets_the_smallest_it_reaches(spark):
    links = graph()
    frame = spark.createDataFrame(links + [("x", None), (None, "x")], "a string, b string")
    found = components.connected_components(frame).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == smallest_reachable(links)


def test_rounds_get_smaller(spark, monkeypatch):
    """What all rounds write together keeps to a few times the links, however long the chains are."""
    sizes = []

    def counted(rows, label, write=components.written):
        out = write(rows, label)
        sizes.append(out.count())
        return out

    monkeypatch.setattr(components, "written", counted)
    links = graph()
    components.connected_components(spark.createDataFrame(links, "a string, b string"))
    assert sum(sizes) < 7 * len(links)
