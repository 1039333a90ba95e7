"""Connected components against a plain search, on paths, stars and cycles."""

from __future__ import annotations

import random

from eventflow.llm.components import connected_components


def test_equals_plain_search(spark):
    rng = random.Random(16)
    links = [(i, i + 1) for i in range(0, 40)] + [(200, i) for i in range(100, 180)] + [(300, 302), (302, 301), (301, 300)]
    links += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)] + [(7, 7), (900, 900)]
    label = {x: x for link in links for x in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    others = {x for x in label if any(a != b and x in (a, b) for a, b in links)}
    for row in got:
        assert label[row.node] == row.component
    assert {r.node for r in got} | {r.component for r in got} == others
    assert len(got) == len({r.node for r in got})
