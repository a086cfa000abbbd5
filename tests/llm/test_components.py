from __future__ import annotations

import numpy as np

from macrolens.llm.components import stars


def _smallest_reachable(links):
    label = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {x: low for x, low in label.items() if x != low}


def test_stars_hang_each_node_on_its_smallest_reachable_node():
    rng = np.random.default_rng(1)
    for nodes in (2, 5, 20, 60):
        for _ in range(40):
            ends = rng.integers(-nodes, nodes, (int(rng.integers(1, 2 * nodes)), 2))
            a, b = ends.max(axis=1), ends.min(axis=1)
            got = dict(zip(*(x.tolist() for x in stars(a, b))))
            assert got == _smallest_reachable(list(zip(a.tolist(), b.tolist())))
