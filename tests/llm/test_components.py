"""Components and block-wise comparison, checked against plain Python on rows made up for the tests."""

import numpy as np
import pytest

from mailrisk.llm import components
from mailrisk.llm.storage import Workspace


def plain_components(links) -> dict[int, int]:
    least = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("per_task", [40, 1 << 18])
def test_components_of_chains_stars_and_random_links(spark, monkeypatch, per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", per_task)
    random = np.random.default_rng(5)
    chain = random.permutation(60)
    links = [(int(a), int(b)) for a, b in zip(chain, chain[1:])] + [(100, k) for k in range(101, 160)] + [(k, 159) for k in range(200, 230)]
    links += [(int(a), int(b)) for a, b in random.integers(1000, 1100, (60, 2)) if a != b] + [(-5, 2**40), (-5, 2**40), (2**40, -5)]
    space = Workspace(spark, "test-components")
    table = space.store(spark.createDataFrame(links, "a long, b long").repartition(7))
    found = components.connected_components(table, space).collect()
    assert len(found) == len({row.node for row in found})
    assert {row.node: row.component for row in found} == plain_components(links)


def test_no_links(spark):
    space = Workspace(spark, "test-components")
    table = space.store(spark.createDataFrame([(3, 3)], "a long, b long"))
    assert components.connected_components(table, space).count() == 0


def test_groups_cut_into_blocks_connect_the_same_nodes(spark):
    """Numbers link if they differ by at most 2, so that long chains cross all blocks."""
    values = [*range(0, 120), *range(200, 290, 2), *range(400, 440, 3)]
    nodes = {node: int(value) for node, value in enumerate(np.random.default_rng(2).permutation(values))}

    def linked(content):
        numbers = np.array([int(c.decode()) for c in content])
        return lambda at, others: abs(numbers[others] - numbers[at]) <= 2

    space = Workspace(spark, "test-blocks")
    contents = spark.createDataFrame([(node, str(value).encode()) for node, value in nodes.items()], "node long, content binary")
    members = spark.createDataFrame([(group, node) for group in (1, 2) for node in nodes if group == 1 or node < 9], "group long, node long")
    found = components.connected_components(components.link_within(members, contents, linked, space, most_rows=16), space)
    wanted = plain_components([(a, b) for a in nodes for b in nodes if a < b and abs(nodes[a] - nodes[b]) <= 2])
    assert {row.node: row.component for row in found.collect()} == wanted
