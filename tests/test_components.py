import math
import random
from unittest import mock

import pytest

from footfall.operators import components
from tests.support import settings, table

_RNG = random.Random(5)

GRAPHS = {
    "chain": [(f"{n:04d}", f"{n + 1:04d}") for n in range(1000)],
    "hub": [(f"spoke{n}", "hub") for n in range(300)]
    + [("hub", "hub"), ("a", "b")] * 50,
    "sparse": [
        (str(_RNG.randrange(500)), str(_RNG.randrange(500))) for _ in range(300)
    ],
    "odd": [
        ("", "é"),
        ("é", ""),
        ("self", "self"),
        ("a", "A"),
        ("lost", None),
        (None, None),
    ],
    "empty": [],
}


def brute_force_components(edges: list[tuple]) -> set[frozenset]:
    groups = set()
    for edge in (set(edge) for edge in edges if None not in edge):
        overlapping = {group for group in groups if group & edge}
        groups = groups - overlapping | {frozenset(edge.union(*overlapping))}
    return groups


@pytest.mark.parametrize("links_per_chunk", [20, components.EDGES_PER_CHUNK])
@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_brute_force(spark, shape, links_per_chunk):
    edges = GRAPHS[shape]
    # Use small chunks without partition coalescing so these small graphs contract like large ones.
    spark_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 10,
        "spark.sql.adaptive.coalescePartitions.enabled": links_per_chunk > 20,
    }
    with (
        settings(spark, spark_conf),
        mock.patch.object(
            components, "_local_stars", wraps=components._local_stars
        ) as local_stars_spy,
    ):
        edges_df = table(spark, edges, "one string, other string")
        labelled = components.connected_components(
            edges_df, "one", "other", links_per_chunk
        ).collect()

    nodes_by_component = {}
    for node, component in labelled:
        nodes_by_component.setdefault(component, set()).add(node)
    assert {
        frozenset(nodes) for nodes in nodes_by_component.values()
    } == brute_force_components(edges)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert len(labelled) == len({row.node for row in labelled})
    assert local_stars_spy.call_count <= 1 + 1.5 * math.log2(len(edges) + 1)
