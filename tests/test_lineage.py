"""Test root tracing against a naive traversal of parent links."""

from __future__ import annotations

from random import Random

import pytest

from ackline.operators.lineage import find_roots
from tests.comparing import collect_sorted_rows


def reference_root_and_depth(parents, event_id):
    visited = set()
    while parents[event_id] in parents:
        if event_id in visited:
            return None, None
        visited.add(event_id)
        event_id = parents[event_id]
    return event_id, len(visited)


def make_chain(prefix, length, start=None):
    return {f"{prefix}{i}": f"{prefix}{i - 1}" if i else start for i in range(length)}


def make_edge_case_graph():
    rng = Random(1)
    return {
        **make_chain("deep", 300),
        **make_chain("dangling", 3, start="unknown"),
        **make_chain("ring", 5, start="ring4"),
        **make_chain("into ring", 40, start="ring2"),
        **make_chain("self", 1, start="self0"),
        **{f"fan{i}": "deep7" for i in range(400)},
        **{f"any{i}": f"any{rng.randrange(220)}" for i in range(200)},
    }


@pytest.mark.parametrize(
    "parents",
    [
        make_chain("a", 1),
        make_chain("a", 4),
        make_chain("a", 5),
        make_chain("a", 4, start="a3"),
        make_edge_case_graph(),
    ],
    ids=[
        "only a root",
        "ends with a pass",
        "just beyond a pass",
        "only a cycle",
        "tangle",
    ],
)
def test_roots_and_depths_match_reference(spark, parents):
    edges_df = spark.createDataFrame(
        list(parents.items()), "event_id string, parent_id string"
    )
    expected = [
        (event_id, *reference_root_and_depth(parents, event_id))
        for event_id in sorted(parents)
    ]
    assert collect_sorted_rows(find_roots(edges_df)) == expected
