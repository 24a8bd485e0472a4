"""Tests for link resolution and connected components against naive reference implementations."""

from __future__ import annotations

import random

import pytest

from rollbook.operators.columns import create_literal_df
from rollbook.operators.graphs import resolve_links, linked_clusters
from tests.comparing import assert_same_rows, create_df_with_line_id


def _resolve_chain(links: dict, start):
    node, hops = start, 0
    while node in links and hops <= len(links):
        node, hops = links[node], hops + 1
    return (None, None) if node in links else (node, hops)


@pytest.mark.parametrize("length", [1, 2, 5, 64, 65])
def test_chains_resolve_to_terminal_node_and_cycles_to_null(spark, length):
    chain = {node: node + 1 for node in range(length)}
    cycle_with_tail = {node: node + 1 for node in range(1000, 1011)} | {1011: 1004}
    many_to_one = dict.fromkeys(range(2000, 2050), length - 1)
    links = chain | cycle_with_tail | many_to_one
    links_df = create_literal_df(spark, links.items(), "source bigint, target bigint")
    assert_same_rows(
        resolve_links(links_df),
        [(node, *_resolve_chain(links, node)) for node in links],
    )


def _reference_clusters(rows):
    labels = list(range(len(rows)))
    for i, left_row in enumerate(rows):
        for j, right_row in enumerate(rows[:i]):
            if any(a is not None and a == b for a, b in zip(left_row, right_row)):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    cluster_rows = [
        (line_id, label, labels.count(label)) for line_id, label in enumerate(labels)
    ]
    return [row for row in cluster_rows if row[2] > 1]


@pytest.mark.parametrize("shuffled", [False, True])
def test_linked_clusters_handles_long_chains_stars_and_duplicates(spark, shuffled):
    rng = random.Random(1)
    chain = [(step // 2, (step + 1) // 2) for step in range(70)]
    star = [(100 + step // 2, 100 if step % 2 else 101 + step) for step in range(40)]
    random_graph = [
        (rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(70)
    ]
    rows = (
        chain
        + star
        + random_graph
        + [(None, None)] * 2
        + [(300, None)] * 2
        + [(None, 300)]
    )
    if shuffled:
        rng.shuffle(rows)
    clusters_df = linked_clusters(
        create_df_with_line_id(spark, rows, "id int, mail int"), ["id", "mail"]
    )
    assert_same_rows(clusters_df, _reference_clusters(rows))
