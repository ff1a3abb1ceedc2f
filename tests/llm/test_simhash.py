"""Test SimHash grouping against an all-pairs fingerprint comparison."""

import random
from itertools import pairwise

import pytest

from feedloom.llm import queries, simhash
from feedloom.llm.components import find_connected_components
from tests.llm import by_hand
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import make_df, collect_sorted_rows


def expected_groups(docs):
    fingerprints = {doc_id: by_hand.compute_simhash(text) for doc_id, text in docs}
    groups = by_hand.group_by_hamming_distance(fingerprints, 2)
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id, _ in docs
    )


def test_groups_edge_case_documents_and_many_near_duplicates(spark):
    docs = make_edge_case_documents() + [
        (100 + n, f"{generate_text(1, 600)} {'x' * (n % 90)} y") for n in range(200)
    ]
    result_df = simhash.find_near_duplicates(make_documents_df(spark, docs))
    assert collect_sorted_rows(
        result_df, "doc_id", simhash.fingerprint_to_hex("fingerprint"), "component_id"
    ) == expected_groups(docs)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_edges_are_within_distance_and_components_match_all_pairs(spark, distance):
    rng = random.Random(distance)
    values = [0, 2**64 - 1]
    while len(values) < 150:
        neighbour = rng.choice(values) ^ sum(
            1 << bit for bit in rng.sample(range(44, 64), rng.randint(1, 6))
        )
        values = list(dict.fromkeys([*values, neighbour]))
    fingerprints = dict(enumerate(values))
    signed_fingerprints = [
        (n, value - (value >> 63 << 64)) for n, value in fingerprints.items()
    ]
    fingerprints_df = make_df(spark, signed_fingerprints, "node long, fingerprint long")
    edges = collect_sorted_rows(
        simhash.find_near_duplicate_edges(fingerprints_df, distance)
    )
    assert all(
        (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance for a, b in edges
    )
    assert by_hand.components(fingerprints, edges) == by_hand.group_by_hamming_distance(
        fingerprints, distance
    )


def test_connected_components_of_long_path_and_star_graphs(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(range(301)),
        *pairwise(shuffled_nodes),
        *((9000, n) for n in range(2000, 2500)),
        (7, 7),
    ]
    roots = by_hand.components({node for edge in edges for node in edge}, edges)
    components_df = find_connected_components(make_df(spark, edges, "a long, b long"))
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(simhash.find_near_duplicates(make_documents_df(spark, [])))
        == []
    )


def test_near_duplicate_groups_query_matches_reference(spark, small):
    docs = table(small, "documents", "doc_id", "text")
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, small)
    ) == expected_groups(docs)
