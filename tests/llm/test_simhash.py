"""Test that the trie join produces the same groups as an all-pairs fingerprint comparison."""

from itertools import combinations
from random import Random

import pytest

from bazaargraph.llm import hamming_join
from bazaargraph.llm.queries import simhash_groups
from bazaargraph.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from bazaargraph.operators import joins
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_edge_case_texts,
    documents,
    reference_components,
    reference_simhash,
    make_text,
    read_stored_rows,
    table,
)
from tests.support import assert_same_rows, collect_rows


def signed(value):
    return value - (value >> 63 << 64)


def brute_force_groups(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


def make_clustered_fingerprints():
    """Generate one dense cluster of mostly non-matching fingerprints and many near-duplicate chains."""
    rng, fingerprints = Random(1), set()
    centre = rng.getrandbits(64)
    for _ in range(500):
        fingerprints.add(
            centre ^ sum(1 << bit for bit in rng.sample(range(1, 64, 2), 7))
        )
    for _ in range(100):
        value = rng.choice([0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))])
        for _ in range(6):
            fingerprints.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
    return list(map(signed, fingerprints))


@pytest.mark.parametrize(
    ("budget", "tile_size", "usual_subtree"),
    [
        (4, 2048, 256),
        (4, 16, 256),
        (4, 64, -1),
        (6, 100, 256),
        (1, 3, 256),
        (0, 2048, 256),
    ],
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, budget, tile_size, usual_subtree
):
    monkeypatch.setattr(hamming_join, "USUAL_SUBTREE", usual_subtree)
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = table(spark, zip(fingerprints), "fingerprint long")
    edges = collect_rows(hamming_join.hamming_links(fingerprints_df, budget, tile_size))
    assert reference_components(fingerprints, edges) == brute_force_groups(
        fingerprints, budget
    )


def test_dense_cluster_produces_few_edges(spark):
    fingerprints = [signed(1 << a | 1 << b) for a, b in combinations(range(64), 2)]
    edges = collect_rows(
        hamming_join.hamming_links(
            table(spark, zip(fingerprints), "fingerprint long"), 4
        )
    )
    assert len(set(reference_components(fingerprints, edges).values())) == 1
    assert len(edges) < 5 * len(fingerprints)


def test_fingerprints_match_reference(spark):
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(make_edge_case_texts(300))]
    assert_same_rows(
        documents(spark, rows).select("doc_id", fingerprint()),
        [(doc_id, signed(reference_simhash(text))) for doc_id, text in rows],
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_deduplicates_to_one_row_per_group_including_edge_cases(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    text = make_text("original", 3000)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, text),
        (19, text.upper()),
        (21, text + " more"),
        (22, text),
    ]
    components = [None, None, None, None, None, -2, -2, 7, 7, 8, 2**62, 19, 19, 19, 19]
    docs_df = documents(spark, rows)
    assert_same_rows(
        near_duplicate_groups(docs_df).drop("fingerprint"),
        [(doc_id, component) for (doc_id, _), component in zip(rows, components)],
    )
    expected_rows = [rows[n] for n in (3, 4, 5, 7, 8, 9, 10, 12)]
    assert_same_rows(drop_near_duplicates(docs_df), documents(spark, expected_rows))


def test_empty_input_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_job_groups_all_documents(spark, medium_dir):
    texts = read_stored_rows(medium_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    groups = reference_components(fingerprints, edges)
    assert_same_rows(
        simhash_groups(spark, medium_dir),
        [(n, f"{fingerprints[n]:016x}", groups[n]) for n in fingerprints],
    )
