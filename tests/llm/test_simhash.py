"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from crewledger.llm.gray_index import GrayIndex, gray_rank
from crewledger.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, create_df

ORIGINAL_TEXT = generate_text(20, 1_500)
ROWS = [
    *make_edge_case_rows(),
    *((100 + i, f"{ORIGINAL_TEXT} {generate_text(i, i)}") for i in range(40)),
]


def reference_fingerprint(text: str | None) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def find_near_duplicate_pairs(fingerprints):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= 2
    ]


def make_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints, most within a small Hamming distance of a previously generated one."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 30]))
        )
        fingerprints.append(rng.choice(fingerprints[-20:]) ^ flip_mask)
    return np.unique(np.array(fingerprints[:count], np.uint64))


@pytest.fixture(scope="module")
def expected():
    fingerprints = [reference_fingerprint(text) for _, text in ROWS]
    components = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints))
    )
    doc_fingerprints = [
        (doc_id, fingerprint) for (doc_id, _), fingerprint in zip(ROWS, fingerprints)
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                other_id
                for other_id, other_fingerprint in doc_fingerprints
                if other_fingerprint in components[fingerprint] and other_id is not None
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.argsort(gray_rank(np.arange(1024, dtype=np.uint64)))
    assert (np.bitwise_count(codes[1:] ^ codes[:-1]) == 1).all()


@pytest.mark.parametrize(
    ("count", "distance"), [(0, 2), (1, 0), (5, 2), (3_000, 2), (3_000, 5), (500, 64)]
)
def test_index_returns_exactly_the_pairs_within_hamming_distance(count, distance):
    fingerprints = make_clustered_fingerprints(count)
    actual = sorted(
        pair
        for batch in GrayIndex(fingerprints).search(fingerprints, distance)
        for pair in zip(*batch)
    )
    assert actual == list(
        zip(
            *np.nonzero(
                np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
            )
        )
    )


def test_sharded_edges_yield_same_components_as_brute_force(spark):
    fingerprints = make_clustered_fingerprints(900).view(np.int64).tolist()
    edges = link_similar_fingerprints(
        create_df(spark, zip(fingerprints), "fingerprint bigint"), 2, shard_size=40
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = list(range(2_048))
    n_edges = link_similar_fingerprints(
        create_df(spark, zip(fingerprints), "fingerprint bigint"), 2
    ).count()
    assert (
        n_edges
        < 5 * len(fingerprints)
        < len(find_near_duplicate_pairs(fingerprints)) / 6
    )


@pytest.mark.usefixtures("as_if_huge")
def test_groups_match_brute_force(spark, expected):
    actual = find_near_duplicate_groups(documents(spark, ROWS)).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in actual
        ],
        expected,
    )
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in expected
                if component_id == 100
            }
        )
        > 3
    )


def test_deduplication_keeps_one_row_per_group(spark, expected):
    deduplicated_df = drop_near_duplicates(documents(spark, ROWS))
    # Two different texts share doc_id 6, and each is the representative of its own group.
    assert_same_rows(
        deduplicated_df.drop("text"),
        [(doc_id, *COLLIDING_COLUMNS) for doc_id in [6, *{row[2] for row in expected}]],
    )


def test_empty_table_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
