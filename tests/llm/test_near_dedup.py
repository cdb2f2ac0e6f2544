"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from tastegraph.llm import near_dedup
from tastegraph.llm.near_dedup import (
    SimHash,
    covering_masks,
    assign_candidate_tile_pairs,
    find_spanning_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_nulls_first,
    make_prose,
    with_clashing_columns,
    split_words,
)
from tests.samples import make_df, collect_sorted_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + n, f"{make_prose(50, 1_000)} {make_prose(n, n)}") for n in range(1, 12)),
]


def fingerprint(text):
    words = split_words(text)
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def test_groups_match_connected_components_and_dedup_keeps_one_row_per_group(spark):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in ROWS]
    group_by_hash = find_connected_components(
        {value for _, value in fingerprints},
        find_near_duplicate_pairs({value for _, value in fingerprints}),
    )
    ids_by_group = {
        group: [doc_id for doc_id, value in fingerprints if value in group]
        for group in group_by_hash.values()
    }
    min_id_by_group = {
        group: min((i for i in ids if i is not None), default=None)
        for group, ids in ids_by_group.items()
    }
    assert max(map(len, ids_by_group)) > 2

    docs = with_clashing_columns(make_documents(spark, ROWS))
    expected = [
        (
            i,
            f"{value:016x}",
            min_id_by_group[group_by_hash[value]],
            len(ids_by_group[group_by_hash[value]]),
        )
        for i, value in fingerprints
    ]
    assert collect_sorted_rows(SimHash().groups(docs)) == sort_nulls_first(expected)
    deduped_df = SimHash().deduplicate(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == sort_nulls_first(
        (min_id,) for min_id in min_id_by_group.values()
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_masks_cover_every_combination_of_differing_bits(radius):
    bit_combinations = itertools.combinations([1 << bit for bit in range(64)], radius)
    differences = np.fromiter(map(sum, bit_combinations), np.uint64).view(np.int64)
    assert np.logical_or.reduce(
        [differences & mask == 0 for mask in covering_masks(radius)]
    ).all()


@pytest.mark.usefixtures("as_if_large")
def test_bucket_tiling_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_SIZE", 8)
    monkeypatch.setattr(near_dedup, "SAMPLES_PER_TILE", 8)
    rng = random.Random(1)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(40), rng.randint(2, 6)))
        for _ in range(300)
    ]
    fingerprints = {
        centre ^ mask for centre in (0, -(2**62) - 12345) for mask in flip_masks
    }
    edges = collect_sorted_rows(
        find_spanning_edges(
            make_df(spark, [(value,) for value in fingerprints], "fingerprint long"), 4
        )
    )
    expected = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert 10 < len(set(expected.values())) < len(fingerprints) - 100
    assert find_connected_components(fingerprints, edges) == expected


def test_replicates_only_fingerprints_outside_largest_component_to_every_tile(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "TILE_SIZE", 10)
    largest_component = range(1_000)
    singletons = range(1_000, 1_005)
    connected_bucket = range(2_000, 3_000)
    rows = [
        *((n, 0, 1) for n in largest_component),
        *((n, n, 1) for n in singletons),
        *((n, 2_000, 2) for n in connected_bucket),
    ]
    assignments = collect_sorted_rows(
        assign_candidate_tile_pairs(
            make_df(spark, rows, "fingerprint long, root long, bucket long")
        )
    )
    tile_pairs_by_hash = defaultdict(set)
    for tile_pair, value in assignments:
        tile_pairs_by_hash[value].add(tile_pair)
    assert all(
        tile_pairs_by_hash[singleton] & tile_pairs_by_hash[other]
        for singleton in singletons
        for other in [*largest_component, *singletons]
    )
    assert (
        len(assignments)
        == len(largest_component) + len(singletons) * len(largest_component) // 10
    )
