import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from fareledger.llm.covering_lsh import covering_masks, find_spanning_edges
from fareledger.llm.queries import simhash_groups
from fareledger.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.datasets import collect_sorted_rows
from tests.llm.corpus import documents, generate_text, table, with_clashing_columns

UINT64_MASK = 2**64 - 1


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                components[left] | components[right],
                components[left] | components[right],
            )
    return components


def find_near_duplicate_pairs(fingerprints, radius=3):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= radius
    ]


def brute_force_clusters(rows):
    fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text, *_ in rows]
    components = find_connected_components(
        [value for _, value in fingerprints],
        find_near_duplicate_pairs(value for _, value in fingerprints),
    )

    def get_min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in components[value] and doc_id is not None
            ),
            default=None,
        )

    return Counter(
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_guarantee_collision_within_hamming_radius(radius):
    for fixed_mask in (0, covering_masks(3)[5]):
        masks, free_bits = covering_masks(radius, fixed_mask), [
            1 << bit for bit in range(64) if not fixed_mask >> bit & 1
        ]
        assert all(
            mask & fixed_mask == fixed_mask
            and mask != fixed_mask
            and -(2**63) <= mask < 2**63
            for mask in masks
        )
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )


@pytest.mark.parametrize("bucket_limit", [4096, 24])
def test_connected_components_match_brute_force_even_with_split_buckets(
    spark, bucket_limit
):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flippable_bits = rng.sample(range(64), 22)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 7)))
        for _ in range(700)
    ]
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    edges_df = find_spanning_edges(
        table(spark, [(value,) for value in fingerprints], "value long"),
        3,
        bucket_limit,
    )
    expected = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert find_connected_components(
        fingerprints, collect_sorted_rows(edges_df)
    ) == expected and 3 < len(set(expected.values())) < len(fingerprints)


def test_edge_cases_match_brute_force(spark, odd_dir, odd_rows):
    assert Counter(
        collect_sorted_rows(simhash_groups(spark, odd_dir))
    ) == brute_force_clusters(odd_rows["documents"])


def test_clusters_near_duplicates_transitively(spark):
    words = generate_text(0, 2400).split()
    texts = [" ".join(words[start : start + 2000]) for start in range(0, 240, 3)]
    clusters = collect_sorted_rows(
        near_duplicate_groups(
            with_clashing_columns(documents(spark, texts), "fingerprint")
        )
    )
    assert Counter(clusters) == brute_force_clusters(list(enumerate(texts)))
    assert any(
        (int(value, 16) ^ compute_simhash(texts[min_doc_id])).bit_count() > 3
        for _, value, min_doc_id in clusters
    )


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    duplicate_text = generate_text(1)
    unique_text = generate_text(2)
    rows = [
        (None, duplicate_text),
        (4, duplicate_text.upper()),
        (2, duplicate_text, "en"),
        (2, duplicate_text, "en"),
        (2, unique_text),
    ]
    rows += [(None, generate_text(3)), (8, None), (7, "")]
    docs_df = with_clashing_columns(table(spark, rows), "identity", "copy")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert set(collect_sorted_rows(deduped_df, "doc_id", "text")) == {
        (2, duplicate_text),
        (2, unique_text),
        (7, ""),
        (None, generate_text(3)),
    }
    assert deduped_df.count() == 4


def test_empty_input(spark, no_rows_dir):
    assert simhash_groups(spark, no_rows_dir).isEmpty()
