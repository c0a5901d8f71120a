"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import re
from collections import Counter
from random import Random

import pytest
from xxhash import xxh64_intdigest

from foldwright.llm.components import connected_components
from foldwright.llm.queries import simhash_groups
from foldwright.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_groups,
)
from tests.llm.corpus import assert_extra_columns_preserved, make_edge_case_rows
from tests.support import read_input, collect_sorted_rows


def compute_reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_groups_brute_force(fingerprints: set[int], radius: int) -> set[frozenset[int]]:
    groups: list[set[int]] = []
    for value in fingerprints:
        matching = [
            group
            for group in groups
            if min((value ^ member).bit_count() for member in group) <= radius
        ]
        groups = [group for group in groups if group not in matching] + [
            {value}.union(*matching)
        ]
    return set(map(frozenset, groups))


def compute_expected_rows(rows: list[tuple]) -> Counter:
    fingerprints = [(row[0], compute_reference_fingerprint(row[1])) for row in rows]
    groups = find_groups_brute_force({value for _, value in fingerprints}, 2)
    group_by_hash = {value: group for group in groups for value in group}
    rows_desc = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_id_by_group = {group_by_hash[value]: doc_id for doc_id, value in rows_desc}
    return Counter(
        (doc_id, value, min_id_by_group.get(group_by_hash[value]))
        for doc_id, value in fingerprints
    )


def group_by_label(labeled_nodes: list[tuple]) -> set[frozenset[int]]:
    labels = {label for _, label in labeled_nodes}
    return {
        frozenset(
            node % 2**64 for node, node_label in labeled_nodes if node_label == label
        )
        for label in labels
    }


def test_simhash_groups_query_matches_brute_force(spark, tiny):
    actual = collect_sorted_rows(simhash_groups(spark, tiny))
    assert all(re.fullmatch("[0-9a-f]{16}", row[1]) for row in actual)
    input_rows = [
        tuple(row.values()) for row in read_input(tiny, "documents").to_pylist()
    ]
    assert Counter(
        (doc_id, int(value, 16), group_id) for doc_id, value, group_id in actual
    ) == compute_expected_rows(input_rows)


@pytest.mark.parametrize("radius", [2, 3])
def test_components_match_brute_force_with_small_tiles_and_many_shards(
    spark, as_on_a_cluster, radius
):
    rng = Random(radius)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for bits in [range(64)] * 300 + [range(12)] * 200:
        flipped_bits = rng.sample(bits, rng.randint(1, radius + 1))
        values.append(
            rng.choice(values[: 5 * len(bits)]) ^ sum(1 << bit for bit in flipped_bits)
        )
    values += [values[2] ^ rng.getrandbits(9) for _ in range(150)]
    signed_rows = [(value - (value >> 63 << 64),) for value in set(values)]
    fingerprints_df = spark.createDataFrame(signed_rows, "fingerprint long")
    actual = collect_sorted_rows(
        fingerprint_components(fingerprints_df, radius, tile_rows=5, shard_rows=100)
    )
    assert group_by_label(actual) == {
        g for g in find_groups_brute_force(set(values), radius) if len(g) > 1
    }


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(1001, 1300)]
    actual = collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, "left long, right long"))
    )
    assert group_by_label(actual) == {
        frozenset(range(201)),
        frozenset(range(1000, 1300)),
    }


def test_edge_case_rows_match_brute_force(odd_documents):
    actual = collect_sorted_rows(near_duplicate_groups(odd_documents))
    assert Counter(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in actual
    ) == compute_expected_rows(make_edge_case_rows())


def test_drop_near_duplicates_keeps_one_row_per_group(odd_documents, as_on_a_cluster):
    deduplicated_df = drop_near_duplicates(odd_documents)
    ids = [row[0] for row in collect_sorted_rows(deduplicated_df.select("doc_id"))]
    assert ids == [None, -(2**62), 0, *range(3, 12), 20, 21, 21, 2**62 + 1]
    assert deduplicated_df.columns == odd_documents.columns
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(no_documents):
    assert near_duplicate_groups(no_documents).collect() == []
