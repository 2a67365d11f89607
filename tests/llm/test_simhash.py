"""Test SimHash fingerprints, the pivot join and connected components against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallywick.llm import pivots, queries, simhash
from tallywick.llm.components import connected_components
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_extra_columns,
    documents,
    make_df,
    generate_text,
    sample,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[a] | component_by_node[b], merged
            )
    return {node: min(component) for node, component in component_by_node.items()}


def components(texts: dict[int, str | None]) -> list[tuple]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (i, fingerprints[i], root)
        for i, root in find_connected_components(fingerprints, edges).items()
    ]


def signed(number: int) -> int:
    return (number + 2**63) % 2**64 - 2**63


def test_sample_corpus_matches_reference(spark, sample_dir):
    expected = components({row["doc_id"]: row["text"] for row in sample(sample_dir)})
    assert_rows_equal(
        queries.simhash_components(spark, sample_dir),
        [(i, f"{fp:016x}", root) for i, fp, root in expected],
    )


def test_near_duplicates_handles_edge_cases_and_incremental_edits(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(5, num_words) for num_words in range(600, 700, 2)),
        "two\twords",
    ]
    result_df = simhash.near_duplicates(
        add_extra_columns(documents(spark, texts), "fingerprint", "root")
    )
    assert_rows_equal(
        result_df,
        [(i, signed(fp), root) for i, fp, root in components(dict(enumerate(texts)))],
    )


def test_shingles_span_long_whitespace_runs(spark):
    words = generate_text(8, 7).split()
    texts = [
        (" \n" * 70_000).join(words[:n]) + suffix
        for n in (1, 2, 3, 7)
        for suffix in ("", " ")
    ]
    result_df = documents(spark, texts).select("doc_id", simhash.fingerprint("text"))
    assert_rows_equal(
        result_df, [(i, signed(fingerprint(text))) for i, text in enumerate(texts)]
    )


@pytest.mark.parametrize(
    "max_distance, cell_size", [(0, 4), (1, 4), (2, 4), (2, 256), (3, 16)]
)
def test_hamming_pairs_match_brute_force(spark, max_distance, cell_size):
    rng = random.Random(max_distance)
    fingerprints = {0, 2**64 - 1, 2**63, *range(1, 40)}
    for _ in range(3):
        centre = rng.getrandbits(64)
        variable_bits = rng.sample(range(64), 14)
        for _ in range(150):
            flipped_bits = rng.sample(variable_bits, rng.randrange(6))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    fingerprints_df = make_df(
        spark, [(signed(fp),) for fp in fingerprints], "fingerprint long"
    )
    expected_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    pairs_df = pivots.find_hamming_pairs(
        fingerprints_df, max_distance, cell_size
    ).distinct()
    assert_rows_equal(pairs_df, [sorted(map(signed, pair)) for pair in expected_pairs])


def test_pivot_distances_give_lower_bound_and_prune_most_distant_pairs():
    a, b = np.random.default_rng(0).integers(0, 2**64, (2, 5000), np.uint64)
    b = a ^ (b & np.uint64(0xFFFF))
    lower_bound = np.abs(
        pivots.compute_pivot_distances(a) - pivots.compute_pivot_distances(b)
    ).max(axis=1)
    distance = np.bitwise_count(a ^ b)
    assert (lower_bound <= distance).all() and (
        lower_bound[distance > 2] > 2
    ).mean() > 0.95


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [(i, i + 1) for i in (*range(300), 500, 500)] + [
        (1000, -i) for i in range(1, 200)
    ]
    roots = dict(
        connected_components(make_df(spark, edges, "a long, b long")).collect()
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: expected[root] for node, root in roots.items()} == expected
    assert len(set(roots.values())) == 3


def test_deduplicate_keeps_one_row_per_component(spark):
    a, b, c, d = (generate_text(seed) for seed in range(4))
    expected_rows = [(1, a), (2, b), (2, c), (None, d), (7, None)]
    duplicate_rows = [(5, a), (None, a), (1, a), (6, a.upper()), (None, d), (8, "")]
    docs_df = make_df(spark, duplicate_rows + expected_rows, "doc_id long, text string")
    deduplicated_df = simhash.deduplicate(
        add_extra_columns(docs_df, "identity", "doc", "fingerprint")
    )
    assert_rows_equal(
        deduplicated_df, [(*row, *["extra"] * 4) for row in expected_rows]
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        simhash.near_duplicates(empty_df).isEmpty()
        and simhash.deduplicate(empty_df).isEmpty()
    )
