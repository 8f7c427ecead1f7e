import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tabgauge.llm import queries, simhash
from tabgauge.llm.components import connected_components
from tabgauge.llm.popcount_grid import find_hamming_edges, segment_popcounts
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.made_up import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return set(map(frozenset, components.values()))


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    """Return each row's ID, unsigned fingerprint and the minimum ID in its connected component."""
    fingerprints = [fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (i, j) for i, j in pairs if distance(fingerprints[i], fingerprints[j]) <= 4
    ]
    return [
        (
            rows[i][0],
            fingerprints[i],
            min({rows[j][0] for j in component} - {None}, default=None),
        )
        for component in find_connected_components(range(len(rows)), edges)
        for i in component
    ]


@pytest.fixture(scope="module")
def walks() -> list[int]:
    """Generate fingerprints as random walks of 1 to 6 bit flips per step, plus a dense cluster."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1]
    for i in range(700):
        base = (
            rng.getrandbits(64)
            if i % 12 == 0
            else fingerprints[-1] if i < 500 else fingerprints[9]
        )
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return sorted({(value + 2**63) % 2**64 - 2**63 for value in fingerprints})


@pytest.mark.parametrize("bits", [2, 8, 32])
def test_points_encode_popcount_of_each_segment(table, walks, bits):
    points = table("f long", walks).withColumn(
        "point", segment_popcounts(col("f"), bits)
    )
    for value, point in collect_rows(points):
        for offset in range(0, 64, bits):
            count = (value >> offset & 2**bits - 1).bit_count()
            assert point >> offset & 2**bits - 1 == 2**count - 1


@pytest.mark.parametrize(
    ("reach", "options"),
    [
        (4, {}),
        (0, {}),
        (3, {"segment_bits": 16}),
        (4, {"crowded_cell": 60, "points_per_part": 25}),
    ],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    table, walks, reach, options
):
    edges = collect_rows(
        find_hamming_edges(table("fingerprint long", walks), reach, **options)
    )
    close_pairs = [pair for pair in combinations(walks, 2) if distance(*pair) <= reach]
    assert find_connected_components(walks, edges) == find_connected_components(
        walks, close_pairs
    )


def test_large_grid_cell_preserves_connectivity(table):
    # Only 24 bits vary, and none of them on the axes of the first grid.
    varying_bits = [bit for bit in range(64) if bit // 2 % 4][:24]
    random_bits = np.random.default_rng(0).integers(0, 2, (5000, len(varying_bits)))
    values = np.unique(random_bits @ (1 << np.array(varying_bits)))
    close_pairs = [
        (a, b) for a in values for b in values[np.bitwise_count(values ^ a) <= 3]
    ]
    edges = collect_rows(
        find_hamming_edges(table("fingerprint long", values.tolist()), 3)
    )
    expected = find_connected_components(values, close_pairs)
    assert (
        find_connected_components(values, edges) == expected
        and 1000 < len(expected) < 4500
    )


def test_connected_components_on_long_chain_star_and_duplicate_edges(table):
    edges = (
        [(i, i + 1) for i in range(150)]
        + [(-1, -i) for i in range(2, 300)]
        + [(500, 501)] * 2
    )
    result = collect_rows(
        connected_components(table("a long, b long", [*edges, (700, 700)]))
    )
    nodes = {node for edge in edges for node in edge}
    assert (
        len(result) == len(nodes) and len({component for _, component in result}) == 3
    )
    assert find_connected_components(nodes, result) == find_connected_components(
        nodes, edges
    )


def test_groups_edge_case_rows_and_near_duplicates_without_broadcast_joins(
    table, nothing_fits_broadcast
):
    long_text = generate_text(0, 40_000)
    rows = [
        *EDGE_CASE_ROWS,
        (3, long_text),
        (2, f"{long_text} more"),
        (None, long_text),
        (4, "SAID\n twice"),
    ]
    result = simhash.near_duplicate_groups(
        with_conflicting_columns(table(DOCS_SCHEMA, rows), "fingerprint", "leader")
    )
    expected = [
        (i, (f + 2**63) % 2**64 - 2**63, c) for i, f, c in brute_force_clusters(rows)
    ]
    assert_rows_equal(result, expected)
    assert [component for _, _, component in expected].count(2) == 3


def test_deduplication_keeps_one_row_per_group(table):
    docs = table(DOCS_SCHEMA, [*EDGE_CASE_ROWS, (None, "no id")]).withColumn(
        "leader", lit(1)
    )
    expected = [EDGE_CASE_ROWS[i] for i in (0, 4, 5, 7, 8)]
    assert_rows_equal(
        simhash.drop_near_duplicates(docs), [(*row, 1) for row in expected]
    )


def test_handles_empty_input(table):
    assert simhash.near_duplicate_groups(table(DOCS_SCHEMA, [])).collect() == []


def test_query_matches_reference_on_corpus(spark, small):
    rows = collect_rows(
        queries.read_corpus_table(spark, small, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, f"{value:016x}", cluster_id)
        for doc_id, value, cluster_id in brute_force_clusters(rows)
    ]
    assert_rows_equal(queries.simhash_groups(spark, small), expected)
