"""Test SimHash fingerprints, edges and connected components against all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from ordermill.llm import simhash
from ordermill.llm.components import find_connected_components
from ordermill.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
)
from ordermill.sources.shared import stage
from tests.llm.corpus import (
    MANY_PARTITIONS,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import assert_rows, create_dataframe, rows, settings


def _reference_simhash(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def _find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple]:
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


@pytest.mark.parametrize(
    "distance, tile_part", [(0, 512), (1, 512), (2, 8), (3, 512), (6, 50)]
)
def test_edges_produce_same_components_as_all_pairs_comparison(
    spark, monkeypatch, distance, tile_part
):
    monkeypatch.setattr(simhash, "TILE_PART", tile_part)
    rng = random.Random(distance)
    unsigned_hashes = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(600):
        bit_flips = rng.sample(range(64), rng.randint(1, distance + 2))
        unsigned_hashes.append(
            rng.choice(unsigned_hashes) ^ sum(1 << bit for bit in bit_flips)
        )
    fingerprints = {value - 2**63 for value in unsigned_hashes}
    edges = rows(
        build_fingerprint_edges(
            create_dataframe(spark, "fingerprint bigint", zip(fingerprints)), distance
        )
    )
    assert _connected_components(fingerprints, edges) == _connected_components(
        fingerprints, _find_near_duplicate_pairs(fingerprints, distance)
    )


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *itertools.pairwise(nodes[:40]),
        *((nodes[40], node) for node in nodes[40:300]),
    ]
    edges += zip(nodes[300::2], nodes[301::2])
    with settings(spark, MANY_PARTITIONS):
        actual = rows(
            find_connected_components(
                create_dataframe(spark, "a bigint, b bigint", edges * 2), stage
            )
        )
    assert actual == sorted(
        pair
        for pair in _connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )


def test_labels_components_by_min_doc_id_and_retains_that_document(spark):
    original = generate_text(1, 1500)
    near_duplicates = [
        (i, f"{original} {generate_text(i, i % 9)}") for i in range(20, 60)
    ]
    records = [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        (60, original.upper()),
        (61, "ONE\tid"),
    ]
    fingerprints = [_reference_simhash(text) for _, text in records]
    roots = _connected_components(
        fingerprints, _find_near_duplicate_pairs(set(fingerprints), 2)
    )
    assert len(set(roots.values())) < len(roots)
    doc_ids_by_root = {root: [] for root in roots.values()}
    for (doc_id, _), fingerprint in zip(records, fingerprints):
        doc_ids_by_root[roots[fingerprint]] += [] if doc_id is None else [doc_id]
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(doc_ids_by_root[roots[fingerprint]], default=None),
        )
        for (doc_id, _), fingerprint in zip(records, fingerprints)
    ]
    assert_rows(find_near_duplicates(make_documents(spark, records)), expected)

    canonical_records = {
        record
        for record, (doc_id, _, canonical_id) in zip(records, expected)
        if doc_id == canonical_id
    }
    with settings(spark, MANY_PARTITIONS):
        deduped_df = drop_near_duplicates(make_documents(spark, records))
        assert rows(deduped_df) == rows(make_documents(spark, canonical_records))


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
