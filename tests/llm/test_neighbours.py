"""Test nearest-neighbour search with multi-index hashing against linear scans."""

import math

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm.binary_codes import Coder, MultiIndex, l2_normalize, hamming_distance
from ordermill.llm.neighbours import find_nearest_neighbours
from tests.support import assert_rows, rows


def _table(spark, records):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )
    conflicting_columns = ("0 AS shard", "1 AS copies", "'x' AS score")
    return spark.createDataFrame(table).selectExpr("*", *conflicting_columns)


@pytest.mark.parametrize("count, words", [(1, 1), (300, 1), (5000, 2)])
def test_hamming_radius_search_matches_linear_scan(count, words):
    rng = np.random.default_rng(count)
    bit_flips = rng.random((count, 64 * words)) < rng.random((count, 1))
    query_code = rng.integers(0, 2**64, words, np.uint64)
    codes = np.packbits(bit_flips, axis=1).view(np.uint64) ^ query_code
    index = MultiIndex(codes)
    for radius in range(64 * words + 1):
        expected = np.flatnonzero(hamming_distance(codes, query_code) <= radius)
        assert index.within(query_code, radius).tolist() == expected.tolist()


def test_learned_rotation_has_lower_quantization_error_than_random():
    rng = np.random.default_rng(0)
    sample = (
        rng.normal(size=(20, 64))[rng.integers(0, 20, 1000)]
        + rng.normal(size=(1000, 64)) / 3
    )
    coder = Coder.learn(sample, 64)
    centred = l2_normalize(sample) - coder.centre
    random_rotation = np.linalg.qr(rng.normal(size=(64, 64))).Q
    assert coder.rotation.T @ coder.rotation == pytest.approx(np.eye(64), abs=1e-9)
    assert (
        np.abs(centred @ coder.rotation).sum()
        > 1.1 * np.abs(centred @ random_rotation).sum()
    )


@pytest.mark.parametrize(
    "shape", ["no structure", "clusters", "unequal lengths", "many copies"]
)
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32))
    if shape == "clusters":
        vectors += 3 * rng.normal(size=(30, 32))[rng.integers(0, 30, 3000)]
    elif shape == "unequal lengths":
        vectors *= rng.lognormal(size=(3000, 1))
    elif shape == "many copies":
        vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    vectors_df = _table(spark, enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    neighbours = find_nearest_neighbours(
        vectors_df, queries_df, sample_rows=1500, shard_rows=1200
    )
    neighbours, hits = rows(neighbours), 0
    for i, query_id in enumerate(range(0, 3000, 20)):
        query_ids, ranks, ids, scores = zip(*neighbours[20 * i : 20 * i + 20])
        exact_scores = (vectors * vectors[query_id]).sum(axis=1)
        assert (set(query_ids), ranks) == (
            {query_id},
            tuple(range(1, 21)),
        ) and query_id not in ids
        assert scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        assert sorted(zip(np.negative(scores), ids)) == list(
            zip(np.negative(scores), ids)
        )
        exact_scores[query_id] = -math.inf
        hits += len(set(np.argsort(-exact_scores, kind="stable")[:20]) & set(ids))
    assert hits / len(neighbours) >= 0.9


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    valid_records = [(1, [1, 0]), (2, [-1, 0]), (3, [2]), (3, [2]), (4, [2, 5])]
    df = _table(
        spark, [*valid_records, (None, [1, 1]), *enumerate(invalid_vectors, start=10)]
    )
    assert_rows(
        find_nearest_neighbours(df, df.filter("vec_id NOT IN (2, 4)")),
        [(1, 1, 3, 2), (1, 2, 3, 2), (1, 3, 4, 2), (1, 4, 2, -1)]
        + [(3, 1, 4, 4), (3, 2, 1, 2), (3, 3, 2, -2)],
    )
    empty_df = _table(spark, [])
    single_row_df = df.filter("vec_id = 1")
    for vectors_df, queries_df in [
        (empty_df, df),
        (df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert find_nearest_neighbours(vectors_df, queries_df).collect() == []
