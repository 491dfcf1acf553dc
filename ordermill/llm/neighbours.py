"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Vectors are hash-partitioned into shards by id, so duplicate embeddings are distributed evenly. Each
task indexes the binary codes of one shard and streams the queries against it. A query retrieves all
codes within a Hamming radius and reranks those candidates by exact score. The top results from all
shards are then merged.

Vectors are ignored if they are null, all zero, contain a null or non-finite value, or have a null
id. Shorter vectors are zero-padded to the length of the longest.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import to_list_array, flatten_list_array, sizes_to_offsets
from ordermill.llm.binary_codes import Coder, MultiIndex, hamming_distance
from ordermill.llm.corpus import bounded_sample
from ordermill.operators.ranking import top_k

CALIBRATION_QUERIES = 512
# Small tables are still parallelized across the cluster, with at least this many rows per shard.
MIN_SHARD_ROWS = 2048
# Approximate cap on values per shard (rows * dimensions), regardless of vector length.
MAX_SHARD_VALUES = 1 << 23

_SEARCH_RESULT_SCHEMA = (
    "query_id long, query_hash long, found array<struct<vec_id: long, score: double>>"
)


@dataclass(frozen=True)
class SearchPlan:
    """Search parameters: encode with `coder` and take the top `k` within a Hamming `radius`."""

    coder: Coder
    radius: int
    k: int


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    bits: int = 128,
    sample_rows: int = 8192,
    shard_rows: int = 131_072,
) -> DataFrame:
    """Find the approximate `k` nearest `vectors` for each query.

    Both inputs need `vec_id` and `embedding` columns. Returns `query_id`, a 1-based `rank`,
    `vec_id` and `score`, the exact inner product in double precision. Ties are broken by ascending
    id, and a query never matches its own id. The search radius expands as needed, so each query
    returns `k` rows unless fewer vectors exist.

    Binary codes are trained on at most `sample_rows` vectors, but all vectors are indexed. The
    initial radius is the smallest that achieves `recall` against a brute-force search of that
    sample. Neighbours are closer in the full table than in a sample, so actual recall tends to be
    higher.

    Duplicate vector rows are returned once per occurrence. Queries are deduplicated.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries).distinct()
    num_rows, dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not num_rows:
        schema = "query_id long, rank int, vec_id long, score double"
        return vectors.sparkSession.createDataFrame([], schema)
    vector_sample = bounded_sample(vectors, sample_rows)
    query_sample = bounded_sample(queries, CALIBRATION_QUERIES)
    plan = _plan_search(
        vector_sample.toArrow(), query_sample.toArrow(), dim, bits, k, recall
    )

    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    min_shards = math.ceil(
        max(num_rows / shard_rows, num_rows * dim / MAX_SHARD_VALUES)
    )
    num_shards = max(min_shards, min(parallelism, num_rows // MIN_SHARD_ROWS))
    sharded_vectors = vectors.groupBy("vec_id", "embedding").agg(
        F.count("*").alias("copies")
    )
    sharded_vectors = sharded_vectors.selectExpr(
        "*", f"pmod(hash(vec_id, embedding), {num_shards}) AS shard"
    )
    replicated_queries = queries.selectExpr(
        "*", "0L AS copies", f"explode(sequence(0, {num_shards - 1})) AS shard"
    )
    candidates = (
        sharded_vectors.unionByName(replicated_queries)
        .withColumn("row_hash", F.xxhash64("embedding"))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", F.col("copies") == 0, "vec_id")
        .mapInArrow(partial(_search_shards, plan), _SEARCH_RESULT_SCHEMA)
        .selectExpr("query_id", "query_hash", "inline(found)")
    )
    neighbours = top_k(
        candidates, [F.desc("score"), "vec_id"], k, ["query_id", "query_hash"]
    )
    return neighbours.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def _to_embedding_matrix(rows: pa.Table, dim: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padded or truncated to `dim` columns."""
    values, offsets = flatten_list_array(rows["embedding"].combine_chunks())
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), sizes.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dim]


def _plan_search(
    sample: pa.Table, queries: pa.Table, dim: int, bits: int, k: int, recall: float
) -> SearchPlan:
    vectors = _to_embedding_matrix(sample, dim)
    query_vectors = _to_embedding_matrix(queries, dim)
    ids = sample["vec_id"].to_numpy()
    coder = Coder.learn(vectors, bits)
    codes, distances = coder.encode(vectors), []
    for query_id, query, code in zip(
        queries["vec_id"].to_numpy(), query_vectors, coder.encode(query_vectors)
    ):
        ranked = np.argsort(-(vectors @ query))
        distances.extend(
            hamming_distance(codes[ranked[ids[ranked] != query_id][:k]], code)
        )
    return SearchPlan(
        coder, int(np.quantile(distances or [0], recall, method="higher")), k
    )


def _split_batches_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Split batches where the shard or row type changes, yielding `(shard, is_query, batch)`."""
    for batch in batches:
        group_keys = 2 * batch["shard"].to_numpy().astype(np.int64) + (
            batch["copies"].to_numpy() == 0
        )
        for start, stop in pairwise(
            np.flatnonzero(np.diff(group_keys, prepend=-1, append=-1))
        ):
            yield int(group_keys[start] // 2), bool(group_keys[start] % 2), batch[
                start:stop
            ]


def _search_shards(
    plan: SearchPlan, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, shard_batches in groupby(
        _split_batches_by_shard(batches), key=itemgetter(0)
    ):
        vector_batches, index = [], None
        for _, is_query, batch in shard_batches:
            if not is_query:
                vector_batches.append(batch)
            elif vector_batches:
                index = index or _ShardIndex(
                    plan, pa.Table.from_batches(vector_batches)
                )
                yield index.search(pa.Table.from_batches([batch]))


class _ShardIndex:
    """Search index over the binary codes of one shard's vectors, which are sorted by ascending id."""

    def __init__(self, plan: SearchPlan, rows: pa.Table):
        self._plan = plan
        self._width = len(plan.coder.centre)
        self._ids = rows["vec_id"].to_numpy()
        self._copies = rows["copies"].to_numpy()
        self._vectors = _to_embedding_matrix(rows, self._width)
        self._index = MultiIndex(plan.coder.encode(self._vectors))

    def _nearest(self, query_id: int, query: np.ndarray, code: np.ndarray):
        k, index = self._plan.k, self._index
        for radius in range(self._plan.radius, index.bits + index.tables, index.tables):
            candidates = index.within(code, radius)
            candidates = candidates[self._ids[candidates] != query_id]
            if len(candidates) >= k:
                break
        # Unlike matmul, einsum gives identical vectors exactly equal scores.
        scores = np.einsum("ij,j->i", self._vectors.take(candidates, axis=0), query)
        top_indices = np.argsort(-scores, kind="stable")[:k]
        top_indices = np.repeat(
            top_indices, np.minimum(self._copies[candidates[top_indices]], k)
        )[:k]
        return self._ids[candidates[top_indices]], scores[top_indices]

    def search(self, queries: pa.Table) -> pa.RecordBatch:
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _to_embedding_matrix(queries, self._width)
        ids, scores = zip(
            *map(
                self._nearest,
                query_ids,
                query_vectors,
                self._plan.coder.encode(query_vectors),
            )
        )
        neighbours = pa.record_batch(
            {"vec_id": np.concatenate(ids), "score": np.concatenate(scores)}
        )
        return pa.record_batch(
            {
                "query_id": query_ids,
                "query_hash": queries["row_hash"].to_numpy(),
                "found": to_list_array(
                    neighbours.to_struct_array(), sizes_to_offsets(list(map(len, ids)))
                ),
            }
        )
