"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints within d bits match in at least 8 - d of their 8 bytes. An inverted index from (byte
position, byte value) to fingerprints counts the bytes each pair shares. Pairs that reach the
minimum become candidates and are then verified by exact Hamming distance.

A single global index would put 1/256 of the corpus on each posting list, so it is sharded first.
The byte positions are split into d + 2 bands, of which near duplicates share at least two, and
each pair of bands with its byte values defines a shard. Large shards are split into tiles.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import flatten_list_array, runs
from ordermill.llm.buckets import replicate_to_tiles
from ordermill.llm.components import find_connected_components
from ordermill.llm.corpus import (
    ascii_lower,
    document_key,
    bind_once,
    index_range,
    restore_columns,
    stash_columns,
    select_id_and_text,
    words,
)
from ordermill.operators.joins import lookup_join
from ordermill.operators.ranking import top_k
from ordermill.sources.shared import Stage, passing_stages, stage

FINGERPRINT_BYTES = 8
MAX_DISTANCE = FINGERPRINT_BYTES - 2
TILE_PART = 512
# Count bits over this many hashes at a time, so that they stay in the CPU cache.
MAX_HASHES_PER_SLICE = 1 << 15


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (16 hex digits) and `component_id`.

    Text is lowercased (A to Z only) and split into overlapping shingles of `shingle_words` words;
    a shorter text is one shingle. A fingerprint bit is set if it is set in the XXH64 (seed 42) of
    more than half of the shingles. Documents are linked if at most `max_distance` bits differ, and
    `component_id` is the smallest `doc_id` in the connected component.

    Texts without words, including nulls, have fingerprint 0 and so are all linked. Duplicate rows
    are preserved. Null ids are ignored when choosing the smallest, and sharing an id doesn't link
    two texts.
    """
    return _assign_components(documents, shingle_words, max_distance).selectExpr(
        "document.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per component, one with the smallest `doc_id`, with all its columns."""
    components = _assign_components(documents, shingle_words, max_distance)
    leaders = components.filter("document = leader").select("document").distinct()
    deduplicated = top_k(
        stash_columns(documents, document=document_key()), ["document"], 1, ["document"]
    )
    return restore_columns(
        deduplicated.join(leaders, "document", "left_semi"), documents
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's `document` key and its `fingerprint` as a signed 64-bit integer."""

    def hash_shingles(doc_words: Column) -> Column:
        def build_shingle(start: Column) -> Column:
            return F.concat_ws(
                " ",
                *(F.get(doc_words, start + offset) for offset in range(shingle_words)),
            )

        n_shingles = F.greatest(
            F.size(doc_words) - shingle_words + 1, F.least(F.size(doc_words), F.lit(1))
        )
        return F.transform(
            index_range(n_shingles), lambda start: F.xxhash64(build_shingle(start))
        )

    hashes = bind_once(words(ascii_lower(F.col("text"))), hash_shingles)
    hashed = select_id_and_text(documents).select(
        document_key().alias("document"), hashes.alias("hashes")
    )
    fingerprints = hashed.select("document.*", "hashes").mapInArrow(
        _compute_simhashes, "doc_id long, text_hash long, fingerprint long"
    )
    return fingerprints.selectExpr(
        "struct(doc_id, text_hash) AS document", "fingerprint"
    )


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Build edges that transitively connect distinct fingerprints within `max_distance` bits.

    Each tile reduces its matches to a spanning forest, so it emits fewer edges than it has rows.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}.")
    bands = np.array_split(np.arange(FINGERPRINT_BYTES), max_distance + 2)
    masks = (
        _byte_mask(np.concatenate(band_pair)) for band_pair in combinations(bands, 2)
    )
    shard_keys = (
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    entries = distinct_fingerprints.select(
        "fingerprint", F.explode(F.array(*shard_keys)).alias("bucket")
    )
    return (
        replicate_to_tiles(entries, "fingerprint", TILE_PART)
        .groupBy("bucket", "tile")
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
        .mapInArrow(
            partial(_build_tile_edges, max_distance), "fingerprint long, other long"
        )
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `document` key, `fingerprint` and the key of its component's `leader`."""
    fingerprints = stage(compute_fingerprints(documents, shingle_words))
    with passing_stages(documents.sparkSession) as step:
        leaders = stage(_find_component_leaders(fingerprints, max_distance, step))
    return lookup_join(
        fingerprints, leaders, "fingerprint", "inner", spread_by=["document"]
    )


def _find_component_leaders(
    rows: DataFrame, max_distance: int, step: Stage
) -> DataFrame:
    """Find the `leader` of each distinct fingerprint, deduplicating before any comparison."""
    sort_key = F.struct(F.isnull("document.doc_id").alias("unnamed"), "document")
    distinct_fingerprints = step(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance), step
    )
    with_roots = step(
        distinct_fingerprints.join(
            roots, F.col("fingerprint") == F.col("node"), "left"
        ).selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
    )
    leaders = with_roots.groupBy("root").agg(F.min("first").document.alias("leader"))
    with_leaders = lookup_join(
        with_roots, leaders, "root", "inner", spread_by=["fingerprint"]
    )
    return with_leaders.select("fingerprint", "leader")


def _byte_mask(positions: np.ndarray) -> int:
    return int.from_bytes(
        [255 * (i in positions) for i in range(FINGERPRINT_BYTES)],
        "little",
        signed=True,
    )


def _compute_majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each list, given flattened `hashes` and list `sizes`."""
    fingerprints = np.zeros(len(sizes), np.int64)
    non_empty = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    bit_counts = np.stack(
        [np.add.reduceat((hashes >> bit) & 1, starts) for bit in range(64)], axis=1
    )
    bits = np.packbits(
        2 * bit_counts > sizes[non_empty, None], axis=1, bitorder="little"
    )
    fingerprints[non_empty] = bits.view("<i8").ravel()
    return fingerprints


def _compute_simhashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, offsets = flatten_list_array(batch["hashes"])
        sizes = np.diff(offsets)
        fingerprints = np.zeros(len(batch), np.int64)
        for row_slice in runs(sizes, MAX_HASHES_PER_SLICE):
            fingerprints[row_slice] = _compute_majority_bits(
                hashes[offsets[row_slice.start] : offsets[row_slice.stop]],
                sizes[row_slice],
            )
        yield batch.drop_columns("hashes").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def find_near_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs of a tile's fingerprints within `max_distance` bits."""
    fingerprints = fingerprints.view(np.uint64)
    terms = (
        fingerprints.view(np.uint8).reshape(-1, FINGERPRINT_BYTES)
        + 256 * np.arange(FINGERPRINT_BYTES)
    ).ravel()
    order = np.argsort(terms)
    posting_offsets = np.flatnonzero(
        np.diff(terms[order], prepend=-1, append=-1)
    ).tolist()
    postings = order // FINGERPRINT_BYTES
    shared_bytes = np.zeros((len(fingerprints), len(fingerprints)), np.uint8)
    for start, stop in pairwise(posting_offsets):
        if stop - start > 1:
            posting_list = postings[start:stop]
            shared_bytes[posting_list[:, None], posting_list] += 1
    left, right = np.nonzero(shared_bytes >= FINGERPRINT_BYTES - max_distance)
    is_match = (left < right) & (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    return left[is_match], right[is_match]


def _find_local_components(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each of `count` nodes with the lowest index in its connected component."""
    labels = np.arange(count)
    while (labels[left] != labels[right]).any():
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _build_tile_edges(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, offsets = flatten_list_array(batch["members"])
        nodes, roots = members.copy(), members.copy()
        for start, stop in pairwise(offsets.tolist()):
            tile = nodes[start:stop] = np.sort(members[start:stop])
            roots[start:stop] = tile[
                _find_local_components(len(tile), *find_near_pairs(tile, max_distance))
            ]
        is_edge = nodes != roots
        yield pa.record_batch({"fingerprint": nodes[is_edge], "other": roots[is_edge]})
