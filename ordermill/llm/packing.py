"""Pack tokenized documents into training sequences using best-two-fit bin packing."""

import math
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    cache_per_worker,
    split_text_batches,
)
from ordermill.llm.corpus import select_id_and_text
from ordermill.llm.tokenizer import DocumentEncoder, Vocabulary
from ordermill.sources.shared import stage

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "sequence_id", "offset", "ids")


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    shard_pieces: int = 50_000,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of up to `capacity` tokens with best-two-fit.

    Only documents longer than `capacity` are split, and only their first piece can be partial.
    Returns one row per piece: `doc_id`, `piece` (0-based), `start` within the document, `length`,
    `sequence_id`, `offset` within the sequence, and `ids` as little-endian uint32 token ids.

    Full pieces are already complete sequences and are never shuffled. The lengths of partial pieces
    are hash-partitioned into shards of about `shard_pieces`, which are packed in parallel.

    Every row is packed, including rows with null or duplicate ids. Null text is treated as empty
    and yields only the EOS token. Pieces of equal length are placed in ascending `doc_id` order.
    """
    encoder = cache_per_worker(
        documents.sparkSession, partial(DocumentEncoder, vocabulary)
    )
    pieces = stage(
        select_id_and_text(documents)
        .mapInArrow(
            partial(_split_documents, encoder, capacity),
            "doc_id long, piece int, start long, length long, ids binary",
        )
        .withColumn("piece_id", F.monotonically_increasing_id())
    )
    partial_pieces = pieces.filter(F.col("length") < capacity)
    num_shards = max(math.ceil(partial_pieces.count() / shard_pieces), 1)
    assignments = (
        partial_pieces.select("piece_id", "doc_id", "length")
        .groupBy(F.pmod(F.xxhash64("piece_id"), F.lit(num_shards)))
        .applyInArrow(
            lambda shard: _pack_shard(shard, capacity),
            "piece_id long, sequence_id long, offset long",
        )
    )
    full_pieces = pieces.filter(F.col("length") == capacity).withColumns(
        {"sequence_id": F.col("piece_id"), "offset": F.lit(0).cast("long")}
    )
    return (
        partial_pieces.join(assignments, "piece_id")
        .unionByName(full_pieces)
        .select(*PIECE_COLUMNS)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`, with `ids` and piece `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class _RemainingLengths:
    """Sorted multiset of the lengths that have not been packed yet."""

    def __init__(self, lengths: Iterable[int]):
        self.counts = Counter(lengths)
        self.lengths = sorted(self.counts)

    def take(self, length: int, count: int = 1) -> None:
        self.counts[length] -= count
        if count and not self.counts[length]:
            del self.lengths[bisect_right(self.lengths, length) - 1]

    def put_back(self, length: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += 1

    def longest(self, free_space: int) -> int | None:
        """Return the largest length that fits in `free_space`, or None if none fits."""
        num_fitting = bisect_right(self.lengths, free_space)
        return self.lengths[num_fitting - 1] if num_fitting else None

    def tightest_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the pair of lengths that best fills `free_space`, preferring balanced pairs on ties."""
        best_pair = ()
        low = 0
        high = bisect_right(self.lengths, free_space) - 1
        while low < high or (low == high and self.counts[self.lengths[low]] > 1):
            pair = self.lengths[high], self.lengths[low]
            if sum(pair) > free_space:
                high -= 1
            else:
                best_pair = max(pair, best_pair, key=sum)
                low += 1
        return best_pair


def best_two_fit(lengths: Iterable[int], capacity: int) -> Iterator[list[int]]:
    """Pack lengths between 1 and `capacity` into bins, yielding one bin at a time.

    Each bin is filled greedily with the longest item that fits. Its shortest item is then replaced
    by the pair that best fills the resulting gap, if that leaves less free space. The only item in
    a bin is never replaced, since it would need a bin later anyway.
    """
    remaining = _RemainingLengths(lengths)
    while remaining.lengths:
        bin_items, free_space = [], capacity
        while length := remaining.longest(free_space):
            remaining.take(length)
            bin_items.append(length)
            free_space -= length
        pair = (
            remaining.tightest_pair(free_space + bin_items[-1])
            if free_space and len(bin_items) > 1
            else ()
        )
        if sum(pair) > bin_items[-1]:
            remaining.put_back(bin_items.pop())
            for length in pair:
                remaining.take(length)
                bin_items.append(length)
        # Emit identical bins in bulk: the same choices would repeat while these lengths remain.
        bin_counts = Counter(bin_items)
        repeats = min(
            remaining.counts[length] // count for length, count in bin_counts.items()
        )
        for length, count in bin_counts.items():
            remaining.take(length, count * repeats)
        yield from [bin_items] * (1 + repeats)


def _split_documents(
    encoder: Callable[[], DocumentEncoder],
    capacity: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        token_ids, offsets = encoder().encode(batch["text"])
        doc_lengths = np.diff(offsets)
        piece_counts = (doc_lengths - 1) // capacity + 1
        doc_indices = sizes_to_parent_indices(piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
        )
        stop = doc_lengths[doc_indices] - capacity * (
            piece_counts[doc_indices] - 1 - piece_indices
        )
        start = np.maximum(stop - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": start,
                "length": stop - start,
                "ids": to_binary_array(token_ids, sizes_to_offsets(stop - start)),
            }
        )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Assign a shard's pieces to sequences, using each sequence's first `piece_id` as its id."""
    shard = shard.sort_by(
        [(column, "ascending") for column in ("length", "doc_id", "piece_id")]
    )
    bins = list(best_two_fit(shard["length"].to_pylist(), capacity))
    slot_lengths = np.concatenate(bins)
    piece_ids = np.empty(len(slot_lengths), np.int64)
    piece_ids[np.argsort(slot_lengths, kind="stable")] = shard["piece_id"].to_numpy()
    piece_counts = [len(bin_items) for bin_items in bins]
    first_slot = np.repeat(sizes_to_offsets(piece_counts)[:-1], piece_counts)
    slot_offsets = sizes_to_offsets(slot_lengths)
    return pa.table(
        {
            "piece_id": piece_ids,
            "sequence_id": piece_ids[first_slot],
            "offset": slot_offsets[:-1] - slot_offsets[first_slot],
        }
    )
