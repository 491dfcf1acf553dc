"""Exchange clustering: find word classes that maximize the likelihood of a class bigram model.

This is the algorithm of Kneser and Ney (1993), distributed as in Uszkoreit and Brants (2008). In
each pass, tasks compute the best class for a subset of the words while all others are held fixed.
The class bigrams are then recounted, and the moves are accepted if the likelihood has improved.

The items being clustered are integer ids called units. Unit 0 is the end-of-text token and the
only member of class 0.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.packed_numbers import pack_numbers, unpack_numbers

END_TOKEN = 0
# Each row holds the outgoing and incoming bigram counts for one block of units.
CONTEXT_SCHEMA = "block int, following binary, preceding binary"
# The number of blocks scales with the corpus size to keep each block small.
MIN_BLOCKS = 64
BLOCK_TOKENS = 1 << 19
PASSES_PER_SWEEP = 3
# Convergence threshold for a sweep's gain, in nats per token (about 1% of perplexity).
MIN_SWEEP_GAIN = 0.01
# Minimum gain for a move, in nats over the whole corpus. Smaller gains only fit noise.
MIN_MOVE_GAIN = 1.0

_MOVE_SCHEMA = pa.schema(
    {"unit": pa.int32(), "target": pa.int32(), "gain": pa.float64()}
)

# Ascending keys (unit in the high 32 bits, neighbour in the low 32 bits) and their counts.
Contexts = tuple[np.ndarray, np.ndarray]


def get_num_blocks(num_tokens: int) -> int:
    return MIN_BLOCKS + num_tokens // BLOCK_TOKENS


def count_contexts(units: np.ndarray, neighbours: np.ndarray) -> Contexts:
    return np.unique(units.astype(np.int64) << 32 | neighbours, return_counts=True)


def build_context_batch(
    left_units: np.ndarray, right_units: np.ndarray, num_blocks: int
) -> pa.RecordBatch:
    """Count the bigrams in a batch of complete texts, returning rows of `CONTEXT_SCHEMA`."""
    nonempty_blocks = np.flatnonzero(np.bincount(right_units % num_blocks))

    def pack_by_block(keys: np.ndarray, counts: np.ndarray) -> list[bytes]:
        block_ids = ((keys >> 32) % num_blocks).astype(np.min_scalar_type(num_blocks))
        order = np.argsort(block_ids, kind="stable")
        parts = np.split(order, np.searchsorted(block_ids[order], nonempty_blocks[1:]))
        return [_pack_contexts(keys[part], counts[part]) for part in parts]

    return pa.record_batch(
        {
            "block": nonempty_blocks.astype(np.int32),
            "following": pack_by_block(*count_contexts(left_units, right_units)),
            "preceding": pack_by_block(*count_contexts(right_units, left_units)),
        }
    )


def merge_contexts(partial_counts: DataFrame) -> DataFrame:
    """Merge partial counts into one row per block, summing incrementally to limit memory use."""
    sorted_counts = partial_counts.repartition("block").sortWithinPartitions("block")
    return sorted_counts.mapInArrow(_merge_block_contexts, CONTEXT_SCHEMA)


def exchange_clustering(
    contexts: DataFrame, num_units: int, num_classes: int, max_sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class and the class bigram count matrix. A sweep visits each unit once."""
    assigned = np.resize(
        np.arange(1, num_classes, dtype=np.min_scalar_type(num_classes)), num_units
    )
    assigned[END_TOKEN] = END_TOKEN
    bigrams = _count_class_bigrams(contexts, assigned, num_classes)
    for sweep in range(max_sweeps):
        prev_log_likelihood = log_likelihood(bigrams)
        for pass_index in range(PASSES_PER_SWEEP):
            block_filter = (
                F.pmod(F.hash("block", F.lit(sweep)), F.lit(PASSES_PER_SWEEP))
                == pass_index
            )
            assigned, bigrams = _run_exchange_pass(
                contexts, block_filter, assigned, bigrams
            )
        if (
            log_likelihood(bigrams) - prev_log_likelihood
            <= MIN_SWEEP_GAIN * bigrams.sum()
        ):
            break
    return assigned, bigrams


def _run_exchange_pass(
    contexts: DataFrame, block_filter: Column, assigned: np.ndarray, bigrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reassign the units matching `block_filter`. If moves conflict, retry with the best half."""
    propose = partial(_propose_moves, assigned, bigrams)
    moves = (
        contexts.where(block_filter)
        .mapInArrow(propose, from_arrow_schema(_MOVE_SCHEMA))
        .toArrow()
    )
    moves = moves.sort_by([("gain", "descending"), ("unit", "ascending")])
    while len(moves):
        reassigned = assigned.copy()
        reassigned[moves["unit"].to_numpy()] = moves["target"].to_numpy()
        new_bigrams = _count_class_bigrams(contexts, reassigned, len(bigrams))
        if (
            log_likelihood(new_bigrams) - log_likelihood(bigrams)
            >= moves["gain"][0].as_py() / 2
        ):
            return reassigned, new_bigrams
        moves = moves[: len(moves) // 2]
    return assigned, bigrams


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood."""
    return _n_log_n(bigrams).sum() - 2 * _n_log_n(bigrams.sum(axis=1)).sum()


def compute_move_gains(
    following: Contexts, preceding: Contexts, assigned: np.ndarray, bigrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the units and the log-likelihood gain of moving each one alone to each class."""
    num_classes = len(bigrams)
    units, outgoing, self_counts = _count_neighbour_classes(
        following, assigned, num_classes
    )
    _, incoming, _ = _count_neighbour_classes(preceding, assigned, num_classes)
    current_classes = assigned[units]
    bigrams = bigrams.astype(float)
    is_current = current_classes[:, None] == np.arange(num_classes)

    gains = _compute_row_gains(bigrams, current_classes, outgoing, incoming)
    gains += _compute_row_gains(bigrams.T, current_classes, incoming, outgoing)
    diag_counts = outgoing + incoming + self_counts
    unit_counts = outgoing.sum(axis=1, keepdims=True) + self_counts
    gains += _n_log_n_delta(bigrams.diagonal() - is_current * diag_counts, diag_counts)
    gains -= 2 * _n_log_n_delta(
        bigrams.sum(axis=1) - is_current * unit_counts, unit_counts
    )
    return units, gains - gains[is_current][:, None]


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)


def _count_neighbour_classes(
    contexts: Contexts, assigned: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the units, their neighbour counts by class (excluding self) and self-bigram counts."""
    keys, counts = contexts
    key_units, neighbours = _split_keys(keys)
    is_first = np.diff(key_units, prepend=-1) > 0
    units = key_units[is_first]
    rows = np.cumsum(is_first) - 1
    flat_indices = rows * (num_classes + 1) + np.where(
        key_units == neighbours, num_classes, assigned[neighbours]
    )
    class_counts = np.bincount(
        flat_indices, counts, len(units) * (num_classes + 1)
    ).reshape(-1, num_classes + 1)
    return units, class_counts[:, :num_classes], class_counts[:, num_classes:]


def _compute_row_gains(
    bigrams: np.ndarray,
    current_classes: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
) -> np.ndarray:
    """Return each class row's off-diagonal gain from adding a unit taken from its current class."""
    current_cells = np.arange(len(current_classes)), current_classes
    cross_class_counts = outgoing.copy()
    cross_class_counts[current_cells] = 0
    gains = _n_log_n_delta(
        bigrams.T[current_classes] - incoming, outgoing[current_cells][:, None]
    )
    for column, counts in enumerate(cross_class_counts.T):
        # Most units share a few small counts, so compute the logarithms once per distinct count.
        unique_counts, inverse = np.unique(counts, return_inverse=True)
        deltas = _n_log_n_delta(bigrams[:, column], unique_counts[:, None])
        deltas[:, column] = 0
        gains += deltas[inverse]
    gains[current_cells] = _n_log_n_delta(
        bigrams[current_classes] - cross_class_counts, cross_class_counts
    ).sum(axis=1)
    return gains


def _split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> 32, keys & 0xFFFFFFFF


def _pack_contexts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    return pack_numbers(np.diff(keys, prepend=0), counts)


def _unpack_contexts(packed: bytes) -> Contexts:
    key_deltas, counts = unpack_numbers(packed)
    return np.cumsum(key_deltas), counts


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _sum_contexts(parts: list[Contexts]) -> Contexts:
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def _merge_block_contexts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block, rows in groupby(_rows(batches), key=itemgetter("block")):
        buffers, num_pending = {"following": [], "preceding": []}, 0
        for row in rows:
            for direction, parts in buffers.items():
                parts.append(_unpack_contexts(row[direction]))
                num_pending += len(parts[-1][0])
            if num_pending > 2 * BLOCK_TOKENS:
                buffers, num_pending = {
                    direction: [_sum_contexts(parts)]
                    for direction, parts in buffers.items()
                }, 0
        totals = {
            direction: [_pack_contexts(*_sum_contexts(parts))]
            for direction, parts in buffers.items()
        }
        yield pa.record_batch({"block": np.array([block], np.int32), **totals})


def _propose_moves(
    assigned: np.ndarray, bigrams: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        following = _unpack_contexts(row["following"])
        preceding = _unpack_contexts(row["preceding"])
        units, gains = compute_move_gains(following, preceding, assigned, bigrams)
        target_classes = 1 + gains[:, 1:].argmax(axis=1)
        best_gains = gains[:, 1:].max(axis=1)
        moves = pa.record_batch(
            [units, target_classes, best_gains], schema=_MOVE_SCHEMA
        )
        yield moves.filter((best_gains > MIN_MOVE_GAIN) & (units != END_TOKEN))


def _count_class_bigrams(
    contexts: DataFrame, assigned: np.ndarray, num_classes: int
) -> np.ndarray:
    def count_partition_bigrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        flat_counts = np.zeros(num_classes * num_classes, np.int64)
        for row in _rows(batches):
            keys, counts = _unpack_contexts(row["following"])
            left_units, right_units = _split_keys(keys)
            np.add.at(
                flat_counts,
                assigned[left_units].astype(np.int64) * num_classes
                + assigned[right_units],
                counts,
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(flat_counts), "count": flat_counts[flat_counts > 0]}
        )

    partial_counts = contexts.select("following").mapInArrow(
        count_partition_bigrams, "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").sum("count")
    bigrams = np.zeros((num_classes, num_classes), np.int64)
    for cell, total in totals.collect():
        bigrams.flat[cell] = total
    return bigrams
