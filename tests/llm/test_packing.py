"""Test best-two-fit against a naive reference, and packed sequences against source documents."""

import itertools
import random
from collections import Counter

import pytest

from ordermill.llm.packing import best_two_fit, pack_documents, assemble_sequences
from ordermill.llm.queries import BYTE_BPE_FILE
from ordermill.llm.tokenizer import Vocabulary, resolve_tokenizer_path
from tests.llm.corpus import (
    MANY_PARTITIONS,
    EDGE_CASE_ROWS,
    make_documents,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)
from tests.support import settings


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(resolve_tokenizer_path(BYTE_BPE_FILE), end_id=2)


def _reference_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = list(lengths), []
    while remaining:
        current_bin = []
        for length in sorted(remaining, reverse=True):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = itertools.combinations(sorted(remaining, reverse=True), 2)
        swap_candidates = [
            pair for pair in pairs if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if swap_candidates and len(current_bin) > 1:
            remaining.append(current_bin.pop())
            for length in max(swap_candidates, key=lambda pair: (sum(pair), pair[1])):
                current_bin.append(length)
                remaining.remove(length)
        bins.append(current_bin)
    return bins


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert list(best_two_fit([5, 4, 3, 3, 3, 2], 10)) == [[5, 3, 2], [4, 3, 3]]


def test_count_based_packing_matches_per_item_reference():
    rng = random.Random(0)
    for _ in range(300):
        distinct_lengths = rng.sample(range(1, 51), rng.randint(1, 12))
        lengths = rng.choices(distinct_lengths, k=rng.randint(0, 60))
        assert list(best_two_fit(lengths, 50)) == _reference_packing(lengths, 50)


def test_sequences_contain_each_piece_once_with_little_unused_capacity(
    spark, vocabulary
):
    records = [
        *EDGE_CASE_ROWS,
        *((i, generate_text(i, i % 70)) for i in range(10, 600)),
    ]
    expected = Counter()
    for doc_id, text in records:
        ids = reference_token_ids(text, 2)
        bounds = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        for piece_index, (start, stop) in enumerate(itertools.pairwise(bounds)):
            expected[
                doc_id, piece_index, start, stop - start, tuple(ids[start:stop])
            ] += 1

    with settings(spark, MANY_PARTITIONS):
        corpus_df = make_documents(spark, records)
        packed_df = pack_documents(corpus_df, vocabulary, capacity=64, shard_pieces=250)
        pieces = packed_df.collect()
        sequences = {row[0]: row for row in assemble_sequences(packed_df).collect()}
    assert (
        Counter((*row[:4], tuple(unpack_token_ids(row.ids))) for row in pieces)
        == expected
    )
    for row in pieces:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
    assert len({(row.sequence_id, row.offset) for row in pieces}) == len(pieces)
    assert max(len(row.ids) for row in sequences.values()) == 4 * 64
    assert len(sequences) <= sum(row.length for row in pieces) / 64 + 10


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        assemble_sequences(
            pack_documents(make_documents(spark, []), vocabulary)
        ).collect()
        == []
    )
