"""Test batched Viterbi segmentation against the sentencepiece library and exhaustive search."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from ordermill.llm.piece_lattice import NO_PIECE, UnigramLattice, code_points
from ordermill.llm.queries import SENTENCEPIECE_MODEL_FILE
from ordermill.llm.sentence_pieces import (
    SentencePieceModel,
    decode_documents,
    encode_documents,
)
from ordermill.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.support import assert_rows, rows


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


def test_unigram_path_is_highest_scoring_segmentation():
    rng = random.Random(0)
    piece_texts = ["a", "b", "ab", "ba", "aa", "aba", "bbb", "abab"]
    pieces = {
        piece: (piece_id, -rng.uniform(1, 5))
        for piece_id, piece in enumerate(piece_texts, start=1)
    }

    def iter_segmentations(word: str):
        if not word:
            yield 0, []
        for piece, (piece_id, score) in [*pieces.items(), ("?", (0, -99))]:
            if word.startswith(piece):
                suffix_paths = iter_segmentations(word[len(piece) :])
                yield from (
                    (score + suffix_score, [piece_id, *ids])
                    for suffix_score, ids in suffix_paths
                )

    for length in (1, 3, 6):
        words = [
            "".join(letters) for letters in itertools.product("ab?", repeat=length)
        ]
        paths = UnigramLattice(pieces, 0).best_paths(
            np.stack(list(map(code_points, words)))
        )
        for word, path in zip(words, paths):
            scores = {tuple(ids): score for score, ids in iter_segmentations(word)}
            assert scores[tuple(path[path != NO_PIECE])] == pytest.approx(
                max(scores.values())
            )


def test_bpe_encoding_and_decoding_match_sentencepiece(model, library):
    rng = random.Random(0)
    fragments = [
        library.decode([piece_id]) for piece_id in range(library.get_piece_size())
    ]
    fragments += [" ", " ", "  ", "\n", "▁", "\0", "\U00010348", "a", "ab"] * 1500
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(4000)]
    texts += [symbol * count for symbol in " a.-=" for count in range(70)]
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [
        library.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_edge_case_rows_round_trip(spark, model, library):
    encoded_df = encode_documents(make_documents(spark, EDGE_CASE_ROWS), model)
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS]
    assert_rows(encoded_df, [(doc_id, len(ids), ids, True) for doc_id, ids in expected])
    expected_texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert_rows(decode_documents(encoded_df, model), expected_texts)
    assert (
        decode_documents(
            encode_documents(make_documents(spark, []), model), model
        ).collect()
        == []
    )


def test_flags_lossy_encoding_and_decodes_invalid_ids(spark, model):
    assert (
        not encode_documents(make_documents(spark, [(1, "a▁b")]), model)
        .first()
        .round_trip
    )
    # The ids are corrupted on purpose: control pieces, a lone byte, and ids outside the vocabulary.
    corrupted_df = spark.sql(
        "VALUES (1, NULL), (2, array(1, 258, 2)), (3, array(NULL, -1, 99999))"
    )
    decoded_df = decode_documents(corrupted_df.toDF("doc_id", "ids"), model)
    assert rows(decoded_df) == [(1, ""), (2, "�"), (3, " ⁇ " * 3)]
