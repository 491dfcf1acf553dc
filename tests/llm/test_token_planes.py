"""Test that token ids match the reference tokenizer and round-trip through storage."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings

from ordermill.llm import batches
from ordermill.llm.queries import BYTE_BPE_FILE
from ordermill.llm.token_planes import (
    PlaneLayout,
    read_documents,
    read_index,
    read_range,
    write_tokens,
)
from ordermill.llm.tokenizer import DocumentEncoder, Vocabulary, resolve_tokenizer_path
from tests.llm.corpus import (
    MANY_PARTITIONS,
    EDGE_CASE_ROWS,
    make_documents,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)
from tests.support import rows, settings

WHITESPACE = " \n\t\r\x0b\x1c\x85\xa0\u2003\u3000"
FRAGMENTS = [*WHITESPACE, *".,!'aé1€漢😀", "'s", "'ll", "the", "<|endoftext|>"]
EDGE_CASE_TEXT = strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(resolve_tokenizer_path(BYTE_BPE_FILE), end_id=0)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return DocumentEncoder(vocabulary)


def _encode(encoder: DocumentEncoder, texts: list[str]) -> list[list[int]]:
    return batches.to_list_array(
        *encoder.encode(pa.array(texts, pa.string()))
    ).to_pylist()


@hypothesis_settings(max_examples=400, deadline=None, derandomize=True)
@given(strategies.lists(EDGE_CASE_TEXT, min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert _encode(encoder, texts) == [reference_token_ids(text, 0) for text in texts]


def test_full_word_cache_does_not_affect_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(batches, "MEMO_WORDS", 5)
    small_cache_encoder = DocumentEncoder(vocabulary)
    for text in (generate_text(seed, 50) for seed in range(3)):
        assert _encode(small_cache_encoder, [text]) == [reference_token_ids(text, 0)]


def test_supports_word_bpe_vocabulary():
    filename = "word_bpe_49k.json"
    texts = ["Two  Words.", ""]
    word_bpe_encoder = DocumentEncoder(
        Vocabulary.from_file(resolve_tokenizer_path(filename), end_id=7)
    )
    assert _encode(word_bpe_encoder, texts) == [
        reference_token_ids(text, 7, filename) for text in texts
    ]


def test_planes_hold_one_byte_or_bit_of_every_id():
    block = np.array([1, 0x0302, 2**32 - 1], "<u4")
    byte_layout = PlaneLayout(plane_bits=8)
    bit_layout = PlaneLayout(plane_bits=1)
    assert byte_layout.shuffle(block).tolist() == [
        [1, 2, 255],
        [0, 3, 255],
        [0, 0, 255],
        [0, 0, 255],
    ]
    assert bit_layout.shuffle(block)[:3].tolist() == [
        [0b10100000],
        [0b01100000],
        [0b00100000],
    ]
    for layout in (byte_layout, bit_layout):
        assert layout.unshuffle(layout.shuffle(block), 3).tolist() == block.tolist()


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_documents_and_ranges_round_trip_in_doc_id_order(
    spark, vocabulary, tmp_path, monkeypatch, plane_bits
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 2000)
    records = [*((i, generate_text(i, i)) for i in range(90, 10, -1)), *EDGE_CASE_ROWS]
    output_dir = str(tmp_path / "tokens")
    with settings(spark, MANY_PARTITIONS):
        write_tokens(
            make_documents(spark, records),
            output_dir,
            vocabulary,
            PlaneLayout(101, plane_bits),
        )

    stored_docs = read_documents(spark, output_dir).orderBy("start").collect()
    token_stream = []
    for row in stored_docs:
        assert (row.start, row.n_tokens) == (len(token_stream), len(row.ids) // 4)
        token_stream += unpack_token_ids(row.ids)
    assert [row.doc_id for row in stored_docs] == [
        row[0] for row in rows(make_documents(spark, records))
    ]
    expected = sorted(
        (str(doc_id), reference_token_ids(text, 0)) for doc_id, text in records
    )
    assert (
        sorted((str(row.doc_id), unpack_token_ids(row.ids)) for row in stored_docs)
        == expected
    )

    index = read_index(spark, output_dir).collect()
    assert len(index) > len({chunk.shard for chunk in index}) > 1
    for start, stop in [
        (100, 102),
        (len(token_stream) - 5000, len(token_stream) + 9),
        (5, 5),
    ]:
        chunks = rows(read_range(spark, output_dir, start, stop))
        assert (
            unpack_token_ids(b"".join(ids for _, ids in chunks))
            == token_stream[start:stop]
        )


def test_empty_token_store_is_readable_and_cannot_be_overwritten(
    spark, vocabulary, tmp_path
):
    write_tokens(make_documents(spark, []), str(tmp_path), vocabulary)
    assert read_documents(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_tokens(make_documents(spark, EDGE_CASE_ROWS), str(tmp_path), vocabulary)
