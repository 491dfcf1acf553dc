"""Encode documents as SentencePiece ids, and decode them again.

The sentencepiece library only reads the model file and normalizes text. Texts fall into words
wherever two characters meet that stand side by side in no piece, so no path through the lattice is
lost. Each task runs the batched Viterbi of `piece_lattice` once for each distinct word.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ordermill.llm.batches import (
    SLICE_BYTES,
    WordTokenCache,
    to_binary_array,
    to_list_array,
    flatten_list_array,
    sizes_to_offsets,
    get_string_buffers,
    runs,
    split_text_batches,
)
from ordermill.llm.corpus import select_id_and_text
from ordermill.llm.piece_lattice import (
    NO_PIECE,
    MergeLattice,
    UnigramLattice,
    code_points,
)

# SentencePiece's sign for a space, and what it prints for the unknown piece.
SPACE = "▁"
UNKNOWN_SURFACE = " ⁇ "
LATTICE_CHARACTERS = 1 << 17
# The first code points that take two, three and four bytes in UTF-8.
UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)
_PAIR_SLOTS = 1 << 20


def _hash_char_pairs(characters: np.ndarray) -> np.ndarray:
    return (characters[:-1] * np.uint32(40_503) + characters[1:]) & np.uint32(
        _PAIR_SLOTS - 1
    )


class SentencePieceModel:
    """A unigram or BPE model without user-defined symbols. It travels with the tasks."""

    def __init__(self, path: str):
        self._library = library = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        pieces, surfaces, byte_ids = {}, [], {}
        for number in range(library.get_piece_size()):
            piece = library.id_to_piece(number)
            if library.is_byte(number):
                surfaces.append(bytes([int(piece.strip("<>"), 16)]))
                byte_ids[surfaces[-1]] = number
            elif library.is_unknown(number):
                surfaces.append(UNKNOWN_SURFACE.encode())
            elif library.is_control(number):
                surfaces.append(b"")
            else:
                surfaces.append(piece.encode())
                pieces[piece] = number, library.get_score(number)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._byte_ids = np.array(
            [number for _, number in sorted(byte_ids.items())], np.int32
        )
        self._prefix = SPACE if library.normalize("a").startswith(SPACE) else ""
        # A BPE model's scores are negated ranks, where a unigram model's are log probabilities.
        ranked = all(score.is_integer() for _, score in pieces.values())
        self._lattice = (MergeLattice if ranked else UnigramLattice)(
            pieces, library.unk_id()
        )
        self._can_join = np.zeros(_PAIR_SLOTS, bool)
        self._can_join[_hash_char_pairs(code_points("\0".join(pieces)))] = True

    def encode(
        self, batch: pa.Array, memo: WordTokenCache | None = None
    ) -> pa.ListArray:
        """The ids of each text. Pass one `WordMemo(model.encode_words)` for a series of batches."""
        normal = [self._library.normalize(text) for text in batch.to_pylist()]
        characters = code_points("".join(normal))
        cuts = np.flatnonzero(~self._can_join[_hash_char_pairs(characters)]) + 1
        memo = memo or WordTokenCache(self.encode_words)
        return to_list_array(
            *memo.encode(characters, sizes_to_offsets(list(map(len, normal))), cuts)
        )

    def decode(self, batch: pa.ListArray) -> pa.Array:
        """The text of each list of ids."""
        ids, offsets = flatten_list_array(batch)
        valid = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._lattice.unknown_id
        )
        data, bounds = get_string_buffers(self._surfaces.take(valid.astype(np.int32)))
        joined = to_binary_array(data, bounds[offsets]).to_pylist()
        marked = (
            text.decode(errors="replace").removeprefix(self._prefix) for text in joined
        )
        return pa.array([text.replace(SPACE, " ") for text in marked], pa.string())

    def encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """The ids of words in UTF-32, which go through the lattice in groups of equal length."""
        data, offsets = get_string_buffers(words)
        characters = data.view("<u4")
        offsets = offsets // 4
        lengths = np.diff(offsets)
        ends = np.empty(len(characters), np.int32)
        for length in np.unique(lengths):
            starts = offsets[:-1][lengths == length]
            for run in runs(np.full(len(starts), length), LATTICE_CHARACTERS):
                places = starts[run, None] + np.arange(length)
                ends[places] = self._lattice.best_paths(characters[places])

        unknown = ends == self._lattice.unknown_id
        sizes = (ends != NO_PIECE).astype(np.int64)
        if not len(self._byte_ids):
            return to_list_array(
                np.repeat(ends, sizes), sizes_to_offsets(sizes)[offsets]
            )
        sizes[unknown] += np.searchsorted(
            UTF8_LENGTH_THRESHOLDS, characters[unknown], "right"
        )
        spelled = characters[unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(ends, sizes)
        ids[np.repeat(unknown, sizes)] = self._byte_ids[
            np.frombuffer(spelled, np.uint8)
        ]
        return to_list_array(ids, sizes_to_offsets(sizes)[offsets])


def encode_documents(documents: DataFrame, model: SentencePieceModel) -> DataFrame:
    """One row for each row of `documents`, whatever its id, computed without a shuffle.

    It has the `doc_id`, `n_tokens`, the `ids`, and `round_trip`: whether they decode to exactly the
    text. That fails only where the model loses something, such as a literal U+2581, which returns
    as a space. A null text is empty and has no ids. A character outside the vocabulary is spelled
    in bytes if the model has them, and is one unknown piece if not.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordTokenCache(model.encode_words)
        for batch in split_text_batches(batches):
            ids = model.encode(batch["text"], memo)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                    "ids": ids,
                    "round_trip": pc.equal(model.decode(ids), batch["text"]),
                }
            )

    schema = "doc_id long, n_tokens long, ids array<int>, round_trip boolean"
    return select_id_and_text(documents).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Each row's `doc_id` and the `text` of its `ids`.

    Null `ids` give an empty text, and control pieces give nothing. A null or invalid id counts as
    the unknown piece, and bytes that aren't UTF-8 become the replacement character.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for part in (batch[run] for run in runs(sizes, SLICE_BYTES // 4)):
                yield pa.record_batch(
                    {"doc_id": part["doc_id"], "text": model.decode(part["ids"])}
                )

    rows = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<long>")
    )
    return rows.mapInArrow(decode, "doc_id long, text string")
