"""Tokenize text with the tokenizers library, caching token ids to avoid re-encoding words."""

import json
import os
import string
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ordermill.llm.batches import (
    WordTokenCache,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    get_string_buffers,
)

# Stored ids are little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and its end-of-document token id.

    It is serialized with Spark tasks, so only the driver needs the file.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Vocabulary":
        return cls(Path(path).read_text(encoding="utf-8"), end_id)


_BLANK, _CONTROL, _STOP, _ALPHANUMERIC, _STARTS_TWO, _STARTS_THREE = (
    1 << bit for bit in range(6)
)
_BYTES_BY_CLASS = {
    _BLANK: string.whitespace.encode(),
    _CONTROL: bytes(range(ord(" ") + 1)),
    _STOP: b",.;:!?",
    _ALPHANUMERIC: (string.ascii_letters + string.digits).encode(),
    # Lead bytes of the two-byte and three-byte UTF-8 whitespace characters.
    _STARTS_TWO: b"\xc2",
    _STARTS_THREE: b"\xe1\xe2\xe3",
}
_BYTE_CLASS_FLAGS = np.array(
    [
        sum(flag for flag, members in _BYTES_BY_CLASS.items() if byte in members)
        for byte in range(256)
    ],
    np.uint8,
)


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Find UTF-8 byte offsets where the byte-level pre-tokenizer splits regardless of context.

    These are before whitespace that follows non-whitespace, and before a punctuation mark that
    follows a letter or digit.
    """
    flags = _BYTE_CLASS_FLAGS.take(data)
    prev_flags, current_flags = flags[:-1], flags[1:]
    may_follow_whitespace = prev_flags & _CONTROL
    may_follow_whitespace[1:] |= flags[:-2] & _STARTS_TWO
    may_follow_whitespace[2:] |= flags[:-3] & _STARTS_THREE
    is_whitespace_split = (current_flags & _BLANK > 0) & (may_follow_whitespace == 0)
    is_punctuation_split = (current_flags & _STOP > 0) & (
        prev_flags & _ALPHANUMERIC > 0
    )
    return np.flatnonzero(is_whitespace_split | is_punctuation_split) + 1


def _supports_per_word_encoding(definition: dict) -> bool:
    """Check that splitting at `find_safe_split_points` leaves a text's token ids unchanged.

    The tokens must also map exactly onto the bytes of the text.
    """
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].isascii()
            and not (
                _BYTE_CLASS_FLAGS[list(token["content"].encode())] & (_BLANK | _STOP)
            ).any()
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


class DocumentEncoder:
    """Produces the same ids as the library does for whole texts, without adding special tokens.

    With a byte-level BPE vocabulary, each distinct word is encoded only once.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._end_id = vocabulary.end_id
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = None
        if _supports_per_word_encoding(json.loads(vocabulary.definition)):
            token_to_id = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int32)
            self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
            self._memo = WordTokenCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with the end id after each text, and the text offsets."""
        if self._memo:
            data, text_offsets = get_string_buffers(texts)
            ids, offsets = self._memo.encode(
                data, text_offsets, find_safe_split_points(data)
            )
        else:
            ids, offsets = self._encode_texts(texts)
        terminated_ids = np.insert(ids.astype(ID_TYPE), offsets[1:], self._end_id)
        return terminated_ids, offsets + np.arange(len(offsets))

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, np.int32)
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), sizes_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode words in bulk, concatenating them where the pre-tokenizer will split them again."""
        data, offsets = get_string_buffers(words)
        is_batch_boundary = ~np.isin(offsets, find_safe_split_points(data))
        is_batch_boundary[::WORDS_PER_CALL] = True
        ids, _ = self._encode_texts(
            to_binary_array(data, offsets[is_batch_boundary]).cast(pa.string())
        )
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )
