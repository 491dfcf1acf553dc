"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import compress, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Shared = TypeVar("Shared")

# Tasks process about this much text at a time, which bounds the size of their temporary arrays.
SLICE_BYTES = 4 << 20
MEMO_WORDS = 600_000
MAX_CACHE_BYTES = 32 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in the flattened array, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent item's index for each element of the flattened array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def runs(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive items into slices that exceed `target_size` by less than their last item."""
    slice_ids = sizes_to_offsets(sizes)[:-1] // target_size
    boundaries = np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
    return (slice(*pair) for pair in pairwise(boundaries.tolist()))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    return runs(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `SLICE_BYTES` of `text`, keeping each text intact."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in iter_text_slices(batch["text"]))


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of `strings`, which must not contain nulls."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of `values`, split at the element `offsets`."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and offsets, the inverse of `to_list_array`. Null lists count as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode the words.

    Returns the distinct words and, for each word occurrence in order, its dictionary index and
    the index of its text.
    """
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_word)
    return encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()


def cache_per_worker(
    spark: SparkSession, build: Callable[[], Shared]
) -> Callable[[], Shared]:
    """Return a function that calls `build` once per Python worker and caches the result.

    A worker loads a broadcast variable only once, so its tasks can use one to share objects that
    are expensive to initialize.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_build() -> Shared:
        if not cache.value:
            cache.value.append(build())
        return cache.value[0]

    return get_or_build


class WordTokenCache:
    """Tokenizes texts word by word, caching the token ids of each word until the cache is full.

    Frequent words appear early, so a bounded cache serves nearly all lookups. `encode_words` maps
    a binary array of distinct words to lists of 32-bit token ids.
    """

    def __init__(self, encode_words: Callable[[pa.BinaryArray], pa.ListArray]):
        self._encode = encode_words
        self._ids = {}
        self._bytes = 0

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray, word_boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and their offsets.

        `offsets` splits `symbols` into texts, and `word_boundaries` splits those into words.
        """
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[offsets] = is_boundary[word_boundaries] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = to_binary_array(symbols, boundaries).dictionary_encode()
        data, byte_offsets = get_string_buffers(
            self._packed_ids(encoded.dictionary).take(encoded.indices)
        )
        return (
            data.view(np.int32),
            byte_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _packed_ids(self, words: pa.BinaryArray) -> pa.BinaryArray:
        keys = words.to_numpy(zero_copy_only=False).tolist()
        cached_ids = pa.array(list(map(self._ids.get, keys)), pa.binary())
        if not cached_ids.null_count:
            return cached_ids
        is_miss = cached_ids.is_null()
        new_words = words.filter(is_miss)
        new_ids = to_binary_array(*flatten_list_array(self._encode(new_words)))
        if len(self._ids) < MEMO_WORDS and self._bytes < MAX_CACHE_BYTES:
            self._bytes += new_words.nbytes + new_ids.nbytes
            new_keys = compress(keys, is_miss.to_numpy(zero_copy_only=False).tolist())
            self._ids.update(zip(new_keys, new_ids.to_numpy(zero_copy_only=False)))
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)
