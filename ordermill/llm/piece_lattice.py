"""Batched Viterbi decoding over a SentencePiece vocabulary.

Words of the same length are decoded together. At each position, the hashes of the substrings ending
there are looked up in the sorted piece hashes, and an argmax over the matching pieces gives each
word its backpointer.

In a unigram vocabulary, scores are log probabilities and the best path is the tokenization. In a
BPE vocabulary, scores are merge priorities, so summing them would produce different token ids from
those the model was trained on. However, a sequence is a valid BPE tokenization if and only if every
adjacent pair of tokens is unchanged when retokenized in isolation (Berglund and van der Merwe,
2023). BPE transitions therefore cost 0 if they satisfy this rule and are disallowed otherwise,
which leaves the canonical tokenization as the only path.
"""

from collections.abc import Mapping

import numpy as np

NO_PIECE = -1
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_VERDICT_BITS = 20


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_piece(piece: str) -> int:
    hash_value = 0
    for character in piece:
        hash_value = (hash_value * int(_HASH_BASE) + ord(character) + 1) % 2**64
    return hash_value


class UnigramLattice:
    """Viterbi lattice for a unigram vocabulary.

    `pieces` maps each piece to its id and score. Out-of-vocabulary characters map to `unknown_id`.
    """

    def __init__(self, pieces: Mapping[str, tuple[int, float]], unknown_id: int):
        ids, scores = map(np.array, zip(*pieces.values()))
        self.unknown_id = unknown_id
        self.longest = max(map(len, pieces))
        # Lookup tables indexed by id have an extra sentinel slot at the end for `NO_PIECE`.
        self.size = max(ids.max(), unknown_id) + 2
        self.scores = np.full(self.size, -np.inf)
        self.scores[ids], self.scores[unknown_id] = scores, scores.min() - 10
        self.lengths = np.ones(self.size, np.int64)
        self.lengths[ids] = list(map(len, pieces))
        self.hashes = np.zeros(self.size, np.uint64)
        self.hashes[ids] = np.array(list(map(_hash_piece, pieces)), np.uint64)
        self._key_ids = ids[np.argsort(self.hashes[ids])]
        self._keys = self.hashes[self._key_ids]

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the piece id for each hash, returning `NO_PIECE` where there is no match."""
        indices = np.minimum(np.searchsorted(self._keys, hashes), len(self._keys) - 1)
        return np.where(self._keys[indices] == hashes, self._key_ids[indices], NO_PIECE)

    def step_scores(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return the score of each transition from `prev_ids` to `piece_ids`."""
        return self.scores[piece_ids]

    def best_paths(self, words: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding on words given as rows of code points.

        The result holds each piece's id at its last character, and `NO_PIECE` elsewhere.
        """
        num_words, length = words.shape
        rows = np.arange(num_words)
        best_scores = np.zeros((num_words, length + 1))
        backpointers = np.full((num_words, length + 1), NO_PIECE, np.int32)
        # Column n of `hashes` holds the rolling hash of the last n characters.
        hashes = np.zeros((num_words, self.longest + 1), np.uint64)
        for end in range(length):
            max_length = min(end + 1, self.longest)
            hashes[:, 1 : max_length + 1] = hashes[:, :max_length] * _HASH_BASE + (
                words[:, end, None] + 1
            )
            piece_ids = self.probe(hashes[:, 1 : max_length + 1])
            piece_ids[piece_ids[:, 0] == NO_PIECE, 0] = self.unknown_id
            starts = np.s_[
                :, end : end - max_length if max_length <= end else None : -1
            ]
            path_scores = best_scores[starts] + self.step_scores(
                backpointers[starts], piece_ids
            )
            best_indices = path_scores.argmax(axis=1)
            best_scores[:, end + 1], backpointers[:, end + 1] = (
                path_scores[rows, best_indices],
                piece_ids[rows, best_indices],
            )

        paths = np.full((num_words, length), NO_PIECE, np.int32)
        ends = np.full(num_words, length)
        while len(rows):
            piece_ids = paths[rows, ends - 1] = backpointers[rows, ends]
            ends = ends - self.lengths[piece_ids]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return paths


class MergeLattice(UnigramLattice):
    """Viterbi lattice for a BPE vocabulary, where scores are merge priorities."""

    def __init__(self, pieces: Mapping[str, tuple[int, float]], unknown_id: int):
        super().__init__(pieces, unknown_id)
        # Merge history of each piece, starting from its characters: the first and last symbol
        # before each merge step, and the priority of that merge.
        self._firsts, self._lasts = np.zeros((2, self.size, self.longest), np.int32)
        self._priorities = np.full((self.size, self.longest), -np.inf)
        self._reachable = np.arange(self.size) == unknown_id
        for piece, (piece_id, _) in pieces.items():
            if all(character in pieces for character in piece):
                self._reachable[piece_id] = self._record_merges(
                    piece_id, list(piece), pieces
                )
        self._verdicts = None

    def _record_merges(
        self, piece_id: int, symbols: list[str], pieces: Mapping
    ) -> bool:
        """Apply and record BPE merges, leftmost first on ties. Return whether one symbol remains."""
        for step in range(len(symbols)):
            self._firsts[piece_id, step] = pieces[symbols[0]][0]
            self._lasts[piece_id, step] = pieces[symbols[-1]][0]
            bigrams = [left + right for left, right in zip(symbols, symbols[1:])]
            merges = [
                (pieces[bigram][1], -i)
                for i, bigram in enumerate(bigrams)
                if bigram in pieces
            ]
            if not merges:
                break
            self._priorities[piece_id, step], neg_index = max(merges)
            symbols[-neg_index : 2 - neg_index] = [bigrams[-neg_index]]
        return len(symbols) == 1

    def step_scores(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        is_allowed = self._reachable[piece_ids]
        could_merge = (
            is_allowed
            & (piece_ids != self.unknown_id)
            & (prev_ids != self.unknown_id)
            & (prev_ids != NO_PIECE)
        )
        pair_keys = (
            piece_ids[could_merge].astype(np.int64) * self.size + prev_ids[could_merge]
        )
        is_allowed[could_merge] = self._remembered(pair_keys)
        return np.where(is_allowed, 0.0, -np.inf)

    def _remembered(self, pair_keys: np.ndarray) -> np.ndarray:
        """Memoize `_stay_apart` in a fixed-size cache whose slots hold a pair key and its result."""
        if self._verdicts is None:
            self._verdicts = np.full(1 << _VERDICT_BITS, -1)
        slots = (pair_keys.astype(np.uint64) * _HASH_BASE) >> np.uint64(
            64 - _VERDICT_BITS
        )
        entries = self._verdicts[slots]
        is_cache_miss = entries >> 1 != pair_keys
        if is_cache_miss.any():
            uncached_keys, inverse = np.unique(
                pair_keys[is_cache_miss], return_inverse=True
            )
            right, left = np.divmod(uncached_keys, self.size)
            entries[is_cache_miss] = (
                2 * uncached_keys + self._stay_apart(left, right)
            )[inverse]
            self._verdicts[slots[is_cache_miss]] = entries[is_cache_miss]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and return True where no cross-boundary merge takes priority."""
        is_valid_pair = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pending):
            tail = self._lasts[left, left_step]
            head = self._firsts[right, right_step]
            shifted_tail_hash = self.hashes[tail] * _HASH_BASE ** self.lengths[
                head
            ].astype(np.uint64)
            boundary_priority = self.scores[
                self.probe(shifted_tail_hash + self.hashes[head])
            ]
            left_priority = self._priorities[left, left_step]
            right_priority = self._priorities[right, right_step]
            crosses_boundary = (boundary_priority > left_priority) & (
                boundary_priority >= right_priority
            )
            is_valid_pair[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_priority, right_priority) > -np.inf
            )
            left_step = (left_step + (left_priority >= right_priority))[is_active]
            right_step = (right_step + (left_priority < right_priority))[is_active]
            left = left[is_active]
            right = right[is_active]
            pending = pending[is_active]
        return is_valid_pair
