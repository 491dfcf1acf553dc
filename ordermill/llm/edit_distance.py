"""A banded bit-parallel edit distance check, as a Spark expression.

Implements Myers' algorithm with the diagonal band of Hyyrö, "A bit-vector algorithm for computing
Levenshtein and Damerau edit distances" (2003). One 64-bit word holds the deltas between the cells
of a DP matrix column that lie within the band, so strings of any length take one step per character.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.llm.corpus import bind_once, index_range

# The band has 2 * max_edits + 1 bits, and the sum of two bands must fit a signed 64-bit word.
MAX_EDITS = 30


def within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two strings is at most `max_edits`."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"The number of edits must be between 0 and {MAX_EDITS}.")
    pair = F.struct(left.alias("a"), right.alias("b"))
    # Trimming from both ends leaves the strings reversed, which doesn't change their distance.
    trimmed = bind_once(
        bind_once(bind_once(pair, _strip_common_prefix), _reverse_pair),
        _strip_common_prefix,
    )
    distance = bind_once(
        bind_once(trimmed, _to_char_arrays),
        lambda chars: _banded_distance(chars.a, chars.b, max_edits),
    )
    return (F.abs(F.length(left) - F.length(right)) <= max_edits) & (
        distance <= max_edits
    )


def _transform_pair(pair: Column, func) -> Column:
    return F.struct(func(pair.a).alias("a"), func(pair.b).alias("b"))


def _reverse_pair(pair: Column) -> Column:
    return _transform_pair(pair, F.reverse)


def _to_char_arrays(pair: Column) -> Column:
    return _transform_pair(pair, lambda text: F.array_remove(F.split(text, ""), ""))


def _strip_common_prefix(pair: Column) -> Column:
    """Remove the common prefix from both strings, finding its length by binary search."""
    min_length = F.least(F.length(pair.a), F.length(pair.b))
    bits = F.sequence(F.length(F.bin(min_length)) - 1, F.lit(0), F.lit(-1))

    def extend_prefix(prefix_length: Column, bit: Column) -> Column:
        candidate = prefix_length + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.left(pair.a, candidate) == F.left(pair.b, candidate), candidate
        ).otherwise(prefix_length)

    return bind_once(
        F.aggregate(bits, F.lit(0), extend_prefix),
        lambda prefix_length: _transform_pair(
            pair, lambda text: F.substr(text, prefix_length + 1)
        ),
    )


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def _banded_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Compute the edit distance of two character arrays, exact up to `max_edits`.

    Larger distances return some value above `max_edits`. In column j, bit t represents row
    j - max_edits + t. `up` and `down` mark the cells with a vertical delta of +1 and -1. The cost
    is tracked along the diagonal that ends in the last cell. It never decreases there, so the
    remaining steps short-circuit once it exceeds `max_edits`.
    """
    band_mask = F.lit((1 << 2 * max_edits + 1) - 1).cast("long")
    padding_mask = F.lit((1 << max_edits) - 1).cast("long")
    length_diff = F.size(a) - F.size(b)

    def bitwise_nor(*masks: Column) -> Column:
        return _bitwise_or_all(*masks).bitwiseXOR(band_mask)

    def make_state(up: Column, down: Column, cost: Column) -> Column:
        return F.struct(up.alias("up"), down.alias("down"), cost.alias("cost"))

    def advance(state: Column, j: Column) -> Column:
        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry_mask = (match_mask.bitwiseAND(state.up) + state.up).bitwiseXOR(
                state.up
            )
            return _bitwise_or_all(carry_mask, match_mask, state.down).bitwiseAND(
                band_mask
            )

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = _bitwise_or_all(
                state.down, bitwise_nor(diagonal_zero, state.up)
            )
            horizontal_neg = diagonal_zero.bitwiseAND(state.up)
            shifted = F.shiftright(diagonal_zero, 1)
            cost = state.cost + 1 - F.bit_get(diagonal_zero, max_edits + length_diff)
            return make_state(
                _bitwise_or_all(horizontal_neg, bitwise_nor(shifted, horizontal_pos)),
                shifted.bitwiseAND(horizontal_pos),
                cost,
            )

        match_bits = (
            F.shiftleft(
                F.get(a, j + (bit - max_edits)).eqNullSafe(F.get(b, j)).cast("long"),
                bit,
            )
            for bit in range(2 * max_edits + 1)
        )
        next_state = bind_once(
            bind_once(_bitwise_or_all(*match_bits), compute_diagonal_zero),
            compute_next_state,
        )
        return F.when(state.cost > max_edits, state).otherwise(next_state)

    initial_state = make_state(
        bitwise_nor(padding_mask), padding_mask, F.abs(length_diff)
    )
    return F.aggregate(index_range(F.size(b)), initial_state, advance).cost
