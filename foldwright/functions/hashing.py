"""Randomness derived from keys, so that row order, file layout and retries cannot change it."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import conv, lit, md5, pmod, substring, xxhash64

from foldwright.functions.expressions import ColumnOrName, as_column

_SAMPLING_RESOLUTION = 1 << 32

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def shuffle_key(keys: Sequence[ColumnOrName], seed: int) -> Column:
    """A number whose order is a random permutation of the keys, different for each seed."""
    return xxhash64(lit(seed), *keys)


def in_random_sample(keys: Sequence[ColumnOrName], share: float, seed: int) -> Column:
    """True for about ``share`` of all keys."""
    draw = pmod(shuffle_key(keys, seed), lit(_SAMPLING_RESOLUTION))
    return draw < round(share * _SAMPLING_RESOLUTION)


def in_numbered_share(
    shuffle_keys: np.ndarray, number: int, share: float
) -> np.ndarray:
    """Within a task: :func:`in_random_share` of some keys followed by a draw's number as text.

    It takes the keys' :func:`shuffle_key` and carries that hash on over up to seven digits.
    """
    text, (one, two, three, _, five) = str(number).encode(), _XXH64_PRIMES

    def mixed(state: np.ndarray, word: int, turn: int) -> np.ndarray:
        state = state ^ (word % 2**64)
        return (state << turn) | (state >> (64 - turn))

    state = shuffle_keys.view(np.uint64) + (five + len(text))
    if len(text) >= 4:
        state = mixed(state, int.from_bytes(text[:4], "little") * one, 23) * two + three
        text = text[4:]
    for byte in text:
        state = mixed(state, byte * five, 11) * one
    state = (state ^ (state >> 33)) * two
    state = (state ^ (state >> 29)) * three
    return (state ^ (state >> 32)) & (_SAMPLING_RESOLUTION - 1) < round(
        share * _SAMPLING_RESOLUTION
    )


def portable_digest(key: ColumnOrName) -> Column:
    """The hexadecimal MD5 of a key's text, which any other tool can reproduce."""
    return md5(as_column(key).cast("string"))


def portable_fold(key: ColumnOrName, folds: int) -> Column:
    """A fold from 0: the first eight digits of :func:`portable_digest`, modulo ``folds``."""
    number = conv(substring(portable_digest(key), 1, 8), 16, 10).cast("bigint")
    return (number % folds).cast("int")
