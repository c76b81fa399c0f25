"""Array helpers for executor-side kernels: word splitting, hashing and text normalisation.

The texts of a slice are concatenated into one array, where text ``i`` occupies ``offsets[i]:offsets[i + 1]``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = ord(" ")


class HashedWords(NamedTuple):
    """The 64-bit hash of each word, with its start and end positions in the symbol array."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


class NormalisedTexts(NamedTuple):
    """The code points of normalised texts, and the position of each in its original text."""

    codes: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ mixed >> 31


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` unsigned values, keeping their dtype. The high bits are best mixed."""
    multiplier = 0xD6E8FEB86659FD93 & np.iinfo(values.dtype).max
    hashes = np.ones(max(len(values) - width + 1, 0), values.dtype)
    for offset in range(width):
        hashes += values[offset : offset + len(hashes)]
        hashes *= multiplier
    return hashes


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings or binaries, and their offsets."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(symbols: np.ndarray, offsets: np.ndarray) -> HashedWords:
    """Split bytes or code points on ASCII whitespace and compute a multilinear hash of each word."""
    in_word = (symbols != SPACE) & ((symbols < ord("\t")) | (symbols > ord("\r")))
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = ~(in_word[:-1] & in_word[1:])
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1

    lengths = ends - starts
    terms = splitmix64(np.arange(lengths.max(initial=0))).take(
        concat_ranges(0, lengths)
    )
    terms *= symbols[in_word] + np.uint32(1)
    hashes = splitmix64(np.add.reduceat(terms, np.cumsum(lengths) - lengths))
    return HashedWords(hashes, starts, ends, np.searchsorted(starts, offsets))


def normalise(texts: list[str]) -> NormalisedTexts:
    """Lowercase texts and collapse each non-alphanumeric run to one space, dropping leading runs."""
    offsets = np.cumsum([0, *map(len, texts)])
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.intp)
    lookup_table = np.bincount(codes).astype(np.uint32)
    for code in np.flatnonzero(lookup_table).tolist():
        lookup_table[code] = ord(chr(code).lower()[0]) if chr(code).isalnum() else SPACE
    codes = lookup_table.take(codes)

    in_word = codes != SPACE
    follows_word = np.concatenate([[False], in_word])
    follows_word[offsets] = False
    kept_indices = np.flatnonzero(in_word | follows_word[:-1])
    new_offsets = np.searchsorted(kept_indices, offsets)
    return NormalisedTexts(
        codes.take(kept_indices),
        kept_indices - np.repeat(offsets[:-1], np.diff(new_offsets)),
        new_offsets,
    )
