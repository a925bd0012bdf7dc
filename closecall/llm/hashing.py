"""Vectorised 64-bit hashes that are deterministic across machines and runs."""

import numpy as np

from closecall.llm.packed import lengths_to_offsets, concat_ranges

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = values + GOLDEN_GAMMA
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a zero-padded ``dtype`` window at each byte offset from 0 through ``len(data)``."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each given byte span, reading eight bytes at a time."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    word_counts = np.maximum((lengths + 7) >> 3, 1)
    byte_offsets = concat_ranges(0, word_counts) << 3
    bytes_left = np.repeat(lengths, word_counts) - byte_offsets
    words = byte_windows(data, "<u8")[np.repeat(starts, word_counts) + byte_offsets]
    words &= _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    return np.add.reduceat(
        mix64(mix64(words) + bytes_left.view(np.uint64)),
        lengths_to_offsets(word_counts)[:-1],
    )


def hash_grams(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` bytes, combining shorter n-grams by prefix doubling."""
    gram_length = min(length, 8)
    hashes = mix64(
        byte_windows(data, "<u8")[: len(data) - gram_length + 1]
        & _LOW_BYTE_MASKS[gram_length]
    )
    while gram_length < length:
        step = min(gram_length, length - gram_length)
        combined = hashes[:-step] * GOLDEN_GAMMA
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes, gram_length = combined, gram_length + step
    return hashes
