"""Tokenize batches of texts into hashed words, lines and word shingles."""

import numpy as np

from closecall.llm.hashing import GOLDEN_GAMMA, hash_spans, mix64
from closecall.llm.packed import Packed, lengths_to_offsets, concat_ranges

# Words are delimited by ASCII whitespace: space, and tab through carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that match ``WORD_PATTERN``."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def lower_ascii(texts: Packed) -> Packed:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return Packed(texts.values + is_upper.view(np.uint8) * np.uint8(32), texts.offsets)


def hash_tokens(
    texts: Packed, token_mask: np.ndarray
) -> tuple[Packed, np.ndarray, np.ndarray]:
    """Hash each text's runs of bytes selected by ``token_mask``; return hashes, starts and lengths."""
    is_boundary = np.ones(len(token_mask) + 1, bool)
    is_boundary[1:-1] = token_mask[1:] != token_mask[:-1]
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & token_mask)
    lengths = np.flatnonzero(is_boundary[1:] & token_mask) + 1 - starts
    hashes = hash_spans(texts.values, starts, lengths)
    return Packed(hashes, np.searchsorted(starts, texts.offsets)), starts, lengths


def build_shingles(words: Packed, width: int) -> Packed:
    """Hash each text's ``width``-word shingles. A shorter text gets one, or none if it has no words."""
    lengths = words.lengths
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    # Zero-pad each text so that one with too few words still forms a full shingle.
    starts = words.offsets[:-1] + np.arange(len(words)) * width
    padded = np.zeros(len(words.values) + (len(words) + 1) * width, np.uint64)
    padded[concat_ranges(starts, lengths)] = words.values
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift - width]
    return Packed(
        mix64(hashes[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    )


def build_shingle_sets(texts: Packed, width: int) -> Packed:
    """Return each text's distinct shingle hashes in ascending order, ignoring ASCII case."""
    words, _, _ = hash_tokens(lower_ascii(texts), is_word_byte(texts.values))
    return build_shingles(words, width).distinct()
