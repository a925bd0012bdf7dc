"""Language-independent document statistics for separating prose from low-quality text."""

import string

import numpy as np

from closecall.llm.packed import Packed
from closecall.llm.words import hash_tokens, is_word_byte, lower_ascii, build_shingles

_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": string.whitespace.encode(),
    "stop": b".",
    "pause": b",;:",
    "emphasis": b"!?",
    "bracket": b"<>{}[]()",
    "symbol": b"#$%&*+=@\\^_`|~/",
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "non_ascii": bytes(range(0x80, 0x100)),
}
_SENTENCE_ENDS = list(b'.!?"')
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_SHORT_LINE_BYTES = 30


def compute_text_statistics(texts: Packed) -> dict[str, np.ndarray]:
    """Compute per-text statistics. Ratios with a zero denominator are 0, so all values are finite."""
    data, sizes = texts.values, texts.lengths
    flat_indices = np.repeat(np.arange(len(texts)) * 256, sizes) + data
    byte_counts = np.bincount(flat_indices, minlength=len(texts) * 256).reshape(-1, 256)
    byte_shares = _safe_ratio(byte_counts, sizes[:, None])
    words, _, word_sizes = hash_tokens(lower_ascii(texts), is_word_byte(data))
    lines, line_starts, line_sizes = hash_tokens(
        texts, (data != ord("\n")) & (data != ord("\r"))
    )
    trigrams = build_shingles(words, 3)
    n_words = words.lengths
    n_lines = lines.lengths
    vocab_sizes = words.distinct().lengths
    repeats_previous = np.zeros(len(words.values) + 1, bool)
    repeats_previous[1:-1] = words.values[1:] == words.values[:-1]
    repeats_previous[words.offsets] = False
    ends_sentence = np.isin(data[line_starts + line_sizes - 1], _SENTENCE_ENDS)
    return {
        "bytes": sizes,
        "words": n_words,
        "lines": n_lines,
        **{
            f"{name}_share": _safe_ratio(
                byte_counts[:, list(class_bytes)].sum(axis=1), sizes
            )
            for name, class_bytes in _BYTE_CLASSES.items()
        },
        "byte_entropy": -(
            byte_shares * np.log2(np.where(byte_counts, byte_shares, 1))
        ).sum(axis=1),
        "mean_word_bytes": _safe_ratio(words.sums(word_sizes), n_words),
        "short_word_share": _safe_ratio(
            words.sums(word_sizes <= _SHORT_WORD_BYTES), n_words
        ),
        "long_word_share": _safe_ratio(
            words.sums(word_sizes >= _LONG_WORD_BYTES), n_words
        ),
        "distinct_word_share": _safe_ratio(vocab_sizes, n_words),
        "vocabulary_growth": _safe_ratio(np.log1p(vocab_sizes), np.log1p(n_words)),
        "echoed_word_share": _safe_ratio(words.sums(repeats_previous[:-1]), n_words),
        "distinct_triple_share": _safe_ratio(
            trigrams.distinct().lengths, trigrams.lengths
        ),
        "words_per_line": _safe_ratio(n_words, n_lines),
        "short_line_share": _safe_ratio(
            lines.sums(line_sizes < _SHORT_LINE_BYTES), n_lines
        ),
        "closed_line_share": _safe_ratio(lines.sums(ends_sentence), n_lines),
        "distinct_line_share": _safe_ratio(lines.distinct().lengths, n_lines),
    }


def build_statistics_matrix(texts: Packed) -> np.ndarray:
    """Return the output of ``compute_text_statistics`` as a matrix with one row per text."""
    return np.column_stack(list(compute_text_statistics(texts).values())).astype(
        np.float32
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, 1)
