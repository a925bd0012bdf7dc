"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled text. Inference needs no shuffle: each text
is split into fixed-length windows, and their predictions are averaged, weighted by window length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    length,
    lit,
    lower,
    sequence,
    substring,
    when,
    xxhash64,
)

from closecall.frames import create_local_df
from closecall.llm.byte_cnn import ByteCnn, extract_windows
from closecall.llm.documents import (
    document_key,
    unique_column_name,
    hash_to_unit_interval,
)
from closecall.llm.packed import Packed, map_texts, concat_ranges

UNDETERMINED = "und"
WINDOW_BYTES = 128
_EXCERPT_CHARS = 256
# With this many expected excerpts, a language is almost certain to appear in the sample.
_MIN_EXCERPTS = 32
_LETTER = r"\p{L}"
_TRAINING_BATCH = 96
_SCORING_BATCH = 24


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. ``network`` is None if there are no languages."""

    languages: Sequence[str]
    network: ByteCnn | None

    def shares(self, texts: Packed) -> np.ndarray:
        """Return each text's language probabilities, averaged over its windows (zeros if empty)."""
        window_counts = -(-texts.lengths // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = (
            texts.offsets[text_indices] + concat_ranges(0, window_counts) * WINDOW_BYTES
        )
        lengths = np.minimum(texts.offsets[text_indices + 1] - starts, WINDOW_BYTES)
        weighted_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _SCORING_BATCH):
            batch = slice(batch_start, batch_start + _SCORING_BATCH)
            windows = extract_windows(
                texts.values, starts[batch], lengths[batch], WINDOW_BYTES
            )
            # Pad to a fixed shape so floating-point results do not depend on the rest of the batch.
            padded = np.resize(windows, (_SCORING_BATCH, WINDOW_BYTES))
            probabilities = self.network.probabilities(padded)[: len(windows)]
            np.add.at(
                weighted_sums, text_indices[batch], probabilities * lengths[batch, None]
            )
        return weighted_sums / np.maximum(texts.lengths, 1)[:, None]


def fit_language_model(
    labelled_df: DataFrame,
    *,
    max_excerpts: int = 48_000,
    widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 16,
    steps: int = 1_000,
    seed: int = 0,
) -> LanguageModel:
    """Train on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Each text is split into consecutive 256-character excerpts. At most ``max_excerpts`` are
    sampled, roughly balanced across languages. If there are too many languages for each to get 32,
    this raises ``ValueError`` rather than drop any. The sample depends on the rows and ``seed``,
    not on row order. Excerpts are deduplicated.
    """
    sample = sample_excerpts(labelled_df, max_excerpts, seed)
    if not sample:
        return LanguageModel((), None)
    languages = sorted({lang for lang, _ in sample})
    lang_to_index = {lang: index for index, lang in enumerate(languages)}
    labels = np.array([lang_to_index[lang] for lang, _ in sample])
    excerpts = Packed.of_bytes(pa.array([excerpt for _, excerpt in sample]))
    rng = np.random.default_rng(seed)
    network = ByteCnn.untrained(widths, filters_per_width, len(languages), rng)
    network.train(_iter_training_batches(excerpts, labels, rng), steps)
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` in [0, 1] to every row, based only on ``text``.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the
    model had no training data. Ties go to the first language in code point order.
    """
    labels = pa.array([UNDETERMINED, *model.languages])

    def predict(texts: Packed) -> pa.Array:
        scores = np.zeros((len(texts), len(labels)))
        if model.network is not None:
            scores[:, 1:] = model.shares(texts)
        arrays = [
            labels.take(scores.argmax(axis=1)),
            pa.array(scores.max(axis=1).clip(max=1.0)),
        ]
        return pa.StructArray.from_arrays(arrays, ["lang_pred", "score"])

    temp_col = unique_column_name(docs, "best")
    prediction = map_texts(
        _normalized_text_bytes(), predict, "lang_pred string, score double"
    )
    fields = {name: col(temp_col)[name] for name in ("lang_pred", "score")}
    return docs.withColumn(temp_col, prediction).withColumns(fields).drop(temp_col)


def sample_excerpts(
    labelled_df: DataFrame, max_excerpts: int, seed: int
) -> list[tuple[str, bytes]]:
    """Return a stratified sample of (language, lowercase excerpt) pairs for training."""
    valid_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    ).select(
        "lang",
        "text",
        xxhash64(lit(seed), document_key()).alias("draw"),
        ceil(length("text") / _EXCERPT_CHARS).cast("int").alias("excerpts"),
    )
    max_languages = max_excerpts // _MIN_EXCERPTS
    # Duplicate rows yield the same excerpts, so they must not lower their language's sampling rate.
    distinct_df = valid_df.select("lang", "draw", "excerpts").distinct()
    counts = distinct_df.groupBy("lang").sum("excerpts").take(max_languages + 1)
    if len(counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need more than {max_excerpts} excerpts"
        )
    sampling_rates = [
        (lang, max_excerpts / len(counts) / count) for lang, count in counts
    ]
    rates_df = create_local_df(
        labelled_df.sparkSession, sampling_rates, "lang string, rate double"
    )

    def sampling_key(index: Column) -> Column:
        """Scale the excerpt's hash by the rate so the limit affects all languages equally."""
        return hash_to_unit_interval(xxhash64("draw", index)) / col("rate")

    indices = sequence(lit(0), col("excerpts") - 1)
    excerpt = substring("text", col("number") * _EXCERPT_CHARS + 1, _EXCERPT_CHARS)
    sampled_rows = (
        valid_df.join(broadcast(rates_df), "lang")
        .withColumn(
            "number", explode(F.filter(indices, lambda index: sampling_key(index) < 1))
        )
        .groupBy("lang", lower(excerpt).cast("binary").alias("excerpt"))
        .agg(F.min(sampling_key(col("number"))).alias("turn"))
        .orderBy("turn", "lang")
        .take(max_excerpts)
    )
    return [(row.lang, bytes(row.excerpt)) for row in sampled_rows]


def _normalized_text_bytes() -> Column:
    """Return the network input: the lowercased text as bytes, or empty if it has no letters."""
    return when(col("text").rlike(_LETTER), lower("text")).otherwise("").cast("binary")


def _iter_training_batches(
    excerpts: Packed, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random batches forever, truncating many windows to mimic short texts and text tails."""
    excerpt_lengths = excerpts.lengths
    while True:
        indices = rng.integers(len(excerpts), size=_TRAINING_BATCH)
        max_lengths = rng.integers(4, WINDOW_BYTES * 3 // 2, _TRAINING_BATCH).clip(
            max=WINDOW_BYTES
        )
        lengths = np.minimum(excerpt_lengths[indices], max_lengths)
        starts = excerpts.offsets[indices] + rng.integers(
            excerpt_lengths[indices] - lengths + 1
        )
        yield extract_windows(excerpts.values, starts, lengths, WINDOW_BYTES), labels[
            indices
        ]
