"""A small byte-level CNN with multiple kernel sizes, max pooling and a softmax output."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Token id used to pad short windows. It follows the 256 byte values, and its embedding stays zero.
PADDING = 256
_EMBEDDING_SIZE = 8
_LEARNING_RATE = 0.02
# Adam decay rates for the first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window_size: int
) -> np.ndarray:
    """Extract the given byte ranges as rows, padded or truncated to ``window_size`` tokens."""
    positions = np.arange(window_size)
    tokens = data.take(starts[:, None] + positions, mode="clip").astype(np.int16)
    return np.where(positions < lengths[:, None], tokens, np.int16(PADDING))


@dataclass
class ByteCnn:
    """A byte-level CNN classifier. Filters share one matrix, and ``taps`` masks each to its width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    taps: np.ndarray

    @classmethod
    def untrained(
        cls,
        widths: Sequence[int],
        filters_per_width: int,
        num_classes: int,
        rng: np.random.Generator,
    ) -> "ByteCnn":
        """Create a network with randomly initialised weights."""
        fan_in = np.repeat(widths, filters_per_width)[:, None] * _EMBEDDING_SIZE
        taps = np.arange(fan_in.max()) < fan_in
        embedding = 0.3 * rng.normal(size=(PADDING + 1, _EMBEDDING_SIZE))
        embedding[PADDING] = 0
        filters = rng.normal(size=taps.shape) * taps / np.sqrt(fan_in)
        output = rng.normal(size=(len(taps), num_classes)) / np.sqrt(len(taps))
        arrays = (
            embedding,
            filters,
            np.zeros(len(taps)),
            output,
            np.zeros(num_classes),
            taps,
        )
        return cls(*(array.astype(np.float32) for array in arrays))

    def weights(self) -> list[np.ndarray]:
        """Return the trainable parameters."""
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities, one row per window."""
        _, _, feature_maps = self._convolve(windows)
        return self._classify(feature_maps.max(axis=2).T)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy with respect to each array in ``weights``.

        Max pooling backpropagates to a single position per window and filter.
        """
        tokens, patches, feature_maps = self._convolve(windows)
        rows = np.arange(len(windows))[:, None]
        max_positions = feature_maps.argmax(axis=2).T
        hidden, grad_logits = self._classify(feature_maps.max(axis=2).T)
        grad_logits[rows[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)
        grad_filters = (
            np.einsum("wfk,wf->fk", patches[rows, max_positions], grad_pooled)
            * self.taps
        )
        patch_tokens = tokens[
            rows[:, :, None], max_positions[:, :, None] + np.arange(self._width())
        ].ravel()
        grad_patches = (grad_pooled[:, :, None] * self.filters).reshape(
            len(patch_tokens), -1
        )
        grad_embedding = np.stack(
            [np.bincount(patch_tokens, grad, PADDING + 1) for grad in grad_patches.T], 1
        )
        grad_embedding[PADDING] = 0
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(0),
            hidden.T @ grad_logits,
            grad_logits.sum(0),
        ]

    def train(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Train with Adam on up to ``steps`` batches, with linear learning rate decay."""
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in self.weights()
        ]
        for step, (windows, labels) in zip(range(1, steps + 1), batches):
            bias_correction = np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
            step_size = _LEARNING_RATE * (1 - (step - 1) / steps) * bias_correction
            gradients = self.gradients(windows, labels)
            for param, gradient, (first_moment, second_moment) in zip(
                self.weights(), gradients, moments
            ):
                first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
                second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)

    def _width(self) -> int:
        return self.filters.shape[1] // _EMBEDDING_SIZE

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return padded tokens, per-position patches and ``(filter, window, position)`` feature maps."""
        batch_size, window_size = windows.shape
        tokens = np.full((batch_size, window_size + self._width() - 1), PADDING)
        tokens[:, :window_size] = windows
        embedded = self.embedding.take(tokens, axis=0).reshape(batch_size, -1)
        patches = sliding_window_view(embedded, self.filters.shape[1], axis=1)
        patches = np.ascontiguousarray(patches[:, ::_EMBEDDING_SIZE])
        feature_maps = self.filters @ patches.reshape(batch_size * window_size, -1).T
        return tokens, patches, feature_maps.reshape(-1, batch_size, window_size)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)
