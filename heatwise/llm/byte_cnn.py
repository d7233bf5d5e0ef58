"""A small convolutional network over bytes (after Kim, 2014): embedding, filters, max pooling and softmax."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from heatwise.llm.batches import sizes_to_offsets, flatten_to_bytes

WINDOW_SIZE = 128
KERNEL_WIDTHS = (2, 3, 5)
MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
EMBEDDING_DIM = 8
# No UTF-8 text holds this byte.
PAD_BYTE = 0xFF
# Few enough windows for their responses to stay in the processor's cache.
BATCH_SIZE = 64


class Windows(NamedTuple):
    """Stretches of bytes, each with the index of its text and the number of bytes that it stands for."""

    data: np.ndarray
    owner: np.ndarray
    weight: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Windows":
        """Cover the whole of each lower-cased text. Windows overlap so that no filter misses a position."""
        data, bounds = flatten_to_bytes(pc.utf8_lower(texts))
        counts = -(-np.diff(bounds) // WINDOW_SIZE)
        owner = np.repeat(np.arange(len(texts)), counts)
        starts = bounds[owner] + WINDOW_SIZE * (
            np.arange(len(owner)) - sizes_to_offsets(counts)[owner]
        )
        span = WINDOW_SIZE + MAX_KERNEL_WIDTH - 1
        remaining = bounds[owner + 1] - starts
        windows = sliding_window_view(np.pad(data, (0, span)), span)[starts]
        return Windows(
            _apply_padding(windows, remaining),
            owner,
            np.minimum(remaining, WINDOW_SIZE),
        )


class Network(NamedTuple):
    """The weights. Filters of all widths share one matrix, in which the narrower ones end in zeros."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """One row of class probabilities per window."""
        peaks = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for first in range(0, len(windows), BATCH_SIZE):
            peaks[first : first + BATCH_SIZE] = self._respond(
                windows[first : first + BATCH_SIZE]
            ).max(axis=0)
        return self._classify(peaks)[1]

    def gradients(self, windows: np.ndarray, classes: np.ndarray) -> "Network":
        """The gradient of the mean cross-entropy. Only the position at which a filter peaks receives any."""
        responses = self._respond(windows)
        rows = np.arange(len(windows))
        features, errors = self._classify(responses.max(axis=0))
        errors[rows, classes] -= 1
        errors /= len(windows)
        at_peaks = (errors @ self.output.T) * (features > 0)

        seen = windows[
            rows[:, None, None],
            responses.argmax(axis=0)[:, :, None] + np.arange(MAX_KERNEL_WIDTH),
        ]
        patches = self.embedding[seen].reshape(*at_peaks.shape, -1)
        at_bytes = (at_peaks[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_DIM)
        embedding = np.stack(
            [np.bincount(seen.ravel(), column, 256) for column in at_bytes.T], axis=1
        )
        filters = np.einsum("nfp,nf->pf", patches, at_peaks) * _filter_mask(
            len(self.filter_bias)
        )
        return Network(
            embedding,
            filters,
            at_peaks.sum(axis=0),
            features.T @ errors,
            errors.sum(axis=0),
        )

    def _respond(self, windows: np.ndarray) -> np.ndarray:
        """The convolution, by position, window and filter."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(
            embedded, MAX_KERNEL_WIDTH * EMBEDDING_DIM, axis=1
        )[:, ::EMBEDDING_DIM]
        # One small product per position keeps BLAS on the single core that a task owns.
        return np.ascontiguousarray(patches.swapaxes(0, 1)) @ self.filters

    def _classify(self, peaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(peaks + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, odds / odds.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray,
    classes: np.ndarray,
    filters_per_width: int,
    n_steps: int,
    seed: int,
    rate: float = 0.02,
) -> Network:
    """Fit by Adam with a falling rate. Half of each batch is cut short at random, to prepare for short texts."""
    chance = np.random.default_rng(seed)
    n_filters = filters_per_width * len(KERNEL_WIDTHS)
    n_classes = classes.max() + 1
    initial = [
        chance.normal(0, 0.5, (256, EMBEDDING_DIM)),
        chance.normal(0, 0.2, (MAX_KERNEL_WIDTH * EMBEDDING_DIM, n_filters))
        * _filter_mask(n_filters),
        np.zeros(n_filters),
        chance.normal(0, 0.1, (n_filters, n_classes)),
        np.zeros(n_classes),
    ]
    network = Network(*[weights.astype(np.float32) for weights in initial])
    moments = [np.zeros((2, *weights.shape)) for weights in network]
    for step in range(1, n_steps + 1):
        rows = chance.integers(len(windows), size=BATCH_SIZE)
        batch = _apply_padding(
            windows[rows],
            chance.integers(MAX_KERNEL_WIDTH, 2 * WINDOW_SIZE, size=BATCH_SIZE),
        )
        stride = (
            rate
            * (1 - (step - 1) / n_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, (mean, square) in zip(
            network, network.gradients(batch, classes[rows]), moments
        ):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            weights -= stride * mean / (np.sqrt(square) + 1e-8)
    return network


def _filter_mask(n_filters: int) -> np.ndarray:
    return np.arange(MAX_KERNEL_WIDTH * EMBEDDING_DIM)[
        :, None
    ] < EMBEDDING_DIM * np.repeat(KERNEL_WIDTHS, n_filters // len(KERNEL_WIDTHS))


def _apply_padding(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(
        np.arange(windows.shape[1]) < lengths[:, None], windows, np.uint8(PAD_BYTE)
    )
