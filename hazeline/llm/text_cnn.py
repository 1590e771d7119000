"""A convolutional text classifier (Kim, 2014): hashed embeddings, filters of several widths, max pooling, one output.

A word vector is the sum of the embeddings of the word's hash and its prefix (stem) hashes, which are shared with its
inflected forms and compounds. Only hashes seen in training have an embedding. Out-of-vocabulary hashes map to the zero
vector, so they never collide with learned embeddings.

K-max pooling keeps each filter's top activations (Kalchbrenner, Grefenstette and Blunsom, 2014), so several weakly
indicative words can outweigh a single one, regardless of the distance between them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, compress, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from hazeline.llm.frames import iter_chunks, offsets, concat_ranges, segments
from hazeline.llm.words import Words, hash_spans

_STEM_LENGTHS = (3, 5, 7)
_WINDOWS_PER_BATCH = 1 << 14
_TEXTS_PER_BATCH = 500


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters. The vocabulary is capped at the ``max_rows`` most frequent hashes.

    ``peaks`` is the k in k-max pooling. ``dropout`` is the fraction of a text's hashes masked during training, which
    teaches the network to use stems too, as it must for unseen word forms.
    """

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    peaks: int = 3
    max_rows: int = 1 << 18
    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.3
    dropout: float = 0.2
    seed: int = 42


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -np.asarray(logits, np.float64)))


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash matrix (one row for whole words, then one per stem length) and each text's word offset."""
    words = Words.of(texts)
    ends = np.stack(
        [
            words.ends,
            *(
                np.minimum(words.ends, words.starts + length)
                for length in _STEM_LENGTHS
            ),
        ]
    )
    salts = np.arange(len(ends), dtype=np.uint64)[:, None]
    return hash_spans(words.letters, words.starts, ends) + salts, words.bounds


def _iter_text_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    for hashes, bounds in map(_hash_words_and_stems, iter_chunks(texts)):
        yield from (hashes[:, start:end] for start, end in pairwise(bounds))


def _frequent_hashes(texts: pa.Array, max_hashes: int) -> np.ndarray:
    """Return the top ``max_hashes`` hashes by document frequency, excluding those found in only one text."""
    buffer = bytearray()
    for text_hashes in _iter_text_hashes(texts):
        buffer += pd.unique(text_hashes.ravel()).data
    hashes = np.frombuffer(buffer, np.uint64)
    hashes.sort()
    run_starts = np.flatnonzero(np.append(len(hashes) > 0, hashes[1:] != hashes[:-1]))
    counts = np.diff(run_starts, append=len(hashes))
    return hashes[
        run_starts[
            np.argsort(-counts, kind="stable")[: min(max_hashes, (counts > 1).sum())]
        ]
    ]


def _fit_noisy_or(
    examples: Sequence[np.ndarray], labels: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Estimate the probability that each token alone makes a text positive, using a noisy-OR model fitted by EM.

    Max pooling passes a gradient to one window in thousands, so a randomly initialised network overfits long texts
    before it finds the predictive words. These probabilities provide a warm start. Unlike plain frequency ratios,
    they give no weight to words that merely co-occur with predictive ones.
    """
    doc_counts = np.zeros(vocab_size)
    positive_batches = []
    for batch in batched(zip(examples, labels, strict=True), _TEXTS_PER_BATCH):
        unique_ids = [pd.unique(token_ids) for token_ids, _ in batch]
        doc_counts += np.bincount(np.concatenate(unique_ids), minlength=vocab_size)
        if positives := list(compress(unique_ids, (label for _, label in batch))):
            positive_batches.append(
                (np.concatenate(positives), [len(token_ids) for token_ids in positives])
            )
    probs = np.where(np.arange(vocab_size) > 0, 0.01, 0.0)
    for _ in range(40):
        log_complements = np.log1p(-probs)
        inverse_prob_sums = np.zeros(vocab_size)
        for token_ids, sizes in positive_batches:
            text_probs = 1 - 0.99 * np.exp(
                np.add.reduceat(log_complements[token_ids], offsets(sizes)[:-1])
            )
            inverse_prob_sums += np.bincount(
                token_ids, np.repeat(1 / text_probs, sizes), vocab_size
            )
        probs = probs * inverse_prob_sums / (doc_counts + 2)
    return probs


def _pop_top_k_indices(responses: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each row's top ``count`` values, largest first. Sets those values to -inf in place."""
    top_indices = np.empty((count, len(responses)), np.intp)
    for indices in top_indices:
        responses[np.arange(len(responses)), responses.argmax(axis=1, out=indices)] = (
            -np.inf
        )
    return top_indices


class TextCnn:
    """Binary CNN text classifier. Embedding row 0 is always zero and represents padding and unknown hashes."""

    def __init__(self, hashes: np.ndarray, settings: NetworkSettings):
        rng = np.random.default_rng(settings.seed)
        self._rows = pd.Index(hashes)
        self._span = max(settings.widths)
        self.embeddings = rng.normal(
            0, 0.01, (len(hashes) + 1, settings.dimensions)
        ).astype(np.float32)
        self.embeddings[0] = 0
        # All filters are zero-padded to the largest width.
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._reach = (
            np.arange(self._span * settings.dimensions)
            < widths[:, None] * settings.dimensions
        )
        self.filters = (rng.normal(0, 0.3, self._reach.shape) * self._reach).astype(
            np.float32
        )
        self.filter_biases = np.zeros(len(widths))
        # One row of output weights per pooling rank, starting with the largest activation.
        self.weights = np.tile(
            rng.normal(0, 0.1, len(widths)) / settings.peaks, (settings.peaks, 1)
        )
        self.bias = np.zeros(1)

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        settings: NetworkSettings = NetworkSettings(),
    ) -> "TextCnn":
        """Train on class-balanced batches. If a class is missing, the model predicts the smoothed positive rate."""
        if len(set(labels)) < 2:
            network = cls(np.empty(0, np.uint64), settings)
            network.bias[0] = np.log(
                (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
            )
            return network
        network = cls(_frequent_hashes(texts, settings.max_rows), settings)
        examples = [
            network._padded(network._rows_of(hashes), [hashes.shape[1]])[0]
            for hashes in _iter_text_hashes(texts)
        ]
        # Fit whole words and each stem length separately, or known words would explain away their stems.
        probs = [
            _fit_noisy_or(channel, labels, len(network.embeddings))
            for channel in zip(*examples, strict=True)
        ]
        network._start_from(np.max(probs, axis=0), settings)
        network._train(examples, labels, settings)
        return network

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each whole text. For long texts, only token ids are held in full."""
        text_segments, segment_offsets = segments(texts)
        encoded = (
            (self._rows_of(hashes), np.diff(bounds))
            for hashes, bounds in map(_hash_words_and_stems, iter_chunks(text_segments))
        )
        token_ids, word_counts = map(np.hstack, zip(*encoded, strict=True))
        token_ids, starts = self._padded(
            token_ids, np.diff(offsets(word_counts)[segment_offsets])
        )
        k = len(self.weights)
        pooled = np.full((len(texts), len(self.filters), k), -np.inf, np.float32)
        for offset in range(0, starts[-1], _WINDOWS_PER_BATCH):
            responses = (
                self.filters
                @ self._windows(
                    token_ids[:, offset : offset + _WINDOWS_PER_BATCH + self._span - 1]
                ).T
            )
            for i in range(
                starts.searchsorted(offset, "right") - 1,
                starts.searchsorted(offset + responses.shape[1]),
            ):
                text_responses = responses[
                    :, max(starts[i] - offset, 0) : starts[i + 1] - offset
                ]
                pooled[i] = np.partition(
                    np.concatenate([pooled[i], text_responses], axis=1), -k
                )[:, -k:]
        pooled = np.sort(pooled)[..., ::-1].swapaxes(1, 2)
        return self._output(np.maximum(pooled + self.filter_biases, 0))

    def _output(self, pooled: np.ndarray) -> np.ndarray:
        """Compute probabilities from pooled activations of shape ``(texts, peaks, filters)``."""
        return sigmoid((pooled * self.weights).sum(axis=(1, 2)) + self.bias)

    def _rows_of(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self._rows.get_indexer(hashes.ravel())
            .astype(np.int32)
            .reshape(hashes.shape)
            + 1
        )

    def _padded(
        self, token_ids: np.ndarray, word_counts: np.ndarray | list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids padded so that no window spans two texts, and the index of each text's first window."""
        padding = max(self._span - 1, len(self.weights))
        starts = offsets(np.add(word_counts, padding))
        padded = np.zeros((len(token_ids), starts[-1] + self._span - 1), np.int32)
        padded[:, concat_ranges(starts[:-1] + padding, word_counts)] = token_ids
        return padded, starts

    def _windows(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated word vectors of the sliding window at each position."""
        vectors = self.embeddings.take(token_ids, axis=0).sum(axis=0)
        return np.ascontiguousarray(
            sliding_window_view(vectors.ravel(), self.filters.shape[1])[
                :: vectors.shape[1]
            ]
        )

    def _start_from(self, probs: np.ndarray, settings: NetworkSettings) -> None:
        """Initialise the first embedding dimension with ``probs``, and one filter of each width to sum it."""
        self.embeddings[:, 0] = probs
        first_filters = slice(None, None, settings.filters_per_width)
        self.filters[first_filters] = 0
        self.filters[first_filters, :: settings.dimensions] = 1
        self.filters *= self._reach
        self.weights[:, first_filters], self.bias[0] = (
            6 / len(settings.widths) / settings.peaks,
            -2,
        )

    def _gradients(
        self, examples: list[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], tuple]:
        """Return mean log loss gradients: dense for filters, filter biases, weights and bias, sparse for embeddings."""
        top_token_ids, top_windows = [], []
        for token_ids in examples:
            windows = self._windows(token_ids)
            top_indices = _pop_top_k_indices(
                self.filters @ windows.T, len(self.weights)
            )
            top_token_ids.append(
                token_ids[:, top_indices[..., None] + np.arange(self._span)]
            )
            top_windows.append(windows[top_indices])
        top_token_ids = np.stack(top_token_ids, axis=1)
        top_windows = np.stack(top_windows)
        pooled = np.maximum(
            (top_windows * self.filters).sum(axis=-1) + self.filter_biases, 0
        )
        errors = (self._output(pooled) - labels) / len(labels)
        pooled_grad = errors[:, None, None] * self.weights * (pooled > 0)
        filter_grad = (pooled_grad[..., None] * top_windows).sum(
            axis=(0, 1)
        ) * self._reach
        embedding_grad = (pooled_grad[..., None] * self.filters).reshape(
            *top_token_ids.shape[1:], -1
        )
        grads = [
            filter_grad,
            pooled_grad.sum(axis=(0, 1)),
            np.tensordot(errors, pooled, 1),
            errors.sum(keepdims=True),
        ]
        return grads, (top_token_ids, embedding_grad)

    def _train(
        self, examples: list[np.ndarray], labels: np.ndarray, settings: NetworkSettings
    ) -> None:
        """Train the dense layers with Adam and the embeddings with SGD, which keeps rare words' embeddings small."""
        rng = np.random.default_rng(settings.seed)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        params = [self.filters, self.filter_biases, self.weights, self.bias]
        first_moments, second_moments = (
            [np.zeros(param.shape) for param in params] for _ in range(2)
        )
        for step in range(1, settings.steps + 1):
            batch = np.concatenate(
                [
                    rng.choice(indices, settings.batch_size // 2)
                    for indices in class_indices
                ]
            )
            masked = [
                examples[index]
                * (rng.random(examples[index].shape) >= settings.dropout)
                for index in batch
            ]
            grads, (token_ids, embedding_grad) = self._gradients(masked, labels[batch])
            for param, grad, m, v in zip(
                params, grads, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                scale = np.sqrt(v / (1 - 0.999**step)) + 1e-8
                param -= settings.learning_rate * m / (1 - 0.9**step) / scale
            updates = (settings.embedding_rate * embedding_grad).astype(np.float32)
            for channel_ids in token_ids:
                np.subtract.at(self.embeddings, channel_ids, updates)
            self.embeddings[0] = 0
