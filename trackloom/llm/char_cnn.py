"""A small character-level CNN in NumPy that classifies a string given its surrounding context.

Embeddings encode each character's identity, its character class and whether it is inside the string. A single
convolution runs over the string and its context. Activations are max-pooled over the whole input and mean-pooled
over the string, then passed to a hidden layer along with the string's length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from trackloom.llm.batches import run_start_mask

# (left context, string, right context)
StringWithContext = tuple[str, str, str]

_WIDTH = 5
_EMBEDDING = 12
_FILTERS = 56
_HIDDEN = 32
_WINDOW_BATCH_SIZE = 2**15
_BATCH, _LEARNING_RATE = 32, 0.01

# A symbol is an ASCII code (127 for non-ASCII characters), offset by 128 inside the string. Symbol 0 is padding.
_N_CODES = 128
_CHAR_CLASS_PREDICATES = (
    str.islower,
    str.isupper,
    str.isdigit,
    str.isspace,
    str.isprintable,
)
_SYMBOL_FEATURES = np.hstack(
    [
        np.tile(np.eye(_N_CODES), (2, 1)),
        np.kron(
            np.eye(2),
            [
                [predicate(chr(code)) for predicate in _CHAR_CLASS_PREDICATES]
                for code in range(_N_CODES)
            ],
        ),
    ]
).astype(np.float32)


@dataclass(frozen=True)
class _EncodedBatch:
    """Concatenated ``symbols``, window ``starts``, each window's example index (``owners``) and string ``lengths``."""

    symbols: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, examples: Sequence[StringWithContext]) -> _EncodedBatch:
        parts = [
            part
            for before, value, after in examples
            for part in (before, value, f"{after} ", " " * _WIDTH)
        ]
        codes = (
            np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
            .clip(1, _N_CODES - 1)
            .astype(np.uint8)
        )
        part_ids = np.repeat(
            np.arange(len(parts), dtype=np.int32), list(map(len, parts))
        )
        codes[part_ids % 4 == 1] += _N_CODES
        codes[part_ids % 4 == 3] = 0
        starts = np.flatnonzero(codes)
        lengths = np.array(
            [[max(len(value), 1)] for _, value, _ in examples], np.float32
        ).reshape(-1, 1)
        return cls(codes, starts, part_ids[starts] // 4, lengths)

    def stretches(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield windows and their example indices in bounded-size chunks."""
        for chunk in (
            slice(start, start + _WINDOW_BATCH_SIZE)
            for start in range(0, len(self.starts), _WINDOW_BATCH_SIZE)
        ):
            yield self.symbols[
                self.starts[chunk, None] + np.arange(_WIDTH)
            ], self.owners[chunk]


class CharCnn:
    """Binary classifier with its parameters in ``weights``. An untrained model outputs logit 0 for every example."""

    def __init__(self, seed: int = 0) -> None:
        self._random = np.random.default_rng(seed)

        def init_weights(n_in: int, n_out: int, std: float) -> np.ndarray:
            return self._random.normal(0, std, (n_in, n_out)).astype(np.float32)

        self.weights = {
            "embedding": init_weights(_SYMBOL_FEATURES.shape[1], _EMBEDDING, 0.3),
            "filters": init_weights(_WIDTH * _EMBEDDING, _FILTERS, 0.15),
            "filter_bias": init_weights(1, _FILTERS, 0),
            "hidden": init_weights(2 * _FILTERS + 1, _HIDDEN, 0.15),
            "hidden_bias": init_weights(1, _HIDDEN, 0),
            "output": init_weights(_HIDDEN, 1, 0),
            "output_bias": init_weights(1, 1, 0),
        }

    def logits(self, examples: Sequence[StringWithContext]) -> np.ndarray:
        """Compute the logit of each example. Long strings are processed in chunks without truncation."""
        encoded = _EncodedBatch.of(examples)
        max_pool, sum_pool, _ = self._pool_all(encoded)
        return self._decide(max_pool, sum_pool, encoded.lengths)[2].ravel()

    def fit(
        self, examples: Sequence[StringWithContext], labels: np.ndarray, n_steps: int
    ) -> None:
        """Minimize cross-entropy on random mini-batches using Adam, with linear learning rate decay to zero."""
        exp_avg = dict.fromkeys(self.weights, 0.0)
        exp_avg_sq = dict.fromkeys(self.weights, 0.0)
        for step in range(1, n_steps + 1 if examples else 0):
            batch_idx = self._random.integers(len(examples), size=_BATCH)
            step_size = (
                _LEARNING_RATE
                * (1 - step / n_steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(
                [examples[i] for i in batch_idx], labels[batch_idx]
            ).items():
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
                exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
                self.weights[name] -= (
                    step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )

    def gradients(
        self, examples: Sequence[StringWithContext], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy for each weight. Long strings are processed in chunks."""
        encoded = _EncodedBatch.of(examples)
        weights = self.weights
        max_pool, sum_pool, cached_conv = self._pool_all(encoded)
        features, hidden, logits = self._decide(max_pool, sum_pool, encoded.lengths)

        d_logits = (sigmoid(logits) - labels[:, None].astype(logits.dtype)) / len(
            labels
        )
        d_hidden = (d_logits @ weights["output"].T) * (hidden > 0)
        d_max_pool, d_mean_pool, _ = np.split(
            d_hidden @ weights["hidden"].T, [_FILTERS, 2 * _FILTERS], axis=1
        )
        d_sum_pool = d_mean_pool / encoded.lengths
        gradients = dict.fromkeys(["embedding", "filters", "filter_bias"], 0) | {
            "hidden": features.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0, keepdims=True),
            "output": hidden.T @ d_logits,
            "output_bias": d_logits.sum(axis=0, keepdims=True),
        }
        for windows, example_ids in encoded.stretches():
            inputs, activations = cached_conv or self._convolve(windows)
            is_max = (activations == max_pool[example_ids]).astype(activations.dtype)
            n_maxima = np.zeros_like(max_pool)
            n_maxima[example_ids[0] : example_ids[-1] + 1] = np.add.reduceat(
                is_max, np.flatnonzero(run_start_mask(example_ids))
            )
            d_from_max = is_max * (d_max_pool / np.maximum(n_maxima, 1))[example_ids]
            d_activations = (
                d_from_max + _is_inside(windows) * d_sum_pool[example_ids]
            ) * (activations > 0)
            # If several chunks tie for the maximum, only the first receives the gradient.
            d_max_pool = d_max_pool * (n_maxima == 0)

            d_inputs = (d_activations @ weights["filters"].T).reshape(-1, _EMBEDDING)
            symbols = windows.ravel().astype(np.intp)
            d_symbols = np.column_stack(
                [np.bincount(symbols, column, 2 * _N_CODES) for column in d_inputs.T]
            )
            gradients["embedding"] += _SYMBOL_FEATURES.T @ d_symbols.astype(
                inputs.dtype
            )
            gradients["filters"] += inputs.T @ d_activations
            gradients["filter_bias"] += d_activations.sum(axis=0, keepdims=True)
        return gradients

    def _pool_all(
        self, encoded: _EncodedBatch
    ) -> tuple[np.ndarray, np.ndarray, tuple | None]:
        """Return max- and sum-pooled activations per example, plus the convolution result if there is only one chunk."""
        max_pool, sum_pool = np.zeros(
            (2, len(encoded.lengths), _FILTERS), self.weights["filters"].dtype
        )
        conv_result = None
        for windows, example_ids in encoded.stretches():
            conv_result = self._convolve(windows)
            rows = slice(example_ids[0], example_ids[-1] + 1)
            chunk_max, chunk_sum = _pool(conv_result[1], windows, example_ids)
            max_pool[rows], sum_pool[rows] = (
                np.maximum(max_pool[rows], chunk_max),
                sum_pool[rows] + chunk_sum,
            )
        return (
            max_pool,
            sum_pool,
            conv_result if len(encoded.starts) <= _WINDOW_BATCH_SIZE else None,
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = (
            (_SYMBOL_FEATURES @ self.weights["embedding"])
            .take(windows, axis=0)
            .reshape(len(windows), -1)
        )
        return inputs, np.maximum(
            inputs @ self.weights["filters"] + self.weights["filter_bias"], 0
        )

    def _decide(
        self, max_pool: np.ndarray, sum_pool: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        features = np.hstack([max_pool, sum_pool / lengths, np.tanh(lengths / 32)])
        hidden = np.maximum(
            features @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        return (
            features,
            hidden,
            hidden @ self.weights["output"] + self.weights["output_bias"],
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _is_inside(windows: np.ndarray) -> np.ndarray:
    return windows[:, :1] >= _N_CODES


def _pool(
    activations: np.ndarray, windows: np.ndarray, example_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(run_start_mask(example_ids))
    return np.maximum.reduceat(activations, starts), np.add.reduceat(
        activations * _is_inside(windows), starts
    )
