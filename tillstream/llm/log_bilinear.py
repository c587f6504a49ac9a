"""A log-bilinear language model over token ids, trained by noise-contrastive estimation (NCE).

Based on Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language
models" (2012). The embeddings of the context tokens are multiplied by position-specific matrices
and summed into a predicted vector. A token's logit is its prior log-probability plus the dot
product of that vector with its output embedding.

Training only discriminates real tokens from noise and never sums over the vocabulary. Scoring is
still exactly normalised, using a two-level softmax: over token classes, then within the class.
"""

import math
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillstream.llm import arrays

CONTEXT_SIZE = 4
DIMENSIONS = 16

# Each training step uses this many sequences, each with its own noise samples.
_SEQUENCES_PER_STEP = 48
_SEQUENCE_LENGTH = 40
_NOISE_SAMPLES = 8
_LEARNING_RATE = 0.1
_SCORING_BLOCK_SIZE = 2048


class LogBilinear:
    """A language model initialised to the unigram ``prior``. ``parameters`` holds all learned state."""

    def __init__(
        self,
        prior: np.ndarray,
        context_size: int = CONTEXT_SIZE,
        dimensions: int = DIMENSIONS,
    ):
        self._context = context_size
        self._dimensions = dimensions
        self._boundary = len(prior)
        self._cumulative = np.cumsum(prior)[:-1]
        # Bin by equal total square-root probability, so frequent tokens get small, cheap classes.
        cumulative_mass = np.cumsum(np.sqrt(prior))
        is_class_start = arrays.mark_run_starts(
            np.floor(cumulative_mass / cumulative_mass[-1] * math.sqrt(len(prior) / 2))
        )
        self._class_of = np.cumsum(is_class_start, dtype=np.int16) - 1
        self._class_bounds = np.append(np.flatnonzero(is_class_start), len(prior))
        self._log_prior = np.log(prior).astype(np.float32)
        self._log_class_prior = np.log(
            arrays.sum_by_row(prior, self._class_bounds)
        ).astype(np.float32)

        # Output embeddings end in a bias term. Each row is followed by its AdaGrad accumulator.
        self._shapes = {
            "input": (len(prior) + 1, dimensions + 1),
            "position": (context_size * dimensions, dimensions + 1),
            "symbol": (len(prior), dimensions + 2),
            "class": (len(self._class_bounds) - 1, dimensions + 2),
        }
        self.parameters = np.zeros(
            sum(map(math.prod, self._shapes.values())), np.float32
        )
        input_embeddings = self._weights("input")
        input_embeddings[:] = np.random.default_rng(0).normal(
            0, 0.1, input_embeddings.shape
        )
        self._weights("position")[:] = (
            np.tile(np.eye(dimensions), (context_size, 1)) / context_size
        )

    def train(
        self, token_ids: np.ndarray, offsets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one epoch on the given texts, in shuffled fixed-length sequences."""
        stream, _ = self._stream(token_ids, offsets)
        stream = np.pad(stream, (0, _SEQUENCE_LENGTH), constant_values=self._boundary)
        sequences = sliding_window_view(stream, self._context + _SEQUENCE_LENGTH)[
            ::_SEQUENCE_LENGTH
        ]
        order = rng.permutation(len(sequences))
        noise = np.searchsorted(
            self._cumulative, rng.random((len(order), _NOISE_SAMPLES))
        )
        for start in range(0, len(order), _SEQUENCES_PER_STEP):
            batch = slice(start, start + _SEQUENCES_PER_STEP)
            self._learn(sequences[order[batch]], noise[batch])

    def log_probabilities(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each token's natural log-probability given the preceding tokens in its text."""
        stream, positions = self._stream(token_ids, offsets)
        classes = self._class_of[token_ids]
        order = np.argsort(classes, kind="stable")
        predictions = self._predictions(self._rows("input", stream)).take(
            positions[order], axis=0
        )
        log_probs = np.empty(len(token_ids))
        class_embeddings = _with_prior(self._weights("class"), self._log_class_prior)
        token_embeddings = _with_prior(self._weights("symbol"), self._log_prior)
        for class_id, (start, end) in enumerate(
            pairwise(arrays.sizes_to_offsets(np.bincount(classes)))
        ):
            low, high = self._class_bounds[class_id : class_id + 2]
            for block_start in range(start, end, _SCORING_BLOCK_SIZE):
                block = slice(block_start, min(block_start + _SCORING_BLOCK_SIZE, end))
                vectors = np.ascontiguousarray(predictions[block].T)
                class_log_probs = _log_softmax_at(class_embeddings @ vectors, class_id)
                token_log_probs = _log_softmax_at(
                    token_embeddings[low:high] @ vectors, token_ids[order[block]] - low
                )
                log_probs[order[block]] = class_log_probs + token_log_probs
        return log_probs

    def _learn(self, sequences: np.ndarray, noise: np.ndarray) -> None:
        """Take one gradient step. Noise is sampled from the prior, which cancels out of the odds."""
        inputs = self._rows("input", sequences.ravel())
        predictions = self._predictions(inputs).reshape(*sequences.shape, -1)
        loss_mask = sequences != self._boundary
        loss_mask[:, : self._context] = False
        targets = sequences * loss_mask
        grad = self._contrast("symbol", predictions, loss_mask, targets, noise)
        grad += self._contrast(
            "class",
            predictions,
            loss_mask,
            self._class_of[targets],
            self._class_of[noise],
        )
        grad = np.ascontiguousarray(grad.reshape(len(inputs), -1)[self._context :, :-1])
        input_grad = np.zeros_like(inputs)
        position_grads = []
        for position, matrix in enumerate(
            np.split(self._weights("position"), self._context)
        ):
            input_grad[position : position + len(grad)] += grad @ matrix.T
            position_grads.append(inputs[position : position + len(grad)].T @ grad)
        self._ascend("input", sequences.ravel(), input_grad)
        position_grad = np.concatenate(position_grads)
        self._ascend("position", np.arange(len(position_grad)), position_grad)

    def _contrast(
        self,
        table_name: str,
        predictions: np.ndarray,
        loss_mask: np.ndarray,
        targets: np.ndarray,
        noise: np.ndarray,
    ) -> np.ndarray:
        """Apply an NCE update to target and noise embeddings; return the gradient of ``predictions``."""
        target_embeddings = self._rows(table_name, targets)
        noise_embeddings = self._rows(table_name, noise)
        target_logits = np.einsum(
            "sid,sid->si", predictions, target_embeddings
        ) - math.log(_NOISE_SAMPLES)
        noise_logits = noise_embeddings @ predictions.transpose(0, 2, 1) - math.log(
            _NOISE_SAMPLES
        )
        target_grad = (loss_mask * _sigmoid(-target_logits))[..., None]
        noise_grad = -(loss_mask[:, None] * _sigmoid(noise_logits))
        grads = np.concatenate(
            [target_grad * predictions, noise_grad @ predictions], axis=1
        )
        self._ascend(
            table_name,
            np.hstack([targets, noise]).ravel(),
            grads.reshape(-1, target_embeddings.shape[-1]),
        )
        return (
            target_grad * target_embeddings
            + noise_grad.transpose(0, 2, 1) @ noise_embeddings
        )

    def _ascend(
        self, table_name: str, row_indices: np.ndarray, grads: np.ndarray
    ) -> None:
        """Apply a sparse AdaGrad ascent step to the given rows."""
        unique_rows, inverse = np.unique(
            row_indices.astype(np.int64), return_inverse=True
        )
        summed_grads = np.array(
            [np.bincount(inverse, column) for column in grads.T], np.float32
        )
        table = self._table(table_name)
        updated = table.take(unique_rows, axis=0)
        updated[:, -1] += np.square(summed_grads).mean(axis=0)
        updated[:, :-1] += (
            summed_grads * (_LEARNING_RATE / np.sqrt(updated[:, -1] + 0.1))
        ).T
        table[unique_rows] = updated

    def _predictions(self, inputs: np.ndarray) -> np.ndarray:
        """Return the predicted vector at each stream position, with a trailing 1 for the bias."""
        count = len(inputs) - self._context
        matrices = np.split(self._weights("position"), self._context)
        predictions = np.ones((len(inputs), self._dimensions + 1), np.float32)
        predictions[self._context :, :-1] = sum(
            inputs[position : position + count] @ matrix
            for position, matrix in enumerate(matrices)
        )
        return predictions

    def _stream(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prefix each text with a full context of boundary tokens; return the stream and token positions."""
        positions = np.arange(len(token_ids)) + self._context * (
            arrays.offsets_to_row_indices(offsets) + 1
        )
        stream = np.full(len(token_ids) + self._context * len(offsets), self._boundary)
        stream[positions] = token_ids
        return stream, positions

    def _table(self, table_name: str) -> np.ndarray:
        start = 0
        for name, shape in self._shapes.items():
            if name == table_name:
                break
            start += math.prod(shape)
        return self.parameters[start : start + math.prod(shape)].reshape(shape)

    def _weights(self, table_name: str) -> np.ndarray:
        return self._table(table_name)[:, :-1]

    def _rows(self, table_name: str, row_indices: np.ndarray) -> np.ndarray:
        return self._table(table_name).take(row_indices, axis=0)[..., :-1]


def _with_prior(embeddings: np.ndarray, log_prior: np.ndarray) -> np.ndarray:
    return np.column_stack([embeddings[:, :-1], embeddings[:, -1] + log_prior])


def _log_softmax_at(logits: np.ndarray, row_indices: np.ndarray | int) -> np.ndarray:
    """Return the log-softmax of each column at the given row. Overwrites ``logits``."""
    logits -= logits.max(axis=0)
    target_logits = logits[row_indices, np.arange(logits.shape[1])]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
