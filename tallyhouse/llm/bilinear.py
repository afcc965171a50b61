"""A log-bilinear language model (Mnih and Hinton 2007), trained by noise-contrastive estimation (Mnih and Teh 2012).

Context token embeddings are projected by position-specific matrices and summed into a predicted vector. A two-level
hierarchical softmax scores the class, then the token within it, by dot products with that vector. The number of
classes equals the class size, so exact normalization takes two small matrix products instead of one over the whole
vocabulary.
"""

import math
from itertools import pairwise

import numpy as np

from tallyhouse.llm.texts import lengths_to_offsets

_NOISE_TABLE_FACTOR = 16
# Each bias is updated by its mean error in the batch, smoothed with this many zero-error pseudocounts.
_BIAS_DAMPING = 8
_TOKENS_PER_STEP = 4096
_TOKENS_PER_MATMUL = 1024


class LogBilinear:
    """Language model over token IDs ``0 .. len(counts) - 1``, initialized to their unigram distribution.

    All parameters and optimizer state live in the flat ``state`` array, so separately trained replicas can be averaged.
    """

    def __init__(
        self, counts: np.ndarray, dimensions: int = 16, context: int = 3, seed: int = 0
    ):
        if dimensions % 2:
            raise ValueError("dimensions must be even")
        self.context = context
        self._side = math.isqrt(len(counts) - 1) + 1
        n_classes = self._side
        rng = np.random.default_rng(seed)
        counts_by_class = np.append(
            counts, np.zeros(n_classes * n_classes - len(counts))
        ).reshape(n_classes, n_classes)
        # Each row is one softmax group: a row of tokens per class, then a final row for the classes themselves.
        weights = np.vstack([counts_by_class, counts_by_class.sum(axis=1)])
        probs = np.maximum(
            weights / np.maximum(weights.sum(axis=1, keepdims=True), 1), 1e-30
        )
        # Every output gets one slot in the noise sampling table; the rest are allocated by probability.
        slot_counts = 1 + np.floor(
            probs * n_classes * (_NOISE_TABLE_FACTOR - 1)
        ).astype(np.int64)
        slot_counts[:, 0] += n_classes * _NOISE_TABLE_FACTOR - slot_counts.sum(axis=1)
        self._noise = np.repeat(
            np.arange(weights.size, dtype=np.int32), slot_counts.ravel()
        )
        self._log_noise = np.log(
            slot_counts.ravel() / (n_classes * _NOISE_TABLE_FACTOR)
        ).astype(np.float32)

        embeddings = rng.normal(0, 0.1, (n_classes * n_classes, dimensions))
        projection = np.tile(np.eye(dimensions) / math.sqrt(context), (context, 1))
        outputs = rng.normal(0, 0.1, (weights.size, dimensions))
        grad_sq_sums = [
            np.ones(len(param)) for param in (embeddings, projection, outputs)
        ]
        tensors = [
            embeddings,
            projection,
            outputs,
            np.log(probs.ravel()),
            *grad_sq_sums,
        ]
        self._shapes = [tensor.shape for tensor in tensors]
        self.state = np.concatenate([tensor.ravel() for tensor in tensors]).astype(
            np.float32
        )

    def train(
        self,
        histories: np.ndarray,
        tokens: np.ndarray,
        rng: np.random.Generator,
        n_noise: int = 2,
        lr: float = 0.15,
    ) -> None:
        """Train for one shuffled epoch with AdaGrad, contrasting each target with ``n_noise`` noise samples.

        ``histories[k]`` holds the tokens ``k + 1`` positions before ``tokens``.
        """
        embeddings, projection, outputs, biases, *grad_sq_sums = self._parts()
        order = rng.permutation(len(tokens))
        n_slots = self._side * _NOISE_TABLE_FACTOR
        examples = np.stack([tokens, *histories], axis=1).take(order, axis=0)
        for batch in np.array_split(examples, -(-len(examples) // _TOKENS_PER_STEP)):
            context_ids = batch[:, 1:].ravel()
            context_vecs = embeddings.take(context_ids, axis=0).reshape(len(batch), -1)
            predicted = context_vecs @ projection
            targets = self._choices(batch[:, 0])
            noise = self._noise[
                targets // self._side * n_slots
                + rng.integers(n_slots, size=(n_noise, *targets.shape))
            ]
            samples = np.vstack([targets, *noise])

            output_vecs = outputs.take(samples, axis=0)
            logits = (
                np.einsum("cbd,bd->cb", output_vecs, predicted)
                + (biases - self._log_noise)[samples]
                - math.log(n_noise)
            )
            errors = -0.5 - 0.5 * np.tanh(0.5 * logits)
            errors[: len(targets)] += 1
            grad_predicted = np.einsum("cbd,cb->bd", output_vecs, errors)
            grads = [
                _sum_by_row(
                    context_ids,
                    (grad_predicted @ projection.T).reshape(len(context_ids), -1),
                ),
                (
                    np.arange(len(projection)),
                    context_vecs.T @ grad_predicted / len(batch),
                ),
                _sum_by_row(
                    samples.ravel(),
                    np.einsum("cb,bd->cbd", errors, predicted).reshape(
                        samples.size, -1
                    ),
                ),
            ]
            for param, (rows, grad), grad_sq_sum in zip(
                (embeddings, projection, outputs), grads, grad_sq_sums
            ):
                grad_sq_sum[rows] += np.einsum("rd,rd->r", grad, grad) / grad.shape[1]
                step_sizes = lr / np.sqrt(grad_sq_sum[rows])
                param[rows] = param.take(rows, axis=0) + np.einsum(
                    "r,rd->rd", step_sizes, grad
                )
            sample_counts = np.bincount(samples.ravel(), minlength=len(biases))
            biases += (
                lr
                * np.bincount(samples.ravel(), errors.ravel(), len(biases))
                / (sample_counts + _BIAS_DAMPING)
            )

    def log_probabilities(
        self, histories: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Return each token's natural log probability given its history, normalized over the vocabulary."""
        embeddings, projection, outputs, biases = self._parts()[:4]
        # A trailing column of ones folds the biases into the same matrix product.
        weights = np.column_stack([outputs, biases])
        predicted = np.ones((len(tokens), len(outputs.T) + 1), np.float32)
        for start in range(0, len(tokens), _TOKENS_PER_STEP):
            context_vecs = embeddings.take(
                histories[:, start : start + _TOKENS_PER_STEP].T, axis=0
            )
            predicted[start : start + _TOKENS_PER_STEP, :-1] = (
                context_vecs.reshape(len(context_vecs), -1) @ projection
            )
        log_probs = np.zeros(len(tokens))
        for targets in self._choices(tokens):
            groups, positions = np.divmod(targets.astype(np.int32), self._side)
            order = np.argsort(groups.astype(np.int16), kind="stable")
            for group, (group_start, group_end) in enumerate(
                pairwise(lengths_to_offsets(np.bincount(groups)))
            ):
                for start in range(group_start, group_end, _TOKENS_PER_MATMUL):
                    batch = order[start : min(start + _TOKENS_PER_MATMUL, group_end)]
                    logits = (
                        weights[group * self._side : (group + 1) * self._side]
                        @ predicted.take(batch, axis=0).T
                    )
                    log_probs[batch] += logits[
                        positions[batch], np.arange(len(batch))
                    ] - _log_sum_exp(logits)
        return log_probs

    def _choices(self, tokens: np.ndarray) -> np.ndarray:
        return np.stack([tokens, self._side * self._side + tokens // self._side])

    def _parts(self) -> list[np.ndarray]:
        bounds = pairwise(
            lengths_to_offsets([math.prod(shape) for shape in self._shapes])
        )
        return [
            self.state[start:end].reshape(shape)
            for (start, end), shape in zip(bounds, self._shapes)
        ]


def _log_sum_exp(logits: np.ndarray) -> np.ndarray:
    """Compute log-sum-exp per column, using the numerically stable method only on overflow or underflow."""
    with np.errstate(over="ignore", invalid="ignore"):
        sums = np.ones(len(logits), np.float32) @ np.exp(logits)
    return (
        np.log(sums)
        if 1e-30 < sums.min() and sums.max() < np.inf
        else np.logaddexp.reduce(logits)
    )


def _sum_by_row(
    row_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``row_ids`` and the sum of ``values`` for each."""
    index = np.bincount(row_ids)
    unique_ids = np.flatnonzero(index)
    # View the floats as complex numbers to add them two at a time.
    pairs = values.view(np.complex64)
    sums = np.zeros((len(unique_ids), pairs.shape[1]), np.complex64)
    index[unique_ids] = np.arange(len(unique_ids))
    np.add.at(
        sums.ravel(),
        np.arange(sums.size).reshape(sums.shape).take(index[row_ids], axis=0).ravel(),
        pairs.ravel(),
    )
    return unique_ids, sums.view(np.float32)
