"""Logistic regression on sparse term features, fitted in few passes over a large table.

Correlated unigrams and bigrams make the loss ill-conditioned, so plain L-BFGS needs more
iterations as the dataset grows. This solver preconditions it with a Hessian approximation: exact
for the most frequent terms, and diagonal for the rest. Preconditioning changes the optimisation
path but not the minimum, and every iteration uses all terms and texts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from stayline.models.blocks import cached_blocks, task_count

BLOCK_ROWS = 20_000
COMMON_TERMS = 2_048
PAIR_BATCH_SIZE = 1_000_000
LBFGS_HISTORY_SIZE = 30
# The fit has converged when the relative loss decrease over this many steps is within tolerance.
WARMUP_STEPS = 10
# Fraction of the decrease predicted by the gradient that a line search step must achieve.
_ARMIJO_CONSTANT = 1e-4


class _TextBlock(NamedTuple):
    """A block of texts: flattened term indices, the term count per text, and labels."""

    terms: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray

    @property
    def scales(self) -> np.ndarray:
        return np.maximum(self.lengths, 1) ** -0.5

    def per_text(self, values: np.ndarray) -> np.ndarray:
        offsets = self.lengths.cumsum() - self.lengths
        return np.add.reduceat(np.append(values, 0), offsets) * (self.lengths > 0)

    def per_term(self, values: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.terms, values.repeat(self.lengths), width)

    def margins(self, point: np.ndarray) -> np.ndarray:
        return self.per_text(point.take(self.terms)) * self.scales + point[-1]


def fit_term_weights(
    examples: DataFrame, size: int, width: int, tolerance: float
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise total log loss plus ``||weights||^2 / 2``.

    Each of the ``size`` examples has a ``label`` and distinct ``terms`` indices below ``width``,
    which encode an L2-normalised binary vector. Both labels, 0 and 1, must be present.
    """

    def to_block(table: pa.Table) -> _TextBlock:
        term_lists = table["terms"].combine_chunks()
        terms = term_lists.flatten().to_numpy().astype(np.min_scalar_type(width - 1))
        return _TextBlock(
            terms, term_lists.value_lengths().to_numpy(), table["label"].to_numpy()
        )

    num_partitions = task_count(examples.sparkSession, size, BLOCK_ROWS)
    blocks = cached_blocks(examples.repartition(num_partitions), to_block, BLOCK_ROWS)
    try:
        point = _minimise(blocks, width, tolerance)
    finally:
        blocks.unpersist()
    return point[:-1], float(point[-1])


def _minimise(blocks: RDD, width: int, tolerance: float) -> np.ndarray:
    doc_freqs = blocks.map(
        lambda texts: texts.per_term(np.ones(len(texts.labels)), width)
    )
    common_terms = np.argsort(-doc_freqs.treeReduce(np.add), kind="stable")[
        :COMMON_TERMS
    ]
    point = np.zeros(width + 1)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    rebuild_at = 0
    loss, grad = _loss_and_slope(blocks, point)
    losses = deque([loss], WARMUP_STEPS + 1)
    for iteration in count():
        if iteration == rebuild_at:
            precondition = _build_preconditioner(blocks, point, common_terms)
            rebuild_at = 6 * (iteration + 1)
            history.clear()
        step = -_lbfgs_direction(grad, history, precondition)
        while loss + grad @ step < loss:
            next_loss, next_grad = _loss_and_slope(blocks, point + step)
            if next_loss < loss + _ARMIJO_CONSTANT * (grad @ step):
                break
            step /= 4
        else:
            return point
        if step @ (next_grad - grad) > 0:
            history.append((step, next_grad - grad))
        point = point + step
        loss = next_loss
        grad = next_grad
        losses.append(loss)
        if losses[0] - loss <= tolerance * loss:
            return point


def _lbfgs_direction(
    grad: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    precondition: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over recent steps and their gradient differences."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ grad / (step @ grad_diff))
        grad = grad - alphas[-1] * grad_diff
    direction = precondition(grad)
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ precondition(grad_diff))
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _loss_and_slope(blocks: RDD, point: np.ndarray) -> tuple[float, np.ndarray]:
    """Compute the loss and gradient in one pass.

    ``point`` holds the weights followed by the intercept, which is not regularised.
    """

    def aggregate_block(texts: _TextBlock) -> np.ndarray:
        margins = texts.margins(point)
        errors = (1 + np.tanh(margins / 2)) / 2 - texts.labels
        loss = (np.logaddexp(0, margins) - texts.labels * margins).sum()
        return np.r_[
            texts.per_term(errors * texts.scales, len(point) - 1), errors.sum(), loss
        ]

    totals = blocks.map(aggregate_block).treeReduce(np.add)
    weights = point[:-1]
    return totals[-1] + weights @ weights / 2, totals[:-1] + np.append(weights, 0)


def _build_preconditioner(
    blocks: RDD, point: np.ndarray, common_terms: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Approximate the Hessian at ``point`` in one pass; return a function applying its inverse."""
    width, dim = len(point) - 1, len(common_terms) + 1

    def aggregate_partition(partition: Iterable[_TextBlock]) -> Iterator[np.ndarray]:
        totals = np.zeros(dim**2 + width)
        term_to_index = np.full(width, -1)
        hessian = totals[: dim**2].reshape(dim, dim)
        hessian_diag = totals[dim**2 :]
        term_to_index[common_terms] = np.arange(len(common_terms))
        for texts in partition:
            curvatures = (1 - np.tanh(texts.margins(point) / 2) ** 2) / 4
            hessian_diag += texts.per_term(curvatures * texts.scales**2, width)
            hessian[-1] += np.append(
                texts.per_term(curvatures * texts.scales, width)[common_terms],
                curvatures.sum(),
            )
            _accumulate_term_pairs(
                hessian,
                texts,
                term_to_index.take(texts.terms),
                curvatures * texts.scales**2,
            )
        hessian[:, -1] = hessian[-1]
        yield totals

    totals = blocks.mapPartitions(aggregate_partition).treeReduce(np.add)
    dense_indices = np.append(common_terms, width)
    inverse = np.linalg.inv(totals[: dim**2].reshape(dim, dim) + np.eye(dim))
    diagonal = np.append(totals[dim**2 :], 0) + 1

    def precondition(grad: np.ndarray) -> np.ndarray:
        preconditioned = grad / diagonal
        preconditioned[dense_indices] = inverse @ grad[dense_indices]
        return preconditioned

    return precondition


def _accumulate_term_pairs(
    hessian: np.ndarray,
    texts: _TextBlock,
    indices: np.ndarray,
    text_weights: np.ndarray,
) -> None:
    """Add each text's weight to ``hessian`` for every pair of its terms, skipping index -1."""
    lengths = texts.per_text(indices >= 0)
    indices = indices[indices >= 0]
    offsets = lengths.cumsum() - lengths
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        for batch in np.array_split(rows, len(rows) * length**2 // PAIR_BATCH_SIZE + 1):
            batch_indices = indices[offsets[batch, None] + np.arange(length)]
            pair_indices = (
                batch_indices[:, :, None] * len(hessian) + batch_indices[:, None, :]
            )
            np.add.at(
                hessian.reshape(-1),
                pair_indices.ravel(),
                text_weights[batch].repeat(length**2),
            )
