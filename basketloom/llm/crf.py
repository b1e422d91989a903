"""A linear-chain conditional random field with two tags, 0 (clean) and 1 (marked).

Tokens from multiple texts are concatenated into one chain, and each text starts as if preceded by a clean token.
Forward and backward messages are cumulative products of 2 x 2 matrices. They are computed with a recursive
pairwise prefix scan, so the number of array operations does not depend on the lengths of individual texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from basketloom.llm.arrays import iter_balanced_slices

MAX_SCORE = 60.0
TOKENS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class Posterior:
    """Per-token marginal probabilities of tag 1, expected transition counts, and the log partition function."""

    marginals: np.ndarray
    pairs: np.ndarray
    log_partition: float


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> Posterior:
    """Compute the tag posterior from emission ``scores`` for tag 1 and ``transitions[i, j]`` from tag i to tag j.

    ``starts`` holds the index of each text's first token. Texts are processed in batches and never split.
    """
    offsets = np.append(starts, len(scores))
    marginals = np.empty(len(scores))
    pairs, log_partition = np.zeros((2, 2)), 0.0
    for text_slice in iter_balanced_slices(np.diff(offsets), TOKENS_PER_STEP):
        token_slice = slice(offsets[text_slice.start], offsets[text_slice.stop])
        batch = _compute_posterior(
            scores[token_slice], transitions, starts[text_slice] - token_slice.start
        )
        marginals[token_slice], pairs, log_partition = (
            batch.marginals,
            pairs + batch.pairs,
            log_partition + batch.log_partition,
        )
    return Posterior(marginals, pairs, log_partition)


def _compute_posterior(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> Posterior:
    factors = np.repeat(
        np.exp(transitions.clip(-MAX_SCORE, MAX_SCORE))[:, :, None], len(scores), axis=2
    )
    factors[:, 1] *= np.exp(scores.clip(-MAX_SCORE, MAX_SCORE))
    factors[1][:, starts] = factors[0][:, starts]
    forward = _compute_messages(np.array([1.0, 0.0]), factors)
    forward[:, starts] = [[1.0], [0.0]]
    backward = _compute_messages(
        np.array([0.5, 0.5]), factors.transpose(1, 0, 2)[:, :, ::-1]
    )[:, ::-1]

    joint = factors
    joint *= forward[:, None]
    log_partition = float(np.log(joint.sum(axis=(0, 1))).sum())
    joint *= backward
    joint /= joint.sum(axis=(0, 1))
    return Posterior(
        np.minimum(joint[0, 1] + joint[1, 1], 1), joint.sum(axis=2), log_partition
    )


def _compute_messages(initial: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Return, for each position, the product of ``initial`` and all preceding factors, normalised to sum to 1."""
    length = factors.shape[2]
    if length == 1:
        return initial[:, None]
    pair_products = factors[:, :, ::2].copy()
    even = pair_products[:, :, : length // 2].copy()
    odd = factors[:, :, 1::2].copy()
    pair_products[:, :, : length // 2] = even[:, :1] * odd[0] + even[:, 1:] * odd[1]
    even_messages = _compute_messages(
        initial, pair_products / pair_products.sum(axis=(0, 1))
    )
    messages = np.empty((2, length))
    messages[:, ::2], messages[:, 1::2] = even_messages, _propagate_messages(
        even_messages[:, : length // 2], even
    )
    return messages


def _propagate_messages(messages: np.ndarray, factors: np.ndarray) -> np.ndarray:
    propagated = messages[0] * factors[0] + messages[1] * factors[1]
    return propagated / (propagated[0] + propagated[1])
