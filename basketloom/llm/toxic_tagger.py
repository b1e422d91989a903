"""Feature extraction, training and inference for the conditional random field (CRF) that tags toxic tokens."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketloom.llm import crf
from basketloom.llm.arrays import (
    RollingHash,
    StringHashes,
    build_list_array,
    mix64,
    sigmoid,
)
from basketloom.llm.optimizers import fit_logistic, minimize
from basketloom.llm.words import ALPHANUMERIC, Words

PREFIX_BYTES = (3, 4, 5, 6, 7, 8, 10)
SUFFIX_BYTES = (4,)
# Word and affix features. Each word also has two context features, applied to the next and previous tokens.
NUM_WORD_FEATURES = 1 + len(PREFIX_BYTES) + len(SUFFIX_BYTES)
# A context feature gets a weight only if its word is adjacent to at least this many toxic tokens.
MIN_NEIGHBOUR_SUPPORT = 10
# Marginals below this are treated as noise so they cannot accumulate into a false positive on long texts.
NOISE_FLOOR = 0.1
# A cue must be at least this many times as frequent in toxic texts as in clean ones.
MIN_CUE_LIFT = 8
# Before training, pooling uses only the log odds that at least one token above the noise floor is toxic.
DEFAULT_POOLING_WEIGHTS = np.array([1.0, 0, 0, 0])
POOLING_PENALTY = np.eye(4) / 4


class Tokens:
    """A tokenized block of texts, with one row of feature keys per distinct word."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts, ALPHANUMERIC, lower=True)
        self.ids, vocabulary = self.words.encode()
        self.starts = self.words.first[:-1][self.words.counts > 0]
        hashes = StringHashes(pc.utf8_lower(vocabulary))
        word_hashes = hashes.whole()
        affix_hashes = [
            *map(hashes.prefix, PREFIX_BYTES),
            *map(hashes.suffix, SUFFIX_BYTES),
        ]
        self.keys = np.column_stack(
            [
                word_hashes,
                *affix_hashes,
                word_hashes + np.uint64(1),
                word_hashes + np.uint64(2),
            ]
        )

    def from_previous(self, values: np.ndarray) -> np.ndarray:
        """Return the previous token's value for each token, or 0 at the start of a text."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = 0
        return shifted

    def from_next(self, values: np.ndarray) -> np.ndarray:
        """Return the next token's value for each token, or 0 at the end of a text."""
        shifted = np.roll(values, -1)
        shifted[self.starts - 1] = 0
        return shifted

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each token. ``weights`` has the same shape as ``keys``."""
        word_scores = weights[:, :NUM_WORD_FEATURES].sum(axis=1)
        next_scores = weights[:, -2].copy()
        prev_scores = weights[:, -1].copy()
        return (
            word_scores[self.ids]
            + self.from_previous(next_scores[self.ids])
            + self.from_next(prev_scores[self.ids])
        )

    def by_key(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the tokens each feature applies to. The result has the same shape as ``keys``."""
        word_sums, next_sums, prev_sums = (
            np.bincount(self.ids, token_values, len(self.keys))
            for token_values in (
                values,
                self.from_next(values),
                self.from_previous(values),
            )
        )
        return np.column_stack([*[word_sums] * NUM_WORD_FEATURES, next_sums, prev_sums])

    def slots(self, known_keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the sorted ``known_keys``, or ``len(known_keys)`` if it is missing."""
        prefilter = np.zeros(1 << 20, bool)
        prefilter[known_keys >> np.uint64(44)] = True
        is_candidate = prefilter[(self.keys >> np.uint64(44)).view(np.int64)]
        positions = np.searchsorted(known_keys, self.keys[is_candidate])
        indices = np.full(self.keys.shape, len(known_keys))
        indices[is_candidate] = np.where(
            np.append(known_keys, np.uint64(0))[positions] == self.keys[is_candidate],
            positions,
            len(known_keys),
        )
        return indices


@dataclass(frozen=True)
class ToxicTagger:
    """A CRF tagger defined by sorted feature keys, their weights, tag transition scores and pooling weights."""

    keys: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    pooling: np.ndarray

    @staticmethod
    def fit(
        tokens: Tokens,
        tags: np.ndarray,
        is_toxic: np.ndarray,
        penalty: float,
        steps: int,
    ) -> ToxicTagger:
        """Maximise the L2-regularised likelihood of ``tags``, using only features observed on toxic tokens.

        Pooling weights are then fitted to ``is_toxic``, since one ambiguous word need not make a long text toxic.
        """
        support = tokens.by_key(tags.astype(float))
        keys = np.unique(
            tokens.keys[
                support >= np.repeat([1, MIN_NEIGHBOUR_SUPPORT], [NUM_WORD_FEATURES, 2])
            ]
        )
        feature_indices = tokens.slots(keys)
        transition_counts = np.bincount(
            2 * tokens.from_previous(tags) + tags, minlength=4
        )

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(feature_indices.ravel(), values.ravel(), len(keys) + 1)[
                :-1
            ]

        # Diagonal preconditioning: frequent features take smaller steps, which evens out the curvature.
        scale = 1 / np.sqrt(
            1 + np.append(np.full(4, tags.sum()), sum_by_feature(support))
        )
        log_base_rate = np.log((tags.sum() + 0.01) / (len(tags) + 100))
        prior_mean = np.append(
            [0, log_base_rate, 0, log_base_rate], np.zeros(len(keys))
        )

        def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
            delta = point * scale
            params = prior_mean + delta
            scores = tokens.scores(np.append(params[4:], 0)[feature_indices])
            posterior = crf.forward_backward(
                scores, params[:4].reshape(2, 2), tokens.starts
            )
            gold_score = (
                scores[tags].clip(max=crf.MAX_SCORE).sum()
                + params[:4].clip(max=crf.MAX_SCORE) @ transition_counts
            )
            feature_gradient = sum_by_feature(tokens.by_key(posterior.marginals - tags))
            gradient = np.append(
                posterior.pairs.ravel() - transition_counts, feature_gradient
            )
            return (
                posterior.log_partition - gold_score + penalty * delta @ delta / 2,
                (gradient + penalty * delta) * scale,
            )

        params = (
            prior_mean + minimize(objective, np.zeros(len(prior_mean)), steps) * scale
        )
        tagger = ToxicTagger(
            keys, params[4:], params[:4].reshape(2, 2), DEFAULT_POOLING_WEIGHTS
        )
        if not tags.any():
            return tagger
        pooling_features = _compute_pooling_features(tokens, tagger.marginals(tokens))
        pooling = fit_logistic(
            pooling_features,
            is_toxic.astype(float),
            POOLING_PENALTY,
            POOLING_PENALTY @ DEFAULT_POOLING_WEIGHTS,
        )
        return replace(tagger, pooling=pooling)

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return each token's marginal probability of being toxic."""
        scores = tokens.scores(np.append(self.weights, 0)[tokens.slots(self.keys)])
        return crf.forward_backward(scores, self.transitions, tokens.starts).marginals

    def tag(self, texts: pa.Array, threshold: float) -> dict:
        """Return each text's ``score`` and ``toxic_spans``, the token runs with marginals of at least ``threshold``."""
        tokens = Tokens(texts)
        words = tokens.words
        marginals = self.marginals(tokens)
        scores = sigmoid(
            _compute_pooling_features(tokens, marginals) @ self.pooling
        ) * (words.counts > 0)
        first, last = words.runs(marginals >= threshold)
        columns = [
            *words.char_spans(first, last),
            np.maximum.reduceat(marginals, first),
        ]
        spans = pa.StructArray.from_arrays(columns, ["start", "end", "probability"])
        return {
            "score": scores,
            "toxic_spans": build_list_array(spans, words.owner[first], len(texts)),
        }


def _compute_pooling_features(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: log odds of any toxic token, expected distinct toxic words, their rate and a bias term."""
    words = tokens.words
    num_texts = len(tokens.words.counts)
    candidates = np.flatnonzero(marginals >= NOISE_FLOOR)
    text_word_keys = (words.owner[candidates] << 32) + tokens.ids[candidates]
    _, inverse, counts = np.unique(
        text_word_keys, return_inverse=True, return_counts=True
    )
    expected_counts = np.bincount(
        words.owner[candidates], marginals[candidates] / counts[inverse], num_texts
    )
    max_marginals = np.zeros(num_texts)
    p_all_clean = np.ones(num_texts)
    max_marginals[words.counts > 0] = np.maximum.reduceat(marginals, tokens.starts)
    np.multiply.at(
        p_all_clean,
        words.owner[candidates],
        (1 - marginals[candidates]) ** (1 / counts[inverse]),
    )
    p_any_toxic = np.maximum(max_marginals, 1 - p_all_clean).clip(0.01, 0.999)
    log_rate = np.log1p(1000 * expected_counts / (words.counts + 100))
    return np.column_stack(
        [
            np.log(p_any_toxic / (1 - p_any_toxic)),
            np.log1p(expected_counts),
            log_rate,
            np.ones(num_texts),
        ]
    )


def tags_from_spans(tokens: Tokens, spans: pa.ListArray) -> np.ndarray:
    """Tag the tokens that overlap a ``start, end`` span of their text."""
    token_indices = np.arange(len(tokens.ids))
    token_starts, token_ends = (
        (tokens.words.owner << 32) + bounds
        for bounds in tokens.words.char_spans(token_indices, token_indices)
    )
    text_offsets = (
        np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
        << 32
    )
    span_starts, span_ends = (
        spans.flatten().field(name).fill_null(0).to_numpy().clip(0, 1 << 31)
        for name in ("start", "end")
    )
    coverage_deltas = np.zeros(len(token_indices) + 1, np.int64)
    np.add.at(
        coverage_deltas,
        np.searchsorted(
            token_ends, (text_offsets + span_starts)[span_starts < span_ends], "right"
        ),
        1,
    )
    np.add.at(
        coverage_deltas,
        np.searchsorted(
            token_starts, (text_offsets + span_ends)[span_starts < span_ends]
        ),
        -1,
    )
    return np.cumsum(coverage_deltas[:-1]) > 0


def tags_from_document_labels(tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Derive token tags from document labels by tagging the tokens in toxic texts that match a cue.

    A cue is a word or affix that is significantly more frequent in toxic texts, after correcting
    for multiple comparisons across all words and affixes. Each word counts once per text.
    """
    token_mask = _is_first_occurrence(tokens, is_toxic)[tokens.words.owner]
    text_word_keys = np.unique_counts(
        (tokens.words.owner[token_mask] << 32) + tokens.ids[token_mask]
    ).values
    in_toxic = is_toxic[text_word_keys >> 32]
    word_ids = text_word_keys & 0xFFFFFFFF
    if in_toxic.all() or not in_toxic.any():
        return np.zeros(len(tokens.ids), bool)
    toxic_doc_freq, clean_doc_freq = (
        np.bincount(word_ids[mask], minlength=len(tokens.keys))
        for mask in (in_toxic, ~in_toxic)
    )

    is_cue = np.zeros(len(tokens.keys), bool)
    base_rate = in_toxic.mean()
    prior_odds = base_rate / (1 - base_rate)
    for keys in tokens.keys[:, :NUM_WORD_FEATURES].T:
        feature_ids = np.unique(keys, return_inverse=True)[1]
        toxic_counts = np.bincount(feature_ids, toxic_doc_freq)
        clean_counts = np.bincount(feature_ids, clean_doc_freq)
        precision = (toxic_counts / np.maximum(toxic_counts + clean_counts, 1)).clip(
            1e-9, 1 - 1e-9
        )
        log_likelihood_ratio = toxic_counts * np.log(
            precision / base_rate
        ) + clean_counts * np.log((1 - precision) / (1 - base_rate))
        has_min_lift = toxic_counts >= MIN_CUE_LIFT * prior_odds * clean_counts
        is_cue |= (
            has_min_lift
            & (log_likelihood_ratio > np.log(NUM_WORD_FEATURES * len(toxic_counts)))
        )[feature_ids]
    return (
        is_cue & (toxic_doc_freq >= MIN_CUE_LIFT / 2 * prior_odds * clean_doc_freq)
    )[tokens.ids] & is_toxic[tokens.words.owner]


def _is_first_occurrence(tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Return False for texts sharing a MinHash with an earlier text of the same class, as duplicates add no evidence."""
    non_empty = np.flatnonzero(tokens.words.counts)
    trigram_hashes = RollingHash(np.append(tokens.ids, [0, 0])).at(
        np.arange(len(tokens.ids)), 3
    )
    is_first = np.ones(len(is_toxic), bool)
    for seed in np.arange(2, dtype=np.uint64):
        min_hashes = (
            np.minimum.reduceat(mix64(trigram_hashes + seed), tokens.starts)
            + is_toxic[non_empty]
        )
        is_first[np.delete(non_empty, np.unique(min_hashes, return_index=True)[1])] = (
            False
        )
    return is_first
