"""Feature extraction for the text view of the quality classifier."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketloom.llm.arrays import StringHashes
from basketloom.llm.words import NON_NEWLINE, Words, translate

# Each byte is assigned the class of the first matching pattern.
BYTE_CLASSES = (
    rb"[a-z]",
    rb"[A-Z]",
    rb"[\x80-\xFF]",
    rb"[0-9]",
    rb"[.!?]",
    rb"[,;:]",
    rb"[-'\"()]",
    rb"[!-~]",
    rb"[ ]",
    rb"[\n]",
    rb"[\x00-\xFF]",
)
BYTE_TO_CLASS = bytes(
    next(
        class_id
        for class_id, pattern in enumerate(BYTE_CLASSES)
        if re.fullmatch(pattern, bytes([value]))
    )
    for value in range(256)
)
WORD_LENGTH_LIMITS = (1, 3, 6, 12, 24)
NUM_REPETITION_FEATURES = 3
NUM_SHAPE_FEATURES = (
    4 * len(BYTE_CLASSES) + len(WORD_LENGTH_LIMITS) + 1 + NUM_REPETITION_FEATURES
)
WORD_BUCKETS = 128
NUM_FEATURES = NUM_SHAPE_FEATURES + WORD_BUCKETS
# Added to the denominator of each frequency so that very short texts do not get extreme values.
SMOOTHING = 3


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of ``NUM_FEATURES`` features per text, all zero for a text without words.

    The first ``NUM_SHAPE_FEATURES`` are square roots of the relative frequencies of byte classes
    (overall, at word starts, at word ends and at line ends), word lengths, and repeated words and
    lines. The rest are sublinear word counts with signed feature hashing and L2 normalization.
    """
    words = Words(texts)
    lines = Words(texts, NON_NEWLINE)
    num_texts = len(texts)
    byte_classes = translate(words.data, BYTE_TO_CLASS)
    word_ids, vocabulary = words.encode()
    length_buckets = np.searchsorted(
        WORD_LENGTH_LIMITS, pc.utf8_length(vocabulary).to_numpy()
    )

    def compute_frequencies(
        text_indices: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            text_indices * num_bins + values, minlength=num_texts * num_bins
        ).reshape(num_texts, num_bins)
        return counts / (counts.sum(axis=1, keepdims=True) + SMOOTHING)

    pair_keys, term_counts = np.unique(
        (words.owner << 32) + word_ids, return_counts=True
    )
    pair_text_indices = pair_keys >> 32
    pair_word_ids = pair_keys & 0xFFFFFFFF
    is_duplicate_line = np.ones(len(lines), np.int64)
    is_duplicate_line[
        np.unique((lines.owner << 32) + lines.encode()[0], return_index=True)[1]
    ] = 0
    shape_features = [
        compute_frequencies(
            np.repeat(np.arange(num_texts), np.diff(words.text_starts)),
            byte_classes,
            len(BYTE_CLASSES),
        ),
        compute_frequencies(words.owner, byte_classes[words.starts], len(BYTE_CLASSES)),
        compute_frequencies(
            words.owner, byte_classes[words.ends - 1], len(BYTE_CLASSES)
        ),
        compute_frequencies(
            lines.owner, byte_classes[lines.ends - 1], len(BYTE_CLASSES)
        ),
        compute_frequencies(
            words.owner, length_buckets[word_ids], len(WORD_LENGTH_LIMITS) + 1
        ),
        compute_frequencies(
            words.owner, np.diff((words.owner << 32) + word_ids, prepend=-1) == 0, 2
        )[:, 1:],
        compute_frequencies(lines.owner, is_duplicate_line, 2)[:, 1:],
        (
            np.bincount(pair_text_indices, term_counts - 1, num_texts)
            / (words.counts + SMOOTHING)
        )[:, None],
    ]

    hash_buckets = (
        StringHashes(pc.utf8_lower(vocabulary)).whole() % np.uint64(2 * WORD_BUCKETS)
    ).astype(np.int64)
    bucket_sums = np.bincount(
        pair_text_indices * 2 * WORD_BUCKETS + hash_buckets[pair_word_ids],
        np.sqrt(term_counts),
        num_texts * 2 * WORD_BUCKETS,
    )
    hashed_features = bucket_sums.reshape(num_texts, WORD_BUCKETS, 2) @ np.array(
        [1.0, -1.0]
    )
    hashed_features /= np.maximum(
        np.linalg.norm(hashed_features, axis=1, keepdims=True), 1
    )
    return (
        np.hstack([np.sqrt(np.hstack(shape_features)), hashed_features])
        * (words.counts > 0)[:, None]
    ).astype(np.float16)
