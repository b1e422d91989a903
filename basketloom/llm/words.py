"""Vectorized word tokenization of a batch of texts into flat arrays."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketloom.llm.arrays import buffer_to_strings, strings_to_buffer, sizes_to_offsets


def build_byte_mask(pattern: bytes) -> bytes:
    """Build a translation table that maps the bytes of a character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_SPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")
NON_NEWLINE = build_byte_mask(rb"[^\n]")


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Replace each byte with its entry in ``table``."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


class Words:
    """Words (maximal runs of ``word_bytes``) in non-null texts, indexed across the whole batch.

    ``data`` holds the newline-terminated texts; ``starts`` and ``ends`` are byte offsets into it.
    Word ``i`` belongs to text ``owner[i]``; text ``t`` has ``counts[t]`` words starting at ``first[t]``.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NON_SPACE, lower: bool = False
    ):
        texts = texts.cast(pa.string())
        terminated_texts = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if lower else texts, "", "\n"
        )
        self.data, self.text_starts = strings_to_buffer(terminated_texts)
        self._edges = np.flatnonzero(
            np.diff(translate(self.data, word_bytes).view(bool), prepend=False)
        )
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self._owner = None

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        if self._owner is None:
            self._owner = np.repeat(np.arange(len(self.counts)), self.counts)
        return self._owner

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        words_and_separators = buffer_to_strings(
            self.data, np.append(self._edges, len(self.data)), pa.string()
        )
        return words_and_separators.take(
            np.arange(0, len(self._edges), 2, dtype=np.int32)
        )

    def encode(self) -> tuple[np.ndarray, pa.StringArray]:
        """Dictionary-encode the words and return their indices and the batch vocabulary."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(sizes_to_offsets(values)[self.first])

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word indices of each maximal run of true ``mask`` values within a text."""
        indices = np.flatnonzero(mask)
        is_run_start = (np.diff(indices, prepend=-2) > 1) | (
            np.diff(self.owner[indices], prepend=-1) > 0
        )
        return indices[is_run_start], indices[np.roll(is_run_start, -1)]

    def char_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word spans ``first`` to ``last`` into start and end code point offsets within each text."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        base, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self.text_starts[self.owner[first]],
                self.starts[first],
                self.ends[last],
            )
        )
        return start - base, end - base
