"""Wrappers for pretrained tokenizers, and text splitting that preserves tokenization."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from basketloom.llm.arrays import buffer_to_strings, strings_to_buffer, sizes_to_offsets
from basketloom.llm.words import build_byte_mask, translate

SEPARATORS = build_byte_mask(rb"[ \n]")
VISIBLE = build_byte_mask(rb"[^\x00-\x20]")
PUNCTUATION = build_byte_mask(rb"[.,;:!?]")
LETTERS = build_byte_mask(rb"[A-Za-z]")
# Prefix for continuation chunks, so the tokenizer does not treat them as the start of a text.
ANCHOR = "a"
# Matches tokens that span a split point, including the vocabulary encodings of spaces and newlines.
SPANNING_TOKEN = re.compile("[!-~][ \n▁ĠĊ]")
PUNCTUATED_TOKEN = re.compile("[A-Za-z][.,;:!?]")
# Sample text used to detect any other tokenization changes at split points.
PROBE_TEXT = " One of the best,  it's said:\n\n(café) 12 345 x.\n y\tz \n中文 \N{NO-BREAK SPACE} ▁ end "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def find_safe_split_offsets(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets of spaces and newlines that directly follow a visible character.

    Non-ASCII spaces and the SentencePiece space marker all have a lead byte of C2, E1, E2 or E3,
    so offsets that follow any character with one of those lead bytes are excluded.
    """
    splits = (
        np.flatnonzero(
            translate(data[1:], SEPARATORS).view(bool)
            & translate(data[:-1], VISIBLE).view(bool)
        )
        + 1
    )
    two_back = data.take(splits - 2, mode="clip")
    three_back = data.take(splits - 3, mode="clip")
    return splits[(two_back != 0xC2) & ((three_back < 0xE1) | (three_back > 0xE3))]


def split_texts(
    texts: pa.Array, part_bytes: int | None, at_punctuation: bool = False
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts at safe offsets into chunks of about ``part_bytes``; ``None`` disables splitting by size.

    Returns the chunks and each text's offset into the chunk array. An empty text produces no chunks,
    and a span with no safe offset is left intact. ``at_punctuation`` also splits words from their
    trailing punctuation.
    """
    data, text_starts = strings_to_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_starts] = True
    if part_bytes:
        splits = find_safe_split_offsets(data)
        if part_bytes > 1:
            parent_start = text_starts[
                np.searchsorted(text_starts, splits, "right") - 1
            ]
            window_start = splits - (splits - parent_start) % part_bytes
            splits = splits[
                (window_start > parent_start) & (np.diff(window_start, prepend=-1) > 0)
            ]
        is_boundary[splits] = True
    if at_punctuation:
        is_boundary[1:-1] |= translate(data[1:], PUNCTUATION).view(bool) & translate(
            data[:-1], LETTERS
        ).view(bool)
    boundaries = np.flatnonzero(is_boundary)
    return buffer_to_strings(data, boundaries, pa.string()), np.searchsorted(
        boundaries, text_starts
    )


class Encoder:
    """A ``tokenizers`` (.json) or SentencePiece (.model) wrapper with no added special tokens, padding or truncation.

    The file is read once at construction and serialized to tasks with the encoder. ``can_cut``
    indicates whether texts can be encoded in chunks; otherwise callers encode them whole.
    ``can_cut_punctuation`` indicates whether words and trailing punctuation can also be encoded separately.
    """

    def __init__(self, path: str):
        self._suffix = Path(path).suffix
        if self._suffix not in (".json", ".model"):
            raise ValueError(f"a tokenizer file must end in .json or .model: {path}")
        self._content = Path(path).read_bytes()
        self._library = None
        self._anchor = ""
        if not self._survives_cuts():
            self._anchor = ANCHOR
        self.can_cut = self._survives_cuts() and not any(
            map(SPANNING_TOKEN.search, self._tokens())
        )
        self.can_cut_punctuation = self._survives_cuts(True) and not any(
            map(PUNCTUATED_TOKEN.search, self._tokens())
        )

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_library": None}

    @property
    def is_context_free(self) -> bool:
        """Whether a chunk encodes to the same token IDs regardless of its position in the text."""
        return self.can_cut and not self._anchor

    def lengths(self, chunks: Sequence[str], is_continuation: np.ndarray) -> np.ndarray:
        """Return the token count of each chunk; ``is_continuation`` marks chunks that do not start a text."""
        if self._anchor:
            chunks = [
                self._anchor + chunk if flag else chunk
                for chunk, flag in zip(chunks, is_continuation.tolist())
            ]
        *token_counts, anchor_length = map(len, self._encode([*chunks, self._anchor]))
        return np.array(token_counts, np.int64) - anchor_length * is_continuation

    def ids(self, texts: Sequence[str]) -> pa.LargeListArray:
        """Encode whole texts as lists of uint32 token IDs."""
        encoded = self._encode(texts)
        ids = (
            encoded
            if self._suffix == ".model"
            else [encoding.ids for encoding in encoded]
        )
        offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        return pa.LargeListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), np.uint32, offsets[-1])
        )

    def ids_of_short_texts(
        self, texts: Sequence[str], batch_size: int = 256
    ) -> pa.LargeListArray:
        """Encode like :meth:`ids`, but join texts with a special token to amortize per-call overhead."""
        added_tokens = (
            self._load().get_added_tokens_decoder() if self._suffix == ".json" else {}
        )
        candidates = [
            (len(t.content), t.content, i)
            for i, t in added_tokens.items()
            if not (t.lstrip or t.rstrip)
        ]
        if not candidates or not self.is_context_free:
            return self.ids(texts)
        _, sep, sep_id = min(candidates)
        joined = [
            sep.join([*texts[start : start + batch_size], ""])
            for start in range(0, len(texts), batch_size)
        ]
        ids = self.ids(joined).values.to_numpy()
        ends = np.flatnonzero(ids == sep_id)
        if len(ends) != len(texts):
            return self.ids(texts)
        return pa.LargeListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    def _load(self):
        if self._library is None and self._suffix == ".model":
            self._library = sentencepiece.SentencePieceProcessor(
                model_proto=self._content
            )
        elif self._library is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._library = tokenizers.Tokenizer.from_buffer(self._content)
            self._library.no_padding()
            self._library.no_truncation()
        return self._library

    def _tokens(self) -> list[str]:
        backend = self._load()
        return (
            backend.id_to_piece(list(range(len(backend))))
            if self._suffix == ".model"
            else list(backend.get_vocab())
        )

    def _encode(self, texts: Sequence[str]) -> list:
        if self._suffix == ".model":
            return self._load().encode(list(texts), num_threads=1) if texts else []
        return self._load().encode_batch_fast(list(texts), add_special_tokens=False)

    def _survives_cuts(self, at_punctuation: bool = False) -> bool:
        first_chunk, *continuations = split_texts(
            pa.array([PROBE_TEXT]), 1, at_punctuation
        )[0].to_pylist()
        texts = [
            PROBE_TEXT,
            self._anchor,
            first_chunk,
            *[self._anchor + chunk for chunk in continuations],
        ]
        expected_ids, anchor_ids, first_ids, *continuation_ids = self.ids(
            texts
        ).to_pylist()
        return expected_ids == [
            *first_ids,
            *chain.from_iterable(ids[len(anchor_ids) :] for ids in continuation_ids),
        ]
