"""Exact token counts for full documents."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from basketloom.llm.arrays import sizes_to_offsets
from basketloom.llm.batches import Fields, iter_text_blocks, with_text_fields
from basketloom.llm.encoders import Encoder, split_texts


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    part_bytes: int = 2048,
    batch_bytes: int = 1 << 18,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens``, which matches the tokenizer library's count.

    BOS, EOS and padding tokens are excluded, and special tokens in the text get the library's default
    handling. Texts longer than ``part_bytes`` are split at boundaries that preserve tokenization.
    The parts are encoded in batches of about ``batch_bytes`` and only their lengths are kept, so
    tokenizer memory does not grow with text length. Neither size setting affects the counts.

    Null or empty text has zero bytes and tokens. Rows are processed independently, so ids may be null
    or duplicated. Empty input returns no rows. Existing columns with the same names are overwritten.
    """
    count_fn = partial(
        _count_block_tokens,
        encoder=Encoder(tokenizer_file),
        part_bytes=part_bytes,
        batch_bytes=batch_bytes,
    )
    return with_text_fields(docs, count_fn, "n_bytes long, n_tokens long")


def _count_block_tokens(
    texts: pa.Array, encoder: Encoder, part_bytes: int, batch_bytes: int
) -> Fields:
    parts, part_offsets = split_texts(texts, part_bytes if encoder.can_cut else None)
    is_continuation = ~np.isin(np.arange(len(parts)), part_offsets)
    token_counts = np.zeros(len(parts), np.int64)
    for batch in iter_text_blocks(parts, batch_bytes):
        token_counts[batch] = encoder.lengths(
            parts[batch].to_pylist(), is_continuation[batch]
        )
    return {
        "n_bytes": pc.binary_length(texts),
        "n_tokens": np.diff(sizes_to_offsets(token_counts)[part_offsets]),
    }
