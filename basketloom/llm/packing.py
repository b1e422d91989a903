"""Packing of tokenized documents into fixed-length training sequences.

Token ids are serialized as binary strings of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from basketloom.llm.arrays import buffer_to_strings, expand_ranges, sizes_to_offsets
from basketloom.llm.batches import Fields, iter_text_blocks, with_text_fields
from basketloom.llm.cutting_stock import Pattern, plan_cuts, plan_patterns
from basketloom.llm.encoders import Encoder, split_texts
from basketloom.operators.ranking import running_totals
from basketloom.sources.scratch import materialize, unique_name

SEQUENCE_TOKENS = 2048
ID_BYTES = 4
# The linear program has one constraint per length bucket.
LENGTH_BUCKETS = 512
MAX_PADDING = 0.01
# A shuffle hash join cannot spill, so only hint it up to this many chunks per task.
HASHED_PIECES = 1 << 20
# A task clears its cache when the cached words and their token ids exceed this size.
CACHE_BYTES = 48 << 20
# Every block scans the whole cache, so use larger blocks than usual.
CACHE_BLOCK_BYTES = 4 << 20
ENCODE_BYTES = 1 << 16


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    content: Sequence[Column | str] = ("ids",),
    sequence_tokens: int = SEQUENCE_TOKENS,
    length_classes: int = LENGTH_BUCKETS,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk to a training sequence.

    Returns ``doc_id, start, length, doc_tokens``, the ``content`` columns, ``sequence_id`` and
    ``offset`` for every chunk. ``content`` selects what to keep of a chunk's ``ids``.

    Combines :func:`chunk_documents` and :func:`pack_chunks`, with the same handling of null, empty,
    tied and duplicate rows, extra columns and empty input. Documents stay intact as long as the
    padding is at most the fraction ``max_padding`` plus one sequence, excluding the overhead of length
    bucketing. Otherwise, chunks whose lengths pack poorly are split further, which requires a second
    pass over the texts.
    """
    num_buckets = min(length_classes, sequence_tokens)
    columns = ["doc_id", "start", "length", "doc_tokens", *content]
    pieces = chunk_documents(docs, tokenizer_file, end_id, sequence_tokens)
    materialized = _MaterializedChunks(
        pieces.select(columns), sequence_tokens, num_buckets
    )
    splits, plan = plan_cuts(materialized.histogram, num_buckets, max_padding)
    if splits:
        materialized = _MaterializedChunks(
            _split_chunks(pieces, splits, sequence_tokens, num_buckets).select(columns),
            sequence_tokens,
            num_buckets,
        )
        plan = plan_patterns(materialized.histogram, num_buckets)
    return materialized.place(plan)


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into the fewest chunks that each fit a sequence.

    Returns ``doc_id, start, length, doc_tokens, ids``. A document that fits in one sequence is never
    split. A null or empty text yields one chunk containing only ``end_id``. Rows are chunked
    independently, even if their ids are null or duplicated. Other columns are dropped, and empty
    input returns no rows.
    """
    chunker = _DocumentChunker(Encoder(tokenizer_file), end_id, sequence_tokens)
    schema = "doc_tokens long, pieces array<binary>"
    chunked = with_text_fields(
        docs.select("doc_id", "text"),
        chunker.cut,
        schema,
        block_bytes=CACHE_BLOCK_BYTES,
    )
    return chunked.select(
        "doc_id", "doc_tokens", posexplode("pieces").alias("number", "ids")
    ).select(
        "doc_id",
        (col("number").cast("long") * sequence_tokens).alias("start"),
        (octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        "doc_tokens",
        "ids",
    )


def pack_chunks(
    pieces: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    length_classes: int = LENGTH_BUCKETS,
) -> DataFrame:
    """Add ``sequence_id`` (from 0) and ``offset`` (contiguous from 0) to chunks with ``doc_id, start, length``.

    Lengths are rounded up into ``length_classes`` equal-width buckets. Only the histogram is
    collected, and its cutting-stock plan is broadcast. Chunks in each bucket are ranked by
    ``doc_id`` and ``start`` over sorted ranges, so a bucket can be arbitrarily large. Each rank maps
    to a slot in the plan. Other columns are materialized once and joined back at the end.

    Tied and duplicate chunks each get their own slot. A length that is null or outside 1 to
    ``sequence_tokens`` raises ``ValueError``. Empty input returns no rows.
    """
    num_buckets = min(length_classes, sequence_tokens)
    materialized = _MaterializedChunks(pieces, sequence_tokens, num_buckets)
    return materialized.place(plan_patterns(materialized.histogram, num_buckets))


def assemble_sequences(
    packed: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate packed chunks, which must include ``ids``, into ``sequence_id, n_tokens, piece_offsets, ids``.

    A sequence is padded to ``sequence_tokens``, unless its length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded_tokens = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_tokens
    )
    padded_ids = rpad(
        ids,
        (padded_tokens * ID_BYTES).cast("int"),
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    offsets = col("pieces.offset").alias("piece_offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, padded_ids.alias("ids"))


class _MaterializedChunks:
    """Materialized chunks and the ``histogram`` of their length buckets."""

    def __init__(self, pieces: DataFrame, sequence_tokens: int, num_buckets: int):
        self.row = unique_name("row")
        with_row_id = pieces.drop("sequence_id", "offset").withColumn(
            self.row, monotonically_increasing_id()
        )
        self.stored = materialize(with_row_id, "pieces")
        length = col("length").cast("long").alias("length")
        self.sized = self.stored.select(
            self.row,
            "doc_id",
            "start",
            length,
            _length_bucket(sequence_tokens, num_buckets),
        )
        self.histogram = dict(self.sized.groupBy("size").count().collect())
        if None in self.histogram:
            raise ValueError(
                f"{self.histogram[None]} pieces have no length from 1 to {sequence_tokens}"
            )

    def place(self, plan: Mapping[Pattern, int]) -> DataFrame:
        spark = self.stored.sparkSession
        order_by = [col("doc_id"), col("start"), col(self.row)]
        ranked = running_totals(self.sized, order_by, {"rank": lit(1)}, ["size"])
        slots = broadcast(spark.createDataFrame(_build_slot_table(plan)))
        matched = ranked.join(slots, "size").filter(
            expr("rank BETWEEN first_rank AND last_rank")
        )
        with_sequence_id = matched.withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
        )
        sequence_window = Window.partitionBy("sequence_id").orderBy(
            desc("size"), "rank"
        )
        offset = F.sum("length").over(sequence_window) - col("length")
        assignments = with_sequence_id.select(
            self.row, "sequence_id", offset.alias("offset")
        )
        if sum(self.histogram.values()) <= HASHED_PIECES * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        ):
            # Build the hash table on the narrow side to avoid sorting the rows that carry token ids.
            assignments = assignments.hint("shuffle_hash")
        return self.stored.join(assignments, self.row).drop(self.row)


def _length_bucket(sequence_tokens: int, num_buckets: int) -> Column:
    length = col("length").cast("long")
    return when(
        length.between(1, sequence_tokens), ceil(length * num_buckets / sequence_tokens)
    ).alias("size")


def _split_chunks(
    pieces: DataFrame,
    splits: Mapping[int, Pattern],
    sequence_tokens: int,
    num_buckets: int,
) -> DataFrame:
    """Split chunks into the bucket sizes that ``splits`` lists for their bucket; the last part gets the remainder."""
    split_offsets = [
        [
            0,
            *accumulate(
                bucket * sequence_tokens // num_buckets for bucket in pattern[:-1]
            ),
        ]
        for pattern in splits.values()
    ]
    offsets_by_bucket = pieces.sparkSession.createDataFrame(
        pa.table({"size": list(splits), "begins": split_offsets})
    )
    with_offsets = pieces.select(
        "*", _length_bucket(sequence_tokens, num_buckets)
    ).join(broadcast(offsets_by_bucket), "size", "left")
    parts = with_offsets.select(
        "*", posexplode(coalesce("begins", array(lit(0)))).alias("number", "begin")
    )
    part_start = col("begin")
    length = coalesce(get("begins", col("number") + 1), "length") - part_start
    ids = substring(
        "ids", (part_start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    return parts.withColumns(
        {"start": col("start") + part_start, "length": length, "ids": ids}
    ).select(pieces.columns)


def _build_slot_table(plan: Mapping[Pattern, int]) -> pa.Table:
    """Build a lookup table from 1-based chunk rank ranges to sequences, with one row per pattern and bucket."""
    columns = ("size", "first_rank", "last_rank", "first_sequence", "per_sequence")
    slots = []
    assigned_counts = Counter()
    next_sequence_id = 0
    for pattern, num_sequences in plan.items():
        for bucket, per_sequence in Counter(pattern).items():
            slots.append(
                (
                    bucket,
                    assigned_counts[bucket] + 1,
                    assigned_counts[bucket] + per_sequence * num_sequences,
                    next_sequence_id,
                    per_sequence,
                )
            )
            assigned_counts[bucket] += per_sequence * num_sequences
        next_sequence_id += num_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(columns)).T), columns
    )


class _DocumentChunker:
    """Tokenizes and chunks blocks of texts, caching each word's token ids per task if the tokenizer allows it."""

    def __init__(self, encoder: Encoder, end_id: int, chunk_tokens: int):
        self.encoder = encoder
        self.end_id = end_id
        self.piece_tokens = chunk_tokens
        self._forget()

    def cut(self, texts: pa.Array) -> Fields:
        ids, offsets = self._encode(texts)
        pa.default_memory_pool().release_unused()
        ids = np.insert(ids, offsets[1:], self.end_id).astype("<u4", copy=False)
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // self.piece_tokens)
        chunk_indices = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunk_starts = (
            np.repeat(sizes_to_offsets(token_counts)[:-1], chunk_counts)
            + chunk_indices * self.piece_tokens
        )
        chunks = buffer_to_strings(ids, np.append(chunk_starts, len(ids)) * ID_BYTES)
        return {
            "doc_tokens": token_counts,
            "pieces": pa.ListArray.from_arrays(
                sizes_to_offsets(chunk_counts).astype(np.int32), chunks
            ),
        }

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.encoder.is_context_free:
            id_lists = self.encoder.ids(texts.to_pylist())
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        words, text_offsets = split_texts(texts, 1, self.encoder.can_cut_punctuation)
        words = words.dictionary_encode()
        id_lists = self._ids_of(words.dictionary).take(words.indices)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[text_offsets]

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        if self.words.nbytes + self.ids.nbytes > CACHE_BYTES:
            self._forget()
        # Build the hash table on the block, which has fewer words than the cache.
        block_indices = pc.index_in(self.words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[block_indices] = np.arange(len(self.words))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        encoded = [
            self.encoder.ids_of_short_texts(new_words[block].to_pylist())
            for block in iter_text_blocks(new_words, ENCODE_BYTES)
        ]
        self.words, self.ids = pa.concat_arrays(
            [self.words, new_words]
        ), pa.concat_arrays([self.ids, *encoded])
        return self.ids.take(cache_indices[:-1])

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array(
            [], pa.large_list(pa.uint32())
        )
