"""Train a recurrent language model on a corpus and use it to score documents.

Text is tokenized on ASCII whitespace, with A-Z lowercased and one end token per document. A token's
probability is the probability of its class given all preceding tokens in the document, times its
probability within that class. The most frequent words are predicted individually (see
:mod:`basketloom.llm.gru`). All others are grouped by prefix, and each group's probability is distributed
by add-one smoothed counts, with one extra count per group reserved for unseen words.

Word counts cover the full training corpus and are stored in a table. Only words above a fixed relative
frequency are sent to tasks, which bounds their number; rarer words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from basketloom.llm import gru
from basketloom.llm.arrays import (
    buffer_to_strings,
    strings_to_buffer,
    sizes_to_offsets,
    mix64,
)
from basketloom.llm.batches import (
    Fields,
    repartition_if_small,
    sum_over_partitions,
    iter_text_blocks,
    sanitize_text,
    with_text_fields,
)
from basketloom.llm.words import Words
from basketloom.operators.joins import join_lookup
from basketloom.operators.partitioning import MEGABYTE, task_count
from basketloom.sources.scratch import materialize, scratch_path

END_TOKEN = ""
# (document fraction, learning rate) for each round; together the rounds make up one epoch.
TRAINING_SCHEDULE = ((0.125, 0.04), (0.25, 0.03), (0.25, 0.02), (0.375, 0.008))
SHARD_TOKENS = 1 << 21
MIN_SHARDS, MAX_SHARDS = 2, 4096
# Small shards use a reduced batch size so they still get about this many updates.
MIN_UPDATES = 96
BROADCAST_WORDS = 1 << 21
BROADCAST_WORD_BYTES = 32
LOOKUP_BYTES = 8 * MEGABYTE
COUNT_BUFFER_BYTES = 32 * MEGABYTE


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary subset sent to tasks: the end token, then frequent words by count, with long words last."""

    shape: gru.NetworkShape
    words: pa.Array
    counts: np.ndarray

    def look_up(
        self, texts: pa.Array
    ) -> tuple[Words, pa.Array, np.ndarray, np.ndarray]:
        """Tokenize texts and return the words, their strings, their ranks (-1 if missing) and all token symbols."""
        words = Words(texts, lower=True)
        strings = words.strings()
        ranks = pc.index_in(strings, self.words).fill_null(-1).to_numpy()
        symbols = np.where(
            (ranks >= 0) & (ranks < self.shape.shortlist),
            ranks,
            encode_by_spelling(strings, self.shape),
        )
        return (
            words,
            strings,
            ranks,
            np.insert(symbols.astype(np.uint16), words.first[1:], gru.END),
        )

    def encode(self, texts: pa.Array) -> Fields:
        """Encode each text as packed uint16 symbols."""
        words, _, _, symbols = self.look_up(texts)
        return {
            "symbols": buffer_to_strings(
                symbols, 2 * sizes_to_offsets(words.counts + 1)
            )
        }


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its materialized ``vocabulary`` table (``word, count``) and corpus totals."""

    vocabulary: DataFrame
    lexicon: Lexicon
    weights: np.ndarray
    output_counts: np.ndarray
    tokens: int
    distinct: int


def encode_by_spelling(words: pa.Array, shape: gru.NetworkShape) -> np.ndarray:
    """Hash words to non-shortlist symbols. The first two bytes determine the group, and the first four the symbol."""
    data, offsets = strings_to_buffer(words)
    uint32_view = np.ndarray(
        len(data) + 1, "<u4", np.append(data, np.zeros(4, np.uint8)), strides=(1,)
    )
    prefix_masks = np.array([(1 << 8 * size) - 1 for size in range(5)], np.uint32).take(
        np.diff(offsets), mode="clip"
    )
    prefixes = uint32_view[offsets[:-1]] & prefix_masks
    groups = (mix64(np.arange(1 << 16)) % np.uint64(shape.groups)).astype(np.uint32)
    # A multiplicative hash, scaled to the number of symbols in a group.
    buckets = (prefixes * np.uint32(0x9E3779B1) >> 16) * (
        shape.spellings // shape.groups
    ) >> 16
    return (
        shape.shortlist + buckets * shape.groups + groups[prefixes & 0xFFFF]
    ).astype(np.int32)


def fit_language_model(
    docs: DataFrame,
    shape: gru.NetworkShape = gru.NetworkShape(),
    schedule: Sequence[tuple[float, float]] = TRAINING_SCHEDULE,
    window: int = 16,
    seed: int = 0,
    broadcast_words: int = BROADCAST_WORDS,
) -> LanguageModel:
    """Build the vocabulary and train on every token in ``docs``, backpropagating through ``window`` tokens.

    Documents are hash-partitioned into the rounds of ``schedule``, then into shards within each round.
    Each shard trains its own replica of the network, and the replicas are averaged after each round.
    The model is therefore independent of input partitioning and task retries. It is also independent
    of ``broadcast_words``, which limits the number of non-shortlist words sent to tasks.

    A null or empty text counts as one end token, and rows are not deduplicated. Empty input
    produces an untrained network.
    """
    vocabulary = _count_words(docs, shape)
    by_group = (
        vocabulary.groupBy("output")
        .agg(F.sum("count").alias("tokens"), count("*").alias("words"))
        .collect()
    )
    num_tokens = sum(row.tokens for row in by_group)
    vocab_size = sum(row.words for row in by_group)
    lexicon = _build_lexicon(vocabulary, shape, num_tokens / broadcast_words)

    # Apply add-one smoothing, reserving one count per group for unseen words.
    shortlist = Lexicon(
        shape, lexicon.words[: shape.shortlist], lexicon.counts[: shape.shortlist]
    )
    output_counts = np.zeros(shape.outputs)
    output_counts[[row.output for row in by_group]] = [
        row.tokens + row.words for row in by_group
    ]
    np.subtract.at(
        output_counts,
        shape.output_of_symbols()[encode_by_spelling(shortlist.words, shape)],
        shortlist.counts + 1,
    )
    output_counts[shape.shortlist :] = output_counts[shape.shortlist :].clip(0) + 1
    output_counts[: len(shortlist.words)] = shortlist.counts + 1

    weights = gru.Network.start(shape, output_counts, seed).values
    encoded = _encode_in_rounds(
        docs, shortlist, [fraction for fraction, _ in schedule], seed
    )
    for round_id, (fraction, rate) in enumerate(schedule):
        num_shards = int(
            np.clip(
                math.ceil(num_tokens * fraction / SHARD_TOKENS), MIN_SHARDS, MAX_SHARDS
            )
        )
        sharded = encoded.filter(col("round") == round_id).withColumn(
            "shard", pmod("draw", lit(num_shards)).cast("int")
        )
        sharded = (
            sharded.repartitionById(num_shards, "shard")
            .sortWithinPartitions("shard", "draw")
            .select("shard", "symbols")
        )
        train_fn = partial(
            _train_shards, shape=shape, start=weights, rate=rate, window=window
        )
        sums = sum_over_partitions(sharded, train_fn, len(weights) + 1)
        weights = (weights + sums[:-1] / max(sums[-1], 1)).astype(np.float32)
    return LanguageModel(
        vocabulary.select("word", "count"),
        lexicon,
        weights,
        output_counts,
        num_tokens,
        vocab_size,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for each row.

    ``score`` is the model's log10 probability of the whole text. ``base_score`` is the same under an
    add-one smoothed unigram model with the same counts. ``n_known`` counts the tokens seen in training.

    A null or empty text counts as one end token. Rows are scored independently, so IDs may be null or
    duplicated. Other columns are dropped, and empty input returns no rows.
    """
    score_fn = partial(
        _score_texts,
        lexicon=model.lexicon,
        weights=model.weights,
        output_counts=model.output_counts,
    )
    schema = "n_tokens long, n_known long, log_counts double, score double, rare array<string>"
    scored = with_text_fields(
        docs.select("doc_id", "text"), score_fn, schema, block_bytes=8 * LOOKUP_BYTES
    ).drop("text")
    scored = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "scored"
    )

    rare_counts = join_lookup(
        scored.select("row", explode("rare").alias("word")), model.vocabulary, "word"
    )
    rare_stats = rare_counts.groupBy("row").agg(
        count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("logs")
    )
    rare_log_sum = coalesce("logs", lit(0.0))
    num_tokens = col("n_tokens")
    return (
        scored.drop("rare")
        .join(rare_stats, "row", "left")
        .select(
            "doc_id",
            num_tokens,
            (col("n_known") + coalesce("known", lit(0))).alias("n_known"),
            (
                col("log_counts")
                + rare_log_sum
                - num_tokens * math.log10(model.tokens + model.distinct + 1)
            ).alias("base_score"),
            (col("score") + rare_log_sum).alias("score"),
            F.pow(10.0, -(col("score") + rare_log_sum) / num_tokens).alias(
                "perplexity"
            ),
        )
    )


def _count_words(docs: DataFrame, shape: gru.NetworkShape) -> DataFrame:
    """Return a materialized ``word, output, count`` table, where ``output`` is the word's prefix group."""

    def merge_counts(buffer: list[pa.StructArray]) -> pa.RecordBatch:
        combined = pa.concat_arrays(buffer)
        words = combined.field("values").dictionary_encode()
        counts = np.bincount(
            words.indices.to_numpy(), combined.field("counts").to_numpy()
        ).astype(np.int64)
        outputs = shape.output_of_symbols()[
            encode_by_spelling(words.dictionary, shape)
        ].astype(np.int32)
        return pa.record_batch(
            {"word": words.dictionary, "output": outputs, "count": counts}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for texts in (
            batch[0][block]
            for batch in batches
            for block in iter_text_blocks(batch[0], LOOKUP_BYTES // 2)
        ):
            counts = Words(texts, lower=True).strings().value_counts()
            buffer += [counts, pa.array([(END_TOKEN, len(texts))], counts.type)]
            if sum(chunk.nbytes for chunk in buffer) > COUNT_BUFFER_BYTES:
                yield merge_counts(buffer)
                buffer = []
        if buffer:
            yield merge_counts(buffer)

    partial_counts = repartition_if_small(docs.select(sanitize_text())).mapInArrow(
        count_partition, "word string, output int, count long"
    )
    totals = partial_counts.groupBy("word", "output").agg(F.sum("count").alias("count"))
    return materialize(totals.coalesce(task_count(docs)), "vocabulary")


def _build_lexicon(
    vocabulary: DataFrame, shape: gru.NetworkShape, threshold: float
) -> Lexicon:
    """Collect the shortlist and all words seen more than ``threshold`` times per ``BROADCAST_WORD_BYTES`` of length.

    This bounds the lexicon's size while keeping frequent long words, such as boilerplate URLs, from skewing the join.
    """
    word_counts = vocabulary.select("word", "count")
    is_end = col("word") == END_TOKEN
    size_units = ceil(octet_length("word") / BROADCAST_WORD_BYTES)
    frequent = word_counts.filter(
        is_end | (col("count") > threshold * size_units)
    ).toArrow()
    is_short = pc.binary_length(pc.field("word")) <= BROADCAST_WORD_BYTES
    if len(frequent.filter(is_short)) < shape.shortlist:
        top_words = word_counts.filter(size_units <= 1).orderBy(
            is_end.desc(), desc("count"), "word"
        )
        frequent = top_words.limit(shape.shortlist).toArrow()
    end_count = frequent.filter(pc.field("word") == END_TOKEN)["count"].to_numpy().sum()
    ranked = frequent.filter(pc.field("word") != END_TOKEN).sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    ranked = pa.concat_tables([ranked.filter(is_short), ranked.filter(~is_short)])
    words = pa.concat_arrays(
        [pa.array([END_TOKEN]), ranked["word"].combine_chunks().cast(pa.string())]
    )
    return Lexicon(shape, words, np.append(end_count, ranked["count"].to_numpy()))


def _encode_in_rounds(
    docs: DataFrame, lexicon: Lexicon, fractions: Sequence[float], seed: int
) -> DataFrame:
    """Materialize ``round, draw, symbols``, partitioned by round so each round reads only its own documents."""
    hashed = docs.select(xxhash64(lit(seed), "doc_id", "text").alias("draw"), "text")
    unit_hash = shiftrightunsigned("draw", 32) / (1 << 32)
    round_id = sum(
        (
            (unit_hash >= bound).cast("int")
            for bound in (np.cumsum(fractions) / sum(fractions))[:-1].tolist()
        ),
        lit(0),
    )
    encoded = with_text_fields(
        hashed, lexicon.encode, "symbols binary", block_bytes=LOOKUP_BYTES // 2
    )
    encoded = encoded.select("draw", "symbols", round_id.alias("round"))
    path = scratch_path(docs.sparkSession, "symbols")
    encoded.write.partitionBy("round").parquet(path)
    return docs.sparkSession.read.schema(encoded.schema).parquet(path)


def _train_shards(
    batches: Iterator[pa.RecordBatch],
    shape: gru.NetworkShape,
    start: np.ndarray,
    rate: float,
    window: int,
) -> np.ndarray:
    """Train each shard and return the token-weighted sum of weight deltas, followed by the total token count."""
    sums = np.zeros(len(start) + 1)
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["symbols"].to_pylist())
    )
    for _, documents in groupby(rows, itemgetter(0)):
        trainer = gru.Trainer(gru.Network(shape, start.copy()), rate, window)
        num_tokens = 0
        for symbols in _concat_documents(map(itemgetter(1), documents)):
            batch_size = (
                min(
                    gru.TOKENS_PER_STEP,
                    (num_tokens + len(symbols)) // MIN_UPDATES,
                    len(symbols),
                )
                // window
            )
            trainer.learn(symbols, max(1, batch_size))
            num_tokens += len(symbols)
        sums += num_tokens * np.append(trainer.network.values - start, 1.0)
    return sums


def _concat_documents(documents: Iterator[bytes]) -> Iterator[np.ndarray]:
    """Concatenate whole documents into arrays of about ``2 * SHARD_TOKENS`` symbols."""
    buffer = bytearray()
    for document in documents:
        buffer += document
        if len(buffer) >= 4 * SHARD_TOKENS:
            yield np.frombuffer(buffer, np.uint16)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, np.uint16)


def _score_texts(
    texts: pa.Array, lexicon: Lexicon, weights: np.ndarray, output_counts: np.ndarray
) -> Fields:
    """Score texts, treating words outside the lexicon as unseen and returning them in ``rare``."""
    network = gru.Network(lexicon.shape, weights)
    symbols = []
    blocks = []
    log_counts = np.log10(np.append(lexicon.counts, 0) + 1)
    log_totals = np.log10(output_counts.clip(1))[network.output_of]
    for block in iter_text_blocks(texts, LOOKUP_BYTES):
        words, strings, ranks, symbol_ids = lexicon.look_up(texts[block])
        starts = sizes_to_offsets(words.counts + 1)[:-1]
        rare = np.flatnonzero(ranks < 0)
        log_freqs = log_counts[np.insert(ranks, words.first[1:], gru.END)]
        rare_lists = pa.ListArray.from_arrays(
            np.searchsorted(rare, words.first).astype(np.int32), strings.take(rare)
        )
        block_stats = {
            "n_tokens": words.counts + 1,
            "n_known": words.counts
            - rare_lists.value_lengths().to_numpy()
            + int(lexicon.counts[gru.END] > 0),
            "log_counts": np.add.reduceat(log_freqs, starts),
            "score": np.add.reduceat(
                (log_freqs - log_totals[symbol_ids])
                * (symbol_ids >= lexicon.shape.shortlist),
                starts,
            ),
            "rare": rare_lists,
        }
        symbols.append(symbol_ids)
        blocks.append(pa.record_batch(block_stats))

    # Run the network on all blocks at once, so the few very long texts are batched together.
    columns = dict(zip(blocks[0].schema.names, pa.concat_batches(blocks).columns))
    network_scores = network.log_probabilities(
        np.concatenate(symbols), columns["n_tokens"].to_numpy()
    ) / math.log(10)
    return {**columns, "score": columns["score"].to_numpy() + network_scores}
