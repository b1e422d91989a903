"""Detect and remove benchmark contamination in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. The benchmark's windows
(word n-grams) are indexed in a hash set of bounded size, which Spark broadcasts with the scanning function.
The corpus is scanned without a shuffle, and each hash match is verified word by word, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_union,
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    sort_array,
    substring,
    when,
    zip_with,
)

from basketloom.llm.arrays import (
    RollingHash,
    expand_ranges,
    build_list_array,
    sizes_to_offsets,
)
from basketloom.llm.batches import (
    Fields,
    restore_columns,
    stash_columns,
    sanitize_text,
    with_text_fields,
)
from basketloom.llm.words import ALPHANUMERIC, Words
from basketloom.operators.partitioning import MEGABYTE
from basketloom.operators.ranking import running_totals
from basketloom.sources.scratch import materialize, unique_name

WINDOW_WORDS = 13
SPANS_SCHEMA = "array<struct<first_word: long, n_words: long, start: long, end: long>>"
# A benchmark's hash set uses about six times as much memory as its text.
BROADCAST_TEXT_BYTES = 16 * MEGABYTE


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = 5,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Add ``n_words, n_hit, hit_spans, item_ids, contaminated`` to every document.

    ``benchmark`` has the columns ``item_id`` and ``text``. A window is ``window`` consecutive words of an item,
    or all words of a shorter item. A document word counts as a hit if it lies inside any matching
    window. A document is contaminated if it has hits and they make up at least ``min_hit_percent``
    of its words. ``item_ids`` lists the items with a matching window, as sorted, distinct strings.

    A benchmark larger than ``broadcast_bytes`` is split into chunks of that size, and the corpus is
    scanned once per chunk. Chunking does not affect the result.

    Null and empty texts have no words, in both inputs. An item with a null id produces hits but is
    not listed. Document rows are evaluated independently, so ids may be null or duplicated. An empty
    benchmark flags no documents. Texts are never truncated, an empty input returns no
    rows, and the added columns overwrite any of the same name.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    prior_ids = unique_name("earlier")
    result = docs.withColumns(
        {
            "hit_spans": array().cast(SPANS_SCHEMA),
            "item_ids": array().cast("array<string>"),
        }
    )
    for chunk_index, items in enumerate(
        _iter_benchmark_chunks(benchmark, broadcast_bytes)
    ):
        scanned = with_text_fields(
            (materialize(result, "scanned") if chunk_index else result).withColumn(
                prior_ids, col("item_ids")
            ),
            BenchmarkIndex(items, window).scan,
            f"n_words long, n_hit long, hit_spans {SPANS_SCHEMA}, item_ids array<string>",
            [col("hit_spans")],
        )
        result = scanned.withColumn(
            "item_ids", sort_array(array_union("item_ids", prior_ids))
        ).drop(prior_ids)
    n_hit = col("n_hit")
    return result.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, remove: str = "documents", **options: int
) -> DataFrame:
    """Remove benchmark contamination from the documents, returning only their original columns.

    ``remove="documents"`` drops the contaminated documents and leaves the others unchanged.
    ``remove="spans"`` keeps every row and removes all hit spans from ``text``; nulls are preserved, and
    other columns, such as a stored length, are not updated. See :func:`find_contamination` for
    ``options`` and edge case handling.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    scanned = find_contamination(stash_columns(docs), benchmark, **options)
    if remove == "documents":
        return restore_columns(scanned.filter(~col("contaminated")), docs)
    gap_starts = array_prepend(col("hit_spans.end"), lit(0).cast("long"))
    gap_ends = array_append(
        col("hit_spans.start"), length(sanitize_text()).cast("long")
    )
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: substring(sanitize_text(), start + 1, end - start),
    )
    cleaned_text = when(col("n_hit") > 0, array_join(gaps, "")).otherwise(col("text"))
    return restore_columns(scanned.withColumn("text", cleaned_text), docs)


def _iter_benchmark_chunks(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark items as one or more Arrow tables, each at most ``max_bytes`` plus one item."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), sanitize_text().alias("text")
    )
    size = octet_length(concat_ws(" ", "item_id", "text")) + 1
    total_bytes = items.agg(F.sum(size)).first()[0] or 0
    if total_bytes <= max_bytes:
        yield items.toArrow()
        return
    with_offsets = materialize(
        running_totals(items.distinct(), [col("item_id"), col("text")], {"upto": size}),
        "items",
    )
    for chunk_start in range(0, with_offsets.agg(F.max("upto")).first()[0], max_bytes):
        yield with_offsets.filter(
            col("upto").between(chunk_start + 1, chunk_start + max_bytes)
        ).toArrow()


class WindowSet:
    """A hash table mapping the distinct benchmark windows of one width to the items that contain them."""

    def __init__(
        self,
        ids: np.ndarray,
        starts: np.ndarray,
        items: np.ndarray,
        hashes: np.ndarray,
        width: int,
    ):
        order = np.argsort(hashes, kind="stable")
        starts, hashes = starts[order], hashes[order]
        distinct = np.flatnonzero(
            np.append(True, ~_windows_match(ids, starts[1:], ids, starts[:-1], width))
        )
        self.width, self.ids = width, ids
        self.hashes = hashes[distinct]
        self.starts = starts[distinct].astype(np.int32)
        self.items = items[order].astype(np.int32)
        self.first_item = np.append(distinct, len(order)).astype(np.int32)
        bits = len(distinct).bit_length()
        self.shift = np.uint64(64 - bits)
        self.buckets = sizes_to_offsets(
            np.bincount(self._bucket(self.hashes), minlength=1 << bits)
        ).astype(np.int32)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self.shift).astype(np.int64)

    def find(
        self, ids: np.ndarray, positions: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``positions`` in ``ids`` where a benchmark window starts, and the matching window indices."""
        bucket = self._bucket(hashes)
        sizes = self.buckets[bucket + 1] - self.buckets[bucket]
        windows = expand_ranges(self.buckets[bucket], sizes)
        is_hash_match = self.hashes[windows] == np.repeat(hashes, sizes)
        positions = np.repeat(positions, sizes)[is_hash_match]
        windows = windows[is_hash_match]
        is_exact_match = _windows_match(
            ids, positions, self.ids, self.starts[windows], self.width
        )
        return positions[is_exact_match], windows[is_exact_match]

    def holders(self, text_indices: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the distinct packed pairs of text index (high 32 bits) and item index (low 32 bits) for matches."""
        text_indices, windows = np.divmod(
            np.unique((text_indices << 32) + windows), 1 << 32
        )
        sizes = self.first_item[windows + 1] - self.first_item[windows]
        return np.unique(
            (np.repeat(text_indices, sizes) << 32)
            + self.items[expand_ranges(self.first_item[windows], sizes)]
        )


class BenchmarkIndex:
    """An n-gram index of benchmark items that tasks use to scan documents."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        ids, self.vocabulary = words.encode()
        self.item_ids = items["item_id"].combine_chunks()
        self.sets = []
        rolling_hash = RollingHash(ids)
        widths = np.minimum(words.counts, window)
        for width in np.unique(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == width)
            starts = expand_ranges(
                words.first[item_indices], words.counts[item_indices] - width + 1
            )
            self.sets.append(
                WindowSet(
                    ids,
                    starts,
                    words.owner[starts],
                    rolling_hash.at(starts, width),
                    width,
                )
            )

    def scan(self, texts: pa.Array, prior_spans: pa.ListArray) -> Fields:
        """Return the matching items and hit words for each text, merging the hits with ``prior_spans``."""
        words = Words(texts, ALPHANUMERIC, lower=True)
        local_ids, local_vocabulary = words.encode()
        ids = (
            pc.index_in(local_vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[local_ids]
        )
        rolling_hash = RollingHash(ids)
        run_lengths = _known_word_run_lengths(words, ids)

        # Difference array: each matching window adds 1 at its start and subtracts 1 at its exclusive end.
        deltas = np.zeros(len(words) + 1, np.int64)
        spans = prior_spans.flatten()
        text_indices = np.repeat(
            np.arange(len(texts)), prior_spans.value_lengths().to_numpy()
        )
        span_starts = words.first[text_indices] + spans.field("first_word").to_numpy()
        deltas[span_starts] += 1
        deltas[span_starts + spans.field("n_words").to_numpy()] -= 1
        text_item_pairs = [np.zeros(0, np.int64)]
        for window_set in self.sets:
            positions = np.flatnonzero(run_lengths >= window_set.width)
            positions, windows = window_set.find(
                ids, positions, rolling_hash.at(positions, window_set.width)
            )
            deltas[positions] += 1
            deltas[positions + window_set.width] -= 1
            text_item_pairs.append(window_set.holders(words.owner[positions], windows))

        is_hit = np.cumsum(deltas[:-1]) > 0
        text_indices, item_indices = np.divmod(
            np.unique(np.concatenate(text_item_pairs)), 1 << 32
        )
        item_ids = self.item_ids.take(item_indices)
        has_id = item_ids.is_valid().to_numpy(zero_copy_only=False)
        return {
            "n_words": words.counts,
            "n_hit": words.totals(is_hit),
            "hit_spans": _build_hit_spans(words, is_hit),
            "item_ids": build_list_array(
                item_ids.drop_null(), text_indices[has_id], len(texts)
            ),
        }


def _windows_match(
    ids: np.ndarray,
    starts: np.ndarray,
    other_ids: np.ndarray,
    other_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    is_match = np.ones(len(starts), bool)
    for offset in range(width):
        is_match &= ids[starts + offset] == other_ids[other_starts + offset]
    return is_match


def _known_word_run_lengths(words: Words, ids: np.ndarray) -> np.ndarray:
    """Count the consecutive benchmark vocabulary words starting at each position, within the same text."""
    positions = np.arange(len(words))
    run_ends = np.where(ids < 0, positions, words.first[words.owner + 1])
    return np.minimum.accumulate(run_ends[::-1])[::-1] - positions


def _build_hit_spans(words: Words, is_hit: np.ndarray) -> pa.ListArray:
    first, last = words.runs(is_hit)
    text_indices = words.owner[first]
    columns = [
        first - words.first[text_indices],
        last - first + 1,
        *words.char_spans(first, last),
    ]
    spans = pa.StructArray.from_arrays(
        columns, ["first_word", "n_words", "start", "end"]
    )
    return build_list_array(spans, text_indices, len(words.counts))
