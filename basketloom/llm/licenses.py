"""License notice detection using only built-in Spark functions.

1. Split texts into word shingles. A shingle that occurs in no template cannot be part of a match
   and is filtered out during the scan to reduce the shuffle.
2. Split templates into equal segments, and documents into windows of several sizes with 50%
   overlap. Any occurrence of a segment in a document is fully contained in some window.
3. Join windows to segments on their MinHash LSH bands to find candidate templates.
4. Verify the candidates. A template matches if a single document span of about the template's
   length contains enough of its shingles, compared as text.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    inline,
    lead,
    least,
    lit,
    log2,
    lower,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from basketloom.llm.batches import repartition_if_small
from basketloom.llm.license_templates import TEMPLATES
from basketloom.operators.joins import join_lookup
from basketloom.operators.partitioning import MEGABYTE, task_count
from basketloom.sources.scratch import materialize

MAX_SEGMENT = 16
# The templates are broadcast, so their size is capped. The full SPDX license list fits in this limit.
MAX_TEMPLATE_BYTES = 8 * MEGABYTE
MATCH_SCHEMA = (
    "struct<start_word: int, end_word: int, license: string, containment: double>"
)


def compute_band_count(similarity: float, rows_per_band: int, recall: float) -> int:
    """Return the minimum band count for sets of this Jaccard ``similarity`` to collide with probability ``recall``."""
    return max(
        1, math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows_per_band)))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    shingle_words: int = 3,
    min_containment: float = 0.8,
    rows_per_band: int = 2,
    recall: float = 0.999,
) -> DataFrame:
    """Detect license notices and return ``doc_id, licenses, matches`` for every document row.

    ``templates`` are ``(license, text)`` pairs whose texts have at least ``shingle_words`` words. Words
    are lowercased runs of letters and digits. A template matches if a single document span contains at
    least the fraction ``min_containment`` of its shingles. The span may exceed the template's length
    only by the allowed number of missing shingles, so phrases scattered across a text do not match.

    ``matches`` lists ``start_word, end_word, license, containment`` for each template's best span (the
    earliest on ties). A match is dropped if an overlapping match has higher containment, which
    disambiguates similar notices. Tied matches are both kept. ``licenses`` lists their sorted,
    distinct license names.

    The band count is derived from the minimum similarity between a window and a matching notice,
    allowing for substituted, deleted and inserted words. This worst case is retrieved with
    probability ``recall``; an unmodified notice is almost always retrieved.

    Null texts, empty texts and texts without a notice get empty lists. Rows are keyed by id and text,
    so ids may be null or duplicated. Texts are never truncated, other columns are dropped, and empty
    input returns no rows.
    """
    template_shingles = _build_template_shingles(
        docs.sparkSession, templates, shingle_words
    )
    template_shingles = template_shingles.withColumn(
        "slack", floor(col("shingles") * (1 - min_containment) + 1e-9)
    )
    band_settings = inline(
        _compute_band_settings(template_shingles, rows_per_band, recall)
    )

    keyed_docs = repartition_if_small(
        docs.select(
            struct("doc_id", xxhash64("text").alias("content")).alias("doc"), "text"
        )
    )
    num_tasks = task_count(docs)
    doc_shingles = _explode_shingles(
        keyed_docs.select("doc", _split_words("text").alias("words")), shingle_words
    )
    doc_shingles = materialize(
        doc_shingles.join(
            broadcast(template_shingles.select("hash")), "hash", "left_semi"
        ),
        "license_shingles",
    )

    windows = doc_shingles.select("*", band_settings).withColumn(
        "window", explode(expr("array(place DIV stride - 1, place DIV stride)"))
    )
    segments = template_shingles.select("*", band_settings).filter(
        "stride = own_stride"
    )
    template_bands = _compute_minhash_bands(
        segments, ["template", "segment"], rows_per_band
    ).select("band", "template")
    doc_bands = _compute_minhash_bands(windows, ["doc", "window"], rows_per_band)
    candidates = (
        doc_bands.join(broadcast(template_bands), "band")
        .select("doc", "template")
        .distinct()
    )

    doc_matches = materialize(
        _verify_candidates(
            candidates, doc_shingles, template_shingles, shingle_words, min_containment
        ).coalesce(num_tasks),
        "licenses",
    )
    matches = coalesce("matches", array().cast(f"array<{MATCH_SCHEMA}>"))
    return join_lookup(keyed_docs.select("doc"), doc_matches, "doc", "left").select(
        "doc.doc_id",
        sort_array(array_distinct(matches["license"])).alias("licenses"),
        matches.alias("matches"),
    )


def _split_words(column: str) -> Column:
    return array_remove(split(lower(column), r"[^\p{L}\p{N}]+"), "")


def _explode_shingles(df: DataFrame, width: int) -> DataFrame:
    """Explode the ``words`` array into one ``place, shingle, hash`` row per shingle."""
    num_shingles = greatest(size("words") - (width - 1), lit(0))
    shifted = [
        F.slice("words", 1 + offset, num_shingles).alias(f"word_{offset}")
        for offset in range(width)
    ]
    exploded = df.select(
        "*", posexplode(arrays_zip(*shifted)).alias("place", "shingle")
    )
    return exploded.drop("words").withColumn("hash", xxhash64("shingle"))


def _build_template_shingles(
    spark: SparkSession, templates: Sequence[tuple[str, str]], width: int
) -> DataFrame:
    """Materialize all template shingles with their per-template count, ``segment`` and window stride."""
    templates_json = json.dumps(
        [{"license": name, "text": text} for name, text in templates]
    )
    if not templates or len(templates_json) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"a scan needs at least one template, and at most {MAX_TEMPLATE_BYTES} bytes of them"
        )
    parsed = from_json(
        lit(templates_json), "array<struct<license: string, text: string>>"
    )
    df = spark.range(0, 1, 1, 1).select(posexplode(parsed).alias("template", "given"))
    df = df.select(
        "template", "given.license", _split_words("given.text").alias("words")
    )
    df = df.withColumn("shingles", coalesce(size("words"), lit(0)) - (width - 1))
    if too_short := df.filter("shingles < 1").first():
        raise ValueError(
            f"a template of {too_short.license} has fewer than {width} words"
        )
    df = df.withColumn("segments", ceil(col("shingles") / MAX_SEGMENT))
    # With windows two strides long, any run of stride + 1 shingles fits in a single window.
    min_stride = greatest(ceil(col("shingles") / col("segments")) - 1, lit(1))
    df = df.withColumn(
        "own_stride", F.pow(2, ceil(log2(min_stride) - 1e-9)).cast("int")
    )
    segmented = _explode_shingles(df, width).withColumn(
        "segment", expr("place * segments DIV shingles")
    )
    return materialize(segmented, "templates")


def _compute_band_settings(
    template_shingles: DataFrame, rows_per_band: int, recall: float
) -> Column:
    """Compute the LSH settings for each ``stride``.

    ``fewest`` is the minimum shingle count in the best window of a matching notice, and ``bands`` is
    the band count needed to retrieve that window.

    A window misses the shingles absent from the notice, plus one per inserted word after the first.
    The misses are spread across the template's segments, so at least one segment has no more than
    the average. The window itself contains at most ``2 * stride`` shingles.
    """
    distinct_count = count_distinct("hash").alias("size")
    segment_sizes = template_shingles.groupBy(
        "template", "segment", "segments", "slack", "own_stride"
    ).agg(distinct_count)
    max_missed = expr("least(2 * slack DIV segments, greatest(2 * slack - 1, 0))")
    min_overlap = greatest(col("size") - max_missed, lit(1))
    lower_bounds = segment_sizes.groupBy("own_stride").agg(
        F.min(min_overlap), F.min(min_overlap / (2 * col("own_stride") + max_missed))
    )
    settings = [
        struct(
            lit(stride),
            lit(min_shingles),
            lit(compute_band_count(similarity, rows_per_band, recall)),
        )
        for stride, min_shingles, similarity in sorted(lower_bounds.collect())
    ]
    return array(*settings).cast("array<struct<stride: int, fewest: int, bands: int>>")


def _compute_minhash_bands(
    shingles: DataFrame, group_cols: Sequence[str], rows_per_band: int
) -> DataFrame:
    """Return one row per MinHash ``band`` key for each group with enough shingles for its ``stride``."""

    def min_hash(seed: Column) -> Column:
        return array_min(transform("hashes", lambda value: xxhash64(seed, value)))

    def band_key(band: Column) -> Column:
        return xxhash64(
            "stride",
            *[min_hash(band * rows_per_band + row) for row in range(rows_per_band)],
        )

    shingle_sets = shingles.groupBy(*group_cols, "stride", "fewest", "bands").agg(
        collect_set("hash").alias("hashes")
    )
    band_keys = transform(sequence(lit(0), col("bands") - 1), band_key)
    return shingle_sets.filter(size("hashes") >= col("fewest")).select(
        *group_cols, explode(band_keys).alias("band")
    )


def _find_best_spans(hits: DataFrame) -> DataFrame:
    """Keep one hit per shingle within the highest-containment span of each document-template pair.

    A hit counts towards spans ending at or after its position, until it falls out of the span or the
    same shingle occurs again. A single running sum therefore gives the containment of every span.
    """
    position = col("place")
    pair_window = Window.partitionBy("doc", "template")
    next_position = lead(position).over(
        Window.partitionBy("doc", "template", "shingle").orderBy(position)
    )
    intervals = hits.withColumn(
        "expiry",
        least(next_position, position + col("shingles") + col("slack")).cast("int"),
    )
    events = intervals.select(
        "*", expr("stack(2, place, weight, expiry, -weight) AS (last_place, step)")
    )
    running_sums = events.withColumn(
        "held", F.sum("step").over(pair_window.orderBy("last_place"))
    )
    with_best_end = running_sums.withColumn(
        "best",
        min_by("last_place", struct(-col("held"), "last_place")).over(pair_window),
    )
    return with_best_end.filter("step > 0 AND place <= best AND best < expiry")


def _verify_candidates(
    candidates: DataFrame,
    doc_shingles: DataFrame,
    template_shingles: DataFrame,
    width: int,
    min_containment: float,
) -> DataFrame:
    """Return ``doc, matches`` for the documents that match at least one candidate template."""
    shingle_weights = template_shingles.groupBy(
        "template", "license", "shingles", "slack", "shingle"
    ).agg(count("*").alias("weight"))
    hits = candidates.join(broadcast(shingle_weights), "template").join(
        doc_shingles.drop("hash").distinct(), ["doc", "shingle"]
    )
    match = struct(
        F.min("place").alias("start_word"),
        (F.max("place") + width).alias("end_word"),
        "license",
        (F.sum("weight") / col("shingles")).alias("containment"),
    )
    grouped_hits = _find_best_spans(hits).groupBy(
        "doc", "template", "license", "shingles"
    )
    verified = grouped_hits.agg(match.alias("match")).filter(
        col("match.containment") >= min_containment
    )

    def is_best_match(current: Column) -> Column:
        def supersedes_current(other: Column) -> Column:
            overlaps = (other.start_word < current.end_word) & (
                current.start_word < other.end_word
            )
            return overlaps & (other.containment > current.containment)

        return ~exists("matches", supersedes_current)

    doc_matches = verified.groupBy("doc").agg(
        sort_array(collect_list("match")).alias("matches")
    )
    return doc_matches.select(
        "doc", F.filter("matches", is_best_match).alias("matches")
    )
