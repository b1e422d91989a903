"""A Parquet table that applies numbered batches of changes exactly once."""

from __future__ import annotations

import posixpath
import re
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketloom.sources import files
from basketloom.sources.scratch import unique_name
from basketloom.sources.tables import empty_table

Combine = Callable[[DataFrame], DataFrame]

COMMIT_MARKER = "_COMMITTED"
PART_NAME = re.compile(r"batches_(\d+)_(\d+)_[0-9a-f]+")
COMPACTION_FACTOR = 8
RETAINED_BATCHES = 512


def sum_by_keys(keys: Sequence[str]) -> Combine:
    """Return a combine function for counters that groups by ``keys`` and sums all other columns."""

    def combine(df: DataFrame) -> DataFrame:
        counter_columns = [name for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in counter_columns]
        )

    return combine


@dataclass(frozen=True)
class _Part:
    first_batch: int
    last_batch: int
    path: str


class MergeTable:
    """A merge-on-read Parquet table whose upsert cost scales with batch size, not table size.

    ``combine`` reduces rows to one per key and must be associative; without it the table is
    append-only. Each batch is written to a new directory and committed with a marker file, so a
    crash leaves the table unchanged and a replayed batch is skipped. Every 8th batch is compacted
    with the previous 7, every 64th with the previous 63, and so on, which keeps the number of
    directories to read logarithmic. Data is never overwritten. Assumes a single writer at a time.

    A directory written by this instance is deleted ``retained_batches`` merges after compaction
    supersedes it, which gives readers time to finish; ``None`` disables deletion. Directories from
    earlier runs are never deleted, only listed by :meth:`obsolete_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        combine: Combine | None = None,
        retained_batches: int | None = RETAINED_BATCHES,
    ) -> None:
        if retained_batches is not None and retained_batches < 1:
            raise ValueError(
                "a replayed batch needs the folders that it superseded, so at least one must be retained"
            )
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._combine = combine or (lambda df: df)
        self._written = [
            _Part(int(match[1]), int(match[2]), posixpath.join(folder, match[0]))
            for match in map(PART_NAME.fullmatch, files.list_names(spark, folder))
            if match
        ]
        self._live = self._parts_before(None)
        self._retained_batches = retained_batches
        self._inherited = set(self._written)
        self._superseded: deque[tuple[int, _Part]] = deque()

    @property
    def last_batch(self) -> int:
        """The ID of the latest merged batch, or -1 if there is none."""
        return self._live[-1].last_batch if self._live else -1

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Merge ``changes`` (at most one row per key) as ``batch_id``, which defaults to the next batch."""
        batch_id = self.last_batch + 1 if batch_id is None else batch_id
        if batch_id == self.last_batch:
            return
        if batch_id < self.last_batch:
            raise ValueError(
                f"{self.folder} already holds batch {self.last_batch}, so batch {batch_id} "
                "comes from another checkpoint"
            )
        compaction_span = 1
        while (batch_id + 1) % (compaction_span * COMPACTION_FACTOR) == 0:
            compaction_span *= COMPACTION_FACTOR
        parts_to_compact = [
            part for part in self._live if part.first_batch > batch_id - compaction_span
        ]
        df = changes.to(self.schema)
        if parts_to_compact:
            df = self._combine(self._scan(parts_to_compact).unionByName(df)).to(
                self.schema
            )

        first_batch = parts_to_compact[0].first_batch if parts_to_compact else batch_id
        path = posixpath.join(
            self.folder, unique_name(f"batches_{first_batch}_{batch_id}")
        )
        df.write.parquet(path)
        files.touch(self.spark, posixpath.join(path, COMMIT_MARKER))
        new_part = _Part(first_batch, batch_id, path)
        self._written.append(new_part)
        self._live = [part for part in self._live if part not in parts_to_compact] + [
            new_part
        ]
        if self._retained_batches:
            self._superseded.extend(
                (batch_id, part)
                for part in parts_to_compact
                if part not in self._inherited
            )
            self._remove_superseded(until_batch=batch_id - self._retained_batches)

    def read(
        self, before_batch: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was before ``before_batch`` or filtered to ``keys``."""
        is_current = before_batch is None or before_batch > self.last_batch
        parts = self._live if is_current else self._parts_before(before_batch)
        df = self._scan(parts)
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi")
        return (self._combine(df) if len(parts) > 1 else df).select(self.schema.names)

    def written_after(self, batch_id: int) -> DataFrame:
        """Return rows for every key that changed after ``batch_id``, plus any keys compacted with them."""
        return self._scan([part for part in self._live if part.last_batch > batch_id])

    def obsolete_folders(self) -> list[str]:
        """List directories no longer needed for reads or replays, for a retention job to delete."""
        required_parts = {*self._live, *self._parts_before(self.last_batch)}
        return [
            part.path
            for part in self._written
            if part not in required_parts and part.last_batch <= self.last_batch
        ]

    def _remove_superseded(self, until_batch: int) -> None:
        while self._superseded and self._superseded[0][0] <= until_batch:
            _, expired = self._superseded.popleft()
            self._written.remove(expired)
            files.remove_temporary_folder(self.spark, expired.path)

    def _parts_before(self, batch_id: int | None) -> list[_Part]:
        parts: list[_Part] = []
        for part in sorted(
            self._written, key=lambda part: part.last_batch, reverse=True
        ):
            if batch_id is not None and part.last_batch >= batch_id:
                continue
            if files.exists(self.spark, posixpath.join(part.path, COMMIT_MARKER)):
                parts.insert(0, part)
                batch_id = part.first_batch
        return parts

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[part.path for part in parts]
        )
