"""A Parquet table with crash-safe, idempotent batch upserts."""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from linkloom.sources import files, hash_order
from linkloom.sources.scratch import coalesce_if_small
from linkloom.sources.tables import create_literal_table

BUCKET_ROWS_KEY = "spark.linkloom.bucketRows"

_DEFAULT_BUCKET_ROWS = 50_000
_SECTION_COLUMN = "section"
_BUCKET_COLUMN_PREFIX = "hash_range_of_"
_SEGMENT_NAME_PATTERN = re.compile(r"(batch|base)-(\d+)|tier(\d+)-(\d+)-(\d+)")


class _Segment(NamedTuple):
    """A directory holding batches ``first`` through ``last``. A base segment has no ``tier``."""

    first: int
    last: int
    tier: int | None

    @classmethod
    def batch(cls, batch_id: int) -> _Segment:
        return cls(batch_id, batch_id, 0)

    @classmethod
    def base(cls, batch_id: int) -> _Segment:
        return cls(-1, batch_id, None)

    @classmethod
    def parse(cls, match: re.Match) -> _Segment:
        kind, batch_id, tier, first, last = match.groups()
        if kind:
            return (
                cls.batch(int(batch_id)) if kind == "batch" else cls.base(int(batch_id))
            )
        return cls(int(first), int(last), int(tier))

    def __str__(self) -> str:
        if self.tier:
            return f"tier{self.tier}-{self.first:010d}-{self.last:010d}"
        return f"{'base' if self.tier is None else 'batch'}-{self.last:010d}"


@dataclass(frozen=True)
class MergedTable:
    """A single-writer, merge-on-read table with tiered compaction.

    Each merge writes one new segment, ``batch-N``, so its cost scales with the batch rather than
    the table. Accumulated segments are compacted into one segment of the next tier, so write
    amplification is logarithmic. A ``base-N`` segment is written only on request. Readers scan the
    fewest committed segments that cover all batches. Segments are immutable, so an interrupted
    write leaves the previous version readable.

    Attributes:
        schema: The table schema as a DDL string.
        fold: Merge function that reduces rows to one per key. Its result must not depend on how
            the rows are grouped into batches. Without it the table is append-only.
        compact_after: How many segments of one tier may accumulate before they are compacted.
        section: SQL expression for a non-null integer derived from the key, such as its day.
            Segments are partitioned by it, so key lookups can prune partitions.
        bucket_by: Alternative to ``section``: a key column to hash-bucket segments by. Each segment
            gets enough buckets to target ``spark.linkloom.bucketRows`` rows per bucket, so lookup
            cost does not grow with the table. A lookup of a few keys decodes only the matching
            Parquet pages of those buckets.
        seeks: Whether key lookups prune partitions and buckets first. Pruning takes two passes
            over the keys, which are wasted if the keys span the whole table.
    """

    spark: SparkSession
    path: str
    schema: str
    fold: Callable[[DataFrame], DataFrame] | None = None
    compact_after: int = 8
    section: str | None = None
    bucket_by: str | None = None
    seeks: bool = True

    def read(
        self, keys_df: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current table, or its state ``before`` the given batch.

        Args:
            keys_df: Read only the rows that match these key columns. The filter is applied before
                ``fold``.
        """
        live_segments = self._live(before)
        stored_df = self._scan(live_segments, keys_df)
        df = (
            stored_df
            if keys_df is None
            else stored_df.join(keys_df.distinct(), keys_df.columns, "left_semi")
        )
        return (self._folded(df) if len(live_segments) > 1 else df).select(
            stored_df.columns
        )

    def read_unfolded(self, before: int | None = None) -> DataFrame:
        """Read unmerged rows, possibly several per key, for callers that aggregate them anyway."""
        return self._scan(self._live(before))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one merged batch."""
        return self._scan([_Segment.batch(batch_id)])

    def next_batch_id(self) -> int:
        """Return the id after the last committed batch, or 0 for a new table."""
        return next(
            (
                segment.last + 1
                for segment in self._parts()
                if self._is_finished(segment)
            ),
            0,
        )

    def start_from(self, df: DataFrame) -> None:
        """Initialize a new table with ``df`` as batch 0. No-op if the table already has a batch."""
        if self.next_batch_id() == 0:
            self.replace(self._folded(df))

    def merge(
        self, df: DataFrame, batch_id: int | None = None, max_rows: float = math.inf
    ) -> None:
        """Merge a batch. Ids must increase; a repeat of the last id is ignored as a replay.

        Args:
            max_rows: Known upper bound on the row count. Skips the count if it fits in one bucket.

        Raises:
            ValueError: If the id is older than the last one, as when a stream loses its checkpoint.
        """
        self._add(self._folded(df), batch_id, _Segment.batch, max_rows)
        while len(tier_segments := self._newest_tier()) > max(self.compact_after, 1):
            compacted_segment = _Segment(
                tier_segments[-1].first,
                tier_segments[0].last,
                tier_segments[0].tier + 1,
            )
            self._write(self._folded(self._scan(tier_segments)), compacted_segment)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace the table contents with ``df``. A replayed id is ignored, as in :meth:`merge`."""
        self._add(df, batch_id, _Segment.base)

    def compact(self) -> None:
        """Compact all live segments into one base with one row per key, so reads need no merge."""
        if len(live_segments := self._live()) > 1:
            self._write(self.read(), _Segment.base(live_segments[0].last))

    def superseded(self) -> list[str]:
        """Return the directories no longer needed by readers or by a replay of the last batch.

        The table never deletes data; cleanup is left to the owner's retention policy.
        """
        required_segments = {
            *self._live(),
            *self._live(before=self.next_batch_id() - 1),
        }
        obsolete_segments = (
            segment for segment in self._parts() if segment not in required_segments
        )
        return [
            self._folder(segment)
            for segment in obsolete_segments
            if self._is_finished(segment)
        ]

    def _folded(self, df: DataFrame) -> DataFrame:
        return self.fold(df) if self.fold else df

    def _folder(self, segment: _Segment) -> str:
        return f"{self.path}/{segment}"

    def _is_finished(self, segment: _Segment) -> bool:
        return files.is_committed(self.spark, self._folder(segment))

    def _scan(
        self, segments: list[_Segment], keys_df: DataFrame | None = None
    ) -> DataFrame:
        paths = list(map(self._folder, segments))
        scans = []
        if keys_df is not None and self.seeks and (self.section or self.bucket_by):
            paths, partition_paths = self._sections(paths, keys_df)
            if partition_paths and self.bucket_by:
                lookup_keys_df = keys_df.select(self.bucket_by)
                scans.append(
                    hash_order.seek(
                        self.spark, partition_paths, self.schema, lookup_keys_df
                    )
                )
            else:
                paths += partition_paths
        if paths:
            reader = self.spark.read.schema(self.schema)
            scans.insert(0, reader.parquet(*paths, recursiveFileLookup=True))
        if not scans:
            return create_literal_table(self.spark, [], self.schema)
        return coalesce_if_small(reduce(DataFrame.union, scans))

    def _sections(
        self, paths: list[str], keys_df: DataFrame
    ) -> tuple[list[str], list[str]]:
        """Return the unpartitioned segment paths and the partition paths that may hold the keys."""
        listings = {path: files.list_directory(self.spark, path) for path in paths}
        partition_cols = {
            p: name.split("=")[0] for p in paths for name in listings[p] if "=" in name
        }
        unpartitioned_paths = [path for path in paths if path not in partition_cols]
        partition_paths = []
        if partition_cols:
            partition_exprs = [
                self._section(column) for column in set(partition_cols.values())
            ]
            partition_values = (
                keys_df.dropna().select(partition_exprs).distinct().collect()
            )
            for path, column in partition_cols.items():
                matching_names = {
                    f"{column}={row[column]}" for row in partition_values
                }.intersection(listings[path])
                partition_paths += [f"{path}/{name}" for name in matching_names]
        return unpartitioned_paths, partition_paths

    def _section(self, column: str) -> Column:
        if column == _SECTION_COLUMN:
            return expr(self.section).alias(column)
        return hash_order.bucket(
            self.bucket_by, int(column.removeprefix(_BUCKET_COLUMN_PREFIX))
        ).alias(column)

    def _section_column(self, df: DataFrame, max_rows: float) -> str | None:
        """Choose a new segment's partition column. Bucket column names encode the bucket count."""
        if not self.bucket_by:
            return _SECTION_COLUMN if self.section else None
        rows_per_bucket = int(
            self.spark.conf.get(BUCKET_ROWS_KEY, str(_DEFAULT_BUCKET_ROWS))
        )
        min_buckets = df.count() / rows_per_bucket if max_rows > rows_per_bucket else 1
        return (
            f"{_BUCKET_COLUMN_PREFIX}{2 ** math.ceil(math.log2(min_buckets))}"
            if min_buckets > 1
            else None
        )

    def _add(
        self,
        df: DataFrame,
        batch_id: int | None,
        segment_factory: Callable[[int], _Segment],
        max_rows: float = math.inf,
    ) -> None:
        expected_id = self.next_batch_id()
        if batch_id is None:
            batch_id = expected_id
        if batch_id < expected_id - 1:
            raise ValueError(
                f"{self.path} is at batch {expected_id - 1}, but was given {batch_id}"
            )
        if batch_id >= expected_id:
            self._write(df, segment_factory(batch_id), max_rows)

    def _write(
        self, df: DataFrame, segment: _Segment, max_rows: float = math.inf
    ) -> None:
        if files.prepare_output_if_needed(self.spark, path := self._folder(segment)):
            partition_col = self._section_column(df, max_rows)
            options = {}
            if partition_col:
                df = df.select("*", self._section(partition_col)).hint(
                    "rebalance", partition_col
                )
            if partition_col and self.bucket_by:
                df = hash_order.in_order(df, self.bucket_by, partition_col)
                options = hash_order.SHORT_PAGES
            files.writer_with_success_marker(df).options(**options).parquet(
                path, partitionBy=partition_col
            )

    def _parts(self) -> list[_Segment]:
        """List all segments, committed or not, newest first and then by widest batch range."""
        matches = filter(
            None,
            map(
                _SEGMENT_NAME_PATTERN.fullmatch,
                files.list_directory(self.spark, self.path),
            ),
        )
        return sorted(
            map(_Segment.parse, matches),
            key=lambda segment: (-segment.last, segment.first),
        )

    def _live(self, before: int | None = None) -> list[_Segment]:
        live_segments = []
        min_covered_id = math.inf if before is None else before
        for segment in self._parts():
            if segment.last < min_covered_id and self._is_finished(segment):
                live_segments.append(segment)
                min_covered_id = segment.first
        return live_segments

    def _newest_tier(self) -> list[_Segment]:
        live_segments = self._live()
        return list(
            takewhile(
                lambda segment: segment.tier == live_segments[0].tier, live_segments
            )
        )
