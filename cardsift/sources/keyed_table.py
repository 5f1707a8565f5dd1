"""A Parquet table with one row per key that supports batch upserts.

Each upsert writes only its own keys to a new numbered segment folder, and segments are merged by
key on read. Tiered compaction keeps reads fast without rewriting the whole table every few
batches. Each active segment has an empty marker file in ``_current``, which keeps file listings
small too.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsift.sources.filesystem import Folder, validate_name
from cardsift.sources.lookups import filter_by_keys, save_lookup_table

_BATCH_PREFIX = "batch-"
_CURRENT = "_current"
_SUPERSEDED = "_superseded"


class _Segment(NamedTuple):
    """A folder that holds the upserts with sequence numbers ``first`` to ``last``."""

    first: int
    last: int
    label: str

    @classmethod
    def named(cls, name: str) -> _Segment:
        first, last, label = name.split("-", 2)
        return cls(int(first), int(last), label)

    @property
    def name(self) -> str:
        return f"{self.first:010d}-{self.last:010d}-{self.label}"

    @property
    def n_upserts(self) -> int:
        return self.last - self.first + 1


@dataclass(frozen=True)
class KeyedTable:
    """A table that merges rows by key, summing ``summed`` columns and taking the max of the rest.

    Both aggregations are order-independent and pre-aggregate before the shuffle. For "latest wins"
    semantics, use a struct column whose first field is the version. Assumes a single writer.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]
    summed: Sequence[str] = ()
    combine_every: int = 16

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later upserts.

        If given, ``matching`` holds values of the first key column, and only those rows are read.
        """
        return self._read(_active_segments(self._parts()), matching)

    def upsert(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Merge ``df`` into the table, skipping the batch if its name was already merged.

        Only tables with summed columns require a batch name; other upserts are already idempotent.
        """
        if batch_name is None and self.summed:
            raise ValueError("a table with summed columns needs a name for each batch")
        batch_name = batch_name or uuid.uuid4().hex
        if self.has_batch(batch_name):
            return
        segments = _active_segments(self._parts())
        seq_num = segments[-1].last + 1 if segments else 1
        new_segment = self._write(
            self.merge(df), _Segment(seq_num, seq_num, _BATCH_PREFIX + batch_name)
        )
        self._combine([*segments, new_segment])

    def merge(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` to one row per key using the table's merge rules."""
        value_columns = [name for name in df.columns if name not in self.keys]
        return df.groupBy(*self.keys).agg(
            *(
                (F.sum if name in self.summed else F.max)(name).alias(name)
                for name in value_columns
            )
        )

    def has_batch(self, batch_name: str) -> bool:
        """Return whether a batch with this name has been merged."""
        label = _BATCH_PREFIX + validate_name(batch_name)
        is_current = any(segment.label == label for segment in self._parts())
        return is_current or self._folder.exists(f"{_SUPERSEDED}/{label}")

    def superseded(self) -> list[str]:
        """Return the paths of segments replaced by compaction, for a retention policy to delete."""
        markers = self._folder.glob(f"{_SUPERSEDED}/*/*")
        return sorted(f"{self.path}/{marker.rpartition('/')[2]}" for marker in markers)

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _combine(self, segments: list[_Segment]) -> None:
        older = segments[: -self.combine_every]
        newest = segments[-self.combine_every :]
        if (
            len(newest) == self.combine_every
            and newest[0].n_upserts <= newest[-1].n_upserts
        ):
            compacted = _Segment(newest[0].first, newest[-1].last, "combined")
            segments = [*older, self._write(self._read(newest), compacted)]
            for segment in set(self._parts()) - set(segments):
                superseded_marker = f"{_SUPERSEDED}/{segment.label}/{segment.name}"
                self._folder.move(f"{_CURRENT}/{segment.name}", superseded_marker)
            self._combine(segments)

    def _parts(self) -> list[_Segment]:
        """List segments marked current, including any left over from an interrupted compaction."""
        markers = self._folder.glob(f"{_CURRENT}/*")
        return [_Segment.named(marker.partition("/")[2]) for marker in markers]

    def _read(
        self, segments: Sequence[_Segment], matching: DataFrame | None = None
    ) -> DataFrame:
        paths = [f"{self.path}/{segment.name}" for segment in segments]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        if segments and matching is not None:
            df = filter_by_keys(df, matching)
        return self.merge(df) if len(segments) > 1 else df

    def _write(self, df: DataFrame, segment: _Segment) -> _Segment:
        save_lookup_table(df, self.keys, f"{self.path}/{segment.name}")
        self._folder.write_text(f"{_CURRENT}/{segment.name}", "")
        return segment


def _active_segments(segments: Sequence[_Segment]) -> list[_Segment]:
    """Return the segments not covered by another segment, oldest first."""
    active: list[_Segment] = []
    for segment in sorted(segments, key=lambda segment: (segment.first, -segment.last)):
        if not active or segment.first > active[-1].last:
            active.append(segment)
    return active
