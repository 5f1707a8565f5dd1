"""Per-key rolling sums over trailing time windows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from cardsift.functions import utc
from cardsift.operators.ordered import (
    ScanFunction,
    preceding_totals,
    spread_preceding_totals,
)
from cardsift.operators.skew import apply_by_group_size
from cardsift.sources.scratch import materialize

# Spark recomputes a sliding frame for every row, so frames are only efficient for small groups.
MAX_FRAME_ROWS = 2_000
# A (key, day) group with more distinct timestamps and probe rows than this is split across tasks.
# Data with whole-second precision stays below the limit.
MAX_DAY_ROWS = 500_000

_DAY_MICROS = utc.DAY_SECONDS * utc.SECOND_MICROS


class Span(NamedTuple):
    """A window from ``start_days`` (exclusive) to ``end_days`` (inclusive) before a row's time."""

    start_days: int
    end_days: int = 0


@dataclass(frozen=True)
class TrailingSums:
    """Adds ``<value>_<span>`` for each value column and named span; an empty window gives null.

    ``key`` and ``time`` must not be null. Rows with the same key and timestamp are window peers.
    """

    key: str
    values: Sequence[str]
    spans: Mapping[str, Span]
    time: str = "tx_datetime"

    def framed(self, df: DataFrame) -> DataFrame:
        """Sum with sliding window frames in one shuffle, for keys with up to ``MAX_FRAME_ROWS`` rows."""
        window = Window.partitionBy(self.key).orderBy("micros")
        sums = {}
        for name, value, (start, end) in self._outputs():
            frame = window.rangeBetween(1 - start * _DAY_MICROS, -end * _DAY_MICROS)
            sums[name] = F.sum(value).over(frame)
        return (
            df.withColumn("micros", unix_micros(self.time))
            .withColumns(sums)
            .drop("micros")
        )

    def spread(self, df: DataFrame, day_rows: int = MAX_DAY_ROWS) -> DataFrame:
        """Compute the same sums as ``framed`` in linear time, for any number of rows per key.

        Each window is split into a partial first day, the full days in between, and a partial last
        day. Full days come from daily totals and partial days from running sums within each day.
        Nothing is subtracted, so one very large amount cannot cause a loss of floating-point
        precision in later windows.
        """
        micros_df = df.withColumn("micros", unix_micros(self.time))
        timestamps_df = materialize(
            micros_df.groupBy(self.key, "micros").agg(*self._value_sums())
        )
        names = [name for name, _, _ in self._outputs()]
        sums_df = (
            _with_day(self._part_days(timestamps_df, day_rows))
            .join(self._whole_days(timestamps_df), [self.key, "day"])
            .select(
                self.key,
                "micros",
                *(_null_safe_add(name, f"whole_{name}") for name in names),
            )
        )
        return micros_df.join(sums_df, [self.key, "micros"], "left").select(
            *df.columns, *names
        )

    def _outputs(self) -> Iterator[tuple[str, str, Span]]:
        for value in self.values:
            for label, span in self.spans.items():
                yield f"{value}_{label}", value, span

    def _value_sums(self) -> list[Column]:
        return [F.sum(value).alias(value) for value in self.values]

    def _whole_days(self, timestamps_df: DataFrame) -> DataFrame:
        """Sum the full days inside each window, per key and day."""
        window = Window.partitionBy(self.key).orderBy("day")
        sums = {
            f"whole_{name}": F.sum(value).over(window.rangeBetween(1 - start, -1 - end))
            for name, value, (start, end) in self._outputs()
            if start - end > 1
        }
        null_defaults = {f"whole_{name}": lit(None) for name, _, _ in self._outputs()}
        daily_df = (
            _with_day(timestamps_df).groupBy(self.key, "day").agg(*self._value_sums())
        )
        return daily_df.withColumns(null_defaults | sums).drop(*self.values)

    def _part_days(self, timestamps_df: DataFrame, day_rows: int) -> DataFrame:
        """Sum the partial first and last days of each window, per key and timestamp.

        Each timestamp generates a probe row at each of its window boundaries. Probes are sorted
        together with that day's data, so running sums give the totals before and after each one.
        """
        offsets = sorted({days for span in self.spans.values() for days in span})
        probes_df = timestamps_df.select(
            self.key,
            col("micros").alias("asker"),
            explode(lit(offsets)).alias("edge_days"),
        ).withColumn("micros", col("asker") - col("edge_days") * _DAY_MICROS)
        events_df = _with_day(
            timestamps_df.unionByName(probes_df, allowMissingColumns=True)
        )
        day_keys = [self.key, "day"]

        def with_running_sums(df: DataFrame, scan: ScanFunction) -> DataFrame:
            # Nulls sort first, so a data row exactly on a boundary counts as before its probes.
            for side, direction in (("before", asc), ("after", desc)):
                totals = {f"{side}_{value}": (F.sum, value) for value in self.values}
                df = scan(
                    df, day_keys, [direction("micros"), direction("edge_days")], totals
                )
            return df

        light = partial(with_running_sums, scan=preceding_totals)
        heavy = partial(with_running_sums, scan=spread_preceding_totals)
        offset = col("edge_days")
        probe_sums_df = apply_by_group_size(
            events_df, day_keys, light, heavy, day_rows
        ).filter(offset.isNotNull())

        def partial_day_sum(value: str, span: Span) -> Column:
            first_day_sum = when(offset == span.start_days, col(f"after_{value}"))
            return first_day_sum.when(offset == span.end_days, col(f"before_{value}"))

        return probe_sums_df.groupBy(self.key, col("asker").alias("micros")).agg(
            *(
                F.sum(partial_day_sum(value, span)).alias(name)
                for name, value, span in self._outputs()
            )
        )


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc.epoch_day(timestamp_micros("micros")))


def _null_safe_add(left: str, right: str) -> Column:
    """Add two columns with SQL ``sum`` semantics: the result is null only if both are null."""
    return coalesce(col(left) + col(right), left, right).alias(left)
