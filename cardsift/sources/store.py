"""A partitioned Parquet table with exactly-once appends.

Data uses the standard Hive-style ``<column>=<value>/*.parquet`` layout, so any reader can load it.
Manifests in the hidden ``_loads`` folder record the source files of each load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from cardsift.schema import CLEANED_SCHEMA, as_struct
from cardsift.sources.filesystem import SUCCESS_MARKER_OPTIONS, Folder, validate_name
from cardsift.sources.manifests import make_load_name, read_manifests, write_manifest

# File names are relative to their source folder, so loads are namespaced by an origin per folder.
RAW_ORIGIN = "raw"
# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_FULL_LOAD_MANIFESTS = "_loads/full-*.json"
_APPENDED_FILE_PREFIX = "load-"


def is_appended_file(path: Column | str) -> Column:
    """Return whether a data file was written by ``PartitionedStore.append``."""
    return substring_index(path, "/", -1).startswith(_APPENDED_FILE_PREFIX)


class PartitionedStore:
    """A table with a single partition column. Concurrent writers are not supported.

    ``options`` are passed to the Parquet writer. Disabling ``rebalance`` skips the shuffle before
    the write, which suits data read from another store's files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str = "month_year",
        *,
        rebalance: bool = True,
        options: Mapping[str, str | bool | int] | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._rebalance = rebalance
        self._options = {"compression": "zstd", **(options or {})}
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether the store's folder exists."""
        return self._folder.exists()

    def read(self, schema: StructType | str = CLEANED_SCHEMA) -> DataFrame:
        """Read all published rows in ``schema`` column order; empty before the first write."""
        schema = as_struct(schema)
        df = self._spark.read.schema(schema).parquet(
            *([self.path] if self.exists() else [])
        )
        return df.select(*schema.fieldNames())

    def partitions(self) -> list[str]:
        """Return the sorted partition values as they appear in the directory names."""
        return [
            name.partition("=")[2]
            for name in self._folder.glob(f"{self._partition_by}=*")
        ]

    def check_replaceable(self) -> None:
        """Raise if the folder contains unrelated entries, so a wrong path cannot lose data."""
        allowed_prefixes = (f"{self._partition_by}=", "_", ".")
        unexpected = [
            name
            for name in self._folder.glob("*")
            if not name.startswith(allowed_prefixes)
        ]
        if unexpected:
            raise ValueError(
                f"{self.path} is not a store to replace: it holds {unexpected[0]!r}"
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the store with ``df`` as the *full load*, discarding the load history."""
        self.check_replaceable()
        self._writer(df).option("partitionOverwriteMode", "static").parquet(self.path)

    def record_full_load(self, source_files: Sequence[str]) -> None:
        """Add ``source_files`` to the raw files recorded for the full load."""
        name = f"_loads/full-{make_load_name(source_files)}.json"
        if not self._folder.exists(name):
            # Write, then rename: a partial manifest would make the missing files look unprocessed.
            write_manifest(self._folder, f"{name}.partial", source_files)
            self._folder.move(f"{name}.partial", name)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def rebuild_partitions(self, df: DataFrame, partitions: Sequence[str]) -> None:
        """Overwrite the full-load data in ``partitions``, preserving appended files.

        Appended files are moved back to their load's staging folder during the overwrite. After a
        failure, ``finish_loads`` restores them.
        """
        staging_moves = {}
        for value in partitions:
            partition = f"{self._partition_by}={value}"
            prefix = f"{partition}/{_APPENDED_FILE_PREFIX}"
            for name in self._folder.glob(f"{prefix}*"):
                load_name, _, part_suffix = name.removeprefix(prefix).rpartition(
                    "-part-"
                )
                staging_moves[name] = (
                    f"_loads/{load_name}/rows/{partition}/part-{part_suffix}"
                )
        self._folder.move_all(staging_moves)
        self.replace_partitions(df)
        self.finish_loads()

    def append(self, df: DataFrame, load_name: str) -> None:
        """Append ``df`` idempotently as ``load_name``; a retry only completes that load.

        Rows are first written to a staging folder, whose success marker commits the load. The
        files are then moved into the partitions. A failure before the commit leaves the store
        unchanged, and a failure after it is recovered by moving the remaining files.
        """
        if not self.has_load(load_name):
            writer = self._writer(df).option("partitionOverwriteMode", "static")
            writer.options(**SUCCESS_MARKER_OPTIONS).parquet(
                f"{self.path}/_loads/{load_name}/rows"
            )
        self.finish_load(load_name)

    def has_load(self, load_name: str) -> bool:
        """Return whether the named load has been committed."""
        return self._folder.exists(f"_loads/{validate_name(load_name)}/rows/_SUCCESS")

    def finish_load(self, load_name: str) -> None:
        """Publish the remaining staged files of a committed load."""
        self._publish(self._folder.glob(f"_loads/{load_name}/rows/*=*/*.parquet"))

    def append_files(
        self, df: DataFrame, source_files: Sequence[str], origin: str = RAW_ORIGIN
    ) -> None:
        """Append ``df`` as one load and record ``source_files`` in its manifest."""
        load_name = f"{validate_name(origin)}-{make_load_name(source_files)}"
        write_manifest(self._folder, f"_loads/{load_name}/sources.json", source_files)
        self.append(df, load_name)

    def finish_loads(self) -> None:
        """Publish committed files that interrupted runs left in staging."""
        committed = self._committed_loads()
        staged = self._folder.glob("_loads/*/rows/*=*/*.parquet")
        self._publish([name for name in staged if name.split("/")[1] in committed])

    def knows_all_sources(self) -> bool:
        """Return whether ``source_files`` covers the full load as well as appended loads."""
        return bool(self._folder.glob(_FULL_LOAD_MANIFESTS))

    def full_load_files(self) -> DataFrame:
        """Return one ``source_file`` row per raw file in the full load."""
        return read_manifests(
            self._spark, self._folder, self._folder.glob(_FULL_LOAD_MANIFESTS)
        )

    def source_files(self, origin: str = RAW_ORIGIN) -> DataFrame:
        """Return one ``source_file`` row per file from ``origin`` in a committed load."""
        committed = self._committed_loads()
        manifests = self._folder.glob(f"_loads/{origin}-*/sources.json")
        manifests = [name for name in manifests if name.split("/")[1] in committed]
        if origin == RAW_ORIGIN:
            manifests += self._folder.glob(_FULL_LOAD_MANIFESTS)
        return read_manifests(self._spark, self._folder, manifests)

    def unseen_files(self, listing: DataFrame, origin: str = RAW_ORIGIN) -> DataFrame:
        """Return one ``source_file`` row per ``object_key`` that is not in ``source_files``."""
        listed_files = listing.select(col("object_key").alias("source_file"))
        return listed_files.join(self.source_files(origin), "source_file", "left_anti")

    def _committed_loads(self) -> set[str]:
        return {
            name.split("/")[1] for name in self._folder.glob("_loads/*/rows/_SUCCESS")
        }

    def _publish(self, staged_files: Sequence[str]) -> None:
        def get_target_path(staged: str) -> str:
            _, load_name, _, partition, file_name = staged.split("/")
            return f"{partition}/{_APPENDED_FILE_PREFIX}{load_name}-{file_name}"

        self._folder.move_all(
            {staged: get_target_path(staged) for staged in staged_files}
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing coalesces small partitions and splits skewed ones, so files are evenly sized
        # and a month with a third of the rows is still written by many tasks.
        if self._rebalance:
            df = df.hint("rebalance", self._partition_by)
        return (
            df.write.mode("overwrite")
            .options(**self._options)
            .partitionBy(self._partition_by)
        )
