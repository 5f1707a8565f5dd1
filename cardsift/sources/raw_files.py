"""List raw deliveries and read them as CSV rows or plain text lines.

A delivery is one file, identified by its path relative to the raw folder.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    substr,
)
from pyspark.sql.types import StructType

from cardsift.schema import RAW_SCHEMA
from cardsift.sources.filesystem import Folder, escape_glob
from cardsift.sources.scratch import materialize

log = logging.getLogger(__name__)

ReaderOptions = Mapping[str, str | bool | int]

# By default, a file stream skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_CSV_OPTIONS = {"header": True, "escape": '"', "recursiveFileLookup": True}
_FILE_PATH_COLUMN = "_metadata.file_path"
_PART_FILE_PATTERN = r"/part-[0-9]{5}[^/]*\z"


@dataclass(frozen=True)
class RawLayout:
    """The file format and layout of the deliveries in a raw folder.

    Attributes:
        options: Spark reader options. ``enforceSchema=False`` fails the read on a mismatched CSV
            header, and ``multiLine=True`` allows line breaks in quoted fields.
        part_folders: Whether to treat the Spark-style ``part-NNNNN`` files in a subfolder as a
            single delivery, named after that folder.
    """

    options: ReaderOptions = field(default_factory=dict)
    part_folders: bool = False

    def delivery(self, relative_path: Column) -> Column:
        """Return the name of the delivery that a file belongs to."""
        if self.part_folders:
            return regexp_replace(relative_path, _PART_FILE_PATTERN, "")
        return relative_path


DEFAULT_LAYOUT = RawLayout()


def _relative_path(folder: Folder) -> Column:
    # Spark reports a percent-encoded URI, in which a plus sign is not a space.
    uri = _FILE_PATH_COLUMN
    decoded = expr(
        f"if(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri})"
    )
    return substr(decoded, lit(len(folder.path) + 2))


def _escaped_paths(folder: Folder, names: Sequence[str] | None) -> list[str]:
    paths = (
        [folder.path] if names is None else [f"{folder.path}/{name}" for name in names]
    )
    return [escape_glob(path) for path in paths]


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``object_key``, ``size_bytes`` and ``modified_at`` for non-empty files under ``path``.

    Keys are relative to ``path``. No file is opened, and hidden entries are excluded.
    """
    folder = Folder(spark, path)
    files_df = spark.read.load(
        _escaped_paths(folder, None), "binaryFile", recursiveFileLookup=True
    )
    return files_df.select(
        _relative_path(folder).alias("object_key"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_at"),
    )


def warn_about_hidden_files(spark: SparkSession, path: str) -> None:
    """Log a warning for each non-empty hidden entry under ``path`` that Spark's readers skip."""
    for name in Folder(spark, path).hidden_data():
        log.warning(
            "%s in %s is not loaded while its name begins with '_' or '.'", name, path
        )


def list_deliveries(
    spark: SparkSession, path: str, layout: RawLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Aggregate ``list_files`` to one row per delivery, and warn about hidden files."""
    warn_about_hidden_files(spark, path)
    return (
        list_files(spark, path)
        .groupBy(layout.delivery(col("object_key")).alias("object_key"))
        .agg(
            F.sum("size_bytes").alias("size_bytes"),
            F.max("modified_at").alias("modified_at"),
        )
    )


def collect_file_names(files_df: DataFrame, column: str = "source_file") -> list[str]:
    """Collect a table with one row per file into a sorted list of names for Spark's readers."""
    return sorted(row[column] for row in files_df.select(column).collect())


def read_csv(
    spark: SparkSession,
    path: str,
    names: Sequence[str] | None = None,
    *,
    schema: StructType = RAW_SCHEMA,
    layout: RawLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Read the named deliveries (default: all) as positional string columns plus ``source_file``."""
    folder = Folder(spark, path)
    reader = spark.read.schema(schema).options(**{**_CSV_OPTIONS, **layout.options})
    df = reader.csv(_escaped_paths(folder, names))
    return df.withColumn("source_file", layout.delivery(_relative_path(folder)))


def read_csv_stream(
    spark: SparkSession, path: str, layout: RawLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Stream deliveries as they are moved into ``path``, with the same columns as ``read_csv``."""
    warn_about_hidden_files(spark, path)
    folder = Folder(spark, path)
    options = {**_CSV_OPTIONS, **UNLIMITED_FILE_AGE_OPTIONS, **layout.options}
    df = spark.readStream.schema(RAW_SCHEMA).options(**options).csv(folder.path)
    return df.withColumn("source_file", layout.delivery(_relative_path(folder)))


def read_lines_and_headers(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    layout: RawLayout = DEFAULT_LAYOUT,
) -> tuple[DataFrame, DataFrame]:
    """Read the lines and headers of the named deliveries in a single scan.

    The lines DataFrame has ``file_uri`` and ``line_text``. The headers DataFrame has one row per
    file, with ``file_uri``, the delivery name as ``file_path``, and the first line as ``header``.
    """
    folder = Folder(spark, path)
    reader = spark.read.options(recursiveFileLookup=True, **layout.options)
    lines_df = materialize(
        reader.text(_escaped_paths(folder, names)).select(
            col(_FILE_PATH_COLUMN).alias("file_uri"),
            _relative_path(folder).alias("name"),
            col("value").alias("line_text"),
            # One task reads each split sequentially, so these two columns give a file's line order.
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("turn"),
        )
    )
    headers_df = (
        lines_df.groupBy("file_uri", "name")
        .agg(min_by("line_text", struct("split", "turn")).alias("header"))
        .select("file_uri", layout.delivery(col("name")).alias("file_path"), "header")
    )
    return lines_df.select("file_uri", "line_text"), materialize(headers_df)
