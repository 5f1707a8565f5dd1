"""Read the corpus's Parquet tables, each stored as ``<data_dir>/<name>.parquet``.

=============  ==========================================
documents      doc_id, text, lang, source, n_chars
labels         doc_id, quality
benchmark      item_id, text
embeddings     vec_id, embedding
pages          page_id, url, html
=============  ==========================================
"""

from __future__ import annotations

from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cardsift.sources.filesystem import Folder
from cardsift.sources.tables import table_path

# A file no larger than one row group cannot be split, so a single task reads it.
_ROW_GROUP_BYTES = 128 << 20
# Minimum input size that justifies a separate task.
_TASK_BYTES = 1 << 20
# A task holds several off-heap copies of each Arrow batch, so Spark's 64 MB default is too large.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def prepare_for_text_processing(df: DataFrame) -> DataFrame:
    """Repartition ``df`` for expensive text processing if it is backed by a single small file.

    Also sets an Arrow batch size limit suited to text, unless the session already configures one.
    """
    files, spark = df.inputFiles(), df.sparkSession
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    file_size = Folder(spark, unquote(files[0])).size() if len(files) == 1 else 0
    if not _TASK_BYTES < file_size <= _ROW_GROUP_BYTES:
        return df
    return df.repartition(
        min(ceil(file_size / _TASK_BYTES), spark.sparkContext.defaultParallelism)
    )
