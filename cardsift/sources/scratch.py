"""Temporary tables in the cluster's shared checkpoint directory.

Intermediate results used by several steps are written once as Parquet. Unlike a cache, this
survives executor loss, allows column pruning per reader, and gives the optimizer accurate size
statistics, so Spark only broadcasts tables that are actually small.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from cardsift.sources.filesystem import Folder

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session of a single process may leave it unset. It then works in its own folder, which
    Spark removes at the end.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{SparkFiles.getRootDirectory()}"


class _ScratchFolder(Folder):
    """A randomly named temporary folder. Cleanup only ever deletes folders created here."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(
            spark, f"{get_scratch_root(spark)}/cardsift-{uuid.uuid4().hex}"
        )
        self.create()
        scope = _current_scope.get()
        if scope is None:
            self._file_system.deleteOnExit(self._root)
        else:
            scope.callback(self._file_system.delete, self._root, True)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted when the enclosing scope (or else the application) exits."""
    return _ScratchFolder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit.

    Wrap jobs and micro-batches that write all their results elsewhere in this scope, so that a
    long-running application does not accumulate temporary tables.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_current_scope.reset, _current_scope.set(cleanup))
        yield


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, session: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back, using ``session`` if given."""
    session = session or rows.sparkSession
    path = f"{create_scratch_folder(session)}/rows"
    rows.write.parquet(path, compression=compression)
    return session.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Intended for short lineages, such as a micro-batch."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
