"""Manifests that record the raw files in each load, so that no file is ingested twice."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardsift.sources.filesystem import Folder


def make_load_name(source_files: Sequence[str]) -> str:
    """Return a deterministic load name by hashing the sorted source file names."""
    return hashlib.sha256(json.dumps(sorted(source_files)).encode()).hexdigest()[:24]


def write_manifest(folder: Folder, name: str, source_files: Sequence[str]) -> None:
    """Write ``source_files`` to the JSON Lines manifest ``name``."""
    lines = (
        json.dumps({"source_file": source_file}) + "\n" for source_file in source_files
    )
    folder.write_text(name, "".join(lines))


def read_manifests(
    spark: SparkSession, folder: Folder, names: Sequence[str]
) -> DataFrame:
    """Read the named manifests, returning one ``source_file`` row per entry."""
    return spark.read.schema("source_file string").json(
        [f"{folder.path}/{name}" for name in names]
    )
