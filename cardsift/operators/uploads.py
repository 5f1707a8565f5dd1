"""Validation and parsing of uploaded CSV text."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, get, lit, min_by, when

from cardsift.functions import csv_text
from cardsift.schema import FIELDS, LABEL_FIELDS
from cardsift.sources.scratch import materialize


class ParsedUploads(NamedTuple):
    """``rows`` has ``file_path`` and the nine string fields; ``rejected`` has lines with a reason."""

    rows: DataFrame
    rejected: DataFrame


def _validate_headers(files_df: DataFrame) -> DataFrame:
    """Classify each file's ``header``, adding ``header_status`` and an ``accepted`` flag.

    Fields are mapped by position, so a file with reordered or unknown columns would load silently
    and corrupt the statistics. Only the declared order, with or without the labels, is accepted.
    """
    return (
        files_df.withColumn("header", csv_text.strip_byte_order_mark(col("header")))
        .withColumn("header_status", csv_text.classify_header(col("header")))
        .withColumn("accepted", col("header_status").isin("full", "unlabeled"))
    )


def check_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header``, ``header_status``, ``accepted`` flag and ``n_lines``.

    ``lines_df`` must have ``file_path``, ``line_no`` and ``line_text``.
    """
    files_df = lines_df.groupBy("file_path").agg(
        min_by("line_text", "line_no").alias("header"),
        (count("*") - 1).alias("n_lines"),
    )
    return _validate_headers(files_df).select(
        "file_path", "header", "header_status", "accepted", "n_lines"
    )


def _extract_field(name: str) -> Column:
    value = csv_text.unquote_field(get("fields", FIELDS.index(name)))
    if name in LABEL_FIELDS:
        value = when(col("header_status") == "full", value)
    return value.alias(name)


def parse_uploads(lines_df: DataFrame, headers_df: DataFrame) -> ParsedUploads:
    """Parse the data lines of accepted files into fields, and return rejected lines separately.

    Empty lines and repeated headers are skipped. Missing trailing fields are null and extra fields
    are dropped. Every line of a file with an invalid header is rejected as ``reordered_header`` or
    ``unknown_header``, and a line with invalid quoting as ``malformed_line``.

    ``lines_df`` has ``file_uri`` and ``line_text``, and is read once. ``headers_df`` maps each
    ``file_uri`` to its ``header`` and the ``file_path`` to report.
    """
    line = col("line_text")
    is_data_line = (line != "") & (
        csv_text.strip_byte_order_mark(line) != col("header")
    )
    reject_reason = when(
        ~col("accepted"), concat("header_status", lit("_header"))
    ).when(~csv_text.has_valid_quoting(line), "malformed_line")
    is_valid = col("reason").isNull()
    classified_df = materialize(
        lines_df.join(_validate_headers(headers_df), "file_uri")
        .filter(is_data_line | ~col("accepted"))
        .withColumn("reason", reject_reason)
        .withColumn("fields", when(is_valid, csv_text.split_fields(line)))
        .withColumn("line_text", when(~is_valid, line))
        .select("file_path", *map(_extract_field, FIELDS), "line_text", "reason")
    )
    return ParsedUploads(
        classified_df.filter(is_valid).select("file_path", *FIELDS),
        classified_df.filter(~is_valid).select("file_path", "line_text", "reason"),
    )
