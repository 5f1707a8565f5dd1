"""Extract months from raw file names and cleaned partition paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lpad,
    regexp_extract,
    substring,
    substring_index,
    when,
)

_FILENAME_MONTH_PATTERN = r"(20[0-9]{2}-[0-9]{1,2})"
_CLEANED_FILE_PATTERN = r"\Amonth_year=([0-9]{4}-[0-9]{1,2})/[^/]*\.parquet\z"


def _extract_month(text: Column | str, pattern: str) -> Column:
    year_month = regexp_extract(text, pattern, 1)
    month = lpad(substring(year_month, 6, 2), 2, "0")
    return concat(substring(year_month, 1, 5), when(month.between("01", "12"), month))


def file_month(path: Column | str = "source_file") -> Column:
    """Extract the first year-month in a file's base name as ``yyyy-MM``; null if absent or invalid."""
    return _extract_month(substring_index(path, "/", -1), _FILENAME_MONTH_PATTERN)


def partition_month(path_in_store: Column | str) -> Column:
    """Return ``yyyy-MM`` for a Parquet file directly inside a month partition, otherwise null."""
    return _extract_month(path_in_store, _CLEANED_FILE_PATTERN)


def month_index(year_month: Column | str) -> Column:
    """Convert ``yyyy-MM`` to months since year 0, for computing month differences."""
    year = substring_index(year_month, "-", 1).try_cast("int")
    return year * 12 + substring_index(year_month, "-", -1).try_cast("int")
