"""DuckDB SQL for the queries in ``files``."""

from cardsift.plans import sql_steps as sql
from cardsift.schema import FIELDS, UNLABELED_FIELDS

_CLEANED_KEY_PATTERN = r"^cleaned/month_year=([0-9]{4})-([0-9]{1,2})/[^/]*\.parquet$"
_FILE_CTES = {
    "raw": f"""
        SELECT *, {sql.file_month("object_key")} AS file_month FROM store_objects
        WHERE starts_with(object_key, 'raw/') AND file_month IS NOT NULL""",
    "cleaned": f"""
        SELECT *, {sql.extract_month("object_key", _CLEANED_KEY_PATTERN)} AS file_month FROM store_objects
        WHERE file_month IS NOT NULL""",
}

NEW_FILES = sql.with_ctes(
    "SELECT object_key, file_month FROM raw ANTI JOIN cleaned USING (file_month)",
    **_FILE_CTES,
)

_FILE_AGGREGATES = "file_month, count(*) AS n, sum(size_bytes)::BIGINT AS bytes, max(modified_at) AS latest"

MONTH_COVERAGE = sql.with_ctes(
    """
    SELECT file_month,
        coalesce(r.n, 0) AS n_raw, coalesce(r.bytes, 0) AS raw_bytes,
        coalesce(c.n, 0) AS n_cleaned, coalesce(c.bytes, 0) AS cleaned_bytes,
        CASE WHEN c.n IS NULL THEN 'new' WHEN r.n IS NULL THEN 'orphan'
            WHEN r.latest > c.latest THEN 'stale' ELSE 'done' END AS status
    FROM r FULL JOIN c USING (file_month)""",
    **_FILE_CTES,
    r=f"SELECT {_FILE_AGGREGATES} FROM raw GROUP BY file_month",
    c=f"SELECT {_FILE_AGGREGATES} FROM cleaned GROUP BY file_month",
)

HEADERS = r"""
    SELECT file_path, regexp_replace(arg_min(line_text, line_no), '^\x{FEFF}', '') AS header,
        count(*) - 1 AS n_lines
    FROM upload_lines GROUP BY file_path"""

HEADER_STATUS = f"""
    SELECT file_path,
        CASE WHEN fields = {list(FIELDS)} THEN 'full'
            WHEN fields = {list(UNLABELED_FIELDS)} THEN 'unlabeled'
            WHEN list_sort(fields) IN ({sorted(FIELDS)}, {sorted(UNLABELED_FIELDS)})
                THEN 'reordered'
            ELSE 'unknown' END AS header_status,
        header_status IN ('full', 'unlabeled') AS accepted,
        n_lines
    FROM (
        SELECT *, [trim(field, ' "') FOR field IN string_split(lower(header), ',')] AS fields
        FROM ({HEADERS})
    )"""
