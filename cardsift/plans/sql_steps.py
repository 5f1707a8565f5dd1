"""The cleaning rules in plain DuckDB SQL, used as building blocks for each query's SQL.

Functions return a SQL fragment or a SELECT over the named tables or CTEs. The SQL is a literal
reference implementation of the rules and is not optimized for performance.
"""

from __future__ import annotations

from collections.abc import Sequence

from cardsift.schema import FIELD_TYPES, FIELDS, LABEL_FIELDS

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?"
_DATE_PATTERN = "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
_TIME_PATTERN = "([0-9]{1,4}):([0-9]{1,4})(?::([0-9]{1,4}))?"


def with_ctes(query: str, **ctes: str) -> str:
    """Prefix ``query`` with a WITH clause defining the given common table expressions."""
    return (
        "WITH "
        + ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
        + f"\n{query}"
    )


def valid_amount(amount: str = "tx_amount") -> str:
    """Return an expression for the amount if it is finite and positive, otherwise null."""
    return f"(CASE WHEN isfinite({amount}) AND {amount} > 0 THEN {amount} END)"


def valid_terminal(terminal: str = "terminal_id") -> str:
    """Return an expression for the terminal ID if it is non-negative, otherwise null."""
    return f"(CASE WHEN {terminal} >= 0 THEN {terminal} END)"


def lower_median(value: str) -> str:
    """Return an aggregate expression for the sorted non-null value at position ``ceil(n / 2)``."""
    return f"list_sort(list({value}), 'ASC', 'NULLS LAST')[(count({value}) + 1) // 2]"


def month_label(timestamp: str = "tx_datetime") -> str:
    """Return an expression that formats a timestamp as ``yyyy-MM``, or ``unknown`` if null."""
    return f"coalesce(strftime({timestamp}, '%Y-%m'), 'unknown')"


def extract_month(text: str, pattern: str) -> str:
    """Return an expression that builds ``yyyy-MM`` from the two capture groups of ``pattern``."""
    year, month = (f"regexp_extract({text}, '{pattern}', {group})" for group in (1, 2))
    return (
        f"CASE WHEN TRY_CAST({month} AS INT) BETWEEN 1 AND 12 "
        f"THEN {year} || '-' || lpad({month}, 2, '0') END"
    )


def file_month(path: str = "source_file") -> str:
    """Return an expression that extracts the month from a file's base name."""
    return extract_month(f"string_split({path}, '/')[-1]", "(20[0-9]{2})-([0-9]{1,2})")


def cast_field(name: str) -> str:
    """Return an expression that casts a string column to its declared type."""
    if name == "tx_datetime":
        return f"nullif({name}, '')"
    if name == "tx_amount":
        text = f"regexp_extract({name}, '(?i)^{_WHITESPACE_PATTERN}({_DECIMAL_PATTERN}|nan){_WHITESPACE_PATTERN}$', 1)"
        return f"(nullif(nullif(TRY_CAST({text} AS FLOAT), 'inf'), '-inf') + 0::FLOAT)"
    text = f"regexp_extract({name}, '^{_WHITESPACE_PATTERN}([+-]?[0-9]+){_WHITESPACE_PATTERN}$', 1)"
    return f"TRY_CAST({text} AS {FIELD_TYPES[name].simpleString()})"


def cast_fields(source: str, fields: Sequence[str] = FIELDS) -> str:
    """Select raw rows with ``fields`` cast to their declared types."""
    casts = ", ".join(f"{cast_field(name)} AS {name}" for name in fields)
    return f"SELECT * REPLACE ({casts}) FROM {source}"


def prepare_training_rows(source: str, fields: Sequence[str] = FIELDS) -> str:
    """Select deduplicated, typed rows with a non-null timestamp, customer ID and labels."""
    required = [
        name for name in ("tx_datetime", "customer_id", *LABEL_FIELDS) if name in fields
    ]
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in required)
    return f"SELECT DISTINCT {', '.join(fields)} FROM ({cast_fields(source, fields)}) WHERE {not_null_filter}"


def with_time_parts(source: str) -> str:
    """Add the parsed components of ``tx_datetime``, plus ``single_time`` and ``full_time``."""
    return f"""
        SELECT *,
            regexp_extract(
                tx_datetime, '^{_DATE_PATTERN}(?: {_TIME_PATTERN})? *$', ['y', 'mo', 'd', 'h', 'mi', 's']
            ) AS parts,
            TRY_CAST(nullif(parts['y'], '0000') || '-' || parts['mo'] || '-' || parts['d'] AS DATE)
                AS written_date,
            coalesce(TRY_CAST(parts['h'] AS INT), 0) AS h,
            coalesce(TRY_CAST(parts['mi'] AS INT), 0) AS m,
            coalesce(TRY_CAST(parts['s'] AS INT), 0) AS s,
            h - if(h > 23, 24, 0) + if(m > 59, 1, 0) AS carried_h,
            m - if(m > 59, 60, 0) + if(s > 59, 1, 0) AS carried_m,
            s - if(s > 59, 60, 0) AS carried_s,
            CASE WHEN carried_h < 24 AND carried_m < 60 AND carried_s < 60
                THEN written_date + if(h > 23, 1, 0)
                    + to_hours(carried_h) + to_minutes(carried_m) + to_seconds(carried_s)
            END AS single_time,
            written_date + to_hours(h) + to_minutes(m) + to_seconds(s) AS full_time
        FROM {source}"""


def repair_timestamps(source: str, time_column: str = "single_time") -> str:
    """Replace ``tx_datetime`` with one of the timestamp columns from ``with_time_parts``."""
    return f"""
        SELECT * EXCLUDE (
            parts, written_date, h, m, s, carried_h, carried_m, carried_s, single_time, full_time
        ) REPLACE ({time_column} AS tx_datetime)
        FROM ({with_time_parts(source)})"""


def with_month_partition(source: str) -> str:
    """Add the ``month_year`` partition column to rows with repaired timestamps."""
    return f"SELECT *, year(tx_datetime) || '-' || month(tx_datetime) AS month_year FROM {source}"


def _summary_query(
    source: str, keys: Sequence[str], terminal: str, min_visits: int
) -> str:
    return f"""
        SELECT {"".join(f"{key}, " for key in keys)}
            avg({valid_amount()}) AS average_amount,
            {lower_median(valid_amount())} AS median_amount,
            first(terminal_id ORDER BY visits DESC, terminal_id)
                FILTER (visits >= {min_visits}) AS {terminal}
        FROM (
            SELECT *,
                count(terminal_id) OVER (PARTITION BY {", ".join([*keys, "terminal_id"])}) AS visits
            FROM {source}
        )
        GROUP BY ALL"""


def customer_statistics(source: str, group_by: Sequence[str] = ()) -> str:
    """Select per-customer statistics, omitting customers whose statistics are all null."""
    return f"""
        SELECT * FROM ({_summary_query(source, [*group_by, "customer_id"], "terminal_id", 2)})
        WHERE customer_id IS NOT NULL AND (median_amount IS NOT NULL OR terminal_id IS NOT NULL)"""


def global_statistics(source: str, group_by: Sequence[str] = ()) -> str:
    """Select a single row of global statistics, or one row per ``group_by`` group."""
    columns = ", ".join(
        [*group_by, "most_freq_terminal", "average_amount", "median_amount"]
    )
    return f"SELECT {columns} FROM ({_summary_query(source, group_by, 'most_freq_terminal', 1)})"


def statistics_ctes(
    prefix: str, source: str, group_by: Sequence[str] = ()
) -> dict[str, str]:
    """Return the CTEs ``<prefix>_customer`` and ``<prefix>_global``."""
    return {
        f"{prefix}_customer": customer_statistics(source, group_by),
        f"{prefix}_global": global_statistics(source, group_by),
    }


def candidate_joins(
    source: str, fallback_order: Sequence[str], group_by: Sequence[str] = ()
) -> str:
    """Return a FROM clause that left-joins ``source`` (as ``own``) to each statistics CTE."""
    joins = [f"{source} AS own"]
    for cte in fallback_order:
        join_keys = [*(group_by if cte.startswith("batch") else ())]
        join_keys += ["customer_id"] if cte.endswith("customer") else []
        condition = (
            " AND ".join(f"own.{key} = {cte}.{key}" for key in join_keys) or "true"
        )
        joins.append(f"LEFT JOIN {cte} ON {condition}")
    return "\n".join(joins)


def candidate_columns(field: str, fallback_order: Sequence[str]) -> dict[str, str]:
    """Map each source in ``candidate_joins`` to its candidate column for imputing ``field``."""
    if field == "tx_amount":
        columns = {cte: "median_amount" for cte in fallback_order}
    else:
        columns = {
            cte: field if "customer" in cte else "most_freq_terminal"
            for cte in fallback_order
        }
    return {cte: f"{cte}.{column}" for cte, column in {"own": field, **columns}.items()}


VALID_VALUE_BUILDERS = {"terminal_id": valid_terminal, "tx_amount": valid_amount}


def filled(
    source: str, fallback_order: Sequence[str], group_by: Sequence[str] = ()
) -> str:
    """Impute terminal and amount with the first valid candidate, defaulting to the last one."""
    fill_exprs = []
    for field, valid_or_null in VALID_VALUE_BUILDERS.items():
        candidates = list(candidate_columns(field, fallback_order).values())
        fill_exprs.append(
            f"coalesce({', '.join(map(valid_or_null, candidates))}, {candidates[-1]}) AS {field}"
        )
    return f"SELECT own.* REPLACE ({', '.join(fill_exprs)}) FROM {candidate_joins(source, fallback_order, group_by)}"


TRAINING_CTES = {"train": prepare_training_rows("tx_history")}
HISTORY_CTES = TRAINING_CTES | statistics_ctes("history", "train")
ALL_RAW_ROWS = "(FROM tx_history UNION ALL FROM tx_arrivals)"
IS_VALID_SCORE = "coalesce(isfinite(score) AND score BETWEEN 0 AND 1, false)"
DISTINCT_TRANSACTIONS = "SELECT DISTINCT * FROM tx_online"
LABELED_REPORTS = """
    SELECT DISTINCT feedback_id, transaction_id, reported_at,
        (lower(trim(verdict, ' ')) = 'fraud')::INT AS label
    FROM feedback_reports
    WHERE lower(trim(verdict, ' ')) IN ('fraud', 'legit')"""
