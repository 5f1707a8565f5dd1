"""DuckDB SQL for the queries in ``quality``."""

from cardsift.operators.impute import BATCH_FIRST, HISTORY_ONLY
from cardsift.plans import sql_steps as sql
from cardsift.plans.files_sql import NEW_FILES
from cardsift.schema import FIELDS

_ALL_FIELDS = ", ".join(FIELDS)

REJECTED_ROWS = f"""
    SELECT {_ALL_FIELDS}, source_file,
        CASE WHEN {sql.cast_field("tx_datetime")} IS NULL THEN 'no_time'
            WHEN {sql.cast_field("customer_id")} IS NULL THEN 'no_customer'
            WHEN {sql.cast_field("tx_fraud")} IS NULL THEN 'no_label'
            WHEN {sql.cast_field("tx_fraud_scenario")} IS NULL THEN 'no_scenario'
            WHEN single_time IS NULL THEN 'bad_time' END AS reason,
        reason <> 'bad_time' AS dropped
    FROM ({sql.with_time_parts("tx_history")})
    WHERE reason IS NOT NULL"""

CLEANING_FUNNEL = sql.with_ctes(
    f"""
    SELECT source_file, count(*) AS n_raw,
        count(*) FILTER (fate = 'copy') AS n_copies,
        count(*) FILTER (fate = 'no_time') AS n_no_time,
        count(*) FILTER (fate = 'no_customer') AS n_no_customer,
        count(*) FILTER (fate = 'no_label') AS n_no_label,
        count(*) FILTER (fate = 'kept') AS n_kept,
        count(*) FILTER (fate = 'kept' AND single_time IS NULL) AS n_bad_time,
        count(*) FILTER (fate = 'kept' AND {sql.valid_terminal()} IS NULL) AS n_bad_terminal,
        count(*) FILTER (fate = 'kept' AND {sql.valid_amount()} IS NULL) AS n_bad_amount
    FROM ({sql.with_time_parts("judged")})
    GROUP BY source_file""",
    judged=f"""
        SELECT *,
            CASE WHEN row_number() OVER (PARTITION BY {_ALL_FIELDS} ORDER BY source_file) > 1
                    THEN 'copy'
                WHEN tx_datetime IS NULL THEN 'no_time'
                WHEN customer_id IS NULL THEN 'no_customer'
                WHEN tx_fraud IS NULL OR tx_fraud_scenario IS NULL THEN 'no_label'
                ELSE 'kept' END AS fate
        FROM ({sql.cast_fields("tx_history")})""",
)


def _cell_states_query(name: str) -> str:
    parsed_value = "single_time" if name == "tx_datetime" else sql.cast_field(name)
    valid_value = (
        sql.VALID_VALUE_BUILDERS[name](parsed_value)
        if name in sql.VALID_VALUE_BUILDERS
        else parsed_value
    )
    return f"""
        SELECT source_file, '{name}' AS column_name,
            CASE WHEN coalesce({name}, '') = '' THEN 'missing'
                WHEN {parsed_value} IS NULL THEN 'unreadable'
                WHEN {valid_value} IS NULL THEN 'invalid' ELSE 'valid' END AS state
        FROM pool"""


COLUMN_PROFILE = sql.with_ctes(
    """
    SELECT source_file, column_name,
        count(*) FILTER (state = 'missing') AS n_missing,
        count(*) FILTER (state = 'unreadable') AS n_unreadable,
        count(*) FILTER (state = 'invalid') AS n_invalid,
        count(*) FILTER (state = 'valid') AS n_valid
    FROM cells GROUP BY ALL""",
    pool=sql.with_time_parts(sql.ALL_RAW_ROWS),
    cells=" UNION ALL ".join(map(_cell_states_query, FIELDS)),
)

DATETIME_PROFILE = f"""
    SELECT source_file,
        CASE WHEN coalesce(tx_datetime, '') = '' THEN 'missing'
            WHEN written_date IS NULL THEN 'unreadable'
            WHEN h < 24 AND m < 60 AND s < 60 THEN 'sound'
            WHEN single_time IS NOT NULL THEN 'carried' ELSE 'lost' END AS outcome,
        count(*) AS n_rows,
        count(*) FILTER (single_time::DATE > written_date) AS n_next_day
    FROM ({sql.with_time_parts(sql.ALL_RAW_ROWS)})
    GROUP BY ALL"""

_DIFFERING_FIELDS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in FIELDS
)
_REPAIRED_FIELDS = _ALL_FIELDS.replace("tx_datetime", "single_time")

ID_CONFLICTS = sql.with_ctes(
    f"""
    SELECT transaction_id, count(*) AS n_versions,
        concat_ws(',', {_DIFFERING_FIELDS}) AS differing_fields,
        count(DISTINCT ({_REPAIRED_FIELDS})) = 1 AS same_after_repair
    FROM ({sql.with_time_parts("train")})
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id HAVING count(*) > 1""",
    **sql.TRAINING_CTES,
)

COUNTER_MISMATCHES = sql.with_ctes(
    """
    SELECT source_file, transaction_id, tx_datetime,
        tx_time_seconds - date_diff('second', TIMESTAMP '2023-01-01', tx_datetime) AS seconds_off,
        tx_time_days - (tx_datetime::DATE - DATE '2023-01-01') AS days_off
    FROM repaired
    WHERE seconds_off <> 0 OR days_off <> 0""",
    repaired=sql.repair_timestamps(f"({sql.cast_fields('tx_history')})"),
)

MONTH_SPILLOVER = f"""
    SELECT source_file, tx_month, {sql.file_month()} AS file_month,
        date_diff(
            'month', TRY_CAST(tx_month || '-01' AS DATE), TRY_CAST(file_month || '-01' AS DATE)
        )::INT AS months_late,
        n_rows
    FROM (
        SELECT source_file, {sql.month_label()} AS tx_month, count(*) AS n_rows
        FROM ({sql.repair_timestamps(sql.ALL_RAW_ROWS)}) GROUP BY ALL
    )"""

NEW_ROWS = (
    f"FROM tx_arrivals WHERE source_file IN (SELECT object_key FROM ({NEW_FILES}))"
)


def _imputation_source_query(field: str) -> str:
    valid_or_null = sql.VALID_VALUE_BUILDERS[field]
    candidates = sql.candidate_columns(field, BATCH_FIRST).items()
    when_clauses = " ".join(
        f"WHEN {valid_or_null(column)} IS NOT NULL THEN '{source}'"
        for source, column in candidates
    )
    return f"""
        SELECT source_file, own.customer_id, '{field}' AS column_name,
            CASE {when_clauses} ELSE 'none' END AS fill_source
        FROM {sql.candidate_joins("batch", BATCH_FIRST)}"""


IMPUTATION_AUDIT = sql.with_ctes(
    """
    SELECT source_file, column_name, fill_source,
        count(*) AS n_cells, count(DISTINCT customer_id) AS n_customers
    FROM cells GROUP BY ALL""",
    **sql.HISTORY_CTES,
    batch=sql.cast_fields(f"({NEW_ROWS})"),
    **sql.statistics_ctes("batch", "batch"),
    cells=" UNION ALL ".join(map(_imputation_source_query, sql.VALID_VALUE_BUILDERS)),
)


def _imputation_error_queries(scope: str) -> list[str]:
    source = f"history_{scope}"
    imputed_terminal = sql.valid_terminal(
        sql.candidate_columns("terminal_id", [source])[source]
    )
    actual_amount = f"{sql.valid_amount('own.tx_amount')}::DOUBLE"
    errors = {
        "terminal": f"({sql.valid_terminal('own.terminal_id')} <> {imputed_terminal})::DOUBLE",
        "median": f"abs({actual_amount} - {source}.median_amount)",
        "mean": f"abs({actual_amount} - {source}.average_amount)",
    }
    return [
        f"""
        SELECT '{scope}' AS scope, '{statistic}' AS statistic,
            count({error}) AS n_cells, avg({error}) AS mean_error
        FROM {sql.candidate_joins("batch", HISTORY_ONLY)}"""
        for statistic, error in errors.items()
    ]


IMPUTATION_BACKTEST = sql.with_ctes(
    " UNION ALL ".join(
        _imputation_error_queries("customer") + _imputation_error_queries("global")
    ),
    **sql.HISTORY_CTES,
    batch=sql.cast_fields("tx_arrivals"),
)
