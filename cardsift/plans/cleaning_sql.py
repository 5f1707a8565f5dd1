"""DuckDB SQL for the queries in ``cleaning``."""

from cardsift.operators.impute import HISTORY_FIRST, HISTORY_ONLY
from cardsift.plans import sql_steps as sql
from cardsift.schema import FIELDS, UNLABELED_FIELDS

TYPED_HISTORY = sql.cast_fields("tx_history")

TRAINING_ROWS = sql.prepare_training_rows("tx_history")

_PARSED_TIMES = sql.with_time_parts(
    f"({sql.cast_fields('tx_history', ['transaction_id'])})"
)

REPAIRED_TIMES = sql.with_ctes(
    sql.with_month_partition("times"),
    times=f"""
        SELECT transaction_id, tx_datetime AS raw_datetime, single_time AS tx_datetime
        FROM ({_PARSED_TIMES})""",
)

FULLY_CARRIED_TIMES = f"""
    SELECT transaction_id, tx_datetime AS raw_datetime, full_time AS tx_datetime,
        full_time IS NOT NULL AND single_time IS NULL AS recovered
    FROM ({_PARSED_TIMES})"""

UNLABELED_STORE = sql.with_ctes(
    sql.with_month_partition("filled"),
    train=sql.repair_timestamps(
        f"({sql.prepare_training_rows('tx_arrivals', UNLABELED_FIELDS)})"
    ),
    **sql.statistics_ctes("history", "train"),
    filled=sql.filled("train", HISTORY_ONLY),
)

STRICT_STORE = sql.with_ctes(
    sql.with_month_partition("filled"),
    **sql.TRAINING_CTES,
    dated=f"""
        SELECT * REPLACE ({sql.valid_terminal()} AS terminal_id)
        FROM ({sql.repair_timestamps("train", "full_time")})
        WHERE tx_datetime IS NOT NULL""",
    **sql.statistics_ctes("history", "dated"),
    filled=sql.filled("dated", HISTORY_ONLY),
)

REBUILT_MONTHS = sql.with_ctes(
    sql.with_month_partition("filled"),
    **sql.HISTORY_CTES,
    rebuilt=f"""
        SELECT {sql.file_month()} FROM tx_history
        INTERSECT SELECT {sql.file_month()} FROM tx_arrivals""",
    pool=f"FROM tx_history UNION ALL FROM tx_arrivals WHERE {sql.file_month()} IN (FROM rebuilt)",
    survivors=sql.repair_timestamps(f"({sql.prepare_training_rows('pool')})"),
    affected=f"FROM survivors WHERE {sql.month_label()} IN (FROM rebuilt)",
    filled=sql.filled("affected", HISTORY_ONLY),
)

IMPUTED_HISTORY_FIRST = sql.with_ctes(
    sql.filled("batch", HISTORY_FIRST, ["source_file"]),
    **sql.HISTORY_CTES,
    batch=sql.repair_timestamps(f"({sql.cast_fields('tx_arrivals')})"),
    **sql.statistics_ctes("batch", "batch", ["source_file"]),
)

LATEST_VERSIONS = f"""
    SELECT {", ".join(FIELDS)}, count(*) OVER (PARTITION BY transaction_id) AS n_rows
    FROM ({sql.cast_fields(sql.ALL_RAW_ROWS)})
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY {", ".join(f"{sort_key} DESC NULLS LAST" for sort_key in (sql.file_month(), *FIELDS))}
    ) = 1"""
