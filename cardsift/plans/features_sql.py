"""DuckDB SQL for the queries in ``features``."""

from cardsift.plans import sql_steps as sql


def _range_window(partition_key: str, start_days: int, end_days: int) -> str:
    return f"""(
        PARTITION BY {partition_key} ORDER BY epoch_us(tx_datetime) RANGE BETWEEN
            {start_days} * 86400000000 - 1 PRECEDING AND {end_days} * 86400000000 PRECEDING)"""


def _left_join_to_transactions(features: str) -> str:
    return sql.with_ctes(
        "FROM (SELECT transaction_id FROM tx) LEFT JOIN features USING (transaction_id)",
        tx=sql.DISTINCT_TRANSACTIONS,
        features=features,
    )


CUSTOMER_ACTIVITY = _left_join_to_transactions(f"""
    SELECT transaction_id,
        count(*) OVER last_day AS n_1d,
        count(*) OVER last_week AS n_7d,
        count(*) OVER last_month AS n_30d,
        avg({sql.valid_amount()}) OVER last_day AS mean_1d,
        avg({sql.valid_amount()}) OVER last_week AS mean_7d,
        avg({sql.valid_amount()}) OVER last_month AS mean_30d
    FROM tx WHERE customer_id IS NOT NULL AND tx_datetime IS NOT NULL
    WINDOW last_day AS {_range_window("customer_id", 1, 0)},
        last_week AS {_range_window("customer_id", 7, 0)},
        last_month AS {_range_window("customer_id", 30, 0)}""")

TERMINAL_RISK = _left_join_to_transactions(f"""
    SELECT transaction_id,
        count(label) OVER known_week AS n_7d, count(label) OVER known_month AS n_30d,
        avg(label) OVER known_week AS risk_7d, avg(label) OVER known_month AS risk_30d
    FROM (SELECT *, if(tx_fraud IN (0, 1), tx_fraud, NULL) AS label FROM tx)
    WHERE terminal_id >= 0 AND tx_datetime IS NOT NULL
    WINDOW known_week AS {_range_window("terminal_id", 14, 7)},
        known_month AS {_range_window("terminal_id", 37, 7)}""")

CUSTOMER_SEQUENCE = _left_join_to_transactions(
    f"""
    SELECT transaction_id,
        (epoch_us(tx_datetime) - lag(epoch_us(tx_datetime)) OVER past) / 1e6 AS gap_seconds,
        {sql.valid_amount()} / avg({sql.valid_amount()}) OVER past AS amount_ratio,
        CASE WHEN terminal_id >= 0 THEN row_number() OVER visits = 1 END AS new_terminal
    FROM tx WHERE customer_id IS NOT NULL AND tx_datetime IS NOT NULL
    WINDOW past AS (
            PARTITION BY customer_id ORDER BY tx_datetime, transaction_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        visits AS (PARTITION BY customer_id, terminal_id ORDER BY tx_datetime, transaction_id)"""
)

CUSTOMER_SNAPSHOTS = sql.with_ctes(
    """
    SELECT customer_id, valid_from,
        lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
        n_tx, average_amount, median_amount, terminal_id AS usual_terminal
    FROM counted LEFT JOIN summarized USING (customer_id, valid_from)""",
    tx=sql.DISTINCT_TRANSACTIONS,
    versions="""
        SELECT DISTINCT customer_id,
            date_trunc('month', received_at) + INTERVAL 1 MONTH AS valid_from
        FROM tx""",
    covered=f"""
        SELECT customer_id, valid_from, {sql.valid_terminal()} AS terminal_id, tx_amount
        FROM versions JOIN tx USING (customer_id) WHERE received_at < valid_from""",
    counted="SELECT customer_id, valid_from, count(*) AS n_tx FROM covered GROUP BY ALL",
    summarized=sql.customer_statistics("covered", ["valid_from"]),
)

CORRECTED_LABELS = sql.with_ctes(
    """
    SELECT transaction_id, coalesce(verdict, bank_label) AS label,
        CASE WHEN verdict IS NOT NULL THEN 'feedback' WHEN bank_label IS NOT NULL THEN 'bank'
            ELSE 'none' END AS label_source,
        coalesce(n_reports, 0) AS n_reports,
        coalesce(verdict <> bank_label, false) AS overturned
    FROM bank LEFT JOIN verdicts USING (transaction_id)""",
    bank="""
        SELECT DISTINCT transaction_id, if(tx_fraud IN (0, 1), tx_fraud, NULL) AS bank_label
        FROM tx_online""",
    verdicts=f"""
        SELECT transaction_id, count(*) AS n_reports,
            last(label ORDER BY reported_at, feedback_id) AS verdict
        FROM ({sql.LABELED_REPORTS}) GROUP BY transaction_id""",
)

POINT_IN_TIME_EXAMPLES = f"""
    SELECT transaction_id, received_at, tx_amount, label,
        valid_from, n_tx, average_amount, median_amount, usual_terminal
    FROM ({sql.DISTINCT_TRANSACTIONS}) t
    JOIN ({CORRECTED_LABELS}) USING (transaction_id)
    LEFT JOIN ({CUSTOMER_SNAPSHOTS}) s
        ON t.customer_id = s.customer_id AND valid_from <= received_at
    WHERE label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY valid_from DESC) = 1"""
