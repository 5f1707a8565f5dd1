"""DuckDB SQL for the final results of the queries in ``streams``."""

from cardsift.operators.impute import HISTORY_ONLY
from cardsift.plans import sql_steps as sql
from cardsift.plans.inputs import EXAMPLE_SALT
from cardsift.plans.models_sql import score_rows
from cardsift.schema import UNLABELED_FIELDS

_REQUEST_FIELDS = ", ".join(UNLABELED_FIELDS)


def _extract_json_field(name: str) -> str:
    json_value = f"member_values[-list_position(list_reverse(member_names), '{name}')]"
    is_scalar = f"json_type({json_value}) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_scalar} THEN json_extract_string({json_value}, '$') END AS {name}"


_DECODING_CTES = {
    "opened": """
        SELECT *,
            CASE WHEN coalesce(payload, '') = '' THEN 'empty'
                WHEN NOT json_valid(payload) THEN 'malformed'
                WHEN json_type(payload) = 'OBJECT' THEN 'ok' ELSE 'malformed' END AS status,
            json_keys(if(status = 'ok', payload, NULL)) AS member_names,
            json_extract(if(status = 'ok', payload, NULL), '$.*') AS member_values
        FROM broker_messages""",
    "texts": f"""
        SELECT message_id, partition_no, appended_at, status,
            {", ".join(map(_extract_json_field, UNLABELED_FIELDS))}
        FROM opened""",
    "decoded": sql.cast_fields("texts", UNLABELED_FIELDS),
}

DECODED_MESSAGES = sql.with_ctes(
    f"SELECT message_id, status, {_REQUEST_FIELDS} FROM decoded", **_DECODING_CTES
)

CLEANED_REQUESTS = sql.with_ctes(
    sql.with_month_partition("filled"),
    **_DECODING_CTES,
    **sql.HISTORY_CTES,
    requests=sql.repair_timestamps(
        f"(SELECT DISTINCT {_REQUEST_FIELDS} FROM decoded WHERE status = 'ok')"
    ),
    filled=sql.filled("requests", HISTORY_ONLY),
)

RESPONSES = sql.with_ctes(
    f"""
    SELECT message_id, transaction_id,
        sha256('{EXAMPLE_SALT}:customer:' || customer_id) AS customer_token, model_id, score,
        CASE flagged WHEN true THEN 'decline' WHEN false THEN 'approve' ELSE 'error' END AS decision
    FROM broker_messages LEFT JOIN ({score_rows("requests")}) USING (message_id)""",
    **_DECODING_CTES,
    requests=sql.repair_timestamps("(FROM decoded WHERE status = 'ok')"),
)

HOURLY_LOAD = sql.with_ctes(
    """
    SELECT partition_no, date_trunc('hour', appended_at) AS hour_start, count(*) AS n_messages,
        max(in_second) AS peak_per_second, count(*) FILTER (status <> 'ok') AS n_broken,
        count(*) FILTER (tx_datetime < appended_at - INTERVAL 60 SECOND) AS n_late
    FROM counted GROUP BY ALL""",
    **_DECODING_CTES,
    counted=f"""
        SELECT *,
            count(*) OVER (PARTITION BY partition_no, date_trunc('second', appended_at))
                AS in_second
        FROM ({sql.repair_timestamps("decoded")})""",
)

CUSTOMER_PROFILES = sql.with_ctes(
    """
    SELECT customer_id, n_tx, average_amount, terminal_id AS usual_terminal,
        last_time, last_transaction_id
    FROM counted LEFT JOIN summarized USING (customer_id)""",
    tx=f"""
        SELECT DISTINCT * REPLACE ({sql.valid_terminal()} AS terminal_id)
        FROM tx_online WHERE customer_id IS NOT NULL""",
    counted="""
        SELECT customer_id, count(*) AS n_tx, max(tx_datetime) AS last_time,
            last(transaction_id ORDER BY tx_datetime, transaction_id)
                FILTER (tx_datetime IS NOT NULL) AS last_transaction_id
        FROM tx GROUP BY customer_id""",
    summarized=sql.customer_statistics("tx"),
)

CUSTOMER_VELOCITY = f"""
    SELECT customer_id, window_start, count(*) AS n_tx,
        count(DISTINCT {sql.valid_terminal()}) AS n_terminals,
        coalesce(sum({sql.valid_amount()}), 0) AS total_amount
    FROM (
        SELECT *,
            time_bucket(INTERVAL 30 MINUTE, tx_datetime) - to_minutes(unnest([0, 30]))
                AS window_start
        FROM ({sql.DISTINCT_TRANSACTIONS}) WHERE customer_id IS NOT NULL AND tx_datetime IS NOT NULL
    )
    GROUP BY ALL HAVING n_tx > 1"""

ARCHIVED_PREDICTIONS = f"""
    SELECT DISTINCT prediction_id, transaction_id, model_id, scored_at, score,
        scored_at::DATE AS log_date,
        CASE WHEN NOT {sql.IS_VALID_SCORE} THEN 'failed'
            WHEN threshold IS NULL THEN 'unknown_model'
            WHEN score >= threshold THEN 'decline' ELSE 'approve' END AS decision
    FROM prediction_log LEFT JOIN model_versions USING (model_id)"""

MATCHED_REPORTS = f"""
    SELECT feedback_id, transaction_id, reported_at, label, customer_id, tx_amount, tx_fraud
    FROM ({sql.LABELED_REPORTS}) JOIN ({sql.DISTINCT_TRANSACTIONS}) USING (transaction_id)
    WHERE reported_at BETWEEN received_at AND received_at + INTERVAL 720 HOUR"""

REPORTED_LOSSES = sql.with_ctes(
    f"""
    SELECT {sql.month_label()} AS tx_month, count(*) FILTER (verdict = 1) AS n_frauds,
        count(*) FILTER (verdict = 0 AND was_claimed) AS n_withdrawn,
        coalesce(sum({sql.valid_amount()}) FILTER (verdict = 1), 0) AS loss,
        loss > 500000 AS over_limit
    FROM verdicts JOIN ({sql.DISTINCT_TRANSACTIONS}) USING (transaction_id) GROUP BY tx_month""",
    verdicts=f"""
        SELECT transaction_id, last(label ORDER BY reported_at, feedback_id) AS verdict,
            max(label) = 1 AS was_claimed
        FROM ({sql.LABELED_REPORTS}) GROUP BY transaction_id""",
)
