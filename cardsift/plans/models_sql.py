"""DuckDB SQL for scoring with the stored linear model."""

from cardsift.operators.impute import HISTORY_ONLY
from cardsift.plans import sql_steps as sql


def score_rows(source: str) -> str:
    """Build SQL that imputes repaired rows and adds ``model_id``, ``score`` and ``flagged``."""
    return sql.with_ctes(
        """
        SELECT own.*, model_id,
            if(model_id IS NULL, NULL, 1 / (1 + exp(-(
                coalesce(weights.intercept, 0)
                + coalesce(weights.log_amount * ln(1 + tx_amount::DOUBLE), 0)
                + coalesce(weights.log_ratio
                    * ln(tx_amount::DOUBLE / coalesce(c.median_amount, g.median_amount)), 0)
                + coalesce(weights.night * (hour(tx_datetime) < 6)::INT, 0)
                + coalesce(weights.away
                    * (c.terminal_id >= 0 AND c.terminal_id <> own.terminal_id)::INT, 0)
            )))) AS score,
            score >= threshold AS flagged
        FROM filled own
        LEFT JOIN history_customer c ON own.customer_id = c.customer_id
        LEFT JOIN history_global g ON true
        LEFT JOIN newest ON true""",
        **sql.HISTORY_CTES,
        filled=sql.filled(source, HISTORY_ONLY),
        newest="FROM model_versions WHERE weights IS NOT NULL ORDER BY model_id DESC LIMIT 1",
    )


SCORED_ARRIVALS = sql.with_ctes(
    f"""
    SELECT transaction_id, tx_datetime, terminal_id, tx_amount, model_id, score, flagged
    FROM ({score_rows("batch")})""",
    batch=sql.repair_timestamps(f"({sql.cast_fields('tx_arrivals')})"),
)

RECOVERED_SCORES = sql.with_ctes(
    f"SELECT transaction_id, n_failed_calls, model_id, score, flagged FROM ({score_rows('unscored')})",
    calls=f"""
        SELECT transaction_id, count(DISTINCT prediction_id) AS n_calls,
            bool_or({sql.IS_VALID_SCORE}) AS is_scored
        FROM prediction_log GROUP BY ALL""",
    unscored=f"""
        SELECT feed.*, coalesce(n_calls, 0) AS n_failed_calls
        FROM ({sql.DISTINCT_TRANSACTIONS}) feed LEFT JOIN calls USING (transaction_id)
        WHERE is_scored IS NOT TRUE""",
)
