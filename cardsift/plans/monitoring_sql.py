"""DuckDB SQL for the exact queries in ``monitoring``."""

from cardsift.operators.impute import HISTORY_ONLY
from cardsift.plans import sql_steps as sql

LABEL_BALANCE = sql.with_ctes(
    f"""
    SELECT {sql.month_label()} AS tx_month,
        count(*) FILTER (tx_fraud = 0) AS n_legit,
        count(*) FILTER (tx_fraud = 1) AS n_fraud,
        count(*) FILTER (tx_fraud NOT IN (0, 1)) AS n_other,
        count(*) FILTER (
            tx_fraud = 0 AND tx_fraud_scenario <> 0 OR tx_fraud = 1 AND tx_fraud_scenario = 0
        ) AS n_inconsistent,
        avg(tx_fraud) FILTER (tx_fraud IN (0, 1)) AS fraud_share
    FROM ({sql.repair_timestamps("train")}) GROUP BY tx_month""",
    **sql.TRAINING_CTES,
)

FRAUD_LOSSES = sql.with_ctes(
    f"""
    SELECT {sql.month_label()} AS tx_month,
        count(*) FILTER (tx_fraud = 1) AS n_frauds,
        count(DISTINCT customer_id) FILTER (tx_fraud = 1) AS n_victims,
        coalesce(sum(tx_amount) FILTER (tx_fraud = 1), 0) AS loss,
        coalesce(sum(tx_amount) FILTER (tx_fraud = 1 AND is_imputed), 0) AS imputed_loss,
        loss > 500000 AS over_limit
    FROM ({sql.filled("marked", HISTORY_ONLY)}) GROUP BY tx_month""",
    **sql.HISTORY_CTES,
    marked=f"SELECT *, {sql.valid_amount()} IS NULL AS is_imputed FROM ({sql.repair_timestamps('train')})",
)

LABELED_SCORES = f"""
    SELECT * FROM (
        SELECT model_id, transaction_id, last(score ORDER BY scored_at, prediction_id) AS score
        FROM prediction_log WHERE {sql.IS_VALID_SCORE} GROUP BY ALL
    ) JOIN ({sql.DISTINCT_TRANSACTIONS}) USING (transaction_id)
    WHERE tx_fraud IN (0, 1)"""

_FLAGGED_SCORES = f"""
    SELECT *, score >= threshold AS flagged, tx_fraud = 1 AS is_fraud
    FROM ({LABELED_SCORES}) JOIN model_versions USING (model_id)"""
_MISSED_AMOUNT = (
    f"coalesce(sum({sql.valid_amount()}) FILTER (is_fraud AND NOT flagged), 0)"
)
_CONFUSION_COUNTS = """
    count(*) FILTER (is_fraud AND flagged) AS tp,
    count(*) FILTER (NOT is_fraud AND flagged) AS fp,
    count(*) FILTER (is_fraud AND NOT flagged) AS fn,
    count(*) FILTER (NOT is_fraud AND NOT flagged) AS tn"""

TARGET_REPORT = f"""
    SELECT model_id, {sql.month_label()} AS tx_month, {_CONFUSION_COUNTS},
        if(fp + tn = 0, 0, fp / (fp + tn)) AS fpr,
        100 * fn / count(*) AS missed_per_100,
        {_MISSED_AMOUNT} AS missed_amount,
        fpr < 0.05 AS fpr_ok, missed_per_100 <= 2 AS missed_ok, missed_amount <= 500000 AS loss_ok
    FROM ({_FLAGGED_SCORES}) GROUP BY model_id, tx_month"""

MODEL_PAIR_COMPARISON = sql.with_ctes(
    """
    SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS n_shared,
        count(*) FILTER (a.is_fraud AND a.flagged AND NOT b.flagged) AS caught_only_a,
        count(*) FILTER (a.is_fraud AND b.flagged AND NOT a.flagged) AS caught_only_b,
        count(*) FILTER (NOT a.is_fraud AND a.flagged AND NOT b.flagged) AS false_only_a,
        count(*) FILTER (NOT a.is_fraud AND b.flagged AND NOT a.flagged) AS false_only_b
    FROM decided a JOIN decided b ON a.transaction_id = b.transaction_id AND a.model_id < b.model_id
    GROUP BY ALL""",
    decided=_FLAGGED_SCORES,
)

SCENARIO_RECALL = f"""
    SELECT model_id, coalesce(tx_fraud_scenario, -1) AS scenario, count(*) AS n_frauds,
        count(*) FILTER (flagged) AS n_caught, n_caught / n_frauds AS recall,
        {_MISSED_AMOUNT} AS missed_amount
    FROM ({_FLAGGED_SCORES}) WHERE is_fraud GROUP BY model_id, scenario"""

ROC_AUC = f"""
    SELECT model_id,
        count(*) FILTER (tx_fraud = 1) AS n_fraud, count(*) FILTER (tx_fraud = 0) AS n_legit,
        (sum(mid_rank) FILTER (tx_fraud = 1) - n_fraud * (n_fraud + 1) / 2)
            / nullif(n_fraud * n_legit, 0) AS roc_auc
    FROM (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
        FROM ({LABELED_SCORES}) WINDOW by_score AS (PARTITION BY model_id ORDER BY score)
    )
    GROUP BY model_id"""

PR_AUC = f"""
    SELECT model_id, avg(tx_fraud) AS fraud_share, avg(share_above) FILTER (tx_fraud = 1) AS pr_auc
    FROM (
        SELECT *, avg(tx_fraud) OVER (PARTITION BY model_id ORDER BY score DESC) AS share_above
        FROM ({LABELED_SCORES})
    )
    GROUP BY model_id"""

_MONTHLY_SCORES = f"SELECT *, {sql.month_label()} AS tx_month FROM ({LABELED_SCORES})"

REBALANCED_PR_AUC = f"""
    SELECT model_id, tx_month, avg(tx_fraud) AS fraud_share,
        avg(share_above) FILTER (tx_fraud = 1) AS pr_auc,
        avg(0.04 * tpr / (0.04 * tpr + 0.96 * fpr)) FILTER (tx_fraud = 1) AS rebalanced_pr_auc
    FROM (
        SELECT *, avg(tx_fraud) OVER above AS share_above,
            sum(tx_fraud) OVER above / nullif(sum(tx_fraud) OVER whole, 0) AS tpr,
            sum(1 - tx_fraud) OVER above / nullif(sum(1 - tx_fraud) OVER whole, 0) AS fpr
        FROM ({_MONTHLY_SCORES})
        WINDOW whole AS (PARTITION BY model_id, tx_month),
            above AS (PARTITION BY model_id, tx_month ORDER BY score DESC)
    )
    GROUP BY model_id, tx_month"""

THRESHOLD_GRID = f"""
    SELECT model_id, threshold_pct::INT AS threshold_pct,
        count(*) FILTER (tx_fraud = 1 AND score >= threshold_pct / 100) AS tp,
        count(*) FILTER (tx_fraud = 0 AND score >= threshold_pct / 100) AS fp,
        tp / nullif(count(*) FILTER (tx_fraud = 1), 0) AS tpr,
        fp / nullif(count(*) FILTER (tx_fraud = 0), 0) AS fpr,
        tp / nullif(tp + fp, 0) AS ppv
    FROM (SELECT *, unnest(range(101)) AS threshold_pct FROM ({LABELED_SCORES}))
    GROUP BY model_id, threshold_pct"""

OPERATING_POINTS = sql.with_ctes(
    f"""
    SELECT model_id, threshold, {_CONFUSION_COUNTS}, fn * 100 <= count(*) * 2 AS missed_ok
    FROM decided GROUP BY model_id, threshold""",
    judged=f"""
        SELECT *, 100 * sum(1 - tx_fraud) OVER (PARTITION BY model_id ORDER BY score DESC)
            <= 5 * sum(1 - tx_fraud) OVER (PARTITION BY model_id) AS qualifies
        FROM ({LABELED_SCORES})""",
    decided="""
        SELECT model_id, tx_fraud = 1 AS is_fraud,
            min(if(qualifies, score, NULL)) OVER (PARTITION BY model_id) AS threshold,
            coalesce(score >= threshold, false) AS flagged
        FROM judged""",
)

LOSS_LIMIT_POINTS = sql.with_ctes(
    f"""
    SELECT model_id, tx_month, threshold, {_MISSED_AMOUNT} AS missed_amount,
        count(*) FILTER (NOT is_fraud AND flagged) AS fp,
        coalesce(avg(flagged::INT) FILTER (NOT is_fraud), 0) AS fpr, fpr < 0.05 AS fpr_ok
    FROM decided GROUP BY model_id, tx_month, threshold""",
    judged=f"""
        SELECT *, coalesce(sum({sql.valid_amount()}) FILTER (tx_fraud = 1) OVER below, 0) AS lost
        FROM ({_MONTHLY_SCORES})
        WINDOW below AS (
            PARTITION BY model_id, tx_month ORDER BY score RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
        )""",
    decided="""
        SELECT *, tx_fraud = 1 AS is_fraud,
            max(score) FILTER (lost <= 500000) OVER (PARTITION BY model_id, tx_month) AS threshold,
            score >= threshold AS flagged
        FROM judged""",
)

FOCAL_LOSSES = f"""
    SELECT model_id, count(*) AS n_rows, 1 - avg(tx_fraud) AS fraud_weight,
        avg(weight * (1 - p) ** 2 * -ln(p)) AS focal_loss
    FROM (
        SELECT *, greatest(if(tx_fraud = 1, score, 1 - score), 1e-12) AS p,
            1 - count(*) OVER (PARTITION BY model_id, tx_fraud)
                / count(*) OVER (PARTITION BY model_id) AS weight
        FROM ({LABELED_SCORES})
    )
    GROUP BY model_id"""

DAILY_PEAKS = sql.with_ctes(
    """
    SELECT load_date, sum(n)::BIGINT AS n_tx, max(n) AS peak_tx,
        first(moment ORDER BY n DESC, moment) AS peak_second, holiday_eve, capacity,
        count(*) FILTER (n > capacity) AS n_seconds_over
    FROM (SELECT *, if(holiday_eve, 600, 75) AS capacity FROM dated) GROUP BY ALL""",
    counted=f"""
        SELECT date_trunc('second', received_at) AS moment, count(*) AS n
        FROM ({sql.DISTINCT_TRANSACTIONS}) GROUP BY moment""",
    dated="""
        SELECT *, moment::DATE AS load_date,
            moment::DATE + 1 IN (SELECT holiday_date FROM holiday_dates) AS holiday_eve
        FROM counted""",
)
