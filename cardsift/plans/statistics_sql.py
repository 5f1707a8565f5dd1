"""DuckDB SQL for the exact queries in ``statistics``."""

from cardsift.plans import sql_steps as sql

CUSTOMER_STATISTICS = sql.with_ctes("FROM history_customer", **sql.HISTORY_CTES)

GLOBAL_STATISTICS = sql.with_ctes("FROM history_global", **sql.HISTORY_CTES)

MERGED_CUSTOMER_STATISTICS = sql.with_ctes(
    """
    SELECT customer_id, n_rows, average_amount, terminal_id
    FROM counted LEFT JOIN summarized USING (customer_id)
    WHERE customer_id IS NOT NULL""",
    **sql.TRAINING_CTES,
    pool=f"FROM train UNION ALL BY NAME {sql.cast_fields('tx_arrivals')}",
    counted="SELECT customer_id, count(*) AS n_rows FROM pool GROUP BY customer_id",
    summarized=sql.customer_statistics("pool"),
)

STATISTICS_DRIFT = sql.with_ctes(
    f"""
    SELECT coalesce(o.customer_id, n.customer_id) AS customer_id,
        CASE WHEN n.customer_id IS NULL THEN 'old_only'
            WHEN o.customer_id IS NULL THEN 'new_only' ELSE 'both' END AS presence,
        o.median_amount AS old_median, n.median_amount AS new_median,
        n.median_amount::DOUBLE / o.median_amount AS median_ratio,
        o.terminal_id AS old_terminal, n.terminal_id AS new_terminal,
        {sql.valid_terminal("o.terminal_id")} <> {sql.valid_terminal("n.terminal_id")}
            AS terminal_changed
    FROM history_customer o FULL JOIN arrived n ON o.customer_id = n.customer_id""",
    **sql.HISTORY_CTES,
    arrived=sql.customer_statistics(f"({sql.cast_fields('tx_arrivals')})"),
)
