"""Check each exact-result query against its reference SQL on sample, edge-case and empty data."""

import pytest

from cardsift.plans import (
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    files,
    files_sql,
    models,
    models_sql,
    monitoring,
    monitoring_sql,
    privacy,
    privacy_sql,
    quality,
    quality_sql,
    statistics,
    statistics_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_query_matches_sql

SQL_BY_QUERY = {
    files.new_file_discovery: files_sql.NEW_FILES,
    files.store_month_coverage: files_sql.MONTH_COVERAGE,
    files.csv_header_check: files_sql.HEADER_STATUS,
    cleaning.cast_columns: cleaning_sql.TYPED_HISTORY,
    cleaning.train_filter: cleaning_sql.TRAINING_ROWS,
    cleaning.repair_datetime: cleaning_sql.REPAIRED_TIMES,
    cleaning.repair_datetime_full: cleaning_sql.FULLY_CARRIED_TIMES,
    cleaning.clean_train_unlabeled: cleaning_sql.UNLABELED_STORE,
    cleaning.clean_train_strict: cleaning_sql.STRICT_STORE,
    cleaning.late_file_backfill: cleaning_sql.REBUILT_MONTHS,
    cleaning.impute_history_first: cleaning_sql.IMPUTED_HISTORY_FIRST,
    cleaning.dedup_by_transaction_id: cleaning_sql.LATEST_VERSIONS,
    statistics.customer_stats: statistics_sql.CUSTOMER_STATISTICS,
    statistics.global_stats: statistics_sql.GLOBAL_STATISTICS,
    statistics.customer_stats_merge: statistics_sql.MERGED_CUSTOMER_STATISTICS,
    statistics.customer_stats_drift: statistics_sql.STATISTICS_DRIFT,
    quality.rejected_rows_quarantine: quality_sql.REJECTED_ROWS,
    quality.cleaning_funnel: quality_sql.CLEANING_FUNNEL,
    quality.column_quality_profile: quality_sql.COLUMN_PROFILE,
    quality.datetime_repair_profile: quality_sql.DATETIME_PROFILE,
    quality.transaction_id_conflicts: quality_sql.ID_CONFLICTS,
    quality.time_counter_mismatches: quality_sql.COUNTER_MISMATCHES,
    quality.file_month_spillover: quality_sql.MONTH_SPILLOVER,
    quality.imputation_audit: quality_sql.IMPUTATION_AUDIT,
    quality.imputation_backtest: quality_sql.IMPUTATION_BACKTEST,
    privacy.pseudonymize_transactions: privacy_sql.PSEUDONYMIZED,
    features.customer_window_features: features_sql.CUSTOMER_ACTIVITY,
    features.customer_sequence_features: features_sql.CUSTOMER_SEQUENCE,
    features.terminal_risk_features: features_sql.TERMINAL_RISK,
    features.feature_store_snapshots: features_sql.CUSTOMER_SNAPSHOTS,
    features.training_set_point_in_time: features_sql.POINT_IN_TIME_EXAMPLES,
    features.label_feedback_upsert: features_sql.CORRECTED_LABELS,
    monitoring.label_balance_monthly: monitoring_sql.LABEL_BALANCE,
    monitoring.fraud_loss_monthly: monitoring_sql.FRAUD_LOSSES,
    monitoring.business_targets_monthly: monitoring_sql.TARGET_REPORT,
    monitoring.model_comparison: monitoring_sql.MODEL_PAIR_COMPARISON,
    monitoring.recall_by_scenario: monitoring_sql.SCENARIO_RECALL,
    monitoring.roc_auc: monitoring_sql.ROC_AUC,
    monitoring.pr_auc: monitoring_sql.PR_AUC,
    monitoring.pr_auc_monthly_rebalanced: monitoring_sql.REBALANCED_PR_AUC,
    monitoring.threshold_curve: monitoring_sql.THRESHOLD_GRID,
    monitoring.threshold_for_targets: monitoring_sql.OPERATING_POINTS,
    monitoring.threshold_for_loss_limit: monitoring_sql.LOSS_LIMIT_POINTS,
    monitoring.focal_loss: monitoring_sql.FOCAL_LOSSES,
    monitoring.peak_load_daily: monitoring_sql.DAILY_PEAKS,
    models.score_arrivals: models_sql.SCORED_ARRIVALS,
    models.unscored_recovery_job: models_sql.RECOVERED_SCORES,
    streams.stream_decode_messages: streams_sql.DECODED_MESSAGES,
    streams.stream_clean: streams_sql.CLEANED_REQUESTS,
    streams.stream_score_requests: streams_sql.RESPONSES,
    streams.stream_customer_stats: streams_sql.CUSTOMER_PROFILES,
    streams.stream_customer_velocity: streams_sql.CUSTOMER_VELOCITY,
    streams.stream_load_monitor: streams_sql.HOURLY_LOAD,
    streams.stream_prediction_archive: streams_sql.ARCHIVED_PREDICTIONS,
    streams.stream_feedback_join: streams_sql.MATCHED_REPORTS,
    streams.stream_reported_loss: streams_sql.REPORTED_LOSSES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, query, sample_dir, odd_dir, empty_dir):
    assert_query_matches_sql(
        spark, query, SQL_BY_QUERY[query], sample_dir, odd_dir, empty_dir
    )
