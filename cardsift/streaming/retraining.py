"""Model retraining triggered by the stream of customer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from cardsift.functions import utc
from cardsift.models.releases import ReleaseLoop
from cardsift.sources.tables import read_table
from cardsift.streaming.endpoints import TableSink
from cardsift.streaming.runtime import StreamRun


def start_retraining(
    reports: DataFrame,
    data_dir: str,
    reports_path: str,
    pipeline: ReleaseLoop,
    runner: StreamRun,
) -> StreamingQuery:
    """Save reports to ``reports_path`` and run ``pipeline`` for each completed month.

    A month is complete once the latest report date has passed it. The online feed and the
    prediction log are re-read from ``data_dir`` on each run.
    """
    spark = reports.sparkSession
    reports_sink = TableSink(reports_path)

    def process_batch(new_reports: DataFrame, batch_name: str) -> None:
        reports_sink.write(new_reports, batch_name)
        # A future-dated report must not close a month that is still in progress.
        valid_reports = new_reports.filter(col("reported_at") <= current_timestamp())
        latest_report_date = valid_reports.agg(
            F.max(utc.to_date("reported_at"))
        ).first()[0]
        if latest_report_date is not None:
            feed = read_table(spark, data_dir, "tx_online")
            prediction_log = read_table(spark, data_dir, "prediction_log")
            pipeline.catch_up(
                feed, reports_sink.read(spark), prediction_log, latest_report_date
            )

    return runner.start(reports.drop("remark"), process_batch)
