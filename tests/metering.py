"""Helpers for measuring scan and shuffle volume using Spark's built-in metrics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_METRIC_BY_OPERATOR = {
    "Scan": "number of output rows",
    "Exchange": "shuffle records written",
}


@contextmanager
def metered(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter, populated on exit, of rows per plan node (e.g. ``Scan parquet``)."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    row_counts = Counter()
    start_id = run_marker_query()
    yield row_counts
    for execution_id in range(start_id, run_marker_query()):
        if status_store.execution(execution_id).isEmpty():
            continue
        entries = as_java(status_store.executionMetrics(execution_id)).entrySet()
        values = {entry.getKey(): entry.getValue() for entry in entries}
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            name = node.name().strip()
            if metric_name := _METRIC_BY_OPERATOR.get(name.split()[0]):
                for metric in as_java(node.metrics()):
                    if metric.name() == metric_name:
                        row_counts[name] += int(
                            values.get(metric.accumulatorId(), "0").replace(",", "")
                        )


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Return the number of shuffle bytes written while computing ``df``."""
    context = df.sparkSession.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    df.write.format("noop").mode("overwrite").save()
    return get_total_shuffle_bytes() - bytes_before
