"""Statistics updated incrementally from each new batch, without rescanning earlier transactions."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    posexplode_outer,
    try_divide,
    when,
)

from cardsift.functions.filenames import file_month
from cardsift.functions.quantiles import QUANTILE_POINTS, quantile_points
from cardsift.functions.validity import amount_or_null
from cardsift.operators.prepare import cast_fields
from cardsift.operators.statistics import (
    SUMMARIZED_FIELDS,
    most_frequent_terminal,
    final_aggregates,
    partial_aggregates,
)
from cardsift.sources.filesystem import Folder
from cardsift.sources.keyed_table import KeyedTable
from cardsift.sources.manifests import make_load_name, read_manifests, write_manifest
from cardsift.sources.raw_files import collect_file_names
from cardsift.sources.scratch import materialize, create_scratch_folder, scratch_scope
from cardsift.sources.store import RAW_ORIGIN, PartitionedStore

_UNDATED = "undated"


class CustomerAggregates:
    """Additive row counts and amount sums per customer and terminal."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._manifests = Folder(spark, f"{path}/_manifests")
        self._table = KeyedTable(
            spark,
            path,
            "customer_id bigint, terminal_id bigint, n_rows bigint, n_amounts bigint, "
            "amount_sum double",
            keys=["customer_id", "terminal_id"],
            summed=["n_rows", "n_amounts", "amount_sum"],
        )

    def merge(self, df: DataFrame, batch_name: str) -> None:
        """Merge typed rows into the aggregates. Idempotent per batch name."""
        keyed_df = df.filter(col("customer_id").isNotNull())
        self._table.upsert(
            keyed_df.groupBy(*self._table.keys).agg(*partial_aggregates()), batch_name
        )

    @scratch_scope()
    def merge_by_file_month(self, raw: DataFrame) -> None:
        """Merge raw rows as one batch per file month, plus one for files without a month.

        Previously merged files are skipped.
        """
        spark = raw.sparkSession
        month_col = coalesce(file_month(), lit(_UNDATED))
        new_files = materialize(
            self._unmerged_files(raw).withColumn("month", month_col)
        )
        typed_df = (
            cast_fields(raw)
            .join(new_files, "source_file")
            .select(*SUMMARIZED_FIELDS, "month")
        )
        staging_path = f"{create_scratch_folder(spark)}/by_month"
        typed_df.write.partitionBy("month").parquet(staging_path)
        staged_df = spark.read.schema(typed_df.schema).parquet(staging_path)

        files_by_month = defaultdict(list)
        for row in new_files.collect():
            files_by_month[row.month].append(row.source_file)
        for month, file_names in sorted(files_by_month.items()):
            batch_name = f"{month}-{make_load_name(file_names)}"
            write_manifest(self._manifests, batch_name, file_names)
            self.merge(staged_df.filter(col("month") == month), batch_name)

    def read(self) -> DataFrame:
        """Return each customer's ``n_rows``, ``average_amount`` and most frequent ``terminal_id``."""
        top_terminal = most_frequent_terminal(col("best_standing")).alias("terminal_id")
        customers = self._table.read().groupBy("customer_id").agg(*final_aggregates())
        return customers.select("customer_id", "n_rows", "average_amount", top_terminal)

    def _unmerged_files(self, raw: DataFrame) -> DataFrame:
        """Return unmerged source files, ignoring write-ahead manifests of uncommitted batches."""
        committed_manifests = list(
            filter(self._table.has_batch, self._manifests.glob("*"))
        )
        merged_files = read_manifests(
            raw.sparkSession, self._manifests, committed_manifests
        )
        return raw.select("source_file").distinct().exceptAll(merged_files)


class AmountSummaries:
    """Compact summaries of the valid amounts per file month: count, sum and quantile points.

    Late-arriving files append an additional summary to their month.
    """

    _SCHEMA = (
        "n_amounts bigint, amount_sum double, points array<float>, file_month string"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = PartitionedStore(spark, path, "file_month")

    @scratch_scope()
    def save(self, raw: DataFrame, origin: str = RAW_ORIGIN) -> None:
        """Append summaries of the files in ``raw``, skipping files that are already summarized.

        Files from different origins, such as two folders, are distinct even if their names match.
        """
        self._store.finish_loads()
        input_files = raw.select(col("source_file").alias("object_key")).distinct()
        untracked_files = self._store.unseen_files(input_files, origin).withColumn(
            "file_month", file_month()
        )
        new_files = materialize(untracked_files).dropna(subset=["file_month"])
        if file_names := collect_file_names(new_files):
            typed_df = cast_fields(raw).join(new_files, "source_file")
            summaries = (
                typed_df.withColumn("tx_amount", amount_or_null())
                .groupBy("file_month")
                .agg(
                    F.count("tx_amount").alias("n_amounts"),
                    F.sum("tx_amount").alias("amount_sum"),
                    quantile_points("tx_amount").alias("points"),
                )
            )
            self._store.append_files(summaries, file_names, origin)

    def running_statistics(self) -> DataFrame:
        """Return the cumulative count, mean and median of the amounts as of each month.

        The count and mean are exact; the median has a rank error of at most 0.11%. Only the
        summaries are read, and each quantile point represents an equal share of its summary.
        """
        summaries = self._store.read(self._SCHEMA)
        months = lit(self._store.partitions()).cast("array<string>")
        as_of_months = F.filter(months, lambda month: month >= col("file_month"))
        points = summaries.withColumn("as_of", explode(as_of_months)).select(
            "as_of",
            "n_amounts",
            "amount_sum",
            posexplode_outer("points").alias("rank", "point"),
        )
        month_window = Window.partitionBy("as_of")
        weight = F.sum("n_amounts")
        is_upper_half = 2 * weight.over(month_window.orderBy("point")) >= weight.over(
            month_window
        )
        count = (weight / QUANTILE_POINTS).cast("long")
        total = F.sum(when(col("rank") == 0, col("amount_sum")))
        return (
            points.withColumn("upper_point", when(is_upper_half, col("point")))
            .groupBy(col("as_of").alias("file_month"))
            .agg(
                count.alias("n_amounts"),
                try_divide(total, count).alias("average_amount"),
                F.min("upper_point").cast("double").alias("median_amount"),
            )
        )
