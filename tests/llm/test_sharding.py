"""Tests that shards are balanced, contiguous, deterministic and stratified by source."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from cardsift.llm import joins
from cardsift.llm.sharding import assign_shards, write_shards
from tests.compare import assert_rows_equal, records, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, with_conflicting_columns

SOURCES = ["hot"] * 700 + ["b"] * 203 + [None] * 95 + [""] * 9
ROWS = [(doc_id, "text", None, source) for doc_id, source in enumerate(SOURCES)]


def assert_shards_balanced_and_contiguous(rows: list[dict], n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_are_stratified_by_source(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = records(assign_shards(table(spark, "documents", ROWS), 10))
    assert sorted(row["doc_id"] for row in rows) == list(range(len(ROWS)))
    assert_shards_balanced_and_contiguous(rows, 10)
    counts = Counter((row["shard"], row["source"]) for row in rows)
    for source, size in Counter(SOURCES).items():
        assert all(abs(counts[shard, source] - size / 10) <= 2 for shard in range(10))


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = table(spark, "documents", ROWS)
    baseline = collect_tuples(assign_shards(docs, 4))
    assert_rows_equal(assign_shards(docs.repartition(7), 4), baseline)
    assert len(set(baseline) & set(collect_tuples(assign_shards(docs, 4, seed=1)))) < 20


def test_single_row_sources_are_distributed_across_shards(spark):
    rows = [
        (doc_id, "", None, f"s{doc_id}" if doc_id % 2 else "hot")
        for doc_id in range(800)
    ]
    sharded_df = assign_shards(table(spark, "documents", rows), 4)
    hot_counts = dict(
        collect_tuples(sharded_df.filter("source = 'hot'").groupBy("shard").count())
    )
    assert all(80 < hot_counts[shard] < 120 for shard in range(4))


def test_edge_case_and_duplicate_rows_get_unique_slots_and_keep_their_values(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "HEAVY_ROWS", 2)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(1, "twice")] * 2,
        *[(None, None)] * 3,
        (2, "long " * 10**6),
    ]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    sharded_df = assign_shards(docs.withColumn("SHARD", lit("stale")), 40)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert_rows_equal(sharded_df.drop("shard", "slot"), collect_tuples(docs))
    assert_shards_balanced_and_contiguous(records(sharded_df), 40)


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()


def test_written_shards_are_in_slot_order(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_shards(
        assign_shards(table(spark, "documents", ROWS), 2), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(ROWS) // 2))
