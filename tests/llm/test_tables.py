"""Tests that preparing a table for text processing preserves its rows and user-set Spark config."""

from random import Random

from pyspark.sql.functions import spark_partition_id

from cardsift.llm.tables import prepare_for_text_processing, read_corpus_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import write_corpus

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_single_file_is_split_into_multiple_partitions(spark, tmp_path, configure):
    configure(ARROW_BATCH_BYTES_KEY, "12345678")
    rows = [(doc_id, Random(doc_id).randbytes(10_000).hex()) for doc_id in range(150)]
    (tmp_path / "a b").mkdir()
    corpus_dir = write_corpus(tmp_path / "a b", documents=rows)
    docs = prepare_for_text_processing(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    assert_rows_equal(docs.select("doc_id", "text"), rows)
    assert docs.select(spark_partition_id()).distinct().count() > 1
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "12345678"
