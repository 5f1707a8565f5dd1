"""Pipeline that turns raw documents into training shards.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the full output of the previous one. Stage outputs are written as Parquet to
the shared checkpoint directory and read back, so executor loss never recomputes an earlier stage.

Every stage passes extra columns through unchanged and returns an empty table for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cardsift.llm.decontamination import drop_contaminated
from cardsift.llm.jaccard import drop_near_duplicates
from cardsift.llm.language import fit_language_model, filter_by_language
from cardsift.llm.mixing import Mixture
from cardsift.llm.queries import N_SHARDS, MIXTURE_CONFIG
from cardsift.llm.sharding import assign_shards, write_shards
from cardsift.llm.tables import prepare_for_text_processing, read_corpus_table
from cardsift.session import session_builder
from cardsift.sources.scratch import save_table, create_scratch_folder, scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which a single language accounts for at least half of the words.

    The language model is trained on rows that have a ``lang`` label. Null texts and texts with no
    letters are dropped. Duplicate rows are either all kept or all dropped.
    """
    docs = prepare_for_text_processing(docs)
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, from each cluster of exact and near duplicates.

    Null texts and texts with no words are never treated as duplicates and are always kept.
    """
    return drop_near_duplicates(prepare_for_text_processing(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(
        prepare_for_text_processing(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents zero, one or two times to approximate each source's target size.

    A null source is weighted like any other. Null texts and texts with no words are never sampled.
    """
    return Mixture(docs, MIXTURE_CONFIG).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including duplicates, stratified by source."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the sharded rows."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    staging_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            docs = save_table(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    write_shards(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
