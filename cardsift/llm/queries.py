"""Queries that run each operator on its full table in a data directory, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    floor,
    greatest,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from cardsift.llm.decontamination import find_contamination
from cardsift.llm.extraction import extract_main_text
from cardsift.llm.jaccard import JaccardJoin
from cardsift.llm.language import fit_language_model
from cardsift.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from cardsift.llm.licenses import scan_licenses
from cardsift.llm.mixing import Mixture, MixtureConfig
from cardsift.llm.quality import fit_quality_model
from cardsift.llm.sharding import assign_shards
from cardsift.llm.tables import prepare_for_text_processing, read_corpus_table
from cardsift.llm.token_counts import Tokenizer, count_tokens
from cardsift.llm.vector_search import VectorApproximationFile
from cardsift.sources.scratch import materialize, create_scratch_folder

QUALITY_THRESHOLD = 0.3
N_NEIGHBOURS = 5
QUERY_STRIDE = 50
VECTOR_SCALE = 256
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
MIXTURE_CONFIG = MixtureConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_for_text_processing(read_corpus_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout, whose labels must not be used to train."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its thresholded prediction."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    score = fit_quality_model(docs, labels).score("text")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by fixed-point inner product for every 50th embedding."""
    # This bound only prevents cast overflow; the search excludes vectors at far smaller magnitudes.
    fixed_point = transform(
        col("embedding").cast("array<double>"),
        lambda x: when(F.abs(x) < 2.0**50, floor(x * VECTOR_SCALE)),
    )
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", fixed_point.alias("embedding")
    )
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return (
        VectorApproximationFile(vectors)
        .search(queries, N_NEIGHBOURS, skip_own=True)
        .drop("n_read")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(
        prepare_for_text_processing(read_corpus_table(spark, data_dir, "pages"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count and a digest of matching benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language, its share and the number of language switches."""
    docs = _read_documents(spark, data_dir)
    prediction = fit_language_model(docs.filter(~is_held_out())).identify("text")
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        greatest(size("found.spans") - 1, lit(0)).alias("n_switches"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_path: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``. Without ``cache_path`` the cache starts empty.
    """
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(model_dir, TOKENIZER_FILE))
    docs = _read_documents(spark, data_dir)
    counts = count_tokens(docs, tokenizer, cache_path or create_scratch_folder(spark))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stored size, checksum, shard and slot, balancing shard row counts."""
    content = coalesce("text", lit("")).cast("binary")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(materialize(records), N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate cluster and number of links."""
    return JaccardJoin(_read_documents(spark, data_dir)).classes()


def mixture_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words of each document the training mix uses, with its source's target."""
    return Mixture(
        _read_documents(spark, data_dir).select("doc_id", "text", "source"),
        MIXTURE_CONFIG,
    ).usage()


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions where it names a common licence."""
    scanned = scan_licenses(
        _read_documents(spark, data_dir), LICENSE_NAMES + LICENSE_NOTICES
    )
    name_matches = F.filter(
        "matches", lambda match: match.template < len(LICENSE_NAMES)
    )
    return scanned.withColumn("names", name_matches).select(
        "doc_id",
        "n_words",
        size("names").cast("long").alias("n_base"),
        array_min("names.start").cast("long").alias("first_word"),
        array_max("names.start").cast("long").alias("last_word"),
        array_join(sort_array(array_distinct("names.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )
