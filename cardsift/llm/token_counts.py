"""Token counting with a persistent cache, so each distinct text is encoded once per tokenizer.

The cache is an append-only Parquet table of ``content_digest`` and ``n_tokens``, partitioned by
``tokenizer_digest``. Duplicate entries from two runs appending the same text are harmless.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    unhex,
)

from cardsift.llm.joins import filter_by_id, prepare_lookup
from cardsift.sources.filesystem import Folder, escape_glob
from cardsift.sources.scratch import materialize

_CACHE_SCHEMA = "content_digest binary, n_tokens long"
# Tokenizer library for each vocabulary file extension.
_LIBRARIES = {".model": "sentencepiece", ".json": "tokenizers"}


@dataclass(frozen=True)
class Tokenizer:
    """A serialized vocabulary, which is shipped to executors, and the library that loads it."""

    library: str
    definition: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Read a sentencepiece ``.model`` or a tokenizers ``.json`` file."""
        path = Path(path)
        if path.suffix not in _LIBRARIES:
            raise ValueError(
                f"a tokenizer file ends in {' or '.join(_LIBRARIES)}: {path}"
            )
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """Cache key that changes with the vocabulary and with the library version."""
        version_header = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(version_header.encode() + self.definition).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Return a token-counting function that adds no special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            import sentencepiece

            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.definition
            )
            return lambda text: len(processor.encode(text))

        import tokenizers

        encoder = tokenizers.Tokenizer.from_buffer(self.definition)
        encoder.no_truncation()
        encoder.no_padding()
        return lambda text: len(encoder.encode(text, add_special_tokens=False))


def _encoded_length(tokenizer: Tokenizer, text_col: str) -> Column:
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_fn = tokenizer.counter()
        for texts in batches:
            yield pa.array([count_fn(text.as_py()) for text in texts], pa.int64())

    return arrow_udf(encode, "long")(text_col)


def normalised(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. Valid text is unchanged."""
    return make_valid_utf8(coalesce(text, lit("")))


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_path: str,
    normalise: Callable[[Column], Column] = normalised,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's text after ``normalise``.

    Texts missing from the cache at ``cache_path`` are encoded once each and appended to it. Null
    text is treated as empty. Every input row produces one output row, even if its id is null or
    duplicated. Only the ``doc_id`` and ``text`` columns are read.
    """
    spark = docs.sparkSession
    contents = docs.select(
        "doc_id", normalise(col("text")).alias("content")
    ).withColumn("content_digest", unhex(sha2("content", 256)))
    n_bytes = octet_length("content").cast("long").alias("n_bytes")
    digests = materialize(contents.select("doc_id", "content_digest", n_bytes))

    cache = Folder(spark, f"{cache_path}/tokenizer_digest={tokenizer.digest}")
    cache.create()

    def read_cache() -> DataFrame:
        return spark.read.schema(_CACHE_SCHEMA).parquet(escape_glob(cache.path))

    distinct_digests = materialize(
        digests.groupBy("content_digest").agg(F.min("doc_id").alias("doc_id"))
    )
    misses = materialize(
        distinct_digests.join(read_cache(), "content_digest", "left_anti")
    )
    if not misses.isEmpty():
        n_tokens = _encoded_length(tokenizer, "content").alias("n_tokens")
        new_counts = _fetch_uncached_texts(misses, contents, digests).select(
            "content_digest", n_tokens
        )
        new_counts.write.mode("append").parquet(cache.path)

    cached_counts = read_cache().join(distinct_digests, "content_digest", "left_semi")
    counts = cached_counts.groupBy("content_digest").agg(
        F.max("n_tokens").alias("n_tokens")
    )
    # Materialize so that AQE can split the skewed join partition of a heavily duplicated text.
    joined = digests.join(materialize(counts), "content_digest")
    return joined.select("doc_id", "n_bytes", "n_tokens")


def _fetch_uncached_texts(
    misses: DataFrame, contents: DataFrame, digests: DataFrame
) -> DataFrame:
    """Return one row of ``contents`` for each cache miss.

    A cold cache misses nearly all rows and a warm one almost none. The join uses the smaller of the
    ids to keep and the ids to drop, so it can usually be broadcast and the texts are not shuffled.
    """
    id_flags = digests.select("doc_id", lit(False).alias("is_miss")).union(
        misses.select("doc_id", lit(True))
    )
    id_flags = materialize(
        id_flags.groupBy("doc_id").agg(
            bool_or("is_miss").alias("is_wanted"),
            (count_if(~col("is_miss")) > 1).alias("is_repeated"),
        )
    )
    is_unique_miss = col("is_wanted") & ~col("is_repeated")
    if id_flags.agg(avg(is_unique_miss.cast("int"))).first()[0] <= 0.5:
        texts = filter_by_id(
            contents, prepare_lookup(id_flags.filter(is_unique_miss)), "left_semi"
        )
    else:
        texts = filter_by_id(
            contents, prepare_lookup(id_flags.filter(~is_unique_miss)), "left_anti"
        )

    duplicate_ids = id_flags.filter("is_wanted AND is_repeated")
    if duplicate_ids.isEmpty():
        return texts
    digest_matches = contents.join(
        prepare_lookup(filter_by_id(misses, duplicate_ids, "left_semi")),
        "content_digest",
        "left_semi",
    )
    return texts.unionByName(digest_matches.dropDuplicates(["content_digest"]))
