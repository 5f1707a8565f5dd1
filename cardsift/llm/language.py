"""Word-level language identification with a conditional random field (CRF).

Each document has a single language label, so the transitions are learned from synthetic
code-switched text, built by concatenating word spans from different documents. The predicted
language is the one with the largest expected fraction of a text's words; that fraction is the score.

Text is split on ASCII whitespace and symbols, lowercased and stripped of non-letters. Null texts
and texts without letters get ``und`` with score 0, as do all texts if there was no training data.
Ties go to the language that sorts first. Each prediction depends only on the full input text.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from cardsift.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    to_list_array,
    to_struct_array,
)
from cardsift.llm.crf import Lexicon, LinearChainCRF
from cardsift.llm.words import (
    ALPHANUMERIC_BYTE_CLASSES,
    CHUNK_BYTES,
    TokenizedTexts,
    split_words,
    make_text_udf,
)

log = logging.getLogger(__name__)

UNDETERMINED = "und"
# Training sample limits: documents per language, and total bytes of text.
MAX_EXAMPLES = 1_000
MAX_SAMPLE_BYTES = 4 << 20
# A document is rejected if no language accounts for at least this fraction of its words.
MIN_LANGUAGE_SHARE = 0.5

_LEXICON_WORDS = 500
_TRAINING_BATCHES = 80
_BATCH_SEQUENCES = 96
_RUNS_PER_SEQUENCE = 3
_MAX_RUN_WORDS = 24
_LETTER_PATTERN = r"\p{L}"
_SPANS_SCHEMA = "array<struct<first_byte: long, n_words: long, lang: string>>"


def _split_letter_words(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts, ALPHANUMERIC_BYTE_CLASSES)
    vocabulary = pc.utf8_lower(words.vocabulary.cast(pa.large_string()))
    has_non_letters = pc.invert(pc.utf8_is_alpha(vocabulary))
    letters_only = pc.replace_substring_regex(
        vocabulary.filter(has_non_letters), r"\PL+", ""
    )
    vocabulary = pc.replace_with_mask(vocabulary, has_non_letters, letters_only)
    is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[words.ids]
    return TokenizedTexts(
        vocabulary,
        words.ids[is_nonempty],
        lengths_to_offsets(is_nonempty)[words.bounds],
        words.starts[is_nonempty],
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier: a CRF (``field``) whose labels index the sorted ``languages``."""

    languages: tuple[str, ...]
    field: LinearChainCRF

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang``, its ``score`` from 0 to 1, and ``spans``.

        A span is a sequence of consecutive words with the same most likely language. Each has
        ``first_byte`` (its offset in the UTF-8 text), ``n_words`` and ``lang``.
        """
        # Memory usage is proportional to the number of words times the number of languages.
        chunk_bytes = 4 * CHUNK_BYTES // max(len(self.languages), 4)
        schema = f"lang string, score double, spans {_SPANS_SCHEMA}"
        return make_text_udf(self._identify, schema, chunk_bytes)(make_valid_utf8(text))

    def _identify(self, texts: pa.Array) -> pa.Array:
        words = _split_letter_words(
            texts if self.languages else pa.nulls(len(texts), pa.string())
        )
        posteriors = self.field.posteriors(words.vocabulary, words.ids, words.lengths)
        text_ids = segment_ids(words.lengths)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        lang_scores = np.stack(
            [np.bincount(text_ids, probs, len(texts)) for probs in posteriors.T]
        )
        lang_scores = (lang_scores / np.maximum(words.lengths, 1)).round(6)

        labels = posteriors.argmax(axis=1)
        span_starts = np.flatnonzero(run_start_mask(labels) | run_start_mask(text_ids))
        spans = to_struct_array(
            first_byte=words.starts[span_starts],
            n_words=np.diff(span_starts, append=len(labels)),
            lang=lang_names.take(labels[span_starts]),
        )
        return to_struct_array(
            lang=lang_names.take(
                np.where(words.lengths, lang_scores.argmax(axis=0), len(self.languages))
            ),
            score=lang_scores.max(axis=0),
            spans=to_list_array(
                np.bincount(text_ids[span_starts], minlength=len(texts)), spans
            ),
        )


def fit_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and non-null ``lang`` of a bounded, seeded sample of ``docs``.

    Each language contributes up to ``max_examples`` distinct, untruncated texts, within an equal
    share of ``max_sample_bytes``. Training then samples languages uniformly. A language is skipped
    with a warning if it has no text that both contains letters and fits within its byte budget.
    """
    n_languages = docs.select("lang").dropna().distinct().count()
    bytes_per_lang = max_sample_bytes // max(n_languages, 1)
    sample = _sample_training_texts(docs, max_examples, bytes_per_lang, seed)
    words = _split_letter_words(sample["text"].combine_chunks())
    text_ids = segment_ids(words.lengths)
    lang_names, text_labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    trained_lang_ids, labels = np.unique(text_labels[text_ids], return_inverse=True)
    if len(trained_lang_ids) < n_languages:
        log.warning(
            "%d of %d languages are not learned: they have no text with letters within %d bytes",
            n_languages - len(trained_lang_ids),
            n_languages,
            bytes_per_lang,
        )
    crf = LinearChainCRF(_build_lexicon(words, labels))
    if len(trained_lang_ids):
        crf.fit(
            words.vocabulary,
            _generate_code_switched_batches(words, labels, np.random.default_rng(seed)),
        )
    return LanguageModel(tuple(lang_names[trained_lang_ids]), crf)


def _sample_training_texts(
    docs: DataFrame, max_examples: int, bytes_per_lang: int, seed: int
) -> pa.Table:
    """Collect a sample of ``lang`` and ``text``, selected by hash to avoid shuffling other texts."""
    labelled_df = docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    ).select(
        col("lang").cast("string"),
        make_valid_utf8("text").alias("text"),
        xxhash64(lit(seed), "text").alias("draw"),
        octet_length("text").alias("n_bytes"),
    )
    # Keep one text per hash bucket, so large languages are pre-aggregated before the shuffle.
    sampled_keys = (
        labelled_df.filter(col("n_bytes") <= bytes_per_lang)
        .groupBy("lang", pmod("draw", lit(max_examples)).alias("place"))
        .agg(F.min("draw").alias("draw"), min_by("n_bytes", "draw").alias("n_bytes"))
        .withColumn(
            "so_far", F.sum("n_bytes").over(Window.partitionBy("lang").orderBy("place"))
        )
        .filter(col("so_far") <= bytes_per_lang)
    )
    join_keys = ["lang", "draw", "n_bytes"]
    sample_df = labelled_df.join(
        broadcast(sampled_keys), join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    return sample_df.toArrow().sort_by([(name, "ascending") for name in join_keys])


def _build_lexicon(words: TokenizedTexts, labels: np.ndarray) -> Lexicon:
    """Build a lexicon of each language's top words by document frequency (at least two texts)."""
    encoded_vocab = words.vocabulary.dictionary_encode()
    word_ids = encoded_vocab.indices.to_numpy()[words.ids]
    vocab_size = len(encoded_vocab.dictionary)
    first_occurrences = np.unique(
        segment_ids(words.lengths) * vocab_size + word_ids, return_index=True
    )[1]
    doc_freqs = np.zeros((vocab_size, labels.max(initial=0) + 1), np.int32)
    np.add.at(doc_freqs, (word_ids[first_occurrences], labels[first_occurrences]), 1)
    in_lexicon = np.zeros(doc_freqs.shape, bool)
    for label, counts in enumerate(doc_freqs.T):
        top_word_ids = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
        in_lexicon[top_word_ids, label] = counts[top_word_ids] > 1
    return Lexicon(
        encoded_vocab.dictionary.filter(in_lexicon.any(axis=1)),
        in_lexicon[in_lexicon.any(axis=1)],
    )


def _generate_code_switched_batches(
    words: TokenizedTexts, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of code-switched sequences. ``words`` must be sorted by their ``labels``."""
    lang_offsets = lengths_to_offsets(np.bincount(labels))
    n_languages = len(lang_offsets) - 1
    for _ in range(_TRAINING_BATCHES * max(n_languages // 4, 1)):
        lang_ids = rng.integers(n_languages, size=_BATCH_SEQUENCES * _RUNS_PER_SEQUENCE)
        starts = rng.integers(lang_offsets[lang_ids], lang_offsets[lang_ids + 1])
        lengths = rng.integers(1, _MAX_RUN_WORDS, len(starts), endpoint=True)
        lengths = np.minimum(lengths, lang_offsets[lang_ids + 1] - starts)
        positions = concat_ranges(starts, lengths)
        yield words.ids[positions], labels[positions], lengths.reshape(
            _BATCH_SEQUENCES, -1
        ).sum(axis=1)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_share: float = MIN_LANGUAGE_SHARE,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` with a score of at least ``min_share``.

    Rows are returned unchanged, and ``languages`` defaults to all of the model's languages. An
    untrained model cannot classify anything, so it only drops texts without letters.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    allowed_languages = list(model.languages if languages is None else languages)
    return (
        docs.select(struct("*").alias("row"), model.identify("text").alias("found"))
        .filter(
            col("found.lang").isin(allowed_languages)
            & (col("found.score") >= min_share)
        )
        .select("row.*")
    )
