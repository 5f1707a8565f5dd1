"""License detection with a positional inverted index, using only built-in Spark functions.

The first pass computes the document frequency of each template word. Each template is then indexed
by its highest-IDF words (anchors) and their positions. The second pass looks up each file's words
in the index. Every matching posting implies a candidate start position for its template, and where
enough postings agree, the template's mandatory key phrases are verified. No text is shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null text is
treated as empty. Every input row, including duplicates, yields one result. Only ``doc_id`` and
``text`` are read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import log
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_remove,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    get,
    lit,
    map_from_arrays,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from cardsift.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from cardsift.llm.words import ALPHANUMERIC_BYTE_CLASSES

# Minimum fraction of a template's total IDF weight that must match.
MIN_SCORE = 0.7
# Number of anchors that must agree on a start position before the candidate is verified.
_MIN_ANCHOR_MATCHES = 2

_SEPARATORS = "".join(
    chr(byte)
    for byte, byte_class in enumerate(ALPHANUMERIC_BYTE_CLASSES)
    if not byte_class
)


def _words(text_col: str) -> Column:
    # Avoid a regex: Java 17 can be very slow when many threads match a multi-range character class.
    normalized = translate(
        coalesce(text_col, lit("")),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def compute_word_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of every template word over ``docs``."""
    vocabulary = sorted({word for template in templates for word in template.words})
    # Append an empty-string sentinel to every document, so the same pass yields the document count.
    doc_terms = array_append(array_intersect(_words("text"), lit(vocabulary)), "")
    doc_freqs = dict(
        docs.select(explode(doc_terms).alias("word")).groupBy("word").count().collect()
    )
    n_docs = doc_freqs.get("", 0)
    return {
        word: 1 + log((1 + n_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _select_anchor_positions(
    template: LicenseTemplate, idf: Mapping[str, float], min_score: float
) -> list[int]:
    """Select enough of the rarest word positions that any match hits ``_MIN_ANCHOR_MATCHES``."""
    weights = [idf[word] for word in template.words]
    mandatory_positions = set(template.mandatory_places)
    positions_by_idf = sorted(
        range(len(weights)), key=lambda position: -weights[position]
    )
    for n_anchors in range(_MIN_ANCHOR_MATCHES, len(weights)):
        optional_weights = sorted(
            weights[position]
            for position in positions_by_idf[:n_anchors]
            if position not in mandatory_positions
        )
        misses_to_reject = n_anchors - _MIN_ANCHOR_MATCHES + 1
        if (
            len(optional_weights) < misses_to_reject
            or sum(optional_weights[:misses_to_reject])
            > (1 - min_score) * sum(weights) + 1e-6
        ):
            return positions_by_idf[:n_anchors]
    return positions_by_idf


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_NAMES + LICENSE_NOTICES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, sorted ``labels`` and the top ``score`` (or 0).

    Each match has a zero-based ``start`` word position, the ``template`` index, its ``label`` and a
    ``score``: the fraction of the template's IDF weight that matched. A match must contain all key
    phrases and reach ``min_score``. Every occurrence is reported. ``start`` is negative if the
    template is truncated at the beginning of the file.
    """
    if not templates:
        raise ValueError("a scan needs at least one template")
    idf = compute_word_idf(docs, templates)
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        anchor_positions = _select_anchor_positions(template, idf, min_score)
        # Repeat the anchor of a single-word template so that it can reach _MIN_ANCHOR_MATCHES.
        for position in anchor_positions * (
            _MIN_ANCHOR_MATCHES if len(anchor_positions) == 1 else 1
        ):
            postings[template.words[position]].append([template_id, position])
    inverted_index = map_from_arrays(lit(list(postings)), lit(list(postings.values())))
    terms_by_template = array(
        *(_template_terms(template, idf) for template in templates)
    )
    labels = lit([template.label for template in templates])
    words, candidates = col("words"), col("votes")

    def find_candidates(word: Column, position: Column) -> Column:
        def to_candidate(posting: Column) -> Column:
            return struct(
                (position - posting[1]).alias("start"), posting[0].alias("template")
            )

        return when(
            word.isin(list(postings)), transform(inverted_index[word], to_candidate)
        )

    def is_first_with_enough_anchors(candidate: Column, i: Column) -> Column:
        return (
            get(candidates, i + _MIN_ANCHOR_MATCHES - 1) == candidate
        ) & ~candidate.eqNullSafe(get(candidates, i - 1))

    def score_candidate(candidate: Column) -> Column:
        def update_score(score: Column, term: Column) -> Column:
            is_match = get(words, candidate.start + term.place).eqNullSafe(term.word)
            return when(is_match, score).when(~term.mandatory, score - term.share)

        score = F.round(
            aggregate(terms_by_template[candidate.template], lit(1.0), update_score), 9
        )
        return candidate.withField("label", labels[candidate.template]).withField(
            "score", score
        )

    sorted_candidates = sort_array(
        flatten(array_compact(transform(words, find_candidates)))
    )
    scored_candidates = transform(
        F.filter(candidates, is_first_with_enough_anchors), score_candidate
    )
    return (
        docs.select("doc_id", _words("text").alias("words"))
        .withColumn("votes", sorted_candidates)
        .withColumn(
            "matches",
            F.filter(scored_candidates, lambda match: match.score >= min_score),
        )
        .select(
            "doc_id",
            size(words).cast("long").alias("n_words"),
            "matches",
            sort_array(array_distinct("matches.label")).alias("labels"),
            coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
        )
    )


def _template_terms(template: LicenseTemplate, idf: Mapping[str, float]) -> Column:
    """Build an array of the template's words with their position, IDF share and mandatory flag."""
    total_idf = sum(idf[word] for word in template.words)
    mandatory_positions = template.mandatory_places
    struct_exprs = (
        f"struct('{word}' AS word, {position} AS place, {idf[word] / total_idf}D AS share, "
        f"{position in mandatory_positions} AS mandatory)"
        for position, word in enumerate(template.words)
    )
    return expr(f"array({', '.join(struct_exprs)})")
