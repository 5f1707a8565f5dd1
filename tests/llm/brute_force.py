"""Brute-force reference implementations of the exact operators, in pure Python."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations, cycle


def _lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", _lowercase_ascii(text))


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lowercase_ascii(text))


def word_ngrams(words: Sequence[str], ngram_size: int) -> set[tuple[str, ...]]:
    """Return the distinct word n-grams. Non-empty input shorter than ``ngram_size`` is one n-gram."""
    starts = range(max(len(words) - ngram_size + 1, 1)) if words else ()
    return {tuple(words[start : start + ngram_size]) for start in starts}


def find_jaccard_pairs(
    texts: Mapping[int, str | None],
    threshold: Fraction = Fraction(3, 4),
    ngram_size: int = 5,
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of every id pair that meets ``threshold``."""
    shingles = {
        doc_id: word_ngrams(spaced_words(text), ngram_size)
        for doc_id, text in texts.items()
    }
    numerator, denominator = threshold.as_integer_ratio()
    similarities = {}
    for left_id, right_id in combinations(sorted(shingles), 2):
        intersection = len(shingles[left_id] & shingles[right_id])
        union = len(shingles[left_id]) + len(shingles[right_id]) - intersection
        if intersection and intersection * denominator >= numerator * union:
            similarities[left_id, right_id] = intersection / union
    return similarities


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def compute_contamination(
    texts: Iterable[str | None], benchmark_items: Iterable[tuple], ngram_size: int = 10
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, contaminated word count and sorted matching item ids."""
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in benchmark_items:
        for ngram in word_ngrams(alphanumeric_words(text), ngram_size):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    results = []
    for words in map(alphanumeric_words, texts):
        matched_positions, matched_ids = set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (len(words), len(matched_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


def top_k_neighbors(
    vectors: Mapping[int, Sequence], query_ids: Iterable[int], k: int
) -> list[tuple]:
    """Return (query id, rank, vector id, inner product) for each query's top k, excluding itself."""
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def compute_mixing_targets(
    sizes: Mapping[str | None, int],
    weights: Sequence[int],
    budget: float,
    max_epochs: int,
) -> dict[str | None, float]:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped = dict(zip(sources, cycle(weights)))
    remaining, targets = budget * sum(sizes.values()), {}
    while uncapped:
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        over_cap = [
            name for name, share in shares.items() if share > max_epochs * sizes[name]
        ]
        if not over_cap:
            return targets | shares
        for name in over_cap:
            targets[name] = float(max_epochs * sizes[name])
            remaining -= targets[name]
            del uncapped[name]
    return targets


def find_phrase_positions(text: str | None, phrase: str) -> list[int]:
    words = alphanumeric_words(text)
    phrase_words = phrase.split()
    return [
        i for i in range(len(words)) if words[i : i + len(phrase_words)] == phrase_words
    ]
