"""Tests for mixture token targets, epoch caps, and consistency of usage, blocks and documents."""

from collections import Counter
from dataclasses import replace
from random import Random

import pytest

from cardsift.llm import mixing
from cardsift.llm.mixing import Mixture, MixtureConfig
from tests.compare import assert_rows_equal, records, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, with_conflicting_columns

RECIPE = MixtureConfig(weights=(3, 1, 2), budget=1.5, block_tokens=16, shard_blocks=50)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Document rows in which each token encodes its document ID and position."""
    rng = Random(0)
    sources = ["hot"] * 150 + ["Z"] * 5 + ["é"] * 60 + ["😀"] * 40 + ["\uffff"] * 30
    sources += [None] * 50
    return [
        (
            doc_id,
            " ".join(f"{doc_id}:{pos}" for pos in range(rng.randint(0, 60))),
            None,
            source,
        )
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mixture(spark, rows) -> Mixture:
    return Mixture(with_conflicting_columns(table(spark, "documents", rows)), RECIPE)


def assert_meets_targets(usage: list[dict], rows: list[tuple]) -> None:
    source_sizes = Counter()
    sampled_tokens = Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(brute_force.spaced_words(text))
    targets = brute_force.compute_mixing_targets(source_sizes, (3, 1, 2), 1.5, 2)
    expected = Counter((row[0], len(brute_force.spaced_words(row[1]))) for row in rows)
    assert Counter((row["doc_id"], row["size"]) for row in usage) == expected
    for row in usage:
        sampled_tokens[row["source"]] += row["taken"]
        assert 0 <= row["taken"] <= 2 * row["size"]
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
    assert all(
        abs(sampled_tokens[source] - target) <= 0.501
        for source, target in targets.items()
    )


def test_each_source_meets_its_token_target(mixture, rows):
    assert_meets_targets(records(mixture.usage()), rows)


def test_block_tokens_match_usage_counts(mixture):
    blocks = records(mixture.blocks())
    positions = sorted(
        block["shard"] * RECIPE.shard_blocks + block["slot"] for block in blocks
    )
    assert positions == list(range(len(blocks)))
    partial_block_counts = Counter(
        b["source"] for b in blocks if len(b["tokens"]) != RECIPE.block_tokens
    )
    assert max(partial_block_counts.values()) <= RECIPE.max_epochs

    token_counts = Counter(token for block in blocks for token in block["tokens"])
    assert max(token_counts.values()) == RECIPE.max_epochs
    tokens_per_doc = Counter(
        int(token.split(":")[0]) for token in token_counts.elements()
    )
    assert tokens_per_doc == Counter(
        {row["doc_id"]: row["taken"] for row in records(mixture.usage())}
    )
    assert len({block["source"] for block in blocks if block["shard"] == 0}) >= 4


def test_usage_excludes_tokens_missing_from_blocks(mixture, monkeypatch):
    tokens_per_doc = dict(collect_tuples(mixture.usage().select("doc_id", "taken")))
    dropped_id = max(tokens_per_doc, key=tokens_per_doc.get)
    original_with_rows = mixing.with_rows
    monkeypatch.setattr(
        mixing,
        "with_rows",
        lambda *args: original_with_rows(*args).filter(f"doc_id != {dropped_id}"),
    )
    assert_rows_equal(
        mixture.usage().select("doc_id", "taken"),
        (tokens_per_doc | {dropped_id: 0}).items(),
    )


def test_document_level_sampling_approximates_targets(mixture, rows):
    usage = {row["doc_id"]: row for row in records(mixture.usage())}
    sampled_docs = records(mixture.documents())
    sampled_tokens = Counter()
    for row in sampled_docs:
        assert (row["text"], row["size"]) == (rows[row["doc_id"]][1], "own size")
        sampled_tokens[row["source"]] += usage[row["doc_id"]]["size"]
    assert max(Counter(row["doc_id"] for row in sampled_docs).values()) == 2
    assert all(
        sampled_tokens[row["source"]] == pytest.approx(row["target"], 0.15)
        for row in usage.values()
    )


def test_large_input_code_paths_produce_same_mixture(
    spark, mixture, rows, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(mixing, "HEAVY_ROWS", 0)
    rebuilt_mixture = Mixture(
        table(spark, "documents", rows[::-1]).repartition(5), RECIPE
    )
    assert_rows_equal(rebuilt_mixture.usage(), collect_tuples(mixture.usage()))


def test_handles_edge_case_duplicate_and_very_long_rows(spark):
    rows = [
        (doc_id, text, None, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    rows += [
        (None, "a b c", None, None),
        (20, None, None, "void"),
        (21, "w " * 300_000, None, "l"),
    ]
    mixture = Mixture(
        table(spark, "documents", rows), replace(RECIPE, block_tokens=512)
    )
    assert_meets_targets(records(mixture.usage()), rows)


def test_named_weights_exclude_unlisted_sources_and_respect_epoch_caps(spark):
    rows = [
        (1, "a " * 10, None, "a"),
        (2, "b " * 10, None, "b"),
        (3, "c " * 100, None, None),
    ]
    mixture = Mixture(
        table(spark, "documents", rows), MixtureConfig({"a": 1, None: 1}, budget=9)
    )
    assert_rows_equal(
        mixture.usage().select("doc_id", "taken"), [(1, 20), (2, 0), (3, 200)]
    )


def test_empty_input_returns_empty_mixture(spark):
    mixture = Mixture(documents(spark, []), RECIPE)
    assert mixture.usage().isEmpty() and mixture.blocks().isEmpty()
