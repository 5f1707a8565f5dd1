"""Tests that each pipeline stage takes effect and leaves clean documents unchanged."""

from collections import Counter
from random import Random

import corpus_pipeline
from cardsift.llm.tables import read_corpus_table
from cardsift.sources.scratch import materialize
from tests.compare import records
from tests.llm.corpus import (
    replace_random_words,
    prose,
    with_conflicting_columns,
    write_corpus,
)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = Random(0)
    rows = [
        (doc_id, prose(rng, 100, lang), lang, "ab"[doc_id % 2])
        for doc_id, lang in enumerate(["aa", "aa", "bb"] * 30)
    ]
    rows += [(90, prose(rng, 100), None, None), (91, prose(rng, 50_000), "aa", "long")]
    benchmark_text = prose(rng, 20)
    non_alphabetic = [
        (100, None, "aa", "a"),
        (101, "", None, None),
        (102, "1 2 3", "bb", "b"),
    ]
    duplicates = [
        (110, *rows[0][1:]),
        (111, replace_random_words(rng, rows[1][1], 1), "aa", "a"),
        rows[2],
    ]
    contaminated = [(120, f"{prose(rng, 80)} {benchmark_text}", "aa", "b")]
    corpus_dir = write_corpus(
        tmp_path,
        documents=rows + non_alphabetic + duplicates + contaminated,
        benchmark=[(1, benchmark_text)],
    )

    docs = with_conflicting_columns(read_corpus_table(spark, corpus_dir, "documents"))
    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        stage_outputs[name] = Counter(
            (row["doc_id"], row["text"]) for row in records(docs)
        )

    assert stage_outputs["language_id"] == Counter(
        row[:2] for row in rows + duplicates + contaminated
    )
    assert stage_outputs["jaccard_join"] == Counter(
        row[:2] for row in rows + contaminated
    )
    assert stage_outputs["decontamination"] == Counter(row[:2] for row in rows)
    assert set(stage_outputs["mixing"]) <= set(stage_outputs["decontamination"])
    assert all(stage_outputs["mixing"][row[:2]] == 2 for row in rows[:-1])
    assert stage_outputs["sharding"] == stage_outputs["mixing"]
    assert (
        docs.select("shard", "slot").distinct().count()
        == stage_outputs["mixing"].total()
    )


def test_empty_corpus_returns_empty_shards(spark, tmp_path):
    shards_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert shards_df.isEmpty() and shards_df.columns[-2:] == ["shard", "slot"]
