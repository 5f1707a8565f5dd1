"""Tests that the indexed license scan matches aligning every template at every word offset."""

from random import Random

import pytest

from cardsift.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from cardsift.llm.licenses import MIN_SCORE, scan_licenses, compute_word_idf
from tests.compare import assert_rows_equal, records
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

TEMPLATES = (*LICENSE_NAMES, *LICENSE_NOTICES, LicenseTemplate("wtfpl", "WTFPL"))


def brute_force_alignments(text: str | None, idf: dict[str, float]) -> list[tuple]:
    words = dict(enumerate(brute_force.alphanumeric_words(text)))
    matches = []
    for template_id, template in enumerate(TEMPLATES):
        template_words, required_positions = template.words, set(
            template.mandatory_places
        )
        for start in range(-len(template_words), len(words)):
            matched_positions = {
                pos
                for pos, word in enumerate(template_words)
                if words.get(start + pos) == word
            }
            score = sum(idf[template_words[pos]] for pos in matched_positions) / sum(
                map(idf.get, template_words)
            )
            if required_positions <= matched_positions and score >= MIN_SCORE:
                matches.append(
                    (start, template_id, template.label, pytest.approx(score))
                )
    return sorted(matches)


def test_scan_matches_brute_force_alignment(spark):
    rng = Random(0)

    def corrupt_template(template: LicenseTemplate) -> str:
        return " ".join(
            word if rng.random() > 0.15 else "other" for word in template.words
        )

    # License texts, deliberately corrupted for the test.
    texts = [
        " ".join(map(corrupt_template, rng.choices(TEMPLATES, k=4))) for _ in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "is hereby granted" + LICENSE_NOTICES[0].text.split("granted")[1],
    ]
    docs = documents(spark, texts)
    idf = compute_word_idf(docs, TEMPLATES)
    rows = records(scan_licenses(with_conflicting_columns(docs), TEMPLATES))
    assert len(rows) == len(texts) and any(0 < row["score"] < 1 for row in rows)
    for row in rows:
        text = texts[row["doc_id"]]
        assert [
            tuple(match.values()) for match in row["matches"]
        ] == brute_force_alignments(text, idf)
        assert row["n_words"] == len(brute_force.alphanumeric_words(text))


def test_labels_simple_cases_and_duplicate_rows(spark):
    rows = [
        *[(1, "Released under the MIT\nLicense. All rights reserved.")] * 2,
        (2, "mit der license, submit license, mit licenses"),
        (None, "Licensed under CC BY-NC 4.0."),
        (4, None),
    ]
    assert_rows_equal(
        scan_licenses(table(spark, "documents", rows)).select(
            "doc_id", "labels", "score"
        ),
        [
            *[(1, ["all-rights-reserved", "mit"], 1.0)] * 2,
            (2, [], 0.0),
            (None, ["cc-by-nc"], 1.0),
        ]
        + [(4, [], 0.0)],
    )


def test_only_ascii_symbols_and_control_characters_delimit_words(spark):
    texts = [f"{char}mit{char}license{char}{char}" for char in map(chr, range(256))]
    expected = [
        (doc_id, len(words), ["mit"] * (words == ["mit", "license"]))
        for doc_id, words in enumerate(map(brute_force.alphanumeric_words, texts))
    ]
    result_df = scan_licenses(documents(spark, texts))
    assert_rows_equal(result_df.select("doc_id", "n_words", "labels"), expected)


def test_very_long_text_is_scanned_without_truncation(spark):
    text = "mit license " * 20_000 + prose(Random(0), 200_000) + " Apache License"
    row = scan_licenses(documents(spark, [text]).repartition(1)).first()
    assert (len(row.matches), row.matches[-1].start) == (20_001, 240_000)


def test_rare_words_have_higher_idf(spark):
    idf = compute_word_idf(
        documents(spark, ["license license", "MIT license", None]), LICENSE_NAMES
    )
    assert idf["apache"] > idf["mit"] > idf["license"] > 0


def test_empty_input_returns_no_matches(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_key_phrase_missing_from_template():
    with pytest.raises(ValueError, match="no part of"):
        LicenseTemplate("x", "some wording", ("other wording",))
