"""Tests for compression-based language identification, using synthetic languages."""

import random

import pytest

from sensorweave.llm.language import (
    MAX_MODEL_BYTES,
    identify_languages,
    train_dictionaries,
)
from tests.comparing import to_tuples, sorted_rows
from tests.llm.corpus import make_documents, generate_text, with_clashing_columns

VOCABULARIES = {
    lang: generate_text(seed, 300).split()
    for seed, lang in enumerate(["aa", "bb", "cc"])
}


def _random_text(lang: str, seed: int, n_words: int = 40) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARIES[lang], k=n_words))


@pytest.fixture(scope="module")
def training_rows():
    rows = [
        (n, _random_text(lang, n), lang)
        for n, lang in enumerate(["aa", "bb", "bb", "cc"] * 50)
    ]
    return [
        *rows,
        (900, _random_text("aa", 1), None),
        (901, None, "dd"),
        (902, "12 !", "ee"),
    ]


@pytest.fixture(scope="module")
def dictionaries(spark, training_rows):
    return train_dictionaries(
        with_clashing_columns(make_documents(spark, training_rows))
    )


def test_dictionaries_are_bounded_and_ignore_row_order_and_duplicates(
    spark, training_rows
):
    baseline, reordered = (
        train_dictionaries(
            make_documents(spark, rows), sample_documents=10, dictionary_bytes=2_000
        )
        for rows in (training_rows, training_rows[::-1] * 3)
    )
    assert list(baseline) == ["bb", "aa", "cc"]
    assert baseline == reordered
    assert {len(content) for content in baseline.values()} == {2_000}


def test_identifies_unseen_texts_of_any_length(spark, dictionaries):
    cases = [(lang, n_words) for lang in VOCABULARIES for n_words in (10, 100, 400_000)]
    rows = [
        (n, _random_text(lang, 1000 + n, n_words).upper(), "misleading")
        for n, (lang, n_words) in enumerate(cases)
    ]
    predictions = sorted_rows(
        identify_languages(make_documents(spark, rows), dictionaries).selectExpr(
            "doc_id", "language", "score > 0.9"
        )
    )
    assert predictions == [(n, lang, True) for n, (lang, _) in enumerate(cases)]


def test_prediction_uses_full_text(spark, dictionaries):
    docs = make_documents(
        spark, [(1, f"{_random_text('aa', 1, 5_000)} {_random_text('cc', 2, 15_000)}")]
    )
    assert to_tuples(identify_languages(docs, dictionaries).select("language")) == [
        ("cc",)
    ]


def test_low_margin_predictions_are_undetermined(spark, dictionaries):
    docs = make_documents(
        spark,
        [
            (1, f"{_random_text('aa', 1001, 3_000)} {_random_text('cc', 1002, 3_000)}"),
            (2, "ж"),
        ],
    )
    mixed, unknown = identify_languages(docs, dictionaries).orderBy("doc_id").collect()
    assert (mixed.language, mixed.closest in ("aa", "cc")) == ("und", True)
    assert (unknown.language, unknown.closest, unknown.score) == (
        "und",
        "bb",
        pytest.approx(1 / 3),
    )


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    docs = with_clashing_columns(
        make_documents(spark, [(1, None), (2, ""), (None, "12 !?"), (None, "12 !?")])
    )
    assert [row[1:] for row in to_tuples(identify_languages(docs, dictionaries))] == [
        ("und", "und", 0, 0)
    ] * 4


def test_handles_empty_training_or_prediction_input(spark, dictionaries):
    empty_docs = make_documents(spark, [])
    assert to_tuples(
        identify_languages(
            make_documents(spark, [(1, "word")]), train_dictionaries(empty_docs)
        )
    ) == [(1, "und", "und", 0, 0)]
    assert identify_languages(empty_docs, dictionaries).count() == 0


def test_rejects_model_too_large_to_broadcast(spark, training_rows):
    with pytest.raises(ValueError, match="more than 2 rows"):
        train_dictionaries(
            make_documents(spark, training_rows), dictionary_bytes=MAX_MODEL_BYTES // 2
        )
