"""Tests for quality signals and threshold calibration on labelled data. The low-quality documents are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorweave.llm.binomial import at_most, clopper_pearson_upper_bound
from sensorweave.llm.quality import (
    RiskPolicy,
    assess_quality,
    calibrate,
    drop_rejected,
    highest_safe_level,
    compute_signals,
)
from sensorweave.llm.quality_signals import count_signals
from sensorweave.llm.words import WORD_PATTERN
from tests.building import table
from tests.comparing import to_tuples, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def _reference_signals(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        len(lines),
        len(re.findall("[A-Z]", text)),
    )


def _text_with_symbols(seed: int, n_symbols: int) -> str:
    return generate_text(seed, 100) + "#" * n_symbols


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text("aaAé#   \n\n\r ", max_size=60),
        min_size=1,
    )
)
def test_signals_match_reference_implementation(texts):
    assert list(zip(*count_signals(pa.array(texts, pa.string())))) == list(
        map(_reference_signals, texts)
    )


@pytest.mark.parametrize(
    ("successes", "trials", "rate"),
    [(0, 86, 0.05), (7, 300, 0.05), (300, 505, 0.8), (5, 5, 0.1)],
)
def test_binomial_cdf_is_exact(successes, trials, rate):
    terms = (
        math.comb(trials, count) * rate**count * (1 - rate) ** (trials - count)
        for count in range(successes + 1)
    )
    assert at_most(successes, trials, rate) == pytest.approx(
        sum(terms), rel=1e-9, abs=0
    )


def test_upper_bound_matches_closed_form_for_zero_failures():
    assert clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05**0.01)


def test_unsafe_level_selection_stays_within_error_rate():
    true_rates = np.array([0.0, 0.01, 0.02, 0.051, 0.2])
    rng = np.random.default_rng(1)
    holdouts = [(rng.random((400, 1)) < true_rates).sum(axis=0) for _ in range(300)]
    level_counts = Counter(
        highest_safe_level(rejection_counts, 400, risk=0.05, error=0.05)[0]
        for rejection_counts in holdouts
    )
    assert level_counts[4] + level_counts[5] <= 0.05 * len(holdouts)
    assert level_counts[3] >= 0.8 * len(holdouts)


def test_calibrates_thresholds_per_stratum(splitting_spark):
    # Good documents have a symbol-to-word ratio of 0 in one stratum and 0.45 in another. The third has few labels.
    strata = {"plain": (0, 100), None: (45, 100), "rare": (0, 10)}
    rows, labels = [], []
    for lang, (n_symbols, n_labelled) in strata.items():
        for _ in range(n_labelled):
            labels.append((len(rows), 1))
            rows.append((len(rows), _text_with_symbols(len(rows), n_symbols), lang))
        rows += [
            (-n_symbols, _text_with_symbols(n_symbols, n_symbols), lang)
            for n_symbols in (10, 30, 70)
        ]
    assessments = assess_quality(
        make_documents(splitting_spark, rows),
        table(splitting_spark, LABEL_SCHEMA, labels),
    )
    assert sorted_rows(
        assessments.selectExpr("stratum[0]", "level", "risk_bound <= 0.05").distinct()
    ) == [
        (None, 6, True),
        ("plain", 10, True),
        ("rare", 0, True),
    ]
    assert sorted_rows(
        assessments.where("NOT kept").selectExpr("stratum[0]", "doc_id", "failed_rules")
    ) == [
        (None, -70, ["symbols"]),
        ("plain", -70, ["symbols"]),
        ("plain", -30, ["symbols"]),
    ]


@pytest.mark.parametrize(("strata", "level"), [(1, 10), (4, 0)])
def test_more_strata_require_more_labels_per_stratum(spark, strata, level):
    docs = make_documents(
        spark, [(n, generate_text(n, 60), str(n % strata)) for n in range(60 * strata)]
    )
    thresholds = calibrate(
        compute_signals(docs), docs.selectExpr("doc_id", "1 AS quality"), RiskPolicy()
    )
    assert set(to_tuples(thresholds.select("n_good", "level"))) == {(60, level)}


def test_handles_edge_case_rows(spark):
    good_text = generate_text(0, 50)
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 49)),
        (4, "so on " * 99),
        (5, good_text),
        (5, good_text),
        (5, "short"),
    ]
    rows += [(None, good_text, None, None), (6, generate_text(6, 400_000))]
    docs = with_clashing_columns(make_documents(spark, rows))
    filtered = drop_rejected(
        docs, table(spark, LABEL_SCHEMA, [(5, 1), (5, 0), (None, 1), (6, None)])
    )
    assert filtered.columns == docs.columns
    assert sorted_rows(filtered.select("doc_id", "key")) == [
        (doc_id, "own") for doc_id in (None, 5, 5, 6)
    ]


def test_handles_empty_input(spark):
    assert (
        assess_quality(
            make_documents(spark, []), table(spark, LABEL_SCHEMA, [])
        ).count()
        == 0
    )
