"""Tests for near-duplicate clustering, checked against brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorweave.llm import near_duplicates
from sensorweave.llm.minhash import JaccardSimilarity
from sensorweave.llm.near_duplicates import drop_near_duplicates, find_components
from sensorweave.llm.words import WORD_PATTERN
from tests.comparing import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(WORD_PATTERN, (text or "").translate(LOWER_CASE))
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def _brute_force_groups(rows: list[tuple], width: int) -> list[tuple]:
    shingles = {doc_id: _reference_shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def _apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def _signatures(similarity: JaccardSimilarity, texts: list[str]) -> np.ndarray:
    return np.array(
        [
            np.frombuffer(signature, np.uint8)
            for signature in similarity.sketch(pa.array(texts))[1]
        ]
    )


@settings(deadline=None, database=None, max_examples=50)
@given(
    st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text("aAbÉé    \n"), min_size=1),
    st.sampled_from([1, 2, 5, 40]),
)
def test_shingle_set_sizes_are_exact(texts, width):
    sizes, signatures = JaccardSimilarity(width).sketch(pa.array(texts, pa.string()))
    assert sizes.tolist() == [len(_reference_shingles(text, width)) for text in texts]
    assert signatures == [
        JaccardSimilarity(width).sketch(pa.array([text], pa.string()))[1][0]
        for text in texts
    ]


@pytest.mark.parametrize(("shared", "survive"), [(80, 200), (55, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survive):
    similarity = JaccardSimilarity(shingle_words=1)
    texts = []
    for pair_id in range(200):
        words = [f"{pair_id}-{number}" for number in range(100)]
        texts += [" ".join(words), " ".join(words[:shared])]
    signatures = _signatures(similarity, texts)
    left_indices = np.arange(0, 400, 2)
    matches = signatures[left_indices] == signatures[left_indices + 1]
    assert matches.mean() == pytest.approx(shared / 100, abs=0.01)
    assert matches.mean(axis=1).std() < 0.03
    assert (
        len(similarity.survivors(signatures, left_indices, left_indices + 1)[0])
        == survive
    )


@pytest.mark.parametrize(
    ("width", "session", "block_documents"),
    [(2, "splitting_spark", 8), (5, "spark", 256)],
)
def test_clusters_near_threshold_match_brute_force(
    request, width, session, block_documents
):
    rng, texts = random.Random(width), []
    for seed in range(4):
        variants = [generate_text(seed, 30 * width)]
        for _ in range(50):
            variants.append(
                _apply_random_edits(rng.choice(variants), rng.randint(0, 5), rng)
            )
        texts += variants
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs = make_documents(request.getfixturevalue(session), rows)
    components = sorted_rows(
        find_components(docs, JaccardSimilarity(width), block_documents=block_documents)
    )
    assert components == _brute_force_groups(rows, width)
    assert 20 < sum(is_canonical for *_, is_canonical in components) < 150


def test_large_cluster_resolves_in_bounded_cells_without_second_pass(
    spark, monkeypatch
):
    rng = random.Random(1)
    text = generate_text(1, 100)
    cell_sizes_by_call = []
    original_per_cell = near_duplicates._per_cell

    def record_cell_sizes(members, function, fields):
        cell_sizes_by_call.append(
            [size for _, size in members.groupBy("cell").count().collect()]
        )
        return original_per_cell(members, function, fields)

    # The document with the smallest ID has the most edits, so few members match the pivot directly.
    rows = [
        (n, _apply_random_edits(text, rng.randint(0, 4) if n else 5, rng))
        for n in range(1_500)
    ]
    monkeypatch.setattr(near_duplicates, "_per_cell", record_cell_sizes)
    components = find_components(
        make_documents(spark, rows), JaccardSimilarity(2), block_documents=64
    )
    assert sorted_rows(components.select("component_id").distinct()) == [(0,)]
    assert max(cell_sizes_by_call[0]) < 2 * 64
    assert cell_sizes_by_call[2:] == [[], []]


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(1, 101).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:81]).upper().replace("É", "é")),
        (3, " ".join(words[21:])),
    ]
    assert sorted_rows(
        find_components(make_documents(spark, rows), JaccardSimilarity(2))
    ) == [
        (1, 100, 1, True),
        (2, 80, 1, False),
        (3, 79, 3, True),
    ]


def test_handles_edge_case_rows(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    long_text = generate_text(3, 350_000)
    rows = [
        (1, None),
        (2, None),
        (3, " "),
        (4, " "),
        (5, "Two words"),
        (6, "two\nWORDS"),
        (None, text),
        (None, text),
    ]
    rows += [
        (7, text),
        (7, text),
        (8, text),
        (8, other_text),
        (9, other_text),
        (10, long_text),
        (11, f"{long_text} more"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [doc_id for (doc_id,) in sorted_rows(deduplicated.select("doc_id"))] == [
        None,
        None,
        1,
        2,
        3,
        4,
        5,
        7,
        7,
        10,
    ]


def test_handles_empty_input(spark):
    assert find_components(make_documents(spark, [])).count() == 0
