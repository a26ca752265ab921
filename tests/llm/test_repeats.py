"""Tests for corpus-wide deduplication of lines and passages."""

import pyarrow as pa
import pytest

from sensorweave.llm.queries import texts_without_repeats
from sensorweave.llm.repeats import DedupUnits, remove_repeats
from sensorweave.sources.tables import table_path
from tests.comparing import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
)

LINE_UNITS = DedupUnits(min_words=2, passage_words=None)


def test_keeps_first_occurrence_and_reports_original_offsets(splitting_spark):
    rows = [
        (3, "été 😀\nThe ﬁrst  line!\nok\nown words"),
        (1, "the first line\nok\nagain here\nAgain, here"),
        (2, "ok"),
    ]
    cleaned = remove_repeats(make_documents(splitting_spark, rows), LINE_UNITS)
    assert sorted_rows(cleaned) == [
        (
            1,
            "the first line\nok\nagain here\n",
            11,
            [{"start": 29, "end": 40, "first_doc_id": 1}],
        ),
        (2, "ok", 0, []),
        (3, "été 😀\nok\nown words", 16, [{"start": 6, "end": 22, "first_doc_id": 1}]),
    ]


def test_line_dedup_matches_sequential_reference(spark):
    texts = [
        "".join(generate_text((n * 7 + i**2) % 90, 3) + "\n" for i in range(n % 6))
        for n in range(100)
    ]
    expected, seen = [], set()
    for text in texts:
        expected.append(
            "".join(
                line
                for line in text.splitlines(True)
                if line not in seen and not seen.add(line)
            )
        )
    cleaned = remove_repeats(make_documents(spark, enumerate(texts)), LINE_UNITS)
    assert sorted_rows(cleaned.select("doc_id", "text")) == list(enumerate(expected))


def test_short_duplicate_lines_are_removed_and_reported_separately(
    splitting_spark, tmp_path
):
    long_line = generate_text(0, 20)
    short_text = "a brief note\nof two lines"
    texts = [
        f"{long_line}\nHome",
        "own words\nHome",
        f"{long_line}\nHome\nmore",
        short_text,
        short_text,
        "twice\ntwice\nend",
    ]
    make_documents(splitting_spark, enumerate(texts)).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    cleaned = (
        texts_without_repeats(splitting_spark, str(tmp_path))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in cleaned] == [
        texts[0],
        "own words\n",
        "more",
        short_text,
        "",
        "twice\nend",
    ]
    assert [
        (row.has_repeats, row.removed_chars, row.n_short_lines, row.short_line_chars)
        for row in cleaned
    ] == [
        (False, 0, 0, 0),
        (False, 4, 1, 4),
        (True, len(long_line) + 6, 1, 5),
        (False, 0, 0, 0),
        (True, len(short_text), 2, len(short_text)),
        (False, 6, 1, 6),
    ]


def test_punctuation_only_lines_require_exact_match(spark):
    cleaned = remove_repeats(
        make_documents(spark, [(1, "{\n---\n}"), (2, "***\n---\n?")])
    )
    assert sorted_rows(cleaned.select("doc_id", "text")) == [
        (1, "{\n---\n}"),
        (2, "***\n?"),
    ]


def test_deduplicates_paragraphs_with_custom_ranking(spark):
    rows = [
        (1, "a b\nc d\n\nonly one", "en", None),
        (2, "a b\n \na b c\nd", "en", "2nd"),
        (3, "a b c d", "en", "1st"),
    ]
    cleaned = remove_repeats(
        make_documents(spark, rows), DedupUnits(True, 2, None), rank_by="source"
    )
    assert sorted_rows(cleaned.select("doc_id", "text")) == [
        (1, "\nonly one"),
        (2, "a b\n \n"),
        (3, "a b c d"),
    ]


def test_removes_inline_duplicate_passages_and_preserves_surrounding_text(spark):
    passage = generate_text(0, 120)
    rows = [
        (n, f"{generate_text(n, 10 + 7 * n)} {passage} {generate_text(100 + n, 60)}")
        for n in range(1, 9)
    ]
    cleaned = (
        remove_repeats(make_documents(spark, [*rows, (9, generate_text(9, 500))]))
        .orderBy("doc_id")
        .collect()
    )
    assert [bool(row.removed_spans) for row in cleaned] == [False, *[True] * 7, False]
    for (_, text), row in zip(rows[1:], cleaned[1:]):
        (span,) = row.removed_spans
        assert text[span.start : span.end] in passage
        assert len(text[span.start : span.end].split()) >= 120 - 2 * 18


@pytest.mark.parametrize("seed", range(20))
def test_all_copies_of_minimum_length_passage_share_a_digest(seed):
    passage = generate_text(seed, 50)
    texts = [
        passage,
        f"{generate_text(seed + 100, seed)} {passage}",
        f"x\n{passage.upper()} {generate_text(seed + 200, 70)}",
    ]
    text_indices, units = DedupUnits(min_words=1000).find(pa.array(texts))
    assert set.intersection(
        *(set(units["digest"].filter(text_indices == i).to_pylist()) for i in range(3))
    )


def test_handles_edge_case_rows(spark):
    line = generate_text(0, 25)
    long_text = generate_text(1, 400_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (None, line),
        (1, line),
        (1, line),
        (2, long_text),
        (3, long_text),
        (4, "la " * 500),
    ]
    cleaned = remove_repeats(with_clashing_columns(make_documents(spark, rows)))
    assert sorted_rows(cleaned.select("doc_id", "text")) == [
        (None, ""),
        (1, line),
        (1, line),
        (2, long_text),
        (3, ""),
        (4, "la " * 32 + " la" * 18 + " "),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).count() == 0
