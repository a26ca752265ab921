"""Tests for the corpus queries on the full sample tables, checked against reference SQL or the tokenizers library."""

import hashlib
import struct

import pytest
from tokenizers import Tokenizer

from sensorweave.equivalent_sql import get_query_sql
from sensorweave.llm import queries
from sensorweave.llm.pretokens import load_tokenizer_json
from sensorweave.llm.settings import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from tests.comparing import assert_same_rows, to_tuples, sorted_rows
from tests.llm.corpus import run_corpus_sql, read_table_rows

QUERIES_WITH_SQL = [
    "archived_pages",
    "texts_without_boilerplate",
    "closest_embeddings",
    "near_duplicate_groups",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, name):
    query = getattr(queries, name)
    assert_same_rows(
        query(spark, sample_dir), run_corpus_sql(sample_dir, get_query_sql(query))
    )


def test_token_round_trip_matches_tokenizers_library(spark, sample_dir):
    tokenizer = Tokenizer.from_str(load_tokenizer_json(TRAINING_TOKENIZER))
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        contents = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    assert sorted_rows(queries.token_round_trip(spark, sample_dir)) == sorted(expected)


def test_token_counts_match_tokenizers_library(spark, sample_dir):
    tokenizer = Tokenizer.from_str(load_tokenizer_json(COUNTING_TOKENIZER))
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        n_tokens = len(tokenizer.encode(row["text"], add_special_tokens=False))
        expected.append(
            (row["doc_id"], len(row["text"].encode()), n_tokens, n_tokens > 512)
        )
    assert sorted_rows(queries.document_token_counts(spark, sample_dir)) == sorted(
        expected
    )


def test_identifies_languages_of_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = queries.predicted_languages(spark, sample_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == len(labels)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert len(held_out) > len(labels) / 10
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )


def test_training_mixture_matches_domain_weights(spark, sample_dir):
    token_counts = dict(
        to_tuples(
            queries.training_mixture(spark, sample_dir)
            .groupBy("domain")
            .sum("n_tokens")
        )
    )
    shares = {
        domain: n_tokens / sum(token_counts.values())
        for domain, n_tokens in token_counts.items()
    }
    assert shares == pytest.approx({"web": 0.45, "news": 0.3, "books": 0.25}, abs=0.03)


def test_quality_filter_false_rejection_rate_is_bounded(spark, sample_dir):
    good_ids = {
        row["doc_id"] for row in read_table_rows(sample_dir, "labels") if row["quality"]
    }
    assessments = queries.quality_verdicts(spark, sample_dir).collect()
    rejected_ids = {
        row.doc_id for row in assessments if not row.base_failed and not row.kept
    }
    assert not any(row.kept for row in assessments if row.base_failed)
    assert rejected_ids
    assert len(rejected_ids & good_ids) <= 0.05 * len(good_ids)


def test_removed_spans_account_for_every_change(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    cleaned = queries.texts_without_repeats(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in cleaned) == sorted(texts)
    assert 0 < sum(row.has_repeats for row in cleaned) < len(texts) / 2
    for row in cleaned:
        text = texts[row.doc_id]
        for span in reversed(row.removed_spans):
            assert span.first_doc_id <= row.doc_id
            text = text[: span.start] + text[span.end :]
        assert (row.text, row.removed_chars) == (
            text,
            len(texts[row.doc_id]) - len(text),
        )
