"""Tests for the corpus pipeline stages run in sequence. The low-quality documents are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from sensorweave.llm.pretokens import PretokenEncoder, load_tokenizer_json
from sensorweave.llm.settings import TRAINING_TOKENIZER
from sensorweave.llm.tables import DOCUMENT_COLUMNS
from sensorweave.sources.tables import table_path
from sensorweave.workspace import materialize
from tests.comparing import to_tuples
from tests.llm.corpus import make_documents, generate_text, with_clashing_columns

CLEAN_TEXTS = {doc_id: generate_text(doc_id, 120) for doc_id in range(100)}


def _documents_with_char_counts(spark, rows):
    return make_documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


@pytest.fixture(scope="module")
def labelled_dir(spark, tmp_path_factory):
    """Return a data directory with positive quality labels for ``CLEAN_TEXTS`` and an empty documents table."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    spark.range(100).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        table_path(data_dir, "labels")
    )
    _documents_with_char_counts(spark, []).write.parquet(
        table_path(data_dir, "documents")
    )
    return data_dir


def test_each_stage_produces_expected_output(spark, labelled_dir):
    rows = [
        (doc_id, f"{text}\nAccept all cookies", "en", f"src{doc_id % 12}")
        for doc_id, text in CLEAN_TEXTS.items()
    ]
    rows += [
        (200, CLEAN_TEXTS[0]),
        (201, f"{CLEAN_TEXTS[1]} postscript"),
        (202, "too short"),
        (203, CLEAN_TEXTS[2].replace(" ", " | ")),
    ]
    docs = _documents_with_char_counts(spark, rows)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, labelled_dir), name)
        assert docs.columns == DOCUMENT_COLUMNS
        assert docs.where("n_chars <> length(text)").isEmpty()
        stage_outputs[name] = to_tuples(docs.select("doc_id", "text"))
    assert dict(stage_outputs["quality_rules"]).keys() == {*CLEAN_TEXTS, 200, 201}
    assert dict(stage_outputs["line_dedup"]) == CLEAN_TEXTS | {
        200: CLEAN_TEXTS[0],
        201: f"{CLEAN_TEXTS[1]} postscript",
    }
    assert dict(stage_outputs["near_dedup"]) == CLEAN_TEXTS
    assert 80 <= len(stage_outputs["source_mixing"]) < 100

    encoder = PretokenEncoder(load_tokenizer_json(TRAINING_TOKENIZER))
    expected = [
        (doc_id, encoder.encode_plainly(text).tobytes())
        for doc_id, text in stage_outputs["source_mixing"]
    ]
    encoded = corpus_pipeline.tokenize(spark, docs, labelled_dir)
    assert Counter(to_tuples(encoded.select("doc_id", "ids"))) == Counter(expected)


@pytest.mark.parametrize("footer", ["", "\nAccept all cookies"])
def test_keeps_one_copy_of_text_duplicated_across_sources(spark, labelled_dir, footer):
    duplicate_text = f"{generate_text(300, 60)}\n{generate_text(301, 60)}"
    rows = [
        (doc_id, text + footer, "en", f"src{doc_id % 12}")
        for doc_id, text in CLEAN_TEXTS.items()
    ]
    rows += [
        *((300 + n, duplicate_text + footer, "en", f"src{n}") for n in range(12)),
        (400, f"{duplicate_text}\npostscript"),
    ]
    docs = _documents_with_char_counts(spark, rows)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = materialize(stage(spark, docs, labelled_dir), name)
    assert sorted(to_tuples(docs.select("doc_id", "text"))) == [
        *CLEAN_TEXTS.items(),
        (300, duplicate_text),
    ]


def test_boilerplate_removal_preserves_original_with_many_near_duplicates(
    splitting_spark, labelled_dir
):
    original = f"{generate_text(300, 60)}\n{generate_text(301, 60)}"
    rows = [
        (0, original),
        *(
            (n, f"{original}\nPosted by desk {n}", "en", f"src{n}")
            for n in range(1, 13)
        ),
    ]
    cleaned = corpus_pipeline.strip_boilerplate(
        splitting_spark,
        _documents_with_char_counts(splitting_spark, rows),
        labelled_dir,
    )
    assert to_tuples(cleaned.where("doc_id = 0").select("text")) == [(original,)]


# Source mixing drops the two rows without words, but English is under quota, so the duplicate row is sampled for two epochs.
@pytest.mark.parametrize(
    ("stage", "rows_left"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [3, 5, 5, 5, 5])),
)
def test_each_stage_handles_edge_case_rows(spark, labelled_dir, stage, rows_left):
    rows = [
        (1, None),
        (2, ""),
        (3, CLEAN_TEXTS[3]),
        (3, CLEAN_TEXTS[3]),
        (None, generate_text(4, 50_000), None, None),
    ]
    result = stage(
        spark,
        with_clashing_columns(_documents_with_char_counts(spark, rows)),
        labelled_dir,
    )
    assert result.count() == rows_left


def test_handles_empty_input(spark, labelled_dir):
    result = corpus_pipeline.run(spark, labelled_dir)
    assert (result.columns, result.count()) == (
        ["doc_id", "n_tokens", "ids", "decoded_sha256"],
        0,
    )
