"""Queries that run the corpus operators with production settings over full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.llm import (
    boilerplate,
    bpe,
    language,
    mixing,
    near_duplicates,
    quality,
    repeats,
    vector_search,
    warc,
)
from sensorweave.llm.minhash import JaccardSimilarity
from sensorweave.llm.settings import (
    COUNTING_TOKENIZER,
    TOKEN_LIMIT,
    TRAINING_MIX,
    TRAINING_TOKENIZER,
    domain_of,
)
from sensorweave.llm.tables import read_corpus_table
from sensorweave.llm.token_counts import count_tokens
from sensorweave.llm.words import WORD_PATTERN
from sensorweave.workspace import materialize, new_scratch_path


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each payload's size and digest."""
    archive_dir = new_scratch_path(spark, "web-archive")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    captures = materialize(
        warc.read_captures(spark, archive_dir)
        .withColumns(payload_cols)
        .drop("payload"),
        "captures",
    )
    return warc.resolve_revisits(captures, list(payload_cols)).select(
        "page_id", *payload_cols, "record_type", "refers_to", "status"
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture, returning one row per document for each epoch in which it is selected."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "domain", domain_of("source")
    )
    sampled = mixing.sample_mixture(docs, TRAINING_MIX)
    return sampled.select(
        "doc_id", "domain", "lang", "source", "epoch", "draw", "n_tokens", "leaf_budget"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources from each document."""
    cleaned = boilerplate.remove_boilerplate(
        read_corpus_table(spark, data_dir, "documents")
    )
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the rules calibrated for its language."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_cols = ["base_failed", "kept", "failed_rules", "level", "risk_bound"]
    return quality.assess_quality(docs, labels).select(
        "doc_id", *signal_cols, *result_cols
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages across the corpus, returning each cleaned text and its removed spans.

    ``has_repeats`` flags documents that had a long line, a passage or all their words removed. Short duplicate lines,
    such as a shared footer, are also removed but are reported separately in ``n_short_lines`` and ``short_line_chars``.
    """
    cleaned = repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), report_short=True
    )
    all_words_removed = (F.col("removed_chars") > 0) & ~F.col("text").rlike(
        WORD_PATTERN
    )
    return cleaned.withColumn(
        "has_repeats", F.expr("removed_chars > short_line_chars") | all_words_removed
    ).select(
        "doc_id",
        "has_repeats",
        "removed_chars",
        "removed_spans",
        "text",
        "n_short_lines",
        "short_line_chars",
    )


def closest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors of every hundredth embedding by fixed-point inner product, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.to_fixed_point("embedding").alias("vector")
    )
    index = materialize(vector_search.build_index(vectors), "vector-index")
    return vector_search.top_k(index, vectors.where("vec_id % 100 = 0"), k=10)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token IDs and decoded text."""
    decoded = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"),
        TRAINING_TOKENIZER,
        decoded=True,
    )
    return decoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on two-word shingles."""
    return near_duplicates.find_components(
        read_corpus_table(spark, data_dir, "documents"),
        JaccardSimilarity(shingle_words=2),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), COUNTING_TOKENIZER
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training.

    ``lang_accepted`` is the predicted language, or ``und`` if the prediction margin is too small.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    predictions = language.identify_languages(
        docs, language.train_dictionaries(docs.where(fold != 0))
    )
    return predictions.withColumn("held_out", fold.eqNullSafe(0)).selectExpr(
        "doc_id",
        "held_out",
        "closest AS lang_pred",
        "score",
        "margin",
        "language AS lang_accepted",
    )
