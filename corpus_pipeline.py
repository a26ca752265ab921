"""Preprocess raw documents into a tokenized training mixture.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage except the last
returns only the columns of the ``documents`` table. Empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.llm import boilerplate, bpe, mixing, near_duplicates, quality
from sensorweave.llm.settings import TRAINING_MIX, TRAINING_TOKENIZER, domain_of
from sensorweave.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from sensorweave.session import start_session
from sensorweave.workspace import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality rules calibrated on ``labels``. Null and empty texts fail; duplicates get the same result."""
    return quality.drop_rejected(
        docs.select(DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "labels")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by distinct texts from many sources. Keeps all rows; near-dedup handles duplicates."""
    cleaned = boilerplate.remove_boilerplate(
        docs.select(DOCUMENT_COLUMNS), spare_copies=True
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep all rows with the smallest ID in each near-duplicate cluster, plus rows with no words or no ID."""
    return near_duplicates.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, with one row per document per epoch. Texts with no words are dropped."""
    with_domain = docs.select(*DOCUMENT_COLUMNS, domain_of("source").alias("domain"))
    return mixing.sample_mixture(with_domain, TRAINING_MIX).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token IDs (none for null text) and the SHA-256 hash of the decoded text."""
    tokenized = bpe.encode(docs, TRAINING_TOKENIZER, decoded=True)
    return tokenized.selectExpr(
        "doc_id", "n_tokens", "ids", "sha2(text, 256) AS decoded_sha256"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    run(start_session(), arguments.data_dir).write.parquet(arguments.output)
