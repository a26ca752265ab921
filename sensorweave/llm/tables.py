"""Reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from sensorweave.sources.tables import table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` using the schema stored in its Parquet files."""
    return spark.read.parquet(table_path(data_dir, table_name))
