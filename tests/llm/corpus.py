"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from sensorweave.sources.tables import table_path
from tests.building import table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names of the operators' intermediate and output columns.
CLASHING_NAMES = (
    "key row path identity lines removed position site line stratum rank digest spans ids content bucket "
    "signature component draw epoch n_tokens n_words n_lines kept score level _word _bits _salt _pieces"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "It's 12345 o'clock,  (really)!\n\n\nNew_line:\ttab x1y .end\r\n",
    "Größe İstanbul ΣΊΣΥΦΟΣ é a≠b 각 no break  wide\u0085 next",
    "你好，世界。😀😀 ٣٤ ½ \x00\x1c\x7f",
    "a<|endoftext|>b <|startoftext|> <|endoftext|",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words that are unlikely to repeat within a text or across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(4, 8)))
        for _ in range(n_words)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [(*row, *("en", "site")[len(row) - 2 :]) for row in rows],
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each of ``CLASHING_NAMES`` to test for column name collisions."""
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CLASHING_NAMES))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from ``data_dir`` as a list of dicts."""
    return pyarrow.parquet.read_table(table_path(data_dir, table_name)).to_pylist()


def run_corpus_sql(data_dir: str, sql: str) -> pyarrow.Table:
    """Run DuckDB SQL over the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pyarrow.table(connection.sql(sql))
